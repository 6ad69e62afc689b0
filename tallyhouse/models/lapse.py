"""Customer lapse (churn) prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tallyhouse.sources.scratch import materialize


def _build_snapshots(orders: DataFrame, as_of_dates: Column, months: int) -> DataFrame:
    """Build point-in-time features and a lapse label for each as-of date and each customer with earlier orders."""
    order_date = col("order_date")
    as_of = col("as_of")
    age_days = when(order_date < as_of, datediff(as_of, order_date))
    documents = (
        orders.withColumn("as_of", explode(as_of_dates))
        .groupBy("sold_to_customer", "as_of", "sales_document")
        .agg(
            F.min(age_days).alias("age"),
            bool_or(
                (order_date >= as_of) & (order_date < add_months(as_of, months))
            ).alias("follows"),
        )
    )
    customers = documents.groupBy("sold_to_customer", "as_of").agg(
        count("age").alias("document_count"),
        count_if(col("age") <= 183).alias("half_year_documents"),
        count_if(col("age") <= 365).alias("year_documents"),
        F.min("age").alias("recency_days"),
        F.max("age").alias("tenure_days"),
        (~bool_or("follows")).alias("lapsed"),
    )
    return materialize(customers.filter("document_count > 0")).dropna(
        subset="sold_to_customer"
    )


def predict_customer_lapse(
    orders: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Return each existing customer's risk of not ordering within ``months`` of ``cutoff``, and the actual outcome.

    A logistic regression is trained on a snapshot from ``months`` earlier, whose labels are fully observed by
    the cutoff.
    """
    snapshots = _build_snapshots(
        orders, array(add_months(lit(cutoff), -months), lit(cutoff)), months
    )
    missed_orders = col("recency_days") * col("document_count") / col("tenure_days")
    features = (
        "document_count",
        "half_year_documents",
        "year_documents",
        "recency_days",
        "tenure_days",
        missed_orders,
    )
    examples = snapshots.withColumns(
        {
            "features": array_to_vector(array(*map(log1p, features))),
            "label": col("lapsed").cast("double"),
        }
    )
    train_df = examples.filter(col("as_of") < cutoff)
    test_df = examples.filter(col("as_of") == cutoff)

    train_count, lapsed_count = train_df.agg(count("*"), count_if("lapsed")).first()
    if 0 < lapsed_count < train_count:
        scored = (
            LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df).transform(test_df)
        )
        risk = vector_to_array(col("probability"))[1]
    else:
        scored = test_df
        risk = lit((lapsed_count + 1) / (train_count + 2))
    return scored.select(
        "sold_to_customer",
        "document_count",
        "recency_days",
        "lapsed",
        risk.alias("lapse_risk"),
    )
