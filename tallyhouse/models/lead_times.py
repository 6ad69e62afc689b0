"""Shipping lead time prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, grouping_id, lit, upper

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.percentiles import with_histogram_percentiles
from tallyhouse.schemas import LINE_KEY
from tallyhouse.sources.scratch import materialize

# Lead time predictors, in descending order of importance.
_FEATURE_COLUMNS = ("shipping_condition", "order_priority", "plant")


def predict_shipping_days(
    lines: DataFrame, cutoff: date, min_lines: int = 5
) -> DataFrame:
    """Predict shipping days for lines ordered on or after ``cutoff`` and for earlier lines without a delivery date.

    The prediction is the median over earlier lines with the same shipping condition, priority and plant (matched
    case-insensitively), since the median minimizes absolute error. Groups with fewer than ``min_lines`` lines fall
    back to a coarser grouping by dropping the plant, then the priority, and finally the condition.
    """
    output_cols = [
        *LINE_KEY,
        "order_date",
        "plant",
        "shipping_condition",
        "order_priority",
        "shipping_days",
    ]
    keys = [f"code_{feature}" for feature in _FEATURE_COLUMNS]
    normalized = materialize(lines.select(*output_cols)).withColumns(
        dict(zip(keys, map(upper, _FEATURE_COLUMNS)))
    )
    is_training_row = (col("order_date") < cutoff) & col("shipping_days").isNotNull()

    counts = normalized.filter(is_training_row).groupBy(*keys, "shipping_days").count()
    grouping_sets = [[*keys[:depth], "shipping_days"] for depth in range(len(keys) + 1)]
    histogram = counts.groupingSets(grouping_sets, *keys, "shipping_days").agg(
        (len(keys) - bit_count(grouping_id())).alias("depth"),
        F.sum("count").alias("count"),
    )
    medians = materialize(
        with_histogram_percentiles(
            histogram, ["depth", *keys], "shipping_days", median=50
        )
        .groupBy("depth", *keys, "median")
        .agg(F.sum("count").alias("lines"))
    )

    global_median = medians.filter("depth = 0").agg(F.max("median")).first()[0]
    predictions = normalized.filter(~is_training_row).withColumn(
        "predicted_days", lit(global_median).cast("double")
    )
    for depth in range(1, len(keys) + 1):
        group_medians = medians.filter(
            (col("depth") == depth) & (col("lines") >= min_lines)
        )
        joined = join_on(
            predictions,
            group_medians.select(*keys[:depth], "median"),
            keys[:depth],
            "left",
        )
        predictions = joined.withColumn(
            "predicted_days", coalesce("median", "predicted_days")
        ).drop("median")
    return predictions.drop(*keys)
