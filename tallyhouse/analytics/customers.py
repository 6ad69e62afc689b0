"""Customer ordering analytics, keyed by ``sold_to_customer``. Lines with a null customer are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    lit,
    size,
    try_divide,
    when,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.measures import round_for_comparison, total
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.operators.percentiles import compute_quantile_boundaries
from tallyhouse.operators.ranking import RANK, ranking_order, top_per_group
from tallyhouse.session import in_parallel
from tallyhouse.sources.scratch import materialize

_CUSTOMER_KEY = "sold_to_customer"
_SCORE_LEVELS = 5


def top_customers_per_country(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by revenue for each country and year, with their revenue share."""
    market_keys = ["customer_country", "year"]
    customer_revenue = materialize(
        lines.dropna(subset=["customer_country", _CUSTOMER_KEY])
        .withColumn("year", F.year("order_date"))
        .groupBy(*market_keys, _CUSTOMER_KEY)
        .agg(F.sum("amount").alias("revenue"))
    )
    top_customers = top_per_group(
        customer_revenue, market_keys, ranking_order("revenue", _CUSTOMER_KEY), top_n
    )
    market_totals = customer_revenue.groupBy(*market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    share = try_divide("revenue", "market_revenue").alias("revenue_share")
    return top_customers.join(market_totals, market_keys).select(
        *market_keys, RANK, _CUSTOMER_KEY, "revenue", share
    )


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute recency, document count and revenue per customer. Recency is in days before the latest order overall."""
    customers = materialize(
        lines.dropna(subset=_CUSTOMER_KEY)
        .groupBy(_CUSTOMER_KEY)
        .agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("sales_document").alias("document_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    reference_date = lit(customers.agg(F.max("last_order_date")).first()[0])
    recency = datediff(reference_date, "last_order_date").alias("recency_days")
    return customers.select(_CUSTOMER_KEY, recency, "document_count", "revenue")


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and revenue as 1 + floor(5 * share of customers ranked strictly lower).

    At least k customers rank strictly lower if and only if the k-th lowest does. Four exact quintile boundaries per
    metric therefore determine the scores, and ties get the same score.
    """
    customers = customer_activity(lines)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("document_count"),
        "revenue_score": round_for_comparison("revenue"),
    }

    def compute_score(metric: Column) -> Column:
        boundaries = array(
            *map(lit, compute_quantile_boundaries(customers, metric, _SCORE_LEVELS))
        )
        return 1 + size(F.filter(boundaries, lambda boundary: boundary < metric))

    scores = dict(
        zip(metrics, in_parallel(lines.sparkSession, compute_score, metrics.values()))
    )
    return customers.withColumns(scores)


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by cohort (first order month) and months since first order."""
    active_months = (
        lines.dropna(subset=_CUSTOMER_KEY)
        .groupBy(_CUSTOMER_KEY, month_start("order_date").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(_CUSTOMER_KEY))
        )
    )
    months_since = expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_metrics = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    retention = (col("active_customers") / cohort_size).alias("retention")
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        retention,
        "revenue",
    )


def customer_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Break down the year-over-year revenue change by customer activity.

    New customers order for the first time; returning customers order after at least one inactive calendar year.
    Customers active in both years contribute growth or decline, and the remaining prior-year customers count as lost.
    ``net_retention`` is the current revenue from prior-year customers divided by their prior-year revenue.
    """
    by_customer_year = lines.dropna(subset=_CUSTOMER_KEY).groupBy(
        _CUSTOMER_KEY, F.year("order_date").alias("year")
    )
    window = Window.partitionBy(_CUSTOMER_KEY).orderBy("year")
    year = col("year")
    revenue = col("revenue")
    yearly_revenue = by_customer_year.agg(F.sum("amount").alias("revenue")).withColumns(
        {
            "is_first": lag(year).over(window).isNull(),
            "prior": when(
                lag(year).over(window) == year - 1, lag(revenue).over(window)
            ),
            "lost_next": when(~lead(year).over(window).eqNullSafe(year + 1), revenue),
        }
    )
    stack_expr = "stack(2, year, revenue, prior, year + 1, NULL, lost_next) AS (year, revenue, prior)"
    revenue_changes = yearly_revenue.selectExpr("is_first", stack_expr)
    prior_revenue = col("prior")
    is_first = col("is_first")
    bridges = revenue_changes.groupBy("year").agg(
        F.sum(prior_revenue).alias("prior_revenue"),
        total(revenue, is_first).alias("new_revenue"),
        total(revenue, ~is_first & prior_revenue.isNull()).alias("returning_revenue"),
        total(revenue - prior_revenue, revenue > prior_revenue).alias("growth"),
        total(prior_revenue - revenue, revenue < prior_revenue).alias("decline"),
        total(prior_revenue, revenue.isNull()).alias("lost_revenue"),
        F.sum(revenue).alias("revenue"),
        try_divide(
            total(revenue, prior_revenue.isNotNull()), F.sum(prior_revenue)
        ).alias("net_retention"),
    )
    return bridges.dropna(subset=["prior_revenue", "revenue"])


def reorder_intervals(orders: DataFrame) -> DataFrame:
    """Summarize days between orders for each customer-material pair with at least two distinct order dates."""
    group_keys = [_CUSTOMER_KEY, "material_id"]
    order_dates = orders.select(*group_keys, "order_date").distinct().dropna()
    previous_date = lag("order_date").over(
        Window.partitionBy(*group_keys).orderBy("order_date")
    )
    interval_stats = (
        order_dates.withColumn("gap", datediff("order_date", previous_date))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("order_days"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
            avg("gap").alias("mean_gap_days"),
        )
    )
    return interval_stats.filter("order_days > 1")


def customer_running_revenue(lines: DataFrame) -> DataFrame:
    """Return each order with its sequence number and cumulative revenue per customer and year."""
    sort_keys = ["order_date", "sales_document"]
    orders = (
        lines.dropna(subset=_CUSTOMER_KEY)
        .groupBy(_CUSTOMER_KEY, *sort_keys)
        .agg(F.sum("amount").alias("revenue"))
    )
    orders_with_year = orders.withColumn("year", F.year("order_date"))
    return with_running_sums(
        orders_with_year,
        [_CUSTOMER_KEY, "year"],
        sort_keys,
        order_no=lit(1),
        ytd_revenue=col("revenue"),
    ).drop("year")
