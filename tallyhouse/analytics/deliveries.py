"""Lead time and order backlog analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    year,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.operators.percentiles import with_histogram_percentiles

_LEAD_TIME_PERCENTS = {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100}


def lead_time_percentiles(lines: DataFrame) -> DataFrame:
    """Compute exact percentiles of shipping days per plant, shipping mode and year. Backdated lines count as 0 days."""
    group_keys = ["plant", "shipping_mode", "year"]
    is_backdated = col("requested_delivery_date") < col("order_date")
    histogram = (
        lines.withColumns(
            {"shipping_mode": col("shipping_condition"), "year": year("order_date")}
        )
        .dropna(subset=[*group_keys, "shipping_days"])
        .groupBy(*group_keys, "shipping_days")
        .agg(count("*").alias("count"), count_if(is_backdated).alias("backdated_lines"))
    )
    return (
        with_histogram_percentiles(
            histogram, group_keys, "shipping_days", **_LEAD_TIME_PERCENTS
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("line_count"),
            *(F.max(name).alias(name) for name in _LEAD_TIME_PERCENTS),
            F.sum("backdated_lines").alias("backdated_lines"),
        )
    )


def open_order_backlog(lines: DataFrame) -> DataFrame:
    """Compute the count, quantity and revenue of open lines (ordered but not yet due) per plant and day.

    To avoid exploding every line by day, lines are pre-aggregated by open interval, split at month boundaries and
    aggregated again. Only those few intervals are exploded into days. Nothing is subtracted, so a very large order
    leaves no floating-point error in the totals after it closes.
    """
    metrics = {
        "open_lines": lit(1),
        "open_quantity": col("order_quantity"),
        "open_revenue": col("amount"),
    }

    def sum_metrics(df: DataFrame, **group_exprs: Column) -> DataFrame:
        return (
            df.withColumns(group_exprs)
            .groupBy("plant", *group_exprs)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )

    is_ever_open = col("plant").isNotNull() & (
        col("requested_delivery_date") > col("order_date")
    )
    open_lines = lines.filter(is_ever_open).withColumns(metrics)
    intervals = sum_metrics(
        open_lines, first=col("order_date"), last=date_sub("requested_delivery_date", 1)
    )
    overlapping_months = sequence(
        month_start("first"), "last", expr("INTERVAL 1 MONTH")
    )
    exploded_intervals = intervals.withColumn("month", explode(overlapping_months))
    monthly_intervals = sum_metrics(
        exploded_intervals,
        first=greatest("first", "month"),
        last=least("last", last_day("month")),
    )
    return sum_metrics(monthly_intervals, full_date=explode(sequence("first", "last")))
