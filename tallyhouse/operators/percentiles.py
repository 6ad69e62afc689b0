"""Exact percentiles for groups of any size. Spark's built-in functions collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordering import (
    WindowAggregate,
    aggregate_preceding,
    with_running_sums,
    sort_into_blocks,
)


def compute_quantile_boundaries(df: DataFrame, value: Column, parts: int) -> list:
    """Return the quantile boundaries of n rows: the values at rank ceil(n * k / parts), each None if n is 0."""
    histogram = df.groupBy(value.alias("value")).count()
    row_count = df.count()
    cumulative = with_running_sums(histogram, [], ["value"], through=col("count"))
    conditions = (col("through") * parts >= row_count * k for k in range(1, parts))
    return list(
        cumulative.agg(
            *(F.min(when(condition, col("value"))) for condition in conditions)
        ).first()
    )


def with_histogram_percentiles(
    histogram: DataFrame, group_by: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Add each group's percentiles to the rows of a histogram whose frequencies are in ``count``.

    Percentile p is the value at rank ceil(n * p / 100). Each group's histogram is processed in a single task, so
    use this only for low-cardinality values, such as days.
    """
    group_window = Window.partitionBy(*group_by)
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy(value)),
            "_all": F.sum("count").over(group_window),
        }
    )
    conditions = {
        name: col("_through") * 100 >= col("_all") * percentile
        for name, percentile in percentiles.items()
    }
    percentile_columns = {
        name: F.min(when(condition, col(value))).over(group_window)
        for name, condition in conditions.items()
    }
    return cumulative.withColumns(percentile_columns).drop("_through", "_all")


def compute_lower_medians(
    df: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Return each group's ``size`` n and ``median``, the value at rank ceil(n / 2). Scales to any cardinality."""
    blocks = sort_into_blocks(df.groupBy(*group_by, value).count(), [*group_by, value])
    cumulative = aggregate_preceding(
        blocks, group_by, below=WindowAggregate(F.sum, col("count"))
    ).fillna({"below": 0})
    with_group_size = join_on(
        cumulative,
        blocks.groupBy(*group_by).agg(F.sum("count").alias("size")),
        group_by,
    )
    medians = with_group_size.filter("2 * below < size AND 2 * (below + count) >= size")
    return medians.select(*group_by, col(value).alias("median"), "size")
