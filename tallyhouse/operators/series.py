"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, expr, lead, sequence, when


def fill_gaps(
    series: DataFrame, group_by: Sequence[str], date_column: str, unit: str
) -> DataFrame:
    """Add the days or months that are missing between a group's first and last row, with 0 in all other columns.

    ``series`` must have at most one row per group and date, and ``unit`` is ``DAY`` or ``MONTH``.
    """
    step = expr(f"INTERVAL 1 {unit}")
    end_date = coalesce(
        lead(date_column).over(Window.partitionBy(*group_by).orderBy(date_column))
        - step,
        col(date_column),
    )
    exploded = series.withColumn("_until", end_date).withColumn(
        "_date", explode(sequence(date_column, "_until", step))
    )
    measures = (
        column for column in series.columns if column not in (*group_by, date_column)
    )
    is_original_row = col("_date") == col(date_column)
    return exploded.select(
        *group_by,
        col("_date").alias(date_column),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
