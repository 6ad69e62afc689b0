"""Top-N queries and rankings of summaries. To number the rows of a table of any size, see ``ordering``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, row_number

from tallyhouse.functions.measures import round_for_comparison

RANK = "rank_no"


def ranking_order(total_column: str, *name_columns: str) -> list[Column]:
    """Return the sort order used by all rankings: total descending, with ties broken by name."""
    return [round_for_comparison(total_column).desc(), *map(asc, name_columns)]


def rank_summary(summary: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and number a summary in a single task. Intended for one row per code or calendar period, not per id."""
    return summary.withColumn(
        RANK, row_number().over(Window.orderBy(*order_by))
    ).orderBy(RANK)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their rank. Each task emits only its local top rows."""
    return rank_summary(df.orderBy(*order_by).limit(limit), order_by)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their rank.

    Spark also applies limits of up to 1,000 before the shuffle, so each task sends only a few rows even for a
    hot group.
    """
    ranked = df.withColumn(
        RANK, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(RANK) <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1).drop(RANK)
