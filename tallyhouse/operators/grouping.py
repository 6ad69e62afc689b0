"""Aggregate a table at several grains in a single pass using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping_id

from tallyhouse.sources.scratch import materialize


def _grouping_columns(grains: Mapping[str, Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(column for grain in grains.values() for column in grain))


def in_grand_total(grains: Mapping[str, Sequence[str]]) -> Column:
    """Return a condition that restricts an expensive aggregate in ``summaries`` to the grand total (empty grain)."""
    return grouping_id() == 2 ** len(_grouping_columns(grains)) - 1


def summaries(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> dict[str, DataFrame]:
    """Return ``df.groupBy(*grain).agg(*aggregates)`` for each named grain, computed and materialized together."""
    columns = _grouping_columns(grains)
    grouping_ids = {
        name: sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )
        for name, grain in grains.items()
    }
    distinct_grains = {
        grouping_ids[name]: list(grain) for name, grain in grains.items()
    }
    grouped = df.groupingSets(list(distinct_grains.values()), *columns)
    aggregated = materialize(grouped.agg(grouping_id().alias("_grain"), *aggregates))
    agg_columns = aggregated.columns[len(columns) + 1 :]
    return {
        name: aggregated.filter(col("_grain") == grouping_ids[name]).select(
            *grain, *agg_columns
        )
        for name, grain in grains.items()
    }
