"""Change data capture (CDC) rules: events can be late, duplicated or out of order, and the latest event time wins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, isnull, lit

from tallyhouse.functions.calendar import day_of
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordering import (
    WindowAggregate,
    aggregate_preceding,
    sort_into_blocks,
)
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.schemas import LINE_KEY

# Maps change feed columns to the metadata columns that record the last change applied to a stored row.
LAST_CHANGE_COLUMNS = {"change_id": "last_change_id", "changed_at": "last_changed_at"}

LATE_AFTER_SECONDS = 3600


def is_delete() -> Column:
    """Return whether an order change deletes its line. All other changes carry the line's new state."""
    return col("change_type").eqNullSafe("D")


def initial_change_columns() -> dict[str, Column]:
    """Return null ``LAST_CHANGE_COLUMNS`` values for rows loaded from an extract."""
    return {
        "last_change_id": lit(None).cast("bigint"),
        "last_changed_at": lit(None).cast("timestamp_ntz"),
    }


def get_latest_changes(
    changes: DataFrame, key_columns: Sequence[str], applied: DataFrame | None = None
) -> DataFrame:
    """Return the latest change for each key, breaking timestamp ties by the highest change id.

    If ``applied`` (a table of keys and their ``LAST_CHANGE_COLUMNS``) is given, keep only changes newer than the
    last one applied. Replayed batches and stale changes in later batches then have no effect.
    """
    latest = first_per_group(
        changes, key_columns, [desc("changed_at"), desc("change_id")]
    )
    if applied is None:
        return latest
    versions = applied.filter("last_change_id IS NOT NULL").select(
        *key_columns, *LAST_CHANGE_COLUMNS.values()
    )
    is_newer = expr(
        "changed_at > last_changed_at OR (changed_at = last_changed_at AND change_id > last_change_id)"
    )
    return (
        join_on(latest, versions, key_columns, "left")
        .filter(isnull("last_change_id") | is_newer)
        .drop(*LAST_CHANGE_COLUMNS.values())
    )


def feed_lateness(order_changes: DataFrame) -> DataFrame:
    """Return daily counts of distinct, duplicate, late and out-of-order changes, and the maximum delay."""
    changes = order_changes.groupBy(
        "change_id", *LINE_KEY, "changed_at", "received_at"
    ).count()
    # With each line sorted newest first, a change is out of order if a preceding row arrived earlier. Timestamp ties
    # are sorted by descending arrival time, so they never count as out of order relative to each other.
    blocks = sort_into_blocks(
        changes, [*LINE_KEY, desc("changed_at"), desc("received_at")]
    )
    with_newer_arrival = aggregate_preceding(
        blocks, LINE_KEY, newer_arrived_at=WindowAggregate(F.min, col("received_at"))
    )
    delay = (
        expr("received_at - changed_at")
        .cast("interval second")
        .cast("decimal(20,6)")
        .cast("double")
    )
    return with_newer_arrival.groupBy(day_of("changed_at").alias("change_date")).agg(
        count("*").alias("change_count"),
        F.sum(col("count") - 1).alias("repeat_count"),
        count_if(delay > LATE_AFTER_SECONDS).alias("late_count"),
        count_if(col("newer_arrived_at") < col("received_at")).alias("overtaken_count"),
        F.max(delay).alias("max_delay_seconds"),
    )
