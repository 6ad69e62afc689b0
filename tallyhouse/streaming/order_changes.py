"""Streaming jobs over the order change feed. Each job deduplicates by ``change_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lag, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes.feed import LAST_CHANGE_COLUMNS, is_delete
from tallyhouse.functions.calendar import day_of, hour_start
from tallyhouse.functions.measures import money_measures
from tallyhouse.operators.dedup import deduplicate_versions
from tallyhouse.operators.joins import KeyPrefilter, join_on, build_key_prefilter
from tallyhouse.plans.lines import rejection_reason, typed_values, valid_orders
from tallyhouse.schemas import LINE_KEY, ORDERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.io import (
    RESULT_TABLE,
    BatchStep,
    add_to_totals,
    start_foreach_batch,
)

_SEEN_TABLE = "seen_changes"
_LEDGER_TABLE = "bookings_by_line"
_LINE_DAY_KEY = [*LINE_KEY, "change_date"]


def _start_deduplicated_stream(
    changes: DataFrame, folder: str, batch_step: BatchStep, every: str | None
) -> StreamingQuery:
    """Run ``batch_step`` on unseen changes. Deduplicates before the shuffle and publishes seen IDs with the result."""

    def process_new_changes(store: TableStore, batch: DataFrame) -> None:
        new_changes = batch.dropDuplicates(["change_id"])
        if _SEEN_TABLE not in store.tables:
            store.write(
                _SEEN_TABLE, batch.select("change_id").limit(0), sort_by=["change_id"]
            )
        seen_ids = build_key_prefilter(batch.select("change_id"))(
            store.read(_SEEN_TABLE)
        )
        new_changes = materialize(
            new_changes.join(seen_ids, "change_id", "left_anti"), store.spark
        )
        store.append(_SEEN_TABLE, new_changes)
        batch_step(store, new_changes)

    return start_foreach_batch(changes, folder, process_new_changes, every)


def _union_stored_lines(
    df: DataFrame, store: TableStore, name: str, prefilter: KeyPrefilter
) -> DataFrame:
    """Union ``df`` with the table's stored rows that have the same line keys."""
    if name not in store.tables:
        return df
    stored = join_on(
        prefilter(store.read(name)),
        df.select(*LINE_KEY).distinct(),
        LINE_KEY,
        "left_semi",
    )
    return df.union(stored.select(*df.columns))


def start_order_state(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest raw state and change count of every changed order line.

    Deleted lines remain as tombstones. Late, older changes are counted but never overwrite or restore a line.
    """
    value_columns = [column for column in ORDERS if column not in LINE_KEY]
    state_columns = [
        *ORDERS,
        *LAST_CHANGE_COLUMNS.values(),
        "is_deleted",
        "change_count",
    ]

    def process_batch(store: TableStore, new_changes: DataFrame) -> None:
        null_if_deleted = {
            column: when(~is_delete(), col(column)) for column in value_columns
        }
        states = new_changes.withColumns(
            null_if_deleted | {"is_deleted": is_delete(), "change_count": lit(1)}
        )
        states = states.withColumnsRenamed(LAST_CHANGE_COLUMNS).select(*state_columns)
        states = _union_stored_lines(
            states,
            store,
            RESULT_TABLE,
            build_key_prefilter(new_changes.select(*LINE_KEY)),
        )
        latest = F.max(
            struct("last_changed_at", "last_change_id", "is_deleted", *value_columns)
        ).alias("latest")
        merged = states.groupBy(*LINE_KEY).agg(
            latest, F.sum("change_count").alias("change_count")
        )
        store.upsert(
            RESULT_TABLE,
            materialize(merged.select("*", "latest.*").select(*state_columns)),
            LINE_KEY,
        )

    return _start_deduplicated_stream(changes, folder, process_batch, every)


def start_hourly_intake(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain line count and revenue of valid inserts by entry hour and channel. Updates and deletes are ignored."""
    group_key = ["hour_start", "distribution_channel"]

    def process_batch(store: TableStore, inserts: DataFrame) -> None:
        lines = valid_orders(inserts).dropna(subset="distribution_channel")
        deltas = lines.select(
            hour_start("changed_at"),
            "distribution_channel",
            lit(1),
            money_measures()["amount"],
        )
        add_to_totals(
            store, deltas.toDF(*group_key, "line_count", "revenue"), group_key
        )

    return _start_deduplicated_stream(
        changes.filter(col("change_type") == "I"), folder, process_batch, every
    )


def _with_opening_values(line_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the opening value per line and day: the previous closing value, falling back to the extract value, then 0."""
    changed_orders = join_on(
        orders.select(*ORDERS), line_days.select(*LINE_KEY), LINE_KEY, "left_semi"
    )
    extract_amounts = (
        deduplicate_versions(valid_orders(changed_orders), LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(F.sum(money_measures()["amount"]).alias("extracted"))
    )
    previous_close = lag("closing").over(
        Window.partitionBy(*LINE_KEY).orderBy("change_date")
    )
    opening = coalesce(previous_close, "extracted", lit(0.0))
    return (
        line_days.join(extract_amounts, list(LINE_KEY), "left")
        .withColumn("opening", opening)
        .drop("extracted")
    )


def start_daily_bookings(
    changes: DataFrame, orders: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the booked and reversed order value per day. ``orders`` is the static extract.

    Each change books the line's new value (0 if deleted or invalid) and reverses its previous value. For one line and
    day, this simplifies to ``reversed = booked - closing + opening``. The ledger therefore needs only one small row per
    line and day, and a late change affects only its own date and the line's next change date. The ledger is
    partitioned by date, and only the dates on which the batch's lines have entries are re-aggregated.
    """
    amount = when(
        ~is_delete() & rejection_reason().isNull(), money_measures()["amount"]
    ).otherwise(0.0)
    entry_columns = {
        "change_date": day_of("changed_at"),
        "change_count": lit(1),
        "booked": amount,
        "latest": struct("changed_at", "change_id", amount.alias("value")),
    }

    def process_batch(store: TableStore, new_changes: DataFrame) -> None:
        prefilter = build_key_prefilter(new_changes.select(*LINE_KEY))
        entries = (
            typed_values(new_changes)
            .withColumns(entry_columns)
            .select(*LINE_KEY, *entry_columns)
        )
        merged = (
            _union_stored_lines(entries, store, _LEDGER_TABLE, prefilter)
            .groupBy(*_LINE_DAY_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in ("change_count", "booked")),
                F.max("latest").alias("latest")
            )
            .withColumn("closing", col("latest.value"))
        )
        line_days = materialize(_with_opening_values(merged, prefilter(orders)))
        if _LEDGER_TABLE in store.tables:
            store.upsert(_LEDGER_TABLE, line_days, _LINE_DAY_KEY)
        else:
            store.write(
                _LEDGER_TABLE, line_days, sort_by=LINE_KEY, split_by="change_date"
            )
        (affected_dates,) = line_days.agg(collect_set("change_date")).first()
        by_date = (
            store.read(_LEDGER_TABLE)
            .filter(col("change_date").isin(affected_dates))
            .groupBy("change_date")
        )
        totals = by_date.agg(
            F.sum("change_count").alias("change_count"),
            F.sum("booked").alias("booked_revenue"),
            F.sum(col("booked") - col("closing") + col("opening")).alias(
                "reversed_revenue"
            ),
        )
        if RESULT_TABLE in store.tables:
            totals = totals.union(
                store.read(RESULT_TABLE).filter(
                    ~col("change_date").isin(affected_dates)
                )
            )
        store.write(RESULT_TABLE, totals)

    return _start_deduplicated_stream(changes, folder, process_batch, every)
