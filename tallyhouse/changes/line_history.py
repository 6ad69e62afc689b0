"""Order line milestones and audit history built from the change feeds, including invalid lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.changes.feed import get_latest_changes, is_delete
from tallyhouse.functions.parsing import as_date, as_text
from tallyhouse.operators.cleaning import parse_columns
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordering import POSITION, with_previous
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.plans.lines import typed_values
from tallyhouse.schemas import LINE_KEY, NUMBER_COLUMNS, ORDERS

_SEQUENCE_COLUMNS = ["changed_at", "change_id"]
_STATE_COLUMNS = [column for column in ORDERS if column not in LINE_KEY]
_TYPED_COLUMNS = ["order_date", *NUMBER_COLUMNS]


def _parse_due_date() -> Column:
    return expr(as_date("requested_delivery_date"))


def _summarize_due_date_changes(changes: DataFrame) -> DataFrame:
    """Return each line's first and last due dates and reschedule count from its fulfillment changes."""
    due_dates = (
        changes.filter(~is_delete())
        .select(*LINE_KEY, *_SEQUENCE_COLUMNS, _parse_due_date().alias("due"))
        .dropna()
        .distinct()
    )
    return (
        with_previous(due_dates, LINE_KEY, _SEQUENCE_COLUMNS, col("due"))
        .groupBy(*LINE_KEY)
        .agg(
            F.min("changed_at").alias("first_scheduled"),
            min_by("due", POSITION).alias("first_due"),
            max_by("due", POSITION).alias("last_due"),
            count_if(col("due") != col("previous")).alias("moves"),
        )
    )


def build_line_milestones(
    orders: DataFrame,
    fulfillment: DataFrame,
    order_changes: DataFrame,
    fulfillment_changes: DataFrame,
) -> DataFrame:
    """Build an accumulating snapshot of each line's entry, scheduling and cancellation times and due date slippage.

    Timestamps come from the feeds, so they are null for milestones already in the extracts. A line's due date history
    is the earliest date in the fulfillment extract followed by its changes, excluding deletes and unparseable dates.
    The four tables are unioned and aggregated once, so partial aggregation reduces hot keys before the shuffle.
    """
    sources = (
        orders.select(*LINE_KEY, lit(True).alias("is_extracted")),
        fulfillment.select(*LINE_KEY, _parse_due_date().alias("extracted_due")),
        order_changes.filter(~is_delete()).select(
            *LINE_KEY, col("changed_at").alias("first_entered")
        ),
        get_latest_changes(order_changes, LINE_KEY)
        .filter(is_delete())
        .selectExpr(*LINE_KEY, "changed_at AS cancelled"),
        _summarize_due_date_changes(fulfillment_changes),
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    ).dropna(subset=LINE_KEY)
    lines = events.groupBy(*LINE_KEY).agg(
        *(F.min(name).alias(name) for name in events.drop(*LINE_KEY).columns)
    )
    first_due = coalesce("extracted_due", "first_due")
    last_due = coalesce("last_due", "extracted_due")
    reschedule_count = expr("coalesce(moves, 0) + if(extracted_due != first_due, 1, 0)")
    return lines.filter(
        "is_extracted OR coalesce(first_entered, cancelled) IS NOT NULL"
    ).select(
        *LINE_KEY,
        when(isnull("is_extracted"), col("first_entered")).alias("entered_at"),
        when(isnull("extracted_due"), col("first_scheduled")).alias("scheduled_at"),
        col("cancelled").alias("cancelled_at"),
        first_due.alias("first_due_date"),
        last_due.alias("last_due_date"),
        datediff(last_due, first_due).alias("slip_days"),
        reschedule_count.alias("reschedule_count"),
    )


def build_change_audit(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an audit log with one row per order change and modified column, holding the cleaned old and new text.

    A line's initial state is its extract row (the first in sort order if there are several), or nulls if it has none.
    A delete resets it to nulls. Values are compared after parsing, so 4 equals 4.0 and a missing discount equals 0.
    """
    parsers = dict.fromkeys(_STATE_COLUMNS, as_text)
    new_values = (
        when(~is_delete(), col(column)).alias(column) for column in _STATE_COLUMNS
    )
    change_states = changes.dropDuplicates(["change_id"]).select(
        *LINE_KEY, *_SEQUENCE_COLUMNS, "change_type", *new_values
    )
    changed_keys = changes.select(*LINE_KEY).distinct()
    extracted = parse_columns(
        join_on(orders.select(*ORDERS), changed_keys, LINE_KEY, "left_semi"), parsers
    )
    candidates = extracted.unionByName(changed_keys, allowMissingColumns=True)
    initial_states = first_per_group(
        candidates, LINE_KEY, [asc_nulls_last(column) for column in _STATE_COLUMNS]
    )

    states = parse_columns(change_states, parsers).unionByName(
        initial_states, allowMissingColumns=True
    )
    states = typed_values(states.withColumn("texts", struct(*_STATE_COLUMNS)))
    states = states.select(
        *LINE_KEY,
        *_SEQUENCE_COLUMNS,
        "change_type",
        struct("texts", *_TYPED_COLUMNS).alias("state"),
    )

    def build_stack_args(column: str) -> str:
        field_path = column if column in _TYPED_COLUMNS else f"texts.{column}"
        return f"'{column}', previous.texts.{column}, state.texts.{column}, previous.{field_path} <=> state.{field_path}"

    unpivot_expr = f"stack({len(_STATE_COLUMNS)}, {', '.join(map(build_stack_args, _STATE_COLUMNS))}) AS (column_name, old_value, new_value, is_same)"
    transitions = with_previous(
        states, LINE_KEY, _SEQUENCE_COLUMNS, col("state")
    ).dropna(subset="change_id")
    column_changes = transitions.selectExpr("*", unpivot_expr).filter("NOT is_same")
    return column_changes.select(
        "change_id",
        "column_name",
        *LINE_KEY,
        "changed_at",
        "change_type",
        "old_value",
        "new_value",
    )
