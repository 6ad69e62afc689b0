"""Diff cleaned order lines and restate monthly totals after order changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    month,
    trunc,
    when,
    year,
)

from tallyhouse.changes.feed import get_latest_changes
from tallyhouse.changes.orders import merged_extracts, new_rows, touched_extracts
from tallyhouse.functions.parsing import as_date
from tallyhouse.operators.joins import build_key_prefilter
from tallyhouse.plans.lines import clean_lines
from tallyhouse.schemas import LINE_KEY
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

MONTHLY_TABLE = "monthly_totals"
_BASELINE_TABLE = "monthly_totals_as_extracted"
_MONTH_KEY = ["year", "month"]
_MEASURES = ("lines", "revenue", "profit")


def _compare_changed_lines(extracts: Extracts, changes: DataFrame) -> DataFrame:
    """Return the distinct cleaned rows of changed lines, flagged ``in_old`` (before) and ``in_new`` (after)."""
    latest_changes = materialize(get_latest_changes(changes, LINE_KEY))
    affected = touched_extracts(extracts, latest_changes)
    old_orders = affected.orders.withColumn("is_new", lit(False))
    lines = clean_lines(
        affected.with_orders(
            old_orders.union(new_rows(latest_changes).withColumn("is_new", lit(True)))
        )
    )
    return lines.groupBy(*lines.drop("is_new").columns).agg(
        bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new")
    )


def refresh_diff(extracts: Extracts, changes: DataFrame) -> DataFrame:
    """Return the lines added, removed or updated by the changes, with their old and new row counts and revenue.

    Changes that have no effect after cleaning, such as added padding, are excluded.
    """
    in_old, in_new = col("in_old"), col("in_new")
    change_kind = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .otherwise("changed")
    )
    lines = (
        _compare_changed_lines(extracts, changes)
        .groupBy(*LINE_KEY)
        .agg(
            change_kind.alias("change_kind"),
            count_if(in_old).alias("old_rows"),
            count_if(in_new).alias("new_rows"),
            F.sum(when(in_old, col("amount"))).alias("old_revenue"),
            F.sum(when(in_new, col("amount"))).alias("new_revenue"),
            bool_or(in_old != in_new).alias("differs"),
        )
    )
    return lines.filter("differs").drop("differs")


def _month_columns() -> list[Column]:
    return [year("order_date").alias("year"), month("order_date").alias("month")]


def _aggregate_by_month(lines: DataFrame) -> DataFrame:
    aggregates = count("*"), F.sum("amount"), F.sum("profit")
    return lines.groupBy(*_month_columns()).agg(
        *(expr.alias(name) for name, expr in zip(_MEASURES, aggregates))
    )


def store_monthly_totals(extracts: Extracts, folder: str) -> None:
    """Write line count, revenue and profit per month as the baseline for later restatements."""
    store = TableStore(extracts.orders.sparkSession, folder)
    store.write(MONTHLY_TABLE, _aggregate_by_month(clean_lines(extracts)))
    store.tables[_BASELINE_TABLE] = store.tables[MONTHLY_TABLE]
    store.publish()


def _prefix_measures(totals: DataFrame, prefix: str) -> DataFrame:
    return totals.withColumnsRenamed(
        {measure: f"{prefix}_{measure}" for measure in _MEASURES}
    )


def _recompute_changed_months(
    baseline: DataFrame, extracts: Extracts, changes: DataFrame
) -> DataFrame:
    """Recompute totals from scratch, only for months with changed lines.

    Applying deltas to the old totals would lose floating-point precision when an extreme outlier is corrected.
    """
    changed_lines = _compare_changed_lines(extracts, changes).filter("in_old != in_new")
    restated_months = materialize(
        changed_lines.select(*_month_columns(), lit(True).alias("restated")).distinct()
    )
    month_starts = [date(row.year, row.month, 1) for row in restated_months.collect()]
    merged = merged_extracts(extracts, changes)
    orders = merged.orders.filter(
        trunc(F.expr(as_date("order_date")), "month").isin(month_starts)
    )
    fulfillment = build_key_prefilter(orders.select(*LINE_KEY))(merged.fulfillment)
    new_totals = materialize(
        _aggregate_by_month(
            clean_lines(merged._replace(orders=orders, fulfillment=fulfillment))
        )
    )
    months = (
        _prefix_measures(baseline, "old")
        .join(restated_months.join(new_totals, _MONTH_KEY, "left"), _MONTH_KEY, "full")
        .fillna(0)
        .fillna(False)
    )
    return months.withColumns(
        {
            f"new_{name}": F.expr(f"if(restated, {name}, old_{name})")
            for name in _MEASURES
        }
    )


def restate_monthly_totals(
    extracts: Extracts, changes: DataFrame, folder: str
) -> DataFrame:
    """Update the stored summary for all ``changes`` since the extracts, and return each month's old and new totals.

    A month is flagged ``restated`` if any of its lines changed, even if its totals did not. Changes are always applied
    to the baseline totals, never to restated ones, so the job is idempotent and can be rerun as the feed grows.
    """
    store = TableStore(changes.sparkSession, folder)
    measure_columns = (
        f"{prefix}_{measure}" for measure in _MEASURES for prefix in ("old", "new")
    )
    report = _recompute_changed_months(
        store.read(_BASELINE_TABLE), extracts, changes
    ).select(*_MONTH_KEY, *measure_columns, "restated")

    stored_totals = store.read(MONTHLY_TABLE)
    new_totals = report.filter("new_lines > 0").select(
        *_MONTH_KEY, *(col(f"new_{name}").alias(name) for name in _MEASURES)
    )
    store.replace_rows(
        MONTHLY_TABLE,
        stored_totals.subtract(new_totals).select(*_MONTH_KEY),
        new_totals.subtract(stored_totals),
    )
    store.publish()
    return report
