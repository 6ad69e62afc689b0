"""CDC jobs exposed as queries over a folder of Parquet tables. Target tables are first written to scratch space."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.changes import branch_orders, customers, feed, line_history, restatement
from tallyhouse.plans.dimensions import CUSTOMER
from tallyhouse.plans.queries import clean_lines, dim_customer
from tallyhouse.plans.star import control_totals, load_star
from tallyhouse.plans.view import sales_view
from tallyhouse.sources.extracts import read_extracts, read_table
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.store import publish_table

_SYNC_CUTOFFS = (datetime(2025, 1, 18), datetime(2025, 1, 25), None)


def _read_fulfillment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "erp_fulfillment_changes")


def _read_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "erp_order_changes")


def _load_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    master, changes = (
        read_table(spark, data_dir, name)
        for name in ("erp_customers", "erp_customer_changes")
    )
    return customers.build_customer_states(master, changes)


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added, removed or updated by the order changes, with their old and new revenue."""
    return restatement.refresh_diff(
        read_extracts(spark, data_dir), _read_order_changes(spark, data_dir)
    )


def restate_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary, restate it for the order changes, and return each month's old and new totals."""
    folder = scratch_folder(spark, "monthly")
    extracts = read_extracts(spark, data_dir)
    restatement.store_monthly_totals(extracts, folder)
    return restatement.restate_monthly_totals(
        extracts, _read_order_changes(spark, data_dir), folder
    )


def change_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, duplicate and out-of-order events in the order change feed per day."""
    return feed.feed_lateness(_read_order_changes(spark, data_dir))


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer master, upsert its changes, and return one current row per customer."""
    folder = scratch_folder(spark, "customers")
    customers.store_customers(read_table(spark, data_dir, "erp_customers"), folder)
    customers.upsert_customers(
        read_table(spark, data_dir, "erp_customer_changes"), folder
    )
    return customers.read_customers(spark, folder)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 customer history."""
    history = customers.customer_history(_load_customer_states(spark, data_dir))
    return publish_table(
        history, scratch_folder(spark, "history"), customers.HISTORY_TABLE
    )


def segment_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by customer segment as of the order date with revenue by current segment."""
    return customers.segment_revenue_as_of(
        clean_lines(spark, data_dir, whole=False),
        _load_customer_states(spark, data_dir),
    )


def order_line_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each order line's entry, scheduling and cancellation times and due date slippage."""
    extracts = read_extracts(spark, data_dir)
    feed_readers = (_read_order_changes, _read_fulfillment_changes)
    snapshot = line_history.build_line_milestones(
        extracts.orders,
        extracts.fulfillment,
        *(read_feed(spark, data_dir) for read_feed in feed_readers)
    )
    return publish_table(
        snapshot, scratch_folder(spark, "milestones"), "order_line_milestones"
    )


def order_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the column-level audit log of order changes."""
    audit = line_history.build_change_audit(
        read_table(spark, data_dir, "erp_orders"), _read_order_changes(spark, data_dir)
    )
    return publish_table(audit, scratch_folder(spark, "audit"), "order_change_audit")
