"""Data quality query entry points that run against a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import lines
from tallyhouse.plans.queries import create_staging_folder, valid_orders
from tallyhouse.quality import documents, duplicates, keys, profiling, reconciliation
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.extracts import read_extracts, read_staging, read_table
from tallyhouse.sources.scratch import scratch_folder


def stage_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts to a staging folder as CSV, read them back and return their control totals."""
    return profiling.column_totals(
        read_staging(spark, create_staging_folder(spark, data_dir))
    )


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column for missing, padded, unparseable and most frequent values."""
    return profiling.profile_extracts(read_extracts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and materials that appear in at least 0.5% of the order rows."""
    return profiling.find_heavy_hitters(read_table(spark, data_dir, "erp_orders"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the order rows that fail validation and return them with their rejection reasons."""
    orders = read_table(spark, data_dir, "erp_orders")
    return reconciliation.quarantine(orders, scratch_folder(spark, "quarantine"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the order extract through to the default report."""
    return reconciliation.load_reconciliation(read_extracts(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the orders that have no master record, and suggest the likely intended ID."""
    return keys.orphan_references(read_extracts(spark, data_dir))


def unordered_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and materials excluded from the dimensions because no valid line references them."""
    return keys.unordered_masters(read_extracts(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each extract, whether or not their rows conflict."""
    return keys.key_conflicts(read_extracts(spark, data_dir))


def fulfillment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines present in either the order extract or the fulfillment extract, but not both."""
    orders, fulfillment = (
        read_table(spark, data_dir, name) for name in ("erp_orders", "erp_fulfillment")
    )
    return keys.fulfillment_gaps(orders, fulfillment)


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are duplicate records of the same company."""
    return duplicates.duplicate_customer_groups(
        read_table(spark, data_dir, "erp_customers")
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose valid lines conflict on customer, sales area, type or terms."""
    return documents.find_header_conflicts(valid_orders(spark, data_dir))


def document_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document numbers missing from the warehouse: never extracted, or with all their lines rejected."""
    return documents.document_number_gaps(valid_orders(spark, data_dir))


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted or manual orders that were duplicated under a new document number within three days."""
    erp_orders, manual_orders = (
        read_table(spark, data_dir, name)
        for name in ("erp_orders", "erp_manual_orders")
    )
    return documents.find_duplicate_orders(
        lines.valid_orders(
            erp_orders.select(*ORDERS).union(manual_orders.select(*ORDERS))
        )
    )
