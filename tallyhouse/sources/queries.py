"""Order file ingestion queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import order_files
from tallyhouse.sources.extracts import read_table
from tallyhouse.sources.scratch import scratch_folder


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for well-formed CSV and the required columns."""
    return order_files.audit_order_files(read_table(spark, data_dir, "erp_order_files"))


def resent_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file."""
    return order_files.resent_order_files(
        read_table(spark, data_dir, "erp_order_files")
    )


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid files into one typed order table, and return it."""
    delivered_files = read_table(spark, data_dir, "erp_order_files")
    return order_files.ingest_order_files(
        delivered_files, scratch_folder(spark, "intake")
    )
