"""Warehouse build steps exposed as queries over a folder of Parquet extracts. Any writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import dimensions, legacy, lines, star, view
from tallyhouse.schemas import FACT_LINE_KEY
from tallyhouse.sources.extracts import read_extracts, read_table, write_staging
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.store import publish_table


def create_staging_folder(spark: SparkSession, data_dir: str) -> str:
    """Stage the extracts as CSV in scratch space and return the path, for queries that read a staging folder."""
    folder = scratch_folder(spark, "staging")
    write_staging(read_extracts(spark, data_dir), folder)
    return folder


def staging_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw order lines to their customer, material and fulfillment rows."""
    return lines.staging_lines(read_extracts(spark, data_dir))


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows, trimmed and typed, with unparseable values set to null."""
    return lines.typed_values(read_table(spark, data_dir, "erp_orders"))


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed order rows that pass the completeness and range checks, before deduplication."""
    return lines.valid_orders(read_table(spark, data_dir, "erp_orders"))


def clean_lines(spark: SparkSession, data_dir: str, whole: bool = True) -> DataFrame:
    """Return the valid, deduplicated order lines with master data, revenue, cost, profit and lead time.

    Pass ``whole=False`` if only a few columns are needed downstream, so that only those are shuffled.
    """
    return lines.clean_lines(read_extracts(spark, data_dir), whole=whole)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, by sales organization and channel."""
    return dimensions.build_dimension(
        read_extracts(spark, data_dir), dimensions.CUSTOMER
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the materials that were ordered."""
    return dimensions.build_dimension(
        read_extracts(spark, data_dir), dimensions.PRODUCT
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates of valid orders."""
    return dimensions.build_date_dimension(valid_orders(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table, sorted by document and item, and return it."""
    fact = star.build_star(read_extracts(spark, data_dir)).fact_sales
    return publish_table(
        fact,
        scratch_folder(spark, "fact"),
        "fact_sales",
        sort_by=FACT_LINE_KEY,
        ranged=True,
    )


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as CSV, read it back and join the fact table to its three dimensions."""
    folder = scratch_folder(spark, "star")
    star.write_csv_star(
        star.build_star(read_extracts(spark, data_dir)), folder, ranged=True
    )
    return view.sales_view(star.load_star(spark, folder), whole=True)


def fact_sales_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy fact table, in which key lookups by id alone cause join fan-out."""
    return legacy.legacy_star(read_extracts(spark, data_dir)).fact_sales


def fanout_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the legacy fact table overstates row counts and revenue, by month."""
    extracts = read_extracts(spark, data_dir)
    return legacy.fanout_overstatement(
        lines.clean_lines(extracts), dimensions.find_members(extracts)
    )
