"""Analytics queries over a directory of Parquet extracts. They use all cleaned lines, with no default filters."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    customers,
    deliveries,
    pricing,
    products,
    summaries,
    trends,
)
from tallyhouse.plans.lines import build_versioned_lines
from tallyhouse.plans.queries import clean_lines, valid_orders
from tallyhouse.sources.extracts import read_extracts
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.store import publish_table


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a cube of all metrics over the four report filter columns, including subtotals."""
    cube = summaries.sales_cube(clean_lines(spark, data_dir, whole=False))
    return publish_table(cube, scratch_folder(spark, "summaries"), "sales_cube")


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from material to division, with each node's share of its parent."""
    return summaries.product_rollup(clean_lines(spark, data_dir, whole=False))


def country_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue by quarter for each country, category and year."""
    return summaries.country_quarter_pivot(clean_lines(spark, data_dir, whole=False))


def document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a summary table with one row per sales document."""
    documents = summaries.document_totals(clean_lines(spark, data_dir, whole=False))
    return publish_table(
        documents, scratch_folder(spark, "summaries"), "document_totals"
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue month over month and year over year."""
    return trends.monthly_growth(clean_lines(spark, data_dir, whole=False))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling revenue and active customer counts per sales organization and day."""
    return trends.rolling_daily_sales(clean_lines(spark, data_dir, whole=False))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each country and year."""
    return customers.top_customers_per_country(
        clean_lines(spark, data_dir, whole=False)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue."""
    return customers.customer_rfm(clean_lines(spark, data_dir, whole=False))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and revenue by cohort (first order month)."""
    return customers.customer_cohorts(clean_lines(spark, data_dir, whole=False))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year revenue change by new, returning, growing, declining and lost customers."""
    return customers.customer_revenue_bridge(clean_lines(spark, data_dir, whole=False))


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder interval statistics per customer and material."""
    return customers.reorder_intervals(valid_orders(spark, data_dir))


def customer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's year-to-date revenue."""
    return customers.customer_running_revenue(clean_lines(spark, data_dir, whole=False))


def material_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify materials as A, B or C by cumulative revenue share."""
    return products.material_abc(clean_lines(spark, data_dir, whole=False))


def material_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of materials that are ordered together, for cross-selling."""
    return products.material_pairs(valid_orders(spark, data_dir))


def frequent_material_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of materials as candidates for bundles."""
    return products.frequent_material_sets(valid_orders(spark, data_dir))


def margin_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin and loss-making line counts by customer segment and discount band."""
    return pricing.margin_by_discount(clean_lines(spark, data_dir, whole=False))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's year-over-year revenue change into price, volume, new and lost materials."""
    return pricing.price_volume_bridge(clean_lines(spark, data_dir, whole=False))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from the material's median, such as those with a misplaced decimal point."""
    return pricing.price_outliers(clean_lines(spark, data_dir, whole=False))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log order quantity on discount for each category and segment."""
    return pricing.discount_response(clean_lines(spark, data_dir, whole=False))


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lead-time percentiles by plant, shipping mode and year."""
    return deliveries.lead_time_percentiles(clean_lines(spark, data_dir, whole=False))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's daily backlog of lines that are ordered but not yet due."""
    return deliveries.open_order_backlog(clean_lines(spark, data_dir, whole=False))
