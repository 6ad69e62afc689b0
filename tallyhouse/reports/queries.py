"""Report query entry points that run against a directory of Parquet extracts.

Unless noted otherwise, queries use the default selection: lines with a non-null category, segment and channel.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.dimensions import find_members
from tallyhouse.plans.lines import join_order_masters
from tallyhouse.plans.queries import clean_lines
from tallyhouse.plans.star import load_star
from tallyhouse.plans.view import sales_view, to_sales_view
from tallyhouse.reports import (
    breakdowns,
    browsing,
    detail,
    kpis,
    pack,
    requests,
    selection,
)
from tallyhouse.sources.extracts import read_extracts, read_table
from tallyhouse.sources.scratch import scratch_folder


def _load_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_sales_view(clean_lines(spark, data_dir, whole=False))


def _load_selected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.Selection().apply(_load_sales_view(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years, categories, segments and channels across all lines, to populate the filters."""
    return selection.filter_options(
        to_sales_view(join_order_masters(read_extracts(spark, data_dir)))
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with revenue, profit, discounts, document count, margin and average shipping days."""
    return kpis.kpi_overview(_load_selected_lines(spark, data_dir))


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the KPIs as display strings."""
    return kpis.formatted_kpis(_load_selected_lines(spark, data_dir))


def legacy_kpi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current KPIs with those from the legacy key lookup, to explain the change to report users."""
    members = find_members(read_extracts(spark, data_dir))
    return kpis.legacy_kpi_comparison(_load_sales_view(spark, data_dir), members)


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved request using its filters."""
    return requests.request_kpis(
        _load_sales_view(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
    )


def top_n_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-N breakdown for each saved request."""
    return requests.request_breakdowns(
        _load_sales_view(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
    )


def metric_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each of the four metrics by each of the nine dimensions, ranked in descending order."""
    return breakdowns.metric_by_dimension(_load_selected_lines(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by revenue, the default chart on the report page."""
    return breakdowns.top_breakdown(
        _load_selected_lines(spark, data_dir), "amount", "product_category"
    )


def top_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten materials by revenue, grouped by description and brand."""
    return breakdowns.top_materials(_load_selected_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by calendar month."""
    return breakdowns.monthly_trend(_load_selected_lines(spark, data_dir), "amount")


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum profit by calendar month."""
    return breakdowns.monthly_trend(_load_selected_lines(spark, data_dir), "profit")


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by revenue."""
    return breakdowns.revenue_by(
        _load_selected_lines(spark, data_dir), "customer_segment"
    )


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distribution channels by revenue."""
    return breakdowns.revenue_by(
        _load_selected_lines(spark, data_dir), "distribution_channel"
    )


def revenue_by_sales_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales organizations by revenue."""
    return breakdowns.revenue_by(
        _load_selected_lines(spark, data_dir), "sales_organization"
    )


def revenue_by_payment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment terms by revenue."""
    return breakdowns.revenue_by(_load_selected_lines(spark, data_dir), "payment_terms")


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average lead time and revenue per shipping mode."""
    return breakdowns.shipping_performance(_load_selected_lines(spark, data_dir))


def plant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, document count, quantity, revenue and average lead time per plant."""
    return breakdowns.plant_performance(_load_selected_lines(spark, data_dir))


def detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected lines, numbered in date order."""
    return detail.detail_records(_load_selected_lines(spark, data_dir))


def export_detail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the selected lines as CSV and return the exported rows."""
    view = to_sales_view(clean_lines(spark, data_dir, whole=True))
    return detail.export_detail(view, scratch_folder(spark, "export"))


def legacy_report_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full report page with the one from the legacy key lookup, to show the impact of migrating."""
    return pack.legacy_report_comparison(
        _load_sales_view(spark, data_dir), find_members(read_extracts(spark, data_dir))
    )
