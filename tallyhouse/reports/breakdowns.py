"""Aggregations by dimension and by month. Lines with a null grouping key are excluded."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    rint,
)

from tallyhouse.functions.calendar import period_label
from tallyhouse.operators.ordering import number_rows, with_running_sums
from tallyhouse.operators.ranking import RANK, ranking_order, rank_summary, top_rows
from tallyhouse.reports.selection import DEFAULT_TOP_N, DIMENSIONS, METRICS
from tallyhouse.sources.scratch import materialize

MATERIAL_NAME = ("material_description", "brand")
MONTH = ("year", "month", "month_name")

# The nine dimensions in groups of three that are highly correlated or have low combined cardinality.
_DIMENSION_GROUPS = (
    ("product_category", "brand", "material_description"),
    ("customer_segment", "customer_country", "customer_city"),
    ("distribution_channel", "sales_organization", "payment_terms"),
)


def revenue_by(lines: DataFrame, dimension: str) -> DataFrame:
    """Rank the values of a dimension, such as segment, channel, organization or payment terms, by descending revenue."""
    totals = (
        lines.dropna(subset=dimension)
        .groupBy(dimension)
        .agg(F.sum("amount").alias("revenue"))
    )
    return rank_summary(totals, ranking_order("revenue", dimension))


def _rank_totals(
    totals: DataFrame, order_by: list[Column], top_n: int | None
) -> DataFrame:
    """Rank the totals and return the first ``top_n``, or all of them if ``top_n`` is None."""
    return (
        number_rows(totals, order_by, RANK)
        if top_n is None
        else top_rows(totals, order_by, top_n)
    )


def top_breakdown(
    lines: DataFrame, metric: str, dimension: str, top_n: int | None = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top values of the ``dimension`` column, ranked by the sum of the ``metric`` column."""
    totals = (
        lines.dropna(subset=dimension)
        .groupBy(dimension)
        .agg(F.sum(metric).alias(metric))
    )
    return _rank_totals(totals, ranking_order(metric, dimension), top_n)


def top_materials(lines: DataFrame, top_n: int | None = DEFAULT_TOP_N) -> DataFrame:
    """Return the top materials by revenue. IDs with the same description and brand count as one material."""
    totals = (
        lines.dropna(subset=MATERIAL_NAME)
        .groupBy(*MATERIAL_NAME)
        .agg(F.sum("amount").alias("revenue"))
    )
    ranked = _rank_totals(totals, ranking_order("revenue", *MATERIAL_NAME), top_n)
    return ranked.select("rank_no", *MATERIAL_NAME, "revenue")


def subtotals_by_dimension(
    lines: DataFrame, *extra_keys: str, wanted: Collection[str] = tuple(DIMENSIONS)
) -> DataFrame:
    """Return partial sums of all metrics, to be aggregated by ``dimension_name`` and ``dimension_value``.

    Each line is aggregated once per dimension group rather than once per dimension, and only for the groups that
    contain a ``wanted`` dimension label.
    """
    requested_cols = {DIMENSIONS.get(label) for label in wanted}
    group_ids = [
        group_id
        for group_id, group in enumerate(_DIMENSION_GROUPS)
        if requested_cols.intersection(group)
    ] or [0]
    stack_args = ", ".join(
        f"{group_id}, {', '.join(_DIMENSION_GROUPS[group_id])}"
        for group_id in group_ids
    )
    grain = ["family", "first", "second", "third"]
    subtotals = (
        lines.selectExpr(
            *extra_keys,
            *METRICS.values(),
            f"stack({len(group_ids)}, {stack_args}) AS ({', '.join(grain)})",
        )
        .groupBy(*extra_keys, *grain)
        .agg(*(F.sum(column).alias(column) for column in METRICS.values()))
    )
    label_by_column = {column: label for label, column in DIMENSIONS.items()}
    labels = lit(
        [[label_by_column[column] for column in group] for group in _DIMENSION_GROUPS]
    )
    exploded = subtotals.select(
        "*", posexplode(array(*grain[1:])).alias("place", "dimension_value")
    )
    labelled = exploded.withColumn(
        "dimension_name", labels[col("family")][col("place")]
    )
    return labelled.dropna(subset="dimension_value").drop("place", *grain)


def metric_by_dimension(lines: DataFrame) -> DataFrame:
    """Rank all values of every dimension by every metric. Material and city cardinality is too high for a single task."""
    dimension_cols = ["dimension_name", "dimension_value"]
    sums = (F.sum(column).alias(column) for column in METRICS.values())
    totals = materialize(
        subtotals_by_dimension(lines).groupBy(*dimension_cols).agg(*sums)
    )
    labelled = totals.withColumnsRenamed(
        {column: label for label, column in METRICS.items()}
    )
    unpivoted = labelled.unpivot(
        dimension_cols, list(METRICS), "metric_name", "metric_value"
    )
    partition_cols = ["metric_name", "dimension_name"]
    ranked = with_running_sums(
        unpivoted,
        partition_cols,
        ranking_order("metric_value", "dimension_value"),
        rank_no=lit(1),
    )
    return ranked.select(*partition_cols, "dimension_value", "metric_value", "rank_no")


def monthly_trend(lines: DataFrame, metric: str) -> DataFrame:
    """Sum ``metric`` for each month that has lines, in chronological order, with a period label for charts."""
    monthly_totals = (
        lines.dropna(subset=MONTH).groupBy(*MONTH).agg(F.sum(metric).alias(metric))
    )
    return monthly_totals.withColumn("period", period_label()).orderBy("year", "month")


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Return average shipping days (to one decimal) and revenue per shipping mode, ranked by descending revenue."""
    mode_stats = (
        lines.dropna(subset="shipping_mode")
        .groupBy("shipping_mode")
        .agg(
            (rint(avg("shipping_days") * 10) / 10).alias("avg_shipping_days"),
            F.sum("amount").alias("revenue"),
        )
    )
    return rank_summary(mode_stats, ranking_order("revenue", "shipping_mode"))


def plant_performance(lines: DataFrame) -> DataFrame:
    """Rank plants by descending revenue, with line and document counts, quantity and average shipping days."""
    plant_stats = (
        lines.dropna(subset="plant")
        .groupBy("plant")
        .agg(
            count("*").alias("line_count"),
            count_distinct("sales_id").alias("document_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("revenue"),
            avg("shipping_days").alias("avg_shipping_days"),
        )
    )
    return rank_summary(plant_stats, ranking_order("revenue", "plant"))
