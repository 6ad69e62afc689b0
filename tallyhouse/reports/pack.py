"""Build the full report page from the stored star schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.measures import margin_pct
from tallyhouse.operators.grouping import in_grand_total, summaries
from tallyhouse.operators.ranking import RANK, rank_summary
from tallyhouse.plans.dimensions import Members
from tallyhouse.plans.legacy import build_legacy_lines
from tallyhouse.plans.lines import MASTERS
from tallyhouse.plans.star import DIMENSION_KEYS, StarSchema, load_star
from tallyhouse.plans.view import sales_view
from tallyhouse.reports import breakdowns
from tallyhouse.reports.kpis import KPIS, MONEY_KPIS, lead_time_sums
from tallyhouse.reports.selection import (
    DEFAULT_DIMENSION,
    DEFAULT_METRIC,
    DEFAULT_TOP_N,
    DIMENSIONS,
    FILTER_COLUMNS,
    MAX_TOP_N,
    METRICS,
    MIN_TOP_N,
    Selection,
)
from tallyhouse.schemas import FACT_LINE_KEY
from tallyhouse.session import in_parallel
from tallyhouse.sources.scratch import COMPRESSION, materialize

_REVENUE_RANKINGS = {
    "revenue_by_segment": "customer_segment",
    "revenue_by_channel": "distribution_channel",
    "revenue_by_sales_org": "sales_organization",
    "revenue_by_payment_terms": "payment_terms",
}
# Columns required by every page, regardless of its metric and dimension.
_PAGE_COLUMNS = (
    *FILTER_COLUMNS,
    *_REVENUE_RANKINGS.values(),
    *breakdowns.MONTH,
    *breakdowns.MATERIAL_NAME,
    *MONEY_KPIS.values(),
    "shipping_mode",
    "shipping_days",
)


def _build_section(
    name: str, report: DataFrame, label_col: str, value_col: str, *extra_cols: str
) -> DataFrame:
    return report.select(
        lit(name).alias("report_name"),
        col(RANK).alias("row_no"),
        col(label_col).alias("label"),
        col(value_col).alias("metric_value"),
        *extra_cols,
    )


def _build_kpi_section(grand_total: DataFrame) -> DataFrame:
    def build_kpi_struct(rank: int, kpi: str) -> Column:
        return struct(
            lit(rank).alias(RANK),
            lit(kpi).alias("kpi"),
            col(kpi).cast("double").alias("value"),
        )

    kpi_rows = inline(
        array(*(build_kpi_struct(rank, kpi) for rank, kpi in enumerate(KPIS, start=1)))
    )
    money_exprs = {name: zeroifnull(column) for name, column in MONEY_KPIS.items()}
    ratio_exprs = {
        "margin_pct": margin_pct(),
        "avg_shipping_days": try_divide("days", "dated_lines"),
    }
    kpis = (
        grand_total.filter("document_count > 0")
        .withColumns(money_exprs)
        .withColumns(ratio_exprs)
    )
    return _build_section("kpi_overview", kpis.select(kpi_rows), "kpi", "value")


def build_report_page(
    lines: DataFrame,
    metric: str = DEFAULT_METRIC,
    dimension: str = DEFAULT_DIMENSION,
    top_n: int | None = DEFAULT_TOP_N,
    copies: Column | int = 1,
) -> DataFrame:
    """Build all reports for the given lines and union them into one DataFrame. Empty input yields no rows.

    Each line is weighted by ``copies``. If ``top_n`` is None, the rankings are not truncated.

    The lines are scanned once to compute the aggregates that feed every report. Only the grand total counts
    distinct documents, so the other grouping sets are reduced by partial aggregation before the shuffle.
    """
    if metric not in METRICS or dimension not in DIMENSIONS:
        raise ValueError(
            f"choose a metric from {list(METRICS)} and a dimension from {list(DIMENSIONS)}"
        )
    if top_n is not None and not MIN_TOP_N <= top_n <= MAX_TOP_N:
        raise ValueError(f"top lists hold {MIN_TOP_N} to {MAX_TOP_N} rows, not {top_n}")
    metric_col = METRICS[metric]
    dimension_col = DIMENSIONS[dimension]
    # Low-cardinality columns share a grouping set, so each line is aggregated five times rather than once per report.
    grouping_sets = {
        "total": [],
        "codes": list(_REVENUE_RANKINGS.values()),
        "months": [*breakdowns.MONTH, "shipping_mode"],
        "breakdown": [dimension_col],
        "materials": breakdowns.MATERIAL_NAME,
    }
    sums = {
        name: F.sum(col(name) * copies) for name in (*MONEY_KPIS.values(), metric_col)
    } | lead_time_sums(copies)
    document_count = count_distinct(
        when(in_grand_total(grouping_sets), col("sales_id"))
    ).alias("document_count")
    aggregates = summaries(
        lines,
        grouping_sets,
        document_count,
        *(expr.alias(name) for name, expr in sums.items()),
    )

    def build_trend_section(name: str, column: str) -> DataFrame:
        monthly_totals = rank_summary(
            breakdowns.monthly_trend(aggregates["months"], column), ["year", "month"]
        )
        return _build_section(name, monthly_totals, "period", column)

    breakdown = breakdowns.top_breakdown(
        aggregates["breakdown"], metric_col, dimension_col, top_n
    )
    materials = breakdowns.top_materials(aggregates["materials"], top_n)
    mode_aggs = F.expr("sum(amount) AS amount"), F.expr(
        "sum(days) / sum(dated_lines) AS shipping_days"
    )
    mode_stats = breakdowns.shipping_performance(
        aggregates["months"].groupBy("shipping_mode").agg(*mode_aggs)
    )
    sections = [
        _build_kpi_section(aggregates["total"]),
        _build_section("breakdown", breakdown, dimension_col, metric_col),
        _build_section(
            "top_materials", materials, "material_description", "revenue", "brand"
        ),
        build_trend_section("monthly_revenue", "amount"),
        build_trend_section("monthly_profit", "profit"),
        _build_section(
            "shipping_performance",
            mode_stats,
            "shipping_mode",
            "revenue",
            "avg_shipping_days",
        ),
    ]
    for name, group_col in _REVENUE_RANKINGS.items():
        sections.append(
            _build_section(
                name,
                breakdowns.revenue_by(aggregates["codes"], group_col),
                group_col,
                "revenue",
            )
        )
    page = reduce(
        lambda acc, section: acc.unionByName(section, allowMissingColumns=True),
        sections,
    )
    return page.select(
        "report_name", "row_no", "label", "brand", "metric_value", "avg_shipping_days"
    )


def report_pack(
    spark: SparkSession,
    star_folder: str,
    selection: Selection = Selection(),
    metric: str = DEFAULT_METRIC,
    dimension: str = DEFAULT_DIMENSION,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Build the report page for the selected lines of the star schema in ``star_folder``.

    The tables are first pruned to the selected years and required columns. The fact table is then joined to all three
    dimensions after a single shuffle, which also co-locates each document's lines for the distinct count.
    """
    required_cols = {
        *FACT_LINE_KEY,
        *DIMENSION_KEYS.values(),
        *_PAGE_COLUMNS,
        METRICS.get(metric),
        DIMENSIONS.get(dimension),
    }
    star = StarSchema(
        *(
            table.drop(*set(table.columns) - required_cols)
            for table in load_star(spark, star_folder)
        )
    )
    view = sales_view(
        star._replace(fact_sales=selection.in_years(star.fact_sales)), whole=True
    )
    return build_report_page(selection.apply(view), metric, dimension, top_n)


def legacy_report_comparison(view: DataFrame, members: Members) -> DataFrame:
    """Compare the default report page, with full rankings, to the one produced by the legacy key lookup on ``members``.

    Each side applies the default selection to its own attributes. A row missing from one side has nulls for that side.
    """
    id_cols = (master.id for master in MASTERS)
    attribute_cols = (
        *_REVENUE_RANKINGS.values(),
        *breakdowns.MONTH,
        *breakdowns.MATERIAL_NAME,
        "product_category",
    )
    lines = view.select(
        "sales_id",
        *id_cols,
        *attribute_cols,
        *MONEY_KPIS.values(),
        "shipping_mode",
        "shipping_days",
    )
    lines = materialize(lines, compression=COMPRESSION)
    sides = {
        "true": (lines, 1),
        "legacy": (build_legacy_lines(lines, members), col("copies")),
    }

    def build_side_page(side: str) -> DataFrame:
        side_lines, weight = sides[side]
        return build_report_page(
            Selection().apply(side_lines), top_n=None, copies=weight
        ).withColumn("side", lit(side))

    compared_cols = {
        "value": "metric_value",
        "row_no": "row_no",
        "shipping_days": "avg_shipping_days",
    }
    pivot_exprs = (
        F.max(when(col("side") == side, col(column))).alias(f"{side}_{name}")
        for name, column in compared_cols.items()
        for side in sides
    )
    pages = reduce(
        DataFrame.union, in_parallel(view.sparkSession, build_side_page, sides)
    )
    return pages.groupBy("report_name", "label", "brand").agg(*pivot_exprs)
