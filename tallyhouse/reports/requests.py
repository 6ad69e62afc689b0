"""Evaluate a table of saved report requests in a single batch job.

Request filters depend only on a line's cube cell: its combination of year, category, segment and channel. Lines are
therefore pre-aggregated per cell, and requests are joined to cells rather than to individual lines.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    shiftleft,
    shiftright,
    size,
    try_divide,
    when,
)

from tallyhouse.functions.measures import margin_pct
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ranking import RANK, ranking_order, top_per_group
from tallyhouse.reports.breakdowns import subtotals_by_dimension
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
)
from tallyhouse.sources.scratch import materialize

_FILTER_LIST_COLUMNS = dict(
    zip(
        FILTER_COLUMNS,
        (
            "selected_years",
            "selected_categories",
            "selected_segments",
            "selected_channels",
        ),
    )
)


def _is_unset(list_col: str) -> Column:
    return isnull(list_col) | (size(list_col) == 0)


def match_requests(
    cells: DataFrame, requests: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Join each cell to every request whose four filters it satisfies. A null or empty list matches everything.

    The join key is the category, with null as a wildcard for requests that have no category filter.
    """
    category_list_col = _FILTER_LIST_COLUMNS["product_category"]
    wildcard = array(lit(None).cast("string"))
    request_keys = when(_is_unset(category_list_col), wildcard).otherwise(
        array_distinct(array_compact(category_list_col))
    )
    cell_keys = array_union(array("product_category"), wildcard)
    candidates = join_on(
        cells.withColumn("category", explode(cell_keys)),
        requests.withColumn("category", explode(request_keys)),
        ["category", *extra_join_keys],
    )
    predicates = (
        _is_unset(list_col) | array_contains(list_col, col(column))
        for column, list_col in _FILTER_LIST_COLUMNS.items()
    )
    return candidates.filter(reduce(and_, predicates)).drop("category")


def _document_counts(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the exact distinct document count per request.

    Each cell's matching requests are packed into bitmasks, 64 per word. A document's mask is the bitwise OR of its
    lines' masks, so one row is shuffled per document and word rather than per document and request.
    """
    request_bit = F.expr("shiftleft(1L, int(request_id & 63))")
    cell_masks = matches.groupBy(
        *FILTER_COLUMNS, shiftright("request_id", 6).alias("word")
    ).agg(bit_or(request_bit).alias("mask"))
    document_masks = (
        join_on(lines, cell_masks, FILTER_COLUMNS)
        .groupBy("sales_id", "word")
        .agg(bit_or("mask").alias("mask"))
    )
    return (
        document_masks.groupBy("word", "mask")
        .agg(count("sales_id").alias("documents"))
        .withColumn(
            "bit",
            explode(
                F.expr("filter(sequence(0, 63), place -> getbit(mask, place) = 1)")
            ),
        )
        .groupBy((shiftleft("word", 6) + col("bit")).alias("request_id"))
        .agg(F.sum("documents").alias("document_count"))
    )


def request_kpis(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the line count and KPIs for each request that matches at least one line."""
    lines = materialize(
        view.select(*FILTER_COLUMNS, "sales_id", *MONEY_KPIS.values(), "shipping_days")
    )
    additive_measures = {
        name: F.sum(column) for name, column in MONEY_KPIS.items()
    } | lead_time_sums()
    additive_measures["line_count"] = count("*")
    cells = lines.groupBy(*FILTER_COLUMNS).agg(
        *(expr.alias(name) for name, expr in additive_measures.items())
    )
    matches = materialize(
        match_requests(cells, requests).select("request_id", *cells.columns)
    )
    totals = matches.groupBy("request_id").agg(
        *(F.sum(name).alias(name) for name in additive_measures)
    )
    return (
        totals.join(_document_counts(lines, matches), "request_id")
        .withColumns(
            {
                "margin_pct": margin_pct(),
                "avg_shipping_days": try_divide("days", "dated_lines"),
            }
        )
        .select("request_id", "line_count", *KPIS)
    )


def request_breakdowns(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the top-N breakdown for each request using its dimension, metric and filters.

    Null settings fall back to their defaults. A request with an unknown label or out-of-range ``top_n`` yields no rows.
    """
    settings = requests.fillna(
        {
            "metric_name": DEFAULT_METRIC,
            "dimension_name": DEFAULT_DIMENSION,
            "top_n": DEFAULT_TOP_N,
        }
    ).filter(
        col("metric_name").isin(*METRICS) & col("top_n").between(MIN_TOP_N, MAX_TOP_N)
    )
    metric = coalesce(
        *(
            when(col("metric_name") == label, col(column))
            for label, column in METRICS.items()
        )
    )
    (requested_dimensions,) = (
        settings.filter(col("dimension_name").isin(*DIMENSIONS))
        .agg(collect_set("dimension_name"))
        .first()
    )
    label_cols = ["metric_name", "dimension_name", "dimension_value"]
    totals = (
        match_requests(
            subtotals_by_dimension(view, *FILTER_COLUMNS, wanted=requested_dimensions),
            settings,
            "dimension_name",
        )
        .groupBy("request_id", "top_n", *label_cols)
        .agg(F.sum(metric).alias("metric_value"))
    )
    ranked = top_per_group(
        totals,
        ["request_id"],
        ranking_order("metric_value", "dimension_value"),
        MAX_TOP_N,
    )
    return ranked.filter(col(RANK) <= col("top_n")).select(
        "request_id", RANK, *label_cols, "metric_value"
    )
