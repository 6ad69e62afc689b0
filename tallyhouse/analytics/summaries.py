"""Pre-aggregated summary tables that let reports avoid scanning the order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    grouping_id,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.reports.selection import FILTER_COLUMNS
from tallyhouse.sources.scratch import materialize

_CUBE_SUMS = {
    "revenue": "amount",
    "profit": "profit",
    "quantity": "order_quantity",
    "discount_amount": "discount_amount",
}
_HIERARCHY = ("division", "product_category", "material_group", "material_id")


def _cube_grouping_keys(cell: Column) -> Column:
    """Expand a cube cell (a struct of the four filter columns) into its keys for all 16 grouping sets."""
    column_bits = dict(zip(FILTER_COLUMNS, (8, 4, 2, 1)))

    def build_grouping_key(mask: Column) -> Column:
        key_columns = (
            when(mask.bitwiseAND(bit) == 0, cell[column]).alias(column)
            for column, bit in column_bits.items()
        )
        return struct(mask.alias("grouping_mask"), *key_columns)

    return transform(sequence(lit(0), lit(15)), build_grouping_key)


def sales_cube(lines: DataFrame) -> DataFrame:
    """Build a cube of line counts, exact document counts and all metrics over year, category, segment and channel.

    ``grouping_mask`` flags rolled-up columns with the bit values 8, 4, 2 and 1, distinguishing subtotals from nulls
    in the data. A plain cube would shuffle every document once per group, so documents with the same set of cells
    are pre-aggregated. The size of each set is bounded by the number of cells at the cube's finest grain.
    """
    cell = struct(*FILTER_COLUMNS).alias("cell")
    lines_with_year = lines.withColumn("year", year("order_date"))
    projected_lines = materialize(
        lines_with_year.select(cell, "sales_document", *_CUBE_SUMS.values())
    )
    sum_exprs = (F.sum(column).alias(name) for name, column in _CUBE_SUMS.items())
    cell_totals = projected_lines.groupBy("cell").agg(
        count("*").alias("line_count"), *sum_exprs
    )
    document_counts = (
        projected_lines.groupBy("sales_document")
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("document_count"))
    )
    return (
        cell_totals.withColumn("cells", array("cell"))
        .unionByName(document_counts, allowMissingColumns=True)
        .select(
            "*",
            inline(array_distinct(flatten(transform("cells", _cube_grouping_keys)))),
        )
        .groupBy("grouping_mask", *FILTER_COLUMNS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "document_count", *_CUBE_SUMS)
            )
        )
    )


def product_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line count and revenue from material (depth 4) to grand total (depth 0), with share of parent revenue."""
    leaves = lines.groupBy(*_HIERARCHY).agg(
        count("*").alias("line_count"), F.sum("amount").alias("revenue")
    )
    depth = (len(_HIERARCHY) - bit_count(grouping_id())).alias("depth")
    sum_exprs = (F.sum(name).alias(name) for name in ("line_count", "revenue"))
    nodes = materialize(leaves.rollup(*_HIERARCHY).agg(depth, *sum_exprs))

    def build_path(length: Column) -> Column:
        return when(length >= 0, F.slice(array(*_HIERARCHY), 1, length)).alias("path")

    inner_nodes = nodes.filter(col("depth") < len(_HIERARCHY))
    parents = inner_nodes.select(
        build_path(col("depth")), col("revenue").alias("whole")
    )
    return join_on(
        nodes.select("*", build_path(col("depth") - 1)), parents, ["path"], "left"
    ).select(
        "depth",
        *_HIERARCHY,
        "line_count",
        "revenue",
        try_divide("revenue", "whole").alias("parent_share"),
    )


def country_quarter_pivot(lines: DataFrame) -> DataFrame:
    """Pivot revenue by quarter for each country, category and year. Quarters with no lines are null."""
    group_keys = ["customer_country", "product_category"]
    quarterly_sums = (
        F.sum(when(F.quarter("order_date") == quarter, col("amount"))).alias(
            f"q{quarter}_revenue"
        )
        for quarter in (1, 2, 3, 4)
    )
    grouped = lines.dropna(subset=group_keys).groupBy(
        *group_keys, year("order_date").alias("year")
    )
    return grouped.agg(*quarterly_sums, F.sum("amount").alias("year_revenue"))


def document_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per sales document, with its dates, counts and totals."""
    return lines.groupBy("sales_document").agg(
        F.min("order_date").alias("order_date"),
        count("*").alias("line_count"),
        count_distinct("material_id").alias("material_count"),
        count_distinct("plant").alias("plant_count"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("amount").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.max("requested_delivery_date").alias("last_delivery_date"),
        bool_and(col("requested_delivery_date").isNotNull()).alias("fully_scheduled"),
    )
