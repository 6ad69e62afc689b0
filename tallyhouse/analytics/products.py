"""ABC classification and market basket analysis of materials."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, size, try_divide, when

from tallyhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordering import (
    WindowAggregate,
    aggregate_preceding,
    sort_into_blocks,
)
from tallyhouse.operators.ranking import RANK, ranking_order
from tallyhouse.sources.scratch import materialize

_CLASS_A_SHARE, _CLASS_B_SHARE = 0.8, 0.95


def material_abc(lines: DataFrame) -> DataFrame:
    """Rank materials by revenue and classify them by cumulative share: A up to 80%, B up to 95% and C for the rest.

    A material that crosses a threshold keeps the higher class. If total revenue is zero, all materials are class C.
    """
    valid_lines = lines.dropna(subset="material_id")
    material_revenue = materialize(
        valid_lines.groupBy("material_id").agg(F.sum("amount").alias("revenue"))
    )
    total_revenue = lit(material_revenue.agg(F.sum("revenue")).first()[0])
    blocks = sort_into_blocks(material_revenue, ranking_order("revenue", "material_id"))
    ranked = aggregate_preceding(
        blocks,
        [],
        ahead=WindowAggregate(F.sum, lit(1)),
        revenue_ahead=WindowAggregate(F.sum, col("revenue")),
    )
    preceding_share = try_divide("revenue_ahead", total_revenue)
    abc_class = (
        when(preceding_share < _CLASS_A_SHARE, "A")
        .when(preceding_share < _CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.fillna(0, ["ahead", "revenue_ahead"]).select(
        "material_id",
        "revenue",
        (col("ahead") + 1).alias(RANK),
        try_divide(col("revenue_ahead") + col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def build_baskets(orders: DataFrame) -> DataFrame:
    """Materialize distinct pairs of sales document (``basket``) and material (``item``) for reuse."""
    return materialize(
        orders.selectExpr("sales_document AS basket", "material_id AS item")
        .distinct()
        .dropna()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.agg(count_distinct("basket")).first()[0]


def material_pairs(orders: DataFrame, min_documents: int = 3) -> DataFrame:
    """Find material pairs that co-occur in at least ``min_documents`` documents, with their support and lift."""
    basket_items = build_baskets(orders)
    total_documents = lit(float(_count_baskets(basket_items)))
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_documents).toDF(
        "material_a", "material_b", "pair_documents"
    )
    for suffix in "ab":
        pairs = join_on(
            pairs,
            item_counts.toDF(f"material_{suffix}", f"documents_{suffix}"),
            [f"material_{suffix}"],
        )
    pair_documents = col("pair_documents")
    return pairs.withColumns(
        {
            "support": pair_documents / total_documents,
            "lift": pair_documents
            * total_documents
            / (col("documents_a").cast("double") * col("documents_b")),
        }
    )


def frequent_material_sets(
    orders: DataFrame, min_documents: int = 5, inverse_min_support: int = 1000
) -> DataFrame:
    """Find itemsets of 2+ materials in at least ``min_documents`` documents with support >= 1 / ``inverse_min_support``."""
    basket_items = build_baskets(orders)
    total_documents = _count_baskets(basket_items)
    itemsets = find_frequent_itemsets(
        basket_items,
        max(min_documents, math.ceil(total_documents / inverse_min_support)),
    )
    return itemsets.select(
        col("items").alias("material_ids"),
        size("items").alias("set_size"),
        col("count").alias("document_count"),
        (col("count") / total_documents).alias("support"),
    )
