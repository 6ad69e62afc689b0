"""Material recommendations for each customer."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.analytics.products import build_baskets
from tallyhouse.functions.measures import round_for_comparison
from tallyhouse.operators.itemsets import find_frequent_pairs
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.ranking import RANK, top_per_group
from tallyhouse.session import in_parallel
from tallyhouse.sources.scratch import materialize

_RECOMMENDATION_KEY = ["sold_to_customer", "material_id"]

# This many bestsellers give nearly every customer enough unpurchased candidates. For the rest, the search goes deeper.
_BESTSELLER_COUNT = 100
_RANKS_PER_ROW = 10_000


def _mine_association_rules(
    orders: DataFrame, min_documents: int, min_confidence: float
) -> DataFrame:
    """Return rules ``material_id`` -> ``companion``. Confidence is the share of the material's documents with both."""
    baskets = build_baskets(orders)
    stack_expr = "stack(2, item_a, item_b, item_b, item_a) AS (material_id, companion)"
    support = baskets.groupBy(col("item").alias("material_id")).agg(
        F.count("*").alias("documents")
    )
    pairs = join_on(
        find_frequent_pairs(baskets, min_documents).selectExpr(stack_expr, "count"),
        support,
        ["material_id"],
    )
    # Smooth the denominator by two so that low-support rules do not get full confidence.
    rules = pairs.select(
        "material_id",
        "companion",
        (col("count") / (col("documents") + 2)).alias("confidence"),
    )
    return rules.filter(col("confidence") >= min_confidence)


def _count_purchases(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*_RECOMMENDATION_KEY).agg(
        count_distinct("sales_document").alias("documents")
    )


def _recommend_bestsellers(purchases: DataFrame, count: int) -> DataFrame:
    """Return enough bestsellers per customer to include ``count`` unpurchased ones, with negative fallback scores."""
    popularity = purchases.groupBy("material_id").count()
    ranks = number_rows(popularity, [desc("count"), "material_id"], "place").drop(
        "count"
    )
    ranks_needed = count_if(col("place") <= _BESTSELLER_COUNT) + count
    max_rank = when(ranks_needed <= _BESTSELLER_COUNT, ranks_needed).otherwise(
        F.count("*") + count
    )
    customers = (
        join_on(purchases, ranks, ["material_id"])
        .groupBy("sold_to_customer")
        .agg(max_rank.alias("reach"))
    )
    # A customer that has ordered nearly everything needs a long rank range, so split it across tasks to avoid skew.
    rank_ranges = customers.withColumn(
        "first", explode(sequence(lit(1), "reach", lit(_RANKS_PER_ROW)))
    )
    rank = explode(sequence("first", least("reach", col("first") + _RANKS_PER_ROW - 1)))
    candidates = rank_ranges.repartition("sold_to_customer", "first").select(
        "sold_to_customer", rank.alias("place")
    )
    return join_on(candidates, ranks, ["place"]).select(
        *_RECOMMENDATION_KEY, (-col("place")).cast("double").alias("fallback")
    )


def recommend_materials(
    orders: DataFrame,
    cutoff: date,
    count: int = 5,
    min_documents: int = 3,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Recommend the top ``count`` materials that each customer did not order before ``cutoff``.

    A material's score is the summed confidence of association rules from the customer's purchased materials, weighted
    by how often the customer orders those. A rule needs at least ``min_documents`` documents with both materials and
    a confidence of at least ``min_confidence``. Bestsellers fill any remaining slots.
    """
    history = materialize(
        orders.filter(col("order_date") < cutoff)
        .select(*_RECOMMENDATION_KEY, "sales_document")
        .dropna()
    )
    steps = _count_purchases, partial(
        _mine_association_rules,
        min_documents=min_documents,
        min_confidence=min_confidence,
    )
    purchases, rules = in_parallel(
        orders.sparkSession, lambda step: materialize(step(history)), steps
    )
    rule_scores = join_on(purchases, rules, ["material_id"]).select(
        "sold_to_customer",
        col("companion").alias("material_id"),
        (col("documents") * col("confidence")).alias("vote"),
    )
    candidates = (
        rule_scores.unionByName(
            _recommend_bestsellers(purchases, count), allowMissingColumns=True
        )
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy(*_RECOMMENDATION_KEY)
        .agg(
            coalesce(round_for_comparison(F.sum("vote")), F.max("fallback")).alias(
                "score"
            ),
            F.max("documents").alias("owned"),
        )
        .filter(isnull("owned"))
    )
    recommendations = top_per_group(
        candidates, ["sold_to_customer"], [desc("score"), "material_id"], count
    )
    return recommendations.select("sold_to_customer", RANK, "material_id", "score")
