"""Frequent itemset mining with exact support counts for baskets of any size.

Both public functions expect a materialized DataFrame of distinct (``basket``, ``item``) rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.scratch import materialize

# For pair generation, baskets larger than this are split into chunks of roughly this size.
CHUNK_SIZE = 200

_PAIR_KEY = ["item_a", "item_b"]
_MEMBER_KEY = ["basket", "item"]


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate the item pairs in each basket. A pair is flagged ``exposed`` if both of its items are."""
    flagged_item = struct("item", isnotnull("exposed").alias("exposed"))
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list(flagged_item)).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("place", "a"))
    pairs = exploded.select(
        "a", explode(F.slice("items", col("place") + 2, size("items"))).alias("b")
    )
    return pairs.selectExpr(
        "a.item AS item_a", "b.item AS item_b", "a.exposed AND b.exposed AS exposed"
    )


def _generate_large_basket_pairs(basket_items: DataFrame, piece_size: int) -> DataFrame:
    """Generate item pairs by self-joining chunks of each basket, distributing one basket across many tasks."""
    chunks = (
        basket_items.withColumn("pieces", ceil(col("size") / piece_size))
        .groupBy("basket", "pieces", pmod(xxhash64("item"), "pieces").alias("piece"))
        .agg(collect_list("item").alias("items"))
    )
    chunk_pairs = join_on(
        chunks.withColumn("other", explode(sequence("piece", col("pieces") - 1))),
        chunks.select(
            "basket", col("piece").alias("other"), col("items").alias("other_items")
        ),
        ["basket", "other"],
    ).repartition(
        basket_items.sparkSession.sparkContext.defaultParallelism,
        "basket",
        "piece",
        "other",
    )
    pairs = chunk_pairs.withColumn("one", explode("items")).withColumn(
        "two", explode("other_items")
    )
    return pairs.filter("piece < other OR one < two").select(
        least("one", "two"), greatest("one", "two")
    )


def _count_deferred_baskets(
    pairs: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Count, for each pair, the baskets that contain both items and were deferred for at least one of them."""
    directed_pairs = pairs.selectExpr(
        *_PAIR_KEY, "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)"
    )
    lookups = join_on(directed_pairs, deferred, ["item"]).select(
        *_PAIR_KEY, "basket", col("partner").alias("item")
    )
    matches = join_on(
        lookups, basket_items.select(*_MEMBER_KEY), _MEMBER_KEY, "left_semi"
    )
    return matches.groupBy(*_PAIR_KEY).agg(count_distinct("basket").alias("looked_up"))


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that occur in at least ``min_support`` baskets, with their ``count``.

    A very large basket would produce a quadratic number of pairs, nearly all infrequent. A frequent pair is still
    generated if each item defers fewer than ``min_support`` of its baskets: the prefix filter of Chaudhuri et al.
    (2006). Each item's largest baskets are therefore skipped during candidate generation and only used to count
    candidates found elsewhere. A candidate below the threshold is kept for that step only if both of its items
    occur in a large basket (the ``exposed`` flag).
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > piece_size))
    large_basket_items = materialize(join_on(basket_items, large_baskets, ["basket"]))
    max_deferred = min((min_support + 1) // 2, min_support - 1, 1000)
    deferred = top_per_group(
        large_basket_items, ["item"], [desc("size"), "basket"], max_deferred
    ).select(*_MEMBER_KEY)

    item_flags = materialize(
        large_basket_items.select("item", lit(True).alias("exposed")).distinct()
    )
    small_basket_items = join_on(
        join_on(basket_items, large_baskets.drop("size"), ["basket"], "left_anti"),
        item_flags,
        ["item"],
        "left",
    )
    large_basket_pairs = _generate_large_basket_pairs(
        join_on(large_basket_items, deferred, _MEMBER_KEY, "left_anti"), piece_size
    )
    pairs = _generate_small_basket_pairs(small_basket_items).union(
        large_basket_pairs.withColumn("exposed", lit(True))
    )
    support_upper_bound = col("count") + when(col("exposed"), max_deferred).otherwise(0)
    candidates = materialize(
        pairs.groupBy(*_PAIR_KEY, "exposed")
        .count()
        .filter(support_upper_bound >= min_support)
    )
    joined = candidates.join(
        _count_deferred_baskets(
            candidates.filter("exposed"), deferred, large_basket_items
        ),
        _PAIR_KEY,
        "left",
    )
    pair_counts = joined.select(
        *_PAIR_KEY, (col("count") + coalesce("looked_up", lit(0))).alias("count")
    )
    return pair_counts.filter(col("count") >= min_support)


def _generate_candidate_itemsets(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset with an item that forms a frequent pair with its last item.

    A candidate is kept only if replacing that last item with the new one also gives a frequent itemset.
    """
    extended = join_on(
        itemsets.select("items", element_at("items", -1).alias("item_a")),
        pairs.drop("count"),
        ["item_a"],
    )
    sibling = array_append(F.slice("items", 1, size("items") - 1), col("item_b"))
    frequent_itemsets = itemsets.select(col("items").alias("sibling"))
    candidates = join_on(
        extended.withColumn("sibling", sibling),
        frequent_itemsets,
        ["sibling"],
        "left_semi",
    )
    return candidates.select(array_append("items", col("item_b")).alias("items"))


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the sorted ``items`` and ``count`` of each itemset of size 2+ in at least ``min_support`` baskets.

    Itemsets grow by one item per pass, as in Apriori. A candidate is checked only against baskets containing its
    rarest item, and basket subsets are never enumerated. Baskets are pruned to the items in frequent pairs, so a
    threshold set as a fraction of all baskets bounds their length regardless of data size.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    # Put the count first so that items sort by ascending frequency.
    item_with_count = struct("count", "item").alias("item")
    frequent_basket_items = materialize(
        join_on(basket_items, frequent_items, ["item"]).select(
            "basket", item_with_count
        )
    )
    pairs = materialize(
        find_frequent_pairs(frequent_basket_items, min_support, piece_size)
    )
    paired_items = pairs.select(explode(array(*_PAIR_KEY)).alias("item"))
    baskets = materialize(
        join_on(frequent_basket_items, paired_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item.item")).alias("content"))
        .filter(size("content") > 2)
        .groupBy("content")
        .agg(count("*").alias("copies"))
    )
    levels = [pairs.select(array(*_PAIR_KEY).alias("items"), "count")]
    while not levels[-1].isEmpty():
        candidates = _generate_candidate_itemsets(levels[-1], pairs).withColumn(
            "rarest", col("items")[0]["item"]
        )
        joined = join_on(
            baskets.withColumn("rarest", explode("content")), candidates, ["rarest"]
        )
        matches = joined.filter(
            forall("items", lambda x: array_contains("content", x["item"]))
        )
        itemset_counts = matches.groupBy("items").agg(F.sum("copies").alias("count"))
        levels.append(materialize(itemset_counts.filter(col("count") >= min_support)))
    return reduce(DataFrame.union, levels).select(
        sort_array("items.item").alias("items"), "count"
    )
