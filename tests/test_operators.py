"""Tests comparing the generic operators with brute-force results on random, skewed data."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tallyhouse.operators import ordering
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import summaries
from tallyhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.near_match import find_one_edit_links
from tallyhouse.operators.percentiles import (
    compute_lower_medians,
    compute_quantile_boundaries,
)
from tests.support import values


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


@pytest.fixture
def skewed():
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 12 + ["a", "b", "z", None]), step, rng.randrange(50))
        for step in range(400)
    ]
    return rng.sample(rows, len(rows))


def group_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


@pytest.mark.usefixtures("many_partitions")
class TestOrdering:
    def test_rows_are_numbered_without_gaps(self, spark, skewed):
        numbered = ordering.number_rows(
            make_df(spark, skewed, "key", "step", "value"),
            [desc("step")],
            "no",
            first=5,
        )
        assert values(numbered, "step", "no") == Counter(
            (step, 404 - step) for step in range(400)
        )

    def test_number_rows_handles_empty_input(self, spark):
        assert ordering.number_rows(spark.range(0), ["id"], "no").collect() == []

    def test_ties_share_a_rank(self, spark, skewed):
        ranked = ordering.rank_rows(
            make_df(spark, skewed, "key", "step", "value"), ["value"], "no"
        )
        sorted_values = sorted(value for _, _, value in skewed)
        assert values(ranked, "value", "no") == Counter(
            (value, sorted_values.index(value) + 1) for value in sorted_values
        )

    def test_hot_key_is_split_into_blocks(self, spark, skewed):
        blocks = ordering.sort_into_blocks(
            make_df(spark, skewed, "key", "step", "value"), ["key", "step"]
        )
        assert max(values(blocks, ordering.BLOCK).values()) < len(skewed) / 4

    def test_hot_key_is_sorted_across_partitions(self, spark, skewed):
        sorted_df = ordering.sort_balanced(
            make_df(spark, skewed, "key", "step", "value").dropna(), ["key"]
        )
        keys, partition_ids = zip(
            *sorted_df.select("key", spark_partition_id()).collect()
        )
        assert list(keys) == sorted(keys)
        assert max(Counter(partition_ids).values()) < len(skewed) / 4

    def test_running_sums_continue_across_blocks(self, spark, skewed):
        df = make_df(spark, skewed, "key", "step", "value")
        expected = Counter(
            (*row, running_sum)
            for group in group_rows(skewed).values()
            for row, running_sum in zip(
                group, accumulate(value for _, _, value in group)
            )
        )
        assert (
            values(
                ordering.with_running_sums(df, ["key"], ["step"], so_far=col("value"))
            )
            == expected
        )

    def test_aggregate_following_skips_empty_blocks(self, spark, skewed):
        blocks = ordering.sort_into_blocks(
            make_df(spark, skewed, "key", "step", "value"), ["key", "step"]
        )
        next_step = ordering.WindowAggregate(F.min, col("step"))
        result = ordering.aggregate_following(
            blocks.filter("step NOT BETWEEN 50 AND 300"), ["key"], following=next_step
        )
        groups = group_rows(row for row in skewed if not 50 <= row[1] <= 300).values()
        group_steps = [[step for _, step, _ in group] for group in groups]
        assert values(result, "step", "following") == Counter(
            p for steps in group_steps for p in zip(steps, [*steps[1:], None])
        )

    def test_quantile_boundaries(self, spark, skewed):
        boundaries = compute_quantile_boundaries(
            make_df(spark, skewed, "key", "step", "value"), -col("step"), parts=3
        )
        assert boundaries == [-266, -133]

    def test_lower_medians(self, spark, skewed):
        groups = {
            key: sorted(value for _, _, value in group)
            for key, group in group_rows(skewed).items()
        }
        expected = Counter(
            (key, group[(len(group) - 1) // 2], len(group))
            for key, group in groups.items()
        )
        assert (
            values(
                compute_lower_medians(
                    make_df(spark, skewed, "key", "step", "value"), ["key"], "value"
                )
            )
            == expected
        )


def test_summaries_equal_separate_aggregations(spark, skewed):
    df = make_df(spark, skewed, "key", "step", "value")
    grains = {"keys": ["key"], "keys again": ["key"], "both": ["value", "key"]}
    for name, summary in summaries(df, grains, F.sum("step").alias("step")).items():
        assert values(summary) == values(df.groupBy(*grains[name]).agg(F.sum("step")))


def component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 300))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    expected = Counter(
        (node, root)
        for node, root in component_roots(range(400), edges).items()
        if node != root
    )
    assert values(connected_components(make_df(spark, edges, "a", "b"))) == expected


def within_one_edit(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) <= 1
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_one_edit_links_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(4)
    alphabet = "ab\xe9\N{WRENCH}"
    texts = {
        (length, "".join(rng.choices(alphabet, k=length)))
        for length in (1, 2, 3, 5, 9, 16, 17, 200) * 4
    }
    for _ in range(150):
        block, text = rng.choice(sorted(texts))
        for _ in range(rng.choice([1, 2])):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        texts.add((block, text or "a"))
    rows = [(block, text, node) for node, (block, text) in enumerate(sorted(texts))]
    expected_edges = {
        (b[2], a[2])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and within_one_edit(a[1], b[1])
    }
    edges = values(
        find_one_edit_links(
            make_df(spark, rows, "block", "text", "node"), ["block"], "text", "node"
        )
    )
    assert {(node, hub) for node, hub in edges if node != hub} <= expected_edges
    assert component_roots(range(len(rows)), edges) == component_roots(
        range(len(rows)), expected_edges
    )


@pytest.fixture
def baskets():
    rng = random.Random(5)
    small_baskets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(60)]
    return [
        *small_baskets,
        *(rng.sample(range(30), rng.randint(7, 11)) for _ in range(12)),
        *[[1, 3, 5, 7, 9]] * 4,
    ]


def members(spark, baskets):
    return make_df(
        spark,
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        "basket",
        "item",
    )


@pytest.mark.parametrize(
    ("min_baskets", "piece_size"), [(3, 200), (1, 5), (3, 5), (6, 3)]
)
def test_frequent_pairs(spark, baskets, min_baskets, piece_size):
    baskets.append(range(80))
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = Counter(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        values(find_frequent_pairs(members(spark, baskets), min_baskets, piece_size))
        == expected
    )


def test_frequent_itemsets(spark, baskets):
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 12)
        for items in combinations(sorted(basket), size)
    )
    itemsets = find_frequent_itemsets(
        members(spark, baskets), 4, piece_size=6
    ).collect()
    assert sorted((tuple(items), count) for items, count in itemsets) == sorted(
        x for x in counts.items() if x[1] >= 4
    )
