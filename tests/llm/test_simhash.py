import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tallyhouse.llm.vantage_trees import (
    VantageTree,
    find_near_pairs,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    split_on_whitespace,
)
from tests.support import values


def signed(number):
    return (number + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def brute_force_pairs(points, max_distance):
    bits = np.array(points, np.int64).view(np.uint64)
    index_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return {(points[i], points[j]) for i, j in index_pairs if points[i] < points[j]}


def connected_components(points, edges):
    components = {point: frozenset([point]) for point in points}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def points():
    """Return chains of nearby fingerprints, plus a dense cluster that varies only within the upper 32 bits."""
    rng = random.Random(3)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(200):
        point = rng.getrandbits(64)
        for _ in range(6):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(point)
    return sorted(
        map(signed, fingerprints | {rng.getrandbits(12) << 40 for _ in range(400)})
    )


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text) == reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "shard_size"), [(3, 50), (4, 400), (1, 10**6)])
def test_near_pairs_match_brute_force_across_shards(
    spark, points, distance, shard_size
):
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": points}))
    assert values(find_near_pairs(fingerprints_df, distance, shard_size)) == Counter(
        brute_force_pairs(points, distance)
    )


def test_spanning_edges_are_sparse_and_preserve_connected_components(spark, points):
    edges = values(
        find_spanning_edges(
            spark.createDataFrame(pa.table({"fingerprint": points})), 3, 400
        )
    )
    pairs = brute_force_pairs(points, 3)
    assert connected_components(points, edges) == connected_components(points, pairs)
    assert edges.total() < 3 * len(points) < len(pairs)


def test_vantage_tree_search_prunes_most_leaves():
    random_points = np.random.default_rng(4).integers(0, 2**64, 2**14, np.uint64)
    leaf_queries, _ = VantageTree(random_points, 10, 2**32 - 1, 3).search(random_points)
    assert len(leaf_queries) / len(random_points) < 2**10 / 40


def test_grouping_and_deduplication_match_brute_force(spark, sample_rows):
    longest_text = max((text for _, text in sample_rows), key=len)
    rows = [
        *sample_rows,
        (500, longest_text + " and more"),
        (-5, "ANOTHER text\nunder the same id"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = connected_components(fingerprints, brute_force_pairs(fingerprints, 3))
    member_ids = {
        group: [row[0] for row, point in zip(rows, fingerprints) if point in group]
        for group in groups.values()
    }
    min_ids = {
        group: min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for group, ids in member_ids.items()
    }

    docs = documents(spark, rows, "fingerprint", "document", "row")
    assert values(find_near_duplicate_groups(docs, shard_size=64)) == Counter(
        (doc_id, point, min_ids[groups[point]], len(member_ids[groups[point]]))
        for (doc_id, _), point in zip(rows, fingerprints)
    )
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, values(deduplicated, "doc_id")) == (
        docs.columns,
        Counter(min_ids.values()),
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
