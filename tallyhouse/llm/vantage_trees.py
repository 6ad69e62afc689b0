"""Exact near-neighbour search over 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node splits its fingerprints by Hamming distance from a vantage point. By the triangle inequality, two points'
distances to it differ by at most their distance to each other, so branches outside the search radius are pruned.

The top levels of a tree are fitted on a sample, and their leaves define the shards. Each fingerprint has one primary
shard and is replicated to shards that its search radius overlaps. A task builds the rest of the tree over one shard's
primary fingerprints and queries it with both primaries and replicas.

Fingerprint distances concentrate around their mean, so even a search radius of 3 prunes little. However, for any two
neighbours, one 32-bit half holds at most half of the differing bits. Each half therefore gets its own tree, searched
with half the radius.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from tallyhouse.llm.sampling import sample_rows
from tallyhouse.llm.workers import ship_library

SHARD_SIZE = 2**15

_HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_LEAF_SIZE = 16
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 2**22
_COMPARISON_BATCH_SIZE = 2**22
_ROUTING_BATCH_SIZE = 1024

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _depth(points: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(points / leaf_size, 1)))


class VantageTree:
    """A complete vantage-point tree for finding neighbours within Hamming distance ``max_distance``.

    A neighbour is guaranteed to be found if it differs in at most ``max_distance // 2`` bits of ``half_mask``.

    Node 1 is the root, and node n has inner child 2n and outer child 2n + 1. A node measures distance on the masked
    bits, falling back to all 64 if its points are too similar on those bits to be split.
    """

    def __init__(
        self, points: np.ndarray, depth: int, half_mask: int, max_distance: int
    ) -> None:
        self._depth = depth
        self._vantage = np.zeros(2**depth, np.uint64)
        self._mask = np.full(2**depth, half_mask, np.uint64)
        self._radius = np.zeros(2**depth, np.int16)
        self._reach = np.full(2**depth, max_distance // 2, np.int16)
        nodes = np.ones(len(points), np.int64)
        rng = np.random.default_rng(0)
        for level in range(depth):
            shuffled = rng.permutation(len(points))
            self._vantage[nodes[shuffled]] = points[shuffled]
            unbalanced = self._halve(points, nodes, level)
            self._mask[unbalanced], self._reach[unbalanced] = _FULL_MASK, max_distance
            self._halve(points, nodes, level)
            nodes = 2 * nodes + (self._excess(points, nodes) > 0)

    def _distance(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self._vantage[nodes]) & self._mask[nodes])

    def _excess(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self._distance(points, nodes) - self._radius[nodes]

    def _halve(self, points: np.ndarray, nodes: np.ndarray, level: int) -> np.ndarray:
        """Set the most balanced split radius for each node at ``level`` and return the nodes that stay unbalanced."""
        first_node = 2**level
        histogram = np.bincount(
            (nodes - first_node) * 65 + self._distance(points, nodes),
            minlength=first_node * 65,
        )
        inner_counts = histogram.reshape(first_node, 65).cumsum(axis=1, dtype=np.int32)
        imbalance = np.abs(2 * inner_counts - inner_counts[:, -1:])
        self._radius[first_node : 2 * first_node] = imbalance.argmin(axis=1)
        return first_node + np.flatnonzero(
            imbalance.min(axis=1) > inner_counts[:, -1] * 0.75 + 2
        )

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (self._excess(points, nodes) > 0)
        return nodes

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query indices and the leaves that may contain their neighbours."""
        query_idx = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self._depth):
            excess = self._excess(queries[query_idx], nodes)
            search_radius = self._reach[nodes]
            inner = excess <= search_radius
            outer = excess > -search_radius
            query_idx = np.concatenate([query_idx[inner], query_idx[outer]])
            nodes = np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
        return query_idx, nodes


def _find_neighbours(
    points: np.ndarray, primary_idx: np.ndarray, half_mask: int, max_distance: int
) -> _Pairs:
    """Yield batches of index pairs matching each point to other, primary points within ``max_distance``."""
    tree = VantageTree(
        points[primary_idx],
        _depth(len(primary_idx), _LEAF_SIZE),
        half_mask,
        max_distance,
    )
    primary_leaves = tree.leaves(points[primary_idx])
    leaf_order = primary_leaves.argsort()
    primary_idx = primary_idx[leaf_order]
    primary_leaves = primary_leaves[leaf_order]
    batch_size = max(_COMPARISON_BATCH_SIZE // max(len(primary_idx), 1), 1)
    for offset in range(0, len(points), batch_size):
        query_idx, leaves = tree.search(points[offset : offset + batch_size])
        starts = primary_leaves.searchsorted(leaves)
        sizes = primary_leaves.searchsorted(leaves, "right") - starts
        left = np.repeat(query_idx + offset, sizes)
        right = primary_idx[
            np.arange(len(left)) + np.repeat(starts + sizes - sizes.cumsum(), sizes)
        ]
        is_neighbour = (
            np.bitwise_count(points[left] ^ points[right]) <= max_distance
        ) & (left != right)
        yield left[is_neighbour], right[is_neighbour]


def _build_spanning_forest(pairs: _Pairs, points: int) -> _Pairs:
    """Reduce ``pairs`` to at most one edge per point using union-find, preserving the connected components."""
    parents = np.arange(points)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parents[nodes] != nodes).any():
            parents[nodes] = parents[parents[nodes]]
            nodes = parents[nodes]
        return nodes

    for left, right in pairs:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    children = np.flatnonzero(parents != np.arange(points))
    yield children, find_roots(children)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _route_to_shards(
    fingerprints: DataFrame, tree: VantageTree, half_mask: int
) -> DataFrame:
    """Route each fingerprint to its primary shard and to higher-numbered shards within the search radius.

    Lower-numbered shards are skipped because their fingerprints are replicated in the other direction.
    """
    broadcast_tree = fingerprints.sparkSession.sparkContext.broadcast(tree)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROUTING_BATCH_SIZE):
                points = _to_uint64(
                    batch["fingerprint"].slice(offset, _ROUTING_BATCH_SIZE)
                )
                idx, shards = broadcast_tree.value.search(points)
                primary = broadcast_tree.value.leaves(points)[idx]
                columns = {
                    "shard": shards,
                    "fingerprint": points[idx].view(np.int64),
                    "at_home": shards == primary,
                }
                yield pa.record_batch(columns).filter(shards >= primary)

    routed = fingerprints.mapInArrow(
        route_batches, "shard long, fingerprint long, at_home boolean"
    )
    return routed.withColumn("tree", lit(_HALF_MASKS.index(half_mask)))


def _search_shards(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    postprocess: Callable[[_Pairs, int], _Pairs],
) -> DataFrame:
    ship_library(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint").dropna()
    row_count = fingerprints.count()
    depth = _depth(row_count, shard_size)
    sample = sample_rows(
        fingerprints,
        min(_SAMPLE_PER_SHARD * (2**depth - 1), _MAX_SAMPLE_SIZE),
        row_count,
    )
    sampled = _to_uint64(sample.toArrow()["fingerprint"])
    routed = (
        _route_to_shards(
            fingerprints, VantageTree(sampled, depth, mask, max_distance), mask
        )
        for mask in _HALF_MASKS
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        points = _to_uint64(shard["fingerprint"])
        half_mask = _HALF_MASKS[shard["tree"][0].as_py()]
        pairs = _find_neighbours(
            points, np.flatnonzero(shard["at_home"].to_numpy()), half_mask, max_distance
        )
        for left, right in postprocess(pairs, len(points)):
            yield pa.record_batch(
                {
                    "one": points[left].view(np.int64),
                    "other": points[right].view(np.int64),
                }
            )

    return (
        reduce(DataFrame.union, routed)
        .groupBy("tree", "shard")
        .applyInArrow(search_shard, "one long, other long")
    )


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs ``one < other`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The input is scanned several times. The top levels of each tree are fitted on a sample of 64 fingerprints per
    shard, capped at 2**22 in total.
    """
    pairs = _search_shards(
        fingerprints, max_distance, shard_size, lambda shard_pairs, _: shard_pairs
    )
    return pairs.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges with the same connected components as ``find_near_pairs``.

    The edge count grows only linearly with the size of a dense cluster of fingerprints.
    """
    return _search_shards(
        fingerprints, max_distance, shard_size, _build_spanning_forest
    )
