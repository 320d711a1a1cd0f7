"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each internal node has a vantage point and a distance threshold. Fingerprints within the threshold
go to the inner child and the rest to the outer child. By the triangle inequality, two fingerprints
can be within a radius only if their distances to the vantage point differ by at most that radius,
so the other branch can be pruned for all points except those near the threshold.

A global tree, fitted on a sample, partitions the space into shards. Each fingerprint is a local
point in one shard and is replicated as a query point to shards that its search radius overlaps.
Each shard then builds a tree over its local points and queries it. The sample affects only the
shard balance, never the resulting pairs.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.batches import batch_by_size

_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE = 1 << 22
_MAX_SAMPLE_SHARE = 1 / 8
_LEAF_SIZE = 64
# Number of fingerprints, comparisons or pairs that a task processes at a time.
_BLOCK_SIZE = 1 << 20

_EMPTY_ARRAY = np.empty(0, np.int64)

Pairs = tuple[np.ndarray, np.ndarray]


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    shard_size: int = 1 << 21,
) -> DataFrame:
    """Return each fingerprint pair ``a``, ``b`` within ``max_distance`` bits exactly once.

    Args:
        fingerprints: A materialized table with a unique, non-null BIGINT ``fingerprint`` column.
        max_distance: Maximum Hamming distance between the fingerprints of a pair.
        spanning: Return fewer edges with the same connected components instead of all pairs.
        shard_size: Approximate maximum number of local points per shard.
    """
    points = fingerprints.select("fingerprint")
    num_points = points.count()
    num_shards = max(
        points.sparkSession.sparkContext.defaultParallelism,
        num_points // shard_size + 1,
    )
    fraction = min(num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE) / max(num_points, 1)
    sample = (
        points.sample(min(fraction, _MAX_SAMPLE_SHARE), seed=0).toArrow()[0].to_numpy()
    )
    tree = VantagePointTree(sample, leaf_size=math.ceil(len(sample) / num_shards))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_size(
            (batch[0].to_numpy() for batch in batches), _BLOCK_SIZE
        ):
            for shard, *point_groups in tree.deal(
                np.concatenate(block), _EMPTY_ARRAY, max_distance
            ):
                yield pa.record_batch(
                    {
                        "shard": pa.array([shard, shard], pa.int32()),
                        "visiting": [False, True],
                        "points": pa.array(point_groups, pa.list_(pa.int64())),
                    }
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _find_pairs_in_shards(batches, max_distance)
        for block in batch_by_size(
            pairs, _BLOCK_SIZE, size=lambda chunk: len(chunk[0])
        ):
            a, b = map(np.concatenate, zip(*block))
            yield pa.record_batch(
                list(_build_spanning_edges(a, b) if spanning else (a, b)), ["a", "b"]
            )

    return (
        points.mapInArrow(
            assign_shards, "shard INT, visiting BOOLEAN, points ARRAY<BIGINT>"
        )
        .repartitionById(tree.leaves, "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(search_shards, "a BIGINT, b BIGINT")
    )


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))


class VantagePointTree:
    """A vantage-point tree built from unique points, with at most ``leaf_size`` per leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        # The root is node 1, and the inner and outer children of node n are 2n and 2n + 1.
        self._splits: dict[int, tuple[np.int64, int]] = {}
        self._leaf_numbers: dict[int, int] = {}
        rng = np.random.default_rng(0)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size:
                self._leaf_numbers[node] = len(self._leaf_numbers)
                continue
            vantage = node_points[rng.integers(len(node_points))]
            distances = hamming_distance(node_points, vantage)
            cumulative_counts = np.bincount(distances).cumsum()[:-1]
            threshold = int(np.abs(2 * cumulative_counts - len(node_points)).argmin())
            self._splits[node] = vantage, threshold
            is_inner = distances <= threshold
            stack += (2 * node, node_points[is_inner]), (
                2 * node + 1,
                node_points[~is_inner],
            )
        self.leaves = len(self._leaf_numbers)

    def deal(
        self, local_points: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Route points to leaves, yielding ``(leaf, local_points, queries)`` for each leaf reached.

        A leaf's queries are the points that may be within ``radius`` of one of its local points.
        When a split separates two local points, only the outer one queries the other branch, so
        each pair is compared once.
        """
        stack = [(1, local_points, queries)]
        while stack:
            node, local_points, queries = stack.pop()
            if not len(local_points) and not len(queries):
                continue
            if node in self._leaf_numbers:
                yield self._leaf_numbers[node], local_points, queries
                continue
            vantage, threshold = self._splits[node]
            local_dist = hamming_distance(local_points, vantage)
            query_dist = hamming_distance(queries, vantage)
            boundary_points = local_points[
                (local_dist > threshold) & (local_dist <= threshold + radius)
            ]
            inner_queries = np.concatenate(
                [boundary_points, queries[query_dist <= threshold + radius]]
            )
            stack.append(
                (2 * node, local_points[local_dist <= threshold], inner_queries)
            )
            stack.append(
                (
                    2 * node + 1,
                    local_points[local_dist > threshold],
                    queries[query_dist > threshold - radius],
                )
            )


def _find_pairs_in_shards(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[Pairs]:
    """Search sorted shards one at a time, keeping local points in memory and streaming queries."""
    rows = (
        ((shard.as_py(), is_query.as_py()), points.values.to_numpy())
        for batch in batches
        for shard, is_query, points in zip(*batch.columns)
    )
    for (_, is_query), group in itertools.groupby(rows, key=lambda row: row[0]):
        arrays = (points for _, points in group)
        if not is_query:
            local_points = np.concatenate(list(arrays))
            tree = VantagePointTree(local_points, _LEAF_SIZE)
            points_by_leaf = {}
            for leaf, leaf_points, queries in tree.deal(
                local_points, _EMPTY_ARRAY, radius
            ):
                points_by_leaf[leaf] = leaf_points
                yield from (
                    (a[a < b], b[a < b])
                    for a, b in _find_pairs_brute_force(
                        leaf_points, leaf_points, radius
                    )
                )
                yield from _find_pairs_brute_force(leaf_points, queries, radius)
            continue
        for block in batch_by_size(arrays, _BLOCK_SIZE):
            for leaf, _, queries in tree.deal(
                _EMPTY_ARRAY, np.concatenate(block), radius
            ):
                yield from _find_pairs_brute_force(
                    points_by_leaf.get(leaf, _EMPTY_ARRAY), queries, radius
                )


def _find_pairs_brute_force(
    points: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[Pairs]:
    chunk_size = _BLOCK_SIZE // _LEAF_SIZE
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        point_idx, query_idx = np.nonzero(
            hamming_distance(points[:, None], chunk) <= radius
        )
        if len(point_idx):
            yield points[point_idx], chunk[query_idx]


def _build_spanning_edges(a: np.ndarray, b: np.ndarray) -> Pairs:
    """Return edges from the smallest point of each connected component to its other points."""
    points, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(points))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = points != points[roots]
    return points[roots][is_non_root], points[is_non_root]
