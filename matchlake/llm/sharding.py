"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Documents form groups that cannot be split, and each shard is a contiguous range of groups. The
minimum feasible shard capacity is found by binary search with a greedy feasibility check.

The search avoids collecting all groups to the driver. Spark stores their running totals, and the
search uses a partial layout: a few sampled groups, separated by unsampled ranges that it may split
anywhere. This relaxation can only underestimate the capacity, so the split points are optimal once
they all fall on real group boundaries. Until then, Spark samples more groups from the ranges that
contain a split point.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import bucket_index, aliased_columns
from matchlake.llm.rows import (
    join_with_row_number,
    long_array,
    prefix_input_columns,
    restore_input_columns,
)
from matchlake.operators.ordered import running_sum, with_global_measures
from matchlake.scratch import materialize

# Identical texts form a group. Ordering the groups by their hash also shuffles the corpus.
TEXT_SHA256 = "unhex(sha2(text, 256))"
# Record size in bytes: the text plus its 8-byte length prefix.
RECORD_BYTES = "coalesce(octet_length(text), 0) + 8L"


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    group: str = TEXT_SHA256,
    size: str = RECORD_BYTES,
    fanout: int = 1024,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` within the shard.

    Slots are ordered by ``group`` and then ``doc_id``, nulls first. Null is treated as a separate
    group. Every row gets a slot, and duplicate rows get consecutive slots. A group larger than an
    even share determines the capacity, and the other groups are spread over the remaining shards.
    Shards are empty only if there are fewer groups than shards. Empty input returns no rows.

    Args:
        docs: Documents to shard.
        num_shards: Number of shards.
        group: SQL expression for the grouping key, which is also the sort key for the groups.
        size: SQL expression for a row's size. Null and values below 1 count as 1.
        fanout: Maximum number of groups fetched per shard in each refinement of the layout.
    """
    if num_shards < 1 or fanout < 2:
        raise ValueError(
            "Sharding needs at least one shard and a fanout of at least two"
        )
    prefixed_df = prefix_input_columns(
        docs, unit=group, doc_id="doc_id", size=f"greatest(bigint({size}), 1)"
    )
    doc_keys = ["unit", "doc_id"]
    doc_sizes_df = materialize(
        prefixed_df.groupBy(*doc_keys).agg(
            *aliased_columns(n_rows="count(*)", n_bytes="sum(size)")
        )
    )
    offsets_df = with_global_measures(
        doc_sizes_df,
        doc_keys,
        end_row=running_sum("n_rows"),
        end_byte=running_sum("n_bytes"),
    ).select(
        "*",
        *aliased_columns(first_row="end_row - n_rows", first_byte="end_byte - n_bytes"),
    )
    range_aggs = aliased_columns(
        first_byte="min(first_byte)",
        end_byte="max(end_byte)",
        first_row="min(first_row)",
        end_row="max(end_row)",
    )
    groups_df = materialize(offsets_df.groupBy("unit").agg(*range_aggs).drop("unit"))
    shard_offsets = _compute_shard_offsets(groups_df, num_shards, fanout)

    numbered_df = join_with_row_number(
        prefixed_df, offsets_df.select(*doc_keys, "first_row"), doc_keys
    )
    return restore_input_columns(
        numbered_df.select(
            "*", *aliased_columns(shard=bucket_index(shard_offsets[1:], "first_row"))
        ),
        size="size",
        shard="shard",
        slot=f"first_row + turn - {long_array(shard_offsets)}[shard]",
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_path)


def _compute_shard_offsets(
    groups_df: DataFrame, num_shards: int, fanout: int
) -> list[int]:
    """Return the starting row offset of each shard."""
    total_bytes, total_rows = groups_df.agg(F.max("end_byte"), F.max("end_row")).first()
    layout = GroupLayout(total_bytes or 0, total_rows or 0)
    while True:
        split_points = layout.cuts(num_shards)
        unsampled_ranges = {
            layout.stretch_at(point)
            for point in split_points
            if point not in layout.rows_before
        }
        if not unsampled_ranges:
            return [layout.rows_before[point] for point in split_points]
        sampled_groups = groups_df.filter(
            _sample_groups_predicate(unsampled_ranges, fanout)
        ).toArrow()
        layout.add(zip(*sampled_groups.to_pydict().values()))


def _sample_groups_predicate(row_ranges: Iterable[tuple[int, int]], fanout: int) -> str:
    """Build a SQL predicate that selects up to ``fanout`` evenly spaced groups per row range.

    Strides are powers of ``fanout``, so one IN list per stride covers all ranges.
    """
    blocks_by_stride = defaultdict(set)
    for start, end in row_ranges:
        stride = 1
        while (end - 1) // (stride * fanout) > max(start - 1, 0) // (stride * fanout):
            stride *= fanout
        blocks_by_stride[stride].add((end - 1) // (stride * fanout))
    conditions = []
    for stride, block_ids in blocks_by_stride.items():
        sample_index = f"((first_row + {stride - 1}) div {stride})"
        in_list = ", ".join(map(str, block_ids))
        conditions.append(
            f"({sample_index} * {stride} < end_row AND {sample_index} div {fanout} IN ({in_list}))"
        )
    return " OR ".join(conditions)


class GroupLayout:
    """Byte ranges of the sampled groups. A split point may fall anywhere except inside one."""

    def __init__(self, total_bytes: int, total_rows: int):
        self._total = total_bytes
        self._ends: dict[int, int] = {}
        self.rows_before = {0: 0, total_bytes: total_rows}
        self.add([])

    def add(self, groups: Iterable[tuple[int, int, int, int]]) -> None:
        """Add groups given as ``(first_byte, end_byte, first_row, end_row)`` tuples."""
        for first_byte, end_byte, first_row, end_row in groups:
            self._ends[first_byte] = end_byte
            self.rows_before.update({first_byte: first_row, end_byte: end_row})
        self._boundaries = sorted(self.rows_before)

    def stretch_at(self, offset: int) -> tuple[int, int]:
        """Return the start and end rows of the unsampled range that contains a byte offset."""
        next_index = bisect.bisect_right(self._boundaries, offset)
        start, end = self._boundaries[next_index - 1 : next_index + 1]
        return self.rows_before[start], self.rows_before[end]

    def capacity(self, num_shards: int) -> int:
        """Return the minimum capacity at which greedily filled shards hold the whole corpus."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(num_shards):
                offset = self._cuts_around(offset + capacity)[0]
            return offset == self._total

        return bisect.bisect_left(range(self._total + 1), True, key=is_feasible)

    def cuts(self, num_shards: int) -> list[int]:
        """Return each shard's starting byte offset, balancing sizes within the minimum capacity."""
        capacity = self.capacity(num_shards)
        # The last k shards can hold all bytes from min_offsets[k] onward.
        min_offsets = [self._total]
        for _ in range(num_shards - 1):
            min_offsets.append(self._cuts_around(min_offsets[-1] - capacity)[1])
        groups_by_size = sorted(
            (end_byte - first_byte, first_byte)
            for first_byte, end_byte in self._ends.items()
        )
        group_sizes, group_starts = (
            np.array(groups_by_size[-num_shards:], np.int64).reshape(-1, 2).T
        )

        split_points = [0]
        for remaining_shards in range(num_shards, 1, -1):
            start = split_points[-1]
            target = start + _target_shard_size(
                self._total - start,
                remaining_shards,
                group_sizes[group_starts >= start],
            )
            lower, upper = self._cuts_around(target)
            nearest = (
                lower if lower > start and target - lower <= upper - target else upper
            )
            split_points.append(
                min(
                    max(nearest, min_offsets[remaining_shards - 1]),
                    self._cuts_around(start + capacity)[0],
                )
            )
        return split_points

    def _cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid split points at or before and at or after a byte offset."""
        offset = min(max(offset, 0), self._total)
        start = self._boundaries[bisect.bisect_right(self._boundaries, offset) - 1]
        return (
            (start, self._ends[start])
            if start < offset and start in self._ends
            else (offset, offset)
        )


def _target_shard_size(
    total_bytes: int, num_shards: int, group_sizes: np.ndarray
) -> int:
    """Return the average size of the remaining shards after giving each oversized group its own."""
    while (oversized := group_sizes > total_bytes / num_shards).any():
        total_bytes -= int(group_sizes[oversized].sum())
        num_shards -= int(oversized.sum())
        group_sizes = group_sizes[~oversized]
    return max(total_bytes // num_shards, 1)
