"""Test sharding against an exhaustive search for the optimal shard boundaries."""

import functools
import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.queries import minimax_shards
from matchlake.llm.sharding import GroupLayout, shard_documents, write_shards
from tests.builders import frame, read_records, collect_sorted_rows
from tests.llm.texts import make_edge_case_records, sort_records


def find_optimal_capacity(sizes, num_shards):
    offsets = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return offsets[-1] - offsets[start]
        splits = range(start, len(offsets))
        return min(
            max(offsets[i] - offsets[start], min_capacity(i, remaining_shards - 1))
            for i in splits
        )

    return min_capacity(0, num_shards)


def shard_sizes(assignments):
    """Sum sizes per shard from (size, shard, slot) rows, asserting that slots are contiguous."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for size, shard, slot in assignments:
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), max_size=25), st.integers(1, 9)
)
@settings(max_examples=500, deadline=None, database=None)
def test_boundaries_minimize_capacity_and_use_every_shard(sizes, num_shards):
    offsets = [0, *itertools.accumulate(sizes)]
    layout = GroupLayout(offsets[-1], len(sizes))
    layout.add((offsets[n], offsets[n + 1], n, n + 1) for n in range(len(sizes)))
    boundaries = [*layout.cuts(num_shards), offsets[-1]]
    shard_totals = [end - start for start, end in itertools.pairwise(boundaries)]
    assert set(boundaries) <= set(offsets) and min(shard_totals) >= 0
    assert (
        max(shard_totals)
        == layout.capacity(num_shards)
        == find_optimal_capacity(sizes, num_shards)
    )
    assert sum(map(bool, shard_totals)) == min(num_shards, len(sizes))


@pytest.mark.parametrize("fanout, hot_rows", [(3, 0), (4, 60), (1024, 60)])
def test_refines_coarse_layout_to_optimal_boundaries(spark, fanout, hot_rows):
    rng = random.Random(fanout)
    records = [
        (n, rng.randrange(90), int(rng.paretovariate(1.5) * 10)) for n in range(120)
    ]
    records += [(1000 + n, 45, 30) for n in range(hot_rows)]
    df = frame(spark, "doc_id BIGINT, host INT, weight INT", records).repartition(5)
    sharded_df = shard_documents(df, 5, group="host", size="weight", fanout=fanout)
    assignments = collect_sorted_rows(
        sharded_df, "host", "doc_id", "size", "shard", "slot"
    )

    groups = [
        list(group)
        for _, group in itertools.groupby(assignments, key=lambda row: row[0])
    ]
    sizes = shard_sizes(row[2:] for row in assignments)
    assert [row[3:] for row in assignments] == sorted(row[3:] for row in assignments)
    assert all(len({row[3] for row in group}) == 1 for group in groups)
    assert len(sizes) == 5
    assert max(sizes.values()) == find_optimal_capacity(
        [sum(r[2] for r in group) for group in groups], 5
    )


def test_assigns_slot_to_every_edge_case_row(awkward_docs):
    sharded_df = shard_documents(awkward_docs, 4)
    assignments = collect_sorted_rows(
        sharded_df, "doc_id", "text", "size", "shard", "slot"
    )
    assert set(sharded_df.columns) == set(awkward_docs.columns)
    assert [row[:3] for row in assignments] == sort_records(
        (doc_id, text, len((text or "").encode()) + 8)
        for doc_id, text, *_ in make_edge_case_records()
    )
    assert len(shard_sizes(row[2:] for row in assignments)) == 4
    assert len({(row[1], row[3]) for row in assignments}) == len(
        {row[1] for row in assignments}
    )


def test_handles_empty_input(no_docs):
    assert collect_sorted_rows(shard_documents(no_docs, 3)) == []


def test_written_shards_are_in_slot_order(spark, awkward_docs, tmp_path):
    write_shards(
        shard_documents(awkward_docs.select("doc_id", "text"), 3), str(tmp_path / "out")
    )
    shard_slots = [
        pq.read_table(shard)["slot"].to_pylist()
        for shard in tmp_path.glob("out/shard=*")
    ]
    assert len(shard_slots) == 3 and all(
        slots == list(range(len(slots))) for slots in shard_slots
    )


def test_sample_corpus_shards_are_balanced(spark, sample):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_records(sample, "documents")
    }
    assignments = collect_sorted_rows(minimax_shards(spark, sample))
    assert [row[:4] + row[6:] for row in assignments] == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    sizes = shard_sizes((row[1], row[4], row[5]) for row in assignments)
    max_group_size = max(
        (len(text) + 8) * n for text, n in Counter(texts.values()).items()
    )
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) - min(sizes.values()) <= max_group_size
