"""Tests that loads avoid unnecessary shuffles and keep per-task data volume bounded."""

import re
import tracemalloc

import pyarrow as pa
import pytest

from matchlake import schemas
from matchlake.operators import merge
from matchlake.plans.silver import load_silver
from matchlake.session import KEYS_PER_RANGE, run_concurrently
from matchlake.sources import layer, objects
from tests.builders import (
    MONDAY,
    TUESDAY,
    frame,
    make_match,
    result,
    collect_sorted_rows,
    snapshots,
)

STORED = 5000


@pytest.fixture
def match_writes(monkeypatch, configure, capsys):
    """Return a function that lists the physical plans of silver_matches writes since its last call."""
    configure({"spark.sql.debug.maxToStringFields": 99})
    original_write = layer.DraftVersion._write
    written_dfs = []

    def record_write(draft, table, df, *partition_by):
        if table == "silver_matches":
            written_dfs.append(df)
        return original_write(draft, table, df, *partition_by)

    def drain_plans():
        assert written_dfs
        capsys.readouterr()
        while written_dfs:
            written_dfs.pop().explain()
            yield capsys.readouterr().out

    monkeypatch.setattr(layer.DraftVersion, "_write", record_write)
    return lambda: list(drain_plans())


def get_operators_after_stored_scans(plan):
    """Return the joins, shuffles and sorts downstream of each scan of the stored matches."""
    operator_paths, ancestors = [], []
    for node in re.finditer(r"^([ :+-]*)(\w+)(.*)", plan, re.MULTILINE):
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(node[1])]
        if node[2] == "FileScan" and "created_at" in node[3]:
            operator_paths.append(
                [name for _, name in ancestors if re.search("Join|Exchange|Sort", name)]
            )
        ancestors.insert(0, (len(node[1]), node[2]))
    return sorted(operator_paths)


def assert_only_marked_matches_shuffled(plans):
    for plan in plans:
        first_operators = [path[:2] for path in get_operators_after_stored_scans(plan)]
        assert first_operators == [
            ["BroadcastHashJoin"],
            ["BroadcastHashJoin", "Exchange"],
        ]


@pytest.fixture
def filled(spark, warehouse, tmp_path):
    stored_rows = [
        result(n, 1, 2, created_at=MONDAY, updated_at=MONDAY)
        for n in range(1, STORED + 1)
    ]
    frame(spark, schemas.MATCHES, stored_rows).write.parquet(str(tmp_path / "stored"))
    warehouse.adopt(silver_matches=str(tmp_path / "stored"))
    return warehouse


@pytest.mark.parametrize("keys_per_range", [1000, 10**9])
def test_load_shuffles_only_incoming_matches(
    spark, filled, configure, match_writes, keys_per_range
):
    configure({KEYS_PER_RANGE: keys_per_range})
    load_silver(filled, snapshots(spark, {1: [make_match(1)]}), MONDAY)
    match_writes()
    upserted_ids = range(1, STORED + 200, 100)
    load_silver(
        filled,
        snapshots(spark, {2: [make_match(n, score=(4, 0)) for n in upserted_ids]}),
        TUESDAY,
    )

    assert_only_marked_matches_shuffled(match_writes())
    expected = {n: (n, 1, MONDAY) for n in range(1, STORED + 1)}
    expected |= {n: (n, 4, TUESDAY) for n in upserted_ids}
    matches_df = filled.table("silver_matches")
    assert collect_sorted_rows(
        matches_df, "match_id", "full_time_home", "updated_at"
    ) == sorted(expected.values())


def test_bitmap_collisions_do_not_drop_or_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(merge, "_BITMAP_BITS", 128)
    stored_df = frame(
        spark, "key BIGINT", [(key,) for key in (None, 7, *range(-500, 500))]
    )
    incoming_df = frame(
        spark, "key INT", [(key,) for key in (None, 7, 7, *range(-500, 500, 20))]
    )
    affected_df, unaffected_df = merge.split_by_keys(stored_df, incoming_df, ["key"])
    assert collect_sorted_rows(affected_df.union(unaffected_df)) == collect_sorted_rows(
        stored_df
    )
    assert collect_sorted_rows(unaffected_df) and set(
        collect_sorted_rows(unaffected_df)
    ).isdisjoint(collect_sorted_rows(incoming_df))


def test_concurrent_initial_loads_do_not_shuffle_adopted_matches(
    spark, filled, configure, match_writes
):
    def make_load_job(day):
        snapshots_df = snapshots(
            spark,
            {day: [make_match(day, score=(day, 0)), make_match(99, score=(day, 0))]},
        )
        return lambda: load_silver(filled, snapshots_df, TUESDAY)

    configure({KEYS_PER_RANGE: 1000})
    run_concurrently(spark, make_load_job(2), make_load_job(3))
    assert_only_marked_matches_shuffled(match_writes())
    expected = dict.fromkeys(range(1, STORED + 1), 1) | {2: 2, 3: 3, 99: 3}
    assert collect_sorted_rows(
        filled.table("silver_matches"), "match_id", "full_time_home"
    ) == [*expected.items()]
    assert len(filled.silver.current().folders("silver_matches")) > 1


def test_adopted_matches_spanning_many_ranges_are_repartitioned_before_write(
    spark, filled, configure, monkeypatch
):
    monkeypatch.setattr(layer, "_OPEN_RANGES", 1)
    configure({KEYS_PER_RANGE: 1000})
    load_silver(filled, snapshots(spark, {1: [make_match(1)]}), MONDAY)
    matches_df = filled.table("silver_matches")
    get_folders = filled.silver.current().folders
    assert collect_sorted_rows(matches_df, "match_id") == [
        (n,) for n in range(1, STORED + 1)
    ]
    assert len(matches_df.inputFiles()) == len(get_folders("silver_matches")) > 1


def test_object_write_has_bounded_task_memory(spark, tmp_path, monkeypatch):
    object_count = 6000
    payload_size = 20_000
    original_unfinished_name = objects.unfinished_name
    memory_samples = []
    peak_memory_path = tmp_path / "held"

    def sample_memory(folder):
        if not memory_samples:
            tracemalloc.start()
        memory_samples.append(
            tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        )
        if len(memory_samples) == object_count:
            tracemalloc.stop()
            peak_memory_path.write_text(str(max(memory_samples)))
        return original_unfinished_name(folder)

    monkeypatch.setattr(objects, "unfinished_name", sample_memory)
    objects_df = spark.range(0, object_count, numPartitions=1).selectExpr(
        "'in/' || id AS object_name", f"rpad(id, {payload_size}, ' ') AS payload"
    )
    objects.BronzeFolder(spark, str(tmp_path), "in").write(objects_df)
    assert [file.stat().st_size for file in (tmp_path / "in").iterdir()] == [
        payload_size
    ] * object_count
    assert int(peak_memory_path.read_text()) < object_count * payload_size / 8


def test_large_object_reads_are_balanced_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.minPartitionNum": 8})
    sizes = [1_000_000] * 64 + [10] * 936
    (tmp_path / "in").mkdir()
    for index, size in enumerate(sizes):
        (tmp_path / "in" / f"{index}.json").write_text("{}".ljust(size))

    objects_df = objects.BronzeFolder(spark, str(tmp_path), "in").read()
    sizes_df = objects_df.selectExpr(
        "spark_partition_id() AS task", "octet_length(payload) AS size"
    )
    bytes_per_task = [
        size for _, size in collect_sorted_rows(sizes_df.groupBy("task").sum("size"))
    ]
    assert sum(bytes_per_task) == sum(sizes)
    assert max(bytes_per_task) < sum(sizes) / 3
    assert len(bytes_per_task) < 16
    assert objects_df.sparkSession is spark
