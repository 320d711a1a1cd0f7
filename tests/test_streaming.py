"""Tests that streams produce the same tables after a restart, batch replay or late-arriving data."""

import os
from pathlib import Path

import pytest
from matchlake.catalog import QUERIES
from matchlake.plans.gold import (
    refresh_gold_incremental,
    get_standings_with_stats,
    refresh_gold,
    build_refresh_report,
)
from matchlake.plans.silver import load_silver
from matchlake.sources.objects import BronzeFolder
from matchlake.streaming.loads import start_silver_gold
from matchlake.streaming.runner import Schedule
from tests.builders import MONDAY, make_match, collect_sorted_rows, snapshot, snapshots

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


class CrashBeforeCommit(Schedule):
    """Fails a query after a micro-batch is written but before Spark commits it to the checkpoint."""

    def for_each_batch(self, stream_df, process_batch, mode="append"):
        def process_and_crash(batch_df):
            process_batch(batch_df)
            raise InterruptedError("stopped by the test")

        return super().for_each_batch(stream_df, process_and_crash, mode)


def test_incremental_gold_refresh_skips_unchanged_match_files(
    spark, warehouse, as_if_large
):
    def load_and_get_folders(day, *matches):
        load_silver(warehouse, snapshots(spark, {day: list(matches)}), MONDAY)
        return set(warehouse.silver.current().folders("silver_matches"))

    initial_folders = load_and_get_folders(
        1, *(make_match(n, n % 5 + 1, n % 3 + 1, (n % 4, 1)) for n in range(1, 80))
    )
    refresh_gold_incremental(warehouse, MONDAY)
    load_and_get_folders(2, make_match(3, status="CANCELLED"), make_match(100, 1, 9))
    unchanged_folders = initial_folders & load_and_get_folders(
        3, make_match(3, 8, 2, (0, 6), competition={"id": 5, "code": "PL"})
    )
    files = [
        file
        for folder in unchanged_folders
        for file in Path(folder[5:]).glob("*.parquet")
    ]
    original_contents = [file.read_bytes() for file in files]
    assert len(unchanged_folders) > 3

    for file in files:
        file.write_bytes(b"made unreadable by the test")
    incremental_gold = refresh_gold_incremental(warehouse, MONDAY)
    standings = collect_sorted_rows(get_standings_with_stats(incremental_gold))
    report_rows = collect_sorted_rows(build_refresh_report(warehouse, incremental_gold))
    for file, content in zip(files, original_contents):
        file.write_bytes(content)

    rebuilt_gold = refresh_gold(warehouse, MONDAY)
    assert (
        standings
        == collect_sorted_rows(get_standings_with_stats(rebuilt_gold))
        == collect_sorted_rows(
            get_standings_with_stats(refresh_gold_incremental(warehouse, MONDAY))
        )
    )
    assert report_rows == collect_sorted_rows(
        build_refresh_report(warehouse, rebuilt_gold)
    )
