"""Test that each scheduled run is logged exactly once and readers see up-to-date gold tables."""

import pytest

from matchlake import schemas
from matchlake.plans.gold import refresh_gold
from matchlake.plans.silver import load_silver
from matchlake.session import copy_session
from matchlake.sources.objects import BronzeFolder
from matchlake.streaming.loads import start_silver_gold
from matchlake.streaming.runner import Schedule
from tests.builders import (
    MONDAY,
    TUESDAY,
    frame,
    make_match,
    result,
    collect_sorted_rows,
    snapshot,
    snapshots,
)


def read_logged_match_counts(warehouse):
    log_df = warehouse.table("gold_run_log").filter("metric = 'competition_matches'")
    return collect_sorted_rows(log_df, "run_id", "job", "competition_id", "n")


def test_existing_reader_session_sees_final_micro_batch(spark, warehouse, tmp_path):
    warehouse.register("followed")
    reader_session = copy_session(spark)
    assert collect_sorted_rows(reader_session.table("followed.gold_run_log")) == []
    bronze = BronzeFolder(spark, str(tmp_path / "lake"))
    bronze.write(
        snapshots(spark, {1: [make_match(7)], 2: [make_match(8, 2, 3, status="TIMED")]})
    )
    stream_df = bronze.read_stream(files_per_batch=1)
    schedule = Schedule(str(tmp_path / "progress"))
    start_silver_gold(
        warehouse, stream_df, schedule, run_id="night's {run}"
    ).awaitTermination()

    assert read_logged_match_counts(warehouse) == [("night's {run}", "stream", 2021, 2)]
    assert reader_session.table("followed.gold_league_standings").count() == 3
    assert collect_sorted_rows(
        reader_session.table("followed.gold_run_log"), "metric", "n"
    ) == [
        ("competition_matches", 2),
        ("finished_matches", 1),
        ("gold_league_standings", 3),
        ("gold_team_stats", 3),
        ("silver_teams", 3),
    ]


def test_load_counts_edge_case_snapshots_and_skips_publish_on_empty_input(
    spark, warehouse, caplog
):
    valid_snapshot = snapshot(1, [make_match(7), make_match(8)])
    snapshot_rows = [
        valid_snapshot,
        valid_snapshot,
        snapshot(2, []),
        {"object_name": None, "payload": None},
    ]
    report_df = load_silver(
        warehouse, frame(spark, schemas.SNAPSHOTS, snapshot_rows), MONDAY
    )
    assert collect_sorted_rows(report_df, "outcome", "kept") == [
        ("LOADED", 0),
        *[("LOADED", 2)] * 2,
        ("SKIPPED", 0),
    ]
    assert (
        collect_sorted_rows(load_silver(warehouse, snapshots(spark, {}), TUESDAY)) == []
    )
    assert warehouse.silver.current().number == 1
    logged_counts = [
        record.args for record in caplog.records if record.name.startswith("matchlake")
    ]
    assert logged_counts == [{"LOADED": 3, "SKIPPED": 1}]
