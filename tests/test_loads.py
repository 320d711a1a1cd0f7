"""Tests for batch load guarantees on edge-case input, reruns, failures and overlapping runs."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from matchlake import schemas
from matchlake.plans.details import backfill_details
from matchlake.plans.gold import refresh_gold
from matchlake.plans.raw import RAW_RULES, load_raw
from matchlake.plans.silver import (
    load_documents,
    load_silver,
    load_teams,
    build_silver_rules,
)
from matchlake.plans.snapshots import documents_as_json, validate_snapshots
from matchlake.session import KEYS_PER_RANGE
from matchlake.sources.objects import BronzeFolder
from tests.builders import (
    MONDAY,
    TUESDAY,
    frame,
    make_match,
    collect_sorted_rows,
    snapshots,
    make_team,
    utc,
)


def response(fetch_id, documents, status=200):
    body = json.dumps({"matches": documents})
    return fetch_id, utc(2025, 9, 20, 2, 0, fetch_id), "/matches", status, body


def test_load_without_snapshots_is_noop(spark, warehouse, tmp_path):
    load_silver(warehouse, BronzeFolder(spark, str(tmp_path / "absent")).read(), MONDAY)
    assert warehouse.silver.current().number == 0


def test_duplicate_match_in_snapshot_keeps_last_in_silver_and_first_in_raw(
    spark, warehouse
):
    snapshots_df = snapshots(
        spark, {1: [make_match(7, status="TIMED"), make_match(7, status="PAUSED")]}
    )
    load_silver(warehouse, snapshots_df, MONDAY)
    load_raw(warehouse, snapshots_df, MONDAY)
    assert collect_sorted_rows(warehouse.table("silver_matches"), "match_status") == [
        ("PAUSED",)
    ]
    assert collect_sorted_rows(warehouse.table("raw_matches"), "match_status") == [
        ("TIMED",)
    ]


def test_utc_offset_is_applied_in_silver_and_dropped_in_raw(spark, warehouse):
    document = make_match(
        7, utcDate="2025-08-15T19:00:00+02:00", note=None, odds={"é": [1.5, 10**30]}
    )
    snapshots_df = snapshots(spark, {1: [document]})
    load_silver(warehouse, snapshots_df, MONDAY)
    load_raw(warehouse, snapshots_df, MONDAY)
    for table, kickoff in (
        ("silver_matches", utc(2025, 8, 15, 17)),
        ("raw_matches", datetime(2025, 8, 15, 19)),
    ):
        [(match_date, raw_json)] = collect_sorted_rows(
            warehouse.table(table), "match_date", "raw_json"
        )
        assert (match_date, json.loads(raw_json)) == (kickoff, document)


def test_silver_rerun_changes_only_updated_at(spark, warehouse):
    load_silver(
        warehouse, snapshots(spark, {1: [make_match(7)], 2: [make_match(8)]}), MONDAY
    )
    rows_before = collect_sorted_rows(
        warehouse.table("silver_matches").drop("updated_at")
    )
    load_silver(warehouse, snapshots(spark, {1: [make_match(7)]}), TUESDAY)
    assert (
        collect_sorted_rows(warehouse.table("silver_matches").drop("updated_at"))
        == rows_before
    )
    assert collect_sorted_rows(
        warehouse.table("silver_matches"), "match_id", "updated_at"
    ) == [
        (7, TUESDAY),
        (8, MONDAY),
    ]


def test_raw_load_is_idempotent(spark, warehouse):
    snapshots_df = snapshots(spark, {1: [make_match(7), make_match(8)]})
    load_raw(warehouse, snapshots_df, MONDAY)
    rows_before = collect_sorted_rows(warehouse.table("raw_matches"))
    load_raw(warehouse, snapshots_df, TUESDAY)
    assert collect_sorted_rows(warehouse.table("raw_matches")) == rows_before


@pytest.mark.parametrize(
    "flaw, silver, raw",
    [
        ({"id": None}, "LOADED", "REJECTED"),
        ({"id": "8"}, "LOADED", "LOADED"),
        ({"utcDate": None}, "REJECTED", "LOADED"),
        ({"utcDate": {"day": 1}}, "REJECTED", "REJECTED"),
        ({"utcDate": "2025-02-30", "competition": None}, "LOADED", "REJECTED"),
        ({"lastUpdated": ""}, "LOADED", "LOADED"),
        ({"homeTeam": make_team(0)}, "REJECTED", "LOADED"),
        ({"awayTeam": make_team(2, name=None)}, "REJECTED", "LOADED"),
        ({"matchday": "two"}, "REJECTED", "LOADED"),
    ],
)
def test_silver_and_raw_apply_different_validation_rules(spark, flaw, silver, raw):
    snapshots_df = snapshots(spark, {1: [make_match(7), make_match(8) | flaw]})
    outcomes = [
        validate_snapshots(snapshots_df, rules).first().outcome
        for rules in (build_silver_rules(), RAW_RULES)
    ]
    assert outcomes == [silver, raw]


def test_late_arriving_snapshot_only_fills_null_team_fields(spark, warehouse):
    newer = make_match(7, make_team(1, name="New", tla="NEW"), None, score=None)
    older = make_match(
        7, make_team(1, name="Old", tla="OLD", crest="old.png"), None, score=(4, 4)
    )
    load_silver(warehouse, snapshots(spark, {2: [newer]}), MONDAY)
    load_silver(warehouse, snapshots(spark, {1: [older]}), TUESDAY)
    assert collect_sorted_rows(warehouse.table("silver_team")) == [
        (1, "New", "Ald", "NEW", "old.png")
    ]
    assert collect_sorted_rows(warehouse.table("silver_matches"), "full_time_home") == [
        (None,)
    ]


def test_reloading_replaced_object_updates_existing_rows(spark, warehouse):
    load_silver(
        warehouse, snapshots(spark, {1: [make_match(6), make_match(7)]}), MONDAY
    )
    corrected = make_match(7, make_team(1, name="Alder City"), score=(3, 3))
    load_silver(warehouse, snapshots(spark, {1: [corrected]}), TUESDAY)
    assert collect_sorted_rows(
        warehouse.table("silver_matches"), "match_id", "full_time_home"
    ) == [(6, 1), (7, 3)]
    assert collect_sorted_rows(warehouse.table("silver_team"), "team_name") == [
        ("Alder City",),
        ("Birch",),
    ]


@pytest.mark.parametrize("keys_per_range", [1, 10**6])
def test_load_preserves_arrival_order_of_unaffected_rows(
    spark, warehouse, configure, keys_per_range
):
    def ingest_document(pos, status, team_name):
        document = {
            "snapshot_ts": utc(2025, 9, 1),
            "pos": pos,
            "match_id": 7,
            "status": status,
        }
        document |= {
            "utc_date": "2025-08-15",
            "home_team": {"id": 5, "name": team_name},
        }
        load_teams(warehouse, frame(spark, schemas.DOCUMENTS, [document]))
        load_documents(warehouse, frame(spark, schemas.DOCUMENTS, [document]), MONDAY)

    configure({KEYS_PER_RANGE: keys_per_range})
    ingest_document(5, "FINISHED", "Newer")
    load_silver(warehouse, snapshots(spark, {2: [make_match(8)]}), MONDAY)
    ingest_document(2, "TIMED", "Older")
    assert (7, "FINISHED") in collect_sorted_rows(
        warehouse.table("silver_matches"), "match_id", "match_status"
    )
    assert (5, "Newer") in collect_sorted_rows(
        warehouse.table("silver_team"), "team_id", "team_name"
    )


def test_preserves_numeric_precision_and_deeply_nested_json(spark, warehouse):
    numbers_json = (
        "[1e400, 12345678901234567890.5, 0.1000000000000000055511, -1E-400, 7]"
    )
    nested_json = "[" * 1100 + "]" * 1100
    payloads = [
        json.dumps(
            make_match(n, stage="?", note="*", referees=[{"id": 1, "note": "*"}])
        )
        .replace('"*"', value)
        .replace('"?"', stage)
        for n, value, stage in (
            (1, numbers_json, "1e3"),
            (2, nested_json, "2.5"),
            (3, "9" * 1100, '"1e3,"'),
        )
    ]
    snapshots_df = snapshots(
        spark,
        {n: f'{{"matches": [{text}]}}' for n, text in enumerate(payloads, start=1)},
    )
    load_silver(warehouse, snapshots_df, MONDAY)
    load_raw(warehouse, snapshots_df, MONDAY)

    def parse_json_column(table, column):
        rows = collect_sorted_rows(warehouse.table(table), "match_id", column)
        return [json.loads(text, parse_float=Decimal) for _, text in rows]

    documents = [json.loads(text, parse_float=Decimal) for text in payloads]
    assert (
        parse_json_column("silver_matches", "raw_json")
        == parse_json_column("raw_matches", "raw_json")
        == documents
    )
    assert parse_json_column("silver_matches", "referees") == [
        document["referees"] for document in documents
    ]
    assert collect_sorted_rows(warehouse.table("silver_matches"), "stage") == [
        ("1e3",),
        ("1e3,",),
        ("2.5",),
    ]
    assert (
        collect_sorted_rows(documents_as_json(snapshots_df), "field_count")
        == [(len(documents[0]),)] * 3
    )


def test_quarantines_only_invalid_typed_documents(spark, warehouse):
    common_fields = {
        "snapshot_ts": utc(2025, 9, 1),
        "landed_at": utc(2025, 9, 1),
        "match_id": 7,
    }
    valid = common_fields | {
        "pos": 0,
        "utc_date": "2025-08-15",
        "referees": [{"id": 3}],
    }
    invalid = common_fields | {"pos": 1, "utc_date": "soon"}
    for _ in range(2):
        load_documents(
            warehouse,
            frame(spark, schemas.DOCUMENTS, [valid, invalid, invalid]),
            MONDAY,
        )
    assert collect_sorted_rows(
        warehouse.table("silver_quarantine"), "pos", "fault"
    ) == [(1, "kick-off time is malformed")]
    [(referees, raw_json)] = collect_sorted_rows(
        warehouse.table("silver_matches"), "referees", "raw_json"
    )
    assert json.loads(referees) == [{"id": 3, "name": None, "nationality": None}]
    assert json.loads(raw_json)["utcDate"] == "2025-08-15"


def test_loads_after_backfill_populate_detail_columns(spark, warehouse):
    load_silver(
        warehouse, snapshots(spark, {1: [make_match(7, venue="Old Park")]}), MONDAY
    )
    rows_before = collect_sorted_rows(warehouse.table("silver_matches"))
    for _ in range(2):
        backfill_details(warehouse)
    assert (
        collect_sorted_rows(warehouse.table("silver_matches"), *schemas.MATCHES.names)
        == rows_before
    )
    load_silver(
        warehouse, snapshots(spark, {2: [make_match(8, venue="New Park")]}), TUESDAY
    )
    assert collect_sorted_rows(
        warehouse.table("silver_matches"), "match_id", "venue"
    ) == [
        (7, "Old Park"),
        (8, "New Park"),
    ]
