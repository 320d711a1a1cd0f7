"""Test quality checks, audits and reports on small synthetic inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from matchlake.catalog import QUERIES
from tests.awkward import write_extract
from tests.builders import make_match, result, collect_sorted_rows, snapshot, utc

FIRST = utc(2026, 2, 1)
SECOND = utc(2026, 3, 1, 0, 0, 1)
THIRD = utc(2026, 5, 15)
ALDER = {"team_id": 1, "team_name": "Alder"}
BIRCH = {"team_id": 2, "team_name": "Birch"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_extract(tmp_path, tables))
    )


def document(pos, match_id, snapshot_ts=FIRST, **fields):
    metadata = {"snapshot_ts": snapshot_ts, "pos": pos, "landed_at": snapshot_ts}
    return metadata | {"match_id": match_id, "utc_date": "2026-01-31"} | fields


def test_not_null_check_reports_missing_required_values(run):
    incomplete = document(
        0, None, utc_date="", home_team={"id": 5}, away_team={"id": 6}
    )
    documents = [
        incomplete,
        incomplete,
        document(
            1, 0, utc_date="soon", home_team={"id": 0}, away_team={"id": 6, "name": ""}
        ),
        document(2, 7, utc_date=None, home_team={"tla": "ALD"}),
    ]
    assert run("check_not_null", match_documents=documents) == [
        (FIRST, 0, "away_team_name", None),
        (FIRST, 0, "home_team_name", None),
        (FIRST, 0, "match_date", None),
        (FIRST, 0, "match_id", None),
        (FIRST, 2, "match_date", 7),
    ]


def test_foreign_key_check_reports_unknown_teams(run):
    duplicate = document(0, None, home_team={"id": 0}, away_team={"id": 1})
    tables = {
        "stored_teams": [ALDER],
        "stored_matches": [result(8, 9, 9), result(4, 1, 9), result(2, None, 1)],
        "match_documents": [duplicate, duplicate, document(1, 0, away_team={"id": 9})],
    }
    assert run("check_foreign_key", **tables) == [
        ("INCOMING", 0, 1, 0, None),
        ("INCOMING", 9, 0, 1, 0),
        ("STORED", 9, 1, 2, 4),
    ]


def test_unique_key_check_reports_duplicates(run):
    documents = [document(0, 0), document(0, 0), document(1, None), document(2, None)]
    documents += [
        document(3, 7),
        document(4, 7),
        document(0, 7, SECOND),
        document(5, 8),
    ]
    assert run("check_unique_key", match_documents=documents) == [
        ("match", None, 0, 2, 1),
        ("match", None, 7, 3, 3),
        ("snapshot_match", FIRST, 0, 2, 1),
        ("snapshot_match", FIRST, 7, 2, 2),
    ]


def test_teams_are_left_joined_to_finished_matches(run):
    matches = [result(1, 1, 1, (2, 3)), result(2, 9, 1, (4, None)), result(3, 1, None)]
    matches.append(result(4, 1, 2, match_status="finished"))
    kickoff = utc(2025, 1, 1)
    assert run(
        "team_match_join", stored_teams=[ALDER, BIRCH], stored_matches=matches
    ) == [
        (1, "Alder", 1, kickoff, True, 1, 2, 3),
        (1, "Alder", 2, kickoff, False, 9, 0, 4),
        (1, "Alder", 3, kickoff, True, None, 1, 0),
        (2, "Birch", None, None, None, None, None, None),
    ]


def test_reports_valid_versions_lost_in_rejected_snapshots(run):
    snapshot_rows = [
        snapshot(1, [make_match(7, status="TIMED")]),
        snapshot(
            2,
            [
                make_match(9),
                make_match(7),
                make_match(8, status="PAUSED"),
                make_match(6, utcDate=""),
            ],
        ),
        snapshot(3, [make_match(9)]),
    ]
    loaded = snapshot_rows[0]["object_name"]
    rejected = snapshot_rows[1]["object_name"]
    assert run("rejected_snapshot_losses", bronze_snapshots=snapshot_rows) == [
        (7, rejected, 1, "FINISHED", loaded, "TIMED"),
        (8, rejected, 2, "PAUSED", None, None),
    ]


def test_quality_audit_flags_inconsistent_matches(run):
    matches = [
        result(1, None, 2, (None, 0), duration="REGULAR", half_time_home=3),
        result(
            2, 1, 1, (0, 0), duration="REGULAR", half_time_away=1, penalties_home=-1
        ),
        result(3, 1, 2, duration="REGULAR", winner="HOME_TEAM", half_time_home=1),
        result(4, 1, 2, match_status="PAUSED", updated_at=datetime(2025, 1, 2)),
        result(
            5, 1, 2, match_status="IN_PLAY", updated_at=datetime(2025, 1, 2, 0, 0, 0, 1)
        ),
        result(6, None, None, (None, None), match_status=None),
    ]
    assert [row[:2] for row in run("match_quality_audit", stored_matches=matches)] == [
        (1, "MISSING_SCORE"),
        (1, "MISSING_TEAM"),
        (2, "HALF_ABOVE_FULL"),
        (2, "NEGATIVE_GOALS"),
        (2, "SELF_MATCH"),
        (2, "WRONG_WINNER"),
        (5, "STUCK"),
        (6, "UNKNOWN_STATUS"),
    ]


def test_finds_duplicate_fixtures_with_different_ids(run):
    matches = [
        result(1, 1, 2, (0, 0), last_updated=FIRST),
        result(
            2,
            1,
            2,
            (0, None),
            last_updated=FIRST,
            match_date=utc(2025, 1, 1, 23, 59, 59),
        ),
        result(3, 1, 2, (0, 0), competition_id=5),
        result(4, 1, 2, match_date=utc(2025, 1, 2)),
        result(5, 2, 1),
    ]
    assert run("duplicate_fixtures", stored_matches=matches) == [
        (match_id, 2, date(2025, 1, 1), 3, True) for match_id in (1, 2, 3)
    ]


def test_finds_unbalanced_home_and_away_pairings(run):
    pairings = [(1, 2), (2, 1), (3, 1), (1, 4), (1, 4), (4, 1), (5, 1), (5, 1), (6, 6)]
    matches = [
        result(n, *teams, stage="REGULAR_SEASON") for n, teams in enumerate(pairings)
    ]
    matches.append(result(9, 1, 2, stage="FINAL"))
    assert run("unbalanced_pairings", stored_matches=matches) == [
        (1, 1, 1, 3, 0, 1, "MISSING"),
        (1, 1, 1, 4, 2, 1, "REPEATED"),
        (1, 1, 1, 5, 0, 2, "BOTH"),
    ]


def test_reconciles_raw_and_silver_matches(run):
    raw_fields = {
        "home_team_name": "Alder",
        "match_date": datetime(2024, 12, 31, 23, 59, 59, 900_000),
    }
    tables = {
        "stored_teams": [ALDER, BIRCH],
        "stored_matches": [
            result(1, 1, 9, match_status=None),
            result(2, 1, 2),
            result(4, 1, 2),
        ],
        "stored_raw_matches": [
            raw_fields | {"id": n, "match_id": n} for n in (1, 2, 3)
        ],
    }
    assert run("raw_silver_reconcile", **tables) == [
        (1, "BOTH", None, None, False, 1, False),
        (2, "BOTH", None, "FINISHED", True, 1, True),
        (3, "RAW_ONLY", None, None, None, None, None),
        (4, "SILVER_ONLY", None, "FINISHED", None, None, None),
    ]


def test_profiles_each_silver_column(run):
    stages = {2**62 + 1: "", -3: "final", 4: "FINAL", 5: None}
    matches = [
        result(match_id, 1, 2, stage=stage) for match_id, stage in stages.items()
    ]
    profile = {
        row[:2]: row[2:] for row in run("silver_column_profile", stored_matches=matches)
    }
    assert len(profile) == 27
    assert profile[2025, "match_id"] == (4, 0, 0, 4, -3, 2**62 + 1)
    assert profile[2025, "stage"] == (4, 1, 1, 3, None, None)
    assert profile[2025, "matchday"] == (4, 4, 0, 0, None, None)
    assert profile[2025, "match_date"] == (4, 0, 0, 1, None, None)


def test_rollup_distinguishes_null_ids_from_subtotals(run):
    matches = [result(1, 1, 1, (None, 1)), result(2, 1, None, (4, 0))]
    matches.append(result(3, 1, 2, season_id=None, match_status="AWARDED"))
    assert run("competition_rollup", stored_matches=matches) == [
        ("ALL", None, None, None, 3, 2, 1, 0, 1, 5, 2.5, 2.5),
        ("AREA", None, None, None, 3, 2, 1, 0, 1, 5, 2.5, 2.5),
        ("COMPETITION", None, 1, None, 3, 2, 1, 0, 1, 5, 2.5, 2.5),
        ("SEASON", None, 1, None, 1, 0, 0, 0, 0, 0, None, None),
        ("SEASON", None, 1, 1, 2, 2, 1, 0, 1, 5, 2.5, 2.5),
    ]


def test_cup_runs_use_winner_column_instead_of_score(run):
    shootout = {"duration": "PENALTIES", "penalties_home": 3, "penalties_away": 4}
    extra_time = {"duration": "EXTRA_TIME", "extra_time_home": 2}
    matches = [
        result(1, 1, 2, (1, 1), stage="LAST_16", winner="HOME_TEAM", **extra_time),
        result(2, 3, 1, (5, 0), stage="FINAL", winner="AWAY_TEAM", **shootout),
        result(3, 2, 3, stage="REGULAR_SEASON", winner="HOME_TEAM"),
    ]
    assert run("cup_runs", stored_matches=matches) == [
        (1, 1, 1, 2, 2, 1, 1, 3, 4, "FINAL", True),
        (1, 1, 2, 1, 0, 0, 0, 1, 0, "LAST_16", False),
        (1, 1, 3, 1, 0, 0, 0, 5, 3, "FINAL", False),
    ]


def test_referee_stats_use_competition_wide_baselines(run):
    matches = [
        result(1, 1, 2, (2, 0), referee_primary_id=7, referee_primary_name="Ash"),
        result(2, 1, 2, (1, 1), referee_primary_id=7, referee_primary_name="Ashe"),
        result(3, 1, 2, (3, 2), referee_primary_id=7, competition_id=None),
        result(4, 1, 2, (0, 1)),
        result(5, 1, 2, (0, 1)),
        result(6, 1, 1, (9, 0), referee_primary_id=7, referee_primary_name="Never"),
    ]
    assert run("referee_stats", stored_matches=matches) == [
        (7, "Ashe", 3, 2, 1, 0, 3.0, 1.5)
    ]


def test_opponent_strength_excludes_head_to_head_matches(run):
    matches = [result(1, 1, 2), result(2, 2, 1, (0, 0)), result(3, 2, 3)]
    assert run("strength_of_schedule", stored_matches=matches) == [
        (1, 1, 1, 2, 2, 2.0, 3.0),
        (1, 1, 2, 3, 0, 4 / 3, None),
        (1, 1, 3, 1, 1, 0.0, 0.5),
    ]


def test_season_movements_compare_only_consecutive_july_to_june_years(run):
    match_details = [
        (utc(2023, 6, 30, 23, 59), 5, 1),
        (utc(2023, 7, 1), 6, 1),
        (utc(2024, 6, 1), 4, 0),
    ]
    match_details.append((utc(2025, 7, 1), 4, 1))
    matches = [
        result(
            n,
            1,
            2,
            (goals, 0),
            match_date=kickoff,
            competition_id=league_id,
            stage="REGULAR_SEASON",
        )
        for n, (kickoff, league_id, goals) in enumerate(match_details)
    ]
    assert run("season_movements", stored_matches=matches)[:3] == [
        (1, 2022, 5, 1, 3.0, None, None, None),
        (1, 2023, 4, 1, 1.0, 5, 3.0, True),
        (1, 2025, 4, 1, 3.0, None, None, None),
    ]


def test_standings_as_of_use_exact_inclusive_cutoff(run):
    reversed_score = {
        "status": "FINISHED",
        "score": {"full_time": {"home": None, "away": 2}},
    }
    teams = {"home_team": {"id": 1}, "away_team": {"id": 2}}
    documents = [document(0, 7, SECOND, **teams, **reversed_score)]
    documents.append(document(0, 7, utc(2026, 5, 1), **teams, status="CANCELLED"))
    assert run(
        "standings_as_of", stored_matches=[result(7, 1, 2)], match_documents=documents
    ) == [
        (utc(2026, 2, 1), 1, 1, 3, 1, 1),
        (utc(2026, 2, 1), 2, 1, 0, -1, 2),
        (utc(2026, 3, 1), 1, 1, 3, 1, 1),
        (utc(2026, 3, 1), 2, 1, 0, -1, 2),
        (utc(2026, 4, 1), 1, 1, 0, -2, 2),
        (utc(2026, 4, 1), 2, 1, 3, 2, 1),
    ]


def test_overwrite_is_stale_only_if_last_version_is_strictly_older(run):
    noon_utc = "2026-01-05T12:00Z"
    noon_utc_as_cet = "2026-01-05 13:00:00+01:00"
    documents = [
        document(0, 7, FIRST, last_updated=noon_utc, status="PAUSED"),
        document(0, 7, SECOND, last_updated=noon_utc_as_cet, status="FINISHED"),
        document(0, 7, THIRD, last_updated="2026-01-05", status="TIMED"),
        document(1, 8, last_updated=noon_utc_as_cet),
        document(2, 8, last_updated=noon_utc),
        document(3, 9, last_updated=noon_utc),
        document(4, 9, last_updated="earlier"),
    ]
    assert run("stale_overwrites", match_documents=documents) == [
        (7, THIRD, utc(2026, 1, 5), "TIMED", SECOND, utc(2026, 1, 5, 12), "FINISHED")
    ]


def test_change_log_has_one_row_per_changed_field(run):
    updated = document(
        0, 7, SECOND, utc_date="2026-01-31T00:00Z", matchday=-1, referees=[]
    )
    documents = [document(3, 7, referees=[{"id": 5}, {"id": 6}]), updated, updated]
    documents += [document(1, 0, status="TIMED"), document(2, 0, status="FINISHED")]
    assert run("match_change_log", match_documents=documents) == [
        (SECOND, 0, "matchday", 7, None, "-1"),
        (SECOND, 0, "referee_primary_id", 7, "5", None),
        (SECOND, 0, "utc_date", 7, "2026-01-31", "2026-01-31T00:00Z"),
    ]
