"""Test boundary cases of the analyses on small inputs with hand-computed expected results."""

from datetime import timedelta

import pytest

from matchlake import schemas
from matchlake.analytics import fixtures, seasons, teams
from matchlake.feed import deliveries, history
from matchlake.plans.gold import compute_total_deltas
from matchlake.streaming.season_tables import SeasonTables
from tests.builders import frame, result, collect_sorted_rows, utc


def day(day_of_month, **offset):
    return utc(2026, 1, day_of_month) + timedelta(**offset)


def document(snapshot_ts, score, status="FINISHED", pos=0):
    """Build a typed document for match 1 between teams 1 and 2."""
    return {
        "snapshot_ts": snapshot_ts,
        "pos": pos,
        "match_id": 1,
        "status": status,
        "competition": {"id": 1},
        "season": {"id": 1},
        "home_team": {"id": 1},
        "away_team": {"id": 2},
        "score": {"full_time": {"home": score[0], "away": score[1]}},
    }


@pytest.fixture
def matches(spark):
    return lambda *records: frame(spark, schemas.MATCHES, records)


@pytest.fixture
def documents(spark):
    return lambda *records: frame(spark, schemas.DOCUMENTS, records)


def test_title_is_clinched_only_when_no_rival_can_tie(matches):
    win = result(1, 1, 2)
    scheduled = result(2, 2, 3, match_status="TIMED")
    assert (
        collect_sorted_rows(seasons.title_race(matches(win, scheduled)), "verdict")
        == [("OPEN",)] * 3
    )
    draw = result(3, 1, 4, (0, 0))
    assert collect_sorted_rows(
        seasons.title_race(matches(win, scheduled, draw)), "team_id", "verdict"
    ) == [
        (1, "CLINCHED"),
        (2, "OUT"),
        (3, "OUT"),
        (4, "OUT"),
    ]


def test_head_to_head_takes_precedence_over_goal_difference(matches):
    standings_df = seasons.head_to_head_standings(
        matches(result(1, 2, 1), result(2, 1, 3, (9, 0)))
    )
    assert collect_sorted_rows(
        standings_df, "rank", "team_id", "tied_teams", "mini_points"
    ) == [
        (1, 2, 2, 3),
        (2, 1, 2, 0),
        (3, 3, 1, 0),
    ]


def test_standings_include_teams_on_matchdays_they_do_not_play(matches):
    matches_df = matches(
        result(1, 1, 2, matchday=1), result(2, 3, 1, (4, 0), matchday=5)
    )
    standings_df = seasons.matchday_standings(matches_df)
    assert collect_sorted_rows(
        standings_df, "matchday", "rank", "team_id", "played", "places_gained"
    ) == [
        (1, 1, 1, 1, None),
        (1, 2, 3, 0, None),
        (1, 3, 2, 1, None),
        (5, 1, 3, 1, 1),
        (5, 2, 1, 2, -1),
        (5, 3, 2, 1, 0),
    ]


def test_tied_unbeaten_streaks_resolve_to_earliest(matches):
    scores = [(1, 0), (0, 0), (0, 1), (2, 0), (3, 0), (0, 2)]
    matches_df = matches(
        *(result(i, 1, 2, s, match_date=day(i)) for i, s in enumerate(scores, 1))
    )
    assert collect_sorted_rows(teams.team_streaks(matches_df))[0] == (
        1,
        2,
        2,
        1,
        day(1),
        "L",
        1,
    )


def test_congestion_window_includes_start_and_excludes_simultaneous_kickoffs(matches):
    kickoffs = [day(1), day(2), day(15), day(15), day(15, microseconds=1)]
    matches_df = matches(
        *(result(i, 1, None, match_date=ts) for i, ts in enumerate(kickoffs))
    )
    assert [
        row[2:] for row in collect_sorted_rows(fixtures.fixture_congestion(matches_df))
    ] == [
        (None, 0, False),
        (86_400, 1, False),
        (13 * 86_400, 2, True),
        (0, 2, True),
        (0, 3, True),
    ]


def test_preview_excludes_results_with_same_kickoff(matches):
    matches_df = matches(
        result(1, 2, 1, match_date=day(1)),
        result(2, 1, 2, match_date=day(2)),
        result(3, 1, 2, match_date=day(2), match_status="TIMED"),
    )
    assert collect_sorted_rows(fixtures.fixture_previews(matches_df)) == [
        (3, 1, 0, 1, 3, 1)
    ]


def test_reverted_score_creates_new_version_and_correction(documents):
    duplicate = document(day(2), (1, 0))
    feed_df = documents(
        document(day(1), (1, 0)),
        duplicate,
        duplicate,
        document(day(3), (1, 1)),
        document(day(3), (1, 0), pos=1),
    )
    assert collect_sorted_rows(
        history.match_history(feed_df), "version", "sightings", "valid_from", "valid_to"
    ) == [
        (1, 2, day(1), day(3)),
        (2, 1, day(3), day(3)),
        (3, 1, day(3), None),
    ]
    assert collect_sorted_rows(history.score_corrections(feed_df)) == [
        (1, 2, 1, 0, 1, 0, day(3), False)
    ]


def test_snapshot_interval_of_exactly_one_day_is_not_a_gap(documents):
    snapshots = [document(ts, (0, 0)) for ts in (day(1), day(2), day(3, seconds=1))]
    feed_df = documents(*snapshots, document(day(5), (0, 0)) | {"competition": None})
    assert collect_sorted_rows(
        deliveries.feed_gaps(feed_df), "gap_start", "gap_seconds", "ongoing"
    ) == [
        (day(2), 86_401, False),
        (day(3, seconds=1), 172_799, True),
    ]


def test_score_correction_retracts_previous_result(matches, documents):
    deltas_df = compute_total_deltas(
        matches(result(1, 1, 2)), documents(document(day(1), (1, 1)))
    )
    assert collect_sorted_rows(
        deltas_df, "team_id", "points", "points_change", "played_change"
    ) == [
        (1, 1, -2, 0),
        (2, 1, 1, 0),
    ]


def test_cancelled_result_is_not_restored_by_late_data_or_reinitialization(
    spark, tmp_path, matches, documents
):
    tables = SeasonTables(spark, str(tmp_path))
    tables.initialize(matches(result(1, 1, 2), result(2, 2, 3)))
    tables.apply(documents(document(day(2), (1, 0), "CANCELLED")))
    tables.apply(documents(document(day(1), (5, 0))))
    tables.initialize(matches(result(1, 1, 2)))
    assert collect_sorted_rows(tables.read(), "rank", "team_id", "played") == [
        (1, 2, 1),
        (2, 3, 1),
    ]
