"""Tests for simulated finish probabilities against exact enumeration of all season outcomes."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake import schemas
from matchlake.models.finish_odds import simulate_finish_odds
from matchlake.models.queries import season_finish_odds
from matchlake.session import HOT_GROUP_ROWS
from tests.builders import frame, result, collect_sorted_rows

PLAYED_MATCHES = [
    (1, 2, (2, 0)),
    (3, 4, (None, None)),
    (5, 6, (0, 1)),
    (1, 7, (1, 1)),
    (8, 3, (3, None)),
]
OPEN = [(1, 6), (6, 8), (2, 9), (4, 5), (8, 1), (1, 6)]
OPEN_STATUSES = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "POSTPONED", "SUSPENDED")


def compute_exact_odds():
    points = Counter(dict.fromkeys(range(1, 10), 0))
    games_played = Counter()
    for home, away, score in PLAYED_MATCHES:
        goal_diff = (score[0] or 0) - (score[1] or 0)
        points.update(
            {
                home: 3 * (goal_diff > 0) + (goal_diff == 0),
                away: 3 * (goal_diff < 0) + (goal_diff == 0),
            }
        )
        games_played.update([home, away])
    weights = {team: (points[team] + 1) / (games_played[team] + 1) for team in points}

    def get_outcomes(home, away):
        scale = 0.75 / (weights[home] + weights[away])
        wins = [(scale * weights[team], {team: 3}) for team in (home, away)]
        return [*wins, (0.25, {home: 1, away: 1})]

    odds = defaultdict(lambda: np.zeros(3))
    for scenario in itertools.product(*itertools.starmap(get_outcomes, OPEN)):
        final_points = points.copy()
        probability = math.prod(p for p, _ in scenario)
        for _, points_earned in scenario:
            final_points.update(points_earned)
        sorted_points = np.array(sorted(final_points.values(), reverse=True))
        for team, total in final_points.items():
            ranks = np.flatnonzero(sorted_points == total)
            odds[team] += probability * np.mean(
                [ranks < 1, ranks < 4, ranks >= len(final_points) - 3], 1
            )
    return points, odds


def test_simulated_odds_match_exact_enumeration(spark):
    records = [result(n, *match) for n, match in enumerate(PLAYED_MATCHES)]
    records += [
        result(10 + n, *pair, (9, 0), match_status=status)
        for n, (pair, status) in enumerate(zip(OPEN, OPEN_STATUSES))
    ]
    ignored_records = [
        result(20, 1, 1),
        result(21, 1, None),
        result(22, 1, 10, match_status="CANCELLED"),
        result(23, 1, 10, match_status="finished"),
        result(24, 1, 10, season_id=None),
    ]
    actual = collect_sorted_rows(
        simulate_finish_odds(frame(spark, schemas.MATCHES, records + ignored_records))
    )
    points, exact_odds = compute_exact_odds()
    assert [row[:4] for row in actual] == [
        (1, 1, *item) for item in sorted(points.items())
    ]
    for _, _, team, _, *probabilities in actual:
        assert probabilities == pytest.approx(exact_odds[team], abs=0.02)


def test_completed_two_team_season_has_deterministic_odds(spark):
    matches_df = frame(spark, schemas.MATCHES, [result(1, -5, 2**62)])
    assert collect_sorted_rows(simulate_finish_odds(matches_df)) == [
        (1, 1, -5, 3, 1, 1, 1),
        (1, 1, 2**62, 0, 0, 1, 1),
    ]


def test_splitting_skewed_season_preserves_odds(spark, configure):
    records = [
        result(
            n,
            n % 90,
            n * 7 % 89,
            (n % 3, 1),
            match_status="TIMED" if n % 2 else "FINISHED",
        )
        for n in range(400)
    ]
    matches_df = frame(
        spark, schemas.MATCHES, [*records, result(400, 1, 2, season_id=2)]
    )
    expected = collect_sorted_rows(simulate_finish_odds(matches_df, trials=500))
    configure({HOT_GROUP_ROWS: 20})
    assert (
        collect_sorted_rows(simulate_finish_odds(matches_df.repartition(5), trials=500))
        == expected
    )


def test_season_probabilities_sum_to_available_positions(spark, any_extract):
    odds_by_season = defaultdict(list)
    for competition, season, _, _, *probabilities in collect_sorted_rows(
        season_finish_odds(spark, any_extract)
    ):
        odds_by_season[competition, season].append(probabilities)
    for team_odds in odds_by_season.values():
        assert np.sum(team_odds, axis=0) == pytest.approx(
            np.minimum([1, 4, 3], len(team_odds)), abs=1e-9
        )
