"""Test team ratings and entity resolution against Python reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake.ratings import queries, strength
from matchlake.sources.extract import Extract
from tests.brute_force import close_pairs, find_connected_components
from tests.builders import read_match_results, read_records, collect_sorted_rows


def read_defeats_and_match_counts(extract_dir):
    """Return (loser, winner) pairs for decisive matches and each team's total match count."""
    results = read_match_results(extract_dir)
    defeats = [(a, h) if hg > ag else (h, a) for _, h, a, hg, ag in results if hg != ag]
    return defeats, Counter(team for _, h, a, _, _ in results for team in (h, a))


def test_elo_ratings_match_reference(spark, any_extract):
    games_by_month = defaultdict(list)
    for match, home, away, home_goals, away_goals in read_match_results(any_extract):
        score = (np.sign(home_goals - away_goals) + 1) / 2
        month = match["match_date"].date().replace(day=1)
        games_by_month[month] += [(home, away, score), (away, home, 1 - score)]
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, games in sorted(games_by_month.items()):
        residuals_by_team = defaultdict(list)
        for team, opponent, score in games:
            rating_diff = ratings[opponent] - ratings[team]
            residuals_by_team[team].append(score - 1 / (1 + 10 ** (rating_diff / 400)))
        for team, residuals in residuals_by_team.items():
            ratings[team] += 40 * np.mean(residuals)
            expected.append(
                (team, month, len(residuals), pytest.approx(ratings[team], rel=1e-12))
            )
    assert collect_sorted_rows(queries.team_elo_ratings(spark, any_extract)) == sorted(
        expected
    )


def test_pagerank_matches_reference(spark, any_extract):
    defeats, teams = read_defeats_and_match_counts(any_extract)
    losses = Counter(loser for loser, _ in defeats)
    wins = Counter(winner for _, winner in defeats)
    scores = {team: 1 / len(teams) for team in teams}
    for _ in range(20):
        dangling_mass = sum(scores[team] for team in teams if not losses[team])
        contributions = {team: dangling_mass / len(teams) for team in teams}
        for loser, winner in defeats:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams
        }
    assert collect_sorted_rows(queries.team_pagerank(spark, any_extract)) == [
        (team, wins[team], losses[team], pytest.approx(scores[team], rel=1e-9))
        for team in sorted(teams)
    ]


def test_adjusted_ratings_match_exact_colley_solution(spark, any_extract):
    defeats, match_counts = read_defeats_and_match_counts(any_extract)
    losses = Counter(loser for loser, _ in defeats)
    wins = Counter(winner for _, winner in defeats)
    index = {team: i for i, team in enumerate(sorted(match_counts))}
    matrix = np.diag([2.0 + match_counts[team] for team in index])
    for _, home, away, _, _ in read_match_results(any_extract):
        matrix[index[home], index[away]] -= 1
        matrix[index[away], index[home]] -= 1
    exact_ratings = np.linalg.solve(
        matrix, [1 + (wins[team] - losses[team]) / 2 for team in index]
    )
    assert collect_sorted_rows(queries.team_adjusted_ratings(spark, any_extract)) == [
        (
            team,
            match_counts[team],
            wins[team],
            losses[team],
            pytest.approx(rating, rel=1e-3, abs=1e-5),
        )
        for team, rating in zip(index, exact_ratings)
    ]


def test_colley_ratings_raise_when_not_converged(spark, awkward):
    with pytest.raises(strength.NotConvergedError):
        strength.compute_colley_ratings(
            Extract(spark, awkward).matches, max_iterations=2
        )


def test_identity_groups_match_connected_components(spark, any_extract):
    teams = read_records(any_extract, "stored_teams")

    def get_identity_keys(team):
        attributes = {
            "name": team["team_name"].lower().replace(" ", ""),
            "crest": team["crest"],
        }
        return {item for item in attributes.items() if item[1]}

    edges = [
        (a["team_id"], b["team_id"])
        for a in teams
        for b in teams
        if get_identity_keys(a) & get_identity_keys(b)
    ]
    finished_pairings = [
        {match["home_team_id"], match["away_team_id"]}
        for match in read_records(any_extract, "stored_matches")
        if match["match_status"] == "FINISHED"
    ]
    assert collect_sorted_rows(queries.team_identity_groups(spark, any_extract)) == [
        (
            team,
            min(component),
            len(component),
            sum(bool(component & pairing) for pairing in finished_pairings),
        )
        for team, component in find_connected_components(
            [team["team_id"] for team in teams], edges
        ).items()
    ]


def test_similar_team_names_match_brute_force(spark, any_extract):
    teams = read_records(any_extract, "stored_teams")
    names = {team["team_id"]: team["team_name"].lower().strip(" ") for team in teams}
    expected = close_pairs({team: name for team, name in names.items() if name})
    assert (
        collect_sorted_rows(queries.similar_team_names(spark, any_extract)) == expected
    )
