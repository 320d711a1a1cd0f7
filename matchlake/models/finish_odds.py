"""Monte Carlo simulation of open matches to estimate each team's finishing position probabilities.

Each match has its own random seed, so both teams get the same outcomes in any task. Teams can
therefore be simulated independently, and a task keeps only the top and bottom teams of each trial.
These partial standings can be merged, which allows a very large season to be split across tasks.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import (
    DRAW_POINTS,
    HAS_SEASON,
    HAS_TWO_TEAMS,
    IS_FINISHED,
    SEASON,
    OPEN_STATUSES,
    WIN_POINTS,
    is_in,
)
from matchlake.operators.skew import HotKeys, null_safe_lookup_join
from matchlake.plans.results import unpivot_sides
from matchlake.scratch import materialize
from matchlake.session import get_shuffle_partitions

DRAW_PROBABILITY = 0.25

_TOP, _BOTTOM = 4, 3
# Positions covered by each probability column, in standings sorted from last to first.
_POSITION_SLICES = {
    "p_first": np.s_[-1:],
    "p_top_four": np.s_[-_TOP:],
    "p_bottom_three": np.s_[:_BOTTOM],
}
_MERGE_BATCH_SIZE = 32

_TEAM_KEYS = (*SEASON, "team_id")
_ODDS_SCHEMA = ", ".join(
    [
        *(f"{key} BIGINT" for key in _TEAM_KEYS),
        *(f"{name} DOUBLE" for name in _POSITION_SLICES),
    ]
)
_TOP_BOTTOM_SCHEMA = (
    "competition_id BIGINT, season_id BIGINT, scores BINARY, teams BINARY"
)

Batches = Iterator[pa.RecordBatch]


class _SimulatedStandings(NamedTuple):
    """Partial standings of a season, one row per trial. A score is points plus a tiebreaker in [0, 1)."""

    season: tuple[int, int]
    scores: np.ndarray
    teams: np.ndarray


def simulate_finish_odds(
    matches: DataFrame, trials: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return ``points``, ``p_first``, ``p_top_four`` and ``p_bottom_three`` per team and season.

    A team's weight is (points + 1) / (results + 1). An open match is a draw with probability
    ``DRAW_PROBABILITY``; otherwise the winner is sampled in proportion to the weights. Ties on final
    points are broken at random. Only finished and open matches between two different teams in a
    known season are included.

    The standard error is at most 0.5 / sqrt(``trials``). The result is deterministic for a given
    input and ``seed``, regardless of partitioning.
    """
    if trials < 1:
        raise ValueError("At least one trial is needed")
    is_open = is_in("match_status", OPEN_STATUSES)
    eligible_matches = matches.filter(
        f"{HAS_SEASON} AND {HAS_TWO_TEAMS} AND ({IS_FINISHED} OR {is_open})"
    )
    sides = unpivot_sides(
        eligible_matches, *SEASON, "match_id", f"{is_open} AS is_open"
    )
    points_expr = "sum(if(is_open, 0, points))"
    aggregates = aliased_columns(
        points=points_expr, weight=f"({points_expr} + 1) / (count_if(NOT is_open) + 1)"
    )
    standings = materialize(sides.groupBy(*_TEAM_KEYS).agg(*aggregates))
    odds = _simulate_seasons(
        materialize(_entries(standings, sides.filter("is_open"), seed)), trials
    )
    standings_with_odds = standings.join(odds, list(_TEAM_KEYS), "left").fillna(
        0, list(_POSITION_SLICES)
    )
    return standings_with_odds.select(*_TEAM_KEYS, "points", *_POSITION_SLICES)


def _entries(standings: DataFrame, open_sides: DataFrame, seed: int) -> DataFrame:
    """Build the simulation input: one row per team, plus one for each of its open matches.

    Team rows hold the team's own weight, and match rows hold the opponent's.
    """

    def build_seed_expr(*keys: str) -> str:
        return f"shiftrightunsigned(xxhash64({seed:d}L, {', '.join(keys)}), 1) AS seed"

    opponents = standings.selectExpr(*SEASON, "team_id AS opponent_id", "weight")
    fixtures = null_safe_lookup_join(
        open_sides, opponents, [*SEASON, "opponent_id"], "inner"
    )
    return standings.selectExpr("*", build_seed_expr(*_TEAM_KEYS)).unionByName(
        fixtures.selectExpr(
            *_TEAM_KEYS, "weight", build_seed_expr("match_id"), "is_home"
        ),
        allowMissingColumns=True,
    )


def _simulate_seasons(entries: DataFrame, trials: int) -> DataFrame:
    """Return probabilities for teams that finish in a top or bottom position in any trial."""

    def simulate_full_seasons(batches: Batches) -> Batches:
        return map(_compute_odds, _ends(_simulate_team_scores(batches, trials)))

    def simulate_partial_standings(batches: Batches) -> Batches:
        for season, scores, teams in _ends(_simulate_team_scores(batches, trials)):
            values = (*season, scores.tobytes(), teams.tobytes())
            yield pa.record_batch(
                [[value] for value in values], [*SEASON, "scores", "teams"]
            )

    def merge_partial_standings(batches: Batches) -> Batches:
        partials = (
            _SimulatedStandings(
                itemgetter(*SEASON)(row),
                np.frombuffer(row["scores"], np.float64).reshape(trials, -1),
                np.frombuffer(row["teams"], np.int64).reshape(trials, -1),
            )
            for row in _iter_rows(batches)
        )
        return map(_compute_odds, _ends(partials))

    hot_keys = HotKeys(entries, SEASON)
    sort_keys = (*_TEAM_KEYS, "is_home")
    unskewed = _repartition_and_sort(
        entries.filter(f"NOT {hot_keys.test()}"), SEASON, sort_keys
    )
    odds = unskewed.mapInArrow(simulate_full_seasons, _ODDS_SCHEMA)
    if not hot_keys:
        return odds
    salted = _repartition_and_sort(
        hot_keys.scatter(entries.filter(hot_keys.test()), "team_id"),
        hot_keys.salted_keys,
        sort_keys,
    )
    partials = _repartition_and_sort(
        salted.mapInArrow(simulate_partial_standings, _TOP_BOTTOM_SCHEMA),
        SEASON,
        SEASON,
    )
    return odds.union(partials.mapInArrow(merge_partial_standings, _ODDS_SCHEMA))


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # The data is small but CPU-intensive, so set an explicit partition count to prevent coalescing.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*order)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _simulate_team_scores(
    batches: Batches, trials: int
) -> Iterator[_SimulatedStandings]:
    """Yield each team's simulated final scores. Input must be sorted by team, team row first."""
    for (*season, team_id), rows in itertools.groupby(
        _iter_rows(batches), itemgetter(*_TEAM_KEYS)
    ):
        team = next(rows)
        points = np.full(trials, team["points"])
        for fixture in rows:
            samples = np.random.default_rng(fixture["seed"]).random(trials)
            team_samples = samples if fixture["is_home"] else 1 - samples
            p_win = (
                (1 - DRAW_PROBABILITY)
                * team["weight"]
                / (team["weight"] + fixture["weight"])
            )
            points += np.where(
                team_samples < p_win,
                WIN_POINTS,
                DRAW_POINTS * (team_samples < p_win + DRAW_PROBABILITY),
            )
        scores = points + np.random.default_rng(team["seed"]).random(trials)
        yield _SimulatedStandings(
            tuple(season), scores[:, None], np.full((trials, 1), team_id, np.int64)
        )


def _ends(partials: Iterable[_SimulatedStandings]) -> Iterator[_SimulatedStandings]:
    """Merge each season's consecutive partial standings into its bottom and top teams, sorted by score."""
    for season, season_partials in itertools.groupby(
        partials, lambda standings: standings.season
    ):
        merged = []
        while batch := list(itertools.islice(season_partials, _MERGE_BATCH_SIZE)):
            scores = np.hstack([standings.scores for standings in merged + batch])
            teams = np.hstack([standings.teams for standings in merged + batch])
            indices = np.delete(scores.argsort(axis=1), np.s_[_BOTTOM:-_TOP], axis=1)
            merged = [
                _SimulatedStandings(
                    season,
                    *(np.take_along_axis(v, indices, 1) for v in (scores, teams)),
                )
            ]
        yield from merged


def _compute_odds(ends: _SimulatedStandings) -> pa.RecordBatch:
    teams = np.unique(ends.teams)
    team_indices = np.searchsorted(teams, ends.teams)
    season_columns = {
        key: np.full(len(teams), value, np.int64)
        for key, value in zip(SEASON, ends.season)
    }
    probabilities = {
        name: np.bincount(team_indices[:, positions].ravel(), minlength=len(teams))
        / len(team_indices)
        for name, positions in _POSITION_SLICES.items()
    }
    return pa.record_batch(season_columns | {"team_id": teams} | probabilities)
