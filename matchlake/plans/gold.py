"""The gold refresh: team statistics and league standings, rebuilt from silver.

Only matches with status FINISHED count, using full-time goals with nulls treated as 0. Two
conventions keep the tables consistent with those that dashboards already show:

* A match of a team against itself counts once, from the home side. Unless it is a draw, it is both
  a win and a loss.
* A team without a finished match has ``idle_points``, 1 by default. Pass 0 for stricter standings.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from matchlake.functions.columns import timestamp_ntz_literal, aliased_columns
from matchlake.functions.documents import DEFAULT_COMPETITION
from matchlake.functions.scoring import DRAW_POINTS, IS_FINISHED, WIN_POINTS
from matchlake.operators.merge import union_all
from matchlake.operators.ordered import SkewAwareGroups, with_global_row_number
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.plans.documents import get_latest_versions
from matchlake.plans.results import get_team_appearances
from matchlake.plans.run_log import Run
from matchlake.scratch import materialize
from matchlake.sources.layer import DraftVersion, Version
from matchlake.sources.warehouse import (
    GOLD_STANDINGS,
    GOLD_STATS,
    GOLD_TALLIES,
    SILVER_MATCHES,
    SILVER_TEAMS,
    Warehouse,
)

IDLE_POINTS = 1

# The columns that determine a match's contribution to a team's totals.
RESULT_COLUMNS = (
    "match_status",
    "home_team_id",
    "away_team_id",
    "full_time_home",
    "full_time_away",
)

_STANDINGS_ORDER = (
    "points DESC",
    "goal_difference DESC",
    "collate(team_name, 'UNICODE')",
    "team_id",
)

# Metadata keys for the silver versions that the gold tables and the running totals reflect.
_SHOWN = "silver_release"
_TALLIED = "tallied_release"

_IS_WIN = "if(team_id <=> opponent_id, scored <> conceded, scored > conceded)"
_IS_LOSS = "if(team_id <=> opponent_id, scored <> conceded, scored < conceded)"
_IS_DRAW = "scored = conceded"

# Aggregates over a team's appearances, counting only finished matches.
_TOTALS = {
    "matches_played": "count_if(finished)",
    "wins": f"count_if(finished AND {_IS_WIN})",
    "losses": f"count_if(finished AND {_IS_LOSS})",
    "draws": f"count_if(finished AND {_IS_DRAW})",
    "total_goals_scored": "sum(if(finished, scored, 0))",
    "total_goals_conceded": "sum(if(finished, conceded, 0))",
}


def filter_finished(matches: DataFrame) -> DataFrame:
    """Keep finished matches. Any other status is excluded, even if the match has a score."""
    return matches.filter(IS_FINISHED)


def join_team_matches(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each team to its finished matches; a team with none gets one row of nulls.

    Joining on "home or away" would need a nested loop join, so the matches are unpivoted into
    sides first. An outer join from the teams could not split a skewed team across tasks. An inner
    join can, so teams without matches are added with an anti join against the distinct ids.
    """
    team_names = teams.select("team_id", "team_name")
    appearances = get_team_appearances(
        filter_finished(matches), "match_id", "match_date"
    )
    unmatched_teams = team_names.join(
        appearances.select("team_id").distinct(), "team_id", "left_anti"
    )
    team_matches = null_safe_lookup_join(
        appearances, team_names, ["team_id"], "inner"
    ).selectExpr(
        "team_id",
        "team_name",
        "match_id",
        "match_date",
        "is_home",
        "opponent_id",
        "int(scored) AS goals_for",
        "int(conceded) AS goals_against",
    )
    return team_matches.unionByName(unmatched_teams, allowMissingColumns=True)


def compute_team_stats(
    teams: DataFrame, matches: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each team's results, goal totals and goal averages; zeros if it has not played.

    Args:
        teams: The team table. Team ids missing from it are excluded.
        matches: The match table.
        group_keys: Match columns to group by, such as competition and season. Each group lists
            the teams with a match of any status in it. If empty, all teams are listed.
    """
    team_names = teams.select("team_id", "team_name")
    if group_keys:
        return _totals_to_stats(
            null_safe_lookup_join(
                _aggregate_totals(matches, group_keys), team_names, ["team_id"], "inner"
            ),
            group_keys,
        )
    return _totals_to_stats(
        team_names.join(
            _aggregate_totals(filter_finished(matches), group_keys), "team_id", "left"
        )
    )


def _totals_to_stats(totals: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    return totals.fillna(0, list(_TOTALS)).selectExpr(
        *group_keys,
        "team_id",
        "team_name",
        *(f"int({name}) AS {name}" for name in _TOTALS),
        "int(total_goals_scored - total_goals_conceded) AS goal_difference",
        "total_goals_scored / greatest(matches_played, 1) AS avg_goals_scored",
        "total_goals_conceded / greatest(matches_played, 1) AS avg_goals_conceded",
    )


def _aggregate_totals(matches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    appearances = get_team_appearances(
        matches, *group_keys, f"{IS_FINISHED} AS finished"
    )
    return appearances.groupBy(*group_keys, "team_id").agg(*aliased_columns(**_TOTALS))


def with_points(stats: DataFrame, idle_points: int = IDLE_POINTS) -> DataFrame:
    """Add league points to team statistics."""
    points_expr = f"{WIN_POINTS} * wins + {DRAW_POINTS} * draws"
    return stats.selectExpr(
        "*", f"if(matches_played = 0, {idle_points:d}, {points_expr}) AS points"
    )


def compute_standings(
    stats: DataFrame, group_keys: Sequence[str] = (), idle_points: int = IDLE_POINTS
) -> DataFrame:
    """Rank teams within each group by points, goal difference, name and id.

    Names are compared using Unicode collation, not by code point.
    """
    metric_columns = ("points", "goal_difference", "matches_played")
    standings = with_points(stats, idle_points).select(
        *group_keys, "team_id", "team_name", *metric_columns
    )
    if group_keys:
        # Materialize so that hot key detection does not aggregate the matches a second time.
        standings = materialize(standings)
        ranked = SkewAwareGroups(standings, *group_keys).rank(
            standings, _STANDINGS_ORDER
        )
    else:
        ranked = with_global_row_number(standings, _STANDINGS_ORDER, "rank")
    return ranked.selectExpr(
        *group_keys, "team_id", "team_name", "int(rank) AS rank", *metric_columns
    )


def refresh_gold(
    warehouse: Warehouse,
    run_time: datetime,
    competition_id: int = DEFAULT_COMPETITION.id,
    idle_points: int = IDLE_POINTS,
    run: Run | None = None,
) -> Version:
    """Rebuild both gold tables atomically and return the published version.

    The matches are aggregated once: the standings are ranked from the statistics just written.
    They cover all stored matches; ``competition_id`` is only a label, not a filter. If ``run`` is
    given, its counts are written to the run log in the same version.
    """

    def rebuild(draft: DraftVersion) -> None:
        # Re-read on each attempt so that a retry after a write conflict cannot publish stale data.
        silver = warehouse.silver.current()
        stats = compute_team_stats(
            silver.read(SILVER_TEAMS), silver.read(SILVER_MATCHES)
        )
        _write(draft, GOLD_STATS, stats, run_time, competition_id)
        standings = compute_standings(draft.read(GOLD_STATS), idle_points=idle_points)
        _write(draft, GOLD_STANDINGS, standings, run_time, competition_id)
        draft.adopt(GOLD_TALLIES)
        draft.facts |= {_SHOWN: silver.number, _TALLIED: 0}
        if run:
            run.record(draft, build_refresh_report(warehouse, draft), run_time)

    return warehouse.gold.update(rebuild)


def refresh_gold_incremental(
    warehouse: Warehouse,
    run_time: datetime,
    competition_id: int = DEFAULT_COMPETITION.id,
    idle_points: int = IDLE_POINTS,
    run: Run | None = None,
) -> Version:
    """Publish the same tables as :func:`refresh_gold`, reading only the rewritten matches.

    Gold stores running totals along with the silver version they reflect. Folders removed from
    silver since that version are subtracted and new ones are added, so a batch that is replayed,
    interrupted or superseded by a concurrent job is still counted exactly once. If silver has
    removed more folders than it has retained, the totals are fully recomputed, which reads less.
    """

    def apply_changes(draft: DraftVersion) -> None:
        silver = warehouse.silver.current()
        baseline = warehouse.silver.version(draft.facts.get(_TALLIED, 0))
        current_folders = set(silver.folders(SILVER_MATCHES))
        baseline_folders = set(baseline.folders(SILVER_MATCHES))
        if len(baseline_folders - current_folders) > len(
            baseline_folders & current_folders
        ):
            draft.adopt(GOLD_TALLIES)
            baseline = warehouse.silver.version(0)
        if current_folders != baseline_folders:
            added = silver.read_unshared(SILVER_MATCHES, baseline)
            removed = baseline.read_unshared(SILVER_MATCHES, silver)
            draft.replace(
                GOLD_TALLIES, _apply_deltas(draft.read(GOLD_TALLIES), added, removed)
            )
        team_names = silver.read(SILVER_TEAMS).select("team_id", "team_name")
        stats = _totals_to_stats(
            team_names.join(draft.read(GOLD_TALLIES), "team_id", "left")
        )
        _write(draft, GOLD_STATS, stats, run_time, competition_id)
        standings = compute_standings(draft.read(GOLD_STATS), idle_points=idle_points)
        _write(draft, GOLD_STANDINGS, standings, run_time, competition_id)
        draft.facts |= {_SHOWN: silver.number, _TALLIED: silver.number}
        if run:
            run.record(draft, build_refresh_report(warehouse, draft), run_time)

    return warehouse.gold.update(apply_changes)


def _apply_deltas(totals: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    signed_matches = union_all(
        matches.selectExpr("competition_id", *RESULT_COLUMNS, f"{sign} AS sign")
        for matches, sign in ((added, 1), (removed, -1))
    )
    signed_totals = totals.selectExpr("*", "1 AS sign")
    for deltas in (
        _aggregate_totals(filter_finished(signed_matches), ["sign"]),
        _aggregate_by_competition(signed_matches, "sign"),
    ):
        signed_totals = signed_totals.unionByName(deltas, allowMissingColumns=True)
    sum_exprs = {name: f"sum(sign * {name})" for name in ("matches", *_TOTALS)}
    updated_totals = signed_totals.groupBy("team_id", "competition_id").agg(
        *aliased_columns(**sum_exprs)
    )
    return updated_totals.filter("coalesce(matches, matches_played) > 0")


def _write(
    draft: DraftVersion,
    table: str,
    df: DataFrame,
    run_time: datetime,
    competition_id: int,
) -> None:
    metadata_columns = aliased_columns(
        competition_id=f"{competition_id:d}",
        last_updated=timestamp_ntz_literal(run_time),
    )
    draft.replace(table, df.select("*", *metadata_columns))


def get_standings_with_stats(gold: Version) -> DataFrame:
    """Join the standings to each team's results and goals from the same gold version."""
    standings = gold.read(GOLD_STANDINGS).select(
        "team_id", "team_name", "rank", "points"
    )
    stats = gold.read(GOLD_STATS).select("team_id", *_TOTALS, "goal_difference")
    return standings.join(stats, "team_id")


def count_matches_by_competition(matches: DataFrame) -> DataFrame:
    """Count matches of any status per competition. Null competition ids form their own group."""
    return matches.groupBy("competition_id").agg(*aliased_columns(n="count(*)"))


def build_refresh_report(warehouse: Warehouse, gold: Version) -> DataFrame:
    """Report a gold version's input and output counts as ``metric``, ``competition_id`` and ``n``.

    Match counts come from the running totals if available, otherwise from one scan of silver.
    """
    silver = warehouse.silver.version(gold.facts[_SHOWN])
    if gold.facts[_TALLIED]:
        competition_counts = gold.read(GOLD_TALLIES).filter("team_id IS NULL")
    else:
        competition_counts = _aggregate_by_competition(silver.read(SILVER_MATCHES))
    tables = {
        "silver_teams": silver.read(SILVER_TEAMS),
        GOLD_STATS: gold.read(GOLD_STATS),
        GOLD_STANDINGS: gold.read(GOLD_STANDINGS),
    }
    # Seed each total with 0 so that empty tables still appear in the report.
    metric_names = ", ".join(map(repr, [*tables, "finished_matches"]))
    null_competition = "bigint(NULL) AS competition_id"
    partial_counts = [
        warehouse.spark.sql(
            f"SELECT explode(array({metric_names})) AS metric, {null_competition}, 0L AS n"
        ),
        competition_counts.selectExpr(
            """stack(2, 'competition_matches', competition_id, matches,
                        'finished_matches', NULL, matches_played) AS (metric, competition_id, n)"""
        ),
        *(
            tables[name].selectExpr(f"'{name}' AS metric", null_competition, "1L AS n")
            for name in tables
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("metric", "competition_id")
        .agg(*aliased_columns(n="sum(n)"))
    )


def _aggregate_by_competition(matches: DataFrame, *keys: str) -> DataFrame:
    counts = aliased_columns(
        matches="count(*)", matches_played=f"count_if({IS_FINISHED})"
    )
    return matches.groupBy("competition_id", *keys).agg(*counts)


def compute_total_deltas(matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the team totals that upserting each match's latest document would change, with deltas.

    An updated match is counted before and after, so corrected and withdrawn results are retracted.
    """
    result_struct = f"struct({', '.join(RESULT_COLUMNS)})"
    existing = matches.selectExpr("match_id", f"{result_struct} AS old")
    updates = get_latest_versions(documents, *RESULT_COLUMNS).selectExpr(
        "match_id", f"{result_struct} AS new"
    )
    versions = existing.join(updates, "match_id", "full").selectExpr(
        "stack(2, old, true, new IS NULL, new, false, true) AS (version, before, after)"
    )
    finished_matches = filter_finished(versions.select("version.*", "before", "after"))
    appearances = get_team_appearances(finished_matches, "before", "after")
    metric_exprs = {
        "played": "1",
        "scored": "scored",
        "conceded": "conceded",
        "points": f"if({_IS_WIN}, {WIN_POINTS}, if({_IS_DRAW}, {DRAW_POINTS}, 0))",
    }
    total_exprs = {
        name: f"sum(int(after) * {expr})" for name, expr in metric_exprs.items()
    }
    delta_exprs = {
        f"{name}_change": f"sum((int(after) - int(before)) * {expr})"
        for name, expr in metric_exprs.items()
    }
    team_totals = appearances.groupBy("team_id").agg(
        *aliased_columns(**total_exprs, **delta_exprs)
    )
    return team_totals.filter(" OR ".join(f"{name} <> 0" for name in delta_exprs))
