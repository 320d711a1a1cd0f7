"""Competition-level aggregates: season summaries, rollups, biggest wins and cup runs."""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import (
    HAS_SEASON,
    IS_FINISHED,
    KNOCKOUT_STAGES,
    SEASON,
    goals,
    is_in,
)
from matchlake.operators.merge import top_n_per_key
from matchlake.plans.results import filter_results, get_season_sides, with_team_name


def season_summary(matches: DataFrame) -> DataFrame:
    """Return match, result and team counts and the kick-off range per competition and season."""
    sides = matches.selectExpr(
        "*", "posexplode(array(home_team_id, away_team_id)) AS (side, team_id)"
    )
    return sides.groupBy(*SEASON).agg(
        *aliased_columns(
            matches="count_if(side = 0)",
            finished=f"count_if(side = 0 AND {IS_FINISHED})",
            teams="count(DISTINCT team_id)",
            first_kickoff="min(match_date)",
            last_kickoff="max(match_date)",
        )
    )


def competition_rollup(matches: DataFrame) -> DataFrame:
    """Roll up matches, outcomes and goals by season, competition and area, with a grand total.

    Matches are pre-aggregated by scoreline and the exact median is computed from those frequencies,
    so even the grand total buffers only one entry per distinct goal count.
    """
    keys = ("area_id", *SEASON)
    home_goals = goals("full_time_home")
    away_goals = goals("full_time_away")
    scoreline_counts = matches.groupBy(
        *keys,
        *aliased_columns(
            total=f"CASE WHEN {IS_FINISHED} THEN {home_goals} + {away_goals} END",
            lead=f"CASE WHEN {IS_FINISHED} THEN int(sign({home_goals} - {away_goals})) END",
        ),
    ).agg(*aliased_columns(n="count(*)"))

    def count_where(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    measures = aliased_columns(
        matches="coalesce(sum(n), 0)",
        finished=count_where("lead IS NOT NULL"),
        home_wins=count_where("lead > 0"),
        draws=count_where("lead = 0"),
        away_wins=count_where("lead < 0"),
        goals="coalesce(sum(n * total), 0)",
        goals_per_match=f"try_divide(sum(n * total), {count_where('lead IS NOT NULL')})",
        median_goals="percentile(total, 0.5, n)",
    )
    level_expr = "CASE grouping_id() WHEN 0 THEN 'SEASON' WHEN 1 THEN 'COMPETITION' ELSE 'AREA' END"
    subtotals = scoreline_counts.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        *aliased_columns(level=level_expr), *measures
    )
    # Aggregate the grand total separately: a grouping set would return no row for empty input.
    grand_total = scoreline_counts.agg(*aliased_columns(level="'ALL'"), *measures)
    report = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return report.select("level", *keys, *grand_total.drop("level").columns)


def biggest_wins(teams: DataFrame, matches: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top wins by margin per competition and season; tie-break on goals, then date."""
    wins = (
        filter_results(matches.filter(HAS_SEASON))
        .filter("home_goals <> away_goals")
        .selectExpr(
            *SEASON,
            "match_id",
            "match_date",
            "if(home_goals > away_goals, home_team_id, away_team_id) AS winner_id",
            "if(home_goals > away_goals, away_team_id, home_team_id) AS loser_id",
            "int(greatest(home_goals, away_goals)) AS winner_goals",
            "int(least(home_goals, away_goals)) AS loser_goals",
            "abs(home_goals - away_goals) AS margin",
        )
    )
    order_by = ("margin DESC", "winner_goals DESC", "match_date", "match_id")
    top_wins = top_n_per_key(wins, SEASON, order_by, top_n, "place")
    return with_team_name(top_wins, teams, "winner_id", "winner_name").select(
        *SEASON,
        "place",
        "match_id",
        "winner_id",
        "winner_name",
        "loser_id",
        "winner_goals",
        "loser_goals",
    )


def cup_runs(matches: DataFrame) -> DataFrame:
    """Summarize each team's knockout run, counting wins by the declared winner, not the score."""
    stages_expr = f"array({', '.join(map(repr, KNOCKOUT_STAGES))})"
    knockout_sides = get_season_sides(
        matches.filter(is_in("stage", KNOCKOUT_STAGES)),
        "stage",
        "duration",
        "winner <=> if(is_home, 'HOME_TEAM', 'AWAY_TEAM') AS went_through",
        f"{goals('if(is_home, extra_time_home, extra_time_away)')} AS extra_goals",
        f"{goals('if(is_home, penalties_home, penalties_away)')} AS penalties",
    )
    return knockout_sides.groupBy(*SEASON, "team_id").agg(
        *aliased_columns(
            played="count(*)",
            won="count_if(went_through)",
            won_in_extra_time="count_if(went_through AND duration = 'EXTRA_TIME')",
            won_on_penalties="count_if(went_through AND duration = 'PENALTIES')",
            goals="sum(scored + extra_goals)",
            shootout_goals="sum(penalties)",
            best_stage=f"element_at({stages_expr}, int(max(array_position({stages_expr}, stage))))",
            champion=f"bool_or(went_through AND stage = '{KNOCKOUT_STAGES[-1]}')",
        )
    )
