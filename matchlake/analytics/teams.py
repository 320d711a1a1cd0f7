"""Team performance over time: form, streaks, head-to-head records and comebacks.

One placeholder team plays in many competitions at once and is a hot key, so every ordered scan of
a team's matches uses :class:`SkewAwareGroups`.
"""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import case_by_outcome
from matchlake.operators.ordered import (
    SkewAwareGroups,
    position,
    running_sum,
    trailing_values,
)
from matchlake.plans.results import get_result_sides, with_team_name

FORM_LENGTH = 5
MATCH_ORDER = ("match_date", "match_id")

# Each streak type is named after the outcomes that extend it.
_STREAK_TYPES = ("W", "D", "L", "WD")


def team_form(matches: DataFrame, form_length: int = FORM_LENGTH) -> DataFrame:
    """Compute rolling outcomes, points and goals over each team's last ``form_length`` results."""
    sides = get_result_sides(matches, *MATCH_ORDER)
    recent_results = SkewAwareGroups(sides, "team_id").scan(
        sides,
        MATCH_ORDER,
        match_number=position(),
        recent=trailing_values(
            "struct(outcome, points, scored, conceded)", form_length
        ),
    )
    total_exprs = {
        f"form_{name}": f"aggregate(recent.{name}, 0L, (total, amount) -> total + amount)"
        for name in ("points", "scored", "conceded")
    }
    return recent_results.select(
        "team_id",
        "match_id",
        "match_number",
        *aliased_columns(form="array_join(recent.outcome, '')", **total_exprs),
    )


def team_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak.

    Uses the gaps-and-islands technique: results in the same streak share a running count of
    streak-breaking results, which serves as the grouping key.
    """
    sides = get_result_sides(matches, *MATCH_ORDER).select(
        "team_id", *MATCH_ORDER, "outcome"
    )
    break_counts = {
        f"breaks_{kind}": running_sum(f"int(NOT contains('{kind}', outcome))")
        for kind in _STREAK_TYPES
    }
    stack_args = ", ".join(f"'{kind}', breaks_{kind}" for kind in _STREAK_TYPES)
    streaks = (
        SkewAwareGroups(sides, "team_id")
        .scan(sides, MATCH_ORDER, number=position(), **break_counts)
        .selectExpr("*", f"stack({len(_STREAK_TYPES)}, {stack_args}) AS (kind, run)")
        .filter("contains(kind, outcome)")
        .groupBy("team_id", "kind", "run")
        .agg(
            *aliased_columns(
                length="count(*)", started="min(match_date)", ended="max(number)"
            )
        )
    )
    streak_stats = streaks.groupBy("team_id").agg(
        *aliased_columns(
            wins="max(if(kind = 'W', length, 0))",
            losses="max(if(kind = 'L', length, 0))",
            unbeaten="max(struct(length, -ended, started)) FILTER (WHERE kind = 'WD')",
            ongoing="max(struct(ended, kind, length)) FILTER (WHERE kind <> 'WD')",
        )
    )
    return streak_stats.selectExpr(
        "team_id",
        "wins AS longest_wins",
        "coalesce(unbeaten.length, 0) AS longest_unbeaten",
        "losses AS longest_losses",
        "unbeaten.started AS unbeaten_from",
        "ongoing.kind AS current_outcome",
        "ongoing.length AS current_length",
    )


def head_to_head_records(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the all-time record per pair of teams that have met; ``team_a`` has the smaller id."""
    agg_exprs = {
        "meetings": "count(*)",
        "a_wins": "count_if(outcome = 'W')",
        "draws": "count_if(outcome = 'D')",
        "b_wins": "count_if(outcome = 'L')",
        "a_goals": "sum(scored)",
        "b_goals": "sum(conceded)",
        "last_match_id": "max(struct(match_date, match_id)).match_id",
        "last_match_date": "max(match_date)",
    }
    records = (
        get_result_sides(matches, *MATCH_ORDER)
        .filter("team_id < opponent_id")
        .groupBy(*aliased_columns(team_a="team_id", team_b="opponent_id"))
        .agg(*aliased_columns(**agg_exprs))
    )
    records = with_team_name(records, teams, "team_a", "name_a")
    records = with_team_name(records, teams, "team_b", "name_b")
    return records.select("team_a", "team_b", "name_a", "name_b", *agg_exprs)


def half_time_turnarounds(matches: DataFrame) -> DataFrame:
    """Aggregate each team's final results by half-time state: AHEAD, LEVEL or BEHIND."""
    sides = get_result_sides(
        matches.filter("half_time_home IS NOT NULL AND half_time_away IS NOT NULL"),
        "if(is_home, half_time_home, half_time_away) AS half_scored",
        "if(is_home, half_time_away, half_time_home) AS half_conceded",
    )
    state_expr = case_by_outcome(
        "half_scored", "half_conceded", "'AHEAD'", "'LEVEL'", "'BEHIND'"
    )
    return sides.groupBy("team_id", *aliased_columns(half_time_state=state_expr)).agg(
        *aliased_columns(
            matches="count(*)",
            wins="count_if(outcome = 'W')",
            draws="count_if(outcome = 'D')",
            losses="count_if(outcome = 'L')",
            points_per_match="avg(points)",
            second_half_scored="sum(scored - half_scored)",
            second_half_conceded="sum(conceded - half_conceded)",
        )
    )
