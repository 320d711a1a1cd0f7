"""Per-team views of matches, shared by the gold layer and the analyses.

A *result* is a finished match between two different teams. Only full-time goals count, and null
goals are treated as 0. Unlike gold, the analyses exclude matches with a missing team.
"""

from pyspark.sql import DataFrame

from matchlake.functions.scoring import (
    HAS_SEASON,
    IS_RESULT,
    SEASON,
    case_by_outcome,
    goals,
    points,
)
from matchlake.operators.skew import null_safe_lookup_join


def filter_results(matches: DataFrame) -> DataFrame:
    """Filter matches to results and add non-null ``home_goals`` and ``away_goals`` columns."""
    return matches.filter(IS_RESULT).selectExpr(
        "*",
        f"{goals('full_time_home')} AS home_goals",
        f"{goals('full_time_away')} AS away_goals",
    )


def unpivot_sides(matches: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each match into a home row and an away row, passing through ``columns``."""
    home_goals = goals("full_time_home")
    away_goals = goals("full_time_away")
    sides = matches.selectExpr(
        "*", "explode(array(true, false)) AS is_home"
    ).selectExpr(
        *columns,
        "if(is_home, home_team_id, away_team_id) AS team_id",
        "if(is_home, away_team_id, home_team_id) AS opponent_id",
        "is_home",
        f"if(is_home, {home_goals}, {away_goals}) AS scored",
        f"if(is_home, {away_goals}, {home_goals}) AS conceded",
    )
    outcome_expr = case_by_outcome("scored", "conceded", "'W'", "'D'", "'L'")
    return sides.selectExpr(
        "*", f"{outcome_expr} AS outcome", f"{points('scored', 'conceded')} AS points"
    )


def get_team_appearances(matches: DataFrame, *columns: str) -> DataFrame:
    """Return one row per match and distinct non-null team, regardless of match status."""
    return unpivot_sides(matches, *columns).filter(
        "team_id IS NOT NULL AND (is_home OR NOT team_id <=> opponent_id)"
    )


def get_result_sides(matches: DataFrame, *columns: str) -> DataFrame:
    """Return the home and away rows of each result."""
    return unpivot_sides(matches.filter(IS_RESULT), *columns)


def get_season_sides(matches: DataFrame, *columns: str) -> DataFrame:
    """Return the home and away rows of each result that has a competition and season."""
    return get_result_sides(matches.filter(HAS_SEASON), *SEASON, *columns)


# Aggregates over the unpivoted rows that produce league standings, and the standings sort order.
STANDINGS_AGGREGATES = {
    "played": "count(*)",
    "points": "sum(points)",
    "goal_difference": "sum(scored - conceded)",
}
STANDINGS_ORDER = ("points DESC", "goal_difference DESC", "team_id")


def with_team_name(
    df: DataFrame, teams: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the team name for ``id_column`` as ``name_column``; null if the id is null or unknown.

    The team table grows with the data, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    team_names = teams.selectExpr(
        f"team_id AS {id_column}", f"team_name AS {name_column}"
    )
    return null_safe_lookup_join(df, team_names, [id_column])
