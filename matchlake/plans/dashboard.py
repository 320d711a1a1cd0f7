"""The denormalized match list that dashboard tools import."""

from pyspark.sql import DataFrame

from matchlake.functions.scoring import IS_FINISHED, goals
from matchlake.functions.times import utc_date
from matchlake.plans.results import with_team_name
from matchlake.sources.csv_export import CsvExport


def build_match_list(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every match with its team names and, if it is finished, its score as a string."""
    score_expr = f"concat({goals('full_time_home')}, ':', {goals('full_time_away')})"
    with_home_name = with_team_name(matches, teams, "home_team_id", "home_team_name")
    return with_team_name(
        with_home_name, teams, "away_team_id", "away_team_name"
    ).selectExpr(
        "match_id",
        f"year({utc_date('match_date')}) AS match_year",
        "match_date",
        "competition_id",
        "season_id",
        "matchday",
        "match_status",
        "home_team_name",
        "away_team_name",
        f"CASE WHEN {IS_FINISHED} THEN {score_expr} END AS score",
        "referee_primary_name",
    )


def export_matches(export: CsvExport, teams: DataFrame, matches: DataFrame) -> str:
    """Overwrite the export with the match list, partitioned by year, and return its location."""
    return export.write(build_match_list(teams, matches), folder_by="match_year")
