"""Match statistics and team assignments for referees and other officials."""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.json_values import coerce_integer
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.plans.results import filter_results


def referee_stats(matches: DataFrame) -> DataFrame:
    """Aggregate outcomes, goals and expected home wins per primary referee."""
    latest_name_expr = (
        "max(struct(match_date, match_id, referee_primary_name AS name)) "
        "FILTER (WHERE referee_primary_name IS NOT NULL)"
    )
    count_exprs = {
        "matches": "count(*)",
        "home_wins": "count_if(home_goals > away_goals)",
        "draws": "count_if(home_goals = away_goals)",
        "away_wins": "count_if(home_goals < away_goals)",
    }
    results = filter_results(matches)
    by_competition = (
        results.filter("referee_primary_id IS NOT NULL")
        .groupBy("competition_id", *aliased_columns(referee_id="referee_primary_id"))
        .agg(
            *aliased_columns(
                **count_exprs,
                goals="sum(home_goals + away_goals)",
                latest=latest_name_expr,
            )
        )
    )
    home_win_rates = results.groupBy("competition_id").agg(
        *aliased_columns(home_win_share="avg(int(home_goals > away_goals))")
    )
    return (
        null_safe_lookup_join(by_competition, home_win_rates, ["competition_id"])
        .groupBy("referee_id")
        .agg(
            *aliased_columns(
                referee_name="max(latest).name",
                **{name: f"sum({name})" for name in count_exprs},
                goals_per_match="sum(goals) / sum(matches)",
                expected_home_wins="sum(matches * home_win_share)",
            )
        )
    )


def official_assignments(matches: DataFrame) -> DataFrame:
    """Count matches per official and team, in any role, from the ``referees`` JSON array."""
    officials_expr = "try_cast(try_parse_json(referees) AS ARRAY<STRUCT<id: VARIANT>>)"
    crews = matches.selectExpr(
        "match_date",
        f"transform({officials_expr}, official -> {coerce_integer('official.id')}) AS crew",
        "array_distinct(array_compact(array(home_team_id, away_team_id))) AS teams",
    )
    assignments = crews.selectExpr(
        "*", "explode(array_distinct(array_compact(crew))) AS referee_id"
    ).selectExpr("*", "explode(teams) AS team_id")
    return assignments.groupBy("referee_id", "team_id").agg(
        *aliased_columns(
            matches="count(*)",
            as_primary="count_if(referee_id = get(crew, 0))",
            first_match_date="min(match_date)",
            last_match_date="max(match_date)",
        )
    )
