"""Queries that train and evaluate the models on an extract's stored matches.

Each trained model publishes its metrics as a small table, available in SQL as ``<model>_report``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import evaluation, forecasts, profiles
from matchlake.models.finish_odds import simulate_finish_odds
from matchlake.models.goal_rates import fit_goal_rates
from matchlake.models.reports import publish_report, get_report_location
from matchlake.scratch import materialize
from matchlake.sources.extract import Extract, Source

NEW_SEASON_CUTOFF = datetime(2025, 7, 1)
MID_SEASON_CUTOFF = datetime(2025, 1, 1)


def goal_rate_model(
    spark: SparkSession, source: Source, cutoff: datetime = NEW_SEASON_CUTOFF
) -> DataFrame:
    """Fit and save the goal rate model, and predict expected goals for matches from ``cutoff`` on."""
    matches = Extract(spark, source).matches
    model = fit_goal_rates(matches, cutoff)
    model.save(get_report_location(spark, "goal_rates"))
    predictions = model.predict(forecasts.get_fixtures_from(matches, cutoff))
    error = evaluation.evaluate_expected_goals(predictions, matches, cutoff)
    publish_report("goal_rate_model", error.as_table(spark))
    return predictions.select("match_id", "expected_home", "expected_away")


def match_outcome_model(
    spark: SparkSession, source: Source, cutoff: datetime = NEW_SEASON_CUTOFF
) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches from ``cutoff`` on."""
    matches = Extract(spark, source).matches
    fixtures = forecasts.get_fixtures_from(matches, cutoff)
    predictions = forecasts.with_outcome_probabilities(
        fit_goal_rates(matches, cutoff), fixtures
    )
    loss = evaluation.evaluate_outcome_probabilities(predictions, matches, cutoff)
    publish_report("match_outcome_model", loss.as_table(spark))
    return predictions.select("match_id", "p_home", "p_draw", "p_away")


def season_points_forecast(
    spark: SparkSession, source: Source, cutoff: datetime = MID_SEASON_CUTOFF
) -> DataFrame:
    """Forecast each team's season points as of ``cutoff``."""
    matches = Extract(spark, source).matches
    model = fit_goal_rates(matches, cutoff)
    forecast = materialize(forecasts.backtest_season_points(model, matches, cutoff))
    publish_report(
        "season_points_forecast",
        evaluation.evaluate_points_forecast(forecast).as_table(spark),
    )
    return forecast.drop("actual_points")


def season_finish_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each team's probability of finishing first, in the top four and in the bottom three."""
    return simulate_finish_odds(Extract(spark, source).matches)


def team_profile_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster teams into five profiles by goals scored, goals conceded and draw rate."""
    clustered = profiles.cluster_team_profiles(Extract(spark, source).matches)
    publish_report("team_profile_clusters", profiles.summarize_clusters(clustered))
    return clustered
