"""A Poisson goal model with attack and defence factors for each team (Maher, 1982).

A side's expected goals are the mean goals for its venue (home or away), times its own attack, times
the opponent's defence. Both factors are 1 for an average team, and a lower defence is better.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.functions.columns import timestamp_literal, aliased_columns
from matchlake.functions.times import DAY, micros_between
from matchlake.operators.graph import Graph
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.plans.results import get_result_sides, filter_results
from matchlake.scratch import checkpoint
from matchlake.sources.layer import DraftVersion, Layer

# Lower bound that keeps predictions positive even if the data contains anomalous scores.
_MIN_GOAL_RATE = 0.05

_TABLE_SCHEMAS = {
    "team_strengths": schemas.record(
        team_id=schemas.BIGINT, attack=schemas.DOUBLE, defence=schemas.DOUBLE
    ),
    "venue_goals": schemas.record(home=schemas.DOUBLE, away=schemas.DOUBLE),
}


@dataclass(frozen=True)
class GoalRates:
    """A fitted model: mean home and away goals, and each team's attack and defence factors."""

    home_goals: float
    away_goals: float
    strengths: DataFrame

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add ``expected_home`` and ``expected_away`` goals. Unseen teams are treated as average."""
        with_strengths = fixtures
        for side in ("home", "away"):
            factors = self.strengths.toDF(
                *(f"{side}_{name}" for name in self.strengths.columns)
            )
            with_strengths = null_safe_lookup_join(
                with_strengths, factors, [f"{side}_team_id"]
            )

        def build_expected_goals_expr(
            mean_goals: float, side: str, opponent: str
        ) -> str:
            rate = f"{mean_goals}D * coalesce({side}_attack, 1) * coalesce({opponent}_defence, 1)"
            return f"greatest({rate}, {_MIN_GOAL_RATE}D) AS expected_{side}"

        return with_strengths.selectExpr(
            *fixtures.columns,
            build_expected_goals_expr(self.home_goals, "home", "away"),
            build_expected_goals_expr(self.away_goals, "away", "home"),
        )

    def save(self, location: str) -> None:
        """Save the model to ``location``, replacing any existing model."""
        spark = self.strengths.sparkSession
        venue_goals = spark.sql(
            f"SELECT {self.home_goals}D AS home, {self.away_goals}D AS away"
        )

        def write_tables(draft: DraftVersion) -> None:
            draft.replace("team_strengths", self.strengths)
            draft.replace("venue_goals", venue_goals)

        Layer(spark, location, _TABLE_SCHEMAS).update(write_tables)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "GoalRates":
        """Load the latest model saved at ``location``."""
        version = Layer(spark, location, _TABLE_SCHEMAS).current()
        if not version.number:
            raise FileNotFoundError(f"No model has been saved at {location}")
        return cls(*version.read("venue_goals").first(), version.read("team_strengths"))


def fit_goal_rates(
    matches: DataFrame,
    cutoff: datetime,
    half_life_days: float = 730.0,
    prior_matches: float = 8.5,
    tolerance: float = 1e-3,
) -> GoalRates:
    """Fit the model on results before ``cutoff``, using iterative scaling over pairs of opponents.

    Args:
        matches: The match table. Matches on or after ``cutoff`` are ignored.
        cutoff: The as-of time for predictions.
        half_life_days: The half-life of the exponential decay applied to each result's weight.
        prior_matches: The number of average pseudo-matches added for each team. This shrinks
            teams with few results towards the mean.
        tolerance: The convergence threshold. Each factor is rescaled towards its ratio of actual
            to expected goals until no relative difference exceeds this value.
    """
    training_matches = matches.filter(f"match_date < {timestamp_literal(cutoff)}")
    goal_columns = ("home_goals", "away_goals")
    home_mean, away_mean = (
        filter_results(training_matches)
        .selectExpr(
            *(f"greatest(avg({column}), {_MIN_GOAL_RATE}D)" for column in goal_columns)
        )
        .first()
    )
    age_micros = micros_between("match_date", timestamp_literal(cutoff))
    edges = (
        get_result_sides(
            training_matches,
            f"pow(0.5D, {age_micros} / {half_life_days * DAY}D) AS weight",
        )
        .groupBy(*aliased_columns(source="team_id", target="opponent_id"))
        .agg(
            *aliased_columns(
                goals_for="sum(weight * greatest(scored, 0))",
                goals_against="sum(weight * greatest(conceded, 0))",
                usual_for=f"sum(weight * if(is_home, {home_mean}D, {away_mean}D))",
                usual_against=f"sum(weight * if(is_home, {away_mean}D, {home_mean}D))",
            )
        )
    )

    prior_goals = f"{prior_matches * (home_mean + away_mean) / 2}D"
    residuals = {
        "attack": f"ln((scored + {prior_goals}) / (chances + {prior_goals}) / attack)",
        "defence": f"ln((conceded + {prior_goals}) / (threats + {prior_goals}) / defence)",
    }
    # Damp the update: attack and defence change simultaneously, so a full step would overshoot.
    rescaled = {
        factor: f"{factor} * exp(0.85D * {residual})"
        for factor, residual in residuals.items()
    }
    max_residual_expr = (
        f"greatest({', '.join(f'abs({residual})' for residual in residuals.values())})"
    )

    with Graph(edges) as graph:
        teams = graph.nodes(
            scored="sum(goals_for)",
            conceded="sum(goals_against)",
            attack="1D",
            defence="1D",
        )
        residual = math.inf
        while residual > tolerance:
            with_expected_goals = graph.gather(
                teams, chances="usual_against * defence", threats="usual_for * attack"
            )
            teams = checkpoint(
                with_expected_goals.select(
                    "node",
                    "scored",
                    "conceded",
                    *aliased_columns(gap=max_residual_expr, **rescaled),
                )
            )
            residual = teams.selectExpr("coalesce(max(gap), 0)").first()[0]
        strengths = graph.export(
            teams.selectExpr("node AS team_id", "attack", "defence")
        )
    return GoalRates(home_mean, away_mean, strengths)
