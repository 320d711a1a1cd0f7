"""Evaluate each model against a naive baseline on held-out results."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlake.functions.columns import timestamp_literal
from matchlake.functions.scoring import case_by_outcome
from matchlake.plans.results import filter_results

# Points an average team earns per match.
_BASELINE_POINTS_PER_MATCH = 1.4


@dataclass(frozen=True)
class Evaluation:
    """The mean errors of a model and its baseline. Both are None if there are no test cases."""

    metric: str
    cases: int
    model: float | None
    baseline: float | None

    @property
    def gain(self) -> float | None:
        """The model's relative error reduction over the baseline."""
        return 1 - self.model / self.baseline if self.baseline else None

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the evaluation as a single-row DataFrame."""
        dtypes = {"metric": "string", "cases": "bigint"}
        dtypes |= dict.fromkeys(("model", "baseline", "gain"), "double")
        columns = (
            lit(getattr(self, name)).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        )
        return spark.range(1, numPartitions=1).select(*columns)


def evaluate_expected_goals(
    predictions: DataFrame, matches: DataFrame, cutoff: datetime
) -> Evaluation:
    """Compute the MSE of expected goals, with pre-cutoff home and away means as the baseline."""
    mean_goals = _compute_baseline_means(matches, cutoff, "home_goals", "away_goals")

    def squared_error_expr(home: str, away: str) -> str:
        return f"(pow(home_goals - {home}, 2) + pow(away_goals - {away}, 2)) / 2"

    model_error = squared_error_expr("expected_home", "expected_away")
    return _evaluate(
        "mean squared error",
        filter_results(predictions),
        model_error,
        squared_error_expr(*mean_goals),
    )


def evaluate_outcome_probabilities(
    predictions: DataFrame, matches: DataFrame, cutoff: datetime
) -> Evaluation:
    """Compute the outcome log loss, with pre-cutoff outcome frequencies as the baseline."""
    outcome_indicators = (f"int(home_goals {op} away_goals)" for op in (">", "=", "<"))
    base_rates = _compute_baseline_means(matches, cutoff, *outcome_indicators)

    def log_loss_expr(*probabilities: str) -> str:
        return f"-ln({case_by_outcome('home_goals', 'away_goals', *probabilities)})"

    model_loss = log_loss_expr("p_home", "p_draw", "p_away")
    return _evaluate(
        "log loss", filter_results(predictions), model_loss, log_loss_expr(*base_rates)
    )


def evaluate_points_forecast(forecast: DataFrame) -> Evaluation:
    """Compute the MAE of season points, with average points per remaining match as the baseline."""
    baseline_points = f"known_points + {_BASELINE_POINTS_PER_MATCH}D * remaining"
    return _evaluate(
        "mean absolute error",
        forecast,
        "abs(forecast_points - actual_points)",
        f"abs({baseline_points} - actual_points)",
    )


def _compute_baseline_means(
    matches: DataFrame, cutoff: datetime, *exprs: str
) -> list[str]:
    train_df = filter_results(
        matches.filter(f"match_date < {timestamp_literal(cutoff)}")
    )
    means = train_df.selectExpr(*(f"avg({expr})" for expr in exprs)).first()
    return ["double(NULL)" if mean is None else f"({mean}D)" for mean in means]


def _evaluate(
    metric: str, test_df: DataFrame, model_error: str, baseline_error: str
) -> Evaluation:
    return Evaluation(
        metric,
        *test_df.selectExpr(
            "count(*)", f"avg({model_error})", f"avg({baseline_error})"
        ).first(),
    )
