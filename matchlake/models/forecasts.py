"""Match outcome probabilities and season points forecasts derived from expected goals."""

from datetime import datetime

from pyspark.sql import DataFrame

from matchlake.functions.columns import timestamp_literal, aliased_columns
from matchlake.functions.scoring import DRAW_POINTS, HAS_TWO_TEAMS, SEASON, WIN_POINTS
from matchlake.models.goal_rates import GoalRates
from matchlake.plans.results import get_season_sides

_SIDES = ("home", "away")
# Probability mass spread evenly over the three outcomes, so that none has zero probability.
_PROBABILITY_SMOOTHING = 0.01


def get_fixtures_from(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Return matches between two different teams on or after ``cutoff``, regardless of status."""
    return matches.filter(
        f"match_date >= {timestamp_literal(cutoff)} AND {HAS_TWO_TEAMS}"
    )


def with_outcome_probabilities(model: GoalRates, fixtures: DataFrame) -> DataFrame:
    """Add ``p_home``, ``p_draw`` and ``p_away``, assuming independent Poisson scores."""
    # Fold over ascending goal counts k. The accumulator holds log P(goals = k) and the upper tail
    # probability for each side, and each outcome's probability summed over the lower scores so far.
    initial_state = """struct(-expected_home AS home, -expected_away AS away,
                      1D AS home_more, 1D AS away_more, 0D AS win, 0D AS draw, 0D AS loss)"""
    home_tail, away_tail = (
        f"greatest(p.{side}_more - exp(p.{side}), 0)" for side in _SIDES
    )
    next_state = f"""struct(p.home + ln(expected_home / next) AS home,
                      p.away + ln(expected_away / next) AS away,
                      {home_tail} AS home_more, {away_tail} AS away_more,
                      p.win + exp(p.away) * {home_tail} AS win,
                      p.draw + exp(p.home + p.away) AS draw,
                      p.loss + exp(p.home) * {away_tail} AS loss)"""
    # Truncate the sum: the probability that the lower score exceeds this bound is negligible.
    min_rate = "least(expected_home, expected_away)"
    goal_counts = f"sequence(1, ceil({min_rate} + 8 * sqrt({min_rate}) + 16))"
    with_odds = model.predict(fixtures).selectExpr(
        "*",
        f"aggregate({goal_counts}, {initial_state}, (p, next) -> {next_state}) AS odds",
    )
    probabilities = {
        name: f"{1 - _PROBABILITY_SMOOTHING}D * odds.{outcome} / (odds.win + odds.draw + odds.loss) + {_PROBABILITY_SMOOTHING / 3}D"
        for name, outcome in (("p_home", "win"), ("p_draw", "draw"), ("p_away", "loss"))
    }
    return with_odds.select(*fixtures.columns, *aliased_columns(**probabilities))


def backtest_season_points(
    model: GoalRates, matches: DataFrame, cutoff: datetime
) -> DataFrame:
    """Backtest a points forecast for each team and season with results on or after ``cutoff``.

    ``forecast_points`` is the points earned before the cutoff plus the expected points from the
    ``remaining`` matches. The scores of those matches are used only for ``actual_points``.
    """
    before_cutoff = get_season_sides(
        matches.filter(f"match_date < {timestamp_literal(cutoff)}")
    )
    expected_points = f"{WIN_POINTS} * if(is_home, p_home, p_away) + {DRAW_POINTS} * p_draw AS expected"
    after_cutoff = get_season_sides(
        with_outcome_probabilities(model, get_fixtures_from(matches, cutoff)),
        expected_points,
    )
    totals = aliased_columns(
        known_points="sum(if(expected IS NULL, points, 0))",
        remaining="count(expected)",
        forecast_points="sum(coalesce(expected, points))",
        actual_points="sum(points)",
    )
    all_sides = after_cutoff.unionByName(before_cutoff, allowMissingColumns=True)
    return all_sides.groupBy(*SEASON, "team_id").agg(*totals).filter("remaining > 0")
