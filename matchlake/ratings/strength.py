"""Opponent-adjusted team ratings: Elo, PageRank and Colley.

Each algorithm iterates over the match graph. Results are pre-aggregated per team pair, and the
ratings stay distributed throughout: the driver collects only a few aggregates per iteration.
"""

import math

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.times import utc_date
from matchlake.operators.graph import Graph
from matchlake.operators.merge import union_all
from matchlake.plans.results import get_result_sides
from matchlake.scratch import checkpoint

_RECORD_AGGREGATES = {
    "played": "sum(meetings)",
    "wins": "sum(won)",
    "losses": "sum(lost)",
}


class NotConvergedError(RuntimeError):
    """Raised when an iterative solver does not converge to the required tolerance."""


def _build_opponent_edges(matches: DataFrame, **extra_keys: str) -> DataFrame:
    """Build a directed edge from each team to each opponent, with its head-to-head record."""
    return (
        get_result_sides(matches, "match_date")
        .groupBy(*aliased_columns(source="team_id", target="opponent_id", **extra_keys))
        .agg(
            *aliased_columns(
                meetings="count(*)",
                won="count_if(outcome = 'W')",
                lost="count_if(outcome = 'L')",
            )
        )
    )


def compute_elo_ratings(
    matches: DataFrame, initial_rating: float = 1500.0, k_factor: float = 40.0
) -> DataFrame:
    """Compute each team's Elo rating at the end of every UTC month in which it has a result.

    Expected scores use the ratings at the start of the month. Each rating is then updated by
    ``k_factor`` times the mean difference between the team's actual and expected scores.
    """
    edges = _build_opponent_edges(
        matches, month=f"trunc({utc_date('match_date')}, 'month')"
    )
    with Graph(edges, sort_by="month") as graph:
        months = sorted(
            row.month for row in graph.edges.select("month").distinct().collect()
        )
        ratings = graph.nodes(played="0L", rating=f"{initial_rating}D")
        history = [ratings.selectExpr("*", "date(NULL) AS month_start")]
        for month in months:
            ratings = checkpoint(
                _apply_monthly_elo_update(graph, ratings, f"DATE '{month}'", k_factor)
            )
            history.append(ratings.selectExpr("*", f"DATE '{month}' AS month_start"))
        active_ratings = union_all(history).filter("played > 0")
        return graph.export(
            active_ratings.selectExpr(
                "node AS team_id", "month_start", "played", "rating"
            )
        )


def _apply_monthly_elo_update(
    graph: Graph, ratings: DataFrame, month: str, k_factor: float
) -> DataFrame:
    # Read the opponent's rating from the reverse edge, using a two-row window per team pair.
    pair_window = (
        "PARTITION BY least(source, target), greatest(source, target) ORDER BY source"
    )
    opponent_rating = (
        f"coalesce(lead(rating) OVER ({pair_window}), lag(rating) OVER ({pair_window}))"
    )
    expected_score = f"1 / (1 + pow(10, ({opponent_rating} - rating) / 400))"
    score_residual = f"(meetings + won - lost) / 2 - meetings * {expected_score}"
    return (
        graph.visit(ratings, where=f"month = {month}", how="left")
        .selectExpr(
            "source AS node", "rating", "meetings", f"{score_residual} AS surprise"
        )
        .groupBy("node")
        .agg(
            *aliased_columns(
                played="coalesce(sum(meetings), 0)",
                rating=f"max(rating) + coalesce({k_factor}D * sum(surprise) / sum(meetings), 0)",
            )
        )
    )


def compute_pagerank(
    matches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each team's PageRank, treating every defeat as an edge from loser to winner.

    Unbeaten teams are dangling nodes whose score is redistributed uniformly, so scores sum to 1.
    """
    with Graph(_build_opponent_edges(matches)) as graph:
        state = checkpoint(graph.nodes(**_RECORD_AGGREGATES, received="0D"))
        for _ in range(iterations):
            contribution = f"{damping}D * score * try_divide(lost, losses)"
            state = checkpoint(
                graph.gather(_with_pagerank_scores(state), received=contribution)
            )
        scores = _with_pagerank_scores(state).selectExpr(
            "node AS team_id", "wins", "losses", "score"
        )
        return graph.export(scores)


def _with_pagerank_scores(state: DataFrame) -> DataFrame:
    """Add a uniform share of the teleport and dangling-node mass to the incoming contributions."""
    base_score = (
        state.selectExpr("try_divide(1 - sum(received), count(*))").first()[0] or 0.0
    )
    return state.selectExpr(
        "node", *_RECORD_AGGREGATES, f"received + {base_score}D AS score"
    )


def compute_colley_ratings(
    matches: DataFrame,
    rel_tol: float = 1e-3,
    abs_tol: float = 1e-5,
    max_iterations: int = 1000,
) -> DataFrame:
    """Compute Colley ratings: each team's win rate, adjusted for its opponents' ratings.

    For every team, the ratings satisfy ``(2 + played) * rating - sum of its opponents' ratings =
    1 + (wins - losses) / 2``. The system is solved with the Chronopoulos-Gear variant of
    preconditioned conjugate gradients, which needs only one reduction per iteration. The matrix is
    diagonally dominant by a margin of 2, so each rating's error is at most half the largest
    residual. Iteration stops once this bound meets the relative or the absolute tolerance.
    """
    with Graph(_build_opponent_edges(matches)) as graph:
        state = graph.nodes(
            **_RECORD_AGGREGATES,
            rating="0.5D",
            residual="(sum(won) - sum(lost)) / 2",
            direction="0D",
            effect="0D",
        )
        prev_r_dot_z, step_size = math.inf, 1.0
        for _ in range(max_iterations):
            state = checkpoint(_apply_jacobi_preconditioner(graph, state))
            r_dot_z, curvature, error_bound, min_abs_rating = state.selectExpr(
                "sum(residual * correction)",
                "sum(correction_effect * correction)",
                "coalesce(max(abs(residual)) / 2, 0)",
                "coalesce(min(abs(rating)), 0)",
            ).first()
            if error_bound <= max(abs_tol, rel_tol * (min_abs_rating - error_bound)):
                return graph.export(
                    state.selectExpr("node AS team_id", *_RECORD_AGGREGATES, "rating")
                )
            beta, prev_r_dot_z = r_dot_z / prev_r_dot_z, r_dot_z
            step_size = r_dot_z / (curvature - beta * r_dot_z / step_size)
            state = _take_descent_step(state, beta, step_size)
    raise NotConvergedError(
        f"The ratings are still inexact after {max_iterations} iterations"
    )


def _apply_jacobi_preconditioner(graph: Graph, state: DataFrame) -> DataFrame:
    """Add the correction from two Jacobi sweeps and its product with the Colley matrix.

    The second sweep halves the iterations, and so the checkpoints, for the same number of passes.
    """
    preconditioned = graph.gather(
        state, pull="meetings * residual / (2 + played)"
    ).selectExpr(*state.columns, "(residual + pull) / (2 + played) AS correction")
    return graph.gather(preconditioned, pull="meetings * correction").selectExpr(
        *preconditioned.columns, "(2 + played) * correction - pull AS correction_effect"
    )


def _take_descent_step(state: DataFrame, beta: float, step_size: float) -> DataFrame:
    """Step along the next search ``direction``, storing its matrix-vector product as ``effect``."""
    direction = f"(correction + {beta}D * direction)"
    direction_matvec = f"(correction_effect + {beta}D * effect)"
    return state.selectExpr(
        "node",
        *_RECORD_AGGREGATES,
        f"rating + {step_size}D * {direction} AS rating",
        f"residual - {step_size}D * {direction_matvec} AS residual",
        f"{direction} AS direction",
        f"{direction_matvec} AS effect",
    )
