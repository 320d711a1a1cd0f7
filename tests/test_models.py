"""Tests for model output validity, absence of data leakage, and accuracy on held-out results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from matchlake import schemas
from matchlake.functions.columns import timestamp_literal
from matchlake.models import evaluation, forecasts, queries
from matchlake.models.goal_rates import GoalRates, fit_goal_rates
from matchlake.models.profiles import cluster_team_profiles
from matchlake.session import REPORT_DIR
from matchlake.sources.extract import Extract
from tests.builders import (
    frame,
    read_match_results,
    read_records,
    result,
    collect_sorted_rows,
    utc,
)

NEW_SEASON = utc(2025, 7, 1)
MID_SEASON = utc(2025, 1, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    return str(data_root / request.param)


def split_scores(extract_dir):
    """Return training scores from before NEW_SEASON and the remaining scores keyed by match ID."""
    results = read_match_results(extract_dir)
    train_scores = [(h, a) for m, _, _, h, a in results if m["match_date"] < NEW_SEASON]
    test_scores = {
        m["match_id"]: (h, a)
        for m, _, _, h, a in results
        if m["match_date"] >= NEW_SEASON
    }
    return np.array(train_scores), test_scores


def new_fixture_ids(extract_dir):
    return sorted(
        m["match_id"]
        for m in read_records(extract_dir, "stored_matches")
        if m["match_date"] >= NEW_SEASON
        and len({m["home_team_id"], m["away_team_id"]} - {None}) == 2
    )


def season_totals(extract_dir):
    """Return points before MID_SEASON, remaining games and final points by competition, season and team."""
    known_points = Counter()
    remaining_games = Counter()
    final_points = Counter()
    for match, home, away, home_goals, away_goals in read_match_results(extract_dir):
        season_key = match["competition_id"], match["season_id"]
        for team, goal_diff in (
            (home, home_goals - away_goals),
            (away, away_goals - home_goals),
        ):
            if None not in season_key:
                points = 3 if goal_diff > 0 else int(goal_diff == 0)
                is_holdout = match["match_date"] >= MID_SEASON
                known_points[(*season_key, team)] += 0 if is_holdout else points
                remaining_games[(*season_key, team)] += is_holdout
                final_points[(*season_key, team)] += points
    return known_points, +remaining_games, final_points


def test_every_new_fixture_has_positive_expected_goals(spark, any_extract):
    predictions = collect_sorted_rows(queries.goal_rate_model(spark, any_extract))
    assert [row[0] for row in predictions] == new_fixture_ids(any_extract)
    assert all(0 < goals < math.inf for row in predictions for goals in row[1:])


def test_every_new_fixture_has_valid_outcome_probabilities(spark, any_extract):
    predictions = collect_sorted_rows(queries.match_outcome_model(spark, any_extract))
    assert [row[0] for row in predictions] == new_fixture_ids(any_extract)
    assert all(
        min(row[1:]) > 0 and sum(row[1:]) == pytest.approx(1, abs=1e-9)
        for row in predictions
    )


def test_points_forecasts_are_within_feasible_bounds(spark, any_extract):
    known_points, remaining_games, _ = season_totals(any_extract)
    forecast = collect_sorted_rows(queries.season_points_forecast(spark, any_extract))
    expected = [
        (*key, known_points[key], remaining_games[key])
        for key in sorted(remaining_games)
    ]
    assert [row[:5] for row in forecast] == expected
    assert all(
        points <= total <= points + 3 * games_left
        for *_, points, games_left, total in forecast
    )


def test_expected_goals_outperform_mean_baseline(spark, sample):
    train_scores, test_scores = split_scores(sample)
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.goal_rate_model(spark, sample))
    }
    actual = np.array(list(test_scores.values()))
    mse = np.mean((actual - [predictions[match_id] for match_id in test_scores]) ** 2)
    assert mse <= 0.97 * np.mean((actual - train_scores.mean(axis=0)) ** 2)


def test_outcome_probabilities_outperform_class_prior_baseline(spark, sample):
    train_scores, test_scores = split_scores(sample)
    class_priors = np.bincount(
        np.sign(train_scores[:, 1] - train_scores[:, 0]) + 1
    ) / len(train_scores)
    outcomes = {
        match_id: np.sign(away - home) + 1
        for match_id, (home, away) in test_scores.items()
    }
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.match_outcome_model(spark, sample))
    }
    log_loss = -np.mean(
        np.log([predictions[key][outcome] for key, outcome in outcomes.items()])
    )
    assert log_loss <= 0.99 * -np.mean(np.log(class_priors[list(outcomes.values())]))


def test_points_forecast_outperforms_constant_rate_baseline(spark, sample):
    known_points, remaining_games, final_points = season_totals(sample)
    forecast = {
        row[:3]: row[-1]
        for row in collect_sorted_rows(queries.season_points_forecast(spark, sample))
    }
    baseline_error = sum(
        abs(known_points[key] + 1.4 * remaining_games[key] - final_points[key])
        for key in remaining_games
    )
    assert (
        sum(abs(forecast[key] - final_points[key]) for key in remaining_games)
        <= 0.95 * baseline_error
    )


def test_holdout_scores_and_statuses_do_not_leak_into_predictions(spark, awkward):
    matches_df = Extract(spark, awkward).matches
    is_holdout = f"match_date >= {timestamp_literal(NEW_SEASON)}"
    altered_df = matches_df.withColumns(
        {
            "full_time_home": expr(f"if({is_holdout}, 9, full_time_home)"),
            "match_status": expr(f"if({is_holdout}, 'FINISHED', match_status)"),
        }
    )

    def predict_probabilities(df):
        fixtures_df = forecasts.get_fixtures_from(df, NEW_SEASON)
        predictions_df = forecasts.with_outcome_probabilities(
            fit_goal_rates(df, NEW_SEASON), fixtures_df
        )
        return np.array(
            collect_sorted_rows(predictions_df, "match_id", "p_home", "p_draw")
        )

    assert predict_probabilities(altered_df) == pytest.approx(
        predict_probabilities(matches_df), rel=1e-12
    )


def test_reloaded_model_produces_expected_evaluation_metrics(spark, tmp_path):
    strengths_df = frame(
        spark, "team_id BIGINT, attack DOUBLE, defence DOUBLE", [(1, 2.0, 0.5)]
    )
    GoalRates(1.5, 1.0, strengths_df).save(str(tmp_path))
    model = GoalRates.load(spark, str(tmp_path))
    records = [
        result(1, 1, 2, (1, 1)),
        result(2, 1, 2, (3, 1)),
        result(3, 1, 2, (3, 0), match_date=NEW_SEASON),
    ]
    matches_df = frame(spark, schemas.MATCHES, records)
    fixtures_df = forecasts.get_fixtures_from(matches_df, NEW_SEASON)

    mse = evaluation.evaluate_expected_goals(
        model.predict(fixtures_df), matches_df, NEW_SEASON
    )
    assert (mse.cases, mse.model, mse.baseline, mse.gain) == (1, 0.125, 1.0, 0.875)

    def poisson_pmf(mean, count):
        return math.exp(-mean) * mean**count / math.factorial(count)

    p_home = sum(
        poisson_pmf(3, h) * poisson_pmf(0.5, a) for h in range(40) for a in range(h)
    )
    log_loss = evaluation.evaluate_outcome_probabilities(
        forecasts.with_outcome_probabilities(model, fixtures_df), matches_df, NEW_SEASON
    )
    assert log_loss.model == pytest.approx(-math.log(0.99 * p_home + 0.01 / 3))
    assert log_loss.baseline == pytest.approx(math.log(2))


def test_tenfold_scores_give_tenfold_predictions_near_convergence(spark, data_root):
    matches_df = Extract(spark, str(data_root / "sf0.01")).matches
    scaled_matches_df = matches_df.withColumns(
        {c: col(c) * 10 for c in ("full_time_home", "full_time_away")}
    )

    def fit_and_predict(df, **options):
        model = fit_goal_rates(df, NEW_SEASON, **options)
        return model.predict(forecasts.get_fixtures_from(df, NEW_SEASON))

    scaled_predictions_df = fit_and_predict(scaled_matches_df)
    converged_df = fit_and_predict(matches_df, tolerance=1e-5)
    assert (
        evaluation.evaluate_expected_goals(
            scaled_predictions_df, scaled_matches_df, NEW_SEASON
        ).gain
        >= 0.03
    )
    actual, reference = (
        np.array(collect_sorted_rows(df, "match_id", "expected_home"))[:, 1]
        for df in (scaled_predictions_df, converged_df)
    )
    assert actual == pytest.approx(10 * reference, rel=0.005)


def test_outcome_probabilities_are_accurate_for_extreme_goal_rates(spark):
    empty_strengths_df = frame(
        spark, "team_id BIGINT, attack DOUBLE, defence DOUBLE", []
    )
    fixture_df = frame(spark, schemas.MATCHES, [result(1, 1, 2)])
    for home_rate, away_rate in ((0.05, 40.0), (1000.0, 980.0)):
        counts = np.arange(2000)
        log_factorials = np.array([math.lgamma(count + 1) for count in counts])
        joint_pmf = np.outer(
            *(
                np.exp(counts * np.log(rate) - rate - log_factorials)
                for rate in (home_rate, away_rate)
            )
        )
        exact = np.array(
            [
                np.tril(joint_pmf, -1).sum(),
                joint_pmf.trace(),
                np.triu(joint_pmf, 1).sum(),
            ]
        )
        probabilities_df = forecasts.with_outcome_probabilities(
            GoalRates(home_rate, away_rate, empty_strengths_df), fixture_df
        )
        [actual] = collect_sorted_rows(probabilities_df, "p_home", "p_draw", "p_away")
        assert actual == pytest.approx(0.99 * exact + 0.01 / 3)


def test_reports_are_published_as_tables(spark, awkward, configure, tmp_path):
    configure({REPORT_DIR: tmp_path})
    forecast_df = queries.season_points_forecast(spark, awkward)
    [(metric, cases, model_error, baseline_error, gain)] = collect_sorted_rows(
        spark.table("season_points_forecast_report")
    )
    assert (metric, cases, gain) == (
        "mean absolute error",
        forecast_df.count(),
        1 - model_error / baseline_error,
    )
    assert list(tmp_path.glob("season_points_forecast/*/*/*.parquet"))


def test_profile_clusters_are_compact_and_well_separated(spark, sample):
    clustered_df = queries.team_profile_clusters(spark, sample)
    profiles = np.array([row[1:] for row in collect_sorted_rows(clustered_df)])
    features = (profiles[:, :3] - profiles[:, :3].mean(0)) / profiles[:, :3].std(0)
    labels = profiles[:, 3]
    assert collect_sorted_rows(
        spark.table("team_profile_clusters_report"), "cluster_id", "teams"
    ) == [(label, (labels == label).sum()) for label in range(5)]
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[range(len(labels)), labels.astype(int)].sum()
        <= (features**2).sum() / 2
    )
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.95


def test_profile_features_match_per_team_means(spark, any_extract):
    games_by_team = {}
    for _, home, away, home_goals, away_goals in read_match_results(any_extract):
        games_by_team.setdefault(home, []).append(
            (home_goals, away_goals, home_goals == away_goals)
        )
        games_by_team.setdefault(away, []).append(
            (away_goals, home_goals, home_goals == away_goals)
        )
    profiles = collect_sorted_rows(queries.team_profile_clusters(spark, any_extract))
    assert [row[:4] for row in profiles] == [
        (t, *np.mean(games_by_team[t], axis=0)) for t in sorted(games_by_team)
    ]


@pytest.mark.parametrize("score, clusters", [((1, 1), 1), ((2, 0), 2)])
def test_handles_fewer_distinct_profiles_than_clusters(spark, score, clusters):
    clustered_df = cluster_team_profiles(
        frame(spark, schemas.MATCHES, [result(1, 1, 2, score)])
    )
    assert len(set(collect_sorted_rows(clustered_df, "cluster_id"))) == clusters
