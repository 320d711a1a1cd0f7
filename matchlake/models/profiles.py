"""Cluster teams into playing profiles by goals scored, goals conceded and draw rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlake.functions.columns import aliased_columns
from matchlake.plans.results import get_result_sides
from matchlake.scratch import materialize
from matchlake.session import run_concurrently

_FEATURES = {
    "avg_scored": "avg(scored)",
    "avg_conceded": "avg(conceded)",
    "draw_share": "avg(int(outcome = 'D'))",
}


def cluster_team_profiles(
    matches: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each team's features and its ``cluster_id`` from k-means on the standardised features.

    K-means can converge to a poor local optimum, so it is run with several seeds and the
    lowest-cost model is used. Each run continues until convergence.
    """
    features = materialize(
        get_result_sides(matches).groupBy("team_id").agg(*aliased_columns(**_FEATURES))
    )
    feature_stats = features.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    ).first()
    z_scores = [
        f"({feature} - ({mean}D)) / {stddev}D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev
    ]
    if not z_scores:
        return features.selectExpr("*", "0 AS cluster_id")
    training_df = features.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(z_scores)})"))
    )

    def make_fit_task(seed: int):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=2**31 - 1, predictionCol="cluster_id"
        )
        return lambda: kmeans.fit(training_df)

    models = run_concurrently(
        matches.sparkSession, *map(make_fit_task, range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_df).drop("features")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the team count and feature means for each cluster."""
    means = {feature: f"avg({feature})" for feature in _FEATURES}
    return clustered.groupBy("cluster_id").agg(
        *aliased_columns(teams="count(*)", **means)
    )
