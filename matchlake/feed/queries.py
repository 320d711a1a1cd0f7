"""Feed history and health queries over the documents in an extract."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.feed import anomalies, deliveries, history, sketches
from matchlake.scratch import materialize, allocate_location
from matchlake.sources.extract import Extract, Source

MONTH_STARTS = tuple(datetime(2026, month, 1) for month in range(2, 7))


def match_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write the SCD Type 2 match history table and read it back."""
    documents = Extract(spark, source).documents
    return history.publish_match_history(documents, allocate_location(spark, "history"))


def match_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the field-level changes between consecutive documents of each match."""
    return history.change_log(Extract(spark, source).documents)


def team_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's names in the feed with their validity periods."""
    return history.team_name_history(Extract(spark, source).documents)


def standings_as_of(
    spark: SparkSession, source: Source, timestamps: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Compute point-in-time standings for each of ``timestamps``."""
    extract = Extract(spark, source)
    return history.standings_as_of(extract.matches, extract.documents, timestamps)


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize match status transitions, including reversals."""
    return history.status_transitions(Extract(spark, source).documents)


def score_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Find matches whose score changed after they finished."""
    return history.score_corrections(Extract(spark, source).documents)


def stale_overwrites(spark: SparkSession, source: Source) -> DataFrame:
    """Find matches where an out-of-order update overwrites a newer version in silver."""
    return history.stale_overwrites(Extract(spark, source).documents)


def feed_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods in which a competition missed its daily refresh."""
    return deliveries.feed_gaps(Extract(spark, source).documents)


def snapshot_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Flag snapshots that contain neither the first nor the last version of any match."""
    return deliveries.snapshot_retention(Extract(spark, source).documents)


def approx_feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Write daily sketches and estimate distinct matches and teams per day and trailing week."""
    coverage = sketches.FeedCoverage(spark, allocate_location(spark, "coverage"))
    coverage.summarize(Extract(spark, source).documents)
    return coverage.by_day()


def approx_update_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail latency from kick-off to the source's last update of a result."""
    return sketches.update_lag(Extract(spark, source).matches)


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent competitions, teams and matches in the feed."""
    return sketches.hot_keys(Extract(spark, source).documents)


def feed_anomaly_detection(spark: SparkSession, source: Source) -> DataFrame:
    """Score every snapshot and flag those with an anomalous size, null rate or change rate."""
    metrics = materialize(
        anomalies.compute_snapshot_metrics(Extract(spark, source).documents)
    )
    return anomalies.flag_anomalies(metrics, anomalies.fit_baselines(metrics))
