"""Replay an extract's history through the streaming jobs. Each query returns its final table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.columns import timestamp_literal
from matchlake.plans.gold import get_standings_with_stats
from matchlake.plans.queries import RUN_TIME
from matchlake.plans.silver import get_teams_with_last_seen
from matchlake.scratch import allocate_location
from matchlake.sources.extract import Extract, Source
from matchlake.sources.warehouse import (
    GOLD_RUN_LOG,
    RAW_MATCHES,
    SILVER_MATCHES,
    SILVER_TEAMS,
)
from matchlake.streaming import loads, monitors
from matchlake.streaming.runner import replay_history
from matchlake.streaming.season_tables import SeasonTables

FIRST_RUN = datetime(2026, 2, 20, 2, 0)

# Rows are replayed in arrival order, so some older snapshots arrive after newer ones.
_ORDER_BY_LANDED_AT = "unix_micros(landed_at)"
_ORDER_BY_FETCHED_AT = "unix_micros(fetched_at)"
_ORDER_BY_OBJECT_NAME = r"try_cast(regexp_replace(object_name, r'\D', '') AS BIGINT)"


def stream_silver_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Build silver and gold from a stream of snapshots and return the full league standings."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse()
    replay_history(
        extract.snapshots,
        _ORDER_BY_LANDED_AT,
        partial(loads.start_silver_gold, warehouse),
    )
    return get_standings_with_stats(warehouse.gold.current())


def stream_raw_load(spark: SparkSession, source: Source) -> DataFrame:
    """Stream snapshots into the raw table in object name order and return the appended rows."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse(RAW_MATCHES)
    replay_history(
        extract.snapshots,
        _ORDER_BY_OBJECT_NAME,
        partial(loads.start_raw_load, warehouse),
    )
    existing_ids = extract.raw_matches.select("id")
    appended_df = warehouse.table(RAW_MATCHES).join(existing_ids, "id", "left_anti")
    return appended_df.drop("raw_json", "inserted_at")


def stream_team_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert teams from a stream of documents and return them with their last-seen times."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse(SILVER_TEAMS)
    replay_history(
        extract.documents,
        _ORDER_BY_LANDED_AT,
        partial(loads.start_team_load, warehouse),
    )
    return get_teams_with_last_seen(warehouse)


def stream_season_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Incrementally update the standings of all competitions, starting from the stored matches."""
    extract = Extract(spark, source)
    standings = SeasonTables(spark, allocate_location(spark, "season-tables"))
    standings.initialize(extract.matches)
    replay_history(extract.documents, _ORDER_BY_LANDED_AT, standings.start)
    return standings.read()


def stream_version_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate a stream of documents to one row per distinct match version."""
    versions = monitors.MatchVersions(spark, allocate_location(spark, "match-versions"))
    replay_history(
        Extract(spark, source).documents, _ORDER_BY_LANDED_AT, versions.start
    )
    return versions.read()


def stream_feed_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delivered, finished, late and invalid documents per day and competition."""
    volume = monitors.FeedVolume(spark, allocate_location(spark, "feed-volume"))
    replay_history(Extract(spark, source).documents, _ORDER_BY_LANDED_AT, volume.start)
    return volume.read()


def stream_result_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Track how long after kick-off each result first became visible."""
    latency = monitors.ResultLatency(spark, allocate_location(spark, "result-latency"))
    replay_history(Extract(spark, source).documents, _ORDER_BY_LANDED_AT, latency.start)
    return latency.read()


def stream_fetch_health(spark: SparkSession, source: Source) -> DataFrame:
    """Monitor the source's failure and throttling rates over a 24-hour sliding window."""
    health = monitors.FetchHealth(spark, allocate_location(spark, "fetch-health"))
    replay_history(Extract(spark, source).responses, _ORDER_BY_FETCHED_AT, health.start)
    return health.read()
