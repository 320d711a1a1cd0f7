"""Run data quality checks, audits and profiles on an extract."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.quality import incoming, profiles, stored
from matchlake.sources.extract import Extract, Source


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming documents that are missing a required value."""
    return incoming.find_missing_values(Extract(spark, source).documents)


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find team ids referenced by stored or incoming matches but missing from the team table."""
    extract = Extract(spark, source)
    return incoming.find_foreign_key_violations(
        extract.teams, extract.matches, extract.documents
    )


def check_unique_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate match ids, both across the feed and within each snapshot."""
    return incoming.find_duplicate_match_ids(Extract(spark, source).documents)


def rejected_snapshot_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Find valid match versions that are lost because their snapshot is rejected."""
    return incoming.rejection_losses(Extract(spark, source).snapshots)


def match_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored matches with an inconsistent score, teams or status."""
    return stored.find_match_violations(Extract(spark, source).matches)


def duplicate_fixtures(spark: SparkSession, source: Source) -> DataFrame:
    """Find fixtures stored under multiple match ids, which gold would double-count."""
    return stored.duplicate_fixtures(Extract(spark, source).matches)


def unbalanced_pairings(spark: SparkSession, source: Source) -> DataFrame:
    """Find team pairs that meet in a league season, but not exactly once home and once away."""
    return stored.unbalanced_pairings(Extract(spark, source).matches)


def raw_silver_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the raw table with silver by match id."""
    extract = Extract(spark, source)
    return stored.reconcile_raw(extract.raw_matches, extract.teams, extract.matches)


def payload_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List every field path and JSON type in the bronze documents."""
    return profiles.schema_drift(Extract(spark, source).snapshots)


def silver_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness, cardinality and range of each match column by year."""
    return profiles.profile_matches(Extract(spark, source).matches)
