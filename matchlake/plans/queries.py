"""The warehouse jobs, run end to end on an extract.

A job that writes gets its own scratch warehouse or lake, then reads back and returns its output.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics.competitions import season_summary
from matchlake.functions.columns import aliased_columns
from matchlake.plans import documents, gold, silver, snapshots
from matchlake.plans.archive import Archive, count_duplicates_by_day
from matchlake.plans.dashboard import export_matches
from matchlake.plans.details import DETAIL_COLUMNS, backfill_details
from matchlake.plans.raw import RAW_RULES, load_raw
from matchlake.quality.integrity import audit_warehouse, describe_tables
from matchlake.scratch import materialize, allocate_location
from matchlake.session import run_concurrently, copy_session
from matchlake.sources.csv_export import CsvExport
from matchlake.sources.extract import Extract, Source
from matchlake.sources.objects import BronzeFolder
from matchlake.sources.warehouse import (
    DATA_TABLES,
    GOLD_STANDINGS,
    GOLD_STATS,
    RAW_MATCHES,
    SILVER_MATCHES,
    SILVER_QUARANTINE,
    SILVER_TEAMS,
    Warehouse,
)

# Runs on an extract use a fixed run time so that their results are reproducible.
RUN_TIME = datetime(2026, 6, 1, 2, 0)

_DASHBOARD_SQL = f"""
    SELECT team_id, stats.team_name, stats.matches_played, standings.points,
           stats.last_updated AS stats_updated, standings.last_updated AS standings_updated
    FROM {GOLD_STATS} stats FULL JOIN {GOLD_STANDINGS} standings USING (team_id)"""


def table_init(
    spark: SparkSession, source: Source, namespace: str = "extract_copy"
) -> DataFrame:
    """Create the missing tables of a silver-only warehouse and describe its tables through SQL."""
    warehouse = _create_silver_warehouse(spark, source)
    warehouse.initialize()
    warehouse.register(namespace)
    return describe_tables(
        {name: spark.table(f"{namespace}.{name}") for name in DATA_TABLES}
    )


def snapshot_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Scan a bronze folder and report whether each object is readable."""
    return snapshots.describe_snapshots(Extract(spark, source).restore_bronze().read())


def match_explode(spark: SparkSession, source: Source) -> DataFrame:
    """Explode every readable snapshot into one row per JSON document."""
    return snapshots.documents_as_json(Extract(spark, source).snapshots)


def match_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the nested fields of the tracked competition's documents into columns."""
    return documents.flatten(
        documents.filter_by_competition(Extract(spark, source).documents)
    )


def timestamp_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """Parse timestamp strings into instants and wall-clock times, flagging malformed values."""
    return documents.normalize_times(Extract(spark, source).documents)


def silver_load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the silver load and report whether it accepts, skips or rejects each snapshot."""
    validated = snapshots.validate_snapshots(
        Extract(spark, source).snapshots, silver.build_silver_rules()
    )
    return snapshots.load_report(validated)


def silver_load_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Load all snapshots into the existing silver tables and return the match table."""
    return _load_silver_warehouse(spark, source).table(SILVER_MATCHES)


def silver_load_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Load all snapshots into the existing silver tables and return the team table."""
    return _load_silver_warehouse(spark, source).table(SILVER_TEAMS)


def multi_league_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load every competition into empty silver tables and return a summary of each season."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse()
    silver.load_silver(warehouse, extract.snapshots, RUN_TIME, competition=None)
    return season_summary(warehouse.table(SILVER_MATCHES))


def team_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert teams from the typed documents and return the team table with each team's changes."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse(SILVER_TEAMS)
    silver.load_teams(warehouse, extract.documents)
    return silver.classify_team_changes(extract.teams, warehouse.table(SILVER_TEAMS))


def match_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the valid typed documents and return the match table without its JSON columns."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse(SILVER_MATCHES)
    silver.load_documents(warehouse, extract.documents, RUN_TIME)
    return warehouse.table(SILVER_MATCHES).drop("referees", "raw_json")


def match_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Load the typed documents and return the quarantined ones with their rejection reasons."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse()
    silver.load_documents(warehouse, extract.documents, RUN_TIME)
    return warehouse.table(SILVER_QUARANTINE).select(
        *documents.POSITION_COLUMNS, "match_id", "fault"
    )


def raw_load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the raw load and report whether it accepts, skips or rejects each snapshot."""
    return snapshots.load_report(
        snapshots.validate_snapshots(Extract(spark, source).snapshots, RAW_RULES)
    )


def raw_load(spark: SparkSession, source: Source) -> DataFrame:
    """Append the first version of each new match and return the raw table."""
    extract = Extract(spark, source)
    warehouse = extract.warehouse(RAW_MATCHES)
    load_raw(warehouse, extract.snapshots, RUN_TIME)
    return warehouse.table(RAW_MATCHES)


def team_match_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join each team to its finished matches, keeping teams that have none."""
    extract = Extract(spark, source)
    return gold.join_team_matches(extract.teams, extract.matches)


def gold_team_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh gold and return the published team statistics."""
    return gold.refresh_gold(_create_silver_warehouse(spark, source), RUN_TIME).read(
        GOLD_STATS
    )


def gold_league_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh gold and return the published league standings."""
    return gold.refresh_gold(_create_silver_warehouse(spark, source), RUN_TIME).read(
        GOLD_STANDINGS
    )


def gold_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh gold and report the input and output row counts."""
    warehouse = _create_silver_warehouse(spark, source)
    return gold.build_refresh_report(warehouse, gold.refresh_gold(warehouse, RUN_TIME))


def gold_delta_update(spark: SparkSession, source: Source) -> DataFrame:
    """Return the team totals that the typed documents would change, with their deltas."""
    extract = Extract(spark, source)
    return gold.compute_total_deltas(extract.matches, extract.documents)


def bronze_compaction(spark: SparkSession, source: Source) -> DataFrame:
    """Archive the snapshots by day and return the duplicate counts for each day."""
    archive = Archive(spark, allocate_location(spark, "archive"))
    archive.add(Extract(spark, source).snapshots)
    return count_duplicates_by_day(archive.read())


def raw_json_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill group, venue, attendance and odds in the match table and return the new columns."""
    warehouse = Extract(spark, source).warehouse(SILVER_MATCHES)
    backfill_details(warehouse)
    return warehouse.table(SILVER_MATCHES).select("match_id", *DETAIL_COLUMNS)


def dashboard_match_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the match list as CSV partitioned by year and read it back."""
    extract = Extract(spark, source)
    export = CsvExport(spark, allocate_location(spark, "export"))
    export_matches(export, extract.teams, extract.matches)
    return export.read()


def _create_silver_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    return Extract(spark, source).warehouse(SILVER_TEAMS, SILVER_MATCHES)


def _load_silver_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    warehouse = _create_silver_warehouse(spark, source)
    silver.load_silver(warehouse, Extract(spark, source).snapshots, RUN_TIME)
    return warehouse
