"""Run individual stages of the loads and the gold refresh on an extract.

Each function returns the output of one pipeline step, for debugging unexpected table contents.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.operators.merge import ARRIVAL_COLUMN, last_arrivals
from matchlake.plans import documents, gold, queries, raw, silver, snapshots
from matchlake.sources.extract import Extract, Source

_LINEAGE_COLUMNS = (
    f"{ARRIVAL_COLUMN}.object_name",
    f"int({ARRIVAL_COLUMN}.pos) AS pos",
)


def snapshot_skip_corrupt(spark: SparkSession, source: Source) -> DataFrame:
    """Return the snapshots that every load skips as unreadable, with the reason."""
    return snapshots.unreadable_snapshots(Extract(spark, source).snapshots)


def snapshot_atomic_reject(spark: SparkSession, source: Source) -> DataFrame:
    """Return the input to the silver merge after invalid snapshots are rejected in full."""
    accepted_df = _read_accepted_documents(spark, source, silver.build_silver_rules())
    return accepted_df.select("object_name", "pos", "match_id", "status")


def json_retain(spark: SparkSession, source: Source) -> DataFrame:
    """Return the referee list and raw JSON that silver retains for each loaded match."""
    latest_df = last_arrivals(
        _read_accepted_documents(spark, source, silver.build_silver_rules()), "match_id"
    )
    return silver.to_match_rows(latest_df).select("match_id", "referees", "raw_json")


def competition_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tracked competition's documents, with the id and code used to filter them."""
    return documents.filter_by_competition(Extract(spark, source).documents).selectExpr(
        *documents.POSITION_COLUMNS,
        "match_id",
        "competition.id AS competition_id",
        "competition.code AS competition_code",
    )


def score_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each document's score into winner, duration and goals for all four periods."""
    columns = ("match_id", "winner", "duration", *schemas.GOAL_COLUMNS)
    return documents.flatten(Extract(spark, source).documents, *columns)


def primary_referee(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's first referee, or nulls if none is listed."""
    columns = (f"referee_primary_{field}" for field in ("id", "name", "nationality"))
    return documents.flatten(Extract(spark, source).documents, "match_id", *columns)


def team_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the team merge's input rows from the tracked competition's documents."""
    tracked_df = documents.filter_by_competition(Extract(spark, source).documents)
    return documents.extract_teams(documents.with_arrival(tracked_df)).drop(
        ARRIVAL_COLUMN
    )


def audit_stamps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each match's audit timestamps after loading the typed documents."""
    return queries.match_upsert(spark, source).select(
        "match_id", "created_at", "updated_at"
    )


def raw_date_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the documents that pass the raw load's non-null kick-off time filter."""
    dated_df = raw.get_dated_documents(Extract(spark, source).snapshots)
    return dated_df.select("object_name", "pos", "match_id", "utc_date")


def raw_project(spark: SparkSession, source: Source) -> DataFrame:
    """Project the documents accepted by the raw load onto the raw table columns."""
    raw_df = raw.to_raw_rows(_read_accepted_documents(spark, source, raw.RAW_RULES))
    return raw_df.selectExpr(*_LINEAGE_COLUMNS, "*").drop(ARRIVAL_COLUMN)


def raw_insert_ignore(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows the raw load would insert: the earliest record of each new match."""
    accepted_df = _read_accepted_documents(spark, source, raw.RAW_RULES)
    new_rows = raw.get_new_raw_rows(Extract(spark, source).raw_matches, accepted_df)
    return new_rows.selectExpr(
        *_LINEAGE_COLUMNS, "match_id", "match_date", "match_status"
    )


def raw_surrogate_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the surrogate key the raw load would assign to each new match."""
    existing_df = Extract(spark, source).raw_matches
    new_rows = raw.get_new_raw_rows(
        existing_df, _read_accepted_documents(spark, source, raw.RAW_RULES)
    )
    keyed_df = raw.with_surrogate_keys(
        existing_df, new_rows.select(ARRIVAL_COLUMN, "match_id")
    )
    return keyed_df.selectExpr("id", "match_id", *_LINEAGE_COLUMNS)


def finished_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the finished matches that gold aggregates."""
    return gold.filter_finished(Extract(spark, source).matches).select(
        "match_id", *gold.RESULT_COLUMNS
    )


def matches_played(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of finished matches per team."""
    return _compute_stats(spark, source).select("team_id", "matches_played")


def win_loss_draw(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's wins, losses and draws."""
    return _compute_stats(spark, source).select("team_id", "wins", "losses", "draws")


def goal_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's goals scored, goals conceded and goal difference."""
    return _compute_stats(spark, source).select(
        "team_id", "total_goals_scored", "total_goals_conceded", "goal_difference"
    )


def goal_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's unrounded average goals scored and conceded per match."""
    return _compute_stats(spark, source).select(
        "team_id", "avg_goals_scored", "avg_goals_conceded"
    )


def league_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's league points."""
    return gold.with_points(_compute_stats(spark, source)).select("team_id", "points")


def layer_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the teams and finished matches a gold refresh reads, and the rows it writes."""
    report = queries.gold_refresh(spark, source)
    return report.filter("metric <> 'competition_matches'").select("metric", "n")


def competition_match_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored matches per competition, regardless of status."""
    return gold.count_matches_by_competition(Extract(spark, source).matches)


def _read_accepted_documents(
    spark: SparkSession, source: Source, rules: snapshots.LoadRules
) -> DataFrame:
    return snapshots.get_accepted_documents(
        snapshots.validate_snapshots(Extract(spark, source).snapshots, rules)
    )


def _compute_stats(spark: SparkSession, source: Source) -> DataFrame:
    extract = Extract(spark, source)
    return gold.compute_team_stats(extract.teams, extract.matches)
