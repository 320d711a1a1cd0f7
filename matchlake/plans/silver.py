"""Silver load that produces one clean row per team and per match, regardless of load order.

The latest record of a match by arrival order overwrites all its columns, even with nulls. The
source's ``lastUpdated`` is stored but never compared. A team takes its latest name and the last
non-null value of each attribute. Arrival order is tracked for every stored value, so repeated
loads, overlapping loads and late-arriving snapshots all converge to the same tables.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from matchlake import schemas
from matchlake.functions.columns import timestamp_ntz_literal
from matchlake.functions.documents import (
    FLAT_COLUMNS,
    DEFAULT_COMPETITION,
    Competition,
    fault,
    flat_column_exprs,
    is_tracked,
    may_be_tracked,
)
from matchlake.functions.json_values import to_source_json
from matchlake.operators import merge
from matchlake.operators.merge import ARRIVAL_COLUMN
from matchlake.plans.details import has_details, with_details
from matchlake.plans.documents import extract_teams, filter_by_competition, with_arrival
from matchlake.plans.snapshots import REFEREES_JSON, LoadRules, load_snapshots
from matchlake.session import run_concurrently
from matchlake.sources.layer import DraftVersion
from matchlake.sources.warehouse import (
    PRIMARY_KEYS,
    SILVER_MATCHES,
    SILVER_QUARANTINE,
    SILVER_REPORT,
    SILVER_TEAMS,
    TEAM_DETAIL_COLUMNS,
    Warehouse,
)


def build_silver_rules(
    competition: Competition | None = DEFAULT_COMPETITION,
) -> LoadRules:
    """Build the rules that select and validate matches of ``competition``, or all if None."""
    return LoadRules(
        fields=schemas.MATCH_FIELDS,
        keep=is_tracked(competition, "doc."),
        fault=f"if(doc.mistyped, 'a field has the wrong type', {fault('doc.')})",
        may_keep=may_be_tracked(competition, "text"),
    )


def load_silver(
    warehouse: Warehouse,
    snapshots: DataFrame,
    run_time: datetime,
    competition: Competition | None = DEFAULT_COMPETITION,
) -> DataFrame:
    """Merge valid snapshots into the team and match tables and return the load report.

    Payloads are parsed once. Both tables and the report are published atomically, so a failure
    at any point leaves the previous version readable. Nothing changes if there are no snapshots.

    Args:
        warehouse: The target warehouse. Missing tables are created.
        snapshots: Rows of ``object_name`` and ``payload``, from a bronze folder or a table.
        run_time: The timestamp written to the audit columns.
        competition: The competition to load, or None for all.
    """
    writers = merge_teams, partial(merge_matches, run_time=run_time)
    rules = build_silver_rules(competition)
    return load_snapshots(warehouse.silver, SILVER_REPORT, snapshots, rules, *writers)


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    run_time: datetime,
    competition: Competition | None = None,
) -> None:
    """Merge valid typed documents into the match table and quarantine invalid ones individually."""
    validated_df = filter_by_competition(documents, competition).selectExpr(
        "*", f"{fault()} AS fault"
    )
    valid_df = with_arrival(validated_df.filter("fault IS NULL"))
    invalid_df = validated_df.filter("fault IS NOT NULL").distinct()

    def write_tables(draft: DraftVersion) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: merge_matches(draft, valid_df, run_time),
            lambda: draft.overwrite_keys(
                SILVER_QUARANTINE, invalid_df, PRIMARY_KEYS[SILVER_QUARANTINE]
            ),
        )

    warehouse.silver.update(write_tables)


def load_teams(warehouse: Warehouse, documents: DataFrame) -> None:
    """Merge home and away teams from typed documents of any competition into the team table."""
    incoming_df = with_arrival(filter_by_competition(documents, None))
    warehouse.silver.update(lambda draft: merge_teams(draft, incoming_df))


def merge_teams(draft: DraftVersion, documents: DataFrame) -> None:
    """Upsert teams into the draft's team table. ``documents`` must have the arrival column."""

    def upsert_teams(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_df = merge.get_last_non_null_values(
            updates_df, "team_id", TEAM_DETAIL_COLUMNS
        )
        return merge.upsert_non_null_values(
            existing_df, latest_df, "team_id", TEAM_DETAIL_COLUMNS
        )

    draft.merge(
        SILVER_TEAMS, extract_teams(documents), PRIMARY_KEYS[SILVER_TEAMS], upsert_teams
    )


def merge_matches(
    draft: DraftVersion, documents: DataFrame, run_time: datetime
) -> None:
    """Upsert valid documents into the draft's match table. They must have the arrival column."""

    def upsert_matches(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_df = to_match_rows(merge.last_arrivals(updates_df, "match_id"))
        latest_df = with_details(latest_df) if has_details(existing_df) else latest_df
        return merge.upsert(
            existing_df, latest_df, "match_id", stamp=timestamp_ntz_literal(run_time)
        )

    draft.merge(
        SILVER_MATCHES,
        documents,
        PRIMARY_KEYS[SILVER_MATCHES],
        upsert_matches,
        key_by_key=True,
    )


def to_match_rows(documents: DataFrame) -> DataFrame:
    """Map documents to match table columns, serializing them to JSON if ``raw_json`` is absent."""
    referees_expr = REFEREES_JSON
    raw_json_expr = "raw_json"
    if raw_json_expr not in documents.columns:
        schema = schemas.MATCH_FIELDS
        serialize = partial(to_source_json, keys=schemas.JSON_KEYS)
        referees_expr = (
            f"coalesce({serialize('referees', schema['referees'].dataType)}, '[]')"
        )
        raw_json_expr = serialize(f"struct({', '.join(schema.names)})", schema)
    return documents.selectExpr(
        *flat_column_exprs(*FLAT_COLUMNS),
        f"{referees_expr} AS referees",
        f"{raw_json_expr} AS raw_json",
        ARRIVAL_COLUMN,
    )


def classify_team_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each team in ``after_df`` INSERTED, UPDATED or UNCHANGED relative to ``before_df``."""
    details_expr = f"struct({', '.join(TEAM_DETAIL_COLUMNS)})"
    change_type_expr = f"""CASE WHEN earlier IS NULL THEN 'INSERTED'
                      WHEN earlier = {details_expr} THEN 'UNCHANGED' ELSE 'UPDATED' END"""
    joined_df = after_df.join(
        before_df.selectExpr("team_id", f"{details_expr} AS earlier"), "team_id", "left"
    )
    return joined_df.selectExpr(
        *schemas.TEAMS.names, f"{change_type_expr} AS change_type"
    )


def get_teams_with_last_seen(warehouse: Warehouse) -> DataFrame:
    """Return each team with the timestamp of the latest snapshot containing it, or null if none."""
    teams = warehouse.silver.current().read(SILVER_TEAMS, bookkeeping=True)
    last_seen_expr = f"{merge.arrival_column_for('team_name')}.snapshot_ts AS last_seen"
    return teams.selectExpr(*schemas.TEAMS.names, last_seen_expr)
