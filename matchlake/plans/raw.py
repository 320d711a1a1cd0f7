"""Append-only raw load that stores the first-seen record of each match across all competitions."""

from datetime import datetime

from pyspark.sql import DataFrame

from matchlake import schemas
from matchlake.functions.columns import timestamp_ntz_literal
from matchlake.functions.documents import first_matching_reason
from matchlake.functions.times import parse_timestamp_ntz, is_malformed
from matchlake.operators.merge import ARRIVAL_COLUMN, get_rows_to_insert
from matchlake.operators.ordered import with_global_row_number
from matchlake.plans.snapshots import LoadRules, explode_documents, load_snapshots
from matchlake.sources.layer import DraftVersion
from matchlake.sources.warehouse import RAW_MATCHES, RAW_REPORT, Warehouse

_NAME_STRUCT = schemas.record(name=schemas.STRING)
_SOURCE_UTC_DATE = "get_json_object(doc.raw_json, '$.utcDate')"

RAW_RULES = LoadRules(
    fields=schemas.record(
        match_id=schemas.BIGINT,
        utc_date=schemas.STRING,
        status=schemas.STRING,
        competition=_NAME_STRUCT,
        home_team=_NAME_STRUCT,
        away_team=_NAME_STRUCT,
    ),
    keep=f"doc.utc_date IS NOT NULL OR (doc.mistyped AND {_SOURCE_UTC_DATE} IS NOT NULL)",
    fault=first_matching_reason(
        {
            "match id is missing or not an integer": "doc.match_id IS NULL",
            "kick-off time is empty or not text": "coalesce(doc.utc_date, '') = ''",
            "kick-off time is malformed": is_malformed("doc.utc_date"),
        }
    ),
)


def get_dated_documents(snapshots: DataFrame) -> DataFrame:
    """Return documents with a non-null ``utcDate``, before snapshot validation."""
    documents = explode_documents(snapshots, RAW_RULES.fields)
    return documents.alias("doc").filter(RAW_RULES.keep)


def to_raw_rows(documents: DataFrame) -> DataFrame:
    """Map documents to raw table columns, parsing kick-off times without time zone conversion."""
    return documents.selectExpr(
        ARRIVAL_COLUMN,
        "match_id",
        "competition.name AS competition_name",
        "home_team.name AS home_team_name",
        "away_team.name AS away_team_name",
        f"{parse_timestamp_ntz('utc_date')} AS match_date",
        "status AS match_status",
        "raw_json",
    )


def get_new_raw_rows(existing_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the earliest record of each match that is not yet in the raw table."""
    return to_raw_rows(get_rows_to_insert(existing_df, documents, "match_id"))


def with_surrogate_keys(existing_df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Assign sequential ids in arrival order, starting after the highest existing id."""
    max_id = existing_df.selectExpr("coalesce(max(id), 0)").first()[0]
    return with_global_row_number(new_rows, [ARRIVAL_COLUMN], "id", first=max_id + 1)


def load_raw(
    warehouse: Warehouse, snapshots: DataFrame, run_time: datetime
) -> DataFrame:
    """Append new matches to the raw table and return the load report.

    Only ``id`` and ``match_id`` are read from the table, and no existing file is rewritten.
    """

    def append_new_matches(draft: DraftVersion, documents: DataFrame) -> None:
        existing_df = draft.read(RAW_MATCHES)
        new_rows = with_surrogate_keys(
            existing_df, get_new_raw_rows(existing_df, documents)
        )
        draft.append(
            RAW_MATCHES,
            new_rows.selectExpr(
                "*", f"{timestamp_ntz_literal(run_time)} AS inserted_at"
            ),
        )

    warehouse.raw.create()
    return load_snapshots(
        warehouse.raw, RAW_REPORT, snapshots, RAW_RULES, append_new_matches
    )
