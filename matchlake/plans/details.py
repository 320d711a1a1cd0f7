"""Backfill of match details that the load did not extract, from each match's raw JSON."""

from pyspark.sql import DataFrame

from matchlake import schemas
from matchlake.functions.columns import aliased_columns
from matchlake.functions.json_values import (
    exact_integer,
    exact_number,
    exact_string,
    variant_field,
)
from matchlake.sources.layer import DraftVersion
from matchlake.sources.warehouse import SILVER_MATCHES, Warehouse

# Only these keys are parsed. VARIANT preserves their JSON type, so "120" is not coerced to 120.
_JSON_SCHEMA = "group VARIANT, venue VARIANT, attendance VARIANT, odds VARIANT"

# The column name, data type and SQL expression of each detail field.
_DETAIL_FIELDS = (
    ("group_name", schemas.STRING, exact_string("_sent.group")),
    ("venue", schemas.STRING, exact_string("_sent.venue")),
    ("attendance", schemas.BIGINT, exact_integer("_sent.attendance")),
    ("home_odds", schemas.DOUBLE, exact_number(variant_field("_sent.odds", "homeWin"))),
    ("draw_odds", schemas.DOUBLE, exact_number(variant_field("_sent.odds", "draw"))),
    ("away_odds", schemas.DOUBLE, exact_number(variant_field("_sent.odds", "awayWin"))),
)

DETAIL_COLUMNS = tuple(name for name, *_ in _DETAIL_FIELDS)


def has_details(matches: DataFrame) -> bool:
    """Return whether a match table has been backfilled with the detail columns."""
    return set(DETAIL_COLUMNS) <= set(matches.columns)


def with_details(matches: DataFrame) -> DataFrame:
    """Add the detail columns, parsing ``raw_json`` once. A JSON type mismatch yields null."""
    detail_exprs = {name: expr for name, _, expr in _DETAIL_FIELDS}
    parsed = matches.selectExpr("*", f"from_json(raw_json, '{_JSON_SCHEMA}') AS _sent")
    return parsed.select(*matches.columns, *aliased_columns(**detail_exprs))


def backfill_details(warehouse: Warehouse) -> None:
    """Add the detail columns to the match table. Later loads keep them populated."""

    def add_detail_columns(draft: DraftVersion) -> None:
        matches = draft.read(SILVER_MATCHES, bookkeeping=True)
        if not has_details(matches):
            new_fields = {name: data_type for name, data_type, _ in _DETAIL_FIELDS}
            schema = schemas.extend(draft.schema(SILVER_MATCHES), **new_fields)
            draft.replace(SILVER_MATCHES, with_details(matches), schema)

    warehouse.silver.update(add_detail_columns)
