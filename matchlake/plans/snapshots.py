"""Parse snapshot payloads into typed documents and validate each snapshot.

Each snapshot is loaded atomically. Because a snapshot is a single input row, it is parsed,
validated and accepted or rejected within that row, with no shuffle or join.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.functions.columns import explode_non_null
from matchlake.functions.json_values import (
    TypedReader,
    is_valid_json,
    key_count,
    extract_array_objects,
    member_json,
)
from matchlake.functions.times import parse_filename_timestamp
from matchlake.operators.merge import ARRIVAL_COLUMN
from matchlake.scratch import materialize, scratch_scope
from matchlake.session import run_concurrently
from matchlake.sources.layer import DraftVersion, Layer, build_empty_query

log = logging.getLogger(__name__)

LOADED = "LOADED"
SKIPPED = "SKIPPED"
REJECTED = "REJECTED"

# Extracts the referee list from ``raw_json`` as a JSON string.
REFEREES_JSON = f"coalesce({member_json('raw_json', 'referees')}, '[]')"


@dataclass(frozen=True)
class LoadRules:
    """The schema, filters and validation that a load applies to each document.

    Attributes:
        fields: The subset of ``schemas.MATCH_FIELDS`` that the load needs.
        keep: SQL predicate on ``doc``. Documents that fail it are ignored and cannot cause a
            snapshot to be rejected.
        fault: SQL expression for the reason ``doc`` invalidates its snapshot, or null if it is
            valid. May reference ``doc.mistyped``.
        may_keep: Pre-filter on the JSON ``text`` that must hold for every document matching
            ``keep``. Fields are not parsed for documents that fail it.
    """

    fields: StructType
    keep: str
    fault: str
    may_keep: str = "true"


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``texts``: each payload's ``matches`` elements as JSON strings, null for non-objects.

    If the payload is not a single JSON object, or its ``matches`` is neither an array nor null,
    ``texts`` is null and ``unreadable`` holds the reason.
    """
    parse_error_expr = rf"""CASE WHEN texts IS NOT NULL THEN NULL
        WHEN NOT {is_valid_json("payload")} THEN 'payload is not valid JSON'
        WHEN payload RLIKE r'\A\s*\{{' THEN 'matches is not an array'
        ELSE 'payload is not a JSON object' END"""
    parsed_df = snapshots.selectExpr(
        "*", f"{extract_array_objects('payload', 'matches')} AS texts"
    )
    return parsed_df.selectExpr("*", f"{parse_error_expr} AS unreadable")


def describe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's size, whether it is readable and, if so, its element count."""
    return parse_snapshots(snapshots).selectExpr(
        "object_name",
        "bigint(octet_length(payload)) AS size_bytes",
        "texts IS NOT NULL AS readable",
        "array_size(texts) AS elements",
    )


def unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that every load skips as unreadable, with the reason."""
    return parse_snapshots(snapshots).selectExpr(
        "object_name",
        "bigint(octet_length(payload)) AS size_bytes",
        f"{explode_non_null('unreadable')} AS reason",
    )


def _typed_elements_expr(schema: StructType, predicate: str = "true") -> str:
    return TypedReader(schema, schemas.JSON_KEYS).read_all("texts", predicate)


def explode_documents(
    snapshots: DataFrame, schema: StructType = schemas.MATCH_FIELDS
) -> DataFrame:
    """Explode readable snapshots into one typed row per element, without filtering or validation.

    Non-object elements have a null ``raw_json`` and nulls for all fields.
    """
    parsed_df = parse_snapshots(snapshots)
    typed_df = parsed_df.selectExpr(
        "object_name", f"{_typed_elements_expr(schema)} AS documents"
    )
    return _flatten_documents(typed_df)


def get_typed_documents(snapshots: DataFrame) -> DataFrame:
    """Return all documents in readable snapshots as ``schemas.DOCUMENTS``, for feed analyses."""
    typed_df = parse_snapshots(snapshots).selectExpr(
        "object_name",
        "landed_at",
        f"{_typed_elements_expr(schemas.MATCH_FIELDS)} AS documents",
    )
    documents = _flatten_documents(typed_df, "landed_at").filter("raw_json IS NOT NULL")
    return documents.select(*schemas.DOCUMENTS.names)


def documents_as_json(snapshots: DataFrame) -> DataFrame:
    """Return one row per element, with the full document and its referee list as JSON strings."""
    schema = StructType(
        [schemas.MATCH_FIELDS[name] for name in ("match_id", "referees")]
    )
    referees_expr = f"if(referees IS NULL, '[]', {REFEREES_JSON})"
    return explode_documents(snapshots, schema).selectExpr(
        "object_name",
        "pos",
        "match_id",
        f"{key_count('raw_json')} AS field_count",
        "if(raw_json IS NULL, NULL, coalesce(array_size(referees), 0)) AS referee_count",
        f"if(raw_json IS NULL, NULL, {referees_expr}) AS referees",
        "raw_json",
    )


def _validate_elements(snapshots: DataFrame, rules: LoadRules) -> DataFrame:
    """Return each snapshot's ``typed`` elements and a parallel array of rejection ``causes``."""
    error_expr = f"""CASE WHEN doc.raw_json IS NULL THEN 'not a JSON object'
                     WHEN {rules.keep} THEN {rules.fault} END"""
    error_message_expr = f"'element ' || doc.pos || ': ' || {error_expr}"
    typed_expr = _typed_elements_expr(rules.fields, rules.may_keep)
    return (
        parse_snapshots(snapshots)
        .selectExpr("object_name", "unreadable", f"{typed_expr} AS typed")
        .selectExpr("*", f"transform(typed, doc -> {error_message_expr}) AS causes")
        .selectExpr("*", "coalesce(array_size(array_compact(causes)), 0) AS violations")
    )


def validate_snapshots(snapshots: DataFrame, rules: LoadRules) -> DataFrame:
    """Validate snapshots, returning ``schemas.LOAD_REPORT`` columns and the ``documents`` to load.

    An unreadable snapshot is SKIPPED. A snapshot with a non-object element, or an invalid
    document matching ``rules.keep``, is REJECTED. Neither has any documents to load.
    """
    outcome_expr = f"""CASE WHEN unreadable IS NOT NULL THEN '{SKIPPED}'
                       WHEN violations > 0 THEN '{REJECTED}' ELSE '{LOADED}' END"""
    filtered_expr = f"filter(typed, doc -> {rules.keep})"
    return _validate_elements(snapshots, rules).selectExpr(
        "object_name",
        f"{outcome_expr} AS outcome",
        "coalesce(array_size(typed), 0) AS elements",
        f"coalesce(array_size({filtered_expr}), 0) AS kept",
        "violations",
        "coalesce(unreadable, get(array_compact(causes), 0)) AS reason",
        f"if(violations = 0, {filtered_expr}, NULL) AS documents",
    )


def get_valid_documents(snapshots: DataFrame, rules: LoadRules) -> DataFrame:
    """Return valid documents matching ``rules.keep``; ``is_loaded`` flags accepted snapshots."""
    valid_or_null_expr = f"if({rules.keep} AND cause IS NULL, doc, NULL)"
    valid_documents_expr = (
        f"zip_with(typed, causes, (doc, cause) -> {valid_or_null_expr})"
    )
    validated_df = _validate_elements(snapshots, rules).selectExpr(
        "object_name",
        "violations = 0 AS is_loaded",
        f"{valid_documents_expr} AS documents",
    )
    return _flatten_documents(validated_df, "is_loaded")


def load_report(validated_df: DataFrame) -> DataFrame:
    """Select the load report columns from validated snapshots."""
    return validated_df.select(*schemas.LOAD_REPORT.names)


def get_accepted_documents(validated_df: DataFrame) -> DataFrame:
    """Return the documents to load from accepted snapshots, with their arrival order."""
    return _flatten_documents(validated_df)


def load_snapshots(
    layer: Layer,
    report_table: str,
    snapshots: DataFrame,
    rules: LoadRules,
    *writers: Callable[[DraftVersion, DataFrame], None],
) -> DataFrame:
    """Validate snapshots, pass accepted documents to each writer, and publish with a load report.

    Payloads are parsed once and staged in scratch storage, which is released afterwards. Nothing
    is published if there are no snapshots. Returns the published report rows written by this load.
    """
    with scratch_scope(layer.spark):
        report, documents = _stage_snapshots(snapshots, rules)
        outcome_counts = dict(report.groupBy("outcome").count().collect())
        if not outcome_counts:
            return layer.spark.sql(build_empty_query(schemas.LOAD_REPORT))
        _log_outcomes(outcome_counts)

        def write_tables(draft: DraftVersion) -> None:
            versioned_report = report.selectExpr("*", f"{draft.number}L AS _release")
            run_concurrently(
                layer.spark,
                *(partial(writer, draft, documents) for writer in writers),
                lambda: draft.overwrite_keys(
                    report_table, versioned_report, ["object_name"]
                ),
            )

        published_version = layer.update(write_tables)
    published_report = published_version.read(report_table, bookkeeping=True)
    return load_report(
        published_report.filter(f"_release = {published_version.number}")
    )


def _log_outcomes(outcome_counts: dict[str, int]) -> None:
    level = logging.WARNING if outcome_counts.keys() - {LOADED} else logging.INFO
    log.log(level, "Snapshots by outcome: %s", outcome_counts)


def _stage_snapshots(
    snapshots: DataFrame, rules: LoadRules
) -> tuple[DataFrame, DataFrame]:
    """Return the report and documents, materialized per document to avoid snapshot-sized rows."""
    staged_df = materialize(
        validate_snapshots(snapshots, rules).selectExpr(
            *schemas.LOAD_REPORT.names,
            f"{parse_filename_timestamp('object_name')} AS snapshot_ts",
            "posexplode_outer(documents) AS (number, document)",
        )
    )
    report = load_report(staged_df.filter("number IS NULL OR number = 0"))
    return report, _with_arrival_order(
        staged_df.select("object_name", "snapshot_ts", "document.*")
    )


def _flatten_documents(snapshots: DataFrame, *columns: str) -> DataFrame:
    timestamped_df = snapshots.selectExpr(
        "*", f"{parse_filename_timestamp('object_name')} AS snapshot_ts"
    )
    # Use inline_outer: Spark pushes a size filter below plain inline, parsing each payload twice.
    return _with_arrival_order(
        timestamped_df.selectExpr(
            "object_name", "snapshot_ts", *columns, "inline_outer(documents)"
        )
    )


def _with_arrival_order(documents: DataFrame) -> DataFrame:
    return documents.filter("pos IS NOT NULL").selectExpr(
        "*", f"struct(snapshot_ts, object_name, bigint(pos) AS pos) AS {ARRIVAL_COLUMN}"
    )
