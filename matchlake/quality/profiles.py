"""Data profiling to detect source schema drift and declining column quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructField, TimestampType

from matchlake.functions.columns import aliased_columns
from matchlake.functions.json_paths import extract_typed_paths
from matchlake.functions.times import utc_date
from matchlake.plans.snapshots import parse_snapshots


def profile_columns(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute null, empty-string and exact distinct counts and integer range per column and group.

    The table is scanned once. Counts are first aggregated per distinct value, which avoids skew
    even if one value dominates a column, and then rolled up per column.
    """
    fields = [df.schema[name] for name in columns]
    stack_args = ", ".join(
        f"{index}, {_cell_expr(field)}" for index, field in enumerate(fields)
    )
    names_expr = f"array({', '.join(map(repr, columns))})"
    is_integral_expr = (
        f"array({', '.join(str(isinstance(f.dataType, IntegralType)) for f in fields)})"
    )
    return (
        df.selectExpr(
            group_column, f"stack({len(fields)}, {stack_args}) AS (field, number, text)"
        )
        .groupBy(group_column, "field", "number", "text")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy(group_column, "field")
        .agg(
            *aliased_columns(
                column_name=f"{names_expr}[field]",
                row_count="sum(n)",
                null_count="sum(if(number IS NULL AND text IS NULL, n, 0))",
                empty_count="sum(if(text = '', n, 0))",
                distinct_count="count(number) + count(text)",
                min_value=f"if({is_integral_expr}[field], min(number), NULL)",
                max_value=f"if({is_integral_expr}[field], max(number), NULL)",
            )
        )
        .drop("field")
    )


def _cell_expr(field: StructField) -> str:
    """Build SQL that losslessly encodes a column as a (bigint, string) pair with one side null."""
    if isinstance(field.dataType, IntegralType):
        return f"bigint({field.name}), string(NULL)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({field.name}), string(NULL)"
    return f"bigint(NULL), string({field.name})"


def profile_matches(matches: DataFrame) -> DataFrame:
    """Profile all non-JSON match columns by UTC kick-off year."""
    columns = [name for name in matches.columns if name not in ("referees", "raw_json")]
    matches_with_year = matches.selectExpr(
        "*", f"year({utc_date('match_date')}) AS match_year"
    )
    return profile_columns(matches_with_year, "match_year", columns)


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """List each JSON path and type in the documents, with the first and last snapshot it is in.

    Paths use dot notation, with ``[]`` for array elements, as in ``referees[].id``.
    """
    counts_per_snapshot = (
        parse_snapshots(snapshots)
        .selectExpr("object_name", "explode(array_compact(texts)) AS text")
        .selectExpr("object_name", f"inline({extract_typed_paths('text')})")
        .groupBy("object_name", "path", "json_type")
        .agg(*aliased_columns(n="count(*)"))
    )
    return counts_per_snapshot.groupBy("path", "json_type").agg(
        *aliased_columns(
            occurrences="sum(n)",
            snapshots="count(*)",
            first_object="min(object_name)",
            last_object="max(object_name)",
        )
    )
