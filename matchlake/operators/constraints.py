"""Not-null, foreign key and unique constraint checks that return the violations.

Parquet enforces none of these constraints, so they are checked on whole tables, not on each write.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns, string_literal


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, str], rule_column: str, keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, in a single pass without a shuffle.

    Args:
        df: The DataFrame to validate.
        rules: A mapping of rule name to violation condition. A null result counts as a pass.
        rule_column: The output column for the rule name.
        keep: The input columns that identify the row in the output.
    """
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN {string_literal(name)} END"
        for name, condition in rules.items()
    )
    invalid_df = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return invalid_df.selectExpr(
        *keep, f"explode(array_compact(array({case_exprs}))) AS {rule_column}"
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, **aggregates: str
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent_df``, with aggregates of their rows.

    Rows are aggregated before the join, so a hot key is reduced to one row and cannot skew it.
    """
    child_keys = (
        child_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*aliased_columns(**aggregates))
    )
    return child_keys.join(parent_df.select(key), key, "left_anti")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any additional aggregates."""
    key_counts = df.groupBy(*keys).agg(
        *aliased_columns(row_count="count(*)", **aggregates)
    )
    return key_counts.filter("row_count > 1")
