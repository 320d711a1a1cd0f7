"""Warehouse-wide table summaries and integrity checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.operators.constraints import find_duplicate_keys
from matchlake.operators.merge import union_all
from matchlake.plans.gold import compute_team_stats
from matchlake.quality.incoming import find_unknown_teams
from matchlake.sources.warehouse import (
    GOLD_STANDINGS,
    GOLD_STATS,
    PRIMARY_KEYS,
    RAW_MATCHES,
    SILVER_MATCHES,
    SILVER_TEAMS,
    Warehouse,
)

# Columns that must be non-null, in addition to each table's primary key.
_REQUIRED_COLUMNS = {
    SILVER_TEAMS: ("team_name",),
    SILVER_MATCHES: ("match_date",),
    GOLD_STATS: ("team_name",),
    GOLD_STANDINGS: ("team_name",),
    RAW_MATCHES: ("id",),
}


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its ordinal, data type and the table's row count."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{field.name}', {ordinal}, '{field.dataType.simpleString().upper()}'"
            for ordinal, field in enumerate(df.schema, start=1)
        )
        return df.selectExpr("count(*) AS row_count").selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, ordinal, data_type)",
            "row_count",
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check keys, required values and silver-to-gold consistency, returning one row per check.

    ``violations`` is 0 in every row if the warehouse is consistent and gold is up to date.
    """
    versions = [layer.current() for layer in warehouse.layers]
    tables = {
        name: v.read(name)
        for v in versions
        for name in _REQUIRED_COLUMNS
        if name in v.tables
    }
    violations = {}
    for name, df in tables.items():
        any_null_expr = " OR ".join(
            f"{column} IS NULL"
            for column in PRIMARY_KEYS[name] + _REQUIRED_COLUMNS[name]
        )
        violations[name, "required_values"] = df.filter(any_null_expr)
        violations[name, "unique_key"] = find_duplicate_keys(df, PRIMARY_KEYS[name])

    teams = tables[SILVER_TEAMS]
    matches = tables[SILVER_MATCHES]
    stats = tables[GOLD_STATS]
    standings = tables[GOLD_STANDINGS]
    violations[SILVER_MATCHES, "known_teams"] = find_unknown_teams(teams, matches)
    violations[GOLD_STATS, "agrees_with_silver"] = _symmetric_difference(
        stats, compute_team_stats(teams, matches)
    )
    violations[GOLD_STANDINGS, "agrees_with_stats"] = _symmetric_difference(
        standings, stats
    )
    violations[GOLD_STANDINGS, "unique_rank"] = find_duplicate_keys(
        standings, ["competition_id", "rank"]
    )
    violations[RAW_MATCHES, "unique_id"] = find_duplicate_keys(
        tables[RAW_MATCHES], ["id"]
    )
    row_counts = {
        name: df.selectExpr("count(*)").scalar() for name, df in tables.items()
    }
    return union_all(
        df.selectExpr("count(*) AS violations").select(
            *aliased_columns(table_name=f"'{name}'", check=f"'{check}'"),
            row_counts[name].alias("row_count"),
            "violations",
        )
        for (name, check), df in violations.items()
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two tables on their common columns and return rows whose occurrence counts differ."""
    common_columns = [name for name in left.columns if name in right.columns]
    combined_df = left.selectExpr(*common_columns, "1 AS side").union(
        right.selectExpr(*common_columns, "-1 AS side")
    )
    return combined_df.groupBy(*common_columns).sum("side").filter("`sum(side)` <> 0")
