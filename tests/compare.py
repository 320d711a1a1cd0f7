"""Helpers for comparing Spark results with DuckDB results on the same extract."""

import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

TABLES = (
    "api_responses",
    "bronze_snapshots",
    "match_documents",
    "stored_teams",
    "stored_matches",
    "stored_raw_matches",
)
JSON_COLUMNS = ("referees", "raw_json")


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df, expected: pa.Table):
    """Assert that columns, types and rows match, comparing JSON by value and floats to 9 digits."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert actual_row == approx_row


def _get_column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _normalize_rows(table):
    columns = []
    for name, column in zip(table.column_names, table.columns):
        is_timestamp = pa.types.is_timestamp(column.type)
        values = (column.cast(pa.int64()) if is_timestamp else column).to_pylist()
        if name in JSON_COLUMNS:
            values = [
                text and json.dumps(json.loads(text), sort_keys=True) for text in values
            ]
        columns.append(values)
    rows = map(list, zip(*columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )
