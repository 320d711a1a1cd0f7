"""Helpers for converting between Python values, SQL expression strings and columns."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def explode_non_null(value: str) -> str:
    """Build an expression that returns ``value`` and drops rows where it is null.

    Unlike filtering on the column, this evaluates an expensive expression only once.
    """
    return f"explode(array_compact(array({value})))"


def bucket_index(bounds: Sequence[int | str], value: str) -> str:
    """Count the ascending ``bounds`` that are <= ``value`` using binary search; 0 for null."""
    if not bounds:
        return "0"
    bound_literals = ", ".join(
        string_literal(b) if isinstance(b, str) else f"{b}L" for b in bounds
    )
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(bounds).bit_length()))
    )
    next_index = f"if(get(array({bound_literals}), _found + _step - 1) <= {value}, _found + _step, _found)"
    return f"aggregate(array({steps}), 0, (_found, _step) -> {next_index})"


def quoted(identifier: str) -> str:
    """Quote a column name, table name or path as a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal in UTC. Naive datetimes are treated as UTC."""
    return f"TIMESTAMP_NTZ '{format_utc(timestamp)}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_LTZ`` literal. Naive datetimes are treated as UTC."""
    return f"TIMESTAMP_LTZ '{format_utc(timestamp)}Z'"


def format_utc(timestamp: datetime) -> str:
    """Format ``timestamp`` as a UTC datetime string that sorts chronologically."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return timestamp.isoformat(sep=" ")
