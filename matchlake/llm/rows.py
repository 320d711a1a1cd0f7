"""Keeping a caller's columns apart from an operator's own, and telling rows apart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, struct

from matchlake.functions.columns import quoted

# A missing text is an empty one. Where it is decoded, bytes that are not UTF-8 read as U+FFFD.
RAW_TEXT = "coalesce(text, '')"
TEXT = f"make_valid_utf8({RAW_TEXT})"
# Together with ``doc_id`` this names a document even where ids are null or repeated.
TEXT_HASH = "xxhash64(text)"

_INPUT_PREFIX = "input__"


def prefix_input_columns(rows: DataFrame, /, **working: str | Column) -> DataFrame:
    """Working columns, beside all input columns under names with which none can clash."""
    return rows.select(
        *(col(quoted(name)).alias(_INPUT_PREFIX + name) for name in rows.columns),
        *(_to_column(value).alias(name) for name, value in working.items()),
    )


def restore_input_columns(rows: DataFrame, /, **results: str | Column) -> DataFrame:
    """The columns that :func:`packed` put away, and results in place of any of the same names."""
    names = (
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    )
    return rows.select(
        *(
            input_column(name).alias(name)
            for name in names
            if name.lower() not in results
        ),
        *(_to_column(value).alias(name) for name, value in results.items()),
    )


def input_column(name: str) -> Column:
    """An input column of packed rows."""
    return col(quoted(_INPUT_PREFIX + name))


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    both = prefix_input_columns(rows, result=result)
    names = both.schema["result"].dataType.names
    return restore_input_columns(both, **{name: f"result.{name}" for name in names})


def join_with_row_number(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Join rows to the one row of ``facts`` with their key, and count each key's rows in ``turn``.

    Turns start at 0, null is a key like any other, and rows without facts are left out. Both steps
    share one shuffle. The rows of a key meet in one task, so keys must be fine.
    """
    # Keys that differed in nullability would be cast for the join, and shuffled again after it.
    key = struct(*keys).cast(rows.select(*keys).schema.toNullable()).alias("_key")
    values = [name for name in facts.columns if name not in keys]
    joined = rows.select("*", key).join(facts.select(key, *values), "_key")
    turns = Window.partitionBy("_key").orderBy(*(order or ["_key"]))
    return joined.withColumn("turn", row_number().over(turns) - 1).drop("_key")


def long_array(values: Sequence[int]) -> str:
    """A constant ARRAY<BIGINT>."""
    return f"cast(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"


def _to_column(value: str | Column) -> Column:
    return expr(value) if isinstance(value, str) else value
