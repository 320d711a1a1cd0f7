"""Deduplication and upserts by key, with conflicts resolved by an explicit arrival order.

The result never depends on partitioning, batching or delivery order, so a merge can be retried,
replayed or overlapped with another. Incoming rows are reduced map-side before the shuffle, so even
a hot key that makes up a third of the feed shuffles only one row per task.
"""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from matchlake.functions.columns import aliased_columns
from matchlake.operators.skew import null_safe_lookup_join

ARRIVAL_COLUMN = "_arrival"

# At 64 bits per row, this caps the broadcast at about a million rows for any number of keys.
_BITMAP_BITS = 2**26


def arrival_column_for(column: str) -> str:
    """Return the name of the column that tracks when the value in ``column`` arrived."""
    return f"_{column}{ARRIVAL_COLUMN}"


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return functools.reduce(lambda left, right: left.unionByName(right), tables)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in column ``name``.

    Spark applies the limit in every task before the shuffle as well as after it.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {name}")
    return ranked.filter(f"{name} <= {n}")


def first_arrivals(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the row that arrived first."""
    return top_n_per_key(df, [key], [ARRIVAL_COLUMN], 1, "_place").drop("_place")


def last_arrivals(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the row that arrived last."""
    return top_n_per_key(df, [key], [f"{ARRIVAL_COLUMN} DESC"], 1, "_place").drop(
        "_place"
    )


def upsert(
    stored: DataFrame, latest: DataFrame, key: str, stamp: str | None = None
) -> DataFrame:
    """Upsert one incoming row per key, taking every column from the row that arrived later.

    Nulls also overwrite existing values.

    Args:
        stored: The target table.
        latest: Incoming rows with the target's columns, excluding the two audit columns.
        key: The non-null merge key.
        stamp: The run timestamp, for a table with audit columns. ``created_at`` is set once, and
            ``updated_at`` whenever the key is in ``latest``, even if no values change.
    """
    joined = _full_outer_join(stored, latest, key)
    columns = {
        name: f"if(_new_wins, new.{name}, old.{name})" for name in stored.columns
    }
    columns[key] = key
    if stamp is not None:
        columns["created_at"] = f"coalesce(old.created_at, {stamp})"
        columns["updated_at"] = f"if(new IS NULL, old.updated_at, {stamp})"
    return joined.selectExpr("*", f"{_is_newer(ARRIVAL_COLUMN)} AS _new_wins").select(
        *aliased_columns(**columns)
    )


def get_last_non_null_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the last non-null value of each column per key, along with that value's arrival."""
    aggregates = {
        name: f"max(struct({ARRIVAL_COLUMN}, {name} AS value)) FILTER (WHERE {name} IS NOT NULL)"
        for name in columns
    }
    return (
        df.groupBy(key)
        .agg(*aliased_columns(**aggregates))
        .selectExpr(
            key,
            *(f"{name}.value AS {name}" for name in columns),
            *(
                f"{name}.{ARRIVAL_COLUMN} AS {arrival_column_for(name)}"
                for name in columns
            ),
        )
    )


def upsert_non_null_values(
    stored: DataFrame, latest: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Upsert the output of :func:`get_last_non_null_values`; nulls never overwrite existing values.

    Arrival is tracked per column, because an older row delivered late may fill one column but must
    not overwrite a newer value in another.
    """
    merge_exprs = {
        field: f"if({_is_newer(arrival_column_for(name))}, new.{field}, old.{field})"
        for name in columns
        for field in (name, arrival_column_for(name))
    }
    return _full_outer_join(stored, latest, key).select(
        key, *aliased_columns(**merge_exprs)
    )


def _full_outer_join(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    old = stored.selectExpr(key, "struct(*) AS old")
    return old.join(latest.selectExpr(key, "struct(*) AS new"), key, "full")


def _is_newer(arrival_column: str) -> str:
    """Build a SQL predicate that is true when the incoming value supersedes the stored one.

    A stored value with no arrival counts as the oldest. A re-read source object supersedes its own
    earlier values, even if it has since been reordered.
    """
    old = f"old.{arrival_column}"
    new = f"new.{arrival_column}"
    is_reread = f"{new}.object_name = {old}.object_name"
    return f"{new} IS NOT NULL AND ({old} IS NULL OR {new} >= {old} OR {is_reread})"


def replace_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop stored rows that match an incoming key (null-safe), then append the incoming rows."""
    return null_safe_lookup_join(
        stored, incoming.select(*keys), keys, "left_anti"
    ).unionByName(incoming)


def filter_by_incoming_keys(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return stored rows whose key is in ``incoming``. For a small batch, the rest avoid a shuffle."""
    return stored.join(incoming.select(key).distinct(), key, "left_semi")


def split_by_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible key matches and definite non-matches, without shuffling them.

    Each incoming key is hashed to one bit of a fixed-size bitmap, as in a single-hash Bloom filter.
    The first DataFrame contains every matching row, plus false positives from hash collisions.
    """
    cast_keys = (
        f"cast({key} AS {stored.schema[key].dataType.simpleString()})" for key in keys
    )
    bit_index = f"pmod(xxhash64({', '.join(cast_keys)}), {_BITMAP_BITS})"
    word_index = aliased_columns(_word=f"{bit_index} div 64")
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = incoming.groupBy(*word_index).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    joined = stored.select("*", *word_index).join(broadcast(bitmap), "_word", "left")
    is_bit_unset = expr(f"(coalesce(_bits, 0) & {bit_mask}) = 0")
    columns = stored.columns
    return joined.filter(~is_bit_unset).select(columns), joined.filter(
        is_bit_unset
    ).select(columns)


def get_rows_to_insert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the earliest incoming row for each key that is not yet stored (first write wins)."""
    existing_keys = filter_by_incoming_keys(stored.select(key), incoming, key)
    return first_arrivals(incoming, key).join(existing_keys, key, "left_anti")
