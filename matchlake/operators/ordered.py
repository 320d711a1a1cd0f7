"""Skew-aware window functions for groups of any size.

A Spark window sorts each group in one task, which does not scale to a hot key such as a placeholder
team or a huge competition. :class:`SkewAwareGroups` gives the same results without that limit.
Unskewed groups use a plain window. Hot groups are range-partitioned into consecutive segments; each
is windowed independently, then combined with the others through one summary row per segment.
:func:`with_global_row_number` numbers the rows of an entire table.

    SkewAwareGroups(sides, "team_id").scan(sides, ["match_date", "match_id"], number=position())
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Template

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchlake.operators.skew import HotKeys, null_safe_lookup_join
from matchlake.scratch import checkpoint, materialize
from matchlake.session import get_shuffle_partitions

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

_RUNNING_FRAME = "OVER ($window ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_PRECEDING_FRAME = "OVER ($window ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FULL_FRAME = "OVER ($window ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the SQL templates that combine its results across segments.

    Attributes:
        own: The window expression within one segment. For an unsplit group, this is the result.
        edge: An aggregate that summarises a segment for use by the other segments.
        carry: A window expression over those summaries, giving the value carried into a segment.
        total: The final result for a row, from its ``$own`` value and its segment's ``$carry``.
    """

    own: str
    edge: str
    carry: str
    total: str


def _value_at(boundary_flag: str, value: str) -> str:
    return f"any_value({value}) FILTER (WHERE {boundary_flag})"


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        own="bigint(row_number() OVER ($window))",
        edge=_value_at("_last", "$own"),
        carry=f"sum($edge) {_PRECEDING_FRAME}",
        total="$own + coalesce($carry, 0)",
    )


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        own=f"sum({value}) {_RUNNING_FRAME}",
        edge=_value_at("_last", "$own"),
        carry=f"sum($edge) {_PRECEDING_FRAME}",
        total="$own + coalesce($carry, 0)",
    )


def lag_value(value: str) -> WindowMeasure:
    """Return a measure for the previous row's value, which is null for the group's first row."""
    return WindowMeasure(
        own=f"lag({value}) OVER ($window)",
        edge=_value_at("_last", value),
        carry="lag($edge) OVER ($window)",
        total="if(_first, $carry, $own)",
    )


def lead_value(value: str) -> WindowMeasure:
    """Return a measure for the next row's value, which is null for the group's last row."""
    return WindowMeasure(
        own=f"lead({value}) OVER ($window)",
        edge=_value_at("_first", value),
        carry="lead($edge) OVER ($window)",
        total="if(_last, $carry, $own)",
    )


def last_non_null(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value at or before the current row (forward fill)."""
    return WindowMeasure(
        own=f"last({value}, true) {_RUNNING_FRAME}",
        edge=_value_at("_last", "$own"),
        carry=f"last($edge, true) {_PRECEDING_FRAME}",
        total="coalesce($own, $carry)",
    )


def trailing_values(value: str, length: int) -> WindowMeasure:
    """Return a measure that collects a non-null value from the last ``length`` rows into an array.

    The array includes the current row and is ordered oldest first.
    """
    frame = f"$window ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW"
    preceding_frame = f"$window ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
    return WindowMeasure(
        own=f"collect_list({value}) OVER ({frame})",
        edge=_value_at("_last", "$own"),
        carry=f"flatten(collect_list($edge) OVER ({preceding_frame}))",
        total=f"reverse(slice(reverse(concat($carry, $own)), 1, {length}))",
    )


def group_size() -> WindowMeasure:
    """Return a measure for the row count of the entire group."""
    return WindowMeasure(
        own=f"count(*) {_FULL_FRAME}",
        edge=_value_at("_last", "$own"),
        carry=f"sum($edge) {_FULL_FRAME}",
        total="$carry",
    )


def group_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum value in the entire group."""
    return WindowMeasure(
        own=f"max({value}) {_FULL_FRAME}",
        edge=_value_at("_last", "$own"),
        carry=f"max($edge) {_FULL_FRAME}",
        total="$carry",
    )


class SkewAwareGroups:
    """Grouped window operations that detect hot keys and process them separately.

    Args:
        df: The DataFrame used to detect hot keys. Any DataFrame with the same keys can be scanned
            afterwards, so it is cheapest to pass an input here and scan what is derived from it.
        keys: The grouping columns. Null is treated as a separate key value.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._keys = keys
        self._hot = HotKeys(df, keys)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop duplicate rows. If there are no hot keys, a subsequent scan reuses the shuffle."""
        return (df if self._hot else df.repartition(*self._keys)).distinct()

    def scan(
        self, df: DataFrame, order: Sequence[str], **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure, computed over each group in the given order.

        ``order`` holds SQL expressions, each optionally followed by `` DESC``.
        """
        if not self._hot:
            return _apply_window(df, self._keys, order, measures)
        unskewed = _apply_window(
            df.filter(f"NOT {self._hot.test()}"), self._keys, order, measures
        )
        skewed = _apply_segmented_window(
            df.filter(self._hot.test()), self._keys, order, measures
        )
        return unskewed.unionByName(skewed)

    def rank(
        self, df: DataFrame, order: Sequence[str], output_column: str = "rank"
    ) -> DataFrame:
        """Add a 1-based INT row number within each group. Tied rows get different ranks."""
        return self.scan(df, order, **{output_column: position()}).withColumn(
            output_column, expr(f"int({output_column})")
        )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add a consecutive BIGINT row number across all rows. ``order`` must not have ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are collected to the driver, to compute each partition's starting offset.
    """
    sort_keys = [_sort_key(term) for term in order]
    # Checkpoint to pin the sampled range boundaries, so the sizes stay valid if an executor is lost.
    sorted_df = checkpoint(
        df.orderBy(*sort_keys).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() % {_IDS_PER_PARTITION} AS _within",
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(ordered_sizes, initial=first)
    )
    return sorted_df.selectExpr(
        *df.columns, f"array({offsets})[_range] + _within AS {output_column}"
    )


def with_global_measures(
    df: DataFrame, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over the entire DataFrame in the given order."""
    return _apply_segmented_window(df, (), order, measures)


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    return df.select(
        "*",
        *_build_measure_columns(measures, "own", "{}", _build_window_spec(keys, order)),
    )


def _apply_segmented_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    segment_keys = [*keys, "_segment"]
    window = _build_window_spec(segment_keys, order)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled. Materialize the segments to pin them, so the summaries and the
    # rows stay consistent if either is recomputed after an executor is lost.
    segments = materialize(
        df.repartitionByRange(num_partitions, *keys, *map(_sort_key, order))
        .selectExpr("*", "spark_partition_id() AS _segment")
        .repartitionById(num_partitions, "_segment")
        .select(
            "*",
            expr(f"lag(false, 1, true) OVER ({window}) AS _first"),
            expr(f"lead(false, 1, true) OVER ({window}) AS _last"),
            *_build_measure_columns(measures, "own", "{}", window),
        )
    )
    # A group has at most one segment per shuffle partition, which bounds the size of this window.
    carry_values = (
        segments.filter("_first OR _last")
        .groupBy(*segment_keys)
        .agg(*_build_measure_columns(measures, "edge", "_{}_edge"))
        .select(
            *segment_keys,
            *_build_measure_columns(
                measures, "carry", "_{}_carry", _build_window_spec(keys, ["_segment"])
            ),
        )
    )
    return null_safe_lookup_join(segments, carry_values, segment_keys).select(
        *df.columns, *_build_measure_columns(measures, "total", "{}")
    )


def _build_measure_columns(
    measures: Mapping[str, WindowMeasure],
    field: str,
    alias_template: str,
    window: str = "",
) -> list[Column]:
    columns = []
    for name, measure in measures.items():
        expression = Template(getattr(measure, field)).safe_substitute(
            window=window, own=name, edge=f"_{name}_edge", carry=f"_{name}_carry"
        )
        columns.append(expr(f"{expression} AS {alias_template.format(name)}"))
    return columns


def _build_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _sort_key(term: str) -> Column:
    if term.endswith(" DESC"):
        return expr(term.removesuffix(" DESC")).desc()
    return expr(term)
