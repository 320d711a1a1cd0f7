"""Hot key detection and skew-tolerant joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from matchlake.session import HOT_GROUP_ROWS, get_setting, get_shuffle_partitions

_SALT_COLUMN = "_salt"
# Salts are hash-partitioned. Using several per task evens out collisions.
_SALTS_PER_TASK = 4


class HotKeys:
    """The key values of a table that have too many rows for a single task.

    Detection takes one pre-aggregated count over the key columns. Only the largest groups are
    kept, one per shuffle partition, so the list is bounded by a setting and not by the data. An
    omitted group is either below ``spark.matchlake.hotGroupRows`` or no larger than the average
    partition. The list only affects the query plan, never the result.

    Set ``paired`` if the work on a group is quadratic in its size.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], paired: bool = False):
        spark = df.sparkSession
        self.keys = tuple(keys)
        threshold, num_partitions = get_setting(
            spark, HOT_GROUP_ROWS
        ), get_shuffle_partitions(spark)
        threshold = math.isqrt(threshold) if paired else threshold
        self._fingerprint = f"xxhash64({', '.join(keys)})"
        largest_groups = (
            df.groupBy(expr(self._fingerprint))
            .count()
            .filter(f"count > {threshold}")
            .orderBy(desc("count"))
            .take(num_partitions)
        )
        self._salts = {
            fingerprint: _SALTS_PER_TASK
            * min(math.ceil(row_count / threshold), num_partitions)
            for fingerprint, row_count in largest_groups
        }

    def __bool__(self) -> bool:
        return bool(self._salts)

    def test(self) -> str:
        """Return a SQL predicate that checks whether a row's key is hot. It is never null."""
        literals = ", ".join(f"{fingerprint}L" for fingerprint in self._salts)
        return f"({self._fingerprint} IN ({literals}))" if self else "false"

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including the salt column if any key is hot."""
        return [*self.keys, _SALT_COLUMN] if self else list(self.keys)

    def scatter(self, df: DataFrame, by: str) -> DataFrame:
        """Assign each row of a hot key one of its salts by hashing the ``by`` column."""
        salt_expr = f"pmod(hash({by}), {self._salt_count()}) AS {_SALT_COLUMN}"
        return df.selectExpr("*", salt_expr) if self else df

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt."""
        salt_expr = f"explode(sequence(0, {self._salt_count()} - 1)) AS {_SALT_COLUMN}"
        return df.selectExpr("*", salt_expr) if self else df

    def _salt_count(self) -> str:
        """Return SQL for a key's salt count: proportional to its row count if hot, otherwise 1."""
        map_entries = ", ".join(
            f"{fingerprint}L, {n}" for fingerprint, n in self._salts.items()
        )
        return f"if({self.test()}, map({map_entries})[{self._fingerprint}], 1)"


def null_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key, treating null keys as equal.

    This replaces a window over the whole group, which would put a hot group into one task. The
    join is on a struct of the keys. That makes it null-safe, and it gives each side its own
    shuffle even when ``lookup`` was just aggregated by the same keys. Adaptive query execution
    needs that plan shape to split a skewed partition; it broadcasts ``lookup`` only after
    measuring its size.
    """
    join_key = expr(f"struct({', '.join(keys)}) AS _key")
    value_columns = [name for name in lookup.columns if name not in keys]
    return (
        df.select("*", join_key)
        .join(lookup.select(join_key, *value_columns), "_key", how)
        .drop("_key")
    )


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, spread_by: str
) -> DataFrame:
    """Join on ``hot_keys.keys``, salting each hot key of ``right`` across several tasks.

    The matching rows of ``left`` are replicated for each salt. Use this for skewed joins that
    adaptive query execution cannot split: those whose output is large rather than their input.
    """
    sides = hot_keys.replicate(left), hot_keys.scatter(right, spread_by)
    if hot_keys:
        # An explicit partition count prevents coalescing, however small the input is.
        num_partitions = get_shuffle_partitions(right.sparkSession)
        sides = [
            side.repartition(num_partitions, *hot_keys.salted_keys) for side in sides
        ]
    return sides[0].join(sides[1], hot_keys.salted_keys).drop(_SALT_COLUMN)
