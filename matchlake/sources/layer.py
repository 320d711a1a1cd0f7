"""A set of Parquet tables with atomic multi-table commits.

Each table consists of a few folders, which Spark lists and prunes itself. Merge targets are
range-partitioned on their first key, one folder per range, so merges rewrite only affected ranges.
"""

import bisect
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from matchlake.folders import Folder
from matchlake.functions.columns import bucket_index
from matchlake.operators.merge import replace_by_key, split_by_keys
from matchlake.session import KEYS_PER_RANGE, copy_session, get_setting
from matchlake.sources.releases import (
    get_latest_release,
    read_release,
    try_publish_release,
)

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 10
# Range bounds are serialized as numbers or strings.
_RANGE_BOUND_TEMPLATES = {"timestamp": "unix_micros({})", "date": "unix_date({})"}
# Maximum number of ranges a task writes concurrently before it falls back to a sort that may spill.
_OPEN_RANGES = 32
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_RANGES + 1)
}


class ConcurrentUpdateError(RuntimeError):
    """Commit conflicts exhausted all retries. The layer is intact and the job can be rerun."""


class Version:
    """A snapshot of a layer's tables at one release, unaffected by later releases.

    Each table has a ``schema``, unpartitioned ``loose`` folders, and ``ranges``: pairs of a lower
    bound (None for the first) and a folder (None if empty). ``facts`` holds job-defined metadata.
    """

    def __init__(self, layer: "Layer", number: int, note: dict):
        if note and "tables" not in note:
            raise ValueError(
                f"{layer.folder.uri} has the layout of version 0.1; replay it anew"
            )
        self.number = number
        self._spark = layer.spark
        self._folder = layer.folder
        self._parquet_options = layer.parquet_options
        empty_tables = {
            name: _new_table_metadata(schema) for name, schema in layer.schemas.items()
        }
        self.tables = empty_tables | note.get("tables", {})
        self.facts = dict(note.get("facts", {}))

    def schema(self, table: str) -> StructType:
        """Return a table's schema, including internal metadata columns."""
        return StructType.fromJson(self.tables[table]["schema"])

    def folders(self, table: str) -> list[str]:
        """Return all of a table's data paths."""
        range_paths = (path for _, path in self.tables[table]["ranges"])
        return self._locate(*self.tables[table]["loose"], *range_paths)

    def read(self, table: str, bookkeeping: bool = False) -> DataFrame:
        """Read a table, dropping internal metadata columns unless ``bookkeeping`` is set."""
        df = self._scan(table, self.folders(table))
        return (
            df
            if bookkeeping
            else df.drop(*(c for c in df.columns if c.startswith("_")))
        )

    def read_range(self, table: str, key_value: int | str) -> DataFrame:
        """Read the range partition of a merged table that covers a value of its first key."""
        bounds, paths = zip(*self.tables[table]["ranges"])
        return self._scan(
            table, self._locate(paths[bisect.bisect_right(bounds[1:], key_value)])
        )

    def read_unshared(self, table: str, other: "Version") -> DataFrame:
        """Read the table's folders that are in this version but not in ``other``."""
        return self._scan(
            table, sorted(set(self.folders(table)) - set(other.folders(table)))
        )

    def _scan(self, table: str, locations: Sequence[str]) -> DataFrame:
        if not locations:
            return self._spark.sql(build_empty_query(self.schema(table)))
        reader = self._spark.read.schema(self.schema(table))
        # recursiveFileLookup disables partition discovery from folder names.
        return reader.parquet(*locations, recursiveFileLookup=True)

    def _locate(self, *paths: str | None) -> list[str]:
        """Resolve paths to URIs. Only managed paths are relative, to keep the layer relocatable."""
        return [
            path if ":/" in path else self._folder.locate(path)
            for path in paths
            if path
        ]


class DraftVersion(Version):
    """The uncommitted next version of a layer, visible only to its writer."""

    def replace(
        self, table: str, df: DataFrame, schema: StructType | None = None
    ) -> None:
        """Overwrite the table with ``df``, using a new schema if one is given."""
        self.tables[table] = _new_table_metadata(schema or self.schema(table))
        self.append(table, df)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table as a new unpartitioned folder."""
        unpartitioned_paths = [*self.tables[table]["loose"], self._write(table, df)]
        self.tables[table] = self.tables[table] | {"loose": unpartitioned_paths}

    def adopt(self, table: str, *locations: str) -> None:
        """Register zero or more Parquet locations as the table's data, without modifying them.

        The data is copied only if it has partition columns, which are encoded in folder names.
        """
        schema = self.schema(table)
        uris = [Folder(self._spark, location).uri for location in locations]
        self.tables[table] = _new_table_metadata(schema) | {"loose": uris}
        if any(Folder(self._spark, uri).is_partitioned() for uri in uris):
            self.replace(table, self._spark.read.schema(schema).parquet(*uris))

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        keys_per_range: int | None = None,
        key_by_key: bool = False,
    ) -> None:
        """Rewrite the ranges affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        Unpartitioned folders are also compacted into ranges. About one in ``keys_per_range`` keys
        is hash-sampled as a range bound, so ranges split as they grow without size statistics.

        Set ``key_by_key`` for a large table if ``merge_fn`` handles each key independently. Rows
        whose key is not in ``changes`` are then copied to the new files without a shuffle.
        """
        metadata = self.tables[table]
        key_expr = _range_key_expr(self.schema(table)[keys[0]])
        bounds, range_paths = [bound for bound, _ in metadata["ranges"]], dict(
            metadata["ranges"]
        )
        range_size = keys_per_range or get_setting(self._spark, KEYS_PER_RANGE)
        incoming_keys = changes.select(*keys).union(
            self._scan(table, self._locate(*metadata["loose"])).select(*keys)
        )
        ranges_df = incoming_keys.selectExpr(
            f"{bucket_index(bounds[1:], key_expr)} AS number",
            f"if(xxhash64({', '.join(keys)}) % {range_size} = 0, {key_expr}, NULL) AS bound",
        ).distinct()
        if not (range_rows := ranges_df.collect()):
            return
        affected_bounds = {bounds[row.number] for row in range_rows}
        new_bounds = {row.bound for row in range_rows} - {None}
        replaced_paths = self._locate(
            *metadata["loose"], *(range_paths.pop(bound) for bound in affected_bounds)
        )
        bounds = [None, *sorted({*bounds[1:], *new_bounds})]

        bounds_to_write = [bound for bound in bounds if bound not in range_paths]
        if key_by_key:
            matched_df, unmatched_df = split_by_keys(
                self._scan(table, replaced_paths), changes, keys
            )
            # With an empty change set, the optimizer eliminates the joins in ``merge_fn``.
            merged_df = merge_fn(matched_df, changes)
            passthrough_df = merge_fn(unmatched_df, changes.limit(0))
            # Unpartitioned rows can fall in any range and exceed a task's concurrent writer limit.
            if metadata["loose"] and len(bounds_to_write) > _OPEN_RANGES:
                merged_df = merged_df.union(passthrough_df)
                passthrough_df = None
        else:
            merged_df = merge_fn(self._scan(table, replaced_paths), changes)
            passthrough_df = None
        range_paths |= self._write_ranges(
            table, merged_df, passthrough_df, key_expr, bounds_to_write
        )
        ranges = [[bound, range_paths.get(bound)] for bound in bounds]
        self.tables[table] = metadata | {"loose": [], "ranges": ranges}

    def overwrite_keys(
        self, table: str, df: DataFrame, keys: Sequence[str], key_by_key: bool = False
    ) -> None:
        """Upsert ``df``, which must have unique keys, replacing existing rows with the same keys.

        Set ``key_by_key`` for a large table, as in :meth:`merge`.
        """
        self.merge(
            table, df, keys, partial(replace_by_key, keys=keys), key_by_key=key_by_key
        )

    def _write_ranges(
        self,
        table: str,
        df: DataFrame,
        passthrough_df: DataFrame | None,
        key_expr: str,
        bounds: list,
    ) -> dict:
        """Write range partitions and return the written paths, keyed by lower bound.

        ``df`` is rebalanced by range first; ``passthrough_df`` is written without a shuffle.
        """
        if len(bounds) == 1:
            return {
                bounds[0]: self._write(
                    table, df if passthrough_df is None else df.union(passthrough_df)
                )
            }
        range_expr = f"{bucket_index(bounds[1:], key_expr)} AS key_range"
        # Without rebalancing, every task would write a file into every range.
        output_df = df.selectExpr("*", range_expr).hint("rebalance", "key_range")
        if passthrough_df is not None:
            write_session = copy_session(self._spark, _UNSORTED_WRITE_CONF)
            output_df = bind_to_session(
                write_session,
                output_df.union(passthrough_df.selectExpr("*", range_expr)),
            )
        base_path = self._write(table, output_df, "key_range")
        paths = {
            bound: f"{base_path}/key_range={index}"
            for index, bound in enumerate(bounds)
        }
        return {
            bound: path for bound, path in paths.items() if self._folder.exists(path)
        }

    def _write(self, table: str, df: DataFrame, *partition_by: str) -> str:
        columns = [
            f"cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema(table)
        ]
        path = f"{table}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        writer = df.selectExpr(*columns, *partition_by).write.options(
            **self._parquet_options
        )
        writer.parquet(self._folder.locate(path), partitionBy=list(partition_by))
        return path


class Layer:
    """A set of tables under one location that are committed atomically.

    Args:
        spark: The Spark session.
        location: A folder on any Hadoop file system; it need not exist yet.
        schemas: The initial schema of each table.
        after_update: Callback invoked with the layer after each successful update.
        parquet_options: Options for Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schemas: Mapping[str, StructType],
        after_update: Callable[["Layer"], None] = lambda layer: None,
        parquet_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schemas = schemas
        self.parquet_options = parquet_options or {}
        self._after_update = after_update

    def current(self) -> Version:
        """Return the latest version. Use a single version for consistent reads across tables."""
        return Version(self, *get_latest_release(self.folder))

    def version(self, number: int) -> Version:
        """Return the version with the given release number. In version 0, all tables are empty."""
        return Version(self, number, read_release(self.folder, number))

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.current().read(table)

    def create(self) -> Version:
        """Initialize missing tables as empty, leaving existing tables unchanged."""
        return self.update(lambda draft: None)

    def update(self, change: Callable[[DraftVersion], object]) -> Version:
        """Apply ``change`` to a draft and commit it atomically. Nothing is committed if it raises.

        Uses optimistic concurrency: if another writer commits first, ``change`` is retried on top
        of that writer's version, so concurrent updates are serializable.
        """
        for _ in range(_MAX_ATTEMPTS):
            base_number, base_manifest = get_latest_release(self.folder)
            draft = DraftVersion(self, base_number + 1, base_manifest)
            change(draft)
            manifest = {"tables": draft.tables, "facts": draft.facts}
            if manifest == base_manifest or try_publish_release(
                self.folder, draft.number, manifest
            ):
                self._after_update(self)
                return Version(
                    self,
                    base_number if manifest == base_manifest else draft.number,
                    manifest,
                )
            log.info("Another writer changed %s first; starting over", self.folder.uri)
        raise ConcurrentUpdateError(
            f"Gave up on {self.folder.uri} after {_MAX_ATTEMPTS} attempts"
        )


def build_empty_query(schema: StructType) -> str:
    """Build a SQL query with the given schema and no rows, which the optimizer can eliminate."""
    columns = (
        f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return f"SELECT {', '.join(columns)} WHERE false"


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session in the same Spark application."""
    return spark.sql(build_empty_query(df.schema)).union(df)


def _new_table_metadata(schema: StructType) -> dict:
    return {"schema": schema.jsonValue(), "loose": [], "ranges": [[None, None]]}


def _range_key_expr(key: StructField) -> str:
    return _RANGE_BOUND_TEMPLATES.get(key.dataType.simpleString(), "{}").format(
        key.name
    )
