"""A lossless archive that compacts small bronze objects into a few Parquet files per day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.functions.columns import aliased_columns
from matchlake.functions.times import utc_date
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.scratch import materialize, scratch_scope
from matchlake.sources.layer import DraftVersion, Layer

_TABLE = "snapshots"
# Range-partitioned with one day per range.
_KEYS = ("_day", "object_name")
_SCHEMA = schemas.extend(schemas.SNAPSHOTS, _day=schemas.DATE, _digest=schemas.STRING)
_DAY = utc_date("landed_at")
_DIGEST = "sha2(payload, 256)"
# Payloads compress so well that a default-sized row group would not fit in a reader's memory.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "512"}


class ArchiveMismatchError(RuntimeError):
    """The archived snapshots did not match the source, so the archive was not published."""


class Archive:
    """Snapshots partitioned by UTC landing day. The source objects are never modified."""

    def __init__(self, spark: SparkSession, location: str):
        self._layer = Layer(
            spark, location, {_TABLE: _SCHEMA}, parquet_options=_PARQUET_OPTIONS
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Read the archived snapshots for one day or all days, in the schema every load expects."""
        version = self._layer.current()
        if day is None:
            return version.read(_TABLE)
        snapshots = version.read_range(_TABLE, (day - date(1970, 1, 1)).days).filter(
            f"_day = '{day}'"
        )
        return snapshots.select(*schemas.SNAPSHOTS.names)

    def add(self, snapshots: DataFrame) -> None:
        """Upsert new or changed snapshots into the archive, and verify them before publishing.

        Already archived snapshots are identified by stored digest, without reading their payloads.
        """
        source = _with_day_and_digest(snapshots)

        def merge_and_verify(draft: DraftVersion) -> None:
            archived = draft.read(_TABLE, bookkeeping=True)
            unarchived = materialize(_find_unarchived(source, archived))
            changed_names = unarchived.select("object_name")
            outdated = archived.join(changed_names, "object_name", "left_semi")

            def upsert_snapshots(existing: DataFrame, _: DataFrame) -> DataFrame:
                unchanged = existing.join(changed_names, "object_name", "left_anti")
                return unchanged.unionByName(
                    source.join(changed_names, "object_name", "left_semi")
                )

            changed_keys = unarchived.select(*_KEYS).union(outdated.select(*_KEYS))
            draft.merge(_TABLE, changed_keys, _KEYS, upsert_snapshots, keys_per_range=1)
            written = draft.read_unshared(_TABLE, self._layer.version(draft.number - 1))
            if mismatch := _find_unarchived(
                unarchived, _with_day_and_digest(written)
            ).first():
                raise ArchiveMismatchError(
                    f"{mismatch.object_name} is not restored unchanged"
                )

        with scratch_scope(self._layer.spark):
            self._layer.update(merge_and_verify)


def _with_day_and_digest(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        *schemas.SNAPSHOTS.names, *aliased_columns(_day=_DAY, _digest=_DIGEST)
    )


def _find_unarchived(expected: DataFrame, archived: DataFrame) -> DataFrame:
    join_keys = ["object_name", "landed_at", "_day", "_digest"]
    return null_safe_lookup_join(
        expected.select(join_keys), archived.select(join_keys), join_keys, "left_anti"
    )


def count_duplicates_by_day(snapshots: DataFrame) -> DataFrame:
    """Count total and duplicate objects and bytes per landing day.

    Only digests are shuffled. For each distinct payload, the object whose name sorts first is the
    original and the rest are duplicates, so no object has to be joined back to a potentially
    large group of duplicates.
    """
    objects = snapshots.selectExpr(
        "object_name",
        f"{_DAY} AS landed_day",
        f"{_DIGEST} AS digest",
        "bigint(octet_length(payload)) AS size",
    )
    daily_counts = objects.groupBy("digest", "size", "landed_day").agg(
        *aliased_columns(objects="count(*)", first_name="min(object_name)")
    )
    is_original = "first_name = min(first_name) OVER (PARTITION BY digest, size)"
    return (
        daily_counts.selectExpr("*", f"objects - int({is_original}) AS copies")
        .groupBy("landed_day")
        .agg(
            *aliased_columns(
                objects="sum(objects)",
                size_bytes="sum(objects * size)",
                copies="sum(copies)",
                copy_bytes="sum(copies * size)",
            )
        )
    )
