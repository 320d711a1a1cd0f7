"""Read and write the bronze folder, which stores one JSON document per file."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, udf
from pyspark.sql.streaming import DataStreamReader

from matchlake import schemas
from matchlake.folders import Folder, Listing
from matchlake.scratch import materialize
from matchlake.session import copy_session
from matchlake.sources.layer import bind_to_session, build_empty_query
from matchlake.sources.stores import Store, unfinished_name

DEFAULT_PREFIX = "bronze/matches"

_OBJECTS_PER_TASK = 1000
_BYTES_PER_TASK = 64 * 1024 * 1024
# By default, Spark packs at most 32 files into a task, however small they are. Coalescing
# afterwards would put all the largest files in one partition, since Spark sorts files by size.
_FILE_PACKING_CONF = {
    "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_TASK),
    "spark.sql.files.openCostInBytes": str(_BYTES_PER_TASK // _OBJECTS_PER_TASK),
}


class BronzeFolder:
    """Snapshot storage under a data lake prefix. Object names are relative to the lake root."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX):
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix.strip("/")

    def read(self) -> DataFrame:
        """Recursively read all objects under the prefix as ``schemas.SNAPSHOTS`` rows.

        A missing folder yields no rows, and a zero-byte object yields an empty payload.
        """
        if not self.root.exists(self.prefix):
            return self.spark.sql(build_empty_query(schemas.SNAPSHOTS))
        files_df = self._whole_files(copy_session(self.spark, _FILE_PACKING_CONF).read)
        snapshots = bind_to_session(self.spark, self._as_snapshots(files_df))
        return self.with_empty(snapshots, Listing(files_df).empty_files())

    def read_stream(self, files_per_batch: int = 100_000) -> "ObjectStream":
        """Stream new objects as they arrive. Overwritten objects are not reprocessed."""
        self.root.create(self.prefix)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default, the file source ignores files more than a week older than the latest one.
        files_df = self._whole_files(reader.option("maxFileAge", "36500d"))
        return ObjectStream(self, self._as_snapshots(files_df))

    def empty_files(self) -> list[tuple[str, int]]:
        """Return the zero-byte objects, which Spark lists but never scans."""
        return Listing(self._whole_files(self.spark.read)).empty_files()

    def with_empty(
        self, snapshots: DataFrame, files: Sequence[tuple[str, int]]
    ) -> DataFrame:
        """Append an empty-payload row for each of the given :meth:`empty_files` entries."""
        if not files:
            return snapshots
        files_df = self.spark.createDataFrame(
            pa.table(list(zip(*files)), ["uri", "modified"])
        )
        columns = self._object_name("uri"), "timestamp_millis(modified)", "''"
        return snapshots.union(files_df.coalesce(1).selectExpr(*columns))

    def write(self, objects: DataFrame) -> None:
        """Write each row's ``payload``, byte for byte, under its unique ``object_name``.

        Existing objects with the same name are overwritten; all others are left unchanged.
        """
        written_df = self._storing(objects.select("object_name", "payload"))
        written_df.write.format("noop").mode("append").save()

    def store(self, df: DataFrame) -> DataFrame:
        """Write rows with an ``object_name`` in one pass and return all rows without payloads."""
        return materialize(self._storing(df))

    def _storing(self, df: DataFrame) -> DataFrame:
        """Return rows without payloads, writing each object when its ``object_name`` is evaluated.

        Spark's built-in writers cannot set file names, so a UDF writes the files. Each file is
        moved into place only once it is complete, and task retries are idempotent.
        """
        self.root.create(self.prefix)
        store = Store.at(self.spark, self.root.uri)
        filesystem, created_dirs = None, {""}

        def write_object(name: str | None, payload: bytes | None) -> str | None:
            nonlocal filesystem
            if name is None:
                return None
            if name.startswith("/") or ".." in name.split("/"):
                raise ValueError(f"Object name {name!r} points outside the lake")
            if filesystem is None:
                filesystem = store.open()
            parent_dir = posixpath.dirname(name)
            if parent_dir not in created_dirs:
                filesystem.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            temp_path = unfinished_name(parent_dir)
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(payload)
            filesystem.move(temp_path, name)
            return name

        # A regular Python UDF gets a hundred payloads per batch; an Arrow UDF gets many thousands.
        write_udf = udf(
            write_object, schemas.STRING, useArrow=False
        ).asNondeterministic()
        written_name = write_udf("object_name", col("payload").cast("binary"))
        return df.withColumn("object_name", written_name).drop("payload")

    def _whole_files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.format("binaryFile")
            .schema(
                "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
            )
            .option("recursiveFileLookup", True)
            .load(self.root.locate(self.prefix))
        )

    def _as_snapshots(self, files_df: DataFrame) -> DataFrame:
        return files_df.selectExpr(
            f"{self._object_name('_metadata.file_path')} AS object_name",
            "modificationTime AS landed_at",
            "string(content) AS payload",
        )

    def _object_name(self, uri_column: str) -> str:
        """Build a SQL expression that decodes a file URI to a path relative to the lake root."""
        path_expr = f"url_decode(replace(regexp_replace({uri_column}, '^[^:]+:/+', ''), '+', '%2B'))"
        root_path = self.root.uri.split(":", 1)[1].strip("/")
        return f"substring({path_expr}, {len(root_path) + 2})"


@dataclass(frozen=True)
class ObjectStream:
    """A stream of a folder's new objects. A zero-byte object triggers a batch but yields no row."""

    folder: BronzeFolder
    filled: DataFrame
