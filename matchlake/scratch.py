"""Persist intermediate results to shared storage so they survive executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matchlake.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    local_folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "matchlake")
    spark.sparkContext.setCheckpointDir(local_folder.uri)
    return spark.sparkContext.getCheckpointDir()


def allocate_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the scope or the application ends."""
    folder = _scope.get() or _get_application_folder(spark)
    return folder.locate(f"{prefix}-{uuid.uuid4().hex}")


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = get_shared_root(spark)
    prefix = f"matchlake-{spark.sparkContext.applicationId}"
    if (root, prefix) not in _application_folders:
        _application_folders[root, prefix] = TemporaryFolder(spark, root, prefix)
    return _application_folders[root, prefix]


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so long-running jobs do not leak storage."""
    folder = TemporaryFolder(spark, get_shared_root(spark), "matchlake-scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, in ``target_session`` if one is given.

    Use for results shared by several plans: each gets column pruning and accurate size statistics.
    """
    location = allocate_location(rows.sparkSession, "rows")
    rows.write.parquet(location)
    return (
        (target_session or rows.sparkSession).read.schema(rows.schema).parquet(location)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint; cheaper than Parquet for narrow loop state."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()
