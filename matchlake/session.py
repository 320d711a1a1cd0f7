"""SparkSession setup for the CLI, and library configuration.

The library works in any session and never changes its SQL settings. In particular, no result
depends on the session's time zone.
"""

import contextlib
import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Skew threshold: groups with more rows than this are split across tasks.
HOT_GROUP_ROWS = "spark.matchlake.hotGroupRows"
# Approximate number of keys per range partition of a merged table. Each is rewritten as a unit.
KEYS_PER_RANGE = "spark.matchlake.keysPerRange"
# Output directory for model reports. If unset, reports last only as long as the application.
REPORT_DIR = "spark.matchlake.reportDir"

_LIBRARY_DEFAULTS = {HOT_GROUP_ROWS: 100_000, KEYS_PER_RANGE: 2_000_000}

_SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents compress so well that 1 MB of shuffle data takes over a second to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load overflows the default codegen cache, and artifact isolation starts each streaming run
    # with an empty cache. Either would make every batch recompile the same code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Late data is never dropped, so streaming state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("matchlake")
    return builder.config(map=_SPARK_DEFAULTS | (settings or {})).getOrCreate()


def copy_session(
    spark: SparkSession, settings: dict[str, str] | None = None
) -> SparkSession:
    """Copy the config to a new session and apply ``settings``, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | (settings or {})).items():
        if inherited_conf.get(key) != value:
            # Application-wide configs cannot be set per session, but are already shared.
            with contextlib.suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def get_setting(spark: SparkSession, key: str) -> int:
    """Read one of the library's settings from the session."""
    return int(spark.conf.get(key, str(_LIBRARY_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if spark.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        return int(partitions)
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or partitions)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
