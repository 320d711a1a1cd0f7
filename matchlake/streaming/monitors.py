"""Streaming tables that monitor the feed: match versions, volume, latency and source health."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlake.folders import Folder
from matchlake.functions.columns import aliased_columns
from matchlake.functions.documents import fault, flat_column_exprs
from matchlake.functions.scoring import FINISHED
from matchlake.functions.times import (
    HOUR,
    parse_timestamp,
    micros_between,
    seconds_between,
    utc_date,
)
from matchlake.operators.merge import top_n_per_key
from matchlake.plans.documents import filter_by_competition
from matchlake.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, INT, STRING, record
from matchlake.scratch import checkpoint
from matchlake.sources.layer import Layer, build_empty_query
from matchlake.streaming.runner import Schedule


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream with a flat schema, however far apart the duplicates arrive.

    Spark's stateful deduplication shuffles all copies of a row to one task. Each Arrow batch is
    deduplicated before the shuffle, so skew from a heavily repeated row cannot stall a micro-batch.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            deduplicated = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from deduplicated.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


class MatchVersions:
    """An append-only table with one row per distinct match version."""

    schema = record(
        match_id=BIGINT,
        last_updated=STRING,
        status=STRING,
        full_time_home=INT,
        full_time_away=INT,
    )

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def start(self, documents: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Stream match versions from typed documents to Spark's exactly-once file sink."""
        versions = filter_by_competition(documents, None).selectExpr(
            "match_id",
            "last_updated",
            "status",
            *flat_column_exprs("full_time_home", "full_time_away"),
        )
        return (
            schedule.writer(deduplicate_stream(versions))
            .format("parquet")
            .start(self._folder.uri)
        )

    def read(self) -> DataFrame:
        """Read the match versions written so far."""
        if not self._folder.exists():
            return self._spark.sql(build_empty_query(self.schema))
        return self._spark.read.schema(self.schema).parquet(self._folder.uri)


class _StreamingTable:
    """A keyed table that a stream updates after each micro-batch."""

    name: str
    schema: StructType
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        self._layer = Layer(spark, location, {self.name: self.schema})

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._layer.read(self.name)

    def _keep_totals(self, totals: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Upsert each batch's updated totals. They are absolute, so replays are idempotent."""

        def upsert_batch(batch_df: DataFrame) -> None:
            updates = checkpoint(batch_df)
            self._layer.update(
                lambda draft: draft.overwrite_keys(self.name, updates, self.keys)
            )

        return schedule.for_each_batch(totals, upsert_batch, mode="update")


class FeedVolume(_StreamingTable):
    """Counts of delivered, finished, late and invalid documents per UTC day and competition."""

    name = "feed_volume"
    keys = ("snapshot_day", "competition_id")
    _COUNTS = {
        "deliveries": "count(*)",
        "finished": f"count_if(status = '{FINISHED}')",
        "late": f"count_if({micros_between('snapshot_ts', 'landed_at')} > {HOUR})",
        "faulty": f"count({fault()})",
    }
    schema = record(
        snapshot_day=DATE, competition_id=BIGINT, **dict.fromkeys(_COUNTS, BIGINT)
    )

    def start(self, documents: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start consuming a stream of typed documents. Redelivered rows are counted again."""
        group_columns = aliased_columns(
            snapshot_day=utc_date("snapshot_ts"), competition_id="competition.id"
        )
        return self._keep_totals(
            documents.groupBy(*group_columns).agg(*aliased_columns(**self._COUNTS)),
            schedule,
        )


class FetchHealth(_StreamingTable):
    """Source failure and throttling metrics over 24-hour windows that slide every 6 hours."""

    name = "fetch_health"
    keys = ("window_start",)
    schema = record(
        window_start=TIMESTAMP,
        calls=BIGINT,
        failed=BIGINT,
        throttled=BIGINT,
        failure_rate=DOUBLE,
        body_bytes=BIGINT,
    )

    def start(self, responses: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start consuming a stream of responses. Redelivered rows are deduplicated."""
        calls = deduplicate_stream(
            responses.selectExpr(
                "fetch_id", "fetched_at", "http_status", "octet_length(body) AS size"
            )
        )
        totals = calls.groupBy(window("fetched_at", "24 hours", "6 hours")).agg(
            *aliased_columns(
                calls="count(*)",
                failed="count_if(NOT http_status <=> 200)",
                throttled="count_if(http_status = 429)",
                body_bytes="coalesce(sum(if(http_status = 200, size, 0)), 0)",
            )
        )
        rates = totals.selectExpr(
            "*", "window.start AS window_start", "failed / calls AS failure_rate"
        )
        return self._keep_totals(rates.select(*self.schema.names), schedule)


class ResultLatency(_StreamingTable):
    """Per-match latency from kick-off until the result first landed in the lake."""

    name = "result_latency"
    keys = ("match_id",)
    schema = record(
        match_id=BIGINT,
        competition_id=BIGINT,
        kickoff=TIMESTAMP,
        first_visible_at=TIMESTAMP,
        latency_seconds=BIGINT,
        _place=record(snapshot_ts=TIMESTAMP, pos=INT),
    )

    def start(self, documents: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start consuming a stream of typed documents. All state is stored in the target table."""
        finished_matches = (
            filter_by_competition(documents, None)
            .filter(f"status = '{FINISHED}'")
            .selectExpr(
                "match_id",
                "competition.id AS competition_id",
                f"{parse_timestamp('utc_date')} AS kickoff",
                "landed_at AS first_visible_at",
                f"{seconds_between('kickoff', 'landed_at')} AS latency_seconds",
                "struct(snapshot_ts, pos) AS _place",
            )
            .filter("kickoff IS NOT NULL")
        )

        def merge_batch(batch_df: DataFrame) -> None:
            self._layer.update(
                lambda draft: draft.merge(
                    self.name, batch_df, self.keys, self._earliest
                )
            )

        return schedule.for_each_batch(finished_matches, merge_batch)

    def _earliest(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        order_by = ["first_visible_at", "_place"]
        earliest_df = top_n_per_key(
            existing_df.unionByName(incoming_df), self.keys, order_by, 1, "_number"
        )
        return earliest_df.drop("_number")
