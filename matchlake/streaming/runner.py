"""Helpers for starting streaming jobs and replaying historical data through them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlake.folders import Folder
from matchlake.scratch import allocate_location, scratch_scope


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming job.

    Attributes:
        checkpoint: Checkpoint location on shared storage. A restarted job resumes from it.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If omitted, the job
            processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream_df`` configured with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each batch in its own scratch scope."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df)

        return self.writer(stream_df).outputMode(mode).foreachBatch(run_batch).start()


def replay_history(
    history: DataFrame,
    order_expr: str,
    start_query: Callable[[DataFrame, Schedule], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay every row of a table, unchanged, through a streaming job in multiple batches.

    Use this to backfill or test a job. The job stops after each batch and restarts from its
    checkpoint for the next one.

    Args:
        history: The rows to replay.
        order_expr: An integer SQL expression. Rows with lower values arrive no later than others.
        start_query: Starts the job, given a stream and a schedule.
        deliveries: Number of roughly equal-sized batches to split the table into.
    """
    spark = history.sparkSession
    folder = Folder(spark, allocate_location(spark, "playback"))
    percentiles = ", ".join(f"{(i + 1) / deliveries}D" for i in range(deliveries))
    boundaries = history.selectExpr(
        f"percentile_approx({order_expr}, array({percentiles}))"
    ).first()[0] or [0]
    delivery_expr = (
        " + ".join(
            f"if({order_expr} > {boundary}L, 1, 0)" for boundary in boundaries[:-1]
        )
        or "0"
    )
    staged_df = history.selectExpr("*", f"{delivery_expr} AS delivery")
    staged_df.write.partitionBy("delivery").parquet(folder.locate("waiting"))
    if not folder.exists("waiting/delivery=0"):
        # If there is no history, still run the job once on an empty batch.
        history.limit(0).write.parquet(folder.locate("waiting/delivery=0"))

    folder.create("arrived")
    reader = spark.readStream.schema(history.schema).option("recursiveFileLookup", True)
    stream_df = reader.parquet(folder.locate("arrived"))
    for delivery_id in range(deliveries):
        if folder.exists(f"waiting/delivery={delivery_id}"):
            if not folder.rename(
                f"waiting/delivery={delivery_id}", f"arrived/{delivery_id}"
            ):
                raise OSError(f"Cannot deliver part {delivery_id} in {folder.uri}")
            start_query(
                stream_df, Schedule(folder.locate("checkpoint"))
            ).awaitTermination()
