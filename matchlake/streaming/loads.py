"""Streaming warehouse loads. Each micro-batch goes through the same code as a batch load."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.documents import DEFAULT_COMPETITION, Competition
from matchlake.plans.daily import RunResult
from matchlake.plans.gold import IDLE_POINTS, refresh_gold_incremental
from matchlake.plans.raw import load_raw
from matchlake.plans.run_log import Run
from matchlake.plans.silver import load_silver, load_teams
from matchlake.sources.objects import ObjectStream
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.runner import Schedule


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for batch run times."""
    return datetime.now(timezone.utc)


def start_silver_gold(
    warehouse: Warehouse,
    snapshots: DataFrame | ObjectStream,
    schedule: Schedule,
    competition: Competition | None = DEFAULT_COMPETITION,
    idle_points: int = IDLE_POINTS,
    clock: Callable[[], datetime] = utc_now,
    after_batch: Callable[[RunResult], object] | None = None,
    run_id: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of snapshots into silver, then refresh both gold tables.

    Only new snapshots are parsed, and gold is updated incrementally. A late-arriving snapshot
    cannot overwrite data from a newer one. ``after_batch`` receives each batch's counts and load
    report. The run log stores the counts of the last batch under ``run_id``; if it is omitted,
    each start is logged as a separate run.
    """
    run = Run.of("stream", clock(), run_id)

    def load_batch(batch_df: DataFrame) -> None:
        run_time = clock()
        report = load_silver(warehouse, batch_df, run_time, competition)
        gold = refresh_gold_incremental(
            warehouse,
            run_time,
            (competition or DEFAULT_COMPETITION).id,
            idle_points,
            run,
        )
        if after_batch:
            after_batch(RunResult(gold, run.counts(gold), report))

    warehouse.initialize()
    return _start_snapshot_load(snapshots, schedule, load_batch)


def start_raw_load(
    warehouse: Warehouse,
    snapshots: DataFrame | ObjectStream,
    schedule: Schedule,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Append each match to the raw table exactly once, from the first batch that contains it."""
    return _start_snapshot_load(
        snapshots, schedule, lambda batch_df: load_raw(warehouse, batch_df, clock())
    )


def start_team_load(
    warehouse: Warehouse, documents: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Upsert home and away teams from a stream of typed documents that may arrive out of order."""
    return schedule.for_each_batch(
        documents, lambda batch_df: load_teams(warehouse, batch_df)
    )


def _start_snapshot_load(
    snapshots: DataFrame | ObjectStream,
    schedule: Schedule,
    load_batch: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Load each batch. For an ``ObjectStream``, add zero-byte files not yet loaded in this run."""
    if not isinstance(snapshots, ObjectStream):
        return schedule.for_each_batch(snapshots, load_batch)
    loaded_empty_files = set()

    def load_with_empty_files(batch_df: DataFrame) -> None:
        new_empty_files = [
            file
            for file in snapshots.folder.empty_files()
            if file not in loaded_empty_files
        ]
        load_batch(snapshots.folder.with_empty(batch_df, new_empty_files))
        loaded_empty_files.update(new_empty_files)

    return schedule.for_each_batch(snapshots.filled, load_with_empty_files)
