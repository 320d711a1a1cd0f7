"""Feed delivery gap detection and snapshot retention analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from matchlake.functions.columns import aliased_columns
from matchlake.functions.times import DAY, SECOND, floor_units, micros_between, utc_date


def feed_gaps(documents: DataFrame) -> DataFrame:
    """Find periods of more than 24 hours without a snapshot for each competition.

    A gap is ``ongoing`` if it extends to the latest snapshot in the whole feed. A gap cannot fit
    within a single day, so only each day's first and last snapshots are needed. This limits the
    window to one row per day, regardless of a competition's volume.
    """
    daily_bounds = (
        documents.filter("competition.id IS NOT NULL")
        .groupBy(
            *aliased_columns(
                competition_id="competition.id", day=utc_date("snapshot_ts")
            )
        )
        .agg(*aliased_columns(opened="min(snapshot_ts)", gap_start="max(snapshot_ts)"))
        .selectExpr(
            "*",
            "lead(opened) OVER (PARTITION BY competition_id ORDER BY day) AS resumed",
        )
    )
    latest_snapshot_ts = documents.selectExpr("max(snapshot_ts)").scalar()
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        daily_bounds.withColumn("gap_end", coalesce("resumed", latest_snapshot_ts))
        .filter(f"{gap_micros} > {DAY}")
        .selectExpr(
            "competition_id",
            "gap_start",
            "gap_end",
            f"{floor_units(gap_micros, SECOND)} AS gap_seconds",
            "resumed IS NULL AS ongoing",
        )
    )


def snapshot_retention(documents: DataFrame) -> DataFrame:
    """Count the first and last match versions in each snapshot.

    The raw table only needs first versions and silver only needs last versions, so a snapshot
    with neither is marked ``superseded`` and can be moved to cold storage.
    """
    document_counts = documents.groupBy("snapshot_ts").agg(
        *aliased_columns(documents="count(DISTINCT pos)")
    )
    arrival_counts = (
        documents.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(*aliased_columns(ends="array(min(snapshot_ts), max(snapshot_ts))"))
        .selectExpr("posexplode(ends) AS (which, snapshot_ts)")
        .groupBy("snapshot_ts")
        .agg(
            *aliased_columns(
                first_arrivals="count_if(which = 0)",
                last_arrivals="count_if(which = 1)",
            )
        )
    )
    snapshot_counts = document_counts.join(
        arrival_counts, "snapshot_ts", "left"
    ).fillna(0)
    return snapshot_counts.selectExpr(
        "*", "first_arrivals + last_arrivals = 0 AS superseded"
    )
