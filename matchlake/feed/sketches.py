"""Approximate aggregations that use fixed-size sketches to avoid shuffling every key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from matchlake import schemas
from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import IS_FINISHED
from matchlake.functions.times import seconds_between, utc_date
from matchlake.sources.layer import Layer

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch of this size has a maximum count error of about 0.02% of the total.
_MAX_TRACKED_ITEMS = 10_000
# Number of tasks that partially merge sketches before the final single-task merge.
_MERGE_FAN_IN = 256

_COVERAGE_TABLE = "daily_coverage"
_COVERAGE_SCHEMA = schemas.record(
    snapshot_day=schemas.DATE,
    deliveries=schemas.BIGINT,
    matches=BinaryType(),
    teams=BinaryType(),
)


class FeedCoverage:
    """Daily HyperLogLog sketches of the feed's matches and teams, mergeable across any days."""

    def __init__(self, spark: SparkSession, location: str):
        self._layer = Layer(spark, location, {_COVERAGE_TABLE: _COVERAGE_SCHEMA})

    def summarize(self, documents: DataFrame) -> None:
        """Overwrite the sketches for each day in ``documents``, which must contain complete days."""

        def build_sketch(key: str) -> str:
            return f"hll_sketch_agg(nullif({key}, 0), {_HLL_PRECISION})"

        daily_sketches = documents.groupBy(
            *aliased_columns(snapshot_day=utc_date("snapshot_ts"))
        ).agg(
            *aliased_columns(
                deliveries="count(*)",
                matches=build_sketch("match_id"),
                teams=f"hll_union({build_sketch('home_team.id')}, {build_sketch('away_team.id')})",
            )
        )
        self._layer.update(
            lambda draft: draft.overwrite_keys(
                _COVERAGE_TABLE, daily_sketches, ["snapshot_day"]
            )
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Estimate distinct matches and teams over an inclusive date range."""
        daily_sketches = self._layer.read(_COVERAGE_TABLE).filter(
            f"snapshot_day BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
        return daily_sketches.agg(
            *aliased_columns(
                matches=_estimate_distinct("matches"), teams=_estimate_distinct("teams")
            )
        )

    def by_day(self) -> DataFrame:
        """Estimate distinct matches and teams for each day and its trailing 7-day window."""
        exploded_sketches = (
            self._layer.read(_COVERAGE_TABLE)
            .withColumnRenamed("snapshot_day", "day")
            .selectExpr("*", "explode(sequence(0, 6)) AS age")
        )
        estimates = exploded_sketches.groupBy(
            *aliased_columns(snapshot_day="date_add(day, age)")
        ).agg(
            *aliased_columns(
                deliveries="sum(deliveries) FILTER (WHERE age = 0)",
                day_matches=_estimate_distinct("if(age = 0, matches, NULL)"),
                day_teams=_estimate_distinct("if(age = 0, teams, NULL)"),
                week_matches=_estimate_distinct("matches"),
                week_teams=_estimate_distinct("teams"),
            )
        )
        return estimates.filter("deliveries IS NOT NULL")


def _estimate_distinct(sketch: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch}))"


def update_lag(matches: DataFrame) -> DataFrame:
    """Estimate per-competition quantiles of the seconds from kick-off to a result's last update."""
    lag_seconds = seconds_between("match_date", "last_updated")
    quantiles = (
        f"percentile_approx({lag_seconds}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        matches.filter(f"{IS_FINISHED} AND last_updated IS NOT NULL")
        .groupBy("competition_id")
        .agg(*aliased_columns(matches="count(*)", lags=quantiles))
        .select(
            "competition_id",
            "matches",
            *aliased_columns(p50="lags[0]", p90="lags[1]", p99="lags[2]"),
        )
    )


def hot_keys(documents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find competitions, matches and teams with at least ``min_share`` of their type's occurrences.

    IDs below half of ``min_share`` are never returned; those in between may be false positives.
    """
    stack_args = "'COMPETITION', competition.id, 'MATCH', match_id"
    occurrences = documents.selectExpr(
        f"stack(4, {stack_args}, 'TEAM', home_team.id, 'TEAM', away_team.id) AS (kind, key_id)",
        f"pmod(xxhash64({utc_date('snapshot_ts')}), {_MERGE_FAN_IN}) AS merger",
    ).filter("key_id IS NOT NULL")
    top_k = round(2 / min_share)
    max_tracked = max(_MAX_TRACKED_ITEMS, 10 * top_k)
    sketches = (
        occurrences.groupBy("kind", "merger")
        .agg(
            *aliased_columns(
                total="count(*)",
                sketch=f"approx_top_k_accumulate(key_id, {max_tracked})",
            )
        )
        .groupBy("kind")
        .agg(
            *aliased_columns(
                total="sum(total)",
                sketch=f"approx_top_k_combine(sketch, {max_tracked})",
            )
        )
    )
    top_keys = sketches.selectExpr(
        "kind",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_id, mentions)",
        "total",
    )
    return top_keys.filter(f"mentions >= {0.75 * min_share}D * total")
