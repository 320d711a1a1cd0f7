"""Live league standings for all competitions, maintained incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.functions.columns import aliased_columns
from matchlake.functions.documents import SIDES
from matchlake.functions.scoring import SEASON
from matchlake.operators.merge import (
    ARRIVAL_COLUMN,
    filter_by_incoming_keys,
    split_by_keys,
)
from matchlake.operators.ordered import SkewAwareGroups
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.plans.documents import POSITION_COLUMNS, get_latest_versions
from matchlake.plans.gold import RESULT_COLUMNS
from matchlake.plans.results import (
    STANDINGS_AGGREGATES,
    STANDINGS_ORDER,
    get_season_sides,
)
from matchlake.scratch import materialize
from matchlake.session import run_concurrently
from matchlake.sources.layer import DraftVersion, Layer
from matchlake.streaming.runner import Schedule

_MATCHES_TABLE = "counted_matches"
_STANDINGS_TABLE = "season_tables"
_TEAM_KEY = (*SEASON, "team_id")
_MATCH_COLUMNS = ("match_id", *SEASON, *RESULT_COLUMNS)
# Document fields needed to derive the match columns and the arrival column.
_DOCUMENT_FIELDS = (
    *POSITION_COLUMNS,
    "match_id",
    "status",
    "struct(score.full_time) AS score",
    *(f"struct({name}.id) AS {name}" for name in ("competition", "season", *SIDES)),
)
_SCHEMAS = {
    _MATCHES_TABLE: schemas.extend(
        StructType([schemas.MATCHES[name] for name in _MATCH_COLUMNS]),
        **{ARRIVAL_COLUMN: schemas.ARRIVAL},
    ),
    _STANDINGS_TABLE: schemas.record(
        **dict.fromkeys((*_TEAM_KEY, *STANDINGS_AGGREGATES), schemas.BIGINT),
        rank=schemas.INT,
    ),
}


class SeasonTables:
    """Season standings, stored together with the match versions they were computed from.

    When a newer match version arrives, the old version's contribution is retracted and the new
    one is added. Only seasons whose totals change are re-ranked.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._layer = Layer(spark, location, _SCHEMAS)

    def read(self) -> DataFrame:
        """Return one ranked row per competition, season and team with at least one result."""
        return self._layer.read(_STANDINGS_TABLE)

    def initialize(self, matches: DataFrame) -> None:
        """Bootstrap the standings from a match table, unless they are already initialized."""

        def bootstrap_tables(draft: DraftVersion) -> None:
            if draft.number > 1:
                return
            team_totals = (
                get_season_sides(matches)
                .groupBy(*_TEAM_KEY)
                .agg(*aliased_columns(**STANDINGS_AGGREGATES))
            )
            run_concurrently(
                self._layer.spark,
                lambda: draft.replace(
                    _MATCHES_TABLE, matches.selectExpr("*", f"NULL AS {ARRIVAL_COLUMN}")
                ),
                lambda: draft.replace(
                    _STANDINGS_TABLE,
                    SkewAwareGroups(matches, *SEASON).rank(
                        team_totals, STANDINGS_ORDER
                    ),
                ),
            )

        self._layer.update(bootstrap_tables)

    def start(self, documents: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start consuming a stream of typed documents."""
        # Select columns up front, since Spark cannot prune them from inside foreachBatch.
        return schedule.for_each_batch(
            documents.selectExpr(*_DOCUMENT_FIELDS), self.apply
        )

    def apply(self, documents: DataFrame) -> None:
        """Apply a batch of documents, ignoring any that are not newer than the stored version."""
        latest_matches = get_latest_versions(documents, *SEASON, *RESULT_COLUMNS)
        version_expr = f"struct({', '.join(_SCHEMAS[_MATCHES_TABLE].names)})"

        def apply_changes(draft: DraftVersion) -> None:
            stored = draft.read(_MATCHES_TABLE, bookkeeping=True)
            affected_df, _ = split_by_keys(stored, documents, ["match_id"])
            existing_matches = filter_by_incoming_keys(
                affected_df, documents, "match_id"
            )
            changes = materialize(
                existing_matches.selectExpr("match_id", f"{version_expr} AS old")
                .join(
                    latest_matches.selectExpr("match_id", f"{version_expr} AS new"),
                    "match_id",
                    "right",
                )
                .filter(
                    f"old.{ARRIVAL_COLUMN} IS NULL OR new.{ARRIVAL_COLUMN} > old.{ARRIVAL_COLUMN}"
                )
            )
            updates = changes.select("new.*")
            run_concurrently(
                self._layer.spark,
                lambda: draft.overwrite_keys(
                    _MATCHES_TABLE, updates, ["match_id"], key_by_key=True
                ),
                lambda: draft.merge(
                    _STANDINGS_TABLE, _compute_deltas(changes), _TEAM_KEY, _apply_deltas
                ),
            )

        self._layer.update(apply_changes)


def _compute_deltas(changes: DataFrame) -> DataFrame:
    signed_versions = changes.selectExpr("stack(2, old, -1, new, 1) AS (version, sign)")
    aggregates = aliased_columns(
        played="sum(sign)",
        points="sum(sign * points)",
        goal_difference="sum(sign * (scored - conceded))",
    )
    deltas = (
        get_season_sides(signed_versions.select("version.*", "sign"), "sign")
        .groupBy(*_TEAM_KEY)
        .agg(*aggregates)
    )
    return materialize(
        deltas.filter(" OR ".join(f"{name} <> 0" for name in STANDINGS_AGGREGATES))
    )


def _apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    changed_seasons = deltas.select(*SEASON).distinct()
    combined_df = null_safe_lookup_join(
        stored.drop("rank"), changed_seasons, SEASON, "left_semi"
    ).unionByName(deltas)
    team_totals = combined_df.groupBy(*_TEAM_KEY).agg(
        *aliased_columns(**{name: f"sum({name})" for name in STANDINGS_AGGREGATES})
    )
    ranked_df = SkewAwareGroups(combined_df, *SEASON).rank(
        team_totals.filter("played > 0"), STANDINGS_ORDER
    )
    return null_safe_lookup_join(
        stored, changed_seasons, SEASON, "left_anti"
    ).unionByName(ranked_df)
