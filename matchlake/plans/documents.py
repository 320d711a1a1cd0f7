"""Row-level transforms from typed documents to the silver table schemas."""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.documents import (
    FLAT_COLUMNS,
    SIDES,
    DEFAULT_COMPETITION,
    Competition,
    flat_column_exprs,
    is_tracked,
)
from matchlake.functions.times import parse_timestamp_ntz, parse_timestamp, is_malformed
from matchlake.operators.merge import ARRIVAL_COLUMN, last_arrivals

POSITION_COLUMNS = ("snapshot_ts", "pos")


def with_arrival(documents: DataFrame) -> DataFrame:
    """Add the arrival order column to documents ingested as rows, not from a bronze object."""
    arrival_expr = (
        "struct(snapshot_ts, string(NULL) AS object_name, bigint(pos) AS pos)"
    )
    return documents.selectExpr("*", f"{arrival_expr} AS {ARRIVAL_COLUMN}")


def filter_by_competition(
    documents: DataFrame, competition: Competition | None = DEFAULT_COMPETITION
) -> DataFrame:
    """Keep documents that identify a match in ``competition``, or in any competition if None."""
    return documents.filter(is_tracked(competition))


def flatten(documents: DataFrame, *columns: str) -> DataFrame:
    """Flatten each document into its position columns and the given match table columns.

    Defaults to all flat columns except the parsed timestamps.
    """
    columns = columns or tuple(
        c for c in FLAT_COLUMNS if c not in ("match_date", "last_updated")
    )
    return documents.selectExpr(*POSITION_COLUMNS, *flat_column_exprs(*columns))


def get_latest_versions(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the given match table columns from the latest document for each match.

    All competitions are included, and the documents are not validated.
    """
    versions = with_arrival(filter_by_competition(documents, None))
    return last_arrivals(
        versions.selectExpr(ARRIVAL_COLUMN, *flat_column_exprs("match_id", *columns)),
        "match_id",
    )


def normalize_times(documents: DataFrame) -> DataFrame:
    """Parse each document's timestamps and wall-clock kick-off time, and flag malformed values."""
    return documents.select(
        *POSITION_COLUMNS,
        *aliased_columns(
            match_date=parse_timestamp("utc_date"),
            match_clock=parse_timestamp_ntz("utc_date"),
            last_updated=parse_timestamp("last_updated"),
            malformed=f"{is_malformed('utc_date')} OR {is_malformed('last_updated')}",
        ),
    )


def extract_teams(documents: DataFrame) -> DataFrame:
    """Extract the home team, then the away team, from each document in a single scan.

    Teams with a null id, an id of 0 or a null name are dropped as invalid.
    """
    sides = documents.selectExpr(
        ARRIVAL_COLUMN, f"posexplode(array({', '.join(SIDES)})) AS (side, team)"
    )
    arrival_fields = f"{ARRIVAL_COLUMN}.snapshot_ts, {ARRIVAL_COLUMN}.object_name, {ARRIVAL_COLUMN}.pos * 2 + side AS pos"
    return sides.filter("team.id <> 0 AND team.name IS NOT NULL").selectExpr(
        f"{ARRIVAL_COLUMN}.snapshot_ts",
        f"int({ARRIVAL_COLUMN}.pos) AS pos",
        "side = 0 AS is_home",
        "team.id AS team_id",
        "team.name AS team_name",
        "team.short_name",
        "team.tla",
        "team.crest",
        f"struct({arrival_fields}) AS {ARRIVAL_COLUMN}",
    )
