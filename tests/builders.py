"""Helpers for building feed rows and inspecting results. All names are fictional."""

import json
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake import schemas

MONDAY = datetime(2025, 9, 8, 2, 0)
TUESDAY = datetime(2025, 9, 9, 2, 0)
TEAM_NAMES = {
    1: "Alder",
    2: "Birch",
    3: "Cedar",
    4: "Dune",
    5: "Elm",
    8: "Holly",
    9: "Ivy",
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def frame(spark, schema, records):
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, nulls first, timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rows = [tuple(record.values()) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_team(team_id, **overrides):
    name = TEAM_NAMES.get(team_id, f"Team {team_id}")
    return {"id": team_id, "name": name, "shortName": name[:3]} | overrides


def make_match(match_id, home=1, away=2, score=(1, 0), status="FINISHED", **overrides):
    """Build a match document in the source API format."""
    return {
        "id": match_id,
        "utcDate": "2025-08-15T19:00:00Z",
        "lastUpdated": "2025-08-16T00:00:00Z",
        "status": status,
        "competition": {"id": 2021, "code": "PL", "name": "Top League"},
        "homeTeam": make_team(home) if isinstance(home, int) else home,
        "awayTeam": make_team(away) if isinstance(away, int) else away,
        "score": score and {"fullTime": {"home": score[0], "away": score[1]}},
    } | overrides


def snapshot(day, content):
    """Build a snapshot row for a day in September 2025 from documents or a serialized payload."""
    is_serialized = isinstance(content, str)
    return {
        "object_name": f"bronze/matches/matches_202509{day:02d}T020000Z.json",
        "landed_at": utc(2025, 9, day, 2),
        "payload": (
            content if is_serialized else json.dumps({"matches": content}, indent=4)
        ),
    }


def snapshots(spark, content_by_day):
    """Create a snapshots DataFrame from a mapping of day to content."""
    return frame(
        spark, schemas.SNAPSHOTS, [snapshot(*item) for item in content_by_day.items()]
    )


def result(match_id, home, away, score=(1, 0), **overrides):
    """Build a match table row for a finished match."""
    return {
        "match_id": match_id,
        "competition_id": 1,
        "season_id": 1,
        "match_date": utc(2025, 1, 1),
        "match_status": "FINISHED",
        "home_team_id": home,
        "away_team_id": away,
        "full_time_home": score[0],
        "full_time_away": score[1],
    } | overrides


def read_match_results(data_dir):
    """Read an extract's match results as (match, home id, away id, home goals, away goals)."""
    score_columns = ("full_time_home", "full_time_away")
    return [
        (
            m,
            m["home_team_id"],
            m["away_team_id"],
            *(m[column] or 0 for column in score_columns),
        )
        for m in read_records(data_dir, "stored_matches")
        if m["match_status"] == "FINISHED"
        and None not in (m["home_team_id"], m["away_team_id"])
        and m["home_team_id"] != m["away_team_id"]
    ]
