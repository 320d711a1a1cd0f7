"""Explicit schemas for the feed and the warehouse.

Schemas are never inferred: on a day with no scores, the goal columns would become strings.
Columns prefixed with an underscore hold internal load metadata and are hidden from readers.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with the given fields appended."""
    return StructType(schema.fields + record(**fields).fields)


# Feed schemas.

RESPONSES = record(
    fetch_id=BIGINT, fetched_at=TIMESTAMP, endpoint=STRING, http_status=INT, body=STRING
)

SNAPSHOTS = record(object_name=STRING, landed_at=TIMESTAMP, payload=STRING)

_TEAM_STRUCT = record(
    id=BIGINT, name=STRING, short_name=STRING, tla=STRING, crest=STRING
)
_SCORE_STRUCT = record(home=INT, away=INT)
PERIODS = ("full_time", "half_time", "extra_time", "penalties")

MATCH_FIELDS = record(
    match_id=BIGINT,
    utc_date=STRING,
    last_updated=STRING,
    status=STRING,
    matchday=INT,
    stage=STRING,
    area=record(id=BIGINT, name=STRING),
    competition=record(id=BIGINT, code=STRING, name=STRING),
    season=record(id=BIGINT),
    home_team=_TEAM_STRUCT,
    away_team=_TEAM_STRUCT,
    score=record(
        winner=STRING, duration=STRING, **dict.fromkeys(PERIODS, _SCORE_STRUCT)
    ),
    referees=ArrayType(record(id=BIGINT, name=STRING, nationality=STRING)),
)

# Maps field names to source JSON keys where the two differ.
JSON_KEYS = {
    "match_id": "id",
    "utc_date": "utcDate",
    "last_updated": "lastUpdated",
    "home_team": "homeTeam",
    "away_team": "awayTeam",
    "short_name": "shortName",
    "full_time": "fullTime",
    "half_time": "halfTime",
    "extra_time": "extraTime",
}

DOCUMENTS = StructType(
    record(snapshot_ts=TIMESTAMP, pos=INT, landed_at=TIMESTAMP).fields
    + MATCH_FIELDS.fields
)

# A value's position in the feed, used as a sort key for arrival order.
ARRIVAL = record(snapshot_ts=TIMESTAMP, object_name=STRING, pos=BIGINT)

# Warehouse schemas.

TEAMS = record(
    team_id=BIGINT, team_name=STRING, short_name=STRING, tla=STRING, crest=STRING
)

GOAL_COLUMNS = tuple(
    f"{period}_{side}" for period in PERIODS for side in ("home", "away")
)

MATCHES = record(
    match_id=BIGINT,
    competition_id=BIGINT,
    season_id=BIGINT,
    matchday=INT,
    stage=STRING,
    area_id=BIGINT,
    area_name=STRING,
    match_date=TIMESTAMP,
    last_updated=TIMESTAMP,
    match_status=STRING,
    winner=STRING,
    duration=STRING,
    **dict.fromkeys(GOAL_COLUMNS, INT),
    home_team_id=BIGINT,
    away_team_id=BIGINT,
    referee_primary_id=BIGINT,
    referee_primary_name=STRING,
    referee_primary_nationality=STRING,
    referees=STRING,
    raw_json=STRING,
    created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
)

RAW_MATCHES = record(
    id=BIGINT,
    match_id=BIGINT,
    competition_name=STRING,
    home_team_name=STRING,
    away_team_name=STRING,
    match_date=TIMESTAMP_NTZ,
    match_status=STRING,
    raw_json=STRING,
    inserted_at=TIMESTAMP_NTZ,
)

TEAM_STATS = record(
    team_id=BIGINT,
    team_name=STRING,
    matches_played=INT,
    wins=INT,
    losses=INT,
    draws=INT,
    total_goals_scored=INT,
    total_goals_conceded=INT,
    goal_difference=INT,
    avg_goals_scored=DOUBLE,
    avg_goals_conceded=DOUBLE,
    last_updated=TIMESTAMP_NTZ,
)

STANDINGS = record(
    competition_id=BIGINT,
    team_id=BIGINT,
    team_name=STRING,
    rank=INT,
    points=INT,
    goal_difference=INT,
    matches_played=INT,
    last_updated=TIMESTAMP_NTZ,
)

# Running totals per team. Rows with a null team_id hold a competition's match count.
TALLIES = record(
    team_id=BIGINT,
    competition_id=BIGINT,
    matches=BIGINT,
    matches_played=BIGINT,
    wins=BIGINT,
    losses=BIGINT,
    draws=BIGINT,
    total_goals_scored=BIGINT,
    total_goals_conceded=BIGINT,
)

RUN_LOG = record(
    run_id=STRING,
    job=STRING,
    run_time=TIMESTAMP_NTZ,
    metric=STRING,
    competition_id=BIGINT,
    n=BIGINT,
)

LOAD_REPORT = record(
    object_name=STRING,
    outcome=STRING,
    elements=INT,
    kept=INT,
    violations=INT,
    reason=STRING,
)

QUARANTINE = extend(DOCUMENTS, fault=STRING)
