"""A small extract with as many edge cases as the table contracts allow.

All teams, people and payloads are synthetic, and many are deliberately corrupted. Values are drawn
from short lists, so ties, duplicates, nulls and boundary cases are frequent. The data is skewed:
one team and one match each account for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake import schemas
from matchlake.session import HOT_GROUP_ROWS, KEYS_PER_RANGE

# Settings that force small datasets through the code paths for hot keys and multiple key ranges.
LARGE_DATA_CONF = {
    HOT_GROUP_ROWS: 3,
    KEYS_PER_RANGE: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}

SCHEMAS = {
    "api_responses": schemas.RESPONSES,
    "bronze_snapshots": schemas.SNAPSHOTS,
    "match_documents": schemas.DOCUMENTS,
    "stored_teams": schemas.TEAMS,
    "stored_matches": schemas.MATCHES,
    "stored_raw_matches": schemas.RAW_MATCHES,
}

BIG_ID = 2**62 + 1
STORED_TEAMS = (-4, 1, 2, 3, 4, 5, 6, 7, 8, 20, 21, 22, 23, 24, BIG_ID)
NAMES = (
    "Abbey",
    "AFC Zed",
    "abbey",
    "Élan",
    "",
    " padded ",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline\r",
    "#1 🦊",
    "null",
    "[reserves]",
    '{"a": 1}',
)
STATUSES = ("FINISHED",) * 9 + (
    "TIMED",
    "SCHEDULED",
    "IN_PLAY",
    "POSTPONED",
    "finished",
    "",
    None,
)
VALID_TIMESTAMPS = (
    "2026-03-08T02:30:00Z",
    "2026-03-08T10:30:00Z",
    "2025-11-02T08:30:00.25Z",
    "2025-12-31T23:30-05:00",
    "2026-01-01 00:15:07+18:00",
    "2026-02-01T19:00Z",
    "2026-02-01T19:00",
    "2024-02-29",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "2026",
    "2026-02-30",
    "2026-01-01Z",
    " 2026-01-01",
    "2026-01-01T24:00",
)
MISTYPED_VALUES = (
    "two",
    "7",
    "",
    2.5,
    True,
    2**40,
    {"id": 1},
    [],
    [1, {"id": 2}],
    [None],
    None,
)
MALFORMED_PAYLOADS = (
    "",
    "null",
    "[]",
    '{"matches": [{"id": 1',
    '{"matches": {}}',
    '{"matches": "[]"}',
    '{"matches": []} trailing',
    "{'matches': []}",
    "<html></html>",
    "{}",
    '{"matches": null}',
    '{"matches": [null, 3, "{}"]}',
)
START = datetime(2026, 1, 31, tzinfo=timezone.utc)


def write_extract(output_dir, rows_by_table):
    """Write one Parquet file per table from its list of rows. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate rows for all six tables, deterministically for a given seed."""
    generator = _RandomDataGenerator(seed)
    return {
        "stored_teams": [generator.stored_team(team_id) for team_id in STORED_TEAMS],
        "stored_matches": [
            generator.stored_match(match_id) for match_id in range(-5, 400)
        ],
        "stored_raw_matches": [
            generator.raw_match(match_id) for match_id in range(-20, 450, 7)
        ],
        "match_documents": generator.deliveries(),
        "bronze_snapshots": [generator.snapshot(hour) for hour in range(70)],
        "api_responses": generator.with_repeats(
            [generator.response(fetch_id) for fetch_id in range(50)]
        ),
    }


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def team_id(self):
        return self.pick(1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, -4, BIG_ID, 99, None)

    def goals(self):
        return self.pick(0, 0, 1, 1, 2, 3, 5, -1, None)

    def moment(self, day_offsets):
        return START + timedelta(
            days=self.choice(day_offsets),
            hours=self.pick(0, 0, 23),
            microseconds=self.pick(0, 0, 1, 999_999),
        )

    def stored_team(self, team_id):
        details = {
            name: self.pick("a", "b", "", None)
            for name in ("short_name", "tla", "crest")
        }
        return {"team_id": team_id, "team_name": self.choice(NAMES), **details}

    def stored_match(self, match_id):
        kickoff = self.moment(
            (-800, -500, -400, -215, -214, -45, -31, -30, -17, -16, -3, -2)
        )
        audit_ts = (kickoff + timedelta(hours=self.pick(1, 24, 25))).replace(
            tzinfo=None
        )
        referees = (
            {"id": 1},
            {"id": "2"},
            {"id": BIG_ID},
            {"id": 1.5},
            {"id": 2**70},
            {},
            None,
            3,
        )
        extras = {
            "group": self.pick("A", "é\n", 1, None),
            self.pick("venue", "Venue"): self.pick("Park", ["Park"]),
            "attendance": self.pick(120, "120", 12.0, BIG_ID, 2**63, None),
            "odds": self.pick(
                "none", {"homeWin": 2, "draw": "3.1", "awayWin": 4.25}, [1]
            ),
        }
        return {
            "match_id": match_id,
            "competition_id": self.pick(2021, 2021, 2021, 7, 0, None),
            "season_id": self.pick(1, 1, 2, None),
            "matchday": self.pick(-1, 1, 2, 3, 9, 30, None),
            "stage": self.pick(
                *("REGULAR_SEASON",) * 3, "FINAL", "LAST_16", "SEMI_FINALS", None
            ),
            "area_id": self.pick(1, BIG_ID, None),
            "area_name": self.pick("North", "", None),
            "match_date": kickoff,
            "last_updated": self.maybe(self.moment((-2, 0))),
            "match_status": self.choice(STATUSES),
            "winner": self.pick("HOME_TEAM", "AWAY_TEAM", "DRAW", None),
            "duration": self.pick("REGULAR", "EXTRA_TIME", "PENALTIES", None),
            **{name: self.goals() for name in schemas.GOAL_COLUMNS},
            "home_team_id": self.team_id(),
            "away_team_id": self.team_id(),
            "referee_primary_id": self.pick(1, 2, 0, None),
            "referee_primary_name": self.maybe(self.choice(NAMES), 0.3),
            "referees": json.dumps(
                self.pick(*[self.choices(referees, k=3)] * 4, [], {"id": 1})
            ),
            "raw_json": json.dumps(self.pick(extras, extras, extras, [extras], "text")),
            "created_at": audit_ts,
            "updated_at": audit_ts,
        }

    def raw_match(self, match_id):
        return {
            "id": 3 * match_id + 100,
            "match_id": match_id,
            "home_team_name": self.maybe(self.choice(NAMES), 0.5),
            "away_team_name": self.maybe(self.choice(NAMES), 0.5),
            "match_date": self.moment((-30, 36)).replace(tzinfo=None),
            "match_status": self.choice(STATUSES),
            "raw_json": "{}",
            "inserted_at": datetime(2026, 1, 1),
        }

    def side(self, trouble):
        team = {
            "id": 0 if self.random() < trouble else self.team_id(),
            "name": self.maybe(self.choice(NAMES[:3] * 9 + NAMES), trouble),
            **{
                key: self.pick("x", "y", "", None, None)
                for key in ("short_name", "tla", "crest")
            },
        }
        return self.maybe(team, 0.05)

    def document(self, trouble):
        def random_timestamp_string():
            return self.choice(
                INVALID_TIMESTAMPS if self.random() < trouble else VALID_TIMESTAMPS
            )

        def random_period_score():
            return self.maybe(
                {"home": self.goals(), "away": self.pick(0, 0, 0, 1, None)}
            )

        referee = {
            "id": self.pick(1, 2, None),
            "name": self.choice(NAMES),
            "nationality": None,
        }
        competition = {
            "id": self.pick(2021, 2021, 7, 0, None),
            "code": self.pick("PL", "pl", None),
            "name": self.choice(NAMES),
        }
        score = {"winner": self.pick("DRAW", None), "duration": "REGULAR"}
        return {
            "match_id": self.pick(
                5, 5, 5, 5, 0, None, BIG_ID, *self.choices(range(370, 440), k=6)
            ),
            "utc_date": random_timestamp_string(),
            "last_updated": random_timestamp_string(),
            "status": self.choice(STATUSES),
            "matchday": self.pick(1, 1, 2, None),
            "stage": self.maybe("REGULAR_SEASON"),
            "area": self.maybe({"id": 1, "name": "North"}),
            "competition": self.maybe(competition),
            "season": self.maybe({"id": self.pick(1, 2, None)}),
            "home_team": self.side(trouble),
            "away_team": self.side(trouble),
            "score": self.maybe(
                score | {name: random_period_score() for name in schemas.PERIODS}
            ),
            "referees": self.pick([referee], [referee, referee], [], None),
        }

    def deliveries(self):
        rows, last_seen = [], {}
        for snapshot_ts in sorted(
            {self.moment((0, 1, 2, 9, 29, 36, 60, 125)) for _ in range(50)}
        ):
            landed_at = snapshot_ts + timedelta(hours=self.pick(0, 1, 2, 900))
            for pos in range(self.randrange(1, 16)):
                document = self.document(trouble=0.06)
                if self.random() < 0.4:
                    document = last_seen.get(document["match_id"], document)
                last_seen[document["match_id"]] = document
                metadata = {
                    "snapshot_ts": snapshot_ts,
                    "pos": pos,
                    "landed_at": landed_at,
                }
                rows.append(metadata | document)
        return self.with_repeats(rows)

    def as_sent(self, value):
        """Map a document to the source JSON keys, shuffled, with some values mistyped or missing."""
        if self.random() < 0.004:
            return self.choice(MISTYPED_VALUES)
        if isinstance(value, list):
            return [self.as_sent(item) for item in value]
        if not isinstance(value, dict):
            return value
        fields = [
            (k, v) for k, v in value.items() if v is not None or self.random() < 0.5
        ]
        self.shuffle(fields)
        return {
            schemas.JSON_KEYS.get(key, key): self.as_sent(item) for key, item in fields
        }

    def payload(self):
        if self.random() < 0.25:
            return self.choice(MALFORMED_PAYLOADS)
        nested_value = {"a": [[{"b": {"c": [1, {"d": None}]}}] * 2], "A": {}}
        extra_field = {"Note": self.pick(None, "é", nested_value)}
        documents = [
            self.document(trouble=0.01) | extra_field for _ in range(self.randrange(7))
        ]
        return json.dumps(
            {"matches": [self.as_sent(document) for document in documents]}, indent=2
        )

    def snapshot(self, hour):
        snapshot_ts = START + timedelta(hours=hour)
        return {
            "object_name": f"bronze/matches/matches_{snapshot_ts:%Y%m%dT%H%M%S}Z.json",
            "landed_at": snapshot_ts + timedelta(days=self.pick(0, 0, 40)),
            "payload": self.payload(),
        }

    def response(self, fetch_id):
        return {
            "fetch_id": fetch_id,
            "fetched_at": self.moment((1, 2, 3, 36))
            + timedelta(hours=self.pick(0, 2, 6)),
            "endpoint": "/matches",
            "http_status": self.pick(200, 200, 200, 200, 203, 429, None),
            "body": self.maybe(
                self.pick(self.payload(), self.payload(), '"é"\r\n', "1 2")
            ),
        }
