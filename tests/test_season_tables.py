"""Test that incremental season table updates shuffle only affected matches and handle edge cases."""

import re

import pytest

from matchlake import schemas
from matchlake.session import KEYS_PER_RANGE
from matchlake.sources.layer import DraftVersion
from matchlake.streaming import season_tables
from matchlake.streaming.runner import replay_history
from tests.builders import frame, result, collect_sorted_rows, utc


def document(day, match_id, home=1, away=2, score=(1, 0), status="FINISHED"):
    """Build a parsed match document in the same season as the stored results."""
    return {
        "snapshot_ts": utc(2025, 9, day),
        "pos": match_id or 0,
        "match_id": match_id,
        "status": status,
        "competition": {"id": 1},
        "season": {"id": 1},
        "home_team": home and {"id": home},
        "away_team": away and {"id": away},
        "score": score and {"full_time": {"home": score[0], "away": score[1]}},
    }


@pytest.fixture(params=[8, 10**9])
def tables(request, spark, tmp_path, configure):
    configure(
        {KEYS_PER_RANGE: request.param, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    return season_tables.SeasonTables(spark, str(tmp_path / "tables"))


def test_batch_shuffles_only_affected_matches(
    spark, tables, configure, monkeypatch, capsys
):
    configure({"spark.sql.maxMetadataStringLength": 999})
    tables.initialize(
        frame(spark, schemas.MATCHES, [result(n, 1, 2) for n in range(1, 51)])
    )
    original_materialize = season_tables.materialize
    original_write = DraftVersion._write

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    def explain_and_write(draft, table, df, *partition_by):
        df.explain()
        return original_write(draft, table, df, *partition_by)

    monkeypatch.setattr(season_tables, "materialize", explain_and_materialize)
    monkeypatch.setattr(DraftVersion, "_write", explain_and_write)
    tables.apply(frame(spark, schemas.DOCUMENTS, [document(1, 7, score=(0, 4))]))

    scan_consumers, ancestors = set(), []
    for node in re.finditer(
        r"^([ :+-]*)(\w+)(.*)", capsys.readouterr().out, re.MULTILINE
    ):
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(node[1])]
        if node[2] == "FileScan" and "counted_matches" in node[3]:
            scan_consumers.add(ancestors[-1][1])
        elif re.search("Join|Exchange", node[2]):
            ancestors.append((len(node[1]), node[2]))
    assert scan_consumers == {"BroadcastHashJoin"}
    assert collect_sorted_rows(tables.read()) == [
        (1, 1, 1, 50, 147, 45, 1),
        (1, 1, 2, 50, 3, -45, 2),
    ]


def test_handles_null_ids_duplicates_and_missing_fields(spark, tables):
    stored_matches = [
        result(None, 1, 2),
        result(5, 1, 2),
        result(5, 1, 2),
        result(6, 3, 4),
    ]
    tables.initialize(frame(spark, schemas.MATCHES, stored_matches))
    documents = [
        *[document(3, 7, 2, 5, score=None)] * 2,
        document(2, 7, 2, 5, score=(9, 0)),
        document(1, 6, home=None),
        document(1, 8, status=None),
        document(1, None),
        document(2, 0),
    ]
    newest_first = "-unix_micros(snapshot_ts)"
    replay_history(
        frame(spark, schemas.DOCUMENTS, documents),
        newest_first,
        tables.start,
        deliveries=2,
    )
    tables.apply(frame(spark, schemas.DOCUMENTS, []))
    assert collect_sorted_rows(
        tables.read(), "team_id", "played", "points", "goal_difference", "rank"
    ) == [
        (1, 3, 9, 3, 1),
        (2, 4, 1, -3, 3),
        (5, 1, 1, 0, 2),
    ]
