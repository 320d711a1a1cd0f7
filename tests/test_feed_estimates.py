"""Tests for sketch accuracy against exact counts and for detection of injected anomalies."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from matchlake import schemas
from matchlake.feed import anomalies, queries, sketches
from tests.builders import frame, read_records, collect_sorted_rows, utc


def extract_ids(document, *struct_names):
    return [(document[name] or {}).get("id") for name in struct_names]


def test_approx_coverage_is_close_to_exact_counts(spark, any_extract):
    delivery_counts = Counter()
    match_ids = defaultdict(set)
    team_ids = defaultdict(set)
    for document in read_records(any_extract, "match_documents"):
        day = document["snapshot_ts"].date()
        delivery_counts[day] += 1
        match_ids[day].add(document["match_id"])
        team_ids[day].update(extract_ids(document, "home_team", "away_team"))

    def expect_distinct_count(ids_by_day, day, window_days):
        distinct_ids = set().union(
            *(ids_by_day[day - timedelta(offset)] for offset in range(window_days))
        )
        return pytest.approx(len(distinct_ids - {0, None}), rel=0.05, abs=2)

    assert collect_sorted_rows(queries.approx_feed_coverage(spark, any_extract)) == [
        (
            day,
            n,
            *(
                expect_distinct_count(ids, day, days)
                for days in (1, 7)
                for ids in (match_ids, team_ids)
            ),
        )
        for day, n in sorted(delivery_counts.items())
    ]


def test_coverage_merges_sketches_from_separate_writes(spark, tmp_path):
    coverage = sketches.FeedCoverage(spark, str(tmp_path))
    for day, match_ids in (
        (1, range(1, 30_000)),
        (2, range(20_000, 50_001)),
        (3, [99_999]),
    ):
        documents = [
            {"snapshot_ts": utc(2026, 1, day), "match_id": i} for i in match_ids
        ]
        coverage.summarize(frame(spark, schemas.DOCUMENTS, documents))
    assert collect_sorted_rows(
        coverage.between(date(2026, 1, 1), date(2026, 1, 2))
    ) == [(pytest.approx(50_000, rel=0.03), 0)]


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, any_extract):
    lags = defaultdict(list)
    for match in read_records(any_extract, "stored_matches"):
        if match["match_status"] == "FINISHED" and match["last_updated"]:
            epoch_seconds = [
                math.floor(match[c].timestamp()) for c in ("match_date", "last_updated")
            ]
            lags[match["competition_id"]].append(epoch_seconds[1] - epoch_seconds[0])
    actual = collect_sorted_rows(queries.approx_update_lag(spark, any_extract))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in lags.items()
    }
    for competition, n, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in sorted(lags[competition])[min_rank - 1 : max_rank]


def assert_hot_keys(actual, documents):
    keys_by_type = {
        "COMPETITION": [
            key for d in documents for key in extract_ids(d, "competition")
        ],
        "MATCH": [d["match_id"] for d in documents],
        "TEAM": [
            key for d in documents for key in extract_ids(d, "home_team", "away_team")
        ],
    }
    for key_type, keys in keys_by_type.items():
        counts = Counter(key for key in keys if key is not None)
        exact_total = counts.total()
        reported = {
            key: (n, total)
            for row_type, key, n, total in actual
            if row_type == key_type
        }
        assert {
            key for key, n in counts.items() if n >= 0.002 * exact_total
        } <= reported.keys()
        for key, (n, total) in reported.items():
            assert total == exact_total
            assert counts[key] >= 0.001 * total >= abs(n - counts[key])


def test_hot_keys(spark, any_extract):
    actual = collect_sorted_rows(queries.approx_hot_keys(spark, any_extract))
    assert_hot_keys(actual, read_records(any_extract, "match_documents"))


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    documents_df = spark.range(150_000).selectExpr(
        "timestamp_seconds(id) AS snapshot_ts",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 300 = 1 THEN 1 ELSE id END AS match_id",
        "struct(id % 499 AS id) AS competition",
        "struct(id) AS home_team",
        "struct(id % 1100 AS id) AS away_team",
    )
    assert_hot_keys(
        collect_sorted_rows(sketches.hot_keys(documents_df)),
        documents_df.toArrow().to_pylist(),
    )


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    def make_document(hour, pos):
        metadata = {"snapshot_ts": utc(2026, 1, 1) + timedelta(hours=hour), "pos": pos}
        team = None if hour == 30 else {"id": 1, "name": "Alder"}
        is_rescheduled = hour >= 50 or pos == hour % 20
        return metadata | {
            "match_id": (1000 if hour == 30 else 1) + pos,
            "utc_date": "2026-02-02" if is_rescheduled else "2026-02-01",
            "home_team": team,
            "away_team": team,
        }

    sizes = {hour: 18 + hour % 4 for hour in range(60)} | {10: 400, 20: 1}
    documents = [
        make_document(hour, pos) for hour, size in sizes.items() for pos in range(size)
    ]
    metrics_df = anomalies.compute_snapshot_metrics(
        frame(spark, schemas.DOCUMENTS, documents)
    )
    flagged_df = anomalies.flag_anomalies(
        metrics_df, anomalies.fit_baselines(metrics_df)
    )
    assert collect_sorted_rows(
        flagged_df.filter("is_anomaly"), "snapshot_ts", "reasons"
    ) == [
        (utc(2026, 1, 1) + timedelta(hours=hour), reason)
        for hour, reason in ((10, "size"), (20, "size"), (30, "nulls"), (50, "change"))
    ]


def test_snapshot_that_reverts_results_is_flagged(spark):
    documents = [
        {
            "snapshot_ts": utc(2026, 1, day),
            "pos": match_id,
            "match_id": match_id,
            "status": "FINISHED" if match_id <= day != 20 else "TIMED",
        }
        for day in range(1, 31)
        for match_id in range(1, 100)
    ]
    metrics_df = anomalies.compute_snapshot_metrics(
        frame(spark, schemas.DOCUMENTS, documents)
    )
    flagged_df = anomalies.flag_anomalies(
        metrics_df, anomalies.fit_baselines(metrics_df)
    )
    assert collect_sorted_rows(
        flagged_df.filter("is_anomaly"), "snapshot_ts", "reasons"
    ) == [(utc(2026, 1, 20), "revisions")]


def test_every_snapshot_is_scored_and_anomaly_rate_is_low(spark, any_extract):
    scored = collect_sorted_rows(
        queries.feed_anomaly_detection(spark, any_extract), "snapshot_ts", "is_anomaly"
    )
    expected_timestamps = {
        row["snapshot_ts"] for row in read_records(any_extract, "match_documents")
    }
    assert [snapshot_ts for snapshot_ts, _ in scored] == sorted(expected_timestamps)
    assert sum(is_anomaly for _, is_anomaly in scored) <= 0.1 * len(scored)
