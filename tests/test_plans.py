"""Test the physical plan properties that the jobs rely on to scale."""

import pytest

from matchlake import schemas
from matchlake.analytics import competitions, teams
from matchlake.feed import history
from matchlake.operators.merge import last_arrivals
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.plans import gold, snapshots
from matchlake.plans.documents import with_arrival
from matchlake.plans.silver import build_silver_rules
from matchlake.quality.incoming import rejection_losses
from matchlake.quality.profiles import schema_drift
from matchlake.sources.extract import Extract


@pytest.fixture
def extract(spark, data_root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})
    return Extract(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_team_stats_prunes_columns_and_pushes_down_status_filter(extract, plan):
    plan_text = plan(gold.compute_team_stats(extract.teams, extract.matches))
    assert "EqualTo(match_status,FINISHED)" in plan_text
    assert (
        "ReadSchema: struct<match_status:string,full_time_home:int,full_time_away:int,"
        "home_team_id:bigint,away_team_id:bigint>"
    ) in plan_text
    assert "partial_count" in plan_text
    assert "NestedLoop" not in plan_text


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (lambda df: snapshots.validate_snapshots(df, build_silver_rules()), 0),
        (
            lambda df: snapshots.get_accepted_documents(
                snapshots.validate_snapshots(df, build_silver_rules())
            ),
            0,
        ),
        (snapshots.documents_as_json, 0),
        (snapshots.unreadable_snapshots, 0),
        (rejection_losses, 1),
        (schema_drift, 2),
    ],
)
def test_payloads_are_parsed_once_inside_the_jvm(spark, data_root, plan, job, shuffles):
    path = str(data_root / "sf0.001" / "bronze_snapshots.parquet")
    plan_text = plan(job(spark.read.schema(schemas.SNAPSHOTS).parquet(path)))
    assert plan_text.count("from_json(StructField(sealed,ArrayType(StructType") == 1
    assert plan_text.count("Exchange") == shuffles
    assert "Python" not in plan_text


def test_deduplication_and_top_n_apply_window_limit_before_shuffle(extract, plan):
    latest_df = last_arrivals(with_arrival(extract.documents), "match_id")
    assert "row_number(), 1, Partial" in plan(latest_df)
    biggest_wins_df = competitions.biggest_wins(extract.teams, extract.matches)
    assert "row_number(), 3, Partial" in plan(biggest_wins_df)


def test_history_and_streaks_shuffle_once_without_skew(extract, plan):
    assert plan(history.match_history(extract.documents)).count("Exchange") == 1
    assert plan(teams.team_streaks(extract.matches)).count("Exchange") == 1


def test_lookup_join_with_aggregate_uses_aqe_skew_join(spark, configure, plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS k"
    )
    joined_df = null_safe_lookup_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan(joined_df)
