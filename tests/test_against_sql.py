"""Test that each query with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake import crosscheck
from matchlake.catalog import QUERIES
from matchlake.session import copy_session
from tests.awkward import LARGE_DATA_CONF
from tests.compare import assert_same_rows, run_sql

STATEMENTS = crosscheck.load_sql_statements()
parametrize_queries = pytest.mark.parametrize("name", STATEMENTS)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, data_root, awkward, empty):
    """Run the selected comparisons on one extract concurrently, since no single one uses all cores."""
    extract_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward,
        "empty": empty,
    }
    extract_dir = extract_dirs[request.param]
    session = copy_session(spark)
    if request.param == "awkward":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def compare(name):
        assert_same_rows(
            QUERIES[name](session, extract_dir), run_sql(extract_dir, STATEMENTS[name])
        )

    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        yield {
            name: (streaming_pool if name.startswith("stream_") else batch_pool).submit(
                compare, name
            )
            for name in STATEMENTS
            if f"test_query[{request.param}-{name}]" in selected_tests
        }


@parametrize_queries
def test_reference_sql_returns_rows_for_edge_case_data(awkward, name):
    assert run_sql(awkward, STATEMENTS[name]).num_rows > 0


@pytest.mark.parametrize(
    "change",
    [
        "if(team_id = 3, wins + 1, wins) AS wins",
        "if(team_id = 3, NULL, wins) AS wins",
        "wins::BIGINT AS wins",
        "avg_goals_scored * 1.00001 AS avg_goals_scored",
        "last_updated + INTERVAL 1 MICROSECOND AS last_updated",
    ],
)
def test_comparison_detects_small_differences(spark, awkward, change):
    modified_sql = f"SELECT * REPLACE ({change}) FROM ({STATEMENTS['gold_team_stats']})"
    with pytest.raises(AssertionError):
        assert_same_rows(
            QUERIES["gold_team_stats"](spark, awkward), run_sql(awkward, modified_sql)
        )
