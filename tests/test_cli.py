"""End-to-end tests of the warehouse CLI."""

import pytest
from matchlake.cli import main
from matchlake.sources.objects import BronzeFolder


@pytest.fixture
def run(spark):
    yield lambda *args: main([str(arg) for arg in args], spark)
    spark.catalog.setCurrentDatabase("default")


def test_query_command_prints_results(data_root, run, capsys):
    assert run("query", "title_race", "--extract", data_root / "sf0.001") == 0
    assert "verdict" in capsys.readouterr().out


def test_audit_fails_when_warehouse_is_missing(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("audit", "--warehouse", tmp_path)
