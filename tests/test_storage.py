"""Tests for storage layers, the bronze folder, the archive, exports and scratch space."""

import pickle
import random
import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from matchlake import schemas
from matchlake.folders import Folder
from matchlake.plans.archive import Archive, ArchiveMismatchError
from matchlake.plans.silver import load_silver
from matchlake.scratch import (
    materialize,
    allocate_location,
    scratch_scope,
    get_shared_root,
)
from matchlake.session import run_concurrently
from matchlake.sources.csv_export import CsvExport
from matchlake.sources.layer import ConcurrentUpdateError, DraftVersion, Layer
from matchlake.sources.objects import BronzeFolder
from matchlake.sources.releases import get_latest_release, try_publish_release
from matchlake.sources.stores import Store
from tests.builders import (
    MONDAY,
    frame,
    make_match,
    collect_sorted_rows,
    snapshots,
    utc,
)

PAIRS_SCHEMA = schemas.record(key=schemas.BIGINT, value=schemas.STRING)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "a layer+%"), {"pairs": PAIRS_SCHEMA})


def append(layer, *pairs):
    return layer.update(
        lambda draft: draft.append("pairs", frame(layer.spark, PAIRS_SCHEMA, pairs))
    )


def test_release_number_can_be_published_only_once(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for number in range(1, 12):
        assert try_publish_release(folder, number, {"winner": number})
        assert not try_publish_release(folder, number, {"loser": number})
        assert get_latest_release(folder) == (number, {"winner": number})


def test_table_creation_is_idempotent(layer):
    assert layer.create().number == 1
    append(layer, (1, "a"))
    assert layer.create().number == 2
    assert collect_sorted_rows(layer.read("pairs")) == [(1, "a")]


def test_reads_are_snapshot_isolated(spark, layer):
    snapshot_df = append(layer, (1, "a")).read("pairs")
    layer.update(
        lambda draft: draft.replace("pairs", frame(spark, PAIRS_SCHEMA, [(2, "b")]))
    )
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(layer.version(1).read("pairs"))
        == [(1, "a")]
    )
    assert collect_sorted_rows(layer.read("pairs")) == [(2, "b")]


def test_update_retries_from_latest_version_on_conflict(spark, layer):
    def append_with_conflict(draft):
        if draft.number == 1:
            append(layer, (1, "winner"))
        draft.append("pairs", frame(spark, PAIRS_SCHEMA, [(2, "loser")]))

    assert collect_sorted_rows(layer.update(append_with_conflict).read("pairs")) == [
        (1, "winner"),
        (2, "loser"),
    ]


def test_update_raises_when_retries_are_exhausted(spark, layer):
    def force_conflict(draft):
        try_publish_release(layer.folder, draft.number, {})

    with pytest.raises(ConcurrentUpdateError):
        layer.update(force_conflict)


def overwrite(layer, pairs):
    updates_df = frame(layer.spark, layer.schemas["pairs"], pairs.items())
    return layer.update(
        lambda draft: draft.overwrite_keys("pairs", updates_df, ["key"])
    )


def test_merge_rewrites_only_affected_key_ranges(layer, as_if_large):
    initial_pairs = dict.fromkeys([None, *range(0, 400, 2)], "a")
    append(layer, *initial_pairs.items())
    before = overwrite(layer, {0: "b"})
    after = overwrite(layer, {None: "c", 201: "d"})
    assert dict(collect_sorted_rows(after.read("pairs"))) == initial_pairs | {
        0: "b",
        None: "c",
        201: "d",
    }
    assert len(before.folders("pairs")) > 15
    assert len(set(before.folders("pairs")) - set(after.folders("pairs"))) == 2
    assert after.read_unshared("pairs", before).count() < 60
    assert overwrite(layer, {}).number == after.number


@pytest.mark.parametrize(
    "kind, key",
    [
        (schemas.BIGINT, lambda n: (n - 30) * 2**57),
        (schemas.STRING, lambda n: "aZé'\\🦊\uff41"[n % 7] * (n // 7)),
        (schemas.TIMESTAMP, lambda n: utc(1940 + n, 3, 8)),
        (schemas.DATE, lambda n: date(1940 + n, 3, 8)),
    ],
)
def test_growing_key_ranges_split_without_losing_keys(
    spark, tmp_path, as_if_large, kind, key
):
    layer = Layer(
        spark, str(tmp_path), {"pairs": schemas.record(key=kind, value=schemas.STRING)}
    )
    rng, expected = random.Random(2), {}
    for batch in "abc":
        updates = dict.fromkeys([None, *map(key, rng.sample(range(60), 30))], batch)
        expected |= updates
        merged = overwrite(layer, updates)
    assert Counter(collect_sorted_rows(merged.read("pairs"))) == Counter(
        expected.items()
    )
    assert len(merged.folders("pairs")) > 2


def test_release_references_folders_instead_of_part_files(spark, warehouse, tmp_path):
    teams_df = frame(spark, schemas.TEAMS, [(n, f"Team {n}") for n in range(100)])
    teams_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "teams"))
    warehouse.adopt(silver_team=str(tmp_path / "teams"))
    warehouse.register("many_files")
    view_ddl = spark.sql("SHOW CREATE TABLE many_files.silver_team").first()[0]
    assert "part-" not in f"{view_ddl} {get_latest_release(warehouse.silver.folder)}"
    assert collect_sorted_rows(
        spark.table("many_files.silver_team")
    ) == collect_sorted_rows(teams_df)


def test_copied_layer_reads_its_own_files(spark, layer, tmp_path):
    append(layer, (1, "a"))
    shutil.copytree(tmp_path / "a layer+%", tmp_path / "elsewhere")
    copied_version = Layer(
        spark, str(tmp_path / "elsewhere"), {"pairs": PAIRS_SCHEMA}
    ).current()
    assert all(
        "/elsewhere/" in location for location in copied_version.folders("pairs")
    )
    assert collect_sorted_rows(copied_version.read("pairs")) == [(1, "a")]


def test_adopt_rejects_non_empty_table(spark, warehouse, awkward):
    load_silver(warehouse, snapshots(spark, {1: [make_match(7)]}), MONDAY)
    with pytest.raises(ValueError, match="already holds data"):
        warehouse.adopt(silver_team=f"{awkward}/stored_teams.parquet")


def test_adopt_preserves_partition_columns(spark, warehouse, tmp_path):
    teams_df = frame(spark, schemas.TEAMS, [(1, "Alder", None, "ALD", None)])
    teams_df.write.partitionBy("tla").parquet(str(tmp_path / "teams"))
    warehouse.adopt(silver_team=str(tmp_path / "teams"))
    assert collect_sorted_rows(warehouse.table("silver_team")) == collect_sorted_rows(
        teams_df
    )


def test_tables_are_readable_in_sql_after_merges(spark, warehouse, as_if_large):
    for day in (1, 2):
        snapshots_df = snapshots(
            spark, {day: [make_match(n, score=(day, 0)) for n in range(day, 60 // day)]}
        )
        load_silver(warehouse, snapshots_df, MONDAY)
    warehouse.register("merged")
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM merged.silver_matches")
    ) == collect_sorted_rows(warehouse.table("silver_matches"))
    assert spark.table("merged.raw_matches").schema == schemas.RAW_MATCHES


def test_store_uses_session_s3_endpoint_and_credentials(spark, configure):
    # The endpoint and credentials are dummy values; no connection is made.
    configure(
        {"fs.s3a.endpoint": "store.invalid:9000", "fs.s3a.endpoint.region": "nowhere"}
    )
    configure({"fs.s3a.access.key": "common", "fs.s3a.bucket.lake.access.key": "own"})
    configure({"fs.s3a.secret.key": "not-a-secret", "fs.s3a.path.style.access": "true"})
    configure({"fs.s3a.connection.ssl.enabled": "false"})
    store = Store.at(spark, "s3a://lake/some/root")
    filesystem = store.open()
    assert filesystem.base_path == "lake/some/root/"
    assert b"store.invalid:9000" in pickle.dumps(filesystem.base_fs)
    assert store.options == {
        "endpoint_override": "store.invalid:9000",
        "region": "nowhere",
        "access_key": "own",
        "secret_key": "not-a-secret",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert "not-a-secret" not in repr(store)


def test_bronze_objects_round_trip_byte_for_byte(spark, tmp_path, capsys):
    root = tmp_path / "lake é+%20"
    bronze = BronzeFolder(spark, str(root), "in")
    objects = {
        "in/a.json": "é\r\n\n",
        "in/deep/b c+%41.json.gz": "{}",
        "in/empty.json": "",
    }
    for batch in ({"in/a.json": "old", "out/x.json": "1"}, objects):
        bronze.write(frame(spark, "object_name STRING, payload STRING", batch.items()))
    on_disk = {
        str(p.relative_to(root)): p.read_bytes().decode() for p in root.rglob("*.*")
    }
    assert on_disk == objects | {"out/x.json": "1"}
    assert dict(collect_sorted_rows(bronze.read(), "object_name", "payload")) == objects
    bronze.read().explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_bronze_write_rejects_path_traversal(spark, tmp_path):
    traversal_df = frame(
        spark, "object_name STRING, payload STRING", [("../x.json", "1")]
    )
    with pytest.raises(PythonException, match="outside the lake"):
        BronzeFolder(spark, str(tmp_path / "lake")).write(traversal_df)


def test_archive_deduplicates_objects_keeping_latest_version(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    initial_rows = [
        ("a", utc(2026, 1, 1, 23), "x"),
        ("b", utc(2026, 1, 1), ""),
        ("c", utc(2026, 1, 2), "x"),
    ]
    for _ in range(2):
        archive.add(frame(spark, schemas.SNAPSHOTS, initial_rows))
    assert collect_sorted_rows(archive.read()) == initial_rows
    assert len(archive.read(date(2026, 1, 1)).inputFiles()) == 1

    updated_row = ("a", utc(2026, 1, 3), "y")
    archive.add(frame(spark, schemas.SNAPSHOTS, [updated_row]))
    assert collect_sorted_rows(archive.read()) == [updated_row, *initial_rows[1:]]
    assert collect_sorted_rows(archive.read(date(2026, 1, 1))) == [initial_rows[1]]


def test_archive_is_not_published_when_verification_fails(spark, tmp_path, monkeypatch):
    archive = Archive(spark, str(tmp_path))
    original_write = DraftVersion._write

    def write_truncated(draft, table, df, *partition_by):
        return original_write(draft, table, df.replace("whole", "wh"), *partition_by)

    monkeypatch.setattr(DraftVersion, "_write", write_truncated)
    with pytest.raises(ArchiveMismatchError):
        archive.add(frame(spark, schemas.SNAPSHOTS, [("a", utc(2026, 1, 1), "whole")]))
    assert collect_sorted_rows(archive.read()) == []


def test_csv_export_overwrites_previous_export_and_preserves_values(spark, tmp_path):
    texts = [None, "", " ", '""', '"', "\\", '\\"', "a,b", "\r", "\n", "\r\n"]
    texts += ["\ta ", "#", "\\N", "é🦊"]
    texts += [
        "\0",
        "a\0b",
        "\ufeff",
        "\u2028",
        '"a',
        'a"',
        '" "',
        'a\n"',
        "\n\n",
        "a\\,",
    ]
    rows = [
        (i, text, utc(2026, 3, 8, 10, 0, 0, i), text, 2026)
        for i, text in enumerate(texts)
    ]
    schema = "id INT, inner STRING, at TIMESTAMP, last STRING, year INT"
    export = CsvExport(spark, str(tmp_path))
    previous_location = export.write(
        frame(spark, schema, [(99, "old", None, "old", 1999)]), "year"
    )
    location = export.write(frame(spark, schema, rows), "year")
    assert collect_sorted_rows(export.read()) == rows
    assert location == previous_location == export.location()
    csv_reader = spark.read.options(
        header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    assert csv_reader.csv(str(tmp_path)).count() == len(rows)
    [file] = Path(location.removeprefix("file:")).glob("*/*.csv")
    assert file.parent.name == "year=2026"
    assert file.read_text(encoding="utf-8").startswith("id,inner,at,last\n")


def test_scratch_location_is_under_checkpoint_dir(spark):
    assert allocate_location(spark, "x").startswith(
        Folder(spark, get_shared_root(spark)).uri
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert scoped_df.count() == 3
    assert not Folder(spark, scoped_df.inputFiles()[0]).exists()
    assert unscoped_df.count() == 3


def test_batch_load_cleans_up_scratch_files(spark, warehouse):
    def list_scratch_files():
        return set(
            Path(Folder(spark, get_shared_root(spark)).uri[5:]).glob(
                "matchlake-*/*/*.parquet"
            )
        )

    files_before = list_scratch_files()
    first_report_df = load_silver(
        warehouse, snapshots(spark, {1: [make_match(7)]}), MONDAY
    )
    assert list_scratch_files() == files_before
    second_report_df = load_silver(warehouse, snapshots(spark, {2: ""}), MONDAY)
    assert (
        collect_sorted_rows(first_report_df, "outcome"),
        collect_sorted_rows(second_report_df, "outcome"),
    ) == ([("LOADED",)], [("SKIPPED",)])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("text", ["", "x" * 6000, "x" + "é漢" * 5000], ids=len)
def test_text_file_round_trips_without_truncation(spark, tmp_path, text):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("note", text)
    assert folder.read_text("note") == text
