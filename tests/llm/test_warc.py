"""Test archive round trips through the index and through a standard Zstandard and WARC reader."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException

from matchlake.llm.queries import warc_round_trip
from matchlake.llm.seekable import CorruptBundleError, FrameReader
from matchlake.llm.warc import WarcArchive
from tests.builders import frame, read_records, collect_sorted_rows, utc
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sort_records,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURED_AT = utc(2026, 3, 8, 10, 30)

# Synthetic pages. One URL and one payload deliberately mimic WARC headers.
RECORDS = [
    *((n, f"https://example.org/{n}", generate_text(50 + n, n)) for n in range(40)),
    *(
        (100 + n, "https://example.org/é?a=b: c", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (200 + n, None, "<p>a page that a third of all rows have</p>")
        for n in range(25)
    ),
    *[(300, "https://example.org/repeated", "<p>thrice</p>")] * 3,
    (None, "", "<p>thrice</p>"),
    (-1, "https://example.org/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (2**62 + 1, "https://example.org/long", generate_text(200_000, "long")),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_audit(pages, min_bytes=0):
    page_id_by_payload, audit_rows = {}, []
    for page_id, _, html in reversed(sort_records(pages)):
        payload = (html or "").encode()
        is_revisit = payload in page_id_by_payload and len(payload) >= min_bytes
        type_and_ref = (
            ("revisit", page_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        audit_rows.append((page_id, len(payload), digest(payload), *type_and_ref, True))
    return sort_records(audit_rows)


def write_test_archive(spark, archive_dir, pages, **options):
    archive = WarcArchive(spark, str(archive_dir))
    archive.write(pages, CAPTURED_AT, **options)
    return archive


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "an archive+%"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, RECORDS))
    return write_test_archive(
        spark, folder, pages, frame_bytes=2000, bundle_bytes=10_000
    )


def test_edge_case_pages_round_trip(archive):
    assert collect_sorted_rows(archive.audit().drop("record_id")) == reference_audit(
        RECORDS
    )
    assert collect_sorted_rows(archive.pages(), "page_id", "html") == sort_records(
        (n, h or "") for n, _, h in RECORDS
    )
    assert len(set(collect_sorted_rows(archive.index(), "record_id"))) == len(RECORDS)


def test_fetches_individual_records_by_index(archive):
    entries = archive.index().filter("page_id IN (7, 33, -1)")
    assert collect_sorted_rows(
        archive.records(entries), "record_id"
    ) == collect_sorted_rows(entries, "record_id")
    assert collect_sorted_rows(
        archive.records(entries), "page_id", "url", "payload", "captured_at"
    ) == [
        (
            -1,
            "https://example.org/%0D%0AWARC-Type:%20revisit",
            RECORDS[-2][2],
            CAPTURED_AT,
        ),
        (*RECORDS[7], CAPTURED_AT),
        (*RECORDS[33], CAPTURED_AT),
    ]


def test_bundles_are_valid_zstandard_and_warc_files(archive, folder):
    type_counts, frame_counts = Counter(), []
    for path in (folder / "bundles").iterdir():
        content = path.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        seek_table = list(
            struct.iter_unpack("<III", content[-9 - 12 * num_frames : -9])
        )
        assert magic == 0x8F92EAB1 and path.name.endswith(".warc.zst")
        assert (
            sum(compressed_size for compressed_size, _, _ in seek_table)
            == len(content) - 17 - 12 * num_frames
        )
        frame_counts.append(num_frames)

        reader = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
            block = stream.read(int(headers["Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            payload = block.split(b"\r\n\r\n", 1)[1]
            type_counts[headers["WARC-Type"]] += 1
            if headers["WARC-Type"] == "response":
                assert headers["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
            else:
                assert (
                    not payload and {"WARC-Profile", "WARC-Refers-To"} <= headers.keys()
                )
    assert len(frame_counts) > 1 and max(frame_counts) > 1
    assert type_counts == Counter(row[3] for row in reference_audit(RECORDS))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archive = write_test_archive(
        spark, tmp_path, frame(spark, PAGES_SCHEMA, RECORDS[:-1]), min_revisit_bytes=14
    )
    assert collect_sorted_rows(archive.audit().drop("record_id")) == reference_audit(
        RECORDS[:-1], min_bytes=14
    )


def test_detects_corruption_without_affecting_other_frames(spark, tmp_path):
    archive = write_test_archive(
        spark, tmp_path, frame(spark, PAGES_SCHEMA, RECORDS[:40]), frame_bytes=1
    )
    for path in (tmp_path / "bundles").iterdir():
        content = bytearray(path.read_bytes())
        content[40] ^= 1
        path.write_bytes(content)
    assert archive.records(archive.index().filter("frame > 0")).count() > 30
    with pytest.raises(PythonException, match="Frame 0"):
        archive.records().count()
    for truncated in (content[:-1], b"tiny"):
        with pytest.raises(CorruptBundleError):
            FrameReader(io.BytesIO(truncated))


def test_task_retry_does_not_duplicate_bundles(spark, tmp_path, monkeypatch):
    pages = frame(spark, PAGES_SCHEMA, RECORDS[:-1])
    original_map_in_arrow = type(pages).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost by the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(pages), "mapInArrow", flaky_map_in_arrow)
    archive = write_test_archive(
        spark, tmp_path, pages, frame_bytes=2000, bundle_bytes=10_000
    )
    assert collect_sorted_rows(archive.audit().drop("record_id")) == reference_audit(
        RECORDS[:-1]
    )
    bundles_on_disk = {(path.name,) for path in (tmp_path / "bundles").iterdir()}
    assert bundles_on_disk == set(collect_sorted_rows(archive.index(), "bundle"))


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_test_archive(spark, tmp_path, frame(spark, PAGES_SCHEMA, [])).audit()
        )
        == []
    )


def test_sample_corpus_matches_reference(spark, sample):
    pages = [tuple(row.values()) for row in read_records(sample, "pages")]
    assert collect_sorted_rows(
        warc_round_trip(spark, sample).drop("record_id")
    ) == reference_audit(pages)
