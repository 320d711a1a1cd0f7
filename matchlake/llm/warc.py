"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index``. The index maps each
record ID to its bundle, frame and offset within that frame, and the seek table in the bundle's
footer locates the frame. Fetching a record decompresses only one frame.

Records are built and parsed with Spark expressions; Python tasks only pack and unpack frames.
Bundles are renamed to a content-derived name once complete, so task retries are idempotent. The
index, committed by Spark, is the source of truth for what belongs to the archive.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from datetime import datetime
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchlake.folders import Folder
from matchlake.functions.columns import (
    timestamp_ntz_literal,
    aliased_columns,
    string_literal,
)
from matchlake.llm.batches import batch_by_size
from matchlake.llm.rows import join_with_row_number
from matchlake.llm.seekable import FrameReader, FrameWriter
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.scratch import materialize
from matchlake.sources.stores import Store, unfinished_name

_INDEX_SCHEMA = "record_id STRING, page_id BIGINT, bundle STRING, frame BIGINT, offset BIGINT, length BIGINT"
# WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's conv() and of RFC 4648.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BLANK_LINE = r"'\r\n\r\n'"
# ID of the record that stores a given record's payload.
_PAYLOAD_RECORD_ID = "coalesce(refers_to, record_id)"


class WarcArchive:
    """A WARC archive. Its location must be accessible to Spark and Arrow on every executor."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._bundles = Store.at(spark, self._folder.locate("bundles"))

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 1 << 18,
        bundle_bytes: int = 1 << 28,
        level: int = 3,
    ) -> None:
        """Write a new archive with one record per input row.

        Payloads are deduplicated: among pages with the same payload, the one with the largest ID
        is stored as a response and the rest as revisits of it. Null IDs sort lowest, and ties go
        to the larger URL. Duplicate rows each get their own record. A null ``html`` is treated as
        empty, a null or empty ``url`` becomes ``about:blank``, and spaces, tabs and line breaks in
        URLs are percent-encoded. Other columns are ignored. Empty input produces an empty archive.

        Args:
            pages: Pages to archive, with ``page_id``, ``url`` and ``html`` columns.
            captured_at: Capture timestamp for all records.
            min_revisit_bytes: Payloads smaller than this are always stored as responses.
            frame_bytes: Uncompressed size at which a frame is closed. Records are never split.
            bundle_bytes: Uncompressed size at which a bundle is closed.
            level: Zstandard compression level.
        """
        self._folder.create("bundles")
        store = self._bundles

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs = store.open()
            frames = batch_by_size(
                _iter_tuples(batches), frame_bytes, size=lambda record: len(record[2])
            )
            for first_frame in frames:
                yield _write_bundle(
                    fs, itertools.chain([first_frame], frames), bundle_bytes, level
                )

        records = _build_records(_flag_revisits(pages, min_revisit_bytes), captured_at)
        records.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(
            self._folder.locate("index")
        )

    def index(self) -> DataFrame:
        """Return each record's location: its bundle, frame, and offset and length in the frame."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(
            self._folder.locate("index")
        )

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read and parse the records for the given :meth:`index` rows, or all records by default.

        A revisit has an empty ``payload`` but carries the size and digest of the original payload.
        """
        store = self._bundles

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs = store.open()
            for bundle, bundle_rows in itertools.groupby(
                _iter_tuples(batches), key=itemgetter(0)
            ):
                with fs.open_input_file(bundle) as file:
                    reader = FrameReader(file)
                    for frame_idx, frame_rows in itertools.groupby(
                        bundle_rows, key=itemgetter(1)
                    ):
                        frame = reader.frame(frame_idx)
                        raw_records = [
                            frame[offset : offset + length]
                            for *_, offset, length in frame_rows
                        ]
                        yield pa.record_batch(
                            {"record": pa.array(raw_records, pa.binary())}
                        )

        location_cols = ["bundle", "frame", "offset", "length"]
        # The index is already stored in this order, so a full scan needs no shuffle.
        sorted_entries = (
            self.index() if entries is None else entries.orderBy(*location_cols)
        )
        return _parse_records(
            sorted_entries.select(*location_cols).mapInArrow(
                read_records, "record BINARY"
            )
        )

    def pages(self) -> DataFrame:
        """Return every page's ``page_id``, ``url`` and ``html``, resolving revisit payloads."""
        records = self.records()
        payloads = records.filter("record_type = 'response'").selectExpr(
            "record_id", "payload"
        )
        page_refs = records.selectExpr(
            "page_id", "url", f"{_PAYLOAD_RECORD_ID} AS record_id"
        )
        return page_refs.join(payloads, "record_id").selectExpr(
            "page_id", "url", "payload AS html"
        )

    def audit(self) -> DataFrame:
        """Read back every record and recompute the size and digest of its stored payload.

        ``refers_to`` is the page ID of a revisit's response, and ``is_intact`` indicates whether
        the stored payload matches the record's own headers.
        """
        payload_stats = aliased_columns(
            stored_bytes="bigint(octet_length(payload))", sha1="sha1(binary(payload))"
        )
        records = materialize(
            self.records().select("*", *payload_stats).drop("payload", "url")
        )
        responses = records.filter("record_type = 'response'").select(
            *aliased_columns(
                response="record_id", holder="page_id", size="stored_bytes"
            ),
            *aliased_columns(digest=_hex_to_base32("sha1")),
        )
        joined = records.join(
            responses, expr(f"response = {_PAYLOAD_RECORD_ID}"), "left"
        )
        return joined.select(
            "page_id",
            *aliased_columns(payload_bytes="size", payload_digest="digest"),
            "record_type",
            *aliased_columns(refers_to="if(record_type = 'revisit', holder, NULL)"),
            "record_id",
            *aliased_columns(
                is_intact="size <=> payload_bytes AND digest <=> payload_digest"
            ),
        )


def _flag_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page for each payload and a ``revisits`` flag for its duplicates.

    Originals are selected from hashes alone. Payloads are shuffled once, keyed by page rather than
    by content, so a heavily duplicated payload does not cause skew.
    """
    page_keys = ["content", "page_id", "url"]
    url = "coalesce(nullif(make_valid_utf8(url), ''), 'about:blank')"
    for character in " \t\r\n":
        url = f"replace({url}, chr({ord(character)}), '%{ord(character):02X}')"
    df = pages.select(
        *aliased_columns(
            page_id="bigint(page_id)", url=url, payload="coalesce(html, '')"
        )
    )
    # Deduplicate on SHA-256, since the SHA-1 in the record headers is not collision-resistant.
    df = df.select("*", *aliased_columns(content="unhex(sha2(payload, 256))"))
    distinct_pages = materialize(df.select(*page_keys).distinct())
    originals = distinct_pages.groupBy("content").agg(
        *aliased_columns(original="max(struct(page_id, url))")
    )
    is_original = "struct(page_id, url) = original AND turn = 0"
    is_revisit = f"octet_length(payload) >= {min_revisit_bytes} AND NOT ({is_original})"
    joined = join_with_row_number(
        df, null_safe_lookup_join(distinct_pages, originals, ["content"]), page_keys
    )
    return joined.select(
        "*", *aliased_columns(revisits=is_revisit, sha1="sha1(binary(payload))")
    )


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    date = f"""date_format({timestamp_ntz_literal(captured_at)}, "yyyy-MM-dd'T'HH:mm:ss'Z'")"""
    http_header = _header_expr(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "'text/html; charset=utf-8'",
            "Content-Length": "octet_length(payload)",
        },
    )
    warc_header = _header_expr(
        "WARC/1.1",
        {
            "WARC-Type": "if(revisits, 'revisit', 'response')",
            "WARC-Record-ID": "record_id",
            "WARC-Date": date,
            "WARC-Target-URI": "url",
            "WARC-Payload-Digest": f"'sha1:' || {_hex_to_base32('sha1')}",
            "WARC-Profile": f"if(revisits, '{_REVISIT_PROFILE}', NULL)",
            "WARC-Refers-To": f"if(revisits, {_record_id_expr('original.', '0')}, NULL)",
            "WARC-Refers-To-Target-URI": "if(revisits, original.url, NULL)",
            "WARC-Refers-To-Date": f"if(revisits, {date}, NULL)",
            "Page-ID": "page_id",
            "Content-Type": "'application/http; msgtype=response'",
            "Content-Length": "octet_length(block)",
        },
    )
    block = f"{http_header} || if(revisits, '', payload)"
    return pages.select(
        "*", *aliased_columns(record_id=_record_id_expr("", "turn"), block=block)
    ).select(
        "record_id",
        "page_id",
        *aliased_columns(record=f"binary({warc_header} || block || {_BLANK_LINE})"),
    )


def _header_expr(first_line: str, fields: dict[str, str]) -> str:
    """Build SQL for a header: the first line, one line per non-null field, and a blank line."""
    lines = ", ".join(
        f"'{name}: ' || string({value})" for name, value in fields.items()
    )
    return rf"concat_ws('\r\n', {string_literal(first_line)}, {lines}) || {_BLANK_LINE}"


def _record_id_expr(prefix: str, duplicate_idx: str) -> str:
    """Build SQL for a version 8 UUID from a page's content hash, ID, URL and duplicate index."""
    parts = f"array(hex(content), string({prefix}page_id), {prefix}url, string({duplicate_idx}))"
    digest = f"sha2(to_json({parts}), 256)"
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return f"regexp_replace({digest}, '{uuid_pattern}', '<urn:uuid:$1-$2-8$3-8$4-$5>')"


def _hex_to_base32(sha1: str) -> str:
    """Build SQL to convert 40 hex digits to Base32, mapping each 10 digits to 8 characters."""
    parts = (
        f"lpad(conv(substring({sha1}, {pos}, 10), 16, 32), 8, '0')"
        for pos in (1, 11, 21, 31)
    )
    return (
        f"translate(concat({', '.join(parts)}), '{_RADIX_DIGITS}', '{_BASE32_DIGITS}')"
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def parse_header(header: str) -> str:
        return rf"str_to_map({header}, '\r\n', ': ')"

    headers = f"substring_index(string(record), {_BLANK_LINE}, 2)"
    # Skip the four-byte separators after the headers and after the payload.
    payload = "substring(record, octet_length(heads) + 5, length(record) - octet_length(heads) - 8)"
    return (
        records.select("record", *aliased_columns(heads=headers))
        .select(
            *aliased_columns(
                warc=parse_header(f"substring_index(heads, {_BLANK_LINE}, 1)"),
                http=parse_header(f"substring_index(heads, {_BLANK_LINE}, -1)"),
                payload=f"string({payload})",
            )
        )
        .select(
            *aliased_columns(
                record_id="warc['WARC-Record-ID']",
                record_type="warc['WARC-Type']",
                page_id="bigint(warc['Page-ID'])",
                url="warc['WARC-Target-URI']",
                captured_at="timestamp(warc['WARC-Date'])",
                refers_to="warc['WARC-Refers-To']",
                payload_bytes="bigint(http['Content-Length'])",
                payload_digest="substring_index(warc['WARC-Payload-Digest'], ':', -1)",
            ),
            "payload",
        )
    )


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from (
            tuple(value.as_py() for value in row) for row in zip(*batch.columns)
        )


def _write_bundle(
    fs: FileSystem, frames: Iterable[list[tuple]], bundle_bytes: int, level: int
) -> pa.RecordBatch:
    """Write frames to one bundle until it reaches ``bundle_bytes``, and return its index rows."""
    entries = []
    uncompressed_bytes = 0
    temp_name = unfinished_name("")
    with fs.open_output_stream(temp_name, compression=None) as file:
        writer = FrameWriter(file, level)
        for frame in frames:
            frame_idx, offset = writer.add(b"".join(record for *_, record in frame)), 0
            for record_id, page_id, record in frame:
                entries.append((record_id, page_id, frame_idx, offset, len(record)))
                offset += len(record)
            uncompressed_bytes += offset
            if uncompressed_bytes >= bundle_bytes:
                break
        seek_table = writer.finish()
    record_ids, *int_columns = zip(*entries)
    name = (
        hashlib.sha256("".join(record_ids).encode() + seek_table).hexdigest()[:32]
        + ".warc.zst"
    )
    fs.move(temp_name, name)
    page_ids, *location_arrays = (
        pa.array(column, pa.int64()) for column in int_columns
    )
    return pa.record_batch(
        [
            pa.array(record_ids),
            page_ids,
            pa.repeat(name, len(entries)),
            *location_arrays,
        ],
        ["record_id", "page_id", "bundle", "frame", "offset", "length"],
    )
