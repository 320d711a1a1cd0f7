"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

The texts are scanned once. Fingerprints are deduplicated before the similarity search, so exact
duplicates add no search cost. Similar fingerprints are then clustered into connected components.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from xxhash import xxh64_intdigest

from matchlake.functions.columns import aliased_columns
from matchlake.llm.rows import (
    TEXT,
    TEXT_HASH,
    join_with_row_number,
    prefix_input_columns,
    restore_input_columns,
)
from matchlake.llm.vantage import find_close_pairs
from matchlake.operators.graph import connected_components
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per input row, labelled with its near-duplicate cluster.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is a cluster. The output columns are ``doc_id``, ``text_hash``, the BIGINT
    ``fingerprint``, ``component_id`` (the cluster's smallest id), ``component_size`` and ``is_first``
    (whether this is the canonical document with that id). Other input columns are ignored.

    Null texts and texts with no words have fingerprint 0 and are clustered normally. Duplicate rows
    get identical results. A null id is canonical only if its cluster has no non-null id, and ties
    on id go to the smaller ``text_hash``. Empty input returns no rows.
    """
    fingerprint_col = simhash(expr(TEXT), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select("doc_id", *aliased_columns(text_hash=TEXT_HASH), fingerprint_col)
    )
    sort_key = "struct(doc_id IS NULL AS nameless, doc_id, text_hash)"
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            *aliased_columns(leader=f"min({sort_key})", copies="count(*)")
        )
    )
    edges_df = find_close_pairs(distinct_df, max_distance, spanning=True)
    components_df = connected_components(
        distinct_df.selectExpr("fingerprint AS node"), edges_df
    )
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    clusters_df = members_df.groupBy("component").agg(
        *aliased_columns(leader="min(leader)", copies="sum(copies)")
    )
    labels_df = null_safe_lookup_join(
        members_df.select("fingerprint", "component"), clusters_df, ["component"]
    )
    return null_safe_lookup_join(fingerprints_df, labels_df, ["fingerprint"]).select(
        *fingerprints_df.columns,
        *aliased_columns(
            component_id="leader.doc_id",
            component_size="copies",
            is_first=f"leader = {sort_key}",
        ),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return one canonical input row, unchanged, per :func:`find_near_duplicates` cluster."""
    join_keys = ["doc_id", "text_hash"]
    canonical_df = (
        find_near_duplicates(docs, **options).filter("is_first").select(*join_keys)
    )
    prefixed_df = prefix_input_columns(docs, doc_id="doc_id", text_hash=TEXT_HASH)
    return restore_input_columns(
        join_with_row_number(prefixed_df, canonical_df, join_keys).filter("turn = 0")
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if there are fewer. Duplicate shingles are each
    counted.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, k, None) for k in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        itertools.repeat(_HASH_SEED),
    )
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_BATCH]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])
