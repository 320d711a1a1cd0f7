"""A word unigram model with add-one smoothing, used as a baseline for language model scores.

Word counts are exact over the whole corpus. A bounded set of the most frequent words is looked up
map-side. Only the remaining words are joined, which keeps the shuffle small and avoids hot keys.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, monotonically_increasing_id

from matchlake.functions.columns import aliased_columns
from matchlake.llm.batches import segment_sums
from matchlake.llm.rows import (
    RAW_TEXT,
    prefix_input_columns,
    input_column,
    restore_input_columns,
)
from matchlake.llm.words import WordBlock, WordReader, iter_word_blocks
from matchlake.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` with its corpus count ``n``; the empty word is the end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": [_END_TOKEN], "n": [len(batch)]})
            for block in iter_word_blocks(batch[0]):
                yield pa.record_batch(
                    {"word": block.distinct, "n": np.bincount(block.codes)}
                )

    partial_counts = docs.selectExpr(f"{RAW_TEXT} AS text").mapInArrow(
        count_partition, "word STRING, n BIGINT"
    )
    return materialize(partial_counts.groupBy("word").agg(*aliased_columns(n="sum(n)")))


def frequent_word_reader(counts: DataFrame, limit: int = 500_000) -> WordReader:
    """Build a reader that looks up each text's words among the most frequent ones.

    It produces a struct of the word count (``words``), the number of frequent words (``known``),
    the sum of their smoothed log counts (``logs``) and the remaining words (``others``).
    """
    frequent = _get_most_frequent_words(counts, limit)
    log_counts = np.log10(np.append(frequent["n"].to_numpy(), 0) + 1)
    lookup_fn = partial(_look_up_words, frequent=frequent["word"], logs=log_counts)
    return_type = (
        "STRUCT<words: BIGINT, known: BIGINT, logs: DOUBLE, others: ARRAY<STRING>>"
    )
    return WordReader(return_type, lambda: lookup_fn)


def score_words(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each text's words and end token from :func:`frequent_word_reader`'s ``found`` column.

    Adds ``n_tokens``, ``n_known`` (tokens present in ``counts``), ``train_tokens`` (N, the sum of
    ``counts``) and ``base_score``, the sum of log10((n + 1) / (N + V + 1)) for V distinct tokens.
    Null and empty texts contain only the end token. Duplicate rows are preserved, and empty input
    returns no rows.
    """
    agg_exprs = (
        "coalesce(sum(n), 0)",
        "count(*)",
        f"coalesce(max(if(word = '{_END_TOKEN}', n, 0)), 0)",
    )
    total_tokens, vocab_size, end_token_count = counts.selectExpr(*agg_exprs).first()
    doc_stats = materialize(
        prefix_input_columns(docs, found="found")
        .select("*", "found.*", monotonically_increasing_id().alias("serial"))
        .drop("found", input_column("found"))
    )
    rare_word_stats = (
        doc_stats.select("serial", explode("others").alias("word"))
        .join(counts, "word")
        .groupBy("serial")
        .agg(*aliased_columns(rare_known="count(*)", rare_logs="sum(log10(n + 1))"))
    )
    log_denominator = math.log10(total_tokens + vocab_size + 1)
    log_count_sum = (
        f"logs + coalesce(rare_logs, 0) + {math.log10(end_token_count + 1)!r}D"
    )
    return restore_input_columns(
        doc_stats.join(rare_word_stats, "serial", "left"),
        n_tokens="words + 1",
        n_known=f"known + coalesce(rare_known, 0) + {min(end_token_count, 1)}",
        train_tokens=f"{total_tokens}L",
        base_score=f"{log_count_sum} - (words + 1) * {log_denominator!r}D",
    )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return all words above the lowest count threshold that keeps at most ``limit`` words."""
    # The histogram is small enough to collect: N tokens have at most sqrt(2N) distinct counts.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > limit
    ]
    return counts.filter(f"n > {excluded_counts.max(initial=0)}").toArrow()


def _look_up_words(
    block: WordBlock, frequent: pa.ChunkedArray, logs: np.ndarray
) -> pa.Array:
    indices = pc.index_in(block.distinct, frequent).fill_null(len(frequent)).to_numpy()
    word_log_counts = logs[indices].take(block.codes)
    rare_positions = np.flatnonzero(word_log_counts == 0)
    num_words = np.diff(block.offsets)
    rare_offsets = np.searchsorted(rare_positions, block.offsets)
    columns = {
        "words": num_words,
        "known": num_words - np.diff(rare_offsets),
        "logs": segment_sums(word_log_counts, block.offsets),
        "others": pa.ListArray.from_arrays(
            rare_offsets, block.distinct.take(block.codes[rare_positions])
        ),
    }
    return pa.record_batch(columns).to_struct_array()
