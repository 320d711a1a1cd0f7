"""Detect benchmark contamination in training documents, including edited or reworded items.

Uses seed-and-extend matching: the rare word pairs of each item serve as seeds, and a passage with
enough seed hits is aligned with the item using Smith-Waterman.

Seeding introduces no false negatives. An alignment score increases between consecutive matching
words only if they are at most ``_MAX_SEED_DISTANCE`` words apart in both texts, so the pairs that a
passage shares with an item give an upper bound on its score. The most frequent pairs are not
indexed and are assumed to occur in every passage. Pair frequency therefore affects the number of
alignments but never the results, no matter how often an item has leaked.

The benchmark is broadcast in size-limited chunks. The corpus is scanned once per chunk, and only
the matches are shuffled.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    Words,
    combine_hashes,
    smith_waterman,
)
from matchlake.llm.batches import batch_by_size, row_blocks
from matchlake.llm.rows import (
    TEXT,
    TEXT_HASH,
    prefix_input_columns,
    restore_input_columns,
)
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.scratch import materialize

_BLOCK_BYTES = 1 << 18
_WORDS_AT_ONCE = 1 << 16
_PART_CHARACTERS = 1 << 22
# The Bloom filter has between 2**16 and 2**23 cells of 8 bytes.
_FILTER_ADDRESS_BITS = 16, 23
# Minimum penalty for skipping a word between two matching words.
_MIN_SKIP_PENALTY = min(MISMATCH, GAP)
_MAX_SEED_DISTANCE = math.ceil(MATCH / _MIN_SKIP_PENALTY)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for matching a benchmark item. Scores are in units of exactly matched words.

    Attributes:
        min_item_words: Items with fewer words are too short to detect. Must be at least 2.
        min_similarity: Fraction of an item's maximum score required for a match.
        min_words: Minimum score for a match, unless the whole item matches. Must be at least 2.
        sure_words: Score that counts as a match regardless of item length.
    """

    min_item_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def __post_init__(self):
        if min(self.min_item_words, self.min_words) < 2:
            raise ValueError("A copy has at least two words")

    def required(self, item_words: int) -> int:
        """Return the minimum alignment score needed to match an item of this length."""
        threshold = min(self.min_similarity * item_words, self.sure_words)
        return math.ceil(MATCH * min(item_words, max(threshold, self.min_words)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best match for each document and each benchmark item it contains.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, the alignment ``score``,
    ``similarity`` (1 for an exact match of the whole item), ``span_start`` and ``span_end``
    (zero-based character offsets), and ``span`` (the matched text). Matching ignores case and
    punctuation.

    Null and empty texts never match. Null IDs are preserved, duplicate rows are reported once, and
    ties go to the earliest match. The result is empty if either input is empty.

    Args:
        docs: Documents to scan. Columns other than ``doc_id`` and ``text`` are ignored.
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.
        rules: Match thresholds.
    """
    texts = docs.select("doc_id", *aliased_columns(text_hash=TEXT_HASH, text=TEXT))
    items_df = benchmark.select(
        "item_id", *aliased_columns(item=TEXT_HASH, item_text=TEXT)
    )
    item_rows = items_df.drop("item_id").toLocalIterator()
    chunks = batch_by_size(
        item_rows, _PART_CHARACTERS, size=lambda row: len(row.item_text) + 1
    )
    match_dfs = [
        _find_item_matches(texts, _SeedIndex(dict(chunk), rules)) for chunk in chunks
    ]
    match_dfs = match_dfs or [_find_item_matches(texts.limit(0), _SeedIndex({}, rules))]
    group_keys = "doc_id", "text_hash", "item", "item_words"
    grouped = functools.reduce(DataFrame.union, match_dfs).groupBy(*group_keys)
    best_df = grouped.agg(
        *aliased_columns(best="min(struct(-score AS loss, span_start, span))")
    )
    return best_df.join(items_df.select("item", "item_id").distinct(), "item").select(
        "doc_id",
        "text_hash",
        "item_id",
        *aliased_columns(
            score="-best.loss",
            similarity=f"-best.loss / ({MATCH} * item_words)",
            span_start="best.span_start",
            span_end="best.span_start + length(best.span)",
            span="best.span",
        ),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks` and return the rest unchanged."""
    join_keys = ["doc_id", "text_hash"]
    # Materialize so that Spark knows the size and can broadcast the result if it is small.
    leaks_df = materialize(
        find_leaks(docs, benchmark, rules).select(*join_keys).distinct()
    )
    keyed_df = prefix_input_columns(docs, doc_id="doc_id", text_hash=TEXT_HASH)
    return restore_input_columns(
        null_safe_lookup_join(keyed_df, leaks_df, join_keys, "left_anti")
    )


class _NgramBloomFilter:
    """A blocked Bloom filter in which each n-gram sets three bits of one 64-bit cell."""

    def __init__(self, grams: np.ndarray):
        min_bits, max_bits = _FILTER_ADDRESS_BITS
        self._cells = np.zeros(
            1 << min(max(len(grams).bit_length(), min_bits), max_bits), np.int64
        )
        for shift in (0, 6, 12):
            cell_idx = (grams >> 18) & (len(self._cells) - 1)
            np.bitwise_or.at(self._cells, cell_idx, 1 << ((grams >> shift) & 63))

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Return the indices of the n-grams in the filter, possibly with false positives."""
        cells = self._cells[(grams >> 18) & (len(self._cells) - 1)]
        indices = np.flatnonzero((cells >> (grams & 63)) & 1)
        for shift in (6, 12):
            indices = indices[
                (cells[indices] >> ((grams[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices


class _SeedIndex:
    """An inverted index of the seeds of a chunk of benchmark items, sorted by hash.

    ``items``, ``words`` and ``required`` are parallel sequences holding each item's key, word
    hashes and minimum alignment score.
    """

    def __init__(self, texts: dict[int, str], rules: LeakRules):
        words = {item: Words.of(text).hashes for item, text in texts.items()}
        self.items = [
            item for item in words if len(words[item]) >= rules.min_item_words
        ]
        self.words = [words[item] for item in self.items]
        self.required = np.array([rules.required(len(hashes)) for hashes in self.words])
        if not self.items:
            return
        lengths = np.array([len(hashes) for hashes in self.words])
        # An alignment spanning more words than this has too many gaps to reach the required score.
        self._reach = lengths + (MATCH * lengths - self.required) // GAP

        all_words = np.concatenate(self.words)
        item_by_pos = np.repeat(np.arange(len(lengths)), lengths)
        grams, left_pos, right_pos, gains = map(
            np.concatenate, zip(*_iter_word_pairs(all_words, item_by_pos))
        )
        # Deduplicate pairs within each item, weighting each seed by the sum of its gains.
        order = np.lexsort((-gains, item_by_pos[left_pos], grams))
        starts = _run_starts(grams[order], item_by_pos[left_pos[order]])
        weights = np.add.reduceat(gains[order], starts)
        grams, left_pos, right_pos, gains = (
            c[order[starts]] for c in (grams, left_pos, right_pos, gains)
        )
        item_indices = item_by_pos[left_pos]
        word_freqs = _frequencies(all_words)

        # Pairs account for the whole score except the first matching word. The most frequent ones,
        # up to half of that score, are left out of the index and assumed to match.
        min_pair_scores = self.required - MATCH
        order = np.lexsort(
            (
                -word_freqs[left_pos] * word_freqs[right_pos],
                -_frequencies(grams),
                item_indices,
            )
        )
        cum_weights = np.r_[0, weights[order].cumsum()]
        cum_weights = (
            cum_weights[1:]
            - cum_weights[np.searchsorted(item_indices[order], item_indices[order])]
        )
        is_rare = np.empty(len(grams), bool)
        is_rare[order] = cum_weights > min_pair_scores[item_indices[order]] // 2
        self._needed = min_pair_scores - np.bincount(
            item_indices[~is_rare], weights[~is_rare], len(lengths)
        )

        self._numbers = item_indices[is_rare]
        self._gains = gains[is_rare]
        self._worth = weights[is_rare]
        self._grams, self._firsts, self._counts = np.unique(
            grams[is_rare], return_index=True, return_counts=True
        )
        self._filter = _NgramBloomFilter(self._grams)

    def passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the item index, text index and word range of each candidate passage.

        ``words`` concatenates several texts. Text i is ``words[offsets[i]:offsets[i + 1]]``.
        """
        if not self.items:
            return
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for start in range(0, len(words), _WORDS_AT_ONCE):
            chunk = slice(start, start + _WORDS_AT_ONCE + self._reach.max())
            seeds, positions, gains = self._hits(words[chunk], rows[chunk])
            item_indices = self._numbers[seeds]
            positions = positions + start
            max_spans = self._reach[item_indices]
            hit_rows = rows[positions]
            # If a hit is the first of a match, the remaining hits lie between it and its limit.
            limits = np.minimum(positions + max_spans, offsets[hit_rows + 1])
            ends = np.searchsorted(
                item_indices << 32 | positions, item_indices << 32 | limits
            )
            cum_gains = np.r_[0, gains.cumsum()]
            meets_threshold = (
                cum_gains[ends] - cum_gains[:-1] >= self._needed[item_indices]
            )
            anchors = np.flatnonzero(
                meets_threshold & (positions < start + _WORDS_AT_ONCE)
            )
            if not len(anchors):
                continue
            has_gap = np.diff(positions[anchors], prepend=0) > 2 * max_spans[anchors]
            runs = _run_starts(
                item_indices[anchors], hit_rows[anchors], has_gap.cumsum()
            )
            for first, last in zip(
                anchors[runs], anchors[np.r_[runs[1:], len(anchors)] - 1]
            ):
                item_idx = item_indices[first]
                row = hit_rows[first]
                if (
                    self._worth[np.unique(seeds[first : ends[last]])].sum()
                    >= self._needed[item_idx]
                ):
                    yield item_idx, row, max(
                        positions[first] - max_spans[first], offsets[row]
                    ), limits[last]

    def _hits(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each hit's seed index, position and maximum gain, sorted by item and position."""
        grams, positions, _, gains = map(
            np.concatenate, zip(*_iter_word_pairs(words, rows, self._filter))
        )
        gram_idx = np.searchsorted(self._grams, grams).clip(max=len(self._grams) - 1)
        counts = self._counts[gram_idx] * (self._grams[gram_idx] == grams)
        pairs = np.repeat(np.arange(len(grams)), counts)
        seeds = (
            np.arange(len(pairs))
            + (self._firsts[gram_idx] - counts.cumsum() + counts)[pairs]
        )
        order = np.argsort(self._numbers[seeds] << 32 | positions[pairs])
        seeds, pairs = seeds[order], pairs[order]
        return seeds, positions[pairs], np.minimum(gains[pairs], self._gains[seeds])


def _iter_word_pairs(
    words: np.ndarray, text_ids: np.ndarray, wanted: _NgramBloomFilter | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each distance, yield the hashes, positions and gains of word pairs within each text."""
    for distance in range(1, _MAX_SEED_DISTANCE + 1):
        grams = combine_hashes(words[:-distance], words[distance:])
        positions = wanted.find(grams) if wanted else np.arange(len(grams))
        positions = positions[text_ids[positions] == text_ids[positions + distance]]
        gains = np.full(len(positions), MATCH - _MIN_SKIP_PENALTY * (distance - 1))
        yield grams[positions], positions, positions + distance, gains


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.r_[True, changed])


def _frequencies(values: np.ndarray) -> np.ndarray:
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[codes]


def _find_item_matches(texts: DataFrame, index: _SeedIndex) -> DataFrame:
    """Return the score and span of each passage-item alignment that meets the threshold."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch["text"], _BLOCK_BYTES):
                if matches := list(
                    _align_passages(
                        batch["text"][rows].to_pylist(), broadcast_index.value
                    )
                ):
                    row_indices, *columns = map(pa.array, zip(*matches))
                    ids = batch[rows].select(["doc_id", "text_hash"]).take(row_indices)
                    names = [
                        *ids.column_names,
                        "item",
                        "item_words",
                        "score",
                        "span_start",
                        "span",
                    ]
                    yield pa.record_batch([*ids.columns, *columns], names)

    key_schema = texts.select("doc_id", "text_hash").schema.toNullable().toDDL()
    match_schema = (
        "item BIGINT, item_words BIGINT, score BIGINT, span_start BIGINT, span STRING"
    )
    return texts.mapInArrow(align_batches, f"{key_schema}, {match_schema}")


def _align_passages(
    texts: list[str], index: _SeedIndex
) -> Iterator[tuple[int, int, int, int, int, str]]:
    text = " ".join(texts)
    char_offsets = np.cumsum([0, *(len(doc) + 1 for doc in texts)])
    words = Words.of(text)
    word_offsets = np.searchsorted(words.starts, char_offsets)
    for item_idx, row, low, high in index.passages(words.hashes, word_offsets):
        item = index.words[item_idx]
        score, first, end = smith_waterman(item, words.hashes[low:high])
        if score >= index.required[item_idx]:
            start = words.starts[low + first]
            stop = words.ends[low + end - 1]
            yield row, index.items[item_idx], len(item), score, start - char_offsets[
                row
            ], text[start:stop]
