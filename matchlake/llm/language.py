"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded using
the longest known preceding context. If the byte was never seen after that context, the model
escapes to the next shorter one and excludes the bytes already ruled out. Escape probabilities use
method C (Moffat, 1990). The models are static, so a text has one exact code length per language,
and the language with the shortest code length is predicted.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from matchlake.functions.columns import aliased_columns
from matchlake.llm.batches import batch_by_size
from matchlake.llm.rows import (
    TEXT,
    prefix_input_columns,
    restore_input_columns,
    with_struct_fields,
)
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.scratch import materialize

UNDETERMINED = "und"

# An n-gram packs a byte and its context into a BIGINT, with the byte in the lowest bits.
_MAX_ORDER = 6
# Pads the context at the start of a text. 0xFF never occurs in valid UTF-8.
_START_PADDING = b"\xff" * 7
_BYTE_VALUES = 256
_BLOCK_BYTES = 1 << 20


class _ContextLevel(NamedTuple):
    """Code lengths of the known n-grams and context escapes for one context length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from ``depth``, ``gram`` and ``n`` columns."""

    def __init__(self, counts: pa.Table):
        self._levels: list[_ContextLevel] = []
        # The empty context backs off to a uniform distribution over bytes.
        parent_grams = np.arange(_BYTE_VALUES)
        parent_counts = np.ones(_BYTE_VALUES)
        parent_totals = np.full(_BYTE_VALUES, _BYTE_VALUES)
        for depth in range(pc.max(counts["depth"]).as_py() + 1):
            level = counts.filter(pc.equal(counts["depth"], depth)).sort_by("gram")
            grams = level["gram"].to_numpy()
            gram_counts = level["n"].to_numpy()
            contexts, starts, num_symbols = np.unique(
                grams >> 8, return_index=True, return_counts=True
            )
            totals = np.add.reduceat(gram_counts, starts) + num_symbols
            # Any byte seen after a context is also seen after its suffix, so exclusion scales all
            # probabilities in the suffix by the same factor, which is included in the escape cost.
            suffixes = np.searchsorted(
                parent_grams, grams & _ngram_mask(max(depth - 1, 0))
            )
            excluded = np.add.reduceat(parent_counts[suffixes], starts)
            suffix_totals = parent_totals[suffixes[starts]]
            escape_bits = np.log2(
                totals / num_symbols * (suffix_totals - excluded) / suffix_totals
            )
            parent_grams = grams
            parent_counts = gram_counts
            parent_totals = np.repeat(totals, num_symbols)
            gram_bits = np.log2(parent_totals / gram_counts)
            self._levels.append(_ContextLevel(grams, gram_bits, contexts, escape_bits))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte given its context."""
        bits = np.full(len(grams), 8.0)
        for depth, level in enumerate(self._levels):
            suffixes = grams & _ngram_mask(depth)
            bits += _lookup_sorted(
                level.contexts, level.escape_bits, suffixes >> 8, 0.0
            )
            bits = _lookup_sorted(level.grams, level.gram_bits, suffixes, bits)
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, starts, grams in _iter_ngram_blocks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(int)
            for column, tree in enumerate(self.trees.values()):
                chunk_bits = np.add.reduceat(tree.bits(distinct)[codes], starts)
                np.add.at(bits[:, column], rows, chunk_bits)
        return bits


def train_language_models(
    docs: DataFrame, order: int = 3, max_grams: int = 4_000_000
) -> LanguageModels:
    """Train one PPM model per ``lang`` by counting the byte n-grams in ``text``.

    Rows without a label or text are ignored. Duplicate rows are counted each time they occur.

    Args:
        docs: Labelled training documents.
        order: Maximum context length in bytes.
        max_grams: Maximum number of entries across all trees, which bounds the model size sent to
            tasks. If it is exceeded, the rarest contexts are pruned from the largest trees, which
            changes the code lengths and emits a warning.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                blocks = _iter_ngram_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                block_counts = (
                    np.unique(grams, return_counts=True) for _, _, grams in blocks
                )
                for group in batch_by_size(
                    block_counts, _BLOCK_BYTES, size=lambda x: len(x[0])
                ):
                    grams, counts = map(np.concatenate, zip(*group))
                    distinct, codes = np.unique(grams, return_inverse=True)
                    sums = np.bincount(codes, counts).astype(np.int64)
                    langs = pa.repeat(lang, len(sums))
                    yield pa.record_batch({"lang": langs, "gram": distinct, "n": sums})

    labelled_df = docs.filter("lang IS NOT NULL")
    suffix = "gram & (shiftleft(1L, 8 * depth + 8) - 1)"
    # A context is at least as frequent as its extensions, so pruning by tier leaves a valid tree.
    tier = "int(4 * log2(sum(n) OVER (PARTITION BY lang, depth, shiftright(gram, 8))))"
    counts_df = materialize(
        labelled_df.select(
            *aliased_columns(lang="string(lang)", text=f"binary({TEXT})")
        )
        .mapInArrow(count_ngrams, "lang STRING, gram BIGINT, n BIGINT")
        .groupBy("lang", "gram")
        .agg(*aliased_columns(n="sum(n)"))
        .select("*", *aliased_columns(depth=f"explode(sequence(0, {order}))"))
        .groupBy("lang", "depth", *aliased_columns(gram=suffix))
        .agg(*aliased_columns(n="sum(n)"))
        .select("*", *aliased_columns(tier=f"if(depth = 0, {4 * 64}, {tier})"))
    )
    pruned = _prune_contexts(counts_df, max_grams).toArrow()
    languages = sorted(pruned["lang"].unique().to_pylist())
    trees = {
        lang: ContextTree(pruned.filter(pc.equal(pruned["lang"], lang)))
        for lang in languages
    }
    return LanguageModels(order, trees)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns based only on the full ``text``.

    ``score`` is the predicted language's posterior probability under a uniform prior, and
    ``bits_per_byte`` is its code length per byte. Ties are broken by language name. Null texts and
    texts without letters get ``und``, a score of 0 and a null code length, as do all texts if no
    language was trained. Rows are classified independently, so duplicates and empty input need no
    special handling.
    """
    languages = list(models.trees)

    @arrow_udf("lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE")
    def identify(texts: pa.Array) -> pa.Array:
        bits = models.code_lengths(texts)
        sizes = pc.binary_length(texts).to_numpy()
        min_bits, has_text = bits.min(axis=1), sizes > 0
        predictions = np.where(has_text, bits.argmin(axis=1), len(languages))
        columns = {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(predictions),
            "score": has_text / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(min_bits / np.maximum(sizes, 1), mask=~has_text),
        }
        return pa.record_batch(columns).to_struct_array()

    if not languages:
        default_cols = aliased_columns(
            lang_pred=f"'{UNDETERMINED}'", score="0D", bits_per_byte="double(NULL)"
        )
        return with_struct_fields(docs, struct(*default_cols))
    return with_struct_fields(
        docs, identify(expr(rf"binary(if(text RLIKE r'\pL', {TEXT}, ''))"))
    )


def filter_by_language_confidence(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the input rows, unchanged, that are confidently classified as a trained language.

    A row is dropped if it is ``und``, its score is below ``min_score``, or its code length exceeds
    ``max_bits_per_byte``. The default limit drops texts that the best model cannot compress at all.
    """
    scored_df = identify_language(prefix_input_columns(docs, text="text"), models)
    return restore_input_columns(
        scored_df.filter(
            f"score >= {min_score} AND bits_per_byte <= {max_bits_per_byte}"
        )
    )


def _prune_contexts(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent context tiers, up to ``max_grams`` entries in total."""
    tiers_df = counts.groupBy("lang", "tier").agg(*aliased_columns(grams="count(*)"))
    num_langs = counts.filter("depth = 0").select("lang").distinct().count()
    if num_langs * _BYTE_VALUES > max_grams:
        raise ValueError(
            f"{num_langs} languages need a max_grams of {num_langs * _BYTE_VALUES}"
        )
    if (total := counts.count()) <= max_grams:
        return counts.drop("tier")
    warnings.warn(
        f"Rare contexts are pruned; whole trees need max_grams of {total}", stacklevel=3
    )

    # Allocate tiers by cumulative tree size, so budget unused by small trees goes to larger ones.
    running_total = aliased_columns(
        filled="sum(grams) OVER (PARTITION BY lang ORDER BY tier DESC)"
    )
    budget = max_grams
    min_tiers = {}
    capped_langs = set()
    for lang, tier, grams, _ in (
        tiers_df.select("*", *running_total).orderBy("filled", "lang").collect()
    ):
        if grams > budget:
            capped_langs.add(lang)
        if lang not in capped_langs:
            budget, min_tiers[lang] = budget - grams, tier
    min_tiers_df = counts.sparkSession.createDataFrame(
        list(min_tiers.items()), "lang STRING, lowest INT"
    )
    return (
        null_safe_lookup_join(counts, min_tiers_df, ["lang"])
        .filter("tier >= lowest")
        .drop("tier", "lowest")
    )


def _iter_ngram_blocks(
    texts: pa.BinaryArray, order: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams, one per byte, with each text chunk's row index and start offset."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for row, text in enumerate(texts):
            content = text.as_py()
            # Overlapping big-endian int64 windows: element i holds the 8 bytes ending at byte i.
            windows = np.ndarray(
                len(content), ">i8", _START_PADDING + content, strides=1
            )
            for start in range(0, len(content), _BLOCK_BYTES):
                yield row, windows[start : start + _BLOCK_BYTES]

    for block in batch_by_size(
        iter_chunks(), _BLOCK_BYTES, size=lambda chunk: len(chunk[1])
    ):
        rows, windows = zip(*block)
        starts = np.cumsum([0, *map(len, windows[:-1])])
        yield list(rows), starts, np.concatenate(windows, dtype=np.int64) & _ngram_mask(
            order
        )


def _ngram_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    wanted: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    indices = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], default)
