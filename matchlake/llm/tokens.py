"""Exact token counts for every prefix of a text, using a byte-level BPE tokenizer.

Truncating a text can change how its end is tokenized, so prefix token counts cannot be derived
from the offsets of a single encoding. They are computed with dynamic programming instead. A token
sequence is a valid encoding if and only if every adjacent pair re-encodes to the same two tokens.
Each prefix therefore has exactly one possible last token: the one that forms a valid pair with the
last token of the prefix preceding it. Its token count is that shorter prefix's count plus one.
"""

import itertools
import json
import math
import os
import re
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, arrow_udf, expr, left, transform, when
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from matchlake.llm.batches import row_blocks
from matchlake.llm.rows import TEXT, with_struct_fields

# Byte-level BPE splits text into pre-tokens: these contractions, and runs of one character class.
_CONTRACTION = r"'s|'t|'re|'ve|'m|'ll|'d"
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _DIGIT: r"\p{N}+", _SPACE: r"\s+"}
# Unicode has letters, digits and whitespace only in its first four planes.
_NUM_CLASSIFIED_CODE_POINTS = 4 << 16

_BLOCK_BYTES = 1 << 24
_PAIR_CACHE_SIZE = 400_000


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class BytePairs:
    """A byte-level BPE tokenizer definition.

    Attributes:
        merges: The rank of each merge.
        special: Special tokens, which are always encoded as a single token.
        classes: Code point ranges of letters, digits and whitespace, as ``(start, end, class)``.
    """

    merges: dict[tuple[bytes, bytes], int]
    special: tuple[str, ...]
    classes: tuple[tuple[int, int, int], ...]

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairs":
        """Load a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
        unsupported += map(model.get, ("dropout", "ignore_merges"))
        unsupported += map(
            model.get, ("continuing_subword_prefix", "end_of_word_suffix")
        )
        unsupported += (
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        )
        tokenizer_type = (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        # The file stores visible Latin-1 bytes as is and remaps the rest, starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {
            tuple(part.translate(byte_decoder).encode("latin-1") for part in pair): rank
            for rank, pair in enumerate(pairs)
        }
        return cls(
            merges,
            tuple(token["content"] for token in added_tokens),
            tuple(_character_classes()),
        )


def _character_classes() -> Iterator[tuple[int, int, int]]:
    """Yield character class ranges from ``tokenizers``, since they vary by Unicode version."""
    characters = (
        np.arange(_NUM_CLASSIFIED_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        runs = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        )
        yield from ((start, end, char_class) for _, (start, end) in runs)


def count_tokens(docs: DataFrame, tokenizer: BytePairs, limit: int) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and the size of the longest prefix within ``limit`` tokens.

    That prefix is ``left(text, fit_chars)`` and has ``fit_tokens`` tokens. No special tokens are
    added, and each one already in the text counts as one token. Null and empty texts have zero
    tokens. Each row is counted in full and independently, so duplicate rows and empty input need
    no special handling.
    """
    if limit < 0:
        raise ValueError("The limit cannot be negative")

    @arrow_udf(
        "n_tokens BIGINT, over_limit BOOLEAN, fit_chars BIGINT, fit_tokens BIGINT"
    )
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(tokenizer)
        for texts in batches:
            n_tokens, fit_chars, fit_tokens = np.zeros((3, len(texts)), np.int64)
            for row, prefix_counts in enumerate(counter.tables(texts)):
                fit_chars[row] = np.flatnonzero(prefix_counts <= limit)[-1]
                n_tokens[row], fit_tokens[row] = (
                    prefix_counts[-1],
                    prefix_counts[fit_chars[row]],
                )
            yield pa.StructArray.from_arrays(
                [n_tokens, n_tokens > limit, fit_chars, fit_tokens],
                ["n_tokens", "over_limit", "fit_chars", "fit_tokens"],
            )

    return with_struct_fields(docs, count_tokens_udf(expr(TEXT)))


def with_prefix_tokens(docs: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Add ``prefix_tokens``, whose element n is the token count of the first n characters.

    Once persisted, the column can be queried in plain SQL without the tokenizer; see
    :func:`truncate_to_budget`. Null and empty texts get ``[0]``.
    """

    @arrow_udf("ARRAY<INT>")
    def prefix_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(tokenizer)
        for texts in batches:
            yield pa.array(list(counter.tables(texts)), pa.list_(pa.int32()))

    return docs.withColumn("prefix_tokens", prefix_tokens_udf(expr(TEXT)))


def truncate_to_budget(budget: int | Column) -> Column:
    """Return the longest prefix of ``text`` within ``budget`` tokens, using ``prefix_tokens``."""
    valid_lengths = transform(
        "prefix_tokens", lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
    )
    return left("text", array_max(valid_lengths))


class PrefixCounter:
    """Computes prefix token counts in batches, evaluating each distinct pre-token prefix once."""

    def __init__(self, tokenizer: BytePairs):
        self._may_follow = _TokenPairValidator(tokenizer.merges)
        self._tokens = {
            *map(b"".join, tokenizer.merges),
            *(bytes([byte]) for byte in range(256)),
        }
        longest_first = sorted(tokenizer.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for start, end, char_class in tokenizer.classes:
            self._kinds[start:end] = char_class

    def tables(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """For each text, yield the token counts of ``text[:n]`` for n from 0 to its length."""
        for rows in row_blocks(texts, _BLOCK_BYTES):
            segments, layouts = [], []
            for text in texts[rows].to_pylist():
                # A special token is treated as ordinary text until its last character.
                special_spans = [match.span() for match in self._special.finditer(text)]
                bounds = [0, *(end for _, end in special_spans), len(text) + 1]
                segments += (
                    text[start : end - 1] for start, end in itertools.pairwise(bounds)
                )
                layouts.append((len(text), special_spans))
            segment_counts = self._ordinary(segments)
            for length, special_spans in layouts:
                counts, start = np.zeros(length + 1, np.int32), 0
                for special_start, end in special_spans:
                    counts[start:end] = counts[start] + next(segment_counts)
                    counts[end], start = counts[special_start] + 1, end
                counts[start:] = counts[start] + next(segment_counts)
                yield counts

    def _ordinary(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield prefix token counts for texts that contain no special tokens."""
        data = bytearray()
        byte_starts = []
        tail_spans_by_text = []
        for text in texts:
            encoded, (char_starts, tail_spans) = text.encode(), self._split(text)
            byte_starts.append(_character_offsets(encoded)[char_starts] + len(data))
            tail_spans_by_text.append(tail_spans)
            data += encoded
        offsets = np.concatenate([*byte_starts, [len(data)]], dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        deltas = self._steps(
            pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        )
        tails = [
            text[a:b]
            for text, spans in zip(texts, tail_spans_by_text)
            for a, b in spans
        ]
        tail_counts = map(sum, self._steps(pa.array(tails, pa.binary())).to_pylist())

        flat_deltas, pos = deltas.values.to_numpy(), 0
        for text, spans in zip(texts, tail_spans_by_text):
            char_offsets = _character_offsets(text.encode())
            counts = np.append(0, flat_deltas[pos : pos + char_offsets[-1]]).cumsum()[
                char_offsets
            ]
            for start, end in spans:
                counts[end] = counts[start] + next(tail_counts)
            pos += char_offsets[-1]
            yield counts

    def _split(self, text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return pre-token start offsets, and spans that are pre-tokens only at a prefix's end."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        char_classes = self._kinds.take(code_points)
        is_start = np.ones(len(text) + 1, bool)
        is_start[1:-1] = char_classes[1:] != char_classes[:-1]
        # Split the last character off non-trailing whitespace; a space joins the next pre-token.
        last_spaces = np.flatnonzero((char_classes[:-1] == _SPACE) & is_start[1:-1])
        splits = last_spaces[~is_start[last_spaces]]
        tail_spans = []
        if len(splits):
            run_starts = np.flatnonzero(is_start)
            tail_spans += zip(
                run_starts[np.searchsorted(run_starts, splits) - 1].tolist(),
                (splits + 1).tolist(),
            )
        is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
            last_spaces
        ] != ord(" ")
        for match in re.finditer(_CONTRACTION, text):
            start, end = match.span()
            if is_start[start]:
                is_start[start + 1], is_start[end] = False, True
                # Without its last letter, a three-character contraction becomes two pre-tokens.
                tail_spans += [(start + 1, start + 2)] if end - start > 2 else []
        return np.flatnonzero(is_start[:-1]), tail_spans

    def _steps(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Return the change in token count at each byte of each pre-token."""
        encoded = pretokens.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        vocab = self._tokens
        is_valid_pair = self._may_follow
        # Iterate in sorted order to reuse the previous pre-token's results for the common prefix.
        previous = b""
        last_tokens = [b""]
        counts = [0]
        deltas = array("h")
        all_deltas, offsets = array("h"), [0]
        for pretoken in encoded.dictionary.take(order).to_numpy(zero_copy_only=False):
            prefix_len = _common_prefix_length(previous, pretoken)
            previous = pretoken
            del (
                last_tokens[prefix_len + 1 :],
                counts[prefix_len + 1 :],
                deltas[prefix_len:],
            )
            for end in range(prefix_len + 1, len(pretoken) + 1):
                start = end - 1
                token = pretoken[start:end]
                while start and not (
                    token in vocab and is_valid_pair[last_tokens[start], token]
                ):
                    start -= 1
                    token = pretoken[start:end]
                last_tokens.append(token)
                counts.append(counts[start] + 1)
                deltas.append(counts[end] - counts[end - 1])
            all_deltas += deltas
            offsets.append(len(all_deltas))
        sorted_deltas = pa.ListArray.from_arrays(
            offsets, np.frombuffer(all_deltas, np.int16)
        )
        return sorted_deltas.take(np.argsort(order)).take(encoded.indices)


class _TokenPairValidator(dict):
    """Caches whether BPE-encoding the concatenated bytes of two tokens returns the same pair."""

    def __init__(self, merges: dict[tuple[bytes, bytes], int]):
        super().__init__()
        self._merges = merges

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = pair not in self._merges and self._merged(b"".join(pair)) == list(
            pair
        )
        return self[pair]

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            ranks = [
                self._merges.get(pair, math.inf) for pair in itertools.pairwise(parts)
            ]
            if (min_rank := min(ranks, default=math.inf)) == math.inf:
                return parts
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _character_offsets(data: bytes) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the total byte length."""
    return np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length], "big") ^ int.from_bytes(b[:length], "big")
    return length - (diff_bits.bit_length() + 7) // 8
