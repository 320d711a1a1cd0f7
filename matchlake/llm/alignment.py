"""Tokenization of text into word hashes, and local alignment of the resulting sequences."""

import re
import unicodedata
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

# Per-word alignment scoring: match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_SEPARATOR, _LETTER, _WHOLE_WORD = range(3)
# Tokenizing uses about 40 bytes per character, so long texts are split into chunks at whitespace.
_CHARS_PER_BATCH = 1 << 19
_SPACE = re.compile(r"\s")


class Words(NamedTuple):
    """A tokenized text: each word's hash and its start and end character offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> "Words":
        """Tokenize text into case-insensitive alphanumeric runs and single wide characters."""
        chunks, start = [], 0
        while not chunks or start < len(text):
            space = _SPACE.search(text, start + _CHARS_PER_BATCH)
            end = space.start() if space else len(text)
            hashes, starts, ends = cls._of_piece(text[start:end])
            chunks.append((hashes, starts + start, ends + start))
            start = end
        return cls(*map(np.concatenate, zip(*chunks)))

    @classmethod
    def _of_piece(cls, text: str) -> "Words":
        codepoints = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        counts = np.bincount(codepoints)
        type_lookup = np.zeros(len(counts), np.uint8)
        hash_lookup = np.zeros(len(counts), np.uint64)
        for codepoint in np.flatnonzero(counts).tolist():
            type_lookup[codepoint], hash_lookup[codepoint] = _classify_character(
                chr(codepoint)
            )

        char_types = type_lookup[codepoints]
        is_boundary = (char_types[:-1] != _LETTER) | (char_types[1:] != _LETTER)
        starts = np.flatnonzero(is_boundary & (char_types[1:] != _SEPARATOR))
        ends = np.flatnonzero(is_boundary & (char_types[:-1] != _SEPARATOR))
        # Compute polynomial hash terms over the whole text. Dividing each word's sum by its first
        # power makes the hash independent of the word's position.
        terms = hash_lookup[codepoints[1:]] * _powers(_HASH_BASE, len(codepoints) - 1)
        hashes = (
            np.add.reduceat(terms, starts)
            * _powers(_HASH_BASE_INVERSE, len(terms))[starts]
        )
        return cls(hashes, starts, ends)

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of each word n-gram."""
        count = max(len(self.hashes) - n + 1, 0)
        return combine_hashes(
            *(self.hashes[offset : offset + count] for offset in range(n))
        )


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash columns into one signed, order-sensitive hash per row."""
    result = np.zeros(len(hashes[0]), np.uint64)
    for column in hashes:
        result += column
        result *= np.uint64(_HASH_BASE)
        result ^= result >> np.uint64(32)
    return result.view(np.int64)


class Alignment(NamedTuple):
    """An alignment's score and the span of passage words it covers."""

    score: int
    first: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of two sequences using linear memory."""
    score, query_end, end = _best_cell(query, passage)
    # Align backwards from the best cell to find the start without a traceback matrix.
    length = _best_cell(query[:query_end][::-1], passage[:end][::-1])[2]
    return Alignment(score, end - length, end)


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and the row and column where it first occurs."""
    scores = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(scores))
    best = 0, 0, 0
    for row, word in enumerate(query, start=1):
        diagonal = scores[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] - GAP), 0)
        # Adding the gap penalties back reduces horizontal gaps to a running maximum.
        scores = np.maximum.accumulate(scores + gap_penalties) - gap_penalties
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = int(scores[column]), row, column
    return best


def _classify_character(character: str) -> tuple[int, int]:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR, 0
    normalized = unicodedata.normalize("NFKC", character).casefold()
    # Chinese and Japanese have no spaces between words, so each wide character is its own token.
    char_type = (
        _WHOLE_WORD if unicodedata.east_asian_width(normalized[0]) == "W" else _LETTER
    )
    return char_type, xxh64_intdigest(normalized.encode())


def _powers(base: int, count: int) -> np.ndarray:
    return np.broadcast_to(np.uint64(base), count).cumprod()
