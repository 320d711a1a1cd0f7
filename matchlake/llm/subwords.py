"""Encode texts as packed subword ids using the merge ranks of a published BPE vocabulary."""

import base64
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from matchlake.llm.words import WordBlock, WordReader

ID_TYPE = np.dtype("<u2")
ID_COUNT = 1 << 16
# Special token ids: BOUNDARY marks the start and end of a text, and PADDING fills its last window.
BOUNDARY, PADDING = ID_COUNT - 2, ID_COUNT - 1

# Words are encoded with their leading space. Very long words are chunked to keep encoding linear.
_WORD_PATTERN = " ?[^ ]{1,48}"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load the subword-to-id mapping from a ``.tiktoken`` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(subword): int(rank) for subword, rank in lines}
    if max(ranks.values()) >= BOUNDARY:
        raise ValueError(f"{path} has more than {BOUNDARY} ids")
    return ranks


def subword_reader(ranks: dict[bytes, int]) -> WordReader:
    """Return a reader that encodes ASCII-lowercased words as subword ids packed into BINARY."""

    def create_block_encoder() -> Callable[[WordBlock], pa.Array]:
        encoder = tiktoken.Encoding(
            "bpe", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        starts_word = np.zeros(ID_COUNT, bool)
        starts_word[
            [rank for subword, rank in ranks.items() if subword.startswith(b" ")]
        ] = True
        return partial(_encode_block, encoder=encoder, starts_word=starts_word)

    return WordReader("BINARY", create_block_encoder)


def _encode_block(
    block: WordBlock, encoder: tiktoken.Encoding, starts_word: np.ndarray
) -> pa.Array:
    """Encode each distinct word once, then assemble each text's ids from the encoded words."""
    words = pa.concat_arrays([pa.array([""]), block.distinct])
    [joined] = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    ids = encoder.encode_to_numpy(str(joined.as_buffer(), "utf-8", "replace"))
    word_offsets = np.append(np.flatnonzero(starts_word[ids]), len(ids))
    encoded_words = pa.ListArray.from_arrays(word_offsets, ids.astype(ID_TYPE)).take(
        block.codes
    )
    byte_offsets = encoded_words.offsets.to_numpy()[block.offsets] * ID_TYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(encoded_words.values.to_numpy()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
