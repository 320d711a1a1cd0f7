"""Split texts into words in a single pass shared by any number of readers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from matchlake.llm.batches import row_blocks
from matchlake.llm.rows import RAW_TEXT, with_struct_fields

_BLOCK_BYTES = 1 << 24


class WordBlock(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordBlock":
        """Lowercase the ASCII letters of non-null texts and split on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        # Skip empty texts, since splitting one would produce a single empty word.
        has_words = pc.binary_length(trimmed).to_numpy() > 0
        words = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts) + 1, np.int64)
        counts[1:][has_words] = pc.list_value_length(words).to_numpy()
        encoded = words.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts.cumsum())


def iter_word_blocks(texts: pa.Array) -> Iterator[WordBlock]:
    """Yield the words of a batch of non-null texts in blocks of bounded size."""
    return (WordBlock.of(texts[rows]) for rows in row_blocks(texts, _BLOCK_BYTES))


class WordReader(NamedTuple):
    """Computes a column of SQL type ``kind`` from word blocks.

    Each task calls ``start`` to create the function that is applied to each block.
    """

    kind: str
    start: Callable[[], Callable[[WordBlock], pa.Array]]


def read_words(docs: DataFrame, **readers: WordReader) -> DataFrame:
    """Add one column per reader in a single pass over ``text``. Null texts have no words."""

    @arrow_udf(", ".join(f"{name} {reader.kind}" for name, reader in readers.items()))
    def read_words_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader_fns = [reader.start() for reader in readers.values()]
        for texts in batches:
            results = (
                [fn(block) for fn in reader_fns] for block in iter_word_blocks(texts)
            )
            yield pa.concat_arrays(
                [pa.StructArray.from_arrays(cols, list(readers)) for cols in results]
            )

    return with_struct_fields(docs, read_words_udf(expr(RAW_TEXT)))
