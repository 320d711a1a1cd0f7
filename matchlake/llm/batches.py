"""Helpers for processing Arrow batches in chunks of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")


def row_blocks(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices, each covering about ``block_bytes`` of non-null values."""
    if len(values):
        end_offsets = np.cumsum(pc.binary_length(values).to_numpy() + 1, dtype=np.int64)
        split_points = (
            np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
        ).tolist()
        yield from itertools.starmap(
            slice, itertools.pairwise([0, *split_points, len(values)])
        )


def batch_by_size(
    items: Iterable[Item], target_size: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets. The last offset must be ``len(values)``."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums
