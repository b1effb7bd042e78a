"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to ``limit`` at most; a larger row stands alone."""
    reached = offsets(sizes)
    start = 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(reached, reached[start] + limit, side="right")) - 1
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these sizes are laid end to end, and where all end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... counted anew for each run of the given sizes."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum over each run of rows; zero for an empty run."""
    sums = np.zeros(
        (len(sizes), *values.shape[1:]), dtype=np.result_type(values, np.int32)
    )
    filled = sizes > 0
    sums[filled] = np.add.reduceat(
        values, offsets(sizes)[:-1][filled], dtype=sums.dtype
    )
    return sums


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of an array of texts without nulls, end to end."""
    _, bounds, data = texts.cast(pa.binary()).buffers()
    first, last = np.frombuffer(bounds, np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte offsets, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
