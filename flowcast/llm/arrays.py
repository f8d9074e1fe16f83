"""Views of the Arrow arrays that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``column`` holds at most ``max_bytes`` besides its first value."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
            # Arrow would otherwise hold on to some 100 MB per worker, which counts against the executor's limit.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``values`` in one array, and their offsets in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
