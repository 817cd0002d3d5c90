"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `limit`. An oversized entry gets its own slice."""
    offsets = offsets_from_sizes(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch records sorted by an integer key so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_starts(batch[key].to_numpy())[-1])
        if last_group_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def release_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise hold while idle."""
    pa.default_memory_pool().release_unused()
