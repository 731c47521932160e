"""Arrow and NumPy helpers that keep per-task memory usage bounded."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost exceeds `budget` by at most one element."""
    if len(costs):
        chunk_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(costs)]
        yield from map(slice, boundaries, boundaries[1:])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches to about `target_bytes` of `column` each. Individual values are never split."""
    for batch in batches:
        for chunk in slice_by_budget(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[chunk]
    # Arrow's pool retains freed memory. Release it so that an idle worker does not tie up executor memory.
    pa.default_memory_pool().release_unused()


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' contiguous bytes, and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from data and offset buffers without copying."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return build_list_array(lists.offsets.to_numpy()[offsets], lists.values)
