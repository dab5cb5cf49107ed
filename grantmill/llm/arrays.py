"""NumPy helpers for vectorised processing of text batches within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value with SplitMix64. The mapping is bijective, so there are no collisions."""
    hashes = values + GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def batches_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into one or more slices, each with total weight below `limit` excluding its last element."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(weights)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
    )


def slices_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string array into slices of about `target_bytes` bytes. Individual strings are never split."""
    return batches_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat UTF-8 bytes and offsets, wrapping each string in `before` and `after`. Nulls count as empty."""
    prefix, suffix, empty = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    wrapped = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()).fill_null(empty), suffix, empty
    )
    offsets = sizes_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def pack_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack flattened numeric lists into one binary value per list, which Spark transfers as opaque bytes."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_values(packed_lists: pa.ChunkedArray, dtype: type[np.number]) -> np.ndarray:
    """Unpack binary values produced by `pack_lists` into one flat array."""
    return text_bytes(packed_lists.combine_chunks())[0].view(dtype)


def count_flags_per_list(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags in each list delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
