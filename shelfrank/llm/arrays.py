"""NumPy helpers for ragged arrays, represented as flat values plus Arrow-style ``offsets`` that delimit segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def runs(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1`` for each start and count."""
    offsets = offsets_from_counts(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each segment with a binary ufunc. Empty segments reduce to 0."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split the elements into consecutive slices. A slice can exceed ``max_weight`` only with its last element."""
    slice_ids = offsets_from_counts(weights)[:-1] // max_weight
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the given pairs in place (union-find). ``roots`` maps each element to the smallest member of its set."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment as raw bytes, which Spark transfers much faster than an array column."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string array into flat values and offsets. Nulls become empty segments."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    itemsize = np.dtype(dtype).itemsize
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype),
        (offsets - offsets[0]) // itemsize,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group offsets."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.flatnonzero(np.diff(pending[key].to_numpy())) + 1
        if len(starts):
            yield pending[: starts[-1]], np.concatenate([[0], starts])
            pending = pending[starts[-1] :]
    if pending is not None and len(pending):
        yield pending, np.array([0, len(pending)])


def rebatch_groups_by_size(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like :func:`rebatch_by_group`, but limit each batch to about ``target_bytes`` of a binary or string ``column``."""
    for batch, offsets in rebatch_by_group(batches, key):
        for chunk in slices_by_weight(
            np.diff(from_binary(batch[column])[1][offsets]), target_bytes
        ):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            yield batch[
                chunk_offsets[0] : chunk_offsets[-1]
            ], chunk_offsets - chunk_offsets[0]
