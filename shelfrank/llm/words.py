"""Split and hash batches of text into words, lines and shingles without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.arrays import (
    offsets_from_counts,
    from_binary,
    splitmix64,
    segment_ids,
    reduce_segments,
    slices_by_weight,
    runs,
)

CHUNK_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks[Batch](
    batches: Iterable[Batch], target_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[Batch]:
    """Slice text arrays, or batches with a text ``column``, into chunks of about ``target_bytes``, keeping texts whole."""
    # Python workers are reused, and Arrow's memory pool would otherwise retain memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        texts = batch[column] if isinstance(batch, pa.RecordBatch) else batch
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, target_bytes)
        )


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the concatenated texts, each followed by a newline, with their offsets in ``text_bounds``.
    ``starts`` and ``ends`` are each word's byte offsets into ``data``, and ``bounds`` groups the words by text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.binary())
        self.data, self.text_bounds = from_binary(
            pc.binary_join_element_wise(texts.fill_null(b""), b"", b"\n")
        )
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        transitions = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = transitions[0::2].copy()
        self.ends = transitions[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                (blocks[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
                + remaining.view(np.uint64) * _HASH_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * runs(1, extra_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] = splitmix64(
            hashes[long_words]
            + reduce_segments(np.add, tail_hashes, offsets_from_counts(extra_blocks))
        )
        return hashes

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds that group words by line and the bounds that group lines by text."""
        line_starts = np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])
        return np.searchsorted(self.starts, line_starts), np.searchsorted(
            line_starts, self.text_bounds
        )

    def passages(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's first word index and word count, and the bounds that group passages by text.

        Passage ``2 * n + 1`` is line n. Passage ``2 * n`` is the maximal run of lines under ``min_words`` words
        starting at line n; it is empty if no run starts there or the run totals fewer than ``min_words`` words.
        Blank lines do not end a run.
        """
        line_bounds, lines_by_text = self.lines()
        lengths = np.zeros((len(line_bounds) - 1, 2), np.int64)
        lengths[:, 1] = np.diff(line_bounds)
        non_blank = np.flatnonzero(lengths[:, 1])
        is_long = lengths[non_blank, 1] >= min_words
        run_starts = np.flatnonzero(
            is_long
            | np.roll(is_long, 1)
            | (np.diff(segment_ids(lines_by_text)[non_blank], prepend=-1) > 0)
        )
        run_lengths = np.diff(
            line_bounds[non_blank[run_starts]], append=line_bounds[-1]
        )
        lengths[non_blank[run_starts], 0] = np.where(
            is_long[run_starts] | (run_lengths < min_words), 0, run_lengths
        )
        return np.repeat(line_bounds[:-1], 2), lengths.ravel(), 2 * lines_by_text


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words, ignoring text boundaries."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    combined = half_hashes[:-shift] * _HASH_MULTIPLIER + half_hashes[shift:]
    combined ^= combined >> 29
    return combined


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of ``width``-word windows that fit within a segment, and their per-segment bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return runs(bounds[:-1], counts), offsets_from_counts(counts)


def shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's shingle hashes and their bounds. A non-empty segment under ``width`` words yields one shingle."""
    if width == 1:
        return hashes, bounds
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingle_bounds = offsets_from_counts(counts)
    shingle_hashes = window_hashes(np.pad(hashes, (0, width)), width)[
        runs(bounds[:-1], counts)
    ]
    short_segments = np.flatnonzero((lengths > 0) & (lengths < width))
    positional_hashes = splitmix64(
        hashes[runs(bounds[short_segments], lengths[short_segments])]
        + runs(0, lengths[short_segments]).view(np.uint64)
    )
    shingle_hashes[shingle_bounds[short_segments]] = reduce_segments(
        np.add, positional_hashes, offsets_from_counts(lengths[short_segments])
    )
    return shingle_hashes, shingle_bounds
