"""Convert texts to sets of hashed shingles, ordered by ascending frequency, and compute their signatures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.sql import over
from shelfrank.llm.arrays import (
    offsets_from_counts,
    distinct_per_segment,
    splitmix64,
    segment_ids,
    reduce_segments,
    runs,
)
from shelfrank.llm.corpus import LINE_BITS, checkpoint, select_keyed_texts
from shelfrank.llm.similarity.crowds import assign_blocks, find_hot_keys, sample_units
from shelfrank.llm.words import TokenizedTexts, iter_chunks, shingles
from shelfrank.operators.columns import estimated_bytes, select_columns

LEVELS_PER_DOUBLING = 8
_LEVEL_BITS = 8
_COUNTERS_PER_ROW = 1 << 12
_MAX_COUNTERS = 1 << 23
_BYTES_PER_COUNTER = 128

# A large set's sketch is too saturated to prune many pairs, so two large sets must share several keys instead.
_ELEMENTS_PER_VOTE = 64

DescribeFn = Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]]
"""Builds operator-specific signature columns from the sorted elements and offsets of a batch of sets."""


@dataclass(frozen=True)
class SimilarityConfig:
    """Two units are similar if their sets of ``width``-word shingles have a Jaccard index of ``threshold`` or more.

    A unit is a line if ``by_line`` is set, otherwise a whole text. ``lower`` lowercases A-Z first.
    With ``passage_words``, the units are :meth:`TokenizedTexts.passages`: lines, and runs of lines under that length.
    A run never matches a single line under that length, because the line could be part of the run itself.
    """

    width: int
    threshold: float
    by_line: bool
    lower: bool = True
    passage_words: int = 0

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0.5 and at most 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def units(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unit's first word index and word count, and the offsets that group units by text."""
        if self.passage_words:
            return tokens.passages(self.passage_words)
        offsets, text_offsets = (
            tokens.lines()
            if self.by_line
            else (tokens.bounds, np.arange(len(tokens.bounds)))
        )
        return offsets[:-1], np.diff(offsets), text_offsets

    def is_run(self, part: np.ndarray) -> np.ndarray:
        """Return a mask of the ``part`` IDs that refer to runs of lines."""
        return (part >> LINE_BITS & 1 == 0) & (self.passage_words > 0)

    def needed_overlap(self, joint_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets whose sizes sum to ``joint_size`` to be similar."""
        numerator, denominator = self.ratio
        return -(-joint_size * numerator // (numerator + denominator))

    def largest_partner(self, size: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can be similar to one of ``size``, given ``max_overlap``."""
        numerator, denominator = self.ratio
        return max_overlap * (numerator + denominator) // numerator - size

    def prefixes(
        self, elements: np.ndarray, offsets: np.ndarray, least_shared: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set prefixes long enough for any similar set to share :func:`votes` or ``least_shared`` elements."""
        numerator, denominator = self.ratio
        sizes = np.diff(offsets)
        max_unshared = sizes * (denominator - numerator) // denominator
        lengths = np.minimum(
            sizes, max_unshared + np.maximum(votes(sizes), least_shared)
        )
        return elements[runs(offsets[:-1], lengths)], offsets_from_counts(lengths)


def votes(sizes: np.ndarray) -> np.ndarray:
    """Return how many prefix elements a set must share with an equal or larger set to become a candidate."""
    return np.maximum(sizes // _ELEMENTS_PER_VOTE, 1)


def compute_frequency_levels(
    docs_df: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the log-scaled shingle frequency of each hash bucket across all documents.

    The table uses one byte per bucket and at most 8 MiB. Colliding shingles share a count, which
    can slow a join down but never changes its result: any fixed element order is correct.
    """
    texts_df = select_keyed_texts(docs_df).select("text")
    target_counters = min(
        max(estimated_bytes(texts_df) // _BYTES_PER_COUNTER, _COUNTERS_PER_ROW),
        _MAX_COUNTERS,
    )
    num_buckets = 1 << (target_counters - 1).bit_length()

    def to_record_batch(row_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        packed = [row.astype(np.float32).tobytes() for row in counts]
        return pa.record_batch(
            {
                "number": pa.array(row_ids, pa.int32()),
                "counts": pa.array(packed, pa.binary()),
            }
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.uint32)
        for chunk in iter_chunks(batches):
            tokens = TokenizedTexts(chunk["text"], similarity.lower)
            offsets = tokens.lines()[0] if similarity.by_line else tokens.bounds
            np.add.at(
                counts,
                _hash_buckets(
                    shingles(tokens.hashes, offsets, similarity.width)[0], num_buckets
                ),
                np.uint32(1),
            )
        table = counts.reshape(-1, _COUNTERS_PER_ROW)
        for row_ids in np.array_split(np.flatnonzero(table.any(axis=1)), 16):
            yield to_record_batch(row_ids, table[row_ids])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row_id, counts in zip(batch["number"].to_pylist(), batch["counts"]):
                total = totals.setdefault(row_id, np.zeros(_COUNTERS_PER_ROW))
                total += np.frombuffer(counts.as_buffer(), np.float32)
        for row_id, total in totals.items():
            levels = np.minimum(
                LEVELS_PER_DOUBLING * np.log2(1 + total), 2**_LEVEL_BITS - 1
            ).astype(np.uint8)
            yield pa.record_batch(
                {"number": pa.array([row_id], pa.int32()), "levels": [levels.tobytes()]}
            )

    partial_counts_df = texts_df.mapInArrow(count_shingles, "number int, counts binary")
    levels = np.zeros((num_buckets // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.uint8)
    for row_id, packed in (
        partial_counts_df.repartition("number")
        .mapInArrow(merge_counts, "number int, levels binary")
        .collect()
    ):
        levels[row_id] = np.frombuffer(packed, np.uint8)
    return levels.ravel()


def _hash_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> _LEVEL_BITS) & np.uint64(num_buckets - 1)).view(np.int64)


def get_frequency_level(elements: np.ndarray) -> np.ndarray:
    """Return the frequency level stored in the high bits of each element."""
    return elements.view(np.uint64) >> (64 - _LEVEL_BITS)


def build_distinct_sets(
    docs_df: DataFrame,
    similarity: SimilarityConfig,
    describe_fn: DescribeFn,
    signature_schema: str,
    levels: np.ndarray | None = None,
) -> DataFrame:
    """Return one row per unit with at least one word, including the signature columns from ``describe_fn``.

    Each row has the unit's ID and the ``size`` of its set. ``low`` and ``high`` form a 128-bit sketch in which each
    element flips one bit, so the Hamming distance of two sketches never exceeds their sets' symmetric difference.
    ``describe_fn`` receives the elements sorted by the frequency ``levels``.

    A unit detected as a duplicate of an earlier one has that unit's ID in ``root_id`` and ``root_part``, and a null
    sketch and signature. Large duplicate groups are deduplicated in blocks, each of which keeps one representative.
    """
    broadcast_levels = docs_df.sparkSession.sparkContext.broadcast(
        np.zeros(1, np.uint8) if levels is None else levels
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = TokenizedTexts(chunk["text"], similarity.lower)
            starts, lengths, text_offsets = similarity.units(tokens)
            unit_indices = np.flatnonzero(lengths)
            text_indices = segment_ids(text_offsets)[unit_indices]
            part = chunk["part"].to_numpy()[text_indices] + (
                (unit_indices - text_offsets[text_indices]) << LINE_BITS
            )
            hashes = (
                tokens.hashes[runs(starts[unit_indices], lengths[unit_indices])]
                if similarity.passage_words
                else tokens.hashes
            )
            hashes, offsets = shingles(
                hashes, offsets_from_counts(lengths[unit_indices]), similarity.width
            )
            level = broadcast_levels.value[
                _hash_buckets(hashes, len(broadcast_levels.value))
            ].astype(np.uint64)
            elements, offsets = distinct_per_segment(
                level << (64 - _LEVEL_BITS) | hashes >> _LEVEL_BITS, offsets
            )
            bit = np.uint64(1) << (elements & 63)
            high = reduce_segments(np.bitwise_xor, bit * (elements >> 6 & 1), offsets)
            # Give a run a different digest from a line with the same set; the join decides whether they match.
            digest_mask = np.where(similarity.is_run(part), -1, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_indices),
                    "part": part,
                    "size": np.diff(offsets).astype(np.int32),
                    "digest": reduce_segments(
                        np.add, splitmix64(elements), offsets
                    ).view(np.int64)
                    ^ digest_mask,
                    "low": (reduce_segments(np.bitwise_xor, bit, offsets) ^ high).view(
                        np.int64
                    ),
                    "high": high.view(np.int64),
                    **describe_fn(elements, offsets),
                }
            )

    schema = f"doc_id long, part long, size int, digest long, low long, high long, {signature_schema}"
    hot_keys = find_hot_keys(
        select_columns(
            sample_units(select_keyed_texts(docs_df)).mapInArrow(
                compute_signatures, schema
            ),
            key="digest",
        )
    )

    def compute_salted_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in compute_signatures(batches):
            doc_id, part, digest = (
                batch[name].to_numpy() for name in ("doc_id", "part", "digest")
            )
            salted_digest = digest + assign_blocks(
                doc_id, part, hot_keys.blocks_of(digest)
            )
            yield batch.set_column(
                batch.schema.get_field_index("digest"),
                "digest",
                pa.array(salted_digest),
            )

    signatures_df = select_keyed_texts(docs_df).mapInArrow(
        compute_salted_signatures, schema
    )
    first_expr = "first(struct(doc_id, part, size, low, high)) " + over(
        ["digest"], "doc_id, part"
    )
    is_duplicate = "(first.size, first.low, first.high) = (size, low, high) AND (first.doc_id, first.part) != (doc_id, part)"
    flagged_df = signatures_df.selectExpr("*", f"{first_expr} AS first").selectExpr(
        "*", f"{is_duplicate} AS repeats"
    )
    signature_exprs = {
        name: f"if(repeats, NULL, {name})"
        for name in signatures_df.columns[signatures_df.columns.index("low") :]
    }
    root_exprs = {
        "root_id": "if(repeats, first.doc_id, NULL)",
        "root_part": "if(repeats, first.part, NULL)",
    }
    return checkpoint(
        select_columns(
            flagged_df, "doc_id", "part", "size", **root_exprs, **signature_exprs
        )
    )
