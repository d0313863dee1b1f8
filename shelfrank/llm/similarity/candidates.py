"""Candidate generation for the similarity join by scanning posting lists.

A posting indexes a set's ID, ``size`` and sketch under a ``key``. Its ``reach`` is an upper bound on the
overlap with another set if this key is among the first they share, and ``votes`` is the minimum number of
keys they must share. A task scans a posting list, or one ``tile`` of a hot key's list, and emits at most a
few rows per posting rather than all pairs. Postings are numerous and small, so they are packed for the
shuffle: one row holds a task's buffered postings for one bucket of lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.arrays import (
    to_binary,
    offsets_from_counts,
    from_binary,
    rebatch_groups_by_size,
    splitmix64,
    segment_ids,
    slices_by_weight,
    runs,
    union_pairs,
)
from shelfrank.llm.similarity.sets import SimilarityConfig, votes
from shelfrank.operators.columns import aggregate

POSTING_DTYPE = np.dtype(
    [(name, np.int64) for name in ("key", "low", "high", "part", "doc_id", "tile")]
    + [(name, np.int32) for name in ("role", "votes", "size", "reach")]
)

# Bit flags: two postings in a tile are compared only if their roles OR to BOTH_ROLES.
PROBE, TARGET, BOTH_ROLES = 1, 2, 3

_PAIR_BATCH_SIZE = 1 << 17
_MAX_PAIRWISE_CANDIDATES = 3
_PACK_BATCH_SIZE = 1 << 18
_SCAN_BATCH_BYTES = 1 << 21


def postings(
    sets: pa.RecordBatch,
    row_indices: np.ndarray,
    keys: np.ndarray,
    num_skipped=0,
    min_votes=1,
) -> np.ndarray:
    """Build a posting for each row index and key.

    ``num_skipped`` is the number of elements a set cannot share with a set that it first matches on this key.
    """
    per_set = np.zeros(len(sets), POSTING_DTYPE)
    for name in ("doc_id", "part", "size", "low", "high"):
        per_set[name] = sets[name].to_numpy()
    per_set["role"], per_set["votes"] = BOTH_ROLES, min_votes
    records = per_set.take(row_indices)
    records["key"], records["reach"] = keys.view(np.int64), records[
        "size"
    ] - np.maximum(num_skipped, 0)
    return records


def prefix_postings(sets: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield a posting for each element of each set's prefix, read from the ``keys`` column."""
    keys, offsets = from_binary(sets["keys"], np.uint64)
    row_indices = segment_ids(offsets)
    min_votes = votes(sets["size"].to_numpy())
    yield postings(
        sets,
        row_indices,
        keys,
        runs(1, np.diff(offsets)) - min_votes[row_indices],
        min_votes,
    )


def packed(batches: Iterable[np.ndarray], num_buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack postings into (``bucket``, ``postings``) rows, rehashing each key to include its tile."""

    def pack_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        records = np.concatenate([batch.view(np.uint8) for batch in buffer]).view(
            POSTING_DTYPE
        )
        records["key"] = keys = splitmix64(
            splitmix64(records["tile"]) + records["key"].view(np.uint64)
        )
        bucket = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket, kind="stable")
        bucket_ids, starts = np.unique(bucket[order], return_index=True)
        payloads = to_binary(records.take(order), np.append(starts, len(records)))
        return pa.record_batch(
            {"bucket": bucket_ids.astype(np.int64), "postings": payloads}
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _PACK_BATCH_SIZE:
            yield pack_buffer(buffer)
            buffer = []
    if buffer:
        yield pack_buffer(buffer)


def build_candidate_pools(
    packed_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate pools from :func:`packed` postings.

    Any two similar sets that share enough posting lists end up in a common pool. A pool is identified by
    its ``tile`` and its first set (``leader_id``, ``leader_part``).
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_groups_by_size(
            batches, "bucket", "postings", _SCAN_BATCH_BYTES
        ):
            yield from _scan_posting_lists(
                *_build_posting_lists(from_binary(batch["postings"], POSTING_DTYPE)[0]),
                similarity,
            )

    bucketed_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    schema = "tile long, leader_id long, leader_part long, doc_id long, part long, size int, votes int"
    member_keys = ["tile", "leader_id", "leader_part", "doc_id", "part"]
    candidates_df = bucketed_df.mapInArrow(scan_partition, schema).filter(
        "doc_id != leader_id OR part != leader_part"
    )
    members_df = aggregate(
        candidates_df,
        member_keys,
        {"size": "max(size)", "elected": "count(*) >= min(votes)"},
    )
    return members_df.filter("elected").drop("elected")


def _build_posting_lists(
    records: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Group postings by key, dropping singletons. Return their fields, sorted by list and size, and the list offsets."""
    order = np.argsort(records["key"].copy())
    lengths = np.diff(
        np.flatnonzero(np.diff(records["key"][order])),
        prepend=-1,
        append=len(order) - 1,
    )
    order = order[np.repeat(lengths > 1, lengths)]
    offsets = offsets_from_counts(lengths[lengths > 1])
    records = records.take(
        order[np.argsort(segment_ids(offsets) << 32 | records["size"][order])]
    )
    return {name: records[name].copy() for name in POSTING_DTYPE.names}, offsets


def _scan_posting_lists(
    fields: dict[str, np.ndarray], offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit pairs for sets with few candidates, and merge sets with many into pools using union-find."""
    doc_id = fields["doc_id"]
    part = fields["part"]
    min_votes = fields["votes"]
    roots, pair_batches = np.arange(offsets[-1]), []
    for left, right in _generate_candidate_pairs(fields, offsets, similarity):
        is_pairwise = np.bincount(left)[left] <= _MAX_PAIRWISE_CANDIDATES
        pair_batches.append(np.stack([left[is_pairwise], right[is_pairwise]]))
        union_pairs(roots, left[~is_pairwise], right[~is_pairwise])
    if not pair_batches:
        return

    left, right = np.concatenate(pair_batches, axis=1)
    in_order = (doc_id[left] < doc_id[right]) | (doc_id[left] == doc_id[right]) & (
        part[left] < part[right]
    )
    pooled = np.flatnonzero(np.bincount(roots)[roots] > 1)
    pooled = pooled[np.lexsort((part[pooled], doc_id[pooled], roots[pooled]))]
    pool_leaders = pooled[np.searchsorted(roots[pooled], roots[pooled])]
    leaders = np.concatenate([np.where(in_order, left, right), pool_leaders])
    members = np.concatenate([np.where(in_order, right, left), pooled])
    yield pa.record_batch(
        {
            "tile": fields["tile"][members],
            "leader_id": doc_id[leaders],
            "leader_part": part[leaders],
            "doc_id": doc_id[members],
            "part": part[members],
            "size": fields["size"][members],
            "votes": np.concatenate(
                [
                    np.minimum(min_votes[left], min_votes[right]),
                    np.ones(len(pooled), np.int32),
                ]
            ),
        }
    )


def _generate_candidate_pairs(
    fields: dict[str, np.ndarray], offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the pairs within each posting list that pass the length, positional and sketch filters."""
    size = fields["size"].astype(np.int64)
    reach = fields["reach"].astype(np.int64)
    low = fields["low"].view(np.uint64)
    high = fields["high"].view(np.uint64)
    role = fields["role"]
    # Lists are sorted by size, so the length and positional filters leave a contiguous range after each set.
    indices = np.arange(len(size))
    list_base = segment_ids(offsets) << 33
    max_size = np.maximum(similarity.largest_partner(size, reach), 0)
    pair_counts = np.maximum(
        np.searchsorted(list_base + size, list_base + max_size, "right") - indices - 1,
        0,
    )
    max_hamming = np.clip(size + max_size - 2 * reach + 1, 0, 128).astype(np.uint8)
    for chunk in slices_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(indices[chunk], pair_counts[chunk])
        right = runs(indices[chunk] + 1, pair_counts[chunk])
        hamming = np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(
            high[left] ^ high[right]
        )
        within_bound = np.flatnonzero(hamming <= max_hamming[left])
        left = left[within_bound]
        right = right[within_bound]
        hamming = hamming[within_bound]
        joint_size = size[left] + size[right]
        max_overlap = np.minimum(reach[right], (joint_size - hamming) // 2)
        is_candidate = (max_overlap >= similarity.needed_overlap(joint_size)) & (
            role[left] | role[right] == BOTH_ROLES
        )
        yield left[is_candidate], right[is_candidate]
