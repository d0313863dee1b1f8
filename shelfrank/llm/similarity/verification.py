"""Verify candidates by computing the Jaccard index from their texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    to_binary,
    offsets_from_counts,
    distinct_per_segment,
    rebatch_groups_by_size,
    segment_ids,
    runs,
    union_pairs,
)
from shelfrank.llm.corpus import LINE_NUMBER, DOCUMENT_PART, select_keyed_texts
from shelfrank.llm.similarity.sets import SimilarityConfig
from shelfrank.llm.words import CHUNK_BYTES, TokenizedTexts, iter_chunks, shingles
from shelfrank.operators.columns import aggregate, select_columns

# Approximate number of elements per block of a pool; each set counts as at least 1/512 of a block.
BLOCK_ELEMENTS = 1 << 18
_MATRIX_CELLS = 1 << 21


def verify_candidates(
    pools_df: DataFrame, docs_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the members of each pool and return only the edges needed to represent the matches.

    An edge points from a unit (``doc_id``, ``part``) to the first unit it is transitively connected to
    (``root_id``, ``root_part``). ``later`` is true if the unit is directly similar to an earlier one.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, group_offsets in rebatch_groups_by_size(
            batches, "meeting", "text", CHUNK_BYTES
        ):
            yield _compute_edges(units, group_offsets, similarity)

    key_cols = ["doc_id", "part"]
    assignments_df = select_columns(
        _assign_comparison_groups(pools_df),
        "doc_id",
        part=DOCUMENT_PART,
        seat="struct(part, meeting)",
    )
    texts_df = (
        select_keyed_texts(docs_df)
        .join(
            aggregate(assignments_df, key_cols, {"seats": "collect_set(seat)"}),
            key_cols,
        )
        .dropDuplicates(key_cols)
    )
    units_df = texts_df.select(
        "doc_id", "seats", _unit_texts(similarity).alias("units")
    )
    members_df = select_columns(
        units_df.selectExpr("doc_id", "units", "inline(seats)"),
        *key_cols,
        "meeting",
        text=f"units[{LINE_NUMBER}]",
    )
    sorted_df = members_df.repartition("meeting").sortWithinPartitions(
        "meeting", "doc_id", "part"
    )
    return sorted_df.mapInArrow(
        verify_partition,
        "doc_id long, part long, root_id long, root_part long, later boolean",
    )


def _unit_texts(similarity: SimilarityConfig) -> Column:
    """Split ``text`` into an array of units, indexed by unit number."""
    if not similarity.passage_words:
        return F.expr("split(text, '\n')" if similarity.by_line else "array(text)")

    @F.arrow_udf("array<string>")
    def split_passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches):
            tokens = TokenizedTexts(texts)
            starts, lengths, text_offsets = similarity.units(tokens)
            byte_offsets = np.append(tokens.starts, len(tokens.data))
            sizes = byte_offsets[starts + lengths] - byte_offsets[starts]
            passages = to_binary(
                tokens.data[runs(byte_offsets[starts], sizes)],
                offsets_from_counts(sizes),
            )
            yield pa.ListArray.from_arrays(
                text_offsets.astype(np.int32), passages.view(pa.string())
            )

    return split_passages(F.col("text"))


def _assign_comparison_groups(pools_df: DataFrame) -> DataFrame:
    """Assign units to comparison groups (``meeting``): a whole small pool, or two blocks of one too large for a task."""
    pool_window = "PARTITION BY tile, leader_id, leader_part"
    weight_expr = f"sum(greatest(size, {BLOCK_ELEMENTS // 512})) OVER ({pool_window})"
    ranked_df = pools_df.selectExpr(
        "*",
        f"row_number() OVER ({pool_window} ORDER BY doc_id, part) AS place",
        f"int(least(1 + ceil({weight_expr} / {BLOCK_ELEMENTS}), 1 + count(*) OVER ({pool_window}))) AS blocks",
    )
    member_expr = "struct(doc_id, part, place % blocks AS block)"
    leader_expr = "struct(leader_id AS doc_id, leader_part AS part, 0 AS block)"
    blocks_df = ranked_df.selectExpr(
        "xxhash64(tile, leader_id, leader_part) AS pool",
        "blocks",
        f"inline(if(place = 1, array({member_expr}, {leader_expr}), array({member_expr})))",
    )
    block_pairs_df = blocks_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    ).filter("other != block")
    return select_columns(
        block_pairs_df,
        "doc_id",
        "part",
        meeting="xxhash64(pool, least(block, other), greatest(block, other))",
    )


def _compute_edges(
    units: pa.RecordBatch, group_offsets: np.ndarray, similarity: SimilarityConfig
) -> pa.RecordBatch:
    tokens = TokenizedTexts(units["text"], similarity.lower)
    elements, offsets = distinct_per_segment(
        *shingles(tokens.hashes, tokens.bounds, similarity.width)
    )
    sizes = np.diff(offsets)
    offset_list = offsets.tolist()
    roots = np.arange(len(units))
    has_earlier_match = np.zeros(len(units), bool)
    is_run = similarity.is_run(units["part"].to_numpy())
    is_short = np.diff(tokens.bounds) < similarity.passage_words

    def is_comparable(left, right):
        return ~(is_run[left] & is_short[right] | is_short[left] & is_run[right])

    for start, stop in pairwise(group_offsets.tolist()):
        group_elements = elements[offset_list[start] : offset_list[stop]]
        if stop - start == 2:
            group_elements = np.sort(group_elements)
            overlap = np.count_nonzero(group_elements[1:] == group_elements[:-1])
            if overlap >= similarity.needed_overlap(
                len(group_elements)
            ) and is_comparable(start, start + 1):
                roots[start + 1], has_earlier_match[start + 1] = start, True
        else:
            min_overlap = similarity.needed_overlap(
                sizes[start:stop, None] + sizes[start:stop]
            )
            left, right = np.nonzero(
                _intersection_sizes(group_elements, offsets[start : stop + 1])
                >= min_overlap
            )
            is_valid = (left < right) & is_comparable(start + left, start + right)
            left, right = left[is_valid], right[is_valid]
            group_roots = np.arange(stop - start)
            union_pairs(group_roots, left, right)
            roots[start:stop], has_earlier_match[start + right] = (
                start + group_roots,
                True,
            )
    non_roots = np.flatnonzero(roots != np.arange(len(units)))
    unit_ids = units.select(["doc_id", "part"])
    columns = [
        *unit_ids.take(non_roots).columns,
        *unit_ids.take(roots[non_roots]).columns,
        has_earlier_match[non_roots],
    ]
    return pa.record_batch(columns, ["doc_id", "part", "root_id", "root_part", "later"])


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes as the incidence matrix times its transpose, computed in column blocks.

    Only off-diagonal entries are meaningful.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(elements)
    is_repeat = np.diff(elements[order]) == 0
    equals_prev = np.concatenate([[False], is_repeat])
    equals_next = np.concatenate([is_repeat, [False]])
    is_shared = equals_prev | equals_next
    rows = segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    overlaps = np.zeros((num_sets, num_sets))
    block_width = _MATRIX_CELLS // num_sets
    num_columns = columns[-1] + 1 if len(columns) else 0
    for first_column in range(0, num_columns, block_width):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + block_width]
        )
        block = np.zeros(
            (num_sets, min(block_width, num_columns - first_column)), np.float32
        )
        block[rows[start:stop], columns[start:stop] - first_column] = 1
        overlaps += block @ block.T
    return overlaps
