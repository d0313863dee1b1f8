"""Group near-duplicate documents using an exact, size-aware Jaccard join on their shingle sets.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With elements
sorted by ascending frequency, two similar sets share at least two prefix elements, which reduces the problem
to an overlap join. Small sets enumerate the two-element subsets of their prefix and are joined on those.
Large sets would have too many subsets, so they scan the inverted list of each prefix element instead. The
size boundary between the two is chosen to minimize the estimated total cost. Singleton sets have no
two-element subsets, so they use the inverted lists regardless of the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    to_binary,
    offsets_from_counts,
    from_binary,
    splitmix64,
    segment_ids,
    reduce_segments,
    slices_by_weight,
    runs,
)
from shelfrank.llm.corpus import MAX_DOC_ID, extend, join_results
from shelfrank.llm.similarity.candidates import postings, prefix_postings
from shelfrank.llm.similarity.join import (
    UNIT_KEYS,
    component_classes,
    components,
    find_similarity_edges,
    expand_to_duplicates,
)
from shelfrank.llm.similarity.sets import (
    LEVELS_PER_DOUBLING,
    SimilarityConfig,
    build_distinct_sets,
    get_frequency_level,
    compute_frequency_levels,
)
from shelfrank.operators.columns import aggregate, union_by_name, select_columns

# Approximate cost of shuffling and sorting one posting, relative to scanning one inverted list entry.
POSTING_COST = 50
MAX_SIZE_BOUNDARY = 4096
_SUBSET_BATCH_SIZE = 1 << 16


def group_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, the size of the shingle set; ``component_id``, the smallest id in the connected
    component; and ``kept``, which is true for the first document of each component. Shingles are compared by
    hash after ASCII lowercasing. Sets smaller than ``boundary`` use the small-set strategy. The boundary
    defaults to a cost-based choice and never affects the result.

    A text with fewer than ``width`` words is a single shingle, and text is never truncated. Null or blank
    text has an empty set and matches nothing. Null ids sort last, different texts with the same id are
    ordered by checksum, and duplicate rows are treated as one document and get the same result. Other columns
    pass through, and empty input produces empty output.
    """
    config = SimilarityConfig(width, threshold, by_line=False)
    frequency_levels = compute_frequency_levels(docs, config)
    # Hash collisions inflate the counters, so use a low quantile as the noise floor for list length estimates.
    noise_floor = 2 ** (np.quantile(frequency_levels, 0.05) / LEVELS_PER_DOUBLING)

    def build_prefix_columns(
        elements: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        prefixes, prefix_offsets = config.prefixes(elements, offsets, least_shared=2)
        list_lengths = np.maximum(
            2 ** (get_frequency_level(prefixes) / LEVELS_PER_DOUBLING) - noise_floor, 0
        )
        entry_counts = reduce_segments(np.add, list_lengths, prefix_offsets)
        return {
            "keys": to_binary(prefixes, prefix_offsets),
            "prefix": np.diff(prefix_offsets),
            "entries": entry_counts,
        }

    sets = build_distinct_sets(
        docs,
        config,
        build_prefix_columns,
        "keys binary, prefix long, entries double",
        frequency_levels,
    )
    if boundary is None:
        boundary = choose_size_boundary(_estimate_costs_by_size(sets), threshold)
    postings_fn = partial(_generate_postings, boundary=boundary, threshold=threshold)
    edges_df = find_similarity_edges(docs, sets, config, postings_fn, component_classes)

    sizes_and_roots_df = union_by_name(
        [
            select_columns(sets, *UNIT_KEYS, "size"),
            expand_to_duplicates(components(edges_df), sets),
        ]
    )
    merged_df = aggregate(
        sizes_and_roots_df,
        UNIT_KEYS,
        {name: f"max({name})" for name in ("size", "root_id", "root_part")},
    )
    joined_df, result = join_results(docs, merged_df)
    result_cols = {
        "n_shingles": F.coalesce(result["size"], F.lit(0)).cast("long"),
        "component_id": F.coalesce(
            F.nullif(result.root_id, F.lit(MAX_DOC_ID)), F.col("doc_id")
        ),
        "kept": result.root_id.isNull(),
    }
    return extend(docs, result_cols, joined_df)


def _estimate_costs_by_size(sets: DataFrame) -> list[tuple[int, float, float]]:
    """Estimate the small-set and large-set strategy costs for each set size below :data:`MAX_SIZE_BOUNDARY`.

    Both costs cover a set's postings and the entries in their inverted lists. If two elements each occur in m
    of n sets, the pair occurs in m sets when perfectly correlated and in m * m / n sets when independent;
    the estimate is the geometric mean of the two. Singleton sets cost the same at any boundary, so they are
    omitted.
    """
    subset_count_expr = "prefix * (prefix - 1D) / 2"
    aggs = {
        "sets": "count(*)",
        "subsets": f"sum({subset_count_expr})",
        "subset_entries": f"sum({subset_count_expr} * pow(entries / prefix, 1.5))",
        "as_large": f"sum(prefix * {POSTING_COST} + entries)",
    }
    distinct_sets_df = select_columns(
        sets.filter("root_id IS NULL"),
        "prefix",
        "entries",
        size=f"least(size, {MAX_SIZE_BOUNDARY})",
    )
    size_stats = sorted(aggregate(distinct_sets_df, ["size"], aggs).collect())
    scale = sum(row.sets for row in size_stats) ** 0.5
    costs = [
        (
            row.size,
            row.subsets * POSTING_COST + row.subset_entries / scale,
            row.as_large,
        )
        for row in size_stats
    ]
    return [cost for cost in costs if 1 < cost[0] < MAX_SIZE_BOUNDARY]


def choose_size_boundary(
    costs: Sequence[tuple[int, float, float]], threshold: float
) -> int:
    """Return the boundary with the lowest total cost, given ``(size, small_cost, large_cost)`` sorted by size.

    A small set that could match a large one is indexed under both strategies, so it incurs both costs.
    """
    sizes, small_costs, large_costs = np.array(costs, float).reshape(-1, 3).T
    boundaries = np.concatenate([[0], sizes + 1])
    n_small_only = np.searchsorted(sizes, np.floor(boundaries * threshold))
    return int(
        boundaries[
            np.argmin(
                offsets_from_counts(small_costs)
                - offsets_from_counts(large_costs)[n_small_only]
            )
        ]
    )


def _generate_postings(
    sets: pa.RecordBatch, boundary: int, threshold: float
) -> Iterator[np.ndarray]:
    """Yield a posting per prefix element for large and singleton sets, and per pair of prefix elements for small sets."""
    sizes = sets["size"].to_numpy()
    yield from prefix_postings(
        sets.filter((sizes >= int(boundary * threshold)) | (sizes < 2))
    )
    small_sets = sets.filter(sizes < boundary)
    elements, offsets = from_binary(small_sets["keys"], np.uint64)
    row_indices = segment_ids(offsets)
    positions = runs(0, np.diff(offsets))
    for chunk in slices_by_weight(positions, _SUBSET_BATCH_SIZE):
        first = runs(offsets[row_indices[chunk]], positions[chunk])
        second = np.repeat(np.arange(chunk.start, chunk.stop), positions[chunk])
        yield postings(
            small_sets,
            row_indices[second],
            splitmix64(splitmix64(elements[first]) + elements[second]),
            positions[second] - 1,
        )
