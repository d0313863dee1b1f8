"""Skew-resistant similarity self-join that spreads large duplicate and near-duplicate clusters across tasks.

Most exact duplicates are excluded before the join. A posting list too long for one task is scanned in two passes.
The first pass compares each set with only two blocks of the list, which is enough to connect a near-duplicate cluster.
The second pass compares all sets outside the list's largest class with the whole list, tile by tile.
Only pairs whose outcome is already known are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.arrays import to_binary, from_binary
from shelfrank.llm.corpus import checkpoint
from shelfrank.llm.similarity import crowds
from shelfrank.llm.similarity.candidates import (
    POSTING_DTYPE,
    PROBE,
    TARGET,
    build_candidate_pools,
    packed,
)
from shelfrank.llm.similarity.crowds import assign_blocks
from shelfrank.llm.similarity.sets import SimilarityConfig
from shelfrank.llm.similarity.verification import verify_candidates
from shelfrank.llm.words import iter_chunks
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    select_columns,
    shuffle_partitions,
)
from shelfrank.operators.graphs import connected_components
from shelfrank.operators.joins import join_lookup
from shelfrank.storage.scratch import unstage

UNIT_KEYS = ["doc_id", "part"]
POSTINGS_PER_BUCKET = 100_000
_MIN_BUCKETS_PER_TASK = 16
_PACKED_SCHEMA = "bucket long, postings binary"

Batches = Iterator[pa.RecordBatch]


def find_similarity_edges(
    docs_df: DataFrame,
    sets_df: DataFrame,
    similarity: SimilarityConfig,
    postings_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    classes_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the :func:`verify_candidates` edges among the non-duplicate rows of :func:`build_distinct_sets`.

    ``postings_fn`` indexes sets by their ``keys``. ``classes_fn`` takes edges and assigns units a ``class``
    within which further edges would be redundant.
    """

    def iter_postings(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches, column="keys"):
            yield from postings_fn(chunk)

    def extract_keys(batches: Batches) -> Batches:
        return (
            pa.record_batch({"key": postings["key"].copy()})
            for postings in iter_postings(batches)
        )

    distinct_df = select_columns(
        sets_df.filter("root_id IS NULL"), *UNIT_KEYS, "size", "low", "high", "keys"
    )
    hot_keys = crowds.find_hot_keys(
        crowds.sample_units(distinct_df).mapInArrow(extract_keys, "key long")
    )
    num_buckets = max(
        hot_keys.total // POSTINGS_PER_BUCKET,
        _MIN_BUCKETS_PER_TASK * shuffle_partitions(sets_df),
    )

    def salt_hot_postings(batches: Batches) -> Iterator[np.ndarray]:
        """Assign each hot-key posting to up to two blocks so that edges can connect sets across blocks."""
        for postings in iter_postings(batches):
            num_blocks = hot_keys.blocks_of(postings["key"])
            hot_indices = np.flatnonzero(num_blocks > 1)
            postings["votes"][hot_indices] = 1
            replicas = postings.take(hot_indices)
            tile_a, tile_b = (
                1
                + assign_blocks(
                    replicas["doc_id"], replicas["part"], num_blocks[hot_indices], seed
                )
                for seed in (1, 2)
            )
            postings["tile"][hot_indices], replicas["tile"] = tile_a, tile_b
            yield from (postings, replicas[tile_a != tile_b])

    def extract_hot_postings(batches: Batches) -> Batches:
        for postings in iter_postings(batches):
            hot_postings = postings[hot_keys.blocks_of(postings["key"]) > 1]
            columns = {name: hot_postings[name].copy() for name in ("key", *UNIT_KEYS)}
            yield pa.record_batch(
                columns
                | {"posting": to_binary(hot_postings, np.arange(len(hot_postings) + 1))}
            )

    def decode_tiled_postings(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            postings = from_binary(batch["posting"], POSTING_DTYPE)[0].copy()
            postings["tile"], postings["role"], postings["votes"] = (
                batch["tile"],
                batch["role"],
                1,
            )
            yield postings

    def find_edges(
        df: DataFrame, to_postings: Callable[[Batches], Iterator[np.ndarray]]
    ) -> DataFrame:
        packed_df = df.mapInArrow(
            lambda batches: packed(to_postings(batches), num_buckets), _PACKED_SCHEMA
        )
        pools_df = checkpoint(build_candidate_pools(packed_df, similarity))
        edges_df = checkpoint(verify_candidates(pools_df, docs_df, similarity))
        unstage(pools_df)
        return edges_df

    edges_df = find_edges(distinct_df, salt_hot_postings)
    if not len(hot_keys.classes):
        return edges_df
    hot_postings_df = distinct_df.mapInArrow(
        extract_hot_postings, "key long, doc_id long, part long, posting binary"
    )
    tiled_df = _tile_outsider_postings(
        checkpoint(hot_postings_df.join(classes_fn(edges_df), UNIT_KEYS, "left"))
    )
    return (
        edges_df
        if tiled_df is None
        else union_by_name([edges_df, find_edges(tiled_df, decode_tiled_postings)])
    )


def _tile_outsider_postings(postings_df: DataFrame) -> DataFrame | None:
    """Replicate each list's postings over a grid of tiles, or return None if no list has more than one class.

    Grid rows are blocks of the sets outside the list's largest class; grid columns are blocks of the whole list.
    """
    postings_df = select_columns(
        postings_df,
        "key",
        "posting",
        lot="xxhash64(doc_id, part)",
        kind="nvl(class, xxhash64(doc_id, part))",
    )
    grid_exprs = {
        "largest": "max(struct(sets, kind)).kind",
        "height": f"ceil(2 * (sum(sets) - max(sets)) / {crowds.BLOCK})",
        "width": f"ceil(2 * sum(sets) / {crowds.BLOCK})",
    }
    class_sizes_df = aggregate(postings_df, ["key", "kind"], {"sets": "count(*)"})
    grids_df = checkpoint(
        aggregate(class_sizes_df, ["key"], grid_exprs).filter("height > 0")
    )
    if grids_df.isEmpty():
        return None
    joined_df = join_lookup(postings_df, grids_df, ["key"], "inner")
    row_tiles = (
        "sequence(pmod(lot, height) * width + 1, pmod(lot, height) * width + width)"
    )
    column_tiles = "sequence(1 + pmod(lot, width), height * width, width)"
    probes_df = select_columns(
        joined_df.filter("kind != largest"),
        "posting",
        tile=f"explode({row_tiles})",
        role=str(PROBE),
    )
    return union_by_name(
        [
            probes_df,
            select_columns(
                joined_df, "posting", tile=f"explode({column_tiles})", role=str(TARGET)
            ),
        ]
    )


def components(links: DataFrame) -> DataFrame:
    """Map each linked unit to the root (first unit) of its connected component. Roots get no row of their own."""
    edges_df = select_columns(
        links,
        high="struct(doc_id, part)",
        low="struct(root_id AS doc_id, root_part AS part)",
    )
    components_df = connected_components(edges_df.filter("high != low"))
    return select_columns(
        components_df,
        doc_id="high.doc_id",
        part="high.part",
        root_id="low.doc_id",
        root_part="low.part",
    )


def component_classes(links: DataFrame) -> DataFrame:
    """Use each unit's connected component as its ``class``, for joins that only need connectivity."""
    return select_columns(
        components(links), *UNIT_KEYS, **{"class": "xxhash64(root_id, root_part)"}
    )


def expand_to_duplicates(components_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Extend the :func:`components` of distinct sets to their exact duplicates."""
    root_lookup_df = select_columns(
        components_df,
        root_id="doc_id",
        root_part="part",
        top_id="root_id",
        top_part="root_part",
    )
    duplicates_df = select_columns(
        sets_df.filter("root_id IS NOT NULL"), *UNIT_KEYS, "root_id", "root_part"
    )
    joined_df = join_lookup(duplicates_df, root_lookup_df, ["root_id", "root_part"])
    resolved_df = select_columns(
        joined_df,
        *UNIT_KEYS,
        root_id="nvl(top_id, root_id)",
        root_part="nvl(top_part, root_part)",
    )
    return union_by_name([components_df, resolved_df])
