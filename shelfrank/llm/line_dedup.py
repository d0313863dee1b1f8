"""Remove near-duplicate lines using an exact set-similarity join.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With each line's
words sorted by ascending frequency, two similar lines must share a word in their short prefixes. The
resulting candidate pairs are pruned with length and positional filters, and the rest are verified by
computing their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import to_binary
from shelfrank.llm.corpus import LINE_NUMBER, DOCUMENT_PART, extend, join_results
from shelfrank.llm.similarity.candidates import prefix_postings
from shelfrank.llm.similarity.join import UNIT_KEYS, find_similarity_edges
from shelfrank.llm.similarity.sets import (
    SimilarityConfig,
    build_distinct_sets,
    compute_frequency_levels,
)
from shelfrank.operators.columns import aggregate, union_by_name, select_columns


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are ordered by ``doc_id`` and then by position in the text, and an earlier line counts even if it
    is itself removed. Words are compared by hash after ASCII lowercasing. Every input row is returned,
    with the remaining ``text`` and the zero-based line numbers in ``removed_lines``.

    Blank lines are always kept, so null and empty texts are unchanged; a text with all lines removed
    becomes empty. Lines are never truncated. Null ids sort last, different texts with the same id are
    ordered by line number and checksum, and duplicate rows are treated as one document and get the
    same result. Other columns pass through, and empty input produces empty output.
    """
    config = SimilarityConfig(1, threshold, by_line=True)

    def build_prefix_columns(
        elements: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        return {"keys": to_binary(*config.prefixes(elements, offsets))}

    sets = build_distinct_sets(
        docs,
        config,
        build_prefix_columns,
        "keys binary",
        compute_frequency_levels(docs, config),
    )
    links = find_similarity_edges(
        docs, sets, config, prefix_postings, _group_removed_lines
    )
    removed_keys_df = union_by_name(
        [
            select_columns(sets.filter("root_id IS NOT NULL"), *UNIT_KEYS),
            select_columns(links.filter("later"), *UNIT_KEYS),
        ]
    )
    removed_lines_df = select_columns(
        removed_keys_df, "doc_id", part=DOCUMENT_PART, line=LINE_NUMBER
    )
    joined_df, result = join_results(
        docs,
        aggregate(
            removed_lines_df, UNIT_KEYS, {"lines": "sort_array(collect_set(line))"}
        ),
    )
    deduped_text = F.when(result.isNull(), F.col("text")).otherwise(
        _drop_lines(F.col("text"), result.lines)
    )
    return extend(
        docs,
        {"text": deduped_text, "removed_lines": F.coalesce(result.lines, F.array())},
        joined_df,
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split text to a lambda argument so that it is evaluated once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _group_removed_lines(links: DataFrame) -> DataFrame:
    """Assign all lines already marked for removal to one class, since they need not be compared with each other."""
    return select_columns(
        links.filter("later"), *UNIT_KEYS, **{"class": "0L"}
    ).distinct()
