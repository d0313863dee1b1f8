"""Skew-resistant operations on exact duplicate rows, represented by their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    shuffle_partitions,
    with_columns,
)

COPIES_PER_BLOCK = 100_000


def replicate_rows(counts: DataFrame) -> DataFrame:
    """Replicate each row ``_copies`` times, adding a zero-based ``_copy`` index.

    Rows with very high counts are exploded in blocks that are repartitioned across tasks to avoid skew.
    """
    blocks = counts.selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {COPIES_PER_BLOCK}L)) AS _start"
    )
    overflow_blocks = blocks.filter(f"_copies > {COPIES_PER_BLOCK} AND _start > 0")
    balanced_blocks = union_by_name(
        [
            blocks.filter("_start = 0"),
            overflow_blocks.repartition(
                shuffle_partitions(counts), "_start", "_copies"
            ),
        ]
    )
    indices_expr = f"sequence(_start, least(_start + {COPIES_PER_BLOCK}, _copies) - 1)"
    return balanced_blocks.selectExpr(
        "* EXCEPT (_start, _copies)", f"explode({indices_expr}) AS _copy"
    )


def except_all(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Compute ``exceptAll`` without concentrating all remaining duplicates of a row in one task."""
    signed_counts = union_by_name(
        [with_columns(rows, {"_copies": "1L"}), with_columns(other, {"_copies": "-1L"})]
    )
    remaining_counts = aggregate(
        signed_counts, rows.columns, {"_copies": "sum(_copies)"}
    ).filter("_copies > 0")
    return replicate_rows(remaining_counts).drop("_copy")
