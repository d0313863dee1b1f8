"""Ranks, percentiles and row numbers computed without shuffling a whole table or group to one task."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.sql import literal, over
from shelfrank.operators.columns import aggregate, select_columns, with_columns
from shelfrank.operators.joins import join_lookup, null_safe_join
from shelfrank.storage.scratch import stage

SortOrder = Sequence[Column | str]

# Rank metrics, from the row counts at or below a score (_through), tied with it (_count) and in its group (_total).
PERCENTILE = "(_through - (_count - 1) / 2D) / _total * 100D"
RANK_FROM_TOP = "_total - _through + 1"

PERCENTILE_PARTS = 1024
MOST_LEADERS_MERGED = 50_000
CELLS_PER_STEP = 1024
SPARE_CONTENDERS = 10_000


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate to the first row per key in the given order. Null keys form their own group.

    Spark keeps only each task's first row per key before the shuffle, so a hot key contributes one
    row per input task regardless of its size.
    """
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, count: int, place: str
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in the column ``place``.

    Tasks apply the limit before the shuffle for counts up to the session's
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(place, F.row_number().over(window)).filter(
        f"{place} <= {int(count)}"
    )


def top_n_rows(
    rows: DataFrame, order: SortOrder, count: int | None, output_col: str | None = None
) -> DataFrame:
    """Return the first ``count`` rows in the given order, with a 1-based row number in ``output_col`` if given.

    Each task keeps its local top N and a single task merges them, so filter a large scan with
    :func:`top_n_prefilter` first. Counts too large for one task use a distributed sort instead, and
    ``count=None`` returns all rows in order.
    """
    if count is None and not output_col:
        return rows.orderBy(*order)
    row_num_col = output_col or "_place"
    if count is None or count > MOST_LEADERS_MERGED:
        within_limit = "true" if count is None else f"{row_num_col} <= {int(count)}"
        return (
            with_row_number(rows, order, row_num_col)
            .filter(within_limit)
            .orderBy(row_num_col)
            .drop("_place")
        )
    top_rows = rows.orderBy(*order).limit(count)
    return (
        top_rows.withColumn(
            row_num_col, F.row_number().over(Window.orderBy(*order)).cast("long")
        )
        if output_col
        else top_rows
    )


def top_n_prefilter(rows: DataFrame, keys: Sequence[str], count: int | None) -> str:
    """Build a predicate matching the top ``count`` rows by numeric ``keys`` (descending, nulls last) and few others.

    A column-pruned scan builds a histogram of the first key to find the bin containing the cutoff.
    Only if that bin has too many rows is it subdivided, using the next key if all its rows tie.
    """
    above_cutoff = "false"
    at_cutoff = "true"
    keys = list(keys)
    bin_expr = None
    while keys and count:
        key = f"({keys[0]})"
        binned = select_columns(
            rows.filter(at_cutoff),
            cell=bin_expr or f"rint(asinh({key}) * {CELLS_PER_STEP // 16})",
            key=key,
        )
        bins = aggregate(
            binned,
            ["cell"],
            {"size": "count(*)", "low": "min(key)", "high": "max(key)"},
        ).collect()
        for _, bin_size, low, high in sorted(
            bins, key=lambda row: (row.low is not None, row.low), reverse=True
        ):
            if bin_size >= count:
                break
            count -= bin_size
        else:
            break
        above_bin = f"{key} IS NOT NULL" if low is None else f"{key} > {literal(high)}"
        within_bin = (
            f"{key} IS NULL"
            if low is None
            else f"{key} BETWEEN {literal(low)} AND {literal(high)}"
        )
        above_cutoff = f"{above_cutoff} OR {at_cutoff} AND {above_bin}"
        at_cutoff = f"{at_cutoff} AND {within_bin}"
        if bin_size <= count + SPARE_CONTENDERS:
            break
        if low == high:
            keys, bin_expr = keys[1:], None
        else:
            bin_expr = f"rint(({key} - {literal(low)}) / {literal(float(high - low))} * {CELLS_PER_STEP})"
    return f"({above_cutoff} OR {at_cutoff})"


def sort_by_score_desc(rows: DataFrame, score: str = "priority_score") -> DataFrame:
    """Sort by score descending. Tied rows are spread across partitions to avoid skew, in unspecified order."""
    with_partition_id = rows.selectExpr("*", "spark_partition_id() AS _origin")
    return with_partition_id.orderBy(F.desc(score), "_origin").drop("_origin")


def with_row_number(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order, which should have no ties.

    Rows are sorted into range partitions and numbered within each. The global row number is that local
    number plus the size of all preceding partitions, from an offset table with one row per partition.
    """
    numbered = stage(
        rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_sizes = aggregate(
        numbered, ["_range"], {"_count": "count(*)", "_first": "min(_serial)"}
    )
    offsets = select_columns(
        partition_sizes,
        "_range",
        _shift=f"sum(_count) {over([], '_range')} - _count - _first + 1",
    )
    return select_columns(
        numbered.join(F.broadcast(offsets), "_range"),
        *rows.columns,
        **{output_col: "_serial + _shift"},
    )


def compute_rank_metrics(
    rows: DataFrame,
    score: str,
    metric_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    rounded: bool = False,
) -> DataFrame:
    """Return one row per group and distinct ``_score``, with rank metrics such as :data:`PERCENTILE`.

    Set ``rounded`` for scores from 0 to 100 with two decimals: a group then has at most 10,001
    distinct scores, few enough to compute cumulative counts in one task.
    """
    keys = [*by, "_score"]
    counts = aggregate(
        with_columns(rows, {"_score": score}), keys, {"_count": "count(*)"}
    )
    cumulative_counts = (
        _cumulative_counts(counts, by)
        if rounded
        else _cumulative_counts_by_range(counts, by)
    )
    return select_columns(cumulative_counts, *keys, **metric_exprs)


def with_rank_metrics(
    rows: DataFrame,
    score: str,
    metric_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    rounded: bool = False,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Add the :func:`compute_rank_metrics` columns to every row. The score must be non-null.

    Pass ``counted_on`` to compute the metrics from a table with identical scores that is cheaper to read.
    """
    keys = [*by, "_score"]
    keyed_rows = with_columns(rows.drop(*metric_exprs), {"_score": score})
    rank_metrics = compute_rank_metrics(
        rows if counted_on is None else counted_on, score, metric_exprs, by, rounded
    )
    if rounded and not by:
        return null_safe_join(keyed_rows, F.broadcast(rank_metrics), keys, "left").drop(
            "_score"
        )
    return join_lookup(keyed_rows, stage(rank_metrics), keys, match_nulls=True).drop(
        "_score"
    )


def with_estimated_percentile(
    rows: DataFrame, score: str, percentile: str
) -> DataFrame:
    """Add an approximate score percentile, accurate to 0.25 points, without shuffling the rows.

    One scan estimates the boundaries of 1,024 equal-frequency buckets. Each row is then assigned to
    its bucket by binary search over that literal array.
    """
    levels = ", ".join(
        literal(bucket / PERCENTILE_PARTS) for bucket in range(1, PERCENTILE_PARTS)
    )
    boundaries = rows.selectExpr(
        f"percentile_approx({score}, array({levels}), {PERCENTILE_PARTS * 5})"
    ).collect()[0][0]
    boundaries_expr = f"from_json({literal(json.dumps(boundaries))}, 'array<double>')"
    bucketed = with_columns(rows, {"_part": "0"})
    step = PERCENTILE_PARTS // 2
    while step:
        bucketed = with_columns(
            bucketed,
            {
                "_part": f"_part + if({score} >= get({boundaries_expr}, _part + {step - 1}), {step}, 0)"
            },
        )
        step //= 2
    return select_columns(
        bucketed,
        *rows.columns,
        **{percentile: f"(_part + 0.5D) * {literal(100 / PERCENTILE_PARTS)}"},
    )


def _cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.selectExpr(
        "*",
        f"sum(_count) {over(by, '_score')} AS _through",
        f"sum(_count) {over(by)} AS _total",
    )


def _cumulative_counts_by_range(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative counts for high-cardinality scores as running sums per range partition plus offsets."""
    partitioned = stage(
        counts.repartitionByRange(*by, "_score").selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    partition_keys = [*by, "_range"]
    offsets = select_columns(
        aggregate(partitioned, partition_keys, {"_count": "sum(_count)"}),
        *partition_keys,
        _earlier=f"sum(_count) {over(by, '_range')} - _count",
        _total=f"sum(_count) {over(by)}",
    )
    local_sums = partitioned.selectExpr(
        "*", f"sum(_count) {over(partition_keys, '_score')} AS _within"
    )
    return null_safe_join(local_sums, offsets, partition_keys).selectExpr(
        "*", "_earlier + _within AS _through"
    )
