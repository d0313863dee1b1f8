"""Exact quantiles for tables of any size, without a global sort.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. This module builds
a histogram of narrow bins instead, which tasks pre-aggregate before a small shuffle. Cumulative counts
identify the bin containing a target rank. The search converges if that bin has one distinct value or the
rank is its first or last; otherwise only that bin is subdivided in another pass.

Each pass narrows a search by a factor of 32,768. Discrete quantities such as inventory and demand
usually converge in one scan, and values below 1e290 never need more than four.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfrank.functions.sql import literal, over, quoted
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    select_columns,
    create_local_table,
)
from shelfrank.operators.joins import join_lookup
from shelfrank.storage.scratch import stage

BIN_BITS = 15

# Each search finds the value just below (side 0) or above (side 1) one quantile level of one column.
# `_fraction` is the interpolation weight between the two.
_SEARCH_KEYS = ("_column", "_level", "_side", "_fraction")
_BIN_AGGREGATES = {"_count": "count(*)", "_low": "min(_value)", "_high": "max(_value)"}


def quantiles(
    df: DataFrame, exprs: Mapping[str, str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute the linearly interpolated quantiles of each expression over all rows.

    Null and NaN values are ignored; an expression with no remaining values is omitted from the result.
    Only two search results per expression and level are collected to the driver.
    """
    if not exprs:
        return {}
    indexed_exprs = dict(enumerate(exprs.values()))
    searches = _first_pass(_unpivot_values(df, indexed_exprs, ()), levels, ())
    bounds = {}
    while True:
        results = searches.collect()
        bounds.update(
            {(row["_column"], row["_level"], row["_side"]): row for row in results}
        )
        unresolved = [row for row in results if row["_low"] < row["_high"]]
        if not unresolved:
            break
        values = _unpivot_values(
            df,
            {row["_column"]: indexed_exprs[row["_column"]] for row in unresolved},
            (),
        )
        searches = _next_pass(
            values,
            create_local_table(df.sparkSession, dict(searches.dtypes), unresolved),
            (),
        )

    def interpolate(col_idx: int, level_idx: int) -> float:
        lower_row = bounds[col_idx, level_idx, 0]
        upper_row = bounds[col_idx, level_idx, 1]
        low, high = lower_row["_low"], upper_row["_low"]
        return low if low == high else low + (high - low) * lower_row["_fraction"]

    return {
        name: [interpolate(col_idx, level_idx) for level_idx in range(len(levels))]
        for col_idx, name in enumerate(exprs)
        if (col_idx, 0, 0) in bounds
    }


def grouped_quantiles(
    df: DataFrame, exprs: Mapping[str, str], levels: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with an array of quantiles for each expression, in the order of ``levels``.

    Supports any number of groups of any size. Null keys form their own group.
    """
    indexed_exprs = dict(enumerate(exprs.values()))
    passes = [stage(_first_pass(_unpivot_values(df, indexed_exprs, by), levels, by))]
    while True:
        unresolved = passes[-1].filter("_low < _high")
        unresolved_exprs = {
            col_idx: indexed_exprs[col_idx]
            for [col_idx] in select_columns(unresolved, "_column").distinct().collect()
        }
        if not unresolved_exprs:
            break
        passes.append(
            stage(_next_pass(_unpivot_values(df, unresolved_exprs, by), unresolved, by))
        )

    def build_interpolation_expr(col_idx: int, level_idx: int) -> str:
        filter_clause = f"FILTER (WHERE _column = {col_idx} AND _level = {level_idx})"
        low = f"min(_low) {filter_clause}"
        high = f"max(_low) {filter_clause}"
        return f"if({low} = {high}, {low}, {low} + ({high} - {low}) * max(_fraction) {filter_clause})"

    quantile_exprs = {
        name: f"array({', '.join(build_interpolation_expr(col_idx, level_idx) for level_idx in range(len(levels)))})"
        for col_idx, name in enumerate(exprs)
    }
    return aggregate(union_by_name(passes).filter("_low = _high"), by, quantile_exprs)


def _unpivot_values(
    df: DataFrame, indexed_exprs: Mapping[int, str], by: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and expression (indexed by ``_column``), dropping null and NaN values."""
    double_exprs = ", ".join(
        f"double({indexed_exprs.get(col_idx, 'NULL')})"
        for col_idx in range(max(indexed_exprs) + 1)
    )
    unpivoted = df.selectExpr(
        *map(quoted, by), f"posexplode(array({double_exprs})) AS (_column, _value)"
    )
    return unpivoted.filter("_value IS NOT NULL AND NOT isnan(_value)")


def _first_pass(
    values: DataFrame, levels: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Initialize all searches using bins that widen with magnitude, so the value range need not be known."""
    # Veltkamp splitting keeps the leading bits of a double; clamping prevents overflow.
    clamped = "least(greatest(_value, -1e290), 1e290)"
    scaled = f"{clamped} * {literal(2.0 ** (52 - BIN_BITS) + 1)}"
    binned = values.selectExpr("*", f"{scaled} - ({scaled} - {clamped}) AS _cell")
    group_keys = [*by, "_column"]
    bins = aggregate(binned, [*group_keys, "_cell"], _BIN_AGGREGATES).selectExpr(
        "*",
        f"sum(_count) {over(group_keys, '_low')} - _count AS _before",
        f"sum(_count) {over(group_keys)} AS _total",
    )
    search_structs = ", ".join(
        f"struct({level_idx}, {side}, {literal(float(level))})"
        for level_idx, level in enumerate(levels)
        for side in (0, 1)
    )
    position = "(_total - 1) * _share"
    bins_with_ranks = bins.selectExpr(
        "*", f"inline(array({search_structs})) AS (_level, _side, _share)"
    ).selectExpr(
        "*",
        f"{position} - floor({position}) AS _fraction",
        f"if(_side = 0, floor({position}), ceil({position})) AS _rank",
    )
    return _find_rank_bins(bins_with_ranks, by)


def _next_pass(values: DataFrame, searches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Narrow each search by splitting its interval into equal-width bins."""
    joined = join_lookup(
        values, searches, [*by, "_column"], "inner", match_nulls=bool(by)
    )
    # Each endpoint gets its own bin, so a search makes progress even if its interval is infinite.
    binned = joined.filter("_value BETWEEN _low AND _high").selectExpr(
        "*",
        f"""CASE _value WHEN _low THEN -1D WHEN _high THEN -2D
            ELSE rint(try_divide(_value - _low, _high - _low) * {2 ** BIN_BITS})
        END AS _cell""",
    )
    group_keys = [*by, *_SEARCH_KEYS, "_rank"]
    bins = aggregate(binned, [*group_keys, "_cell"], _BIN_AGGREGATES)
    return _find_rank_bins(
        bins.selectExpr(
            "*", f"sum(_count) {over(group_keys, '_low')} - _count AS _before"
        ),
        by,
    )


def _find_rank_bins(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each search's remaining interval and its zero-based target rank within that interval."""
    return select_columns(
        bins.filter("_rank >= _before AND _rank < _before + _count"),
        *by,
        *_SEARCH_KEYS,
        _low="if(_rank = _before + _count - 1, _high, _low)",
        _high="if(_rank = _before, _low, _high)",
        _rank="_rank - _before",
    )
