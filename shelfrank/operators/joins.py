"""Skew-aware joins.

A side within the session's broadcast threshold is broadcast, which avoids the shuffle and any skew.
Otherwise, hot keys are detected by sampling. Their rows are salted across all shuffle partitions, and the
matching rows on the other side are replicated for each salt. Hot key detection affects only partition
balance, never the result.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.sql import is_in, literal, quoted
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    estimated_bytes,
    select_columns,
    shuffle_partitions,
    with_columns,
)
from shelfrank.storage.scratch import stage

SKEW_SAMPLE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per join key."""

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if match_nulls
            else left.join(right, on, how)
        )

    if fits_broadcast(lookup):
        return join(df, F.broadcast(lookup), list(keys))
    dtypes = dict(df.dtypes)
    typed_keys = ", ".join(f"try_cast({quoted(key)} AS {dtypes[key]})" for key in keys)
    key_hash = f"xxhash64({typed_keys})"
    hot_keys = _find_hot_keys(df, key_hash)
    if not hot_keys:
        return join(df, lookup, list(keys))
    return join(*_add_salt(df, lookup, key_hash, hot_keys, ()), [*keys, "_salt"]).drop(
        "_salt"
    )


def skew_left_join(
    left: DataFrame, right: DataFrame, key: str, left_is_unique: bool = False
) -> DataFrame:
    """Left join with skew handling on both sides; each hot key is salted on the side where it has more rows."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), key, "left")
    key_expr = quoted(key)
    left_counts = {} if left_is_unique else _find_hot_keys(left, key_expr)
    right_hot_keys = {
        value
        for value, count in _find_hot_keys(right, key_expr).items()
        if count > left_counts.get(value, 0)
    }
    left_hot_keys = left_counts.keys() - right_hot_keys
    if not (left_hot_keys or right_hot_keys):
        return left.join(right, key, "left")
    left, right = _add_salt(left, right, key_expr, left_hot_keys, right_hot_keys)
    joined = left.join(
        right.selectExpr("*", "true AS _matched"), [key, "_salt"], "left"
    )
    # A replicated left row always matches under at least one salt, so its unmatched replicas can be dropped.
    return joined.filter(
        f"_matched OR {is_in(key_expr, right_hot_keys)} IS NOT TRUE"
    ).drop("_salt", "_matched")


def _find_hot_keys(df: DataFrame, key_expr: str) -> dict:
    """Return the non-null keys that would fill at least half a shuffle partition, with their sampled counts.

    There can be at most two such keys per partition.
    """
    num_partitions = shuffle_partitions(df)
    sampled_keys = (
        df.sample(SKEW_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_expr} AS value")
        .filter("value IS NOT NULL")
    )
    counts = dict(
        sampled_keys.rollup("value")
        .count()
        .orderBy(F.desc("count"))
        .take(2 * num_partitions + 1)
    )
    total = counts.pop(None, 0)
    return {
        key: count
        for key, count in counts.items()
        if 2 * count * num_partitions >= total
    }


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    key_expr: str,
    left_hot_keys: Collection,
    right_hot_keys: Collection,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides. Hot key rows get one salt on the skewed side and every salt on the other."""
    num_salts = shuffle_partitions(left)

    def salt_side(
        df: DataFrame, salted_keys: Collection, replicated_keys: Collection
    ) -> DataFrame:
        # Salt by partition ID: unlike a random salt it is stable on retry, and unlike a hash it spreads duplicate rows.
        salted_df = df.selectExpr(
            "*",
            f"if({is_in(key_expr, salted_keys)}, pmod(spark_partition_id(), {num_salts}), 0) AS _salt",
        )
        explode_expr = f"explode(if({is_in(key_expr, replicated_keys)}, sequence(0, {num_salts - 1}), array(_salt))) AS _salt"
        return (
            salted_df.selectExpr("* EXCEPT (_salt)", explode_expr)
            if replicated_keys
            else salted_df
        )

    return salt_side(left, left_hot_keys, right_hot_keys), salt_side(
        right, right_hot_keys, left_hot_keys
    )


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("pn",)
) -> DataFrame:
    """Return rows of ``left`` whose key is in ``right``. Duplicate keys do not fan out; nulls never match."""
    return select_columns(
        join_lookup(left, select_columns(right, *keys).distinct(), keys, "left_semi"),
        *left.columns,
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose key is not in ``right``. Keys must be unique on both sides.

    An anti join cannot broadcast its left side. If that is the small side, its keys are used to
    prefilter ``right``, which is then scanned but not shuffled.
    """
    left_keys = select_columns(left, *keys)
    right_keys = select_columns(right, *keys)
    if fits_broadcast(left_keys) and not fits_broadcast(right_keys):
        right_keys = right_keys.join(F.broadcast(left_keys), list(keys), "left_semi")
    return select_columns(left.join(right_keys, list(keys), "left_anti"), *left.columns)


def join_group_statistics(
    df: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add group statistics to every row, evaluating them eagerly and only once.

    ``statistics`` has one row per group. Without grouping columns it is a single row, whose values
    are inlined into the query plan as literals.
    """
    if by:
        return join_lookup(df, stage(statistics), by, match_nulls=True)
    [stats_row] = statistics.collect()
    literals = {
        name: f"CAST({literal(stats_row[name])} AS {dtype})"
        for name, dtype in statistics.dtypes
    }
    return with_columns(df, literals)


def align_by_key(
    tables: Mapping[str, DataFrame], value_col: str, best: str = "max", key: str = "pn"
) -> DataFrame:
    """Combine tables into one row per key found in any of them, with one column per table.

    Each column holds the ``best`` ('max' or 'min') ``value_col`` for the key in that table, or null. This
    is a full outer join of any number of tables in a single shuffle, with no fan-out from duplicate keys.
    """
    projections = [
        select_columns(table, key, **{name: quoted(value_col)})
        for name, table in tables.items()
    ]
    return aggregate(
        union_by_name(projections),
        [key],
        {name: f"{best}({quoted(name)})" for name in tables},
    )
