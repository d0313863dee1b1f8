"""Helpers for shaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from shelfrank.functions.sql import literal, quoted


def aliased_exprs(exprs: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into aliased expressions for ``selectExpr``."""
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]


def with_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection; every expression is evaluated against the input columns."""
    return (
        rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
        if exprs
        else rows
    )


def select_columns(rows: DataFrame, *names: str, **exprs: str) -> DataFrame:
    """Select the named columns, plus columns computed from SQL expressions."""
    return rows.selectExpr(*map(quoted, names), *aliased_exprs(exprs))


def aggregate(
    rows: DataFrame, group_by: Iterable[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate by the ``group_by`` columns, or globally into a single row if there are none."""
    grouped = rows.groupBy(*(F.expr(quoted(name)) for name in group_by))
    return grouped.agg(*map(F.expr, aliased_exprs(exprs)))


def unpivot(
    rows: DataFrame,
    id_columns: Iterable[str],
    exprs: Mapping,
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Return one row per input row and expression, with the expression's key in ``label_col``. Nulls are kept."""
    entries = ", ".join(
        f"struct({literal(key)} AS k, {expr} AS v)" for key, expr in exprs.items()
    )
    return rows.selectExpr(
        *map(quoted, id_columns),
        f"inline(array({entries})) AS ({label_col}, {value_col})",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]


def derived(expr: str, name: str) -> Column:
    """Create a substitute for a missing input column, tagged with metadata that :func:`is_derived` checks."""
    return F.expr(expr).alias(name, metadata={"derived": True})


def is_derived(rows: DataFrame, name: str) -> bool:
    """Return whether a column substitutes for a missing input column, in which case its ordering is meaningless."""
    return "derived" in rows.schema[name].metadata


def create_local_table(
    spark: SparkSession, column_types: Mapping[str, str], records: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from records inlined in the query plan, so the optimizer knows its size."""
    padded_records = records or [[None] * len(column_types)]
    values = ", ".join(
        f"({', '.join(map(literal, record))})" for record in padded_records
    )
    casts = {
        name: f"CAST(col{position} AS {data_type})"
        for position, (name, data_type) in enumerate(column_types.items(), 1)
    }
    return spark.sql(
        f"SELECT {', '.join(aliased_exprs(casts))} FROM VALUES {values} WHERE {literal(bool(records))}"
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate that the optimizer uses for broadcast decisions. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
