"""Helpers for safely embedding identifiers and literals in SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime, timezone

_MAX_INLINE_TERMS = 32


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Format a Python value as a typed SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        aware_dt = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return f"TIMESTAMP_LTZ '{aware_dt.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark would expand ${...} as a variable.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def is_in(value: str, options: Iterable) -> str:
    """Build an IN predicate from Python values. None in ``options`` matches null."""
    options = list(options)
    in_list = ", ".join(literal(option) for option in options if option is not None)
    predicates = [
        f"{value} IN ({in_list})" if in_list else "false",
        *([f"{value} IS NULL"] if None in options else []),
    ]
    return f"({' OR '.join(predicates)})"


def fold_left(initial: str, operator: str, terms: Iterable[str]) -> str:
    """Left-fold any number of same-typed terms: ``initial operator term operator term ...``.

    Short chains are inlined, which is fastest. Long ones use ``aggregate`` to avoid nesting too deeply for the planner.
    """
    terms = list(terms)
    if len(terms) <= _MAX_INLINE_TERMS:
        return f" {operator} ".join([f"({initial})", *terms])
    return f"aggregate(array({', '.join(terms)}), {initial}, (so_far, term) -> so_far {operator} term)"


def over(partition_by: Iterable[str], order_by: str = "") -> str:
    """Build an OVER clause. With ``order_by``, the window frame spans the first row through the current row."""
    partition_cols = listed(partition_by)
    clauses = [f"PARTITION BY {partition_cols}"] if partition_cols else []
    if order_by:
        clauses.append(
            f"ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        )
    return f"OVER ({' '.join(clauses)})"


def nan_to_null(expr: str) -> str:
    """Cast to double and replace NaN with null, since Spark orders NaN above every other number."""
    return f"nanvl(double({expr}), NULL)"


def or_zero(expr: str) -> str:
    """Cast to double and replace null and NaN with 0."""
    return f"nanvl(coalesce(double({expr}), 0D), 0D)"


def flag(condition: str) -> str:
    """Convert a condition to 1 if true, or 0 if false or null."""
    return f"if({condition}, 1L, 0L)"
