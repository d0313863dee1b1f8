"""Robust scaling: centre a feature on its median and divide by its interquartile range (IQR)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfrank.functions.sql import literal, or_zero, quoted
from shelfrank.operators.columns import (
    aggregate,
    numeric_columns,
    select_columns,
    with_columns,
)
from shelfrank.operators.joins import join_group_statistics
from shelfrank.operators.quantiles import grouped_quantiles, quantiles

QUARTILES = (0.25, 0.5, 0.75)
# Column name prefixes that identify continuous features.
SCALED_PREFIXES = ("log_", "inv_", "availability_", "demand_")
# An IQR below ten machine epsilons is floating-point noise, so the feature is only centred.
MIN_IQR = 2.2e-15

Quartiles = Mapping[str, Sequence[float]]


def scalable_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns that are treated as continuous features."""
    return [name for name in numeric_columns(df) if name.startswith(SCALED_PREFIXES)]


def divisor(q1: str, q3: str) -> str:
    """Return a SQL expression for the IQR, falling back to 1 if it is below ``MIN_IQR``."""
    return f"if({q3} - {q1} < {literal(MIN_IQR)}, 1D, {q3} - {q1})"


def approx_quartiles(column: str, relative_error: float) -> str:
    """Return an aggregate expression for a column's quartiles, with a rank error of at most ``relative_error``."""
    probabilities = ", ".join(map(literal, QUARTILES))
    return f"percentile_approx({or_zero(quoted(column))}, array({probabilities}), {round(1 / relative_error)})"


def fit_quartiles(
    df: DataFrame, columns: Sequence[str], relative_error: float | None = None
) -> Quartiles:
    """Compute each column's three quartiles, treating missing values as 0. Empty input yields all zeros."""
    if relative_error and columns:
        quartiles = (
            aggregate(
                df,
                [],
                {name: approx_quartiles(name, relative_error) for name in columns},
            )
            .first()
            .asDict()
        )
    else:
        quartiles = quantiles(
            df, {name: or_zero(quoted(name)) for name in columns}, QUARTILES
        )
    return {name: quartiles.get(name) or [0.0, 0.0, 0.0] for name in columns}


def apply_quartiles(df: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Scale columns using quartiles previously fitted on this or another DataFrame."""
    exprs = {
        name: _scale_expr(name, literal(median), divisor(literal(q1), literal(q3)))
        for name, (q1, median, q3) in quartiles.items()
    }
    return with_columns(df, exprs)


def robust_scale(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    relative_error: float | None = None,
) -> DataFrame:
    """Replace each column with (x - median) / (Q3 - Q1) per group, treating missing values as 0.

    Quartiles are exact unless ``relative_error``, a fraction of the row count, is given.
    """
    if not by or not columns:
        return apply_quartiles(df, fit_quartiles(df, columns, relative_error))
    aliases = {name: f"_quartiles_{i}" for i, name in enumerate(columns)}
    if relative_error:
        quartiles = aggregate(
            df,
            by,
            {
                alias: approx_quartiles(name, relative_error)
                for name, alias in aliases.items()
            },
        )
    else:
        filled_exprs = {alias: or_zero(quoted(name)) for name, alias in aliases.items()}
        quartiles = grouped_quantiles(df, filled_exprs, QUARTILES, by)
    statistics, exprs = {}, {}
    for name, alias in aliases.items():
        statistics |= {
            f"{alias}_median": f"{alias}[1]",
            f"{alias}_range": divisor(f"{alias}[0]", f"{alias}[2]"),
        }
        exprs[name] = _scale_expr(name, f"{alias}_median", f"{alias}_range")
    return with_columns(
        join_group_statistics(df, select_columns(quartiles, *by, **statistics), by),
        exprs,
    ).drop(*statistics)


def _scale_expr(column: str, median: str, iqr: str) -> str:
    return f"({or_zero(quoted(column))} - {median}) / {iqr}"
