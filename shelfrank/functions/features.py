"""Feature expressions that depend only on the current row."""

from __future__ import annotations

from collections.abc import Collection

from shelfrank.functions.conditions import AUTHORIZED, ZERO_LEADTIME, IN_STOCK
from shelfrank.functions.sql import flag, nan_to_null, or_zero, quoted

# Maps each binary feature to its required column and predicate.
FLAG_FEATURES = {
    "is_authorized": ("source_type", AUTHORIZED),
    "has_datasheet": ("datasheet", "datasheet IS NOT NULL"),
    "in_stock": ("inventory", IN_STOCK),
    "immediate_availability": ("leadtime_weeks", ZERO_LEADTIME),
}

# Availability weights for being in stock, zero lead time and stock coverage (inventory / MOQ),
# followed by the caps on stock coverage and on the total score.
IN_STOCK_WEIGHT = 0.5
ZERO_LEADTIME_WEIGHT = 0.3
STOCK_COVERAGE_WEIGHT = 0.2
MAX_STOCK_COVERAGE = 10
MAX_AVAILABILITY = 2


def log_feature(column: str) -> str:
    """Compute ln(1 + x) to compress a long tail. Missing and negative values are treated as 0."""
    return f"log1p(greatest({or_zero(quoted(column))}, 0D))"


def inverse_feature(column: str) -> str:
    """Compute 1 / (1 + x) for features where lower is better. Missing and negative values are treated as 0."""
    return f"1D / (1D + greatest({or_zero(quoted(column))}, 0D))"


def flag_features(columns: Collection[str]) -> dict[str, str]:
    """Return expressions for the binary features whose required column is in ``columns``."""
    return {
        name: flag(condition)
        for name, (required_col, condition) in FLAG_FEATURES.items()
        if required_col in columns
    }


def _availability_score(stock_coverage: str, is_zero_leadtime: str) -> str:
    return (
        f"{IN_STOCK_WEIGHT}D * {flag(IN_STOCK)} + {ZERO_LEADTIME_WEIGHT}D * {flag(is_zero_leadtime)}"
        f" + {STOCK_COVERAGE_WEIGHT}D * {stock_coverage}"
    )


def availability_score(has_leadtime: bool = True) -> str:
    """Score a component's availability from 0 to 2, or null if inventory or MOQ is missing."""
    stock_coverage = (
        f"least(double(inventory) / greatest(double(moq), 1D), {MAX_STOCK_COVERAGE}D)"
    )
    raw_score = _availability_score(
        stock_coverage, ZERO_LEADTIME if has_leadtime else "false"
    )
    # least and greatest skip nulls, so without this guard missing inventory would get the maximum score.
    is_missing = f"{nan_to_null('inventory')} IS NULL OR {nan_to_null('moq')} IS NULL"
    return (
        f"if({is_missing}, NULL, greatest(least({raw_score}, {MAX_AVAILABILITY}D), 0D))"
    )


def batch_extract_features() -> dict[str, str]:
    """Return the unscaled feature expressions for batch extracts.

    These intentionally differ from the scorer's features: values are not capped or clamped, a missing
    MOQ defaults to 1, and an undefined logarithm or inverse is null.
    """
    moq = f"coalesce({nan_to_null('moq')}, 1D)"
    stock_coverage = (
        f"coalesce(try_divide({nan_to_null('inventory')}, {nan_to_null('moq')}), 0D)"
    )
    return {
        **{name: flag(condition) for name, (_, condition) in FLAG_FEATURES.items()},
        "availability_score": _availability_score(stock_coverage, ZERO_LEADTIME),
        "log_inventory": f"ln(1D + {or_zero('inventory')})",
        "log_moq": f"ln(1D + {moq})",
        "inv_leadtime": f"try_divide(1D, 1D + {or_zero('leadtime_weeks')})",
        "inv_moq": f"try_divide(1D, 1D + {moq})",
    }
