"""Expressions that compute scores from features and bucket scores into bands."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from shelfrank.functions.conditions import AUTHORIZED, ZERO_LEADTIME, UNAVAILABLE
from shelfrank.functions.sql import fold_left, nan_to_null, literal, or_zero, quoted

# Lower bounds of the bands in daily reports and run metrics. Below the lowest bound, positive
# scores are 'very_low' and all others fall into a separate non-positive band.
PRIORITY_BANDS = {"high": 90, "medium": 70, "low": 50}
METRIC_BANDS = {"very_high": 90, "high": 70, "medium": 50, "low": 30}


@dataclass(frozen=True)
class Boost:
    """A business rule that multiplies the score of rows matching the SQL ``condition``."""

    name: str
    condition: str
    multiplier: float


def standard_boosts(
    columns: Collection[str], raw_demand: bool = False
) -> tuple[Boost, ...]:
    """Return the four built-in boosts in application order, adapted to the available columns.

    The high-demand boost uses the scaled feature unless ``raw_demand`` is set, so by default it matches
    only components more than 100 interquartile ranges above the median.
    """

    def expr_if_present(column: str, expr: str, default: str = "false") -> str:
        return expr if column in columns else default

    inventory = expr_if_present("inventory", nan_to_null("inventory"), "0D")
    moq = expr_if_present("moq", nan_to_null("moq"), "1D")
    demand = nan_to_null("demand_all_time") if raw_demand else "demand_score"
    return (
        Boost("ample_stock", f"{inventory} >= 10 * {moq}", 1.1),
        Boost("immediate_ship", expr_if_present("leadtime_weeks", ZERO_LEADTIME), 1.15),
        Boost("authorized_source", expr_if_present("source_type", AUTHORIZED), 1.05),
        Boost(
            "high_demand", expr_if_present("demand_all_time", f"{demand} > 100"), 1.08
        ),
    )


def weighted_sum(
    weights: Mapping[str, float], non_null_features: Collection[str] = ()
) -> str:
    """Compute the weighted sum of the features, in the given order.

    Missing values are treated as 0. The null and NaN check is skipped for ``non_null_features``.
    """
    feature_exprs = {
        name: quoted(name) if name in non_null_features else or_zero(quoted(name))
        for name in weights
    }
    return " + ".join(
        [
            "0D",
            *(
                f"{feature_exprs[name]} * {literal(float(weight))}"
                for name, weight in weights.items()
            ),
        ]
    )


def is_unavailable(columns: Collection[str]) -> str:
    """Check whether a component is out of stock with a long lead time; false if either value is missing."""
    return (
        f"coalesce({UNAVAILABLE}, false)"
        if {"inventory", "leadtime_weeks"} <= set(columns)
        else "false"
    )


def zero_if_unavailable(score: str, columns: Collection[str]) -> str:
    """Set the score to 0 for unavailable components."""
    return f"if({is_unavailable(columns)}, 0D, {score})"


def boosted(score: str, boosts: Iterable[Boost]) -> str:
    """Multiply the score by the multiplier of each matching boost. A negative score becomes more negative."""
    factors = [
        f"if({boost.condition}, {literal(float(boost.multiplier))}, 1D)"
        for boost in boosts
    ]
    return fold_left(score, "*", factors)


def min_max_normalize(score: str, min_score: str, max_score: str) -> str:
    """Min-max scale the score to 0..100, rounded to two decimals; 50 if the range is empty.

    Rounds half to even on the binary value, as NumPy does. ``round`` and ``bround`` use the
    decimal representation instead and give different results.
    """
    fraction = (
        f"coalesce(try_divide({score} - {min_score}, {max_score} - {min_score}), 0.5D)"
    )
    return f"rint(least(greatest({fraction}, 0D), 1D) * 100D * 100D) / 100D"


def ranking_key(score: str) -> str:
    """Scale a raw score by 1e9 and round half away from zero, so floating-point error does not break ties."""
    scaled = f"({score} * 1e9)"
    return f"if(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + signum({scaled}) / 2, rint({scaled}))"


def band(score: str, bounds: Mapping[str, float], non_positive_label: str) -> str:
    """Map a score to its band name, or null if the score is missing."""
    when_clauses = " ".join(
        f"WHEN {nan_to_null(score)} >= {bound} THEN '{name}'"
        for name, bound in bounds.items()
    )
    return f"CASE {when_clauses} WHEN {nan_to_null(score)} > 0 THEN 'very_low' WHEN {score} <= 0 THEN '{non_positive_label}' END"


def band_counts(score: str, bounds: Mapping[str, float]) -> dict[str, str]:
    """Return a count aggregate for each band of positive scores, highest band first."""
    counts = {}
    below_upper_bound = f"NOT isnan({score})"
    for name, bound in bounds.items():
        counts[name] = f"count_if({score} >= {bound} AND {below_upper_bound})"
        below_upper_bound = f"{score} < {bound}"
    return {**counts, "very_low": f"count_if({score} > 0 AND {below_upper_bound})"}
