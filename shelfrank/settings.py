"""Scoring configuration: weights, feature lists, alert thresholds and run settings."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from shelfrank.functions.scores import Boost

JOB_VERSION = "1.0.0"

DEFAULT_SEED = 42

# Built-in weighting strategies. Each assigns one weight to each of the five features, in this order.
WEIGHTED_FEATURES = (
    "demand_score",
    "availability_score",
    "inv_leadtime_weeks",
    "inv_moq",
    "is_authorized",
)
STRATEGIES = {
    "balanced": dict(zip(WEIGHTED_FEATURES, (0.35, 0.35, 0.15, 0.10, 0.05))),
    "demand_focused": dict(zip(WEIGHTED_FEATURES, (0.50, 0.25, 0.15, 0.05, 0.05))),
    "availability_focused": dict(
        zip(WEIGHTED_FEATURES, (0.20, 0.50, 0.20, 0.05, 0.05))
    ),
}


@dataclass(frozen=True)
class ScoringSettings:
    """Parameters that control score computation.

    Attributes:
        weights: Weight per feature. Weights are used as given and never normalized.
        log_columns: Columns that get a ``log_<name>`` feature.
        inverse_columns: Columns that get an ``inv_<name>`` feature.
        extra_features: Additional features, as a mapping of name to SQL expression. They can reference
            the scaled features and be weighted, but are not scaled themselves.
        boosts: Custom boost rules that replace the four built-in ones.
        raw_demand_boost: Base the built-in high-demand boost on raw rather than scaled demand.
        impute: Impute missing inventory, lead time, order quantity and demand before scoring.
        normalize: Normalize the final score to the range 0..100.
        quartile_error: Relative error for approximate quartiles, or None for exact quartiles.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict(STRATEGIES["balanced"])
    )
    log_columns: tuple[str, ...] = ("inventory", "moq")
    inverse_columns: tuple[str, ...] = ("leadtime_weeks", "moq")
    extra_features: Mapping[str, str] = field(default_factory=dict)
    boosts: tuple[Boost, ...] | None = None
    raw_demand_boost: bool = False
    impute: bool = False
    normalize: bool = True
    quartile_error: float | None = None

    def overriding(self, weights: Mapping[str, float]) -> ScoringSettings:
        """Return a copy of these settings with ``weights`` merged over the existing weights."""
        return replace(self, weights={**self.weights, **weights})

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ScoringSettings:
        """Build settings from a mapping, such as one parsed from a TOML or JSON file."""
        config = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        if config.get("boosts") is not None:
            config["boosts"] = tuple(Boost(**boost) for boost in config["boosts"])
        return cls(**config)


@dataclass(frozen=True)
class AlertThresholds:
    """Minimum throughput (rows per second), fraction of rows scored above 0, and mean score for a healthy run."""

    processing_rate: float = 1000.0
    success_rate: float = 0.95
    avg_score: float = 30.0


@dataclass(frozen=True)
class Sampling:
    """Sampling options for development runs. ``method`` is 'random', 'top_demand' or 'balanced'."""

    method: str = "random"
    size: int = 10_000
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class RunSettings:
    """Settings for a scheduled run.

    Attributes:
        environment: Label for the run's metrics record.
        config_version: Label for the run's metrics record.
        dry_run: Validate and score without writing any output.
        fail_on_issues: Fail on a validation issue instead of warning.
        sampling: Sampling options, or None to score the full catalog.
    """

    environment: str = "production"
    config_version: str = "default"
    dry_run: bool = False
    fail_on_issues: bool = False
    sampling: Sampling | None = None
    scoring: ScoringSettings = field(default_factory=ScoringSettings)
    alerts: AlertThresholds = field(default_factory=AlertThresholds)

    @classmethod
    def from_toml(cls, text: str) -> RunSettings:
        """Parse settings from TOML text. Omitted keys use their defaults; unknown keys raise ``ValueError``."""
        parsers = {
            "sampling": lambda section: Sampling(**section),
            "scoring": ScoringSettings.from_dict,
            "alerts": lambda section: AlertThresholds(**section),
        }
        config = tomllib.loads(text)
        try:
            return cls(
                **{
                    name: parsers[name](value) if name in parsers else value
                    for name, value in config.items()
                }
            )
        except TypeError as error:
            raise ValueError(f"invalid settings: {error}") from None


DEFAULT_SCORING = ScoringSettings()
DEFAULT_ALERTS = AlertThresholds()
DEFAULT_RUN = RunSettings()
