"""Feature engineering on raw component columns. A feature is added only if its input columns exist."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from shelfrank.functions import features
from shelfrank.functions.sql import or_zero
from shelfrank.operators.columns import with_columns
from shelfrank.operators.scaling import robust_scale, scalable_columns
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings

# Default value for each input column when imputation is enabled.
IMPUTED_VALUES = {"inventory": 0, "leadtime_weeks": 0, "moq": 1, "demand_all_time": 0}


def fill_missing(df: DataFrame) -> DataFrame:
    """Impute null and NaN inputs: 0 for inventory, lead time and demand, and 1 for minimum order quantity."""
    fill_values = {
        name: value for name, value in IMPUTED_VALUES.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def feature_formulas(
    columns: Collection[str], settings: ScoringSettings = DEFAULT_SCORING
) -> dict[str, str]:
    """Return SQL expressions, keyed by name, for the standard features computable from ``columns``."""
    exprs = {
        **{
            f"log_{name}": features.log_feature(name)
            for name in settings.log_columns
            if name in columns
        },
        **{
            f"inv_{name}": features.inverse_feature(name)
            for name in settings.inverse_columns
            if name in columns
        },
        **features.flag_features(columns),
    }
    if "inventory" in columns and "moq" in columns:
        exprs["availability_score"] = features.availability_score(
            "leadtime_weeks" in columns
        )
    if "demand_all_time" in columns:
        exprs["demand_score"] = or_zero("demand_all_time")
    return exprs


def add_row_features(
    df: DataFrame, settings: ScoringSettings = DEFAULT_SCORING
) -> DataFrame:
    """Add the logarithmic, inverse, binary and composite features, unscaled."""
    return with_columns(df, feature_formulas(df.columns, settings))


def add_extra_features(df: DataFrame, settings: ScoringSettings) -> DataFrame:
    """Add user-defined features sequentially, so each can reference earlier ones."""
    for name, expr in settings.extra_features.items():
        df = with_columns(df, {name: expr})
    return df


def add_extract_features(df: DataFrame) -> DataFrame:
    """Add the uncapped, unscaled features included in batch extracts."""
    return with_columns(df, features.batch_extract_features())


def engineer(
    df: DataFrame, settings: ScoringSettings = DEFAULT_SCORING, by: Sequence[str] = ()
) -> DataFrame:
    """Build the full feature table: row features, robust scaling, then user-defined features.

    Every numeric column named ``log_*``, ``inv_*``, ``availability_*`` or ``demand_*`` is scaled in
    place, including the inputs ``demand_all_time`` and ``demand_index``. Other columns pass through.
    """
    features_df = add_row_features(
        fill_missing(df) if settings.impute else df, settings
    )
    scaled_df = robust_scale(
        features_df, scalable_columns(features_df), by, settings.quartile_error
    )
    return add_extra_features(scaled_df, settings)
