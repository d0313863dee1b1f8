"""Jobs that produce feature tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.features import batch_extract_features
from shelfrank.functions.sql import nan_to_null, quoted
from shelfrank.operators.columns import select_columns
from shelfrank.operators.features import add_row_features, engineer, feature_formulas
from shelfrank.operators.listings import with_leadtime_weeks
from shelfrank.operators.scaling import scalable_columns
from shelfrank.operators.scoring import FeatureSet
from shelfrank.plans.feeds import read_components, read_listings
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.sources.inputs import Sources

PRICE_DEMAND_RATIO = {
    "price_demand_ratio": f"try_divide({nan_to_null('first_price')}, demand_all_time + 1)"
}


def row_features(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Compute the unscaled logarithmic, inverse, binary and composite scoring features for each row."""
    components = read_components(spark, sources)
    return select_columns(
        add_row_features(components, settings),
        "row_id",
        *feature_formulas(components.columns, settings),
    )


def engineer_features(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Build the full feature table, scaling continuous features by their median and interquartile range."""
    components = read_components(spark, sources)
    feature_cols = [
        *feature_formulas(components.columns, settings),
        *scalable_columns(components),
        *settings.extra_features,
    ]
    return select_columns(
        engineer(components, settings), "row_id", *dict.fromkeys(feature_cols)
    )


def custom_features(
    spark: SparkSession,
    sources: Sources,
    *,
    formulas: Mapping[str, str] = PRICE_DEMAND_RATIO,
) -> DataFrame:
    """Return user-defined features alongside price and scaled demand. The default feature is their ratio.

    To weight these features, pass the same formulas to the scorer as ``extra_features``.
    """
    settings = ScoringSettings(
        weights={"demand_all_time": 1.0}, boosts=(), extra_features=formulas
    )
    features_df = (
        FeatureSet.build(read_components(spark, sources), settings).scaled().rows
    )
    base_exprs = {
        "first_price": nan_to_null("first_price"),
        "demand_all_time": "demand_all_time",
    }
    return select_columns(
        features_df, "row_id", **base_exprs, **{name: quoted(name) for name in formulas}
    )


def batch_features(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the batch extract's unscaled, uncapped features for every listing."""
    return select_columns(
        with_leadtime_weeks(read_listings(spark, sources)),
        "listing_id",
        "pn",
        **batch_extract_features(),
    )
