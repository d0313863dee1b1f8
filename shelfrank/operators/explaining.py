"""Explain component scores by breaking them down into feature contributions and boosts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfrank.functions import scores
from shelfrank.functions.sql import literal
from shelfrank.operators.columns import aggregate, with_columns
from shelfrank.operators.scoring import FeatureSet
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings

TERM_NAMES = {
    "demand_score": "demand_term",
    "availability_score": "availability_term",
    "inv_leadtime_weeks": "leadtime_term",
    "inv_moq": "moq_term",
    "is_authorized": "source_term",
}


def explain_scores(
    df: DataFrame, settings: ScoringSettings = DEFAULT_SCORING
) -> DataFrame:
    """Add each feature's weighted term, the ``zeroed`` flag, the matching ``boosts`` and their ``boost_factor``."""
    features = FeatureSet.build(df, settings).scaled()
    term_exprs = {
        TERM_NAMES.get(name, f"{name}_term"): scores.weighted_sum({name: weight})
        for name, weight in settings.weights.items()
        if name in features.rows.columns
    }
    base_scores_df = features.evaluate(
        {**term_exprs, "base_score": features.base_score(settings.weights)}
    )
    match_exprs = [
        f"if({boost.condition}, array({literal(boost.name)}), array())"
        for boost in features.boosts
    ]
    explained_df = with_columns(
        base_scores_df,
        {
            "zeroed": scores.is_unavailable(df.columns),
            "boosts": f"concat({', '.join(['CAST(array() AS array<string>)', *match_exprs])})",
            "boost_factor": scores.boosted("1D", features.boosts),
            "boosted_score": scores.boosted("base_score", features.boosts),
        },
    )
    return features.without_hidden(explained_df)


def count_boosts(
    df: DataFrame, settings: ScoringSettings = DEFAULT_SCORING
) -> DataFrame:
    """Return one row per boost, with its ``multiplier`` and the number of ``matched_rows``."""
    features = FeatureSet.build(df, replace(settings, weights={})).scaled()
    count_exprs = ", ".join(
        f"struct({literal(boost.name)} AS boost, {literal(float(boost.multiplier))} AS multiplier, "
        f"count_if({boost.condition}) AS matched_rows)"
        for boost in features.boosts
    )
    counts_type = "array<struct<boost:string,multiplier:double,matched_rows:bigint>>"
    counts_df = aggregate(
        features.evaluate({}),
        [],
        {"_counts": f"CAST(array({count_exprs}) AS {counts_type})"},
    )
    return counts_df.selectExpr("inline(_counts)")
