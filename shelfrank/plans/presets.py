"""Team-specific presets for the generic jobs. None of these values is a default of the underlying job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from shelfrank.functions.conditions import AUTHORIZED
from shelfrank.plans.exports import scores_csv_export
from shelfrank.plans.extracts import scoring_batch
from shelfrank.plans.steps import batch_filter
from shelfrank.settings import ScoringSettings
from shelfrank.sources.inputs import Sources

# Experimental weights. Two of the keys are not valid feature names, so the scorer warns about them.
TRIAL_SCORING = ScoringSettings(
    weights={
        "demand_score": 0.30,
        "availability_score": 0.25,
        "inv_price": 0.20,
        "inv_leadtime": 0.15,
        "is_authorized": 0.10,
    }
)


def categorized_batch(
    spark: SparkSession,
    sources: Sources,
    *,
    run_time: datetime | None = None,
    size: int | None = 1000,
    condition: str | Column = "category IS NOT NULL",
) -> DataFrame:
    """Build the next scoring batch from listings with a non-null category."""
    return scoring_batch(
        spark, sources, run_time=run_time, size=size, condition=condition
    )


def authorized_listings(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each component's latest listing from an authorized source."""
    return batch_filter(spark, sources, condition=AUTHORIZED)


def trial_scores_export(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = TRIAL_SCORING,
    target: str | None = None,
) -> DataFrame:
    """Score all valid listings with the experimental weights and export them to CSV."""
    return scores_csv_export(spark, sources, settings=settings, target=target)
