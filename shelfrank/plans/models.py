"""Jobs that fit, save and apply models."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank import clock
from shelfrank.functions.sql import literal
from shelfrank.learning.leadtimes import LeadtimeModel
from shelfrank.learning.segments import SegmentationModel
from shelfrank.learning.weights import fit_weights
from shelfrank.operators.columns import select_columns, create_local_table, with_columns
from shelfrank.operators.features import add_row_features
from shelfrank.operators.scaling import apply_quartiles, fit_quartiles
from shelfrank.operators.scoring_model import ScoringModel
from shelfrank.plans.catalog import stage_catalog
from shelfrank.plans.feeds import FEEDS, read_changes, read_components
from shelfrank.schemas import SCORE_DRIVING_COLUMNS, SCORER_INPUT
from shelfrank.settings import DEFAULT_SCORING, DEFAULT_SEED, ScoringSettings
from shelfrank.sources.inputs import Sources, resolve_output_folder, scan_source
from shelfrank.storage.scratch import stage

log = logging.getLogger(__name__)

SUPPLY_FEATURES = (
    "log_inventory",
    "log_moq",
    "inv_leadtime_weeks",
    "availability_score",
)
HOLDOUT_EVERY = 5


def frozen_model_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    today: date | None = None,
    settings: ScoringSettings = DEFAULT_SCORING,
    refit: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Score recently changed components using scaling fitted on the full catalog rather than on the changes.

    The catalog is read only if ``target`` has no saved model or ``refit`` is set. Scaling cannot be
    fitted on an empty catalog, in which case no model is saved and no rows are returned.
    """
    today = today or clock.today()
    model_dir = resolve_output_folder(spark, target, sources, FEEDS)
    model = None if refit else ScoringModel.load(spark, model_dir)
    if model:
        model.require(settings)
    else:
        columns = SCORE_DRIVING_COLUMNS if settings == DEFAULT_SCORING else SCORER_INPUT
        model = ScoringModel.fit(stage_catalog(spark, sources, columns), settings)
        if model.has_scale:
            model.save(spark, model_dir)
    changes_df = read_changes(spark, sources, today).filter(literal(model.has_scale))
    scored_df = model.score(select_columns(changes_df, "listing_id", *SCORER_INPUT))
    return select_columns(
        scored_df, "pn", "listing_id", "base_score", "boosted_score", "priority_score"
    )


def fitted_weights(
    spark: SparkSession, sources: Sources, *, target: str | None = None
) -> DataFrame:
    """Fit non-negative feature weights to the stored scores, as a starting point for tuning.

    The weights are saved to ``target``. Use :func:`shelfrank.learning.weights.load_settings` to load them for scoring.
    """
    model_dir = resolve_output_folder(spark, target, sources, ["stored_scores"])
    model = fit_weights(
        scan_source(
            spark, sources, "stored_scores", [*SCORE_DRIVING_COLUMNS, "priority_score"]
        )
    )
    model.save(spark, model_dir)
    coefficients = {"intercept": model.intercept, **model.coefficients}
    schema = {
        "feature": "string",
        "coefficient": "double",
        "weight": "double",
        "rmse": "double",
    }
    records = [
        (name, value, model.weights.get(name), model.rmse)
        for name, value in coefficients.items()
    ]
    return create_local_table(spark, schema, records)


def leadtime_imputation(
    spark: SparkSession, sources: Sources, *, target: str | None = None
) -> DataFrame:
    """Fit a lead time model, save it to ``target`` and predict a lead time for every row.

    Labelled rows whose ``row_id`` is a multiple of five form the holdout set. The holdout mean absolute
    error is logged for both the model and a category-median baseline.
    """
    split_expr = f"""CASE WHEN leadtime_weeks >= 0 THEN if(row_id % {HOLDOUT_EVERY} = 0, 'test', 'train')
        ELSE 'impute' END"""
    components_df = with_columns(
        read_components(spark, sources), {"row_use": split_expr}
    )
    model_dir = resolve_output_folder(spark, target, sources, ["components"])
    predictions_df = LeadtimeModel.fit(
        components_df.filter("row_use = 'train'"), model_dir
    ).predict(components_df)
    holdout_metrics_df = predictions_df.filter("row_use = 'test'").selectExpr(
        "count(*)",
        "avg(abs(predicted_weeks - leadtime_weeks))",
        "avg(abs(baseline_weeks - leadtime_weeks))",
    )
    log.info(
        "mean absolute error on %d held-out rows: %s weeks; category medians alone: %s",
        *holdout_metrics_df.collect()[0],
    )
    return select_columns(
        predictions_df, "row_id", "row_use", "leadtime_weeks", "predicted_weeks"
    )


def part_segments(
    spark: SparkSession,
    sources: Sources,
    *,
    count: int = 8,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
) -> DataFrame:
    """Cluster components into ``count`` segments by supply features and save the centroids to ``target``."""
    model_dir = resolve_output_folder(spark, target, sources, ["components"])
    features_df = select_columns(
        add_row_features(read_components(spark, sources)), "row_id", *SUPPLY_FEATURES
    )
    quartiles = fit_quartiles(features_df, SUPPLY_FEATURES)
    scaled_df = stage(apply_quartiles(features_df, quartiles))
    model = replace(
        SegmentationModel.fit(scaled_df, SUPPLY_FEATURES, count, seed),
        quartiles=quartiles,
    )
    model.save(spark, model_dir)
    return model.assign(scaled_df)
