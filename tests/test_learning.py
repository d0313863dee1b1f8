"""Test fitted models against brute-force baselines and holdout data, and after a save/load round trip."""

import logging

import numpy as np
import pandas as pd
import pytest

from shelfrank import Boost, ScoringModel, ScoringSettings, score
from shelfrank.learning.leadtimes import LeadtimeModel
from shelfrank.learning.segments import SegmentationModel
from shelfrank.learning.weights import fit_weights, load_settings
from shelfrank.operators.columns import with_columns
from shelfrank.operators.scoring_model import score_wide_table
from shelfrank.plans import common_sql as sql
from shelfrank.plans.features_sql import ENGINEER_FEATURES
from shelfrank.plans.models import (
    SUPPLY_FEATURES,
    fitted_weights,
    frozen_model_scores,
    leadtime_imputation,
    part_segments,
)
from shelfrank.settings import WEIGHTED_FEATURES
from tests.helpers import assert_same_rows, column, run_duckdb_query, table


def test_saved_model_round_trips_and_reproduces_training_scores(
    spark, awkward, tmp_path
):
    df = spark.read.parquet(f"{awkward}/components.parquet")
    settings = ScoringSettings(
        weights={"log_inventory": 0.3, "demand_index": 0.2, "own": 0.5},
        extra_features={"own": "inv_moq * 2"},
        boosts=(Boost("bulk", "moq > 9 OR Category = 'Relays'", 0.5),),
        impute=True,
    )
    model = ScoringModel.fit(df, settings)
    model.save(spark, str(tmp_path))
    assert ScoringModel.load(spark, str(tmp_path)) == model
    subset_filter = "row_id < 20"
    assert_same_rows(
        model.score(df.where(subset_filter)),
        score(df, settings, percentile=False).where(subset_filter),
    )
    assert_same_rows(
        score_wide_table(df, settings), score(df, settings, keep_features=True)
    )


def test_streaming_scores_match_batch_scores(spark, tiny, tmp_path):
    components_df = spark.read.parquet(f"{tiny}/components.parquet")
    components_df.write.parquet(f"{tmp_path}/in")
    model = ScoringModel.fit(components_df)
    scored_df = model.score(
        spark.readStream.schema(components_df.schema).parquet(f"{tmp_path}/in")
    )
    writer = scored_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), model.score(components_df))


def test_model_rejects_features_not_seen_during_fit(spark, tiny):
    components_df = spark.read.parquet(f"{tiny}/components.parquet")
    with pytest.raises(ValueError, match="without the features .*demand_score"):
        ScoringModel.fit(components_df.drop("demand_all_time")).score(components_df)


def test_later_run_reuses_saved_model_unless_refit(spark, tiny, tmp_path):
    initial_df = frozen_model_scores(spark, tiny, target=str(tmp_path))
    last_week_df = spark.read.parquet(f"{tiny}/listings.parquet").where(
        "ts >= '2024-02-02'"
    )
    later_sources = {"listings": last_week_df, "demand": f"{tiny}/demand.parquet"}
    assert_same_rows(
        frozen_model_scores(spark, later_sources, target=str(tmp_path)), initial_df
    )
    refitted_df = frozen_model_scores(
        spark, later_sources, refit=True, target=str(tmp_path)
    )
    assert column(refitted_df, "base_score", "pn") != column(
        initial_df, "base_score", "pn"
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_fitted_weights_satisfy_kkt_conditions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_sql = """
        SELECT inventory, leadtime_weeks, moq, source_type, demand_all_time, NULL AS datasheet, priority_score AS label
        FROM stored_scores WHERE NOT isnan(priority_score)"""
    scaled = ", ".join(sql.robust_scale(name) for name in sql.WEIGHTED_SCALED_FEATURES)
    data = run_duckdb_query(
        data_dir,
        f"SELECT 1, {scaled}, is_authorized, label FROM ({sql.with_features(train_sql)})",
    )
    *features, label = (values.to_numpy().astype(float) for values in data.columns)
    fit_pdf = fitted_weights(spark, data_dir).toPandas()
    assert fit_pdf.feature.tolist() == ["intercept", *WEIGHTED_FEATURES]

    residuals = fit_pdf.coefficient.to_numpy() @ features - label
    gradient = np.array(features) @ residuals / len(label)
    coefficients = fit_pdf.coefficient.to_numpy()[1:]
    assert gradient[0] == pytest.approx(0, abs=1e-7)
    assert (coefficients >= 0).all() and (gradient[1:] > -1e-6).all()
    assert gradient[1:][coefficients > 0] == pytest.approx(0, abs=1e-6)
    assert fit_pdf.rmse.tolist() == pytest.approx([np.sqrt(np.mean(residuals**2))] * 6)
    assert fit_pdf.weight.tolist() == pytest.approx(
        [np.nan, *coefficients / coefficients.sum()], nan_ok=True
    )


def test_known_weights_are_recovered_and_load_as_scoring_settings(
    spark, tiny, tmp_path
):
    in_stock_df = spark.read.parquet(f"{tiny}/components.parquet").where(
        "inventory > 0"
    )
    weights = dict(zip(WEIGHTED_FEATURES, (0.5, 0.0, 0.3, 0.05, 0.15)))
    scored_df = score(in_stock_df, ScoringSettings(weights=weights))
    fit = fit_weights(
        scored_df.selectExpr("*", "7 + 20 * base_score AS label"), "label"
    )
    assert (fit.intercept, fit.rmse) == pytest.approx((7, 0), abs=1e-6)
    fit.save(spark, str(tmp_path))
    assert load_settings(spark, str(tmp_path)).weights == pytest.approx(
        weights, abs=1e-6
    )


def test_lead_time_model_outperforms_median_baseline_on_holdout(
    spark, large, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "shelfrank"):
        predictions_pdf = leadtime_imputation(
            spark, large, target=str(tmp_path)
        ).toPandas()
    pdf = pd.read_parquet(f"{large}/components.parquet").merge(
        predictions_pdf.drop(columns="leadtime_weeks")
    )
    pdf["cell"] = pdf.category.map(repr) + (pdf.inventory == 0).map(str)
    expected_splits = np.where(
        pdf.leadtime_weeks >= 0,
        np.where(pdf.row_id % 5 == 0, "test", "train"),
        "impute",
    )
    assert pdf.row_use.tolist() == expected_splits.tolist()

    train = pdf[pdf.row_use == "train"]
    test = pdf[pdf.row_use == "test"]
    baseline = test.cell.map(train.groupby("cell").leadtime_weeks.median()).fillna(
        train.leadtime_weeks.median()
    )
    maes = [
        (predicted - test.leadtime_weeks).abs().mean()
        for predicted in (test.predicted_weeks, baseline)
    ]
    assert maes[0] < 0.9 * maes[1]
    assert caplog.records[-1].args == pytest.approx((len(test), *maes))

    reloaded_df = LeadtimeModel.load(spark, str(tmp_path)).predict(
        spark.read.parquet(f"{large}/components.parquet")
    )
    assert column(reloaded_df, "predicted_weeks", "row_id") == dict(
        zip(pdf.row_id, pdf.predicted_weeks)
    )


def test_lead_time_imputation_covers_all_rows_without_label_leakage(spark, awkward):
    components_df = spark.read.parquet(f"{awkward}/components.parquet")
    relabeled_df = with_columns(
        components_df, {"leadtime_weeks": "if(row_id % 5 = 0, 999, leadtime_weeks)"}
    )
    result, relabeled_result = (
        leadtime_imputation(spark, {"components": df})
        for df in (components_df, relabeled_df)
    )
    predictions = column(result, "predicted_weeks", "row_id")
    assert predictions == column(relabeled_result, "predicted_weeks", "row_id")
    assert len(predictions) == components_df.count() and all(
        0 <= weeks <= 52 for weeks in predictions.values()
    )


def find_min_clustering_cost(points, num_clusters, tries):
    rng, costs = np.random.default_rng(0), []
    for _ in range(tries):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(40):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == segment].mean(axis=0)
                    for segment in np.unique(labels)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_segmentation_converges_with_low_cost_and_is_deterministic(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    features = list(SUPPLY_FEATURES)
    result = part_segments(spark, data_dir, target=str(tmp_path))
    compared_cols = ["row_id", *features]
    assert_same_rows(
        result.select(compared_cols),
        run_duckdb_query(data_dir, ENGINEER_FEATURES).select(compared_cols),
    )

    pdf = result.toPandas()
    points = pdf[features].to_numpy()
    centroids = pdf.groupby("segment")[features].mean()
    distances = np.square(points[:, None] - centroids.to_numpy()).sum(axis=2)
    assert centroids.index.tolist() == list(range(8))
    assert pdf.squared_distance.to_numpy() == pytest.approx(
        distances[pdf.index, pdf.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert pdf.squared_distance.sum() <= 1.05 * find_min_clustering_cost(
        points, 8, tries=30
    )
    assert np.array(
        SegmentationModel.load(spark, str(tmp_path)).means
    ) == pytest.approx(centroids.to_numpy(), abs=1e-9)

    repartitioned_df = spark.read.parquet(f"{data_dir}/components.parquet").repartition(
        5, "pn"
    )
    rerun_df = part_segments(spark, {"components": repartitioned_df})
    assert column(rerun_df, "segment", "row_id") == dict(zip(pdf.row_id, pdf.segment))


@pytest.mark.parametrize(
    ("values", "segments"),
    [
        ([0.1] * 9, 1),
        ([0.1, 0.1, 0.7, 3.0], 3),
        ([1e6, *(n / 1000 for n in range(5)), *[0.0] * 50], 4),
    ],
)
def test_segment_count_is_reduced_only_when_too_few_distinct_points(
    spark, values, segments
):
    points_df = table(spark, "x double, y double", [(value, 1.0) for value in values])
    assigned_df = SegmentationModel.fit(points_df, ["x", "y"], count=4, seed=1).assign(
        points_df
    )
    assert set(column(assigned_df, "segment")) == set(range(segments))


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.learning.segments.MOST_ITERATIONS", 1)
    with pytest.raises(ValueError, match="not settled"):
        SegmentationModel.fit(
            spark.range(50).selectExpr("double(id) AS x"), ["x"], 3, seed=1
        )
