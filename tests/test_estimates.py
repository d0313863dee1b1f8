"""Approximate results stay within their documented error bounds of the exact values."""

import numpy as np
import pytest

from shelfrank.plans import common_sql as sql
from shelfrank.plans import estimates
from shelfrank.plans.steps_sql import BOOSTED_SCORE
from tests.helpers import assert_same_rows, run_duckdb_query


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, level):
    tolerance = 0.001 + 2 / len(values)
    low, high = np.quantile(values, [level - tolerance, level + tolerance])
    assert low - 1e-9 <= estimate <= high + 1e-9


def assert_counts_are_close(approx_df, exact_table, join_keys, count_col):
    assert_same_rows(approx_df.drop(count_col), exact_table.drop_columns(count_col))
    merged_pdf = approx_df.toPandas().merge(
        exact_table.to_pandas(), on=join_keys, suffixes=("", "_exact")
    )
    exact = merged_pdf[f"{count_col}_exact"]
    assert (
        (merged_pdf[count_col] - exact).abs()
        <= np.where(exact == 0, 0, np.maximum(0.05 * exact, 3))
    ).all()


def test_approx_quartiles_are_within_tolerance(spark, folder):
    features_pdf = run_duckdb_query(
        folder, sql.with_features("FROM components")
    ).to_pandas()
    statistics = estimates.approx_scaler_statistics(spark, folder).collect()
    assert len(statistics) == 8
    for row in statistics:
        for estimate, level in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_near_quantile(estimate, features_pdf[row.feature].fillna(0), level)
        assert (row.row_count, row.divisor) == (len(features_pdf), row.q3 - row.q1 or 1)


def test_scores_are_exact_given_approximately_scaled_features(spark, folder):
    result = estimates.approx_priority_scores(spark, folder).toArrow()
    inputs_sql = f"(SELECT DISTINCT * EXCLUDE (pn) FROM ({sql.LISTING_ROWS}))"
    joined_sql = f"""(
        SELECT result.*, given.* EXCLUDE (listing_id, demand_id) FROM result JOIN {inputs_sql} given
        ON result.listing_id = given.listing_id AND result.demand_id IS NOT DISTINCT FROM given.demand_id)"""
    expected_sql = f"""
        SELECT *, {sql.min_max_scale("boosted_score")} AS priority_score FROM (
            SELECT listing_id, demand_id, pn, {", ".join(sql.WEIGHTED_SCALED_FEATURES)},
                CASE WHEN {sql.IS_UNAVAILABLE} THEN 0 ELSE {sql.weighted_sum(sql.BALANCED_WEIGHTS)} END AS base_score,
                base_score * {sql.factors(sql.BOOSTS)} AS boosted_score
            FROM (SELECT * EXCLUDE (base_score, boosted_score), {sql.FLAGS} FROM {joined_sql}))"""
    assert_same_rows(result, run_duckdb_query(folder, expected_sql, result=result))

    unscaled_pdf = run_duckdb_query(
        folder, sql.with_features(sql.LISTING_ROWS)
    ).to_pandas()
    for name in sql.WEIGHTED_SCALED_FEATURES:
        raw, scaled = np.sort(unscaled_pdf[name].fillna(0)), np.sort(
            result[name].to_numpy()
        )
        iqr, median = np.polyfit(scaled, raw, 1)
        np.testing.assert_allclose(scaled * iqr + median, raw, atol=1e-6)
        assert_near_quantile(median, raw, 0.5)
        tolerance = 0.001 + 2 / len(raw)
        min_iqr, max_iqr = (
            np.ptp(np.quantile(raw, [0.25 + shift, 0.75 - shift]))
            for shift in (tolerance, -tolerance)
        )
        assert min_iqr - 1e-9 <= iqr <= max_iqr + 1e-9


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, folder):
    result = estimates.approx_score_percentile(spark, folder)
    assert_same_rows(
        result.drop("score_percentile"),
        run_duckdb_query(folder, BOOSTED_SCORE).drop_columns("base_score"),
    )
    pdf = result.toPandas().sort_values("boosted_score")
    lower_bound = (pdf.boosted_score.rank(method="min") - 1) * 100 / len(pdf)
    upper_bound = pdf.boosted_score.rank(method="max") * 100 / len(pdf)
    assert pdf.score_percentile.between(lower_bound - 0.25, upper_bound + 0.25).all()
    assert pdf.score_percentile.is_monotonic_increasing
    assert (pdf.groupby("boosted_score").score_percentile.nunique() == 1).all()


def test_approx_field_coverage_is_within_tolerance(spark, folder):
    fields = "pn pn_clean leadtime descr category manuf inventory moq source_type datasheet".split()
    exact_sql = " UNION ALL ".join(
        f"""SELECT {sql.day("loaded_at")} AS load_date, '{name}' AS field_name, count(*) AS total_rows,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS unique_values
        FROM (SELECT * REPLACE ({sql.nan_to_null("moq")} AS moq) FROM listings) GROUP BY load_date"""
        for name in fields
    )
    result = estimates.approx_field_coverage(spark, folder)
    assert_counts_are_close(
        result,
        run_duckdb_query(folder, exact_sql),
        ["load_date", "field_name"],
        "unique_values",
    )


def test_approx_active_parts_is_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT as_of_date, lookback_days, count(pn) AS listing_rows, count(DISTINCT pn) AS active_keys
        FROM (
            SELECT DATE '2024-01-01' + range::INT AS as_of_date, unnest([1, 3, 7, 30]) AS lookback_days
            FROM range(40))
        LEFT JOIN listings ON {sql.day("ts")} BETWEEN as_of_date - lookback_days AND as_of_date GROUP BY ALL"""
    result = estimates.approx_active_parts(spark, folder)
    assert_counts_are_close(
        result,
        run_duckdb_query(folder, exact_sql),
        ["as_of_date", "lookback_days"],
        "active_keys",
    )
