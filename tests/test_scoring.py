"""Test scoring on small DataFrames with hand-computed expected results."""

import logging

import pytest

from shelfrank import STRATEGIES, Boost, ScoringSettings, engineer, score, score_parts
from shelfrank.operators.columns import select_columns
from shelfrank.operators.explaining import explain_scores
from shelfrank.operators.scaling import robust_scale
from shelfrank.operators.strategies import add_strategy_scores, sweep_weights
from shelfrank.plans.scoring import (
    custom_weights,
    enrichment_queue,
    priority_scores,
    rule_boosts,
)
from shelfrank.plans.strategies import weight_sweep
from shelfrank.schemas import SCORE_COLUMNS
from tests.helpers import assert_same_rows, column, table

PARTS_SCHEMA = "pn string, inventory long, leadtime_weeks long, moq long, demand_all_time long, source_type string"

# Quartiles: demand 10, 20, 30; availability 0.7, 0.9, 1.5; inverse lead time 0.125, 0.25, 0.5; inverse
# order quantity 0.1, 0.25, 0.5.
PART_ROWS = [
    ("ready", 400, 0, 1, 140, "Authorized"),
    ("quick", 5, 1, 1, 30, "Other"),
    ("middling", 6, 3, 3, 20, "Other"),
    ("slow", 9, 7, 9, 10, "Authorized"),
    ("gone", 0, 15, 99, 0, "Other"),
]


@pytest.fixture
def shelf(spark):
    return table(spark, PARTS_SCHEMA, PART_ROWS)


@pytest.fixture
def components(spark, awkward):
    return spark.read.parquet(f"{awkward}/components.parquet")


def test_scores_match_hand_computed_values(shelf):
    scored_df = score(shelf)
    ready_score = 0.35 * 6 + 0.35 * 1.375 + 0.15 * 2 + 0.10 * 0.625 + 0.05
    quick_score = 0.35 * 0.5 + 0.35 * 0.75 + 0.15 * 2 / 3 + 0.10 * 0.625
    slow_score = 0.35 * -0.5 + 0.35 * -0.25 + 0.15 * -1 / 3 + 0.10 * -0.375 + 0.05
    expected_base = {
        "ready": ready_score,
        "quick": quick_score,
        "middling": 0,
        "slow": slow_score,
        "gone": 0,
    }
    assert column(scored_df, "base_score", "pn") == pytest.approx(expected_base)
    expected_boosted = {
        **expected_base,
        "ready": ready_score * 1.1 * 1.15 * 1.05,
        "slow": slow_score * 1.05,
    }
    assert column(scored_df, "boosted_score", "pn") == pytest.approx(expected_boosted)
    expected_priority = {
        "ready": 100.0,
        "quick": 21.32,
        "middling": 7.34,
        "gone": 7.34,
        "slow": 0.0,
    }
    assert column(scored_df, "priority_score", "pn") == expected_priority
    expected_percentiles = {
        "ready": 100,
        "quick": 80,
        "middling": 50,
        "gone": 50,
        "slow": 20,
    }
    assert column(scored_df, "score_percentile", "pn") == pytest.approx(
        expected_percentiles
    )


def test_high_demand_boost_uses_scaled_demand_by_default(shelf):
    default_scores = column(score(shelf), "boosted_score", "pn")
    raw_demand_scores = column(
        score(shelf, ScoringSettings(raw_demand_boost=True)), "boosted_score", "pn"
    )
    assert raw_demand_scores == pytest.approx(
        {**default_scores, "ready": default_scores["ready"] * 1.08}
    )


def test_score_parts_sorts_rows_preserves_inputs_and_adds_features(shelf):
    scored_df = score_parts(shelf.selectExpr("*", "'x' AS `note.1`"))
    assert column(scored_df, "priority_score") == [100.0, 21.32, 7.34, 7.34, 0.0]
    assert_same_rows(select_columns(scored_df, *shelf.columns), shelf)
    assert set(column(scored_df, "note.1")) == {"x"}
    assert column(scored_df, "demand_score", "pn")["ready"] == 6
    assert {"log_inventory", "log_moq", "in_stock", "immediate_availability"} <= set(
        scored_df.columns
    )
    assert not [
        name for name in scored_df.columns if name.startswith("_") or "price" in name
    ]


def test_overrides_merge_with_default_weights_and_settings_replace_them(shelf):
    merged_scores = column(
        score_parts(shelf, {"demand_score": 0.45}), "base_score", "pn"
    )
    assert merged_scores["quick"] == pytest.approx(0.6 + 0.1 * 0.5)
    replaced_scores = column(
        score(shelf, ScoringSettings(weights={"demand_score": 0.45})),
        "base_score",
        "pn",
    )
    assert replaced_scores["quick"] == pytest.approx(0.45 * 0.5)


def test_builtin_strategy_weights_sum_to_one():
    assert [sum(weights.values()) for weights in STRATEGIES.values()] == pytest.approx(
        [1, 1, 1]
    )


@pytest.mark.parametrize(
    ("schema", "rows", "scores", "percentiles"),
    [
        (PARTS_SCHEMA, PART_ROWS[:1], [50.0], [100.0]),
        ("pn string", [("a",), ("b",)], [50.0, 50.0], [75.0, 75.0]),
        ("pn string, inventory int", [("a", 90), ("b", 4)], [50.0, 50.0], [75.0, 75.0]),
        ("demand_all_time int", [(70,), (3,)], [100.0, 0.0], [100.0, 50.0]),
        (PARTS_SCHEMA, [], [], []),
    ],
)
def test_handles_small_inputs_and_missing_columns(
    spark, schema, rows, scores, percentiles
):
    scored_df = score_parts(table(spark, schema, rows))
    assert (
        column(scored_df, "priority_score"),
        column(scored_df, "score_percentile"),
    ) == (scores, percentiles)


def test_adds_score_columns_to_empty_schema(spark):
    scored_df = score_parts(spark.range(0).drop("id"))
    assert (scored_df.columns, scored_df.count()) == (list(SCORE_COLUMNS), 0)


def test_nan_is_treated_as_null_in_all_inputs(spark):
    double_schema = PARTS_SCHEMA.replace("long", "double")
    null_rows = [
        ("a", None, 20, 1, 5, "x"),
        ("b", 0, None, 1, 5, "x"),
        ("c", 500, 2, None, None, "x"),
    ]
    nan_rows = [
        [float("nan") if value is None else value for value in row] for row in null_rows
    ]
    for settings in (
        ScoringSettings(),
        ScoringSettings(impute=True, raw_demand_boost=True),
    ):
        null_df, nan_df = (
            score(table(spark, double_schema, [*PART_ROWS, *rows]), settings)
            for rows in (null_rows, nan_rows)
        )
        assert_same_rows(
            select_columns(null_df, "pn", *SCORE_COLUMNS),
            select_columns(nan_df, "pn", *SCORE_COLUMNS),
        )


def test_scoring_is_idempotent(components):
    scored_df = score(components, keep_features=True)
    assert_same_rows(score(scored_df, keep_features=True), scored_df)


def test_feature_with_zero_iqr_is_only_centered(spark):
    df = table(spark, "x long", [(1,), (1,), (1,), (1,), (9,)])
    assert sorted(column(robust_scale(df, ["x"]), "x")) == [0, 0, 0, 0, 8]


def test_engineer_scales_numeric_columns_by_prefix_and_passes_others_through(shelf):
    features_df = engineer(
        shelf.selectExpr("*", "'{}' AS demand_totals", "demand_all_time AS log_visits")
    )
    assert column(features_df, "log_visits", "pn") == column(
        features_df, "demand_all_time", "pn"
    )
    assert column(features_df, "log_visits", "pn")["ready"] == 6
    assert column(features_df, "inventory", "pn")["ready"] == 400
    assert set(column(features_df, "demand_totals")) == {"{}"}


def test_extra_features_use_scaled_values_and_can_be_weighted(shelf):
    extra_features = {"doubled": "2 * demand_all_time", "demand_plus": "doubled + 1"}
    scored_df = score(
        shelf,
        ScoringSettings(weights={"demand_plus": 0.5}, extra_features=extra_features),
    )
    assert column(scored_df, "base_score", "pn")["ready"] == 6.5
    assert column(scored_df, "demand_all_time", "pn")["ready"] == 140


def test_custom_boosts_replace_builtin_boosts(shelf):
    scored_df = score(
        shelf, ScoringSettings(boosts=(Boost("popular", "demand_all_time = 30", 2),))
    )
    base_scores = column(scored_df, "base_score", "pn")
    assert column(scored_df, "boosted_score", "pn") == {
        **base_scores,
        "quick": 2 * base_scores["quick"],
    }


def test_explanation_terms_reproduce_boosted_score(components):
    for row in explain_scores(components).collect():
        total = (
            row.demand_term
            + row.availability_term
            + row.leadtime_term
            + row.moq_term
            + row.source_term
        )
        assert row.boosted_score == pytest.approx(
            0 if row.zeroed else total * row.boost_factor
        )


@pytest.mark.parametrize(
    "settings", [ScoringSettings(normalize=False), ScoringSettings(quartile_error=1e-4)]
)
def test_grouped_scoring_matches_scoring_each_group_separately(components, settings):
    grouped_df = score(components, settings, by=["batch_id", "category"])
    for predicate in (
        "batch_id IS NULL AND category = 'Relays'",
        "batch_id = 'b1' AND category IS NULL",
    ):
        expected_df = score(components.filter(predicate), settings)
        assert_same_rows(
            select_columns(grouped_df.filter(predicate), "row_id", *SCORE_COLUMNS),
            select_columns(expected_df, "row_id", *SCORE_COLUMNS),
        )


def test_scores_are_independent_of_partitioning_and_ansi_mode(components, configured):
    expected = column(score(components), "boosted_score", "row_id")
    with configured(
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"}
    ):
        assert (
            column(score(components.repartition(5, "pn")), "boosted_score", "row_id")
            == expected
        )


def test_multi_strategy_scoring_matches_separate_runs(components):
    wide_df = add_strategy_scores(components)
    long_df = sweep_weights(components, STRATEGIES)
    for name, weights in STRATEGIES.items():
        expected = column(
            score(components, ScoringSettings(weights=weights)),
            "priority_score",
            "row_id",
        )
        assert column(wide_df, f"{name}_score", "row_id") == expected
        assert (
            column(long_df.filter(f"strategy = '{name}'"), "priority_score", "row_id")
            == expected
        )


def test_infinite_feature_does_not_affect_strategies_that_omit_it(shelf):
    df = shelf.selectExpr("*", "if(pn = 'slow', double('inf'), 1D) AS volume")
    sweep_df = sweep_weights(
        df, {"balanced": STRATEGIES["balanced"], "bulky": {"volume": 1.0}}
    ).filter("strategy = 'balanced'")
    assert column(sweep_df, "priority_score", "pn") == column(
        score(shelf), "priority_score", "pn"
    )


def test_empty_overrides_return_default_scores(spark, tiny):
    assert_same_rows(
        custom_weights(spark, tiny, overrides={}), priority_scores(spark, tiny)
    )


def test_enrichment_queue_threshold_is_inclusive(spark, shelf):
    components_df = shelf.selectExpr(
        "*", "inventory AS row_id", "'' AS descr", "'' AS category"
    )
    queue_df = enrichment_queue(spark, {"components": components_df}, threshold=21.32)
    assert column(queue_df, "pn") == ["ready", "quick"]


def test_weight_sweep_scores_all_strategies_in_large_weights_table(spark):
    weights_df = spark.range(20_000).selectExpr(
        "string(id) AS strategy", "'in_stock' AS feature", "id + 1D AS weight"
    )
    components_df = table(
        spark, "row_id long, pn string, inventory long", [(1, "a", 0), (2, "b", 5)]
    )
    sweep_df = weight_sweep(
        spark, {"components": components_df, "weight_sets": weights_df}
    ).filter("priority_score = 100")
    assert column(sweep_df, "base_score", "strategy") == {
        str(i): i + 1 for i in range(20_000)
    }


def test_logs_warnings_for_suspicious_weights_and_invalid_rules(spark, awkward, caplog):
    with caplog.at_level(logging.WARNING, "shelfrank"):
        for job in (custom_weights, weight_sweep, rule_boosts):
            job(spark, awkward)
    assert "name no feature add nothing: inv_first_price" in caplog.text
    assert "In_Stock" in caplog.text
    assert "strategy mixed sum to 0.311" in caplog.text
    assert "strategy gaps" not in caplog.text
    skipped_rules = {
        record.args[0]
        for record in caplog.records
        if record.msg.startswith("skipping rule")
    }
    assert skipped_rules == {
        "wrong_case",
        "text_and_number",
        "number_and_text",
        "code",
        "half",
        "no_text",
        "no_factor",
    }
