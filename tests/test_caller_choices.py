"""Jobs respect caller-provided columns, settings, input files and run time, and never silently drop data."""

import inspect
from datetime import datetime, timedelta, timezone

import pytest

from shelfrank import (
    RunSettings,
    ScoringModel,
    ScoringSettings,
    clock,
    open_table,
    score,
)
from shelfrank.cli import build_job_kwargs, main
from shelfrank.jobs import JOBS
from shelfrank.schemas import SCORE_COLUMNS
from shelfrank.session import run_concurrently
from tests.helpers import NOW, assert_same_rows, column, table, utc


def test_scoring_preserves_input_columns_named_like_features(spark, tiny):
    input_df = spark.read.parquet(f"{tiny}/stored_scores.parquet").drop(*SCORE_COLUMNS)
    assert {"availability_score", "is_authorized"} < set(input_df.columns)
    for scored_df in (score(input_df), ScoringModel.fit(input_df).score(input_df)):
        assert_same_rows(
            scored_df.select(scored_df.columns[: len(input_df.columns)]), input_df
        )


def test_every_job_accepts_or_rejects_explicit_scoring_settings():
    settings = RunSettings.from_toml("scoring.weights = { inv_moq = 1.0 }")
    for job in JOBS.values():
        if "settings" in inspect.signature(job).parameters:
            assert build_job_kwargs(job, {}, NOW, settings)["settings"] in (
                settings,
                settings.scoring,
            )
        else:
            with pytest.raises(ValueError, match="cannot use the scoring settings"):
                build_job_kwargs(job, {}, NOW, settings)


def test_zero_weights_produce_zero_scores(spark, tiny):
    def get_base_scores(name):
        result = JOBS[name](
            spark.newSession(),
            tiny,
            settings=ScoringSettings(weights={"demand_score": 0}),
        )
        return set(
            column(
                result,
                "base_score" if "base_score" in result.columns else "boosted_score",
            )
        )

    names = [
        "daily_backfill",
        "stream_listing_scores",
        "score_explanations",
        "rule_boosts",
        "save_scores",
    ]
    names += [
        "imputed_scores",
        "unnormalized_scores",
        "approx_priority_scores",
        "scores_csv_export",
        "family_scores",
    ]
    assert dict(
        zip(names, run_concurrently(spark, get_base_scores, names))
    ) == dict.fromkeys(names, {0})


def test_fitted_model_rejects_mismatched_settings(spark, tiny):
    fit_settings = ScoringSettings(weights={"inv_moq": 1.0, "no_such_feature": 0.5})
    model = ScoringModel.fit(
        spark.read.parquet(f"{tiny}/components.parquet"), fit_settings
    )
    model.require(fit_settings)
    for weights in ({"inv_moq": 0.5}, {"demand_score": 1.0}):
        with pytest.raises(ValueError, match="other scoring settings"):
            model.require(fit_settings.overriding(weights))


def test_rule_boosts_applies_all_5000_rules(spark):
    rules = [(f"rule {i}", f"inventory > {i}", 1.0001) for i in range(5000)]
    sources = {
        "components": table(
            spark,
            "pn string, inventory long, demand_all_time long",
            [("a", 7, 0), ("b", 9000, 2)],
        ),
        "boost_rules": table(
            spark, "rule_name string, rule_text string, multiplier double", rules
        ),
    }
    actual = column(
        JOBS["rule_boosts"](spark, sources), "boosted_score", "rules_matched"
    )
    assert actual == pytest.approx({7: -0.35 * 1.0001**7, 5000: 0.35 * 1.0001**5000})


def test_weight_sweep_ignores_weights_on_row_id_columns(spark, tiny):
    weights = table(
        spark,
        "strategy string, feature string, weight double",
        [("s", "_row", 0.5), ("s", "row_id", 0.5)],
    )
    result = JOBS["weight_sweep"](
        spark, {"components": f"{tiny}/components.parquet", "weight_sets": weights}
    )
    assert set(column(result, "priority_score")) == {50}


def test_processed_at_uses_current_time_when_clock_is_not_frozen(spark, tiny):
    clock.freeze_time(None)
    try:
        timestamps = column(JOBS["save_scores"](spark, tiny), "processed_at")
    finally:
        clock.freeze_time(NOW)
    assert abs(timestamps[0] - datetime.now(timezone.utc)) < timedelta(minutes=10)


def test_nightly_command_accepts_upstream_schemas_and_breaks_ties_by_value(
    spark, tmp_path
):
    schema = "pn_clean string, leadtime string, category string, manuf string, source_type string, datasheet string"
    schema += (
        ", pn string, timestamp timestamp, desc string, inventory long, moq double"
    )
    base_row = {"timestamp": utc("2024-02-09"), "pn": "a"}
    listing_rows = [
        {**base_row, "desc": "less stock", "inventory": 4, "moq": 9.0},
        {**base_row, "desc": "unknown quantity", "inventory": 5, "moq": float("nan")},
        {**base_row, "desc": "chosen", "inventory": 5, "moq": 1.0},
        {**base_row, "desc": "before it", "inventory": 5, "moq": 1.0},
    ]
    demand = [("a", amount, None, utc("2024-02-01")) for amount in (3, 8, 5, 1)]
    sources = {
        "listings": table(spark, schema, listing_rows),
        "demand": table(
            spark,
            "pn string, demand_all_time long, demand_totals string, created_at timestamp",
            demand,
        ),
    }
    for name, df in sources.items():
        df.write.parquet(str(tmp_path / name))
    assert (
        main(
            [
                "nightly",
                *(f"--{name}={tmp_path / name}" for name in (*sources, "output")),
            ]
        )
        == 0
    )
    [stored_row] = (
        open_table(spark, f"{tmp_path}/output/stored_scores").read().collect()
    )
    assert (stored_row.descr, stored_row.demand_all_time) == ("chosen", 8)


def test_export_command_scores_table_without_ids_and_logs_metrics(
    spark, tmp_path, caplog
):
    rows = [("a", 1.0, None), ("a", 1.0, None), (None, 9.0, "Authorized")]
    components_df = table(spark, "pn string, moq double, source_type string", rows)
    components_df.write.parquet(str(tmp_path / "components"))
    (tmp_path / "settings").write_text("scoring.weights = { is_authorized = 1.0 }")
    assert (
        main(
            [
                "export",
                *(
                    f"--{name}={tmp_path / name}"
                    for name in ("components", "settings", "output")
                ),
            ]
        )
        == 0
    )
    exported_df = spark.read.csv(str(tmp_path / "output"), header=True)
    assert exported_df.columns[:3] == components_df.columns
    assert sorted(column(exported_df, "priority_score")) == ["0.0", "0.0", "100.0"]
    assert "total_rows 3" in caplog.text and "authorized_source_rows 1" in caplog.text
