"""Tests for the CLI, TOML settings and examples."""

from datetime import date
from pathlib import Path

import pytest

from examples.tour import run_tour
from shelfrank import AlertThresholds, RunSettings, Sampling, open_table
from shelfrank.cli import build_job_kwargs, main
from shelfrank.jobs import JOBS
from tests.helpers import utc

REPO_ROOT = Path(__file__).parents[1]
EXAMPLE_SETTINGS_PATH = REPO_ROOT / "examples" / "development.toml"


def test_list_command_prints_every_job_with_summary(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert [name for name, _ in lines] == list(JOBS)


def test_readme_mentions_every_job():
    readme = (REPO_ROOT / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_tour_example_runs(spark, capsys):
    run_tour(spark)
    assert capsys.readouterr().out.count("FPGA-40K") == 5


def test_nightly_command_writes_run_log_to_output_directory(spark, small, tmp_path):
    sources = [
        "--listings",
        f"{small}/listings.parquet",
        "--demand",
        f"{small}/demand.parquet",
    ]
    options = [
        "--run-time",
        "2024-03-01T01:30:00+02:00",
        "--settings",
        str(EXAMPLE_SETTINGS_PATH),
    ]
    assert main(["nightly", *sources, "--output", str(tmp_path), *options]) == 0
    [run] = open_table(spark, f"{tmp_path}/run_log").read().collect()
    assert (run.run_date, run.environment, run.total_processed) == (
        date(2024, 2, 29),
        "development",
        1000,
    )


def test_bare_output_name_fails_with_path_hint(spark, capsys):
    assert (
        main(["nightly", "--listings", "./a", "--demand", "./b", "--output", "results"])
        == 1
    )
    assert "write ./results if you mean a folder" in capsys.readouterr().err


def test_scoring_settings_override_job_defaults_only_when_explicit():
    now = utc("2025-06-30")
    settings = RunSettings.from_toml("scoring.impute = true")
    assert (
        build_job_kwargs(JOBS["price_aware_scores"], {}, now, settings)["settings"]
        == settings.scoring
    )
    assert (
        "inv_first_price"
        in build_job_kwargs(JOBS["price_aware_scores"], {}, now, RunSettings())[
            "settings"
        ].weights
    )


def test_default_dates_are_derived_from_run_time():
    kwargs = build_job_kwargs(
        JOBS["daily_backfill"], {}, utc("2025-06-30 04:00"), RunSettings()
    )
    assert (kwargs["first"], kwargs["last"]) == (None, date(2025, 6, 30))
    kwargs = build_job_kwargs(
        JOBS["daily_backfill"],
        {"first": "2025-06-20"},
        utc("2025-06-30 04:00"),
        RunSettings(),
    )
    assert kwargs["first"] == date(2025, 6, 20)


def test_settings_are_parsed_from_toml():
    settings = RunSettings.from_toml("""
        fail_on_issues = true
        sampling = { method = "balanced" }
        alerts = { avg_score = 5.0 }
        [scoring]
        inverse_columns = ["first_price"]
        weights = { inv_first_price = 1.0 }
        boosts = [{ name = "bulk", condition = "moq > 100", multiplier = 0.9 }]
        """)
    assert (settings.fail_on_issues, settings.sampling) == (True, Sampling("balanced"))
    assert settings.alerts == AlertThresholds(avg_score=5.0)
    assert (settings.scoring.inverse_columns, settings.scoring.weights) == (
        ("first_price",),
        {"inv_first_price": 1.0},
    )
    assert settings.scoring.boosts[0].condition == "moq > 100"
    assert RunSettings.from_toml("") == RunSettings()
    with pytest.raises(ValueError, match="dryrun"):
        RunSettings.from_toml("dryrun = true")
