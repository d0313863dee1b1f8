"""Boundary tests for each report's rules, using small inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest

from shelfrank.jobs import JOBS
from shelfrank.schemas import DEMAND, LISTINGS, OUTPUT_TABLES, to_ddl
from tests.helpers import NOW, table, utc

SCHEMAS = {
    "listings": to_ddl(LISTINGS),
    "demand": to_ddl(DEMAND),
    "components": "row_id long, pn string, inventory long, leadtime_weeks long, moq double, source_type string, "
    "demand_all_time long",
    **{name: to_ddl(table_spec.columns) for name, table_spec in OUTPUT_TABLES.items()},
}
DEFAULT_COLUMN_VALUES = {
    "listings": {"ts": NOW, "loaded_at": NOW, "inventory": 1},
    "demand": {"created_at": utc("2024-01-01")},
}


@pytest.fixture
def run(spark):
    """Return a function that runs a job and collects the selected output columns as tuples.

    Each input table is a list containing a space-separated header followed by row tuples.
    """

    def run_job(job_name, output_columns, job_kwargs=None, **tables):
        sources = {"demand": table(spark, SCHEMAS["demand"], [])}
        for source, (header, *rows) in tables.items():
            row_ids = [
                dict.fromkeys(["listing_id", "demand_id", "row_id"], n)
                for n in range(1, len(rows) + 1)
            ]
            records = [
                ids
                | DEFAULT_COLUMN_VALUES.get(source, {})
                | dict(zip(header.split(), row))
                for ids, row in zip(row_ids, rows)
            ]
            sources[source] = table(spark, SCHEMAS[source], records)
        result_df = JOBS[job_name](spark, sources, **job_kwargs or {})
        return [
            tuple(row.values())
            for row in result_df.toArrow().select(output_columns.split()).to_pylist()
        ]

    return run_job


def test_score_analysis_counts_priority_bands_within_168_hour_window(run):
    scores = [(NOW, score) for score in (90, 70, 50, 10, 0, None, 80, 50)]
    boundary_rows = [
        (utc("2024-02-02 23:59:59"), 1),
        (utc("2024-02-02 23:59:58"), 1),
        (None, 1),
    ]
    columns = "total_parts scored_parts scoring_rate_pct avg_score score_stddev"
    columns += " high_priority medium_priority low_priority"
    assert run(
        "score_analysis",
        columns,
        stored_scores=["processed_at priority_score", *scores, *boundary_rows],
    ) == [
        (8, 6, 75, 50, round(math.sqrt(7000 / 6), 2), 1, 2, 2),
        (1, 1, 100, 1, None, 0, 0, 0),
    ]


def test_scoring_batch_applies_only_requested_filters(run):
    window_start = utc("2024-02-06")
    before_window = utc("2024-02-05 23:59:59")
    listings = [
        "pn ts inventory leadtime category",
        ("plain", window_start, 5, None, None),
        ("old", before_window, 5, None, "c"),
        ("waits 12", NOW, 0, "12 Weeks", "c"),
        ("waits 13", NOW, 0, "13 Weeks", "c"),
        ("waits 13", window_start, 9, None, "c"),
        ("unknown wait", NOW, 0, None, "c"),
    ]
    tables = {
        "listings": listings,
        "demand": ["pn demand_all_time", ("plain", 4), ("plain", -1)],
    }
    expected = [("plain", 4), ("waits 12", 0), ("plain", -1)]
    assert (
        run("scoring_batch", "pn demand_all_time", {"size": None}, **tables) == expected
    )
    assert run("categorized_batch", "pn", **tables) == [("waits 12",)]


def test_batch_features_are_uncapped_and_default_missing_moq_to_one(run):
    listings = [
        "pn inventory moq leadtime",
        ("a", 100, 1, "0 Weeks"),
        ("b", None, None, None),
        ("c", 5, 0, "3 Weeks"),
    ]
    actual = run(
        "batch_features", "availability_score inv_moq inv_leadtime", listings=listings
    )
    assert sorted(actual) == [(0, 0.5, 1), (0.5, 1, 0.25), (20.8, 0.5, 1)]


def test_boost_counts_include_rows_at_thresholds(run):
    rows = [
        (10, 1, 0, "Authorized"),
        (9, 1, 1, "authorized"),
        (None, 0, None, None),
        (0, 0, 0, ""),
    ]
    actual = run(
        "boost_counts",
        "boost matched_rows",
        components=["inventory moq leadtime_weeks source_type", *rows],
    )
    assert actual == [
        ("ample_stock", 2),
        ("immediate_ship", 2),
        ("authorized_source", 1),
        ("high_demand", 0),
    ]


def test_opposite_strategies_have_perfect_negative_rank_correlation(run):
    job_kwargs = {
        "strategies": {"for": {"demand_score": 1}, "against": {"demand_score": -1}},
        "top": 2,
    }
    columns = "rank_correlation mean_abs_difference top_overlap"
    [actual] = run(
        "strategy_agreement",
        columns,
        job_kwargs,
        components=["demand_all_time", (0,), (1,), (2,)],
    )
    assert actual == pytest.approx((-1, 200 / 3, 1))


def test_score_alignment_and_drift_between_two_days(run):
    baseline_ts = utc("2024-02-07")
    rows = [
        ("a", 5, baseline_ts),
        ("gone", 5, baseline_ts),
        ("a", 95, NOW),
        ("new", 100, NOW),
        ("blank", None, NOW),
    ]
    stored_scores = ["pn priority_score processed_at", *rows, ("a", 1, None)]
    aligned = run(
        "align_score_tables", "pn score_change presence", stored_scores=stored_scores
    )
    assert sorted(aligned) == [
        ("a", 90, "both"),
        ("gone", None, "gone"),
        ("new", None, "new"),
    ]
    [drift] = run(
        "score_drift", "mean_shift stability_index", stored_scores=stored_scores
    )
    assert drift == pytest.approx((92.5, 2 * 2 / 7 * math.log(5)))


def test_score_trends_rank_movers_and_band_transitions_from_snapshots(run):
    days = [date(2024, 1, day) for day in (1, 2, 8)]
    snapshots = [
        "pn snapshot_date priority_score score_rank",
        *[
            ("up", days[0], 50, 9),
            ("up", days[0], 10, 30),
            ("up", days[1], 56, 1),
            ("up", days[2], 92, 2),
        ],
        *[
            ("down", days[0], 69, 3),
            ("down", days[2], None, 8),
            ("down", None, 1, 1),
            (None, days[2], 5, 5),
        ],
    ]
    trends = sorted(
        run(
            "score_trends",
            "pn snapshots first_score last_score slope_per_day",
            score_snapshots=snapshots,
        )
    )
    assert trends == [("down", 1, 69, 69, None), ("up", 3, 50, 92, pytest.approx(6))]
    movers = run("rank_movers", "pn direction rank_gain", score_snapshots=snapshots)
    assert movers == [("up", "up", 7), ("down", "down", -5)]
    transitions = run(
        "band_transitions",
        "from_band to_band transition_share",
        score_snapshots=snapshots,
    )
    assert sorted(transitions) == [("low", "high", 0.5), ("low", "low", 0.5)]


def test_run_health_deduplicates_runs_and_excludes_zero_duration_from_throughput(run):
    timed_run = ("r1", NOW, 100, 4, {"very_high": 1, "high": 1, "low": 6})
    header = "run_id run_timestamp total_processed processing_duration_seconds score_distribution"
    log = [
        header,
        timed_run,
        timed_run,
        ("r2", NOW, 50, 0, None),
        ("r3", None, 1, 1, None),
    ]
    assert run(
        "run_health", "runs total_processed rows_per_second high_share", run_log=log
    ) == [(2, 150, 25, 0.25)]


def test_quality_trends_join_coverage_and_issues_by_field(run):
    issues = [
        {"field_name": "pn", "severity": "critical"},
        {"field_name": "moq", "severity": "low"},
        {},
    ]
    first_report = ("a", NOW, [{"field_name": "pn", "coverage_pct": 90}], issues)
    second_report = ("b", NOW, [{"field_name": "pn", "coverage_pct": 70}], None)
    log = [
        "report_id report_timestamp field_coverage issues",
        first_report,
        second_report,
        first_report,
    ]
    columns = "field_name coverage_entries avg_coverage_pct issue_count critical_count"
    actual = run("quality_trends", columns, quality_log=log)
    assert sorted(actual) == [("moq", 0, None, 1, 0), ("pn", 2, 80, 1, 1)]


def test_late_listings_dated_before_yesterday_count_as_missed(run):
    listings = [
        "pn ts",
        ("a", utc("2024-02-08")),
        ("a", utc("2024-02-07 23:59:59")),
        ("b", None),
        (None, None),
    ]
    assert run(
        "missed_late_listings",
        "loaded_listings missed_listings missed_keys",
        listings=listings,
    ) == [(3, 2, 1)]


def test_score_is_stale_only_if_data_arrived_after_scoring(run):
    scored_at = utc("2024-02-01")
    actual = run(
        "stale_scores",
        "pn reason",
        listings=[
            "pn loaded_at",
            ("fresh", scored_at),
            ("asked", scored_at),
            ("new", scored_at),
        ],
        demand=["pn created_at", ("asked", NOW), ("unlisted", NOW)],
        stored_scores=[
            "pn processed_at",
            ("fresh", scored_at),
            ("asked", scored_at),
            ("new", None),
        ],
    )
    assert sorted(actual) == [("asked", "outdated"), ("new", "never_scored")]


def test_demand_is_unmet_without_stock_in_last_30_days(run):
    listings = [
        "pn ts inventory",
        ("met", utc("2024-01-10"), 1),
        ("late", utc("2024-01-09"), 1),
        ("late", NOW, 0),
    ]
    demand = [
        "pn demand_all_time",
        ("met", 1),
        ("late", 1),
        ("never", 1),
        ("unwanted", 0),
    ]
    actual = run("unmet_demand", "pn listing_count", listings=listings, demand=demand)
    assert sorted(actual) == [("late", 2), ("never", 0)]


def test_near_miss_demand_matches_format_variants_but_not_different_component_values(
    run,
):
    listings = ["pn", ("R15K",), ("C10F",), ("LM-358",), ("R2.2K/TR",)]
    demand = [
        "pn demand_all_time",
        *((pn, 1) for pn in ("R1.5K", "C10µF", " lm358", "r2.2k", "R15K")),
    ]
    actual = run("near_miss_demand", "pn listed_pn", listings=listings, demand=demand)
    assert sorted(actual) == [(" lm358", "LM-358"), ("r2.2k", "R2.2K/TR")]


def test_family_demand_includes_members_without_valid_listing(run):
    tables = {
        "listings": [
            "pn pn_clean inventory",
            ("A", "a", 0),
            ("A/TR", "a", None),
            ("A-CT", "a", 4),
        ],
        "demand": ["pn demand_all_time", ("A", 1), ("A/TR", 1000)],
    }
    assert run(
        "family_scores", "family_pn pn members_scored demand_all_time", **tables
    ) == [("A", "A-CT", 2, 1001)]
    assert run(
        "substitute_parts", "pn substitute_pn substitute_inventory", **tables
    ) == [("A", "A-CT", 4)]


def test_stockout_period_ends_on_restock_or_long_gap(run):
    inventory_by_date = {
        "1970-01-01": 0,
        "2024-01-01": 0,
        "2024-01-31": 0,
        "2024-02-02": 6,
        "2024-02-05": 0,
    }
    listings = [
        "pn ts inventory",
        *(("a", utc(day), inventory) for day, inventory in inventory_by_date.items()),
    ]
    assert sorted(
        run("stockout_spells", "first_date days_seen restocked_date", listings=listings)
    ) == [
        (date(1970, 1, 1), 1, None),
        (date(2024, 1, 1), 2, date(2024, 2, 2)),
        (date(2024, 2, 5), 1, None),
    ]
