"""Monitoring reports on scores, runs, data quality and catalog freshness."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank import clock
from shelfrank.functions.conditions import (
    AUTHORIZED,
    HAS_DEMAND,
    ZERO_LEADTIME,
    IN_STOCK,
    KEY_NOT_EMPTY,
    KEY_NOT_NULL,
)
from shelfrank.functions.sql import nan_to_null
from shelfrank.functions.times import on_or_after_day, utc_day
from shelfrank.operators.catalog import CHANGE_LOOKBACK, MARKET_LOOKBACK
from shelfrank.operators.columns import aggregate, union_by_name, select_columns
from shelfrank.operators.demand import newest_demand
from shelfrank.operators.history import filter_processed_within
from shelfrank.operators.joins import semi_join
from shelfrank.operators.metrics import (
    ALERT_COLUMNS,
    DAILY_AGGREGATES,
    DISTRIBUTION_BANDS,
    POSITIVE_DURATION,
    RUN_AGGREGATES,
    SCORE,
    find_threshold_breaches,
    build_run_records,
)
from shelfrank.operators.validation import build_quality_reports
from shelfrank.plans.feeds import read_components, read_demand, read_listings
from shelfrank.schemas import QUALITY_LOG_LAYOUT, RUN_LOG_LAYOUT
from shelfrank.settings import DEFAULT_ALERTS, DEFAULT_RUN, JOB_VERSION, AlertThresholds
from shelfrank.sources.inputs import (
    Sources,
    resolve_output_table,
    read_source,
    scan_source,
)
from shelfrank.sources.tables import conform_to_schema
from shelfrank.storage.scratch import stage


def score_analysis(
    spark: SparkSession,
    sources: Sources,
    *,
    now: datetime | None = None,
    hours: int = 168,
) -> DataFrame:
    """Return daily score statistics, band counts and supply percentages for the last ``hours``, newest first."""
    now = now or clock.now()

    def round_metric(expr: str) -> str:
        # Round to 9 decimals first so floating-point summation error cannot change how a tie is rounded.
        return f"round(round({expr}, 9), 2)"

    def percent(condition: str) -> str:
        return f"round(count_if({condition}) * 100D / count(*), 2)"

    agg_exprs = {
        "total_parts": DAILY_AGGREGATES["total_parts"],
        "scored_parts": DAILY_AGGREGATES["scored_parts"],
        "scoring_rate_pct": percent(f"{SCORE} > 0"),
        "avg_score": round_metric(DAILY_AGGREGATES["avg_score"]),
        "score_stddev": round_metric(f"stddev_samp({SCORE})"),
        **{
            name: expr for name, expr in DAILY_AGGREGATES.items() if name != "avg_score"
        },
        "in_stock_pct": percent(IN_STOCK),
        "immediate_avail_pct": percent(ZERO_LEADTIME),
        "authorized_pct": percent(AUTHORIZED),
        "datasheet_pct": percent("has_datasheet = 1"),
    }
    recent_scores_df = filter_processed_within(
        read_source(spark, sources, "stored_scores"), now, hours
    )
    daily_stats_df = aggregate(
        recent_scores_df.selectExpr("*", f"{utc_day('processed_at')} AS score_date"),
        ["score_date"],
        agg_exprs,
    )
    return daily_stats_df.orderBy("score_date", ascending=False)


def run_metrics(
    spark: SparkSession,
    sources: Sources,
    *,
    duration_seconds: float | None = None,
    environment: str = DEFAULT_RUN.environment,
    job_version: str = JOB_VERSION,
    config_version: str = DEFAULT_RUN.config_version,
    target: str | None = None,
) -> DataFrame:
    """Write a metrics record for each stored run: counts, success rate, mean score and score distribution.

    Records are upserted by ``run_id``, since a run may have gained rows. Records of other runs are preserved.
    """
    table = resolve_output_table(
        spark, target, sources, ["stored_scores"], RUN_LOG_LAYOUT
    )
    scores_df = scan_source(
        spark, sources, "stored_scores", ["processed_at", "priority_score"]
    )
    run_scores_df = select_columns(
        scores_df.filter("processed_at IS NOT NULL"),
        "priority_score",
        run_timestamp="processed_at",
    )
    run_stats_df = stage(aggregate(run_scores_df, ["run_timestamp"], RUN_AGGREGATES))
    metrics_df = build_run_records(
        run_stats_df, duration_seconds, environment, config_version, job_version
    )
    table.replace_rows(
        conform_to_schema(metrics_df, RUN_LOG_LAYOUT.columns), ["run_id"]
    )
    return semi_join(table.read(), metrics_df, ["run_id"]).selectExpr(
        "run_timestamp",
        "total_processed",
        "total_scored",
        "success_rate",
        "avg_score",
        "score_distribution.*",
    )


def metric_alerts(
    spark: SparkSession,
    sources: Sources,
    *,
    thresholds: AlertThresholds = DEFAULT_ALERTS,
) -> DataFrame:
    """Return one alert per run and metric below its threshold: throughput, success rate or mean score."""
    return select_columns(
        find_threshold_breaches(
            read_source(spark, sources, "run_log").distinct(), thresholds
        ),
        *ALERT_COLUMNS,
    )


def run_health(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report the run count, row volume, throughput and share of high scores per day and environment."""

    def count_in_bands(*bands: str) -> str:
        return f"sum({' + '.join(f'coalesce(score_distribution.{name}, 0L)' for name in bands)})"

    has_duration_filter = f"FILTER (WHERE total_processed IS NOT NULL AND {POSITIVE_DURATION} IS NOT NULL)"
    agg_exprs = {
        "runs": "count(*)",
        "total_processed": "coalesce(sum(total_processed), 0L)",
        "rows_per_second": f"sum(total_processed) {has_duration_filter} / sum(processing_duration_seconds) {has_duration_filter}",
        "high_share": f"try_divide({count_in_bands('very_high', 'high')}, {count_in_bands(*DISTRIBUTION_BANDS)})",
    }
    runs_df = (
        scan_source(spark, sources, "run_log", RUN_LOG_LAYOUT.columns)
        .filter("run_timestamp IS NOT NULL")
        .distinct()
    )
    runs_with_date_df = runs_df.selectExpr(
        "*", f"{utc_day('run_timestamp')} AS run_date"
    )
    return aggregate(runs_with_date_df, ["run_date", "environment"], agg_exprs)


def quality_report(
    spark: SparkSession,
    sources: Sources,
    *,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write a data quality report for each batch and return its per-field coverage metrics."""
    run_time = run_time or clock.now()
    table = resolve_output_table(
        spark, target, sources, ["components"], QUALITY_LOG_LAYOUT
    )
    components_df = read_components(spark, sources)
    profiled_columns = [
        name for name in components_df.columns if name not in ("row_id", "batch_id")
    ]
    run_filter = QUALITY_LOG_LAYOUT.written_at(run_time)
    reports_df = conform_to_schema(
        build_quality_reports(components_df, profiled_columns, run_time),
        QUALITY_LOG_LAYOUT.columns,
    )
    table.append_missing(reports_df, ["report_id"], among=run_filter)
    coverage_df = (
        table.read().filter(run_filter).selectExpr("*", "inline(field_coverage)")
    )
    summary_columns = ("total_rows", "valid_rows", "quality_score")
    return select_columns(
        coverage_df,
        "batch_id",
        "field_name",
        *summary_columns,
        "null_count",
        "coverage_pct",
        "unique_values",
    )


def quality_trends(spark: SparkSession, sources: Sources) -> DataFrame:
    """Flatten the nested quality reports and aggregate coverage and issue counts per day and field."""
    reports_df = (
        scan_source(spark, sources, "quality_log", QUALITY_LOG_LAYOUT.columns)
        .filter("report_timestamp IS NOT NULL")
        .distinct()
    )
    report_date_expr = f"{utc_day('report_timestamp')} AS report_date"
    flattened_df = union_by_name(
        [
            reports_df.selectExpr(
                report_date_expr, "inline(field_coverage)", "false AS is_issue"
            ),
            reports_df.selectExpr(
                report_date_expr, "inline(issues)", "true AS is_issue"
            ),
        ]
    )
    agg_exprs = {
        "coverage_entries": "count_if(NOT is_issue)",
        "avg_coverage_pct": f"avg({nan_to_null('coverage_pct')})",
        "min_coverage_pct": f"min({nan_to_null('coverage_pct')})",
        "null_count": "coalesce(sum(null_count), 0L)",
        "issue_count": "count_if(is_issue)",
        "critical_count": "count_if(severity = 'critical')",
    }
    return aggregate(
        flattened_df.filter("field_name IS NOT NULL"),
        ["report_date", "field_name"],
        agg_exprs,
    )


def missed_late_listings(
    spark: SparkSession, sources: Sources, *, days: int = CHANGE_LOOKBACK.days
) -> DataFrame:
    """Count the late-arriving listings and components missed by a lookback window of ``days``, per load date."""
    listings_df = read_listings(
        spark, sources, ["listing_id", "pn", "ts", "loaded_at"]
    ).filter(KEY_NOT_NULL)
    flagged_df = select_columns(
        listings_df,
        "listing_id",
        "pn",
        load_date=utc_day("loaded_at"),
        missed=f"coalesce(datediff({utc_day('loaded_at')}, {utc_day('ts')}) > {int(days)}, true)",
    ).distinct()
    key_counts_df = aggregate(
        flagged_df,
        ["load_date", "pn"],
        {"loaded": "count(*)", "missed": "count_if(missed)"},
    )
    agg_exprs = {
        "loaded_listings": "sum(loaded)",
        "missed_listings": "sum(missed)",
        "missed_keys": "count_if(missed = loaded)",
    }
    return aggregate(key_counts_df, ["load_date"], agg_exprs)


def stale_scores(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return listed components that were never scored or have received new data since they were last scored."""
    events_df = union_by_name(
        [
            select_columns(
                read_listings(spark, sources, ["pn", "loaded_at"]),
                "pn",
                changed="loaded_at",
                listed="true",
            ),
            select_columns(read_demand(spark, sources), "pn", changed="created_at"),
            scan_source(spark, sources, "stored_scores", ["pn", "processed_at"]),
        ]
    )
    agg_exprs = {
        "last_change": "max(changed)",
        "last_scored": "max(processed_at)",
        "listed": "bool_or(listed)",
    }
    latest_df = aggregate(events_df.filter(KEY_NOT_EMPTY), ["pn"], agg_exprs)
    stale_df = latest_df.filter(
        "listed AND (last_scored IS NULL OR last_scored < last_change)"
    )
    return select_columns(
        stale_df,
        "pn",
        "last_change",
        "last_scored",
        reason="if(last_scored IS NULL, 'never_scored', 'outdated')",
    )


def unmet_demand(
    spark: SparkSession,
    sources: Sources,
    *,
    today: date | None = None,
    days: int = MARKET_LOOKBACK.days,
) -> DataFrame:
    """Return components with demand but no in-stock listing in the last ``days``, including those never listed."""
    today = today or clock.today()
    demand_df = newest_demand(read_demand(spark, sources).filter(KEY_NOT_EMPTY)).filter(
        HAS_DEMAND
    )
    supply_agg_exprs = {
        "listing_count": "count(DISTINCT listing_id)",
        "last_seen": "max(ts)",
        "offered": f"bool_or({IN_STOCK} AND {on_or_after_day('ts', today - timedelta(days=days))})",
    }
    listings_df = read_listings(
        spark, sources, ["listing_id", "pn", "ts", "inventory"]
    ).filter(KEY_NOT_EMPTY)
    unmet_df = demand_df.join(
        aggregate(listings_df, ["pn"], supply_agg_exprs), "pn", "left"
    ).filter("offered IS NOT TRUE")
    return unmet_df.selectExpr(
        "pn",
        "demand_all_time",
        "coalesce(listing_count, 0L) AS listing_count",
        "last_seen",
    )
