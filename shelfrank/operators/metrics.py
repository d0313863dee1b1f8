"""Summary metrics and threshold alerts for scoring runs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from shelfrank.functions.scores import METRIC_BANDS, PRIORITY_BANDS, band_counts
from shelfrank.functions.sql import nan_to_null, literal
from shelfrank.operators.columns import aliased_exprs, select_columns
from shelfrank.settings import DEFAULT_ALERTS, JOB_VERSION, AlertThresholds

SCORE = nan_to_null("priority_score")
POSITIVE_DURATION = f"if({nan_to_null('processing_duration_seconds')} > 0, processing_duration_seconds, NULL)"
ALERT_COLUMNS = (
    "run_id",
    "run_timestamp",
    "environment",
    "metric",
    "observed",
    "threshold",
)

# Aggregates over scored rows. All can be computed incrementally in a streaming query.
DAILY_AGGREGATES = {
    "total_parts": "count(*)",
    "scored_parts": f"count_if({SCORE} > 0)",
    "avg_score": f"avg({SCORE})",
    "min_score": f"min({SCORE})",
    "max_score": f"max({SCORE})",
    **{
        f"{band}_priority": count_expr
        for band, count_expr in band_counts("priority_score", PRIORITY_BANDS).items()
    },
}

_DISTRIBUTION_AGGREGATES = {
    **band_counts("priority_score", METRIC_BANDS),
    "zero": "count_if(priority_score <= 0)",
}
DISTRIBUTION_BANDS = tuple(_DISTRIBUTION_AGGREGATES)

RUN_AGGREGATES = {
    "total_processed": "count(*)",
    "total_scored": f"count_if({SCORE} > 0)",
    "avg_score": f"avg({SCORE})",
    "score_distribution": f"struct({', '.join(aliased_exprs(_DISTRIBUTION_AGGREGATES))})",
}


def build_run_records(
    run_metrics: DataFrame,
    duration_seconds: float | None,
    environment: str,
    config_version: str,
    job_version: str = JOB_VERSION,
) -> DataFrame:
    """Build run log records from rows containing ``run_timestamp`` and the :data:`RUN_AGGREGATES` columns.

    The run ID is derived from the run timestamp, so a rerun produces the same ID.
    """
    return select_columns(
        run_metrics,
        "run_timestamp",
        *RUN_AGGREGATES,
        run_id="concat('run-', string(unix_micros(run_timestamp)))",
        success_rate="try_divide(total_scored, total_processed)",
        processing_duration_seconds=f"double({literal(duration_seconds)})",
        environment=literal(environment),
        job_version=literal(job_version),
        config_version=literal(config_version),
    )


def find_threshold_breaches(
    runs: DataFrame, thresholds: AlertThresholds = DEFAULT_ALERTS
) -> DataFrame:
    """Return one row per run record and ``metric`` whose ``observed`` value is below its ``threshold``."""
    metric_exprs = {
        "processing_rate": f"total_processed / {POSITIVE_DURATION}",
        "success_rate": "success_rate",
        "avg_score": "avg_score",
    }
    check_structs = ", ".join(
        f"struct('{metric}' AS metric, {metric_exprs[metric]} AS observed, {literal(float(threshold))} AS threshold)"
        for metric, threshold in asdict(thresholds).items()
    )
    return runs.selectExpr("*", f"inline(array({check_structs}))").filter(
        "observed < threshold"
    )
