"""Streaming jobs that monitor the listing feed, the stored scores and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.conditions import KEY_NOT_EMPTY, STOCK_VALID
from shelfrank.functions.parsing import leadtime_weeks
from shelfrank.functions.times import SECONDS_PER_HOUR, period_start, utc_day
from shelfrank.operators.columns import aggregate, select_columns, with_columns
from shelfrank.operators.metrics import (
    ALERT_COLUMNS,
    DAILY_AGGREGATES,
    find_threshold_breaches,
)
from shelfrank.schemas import LISTINGS, RUN_LOG_LAYOUT, SCORES_LAYOUT, TableLayout
from shelfrank.settings import DEFAULT_ALERTS, AlertThresholds
from shelfrank.sources.inputs import Sources, resolve_output_folder
from shelfrank.sources.tables import FolderTable
from shelfrank.storage.scratch import stage
from shelfrank.streaming.deliveries import (
    AVAILABLE_NOW,
    TriggerSettings,
    run_micro_batches,
    read_source_stream,
)

FEED_FIGURES = {
    "row_count": "count(*)",
    "missing_keys": f"count_if(({KEY_NOT_EMPTY}) IS NOT TRUE)",
    "bad_inventory": f"count_if(({STOCK_VALID}) IS NOT TRUE)",
    "unread_leadtimes": f"count_if(leadtime != '' AND {leadtime_weeks()} IS NULL)",
    "late_rows": "count_if(ts < loaded_at - INTERVAL 1 HOUR)",
}


def stream_feed_quality(
    spark: SparkSession,
    sources: Sources,
    *,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Count listings with a missing key, invalid inventory, unparseable lead time or late arrival, per load hour."""
    listings_df = read_source_stream(spark, sources, "listings", LISTINGS, pace)
    hourly_df = with_columns(
        listings_df, {"hour_start": period_start("loaded_at", SECONDS_PER_HOUR)}
    )
    folder = resolve_output_folder(spark, target, sources, ["listings"])
    return _publish_aggregate(
        aggregate(hourly_df, ["hour_start"], FEED_FIGURES), folder, pace
    )


def stream_score_analysis(
    spark: SparkSession,
    sources: Sources,
    *,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update score statistics and priority band counts per processing date as scores are appended."""
    scores_df = read_source_stream(
        spark, sources, "stored_scores", SCORES_LAYOUT.columns, pace
    ).filter("processed_at IS NOT NULL")
    daily_df = with_columns(scores_df, {"score_date": utc_day("processed_at")})
    folder = resolve_output_folder(spark, target, sources, ["stored_scores"])
    return _publish_aggregate(
        aggregate(daily_df, ["score_date"], DAILY_AGGREGATES), folder, pace
    )


def stream_metric_alerts(
    spark: SparkSession,
    sources: Sources,
    *,
    thresholds: AlertThresholds = DEFAULT_ALERTS,
    target: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append exactly one alert to the ``alerts`` table for each threshold breach.

    Each alert is stored with its full run record, so duplicates are detected however late they arrive.
    """
    folder = resolve_output_folder(spark, target, sources, ["run_log"])
    alerts_df = find_threshold_breaches(
        read_source_stream(spark, sources, "run_log", RUN_LOG_LAYOUT.columns, pace),
        thresholds,
    )
    table = FolderTable(spark, f"{folder}/alerts", TableLayout(partition="run_month"))
    alerts_with_month_df = with_columns(
        alerts_df, {"run_month": f"trunc({utc_day('run_timestamp')}, 'month')"}
    )
    table.create(alerts_with_month_df.schema)
    run_micro_batches(
        alerts_with_month_df,
        lambda batch_df, _: table.append_missing(stage(batch_df.distinct())),
        folder,
        pace,
    )
    return select_columns(table.read(), *ALERT_COLUMNS)


def _publish_aggregate(
    totals: DataFrame, folder: str, pace: TriggerSettings
) -> DataFrame:
    """Publish an hourly or daily streaming aggregate as the ``figures`` table."""
    table = pace.table(totals.sparkSession, f"{folder}/figures")
    table.create(totals.schema)
    run_micro_batches(
        totals, lambda batch_df, _: table.replace(batch_df), folder, pace, totals=True
    )
    return table.read()
