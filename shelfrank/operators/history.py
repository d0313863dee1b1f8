"""Score history: run metadata, daily snapshots, upserts and retention."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.sql import nan_to_null, literal
from shelfrank.functions.times import (
    SECONDS_PER_DAY,
    to_utc,
    between_days,
    period_start,
    utc_day,
    within_hours,
)
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    select_columns,
    with_columns,
)
from shelfrank.operators.ranking import first_per_key
from shelfrank.operators.scoring import add_score_rank
from shelfrank.schemas import SCORES_LAYOUT
from shelfrank.settings import JOB_VERSION
from shelfrank.storage.scratch import stage

TOP_PARTS_LIMIT = 1000
TOP_PART_COLUMNS = "pn, pn_clean, descr, category, priority_score, score_percentile, inventory, source_type, processed_at"


def add_run_metadata(scores: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``processed_at`` and ``job_version``."""
    return with_columns(
        scores, {"processed_at": literal(run_time), "job_version": literal(JOB_VERSION)}
    )


def filter_processed_within(scores: DataFrame, now: datetime, hours: int) -> DataFrame:
    """Return scores processed in the last ``hours``, pruning older partitions if partitioned by day."""
    recent_scores = scores.filter(within_hours("processed_at", now, hours))
    if SCORES_LAYOUT.partition not in scores.columns:
        return recent_scores
    return recent_scores.filter(
        f"{SCORES_LAYOUT.partition} >= {literal((to_utc(now) - timedelta(hours=hours)).date())}"
    )


def filter_processed_on(scores: DataFrame, day: date | None) -> DataFrame:
    """Return scores processed on a UTC day (no rows for None), pruning other partitions if partitioned by day."""
    if day is None:
        return scores.filter("false")
    if SCORES_LAYOUT.partition in scores.columns:
        return scores.filter(f"{SCORES_LAYOUT.partition} = {literal(day)}")
    return scores.filter(between_days("processed_at", day, day))


def latest_scores_view(table: str, columns: Iterable[str]) -> str:
    """Build the query for all rows from a score table's latest processing day.

    If the table is partitioned by day, the query reads only that partition.
    """
    if SCORES_LAYOUT.partition in columns:
        partition_col = SCORES_LAYOUT.partition
        return f"SELECT * EXCEPT ({partition_col}) FROM {table} WHERE {partition_col} = (SELECT max({partition_col}) FROM {table})"
    latest_day_start = period_start("max(processed_at)", SECONDS_PER_DAY)
    return f"SELECT * FROM {table} WHERE processed_at >= (SELECT {latest_day_start} FROM {table})"


def top_parts_view(
    table: str, columns: Iterable[str], count: int = TOP_PARTS_LIMIT
) -> str:
    """Build the query for the top ``count`` positive scores from a score table's latest processing day."""
    return f"""
        SELECT {TOP_PART_COLUMNS} FROM ({latest_scores_view(table, columns)})
        WHERE priority_score > 0 AND NOT isnan(priority_score)
        ORDER BY priority_score DESC, pn, processed_at DESC LIMIT {int(count)}"""


def get_latest_days(df: DataFrame, day_expr: str, count: int) -> list[date]:
    """Return the latest ``count`` distinct non-null dates, newest first."""
    distinct_days = (
        select_columns(df, day=day_expr).filter("day IS NOT NULL").distinct()
    )
    return [
        row.day for row in distinct_days.orderBy(F.desc("day")).limit(count).collect()
    ]


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest record for each component, breaking ties by highest score."""
    return first_per_key(
        scores,
        ["pn"],
        [F.desc("processed_at"), F.expr(nan_to_null("priority_score")).desc()],
    )


def upsert(target: DataFrame, updates: DataFrame, key: str = "pn") -> DataFrame:
    """Merge ``updates`` into ``target``, both unique on ``key``; ``change_kind`` is 'kept', 'updated' or 'inserted'."""
    unchanged_rows = target.join(select_columns(updates, key), key, "left_anti")
    # Filter the large target table to the updated keys first to avoid shuffling it.
    matched_keys = select_columns(
        target.join(select_columns(updates, key), key, "left_semi"),
        key,
        _existed="true",
    )
    flagged_updates = updates.join(matched_keys, key, "left")
    return union_by_name(
        [
            with_columns(unchanged_rows, {"change_kind": "'kept'"}),
            with_columns(
                flagged_updates, {"change_kind": "if(_existed, 'updated', 'inserted')"}
            ).drop("_existed"),
        ]
    )


def build_daily_snapshots(scores: DataFrame, run_time: datetime) -> DataFrame:
    """Return one ranked row per processing day and component, from the day's last run that scored it."""
    valid_scores = scores.filter(
        f"processed_at IS NOT NULL AND {nan_to_null('priority_score')} IS NOT NULL"
    )
    latest_per_day = first_per_key(
        with_columns(valid_scores, {"snapshot_date": utc_day("processed_at")}),
        ["snapshot_date", "pn"],
        [
            F.desc("processed_at"),
            F.desc("priority_score"),
            F.asc_nulls_last("category"),
        ],
    )
    daily_scores = stage(
        select_columns(
            latest_per_day, "snapshot_date", "pn", "priority_score", "category"
        )
    )
    ranked_scores = add_score_rank(daily_scores, ["snapshot_date"], normalized=False)
    return with_columns(ranked_scores, {"created_at": literal(run_time)})


def get_daily_max_scores(snapshots: DataFrame) -> DataFrame:
    """Return each component's maximum ``score`` per ``snapshot_date``.

    The result has one row per component and date, even if the input contains duplicates.
    """
    is_complete = f"pn IS NOT NULL AND snapshot_date IS NOT NULL AND {nan_to_null('priority_score')} IS NOT NULL"
    return aggregate(
        snapshots.filter(is_complete),
        ["pn", "snapshot_date"],
        {"score": "max(priority_score)"},
    )


def get_retained_days(
    days: Iterable[date | None], today: date, retention_days: int, retention_months: int
) -> set[date]:
    """Return snapshot dates in the last ``retention_days``, plus the first in each of the last ``retention_months``."""
    sorted_days = sorted(filter(None, days), reverse=True)
    first_of_month = {
        (today.year - day.year) * 12 + today.month - day.month: day
        for day in sorted_days
    }
    recent_days = {
        day for day in sorted_days if day > today - timedelta(days=retention_days)
    }
    return recent_days | {
        day
        for months_ago, day in first_of_month.items()
        if months_ago < retention_months
    }
