"""DuckDB reference queries for the output of the monitoring streams once all input has been processed."""

from shelfrank.plans import common_sql as sql
from shelfrank.plans import monitoring_sql

STREAM_FEED_QUALITY = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', loaded_at))) AS hour_start,
        count(*) AS row_count, {sql.count_if("coalesce(pn, '') = ''")} AS missing_keys,
        {sql.count_if("coalesce(inventory, -1) < 0")} AS bad_inventory,
        {sql.count_if("leadtime <> '' AND leadtime_weeks IS NULL")} AS unread_leadtimes,
        {sql.count_if("ts + INTERVAL 1 HOUR < loaded_at")} AS late_rows
    FROM {sql.LISTINGS} GROUP BY hour_start"""

STREAM_SCORE_ANALYSIS = f"""
    SELECT {sql.day("processed_at")} AS score_date, count(*) AS total_parts,
        {sql.count_if("priority_score > 0")} AS scored_parts, avg(priority_score) AS avg_score,
        min(priority_score) AS min_score, max(priority_score) AS max_score, {sql.PRIORITY_BANDS}
    FROM {sql.STORED_SCORES} WHERE processed_at IS NOT NULL GROUP BY score_date"""

STREAM_METRIC_ALERTS = monitoring_sql.METRIC_ALERTS
