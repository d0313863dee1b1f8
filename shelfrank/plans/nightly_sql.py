"""DuckDB reference queries for the output tables after the backfill and after a nightly run."""

from shelfrank.plans import common_sql as sql

CREATE_OUTPUT_TABLES = f"""
    SELECT table_name, stored_day, count(*) AS row_count
    FROM (
        SELECT 'stored_scores' AS table_name, {sql.day("processed_at")} AS stored_day FROM stored_scores
        UNION ALL SELECT 'score_snapshots', snapshot_date FROM score_snapshots
        UNION ALL SELECT 'run_log', {sql.day("run_timestamp")} FROM run_log
        UNION ALL SELECT 'quality_log', {sql.day("report_timestamp")} FROM quality_log)
    GROUP BY ALL"""

NIGHTLY_RUN = f"""
    SELECT pn, priority_score, {sql.RUN_TIME} AS processed_at,
        rank() OVER (ORDER BY priority_score DESC) AS score_rank,
        count(*) OVER () AS total_processed, {sql.count_if("priority_score > 0")} OVER () AS total_scored,
        avg(priority_score) OVER () AS avg_score, 100e0 AS quality_score
    FROM {sql.with_scores(sql.CATALOG_ROWS)}"""
