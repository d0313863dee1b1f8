"""DuckDB SQL reference queries for the catalog jobs."""

from shelfrank.plans import common_sql as sql

CATALOG_SCORES = f"SELECT {sql.SCORER_INPUT}, listing_id, {sql.SCORE_COLUMNS} FROM {sql.with_scores(sql.CATALOG_ROWS)}"

BATCH_SCORES = f"""
    SELECT row_id, batch_id, pn, {sql.SCORE_COLUMNS} FROM {sql.with_scores("FROM components", by="batch_id")}"""

_DAILY_ROWS = f"""
    WITH days AS (SELECT DATE '2024-01-11' + range::INT AS score_date FROM range(30))
    SELECT score_date, listing_id, {sql.SCORER_INPUT}
    FROM (
        FROM days JOIN {sql.LISTINGS} ON {sql.day("ts")} BETWEEN score_date - 3 AND score_date
        WHERE pn <> '' AND inventory >= 0 {sql.qualify_first_row("score_date, pn", sql.LATEST_LISTING_ORDER)})
    LEFT JOIN (
        FROM days JOIN {sql.DEMAND} ON {sql.day("created_at")} <= score_date
        WHERE demand_all_time >= 0 {sql.qualify_first_row("score_date, pn", sql.LATEST_DEMAND_ORDER)})
    USING (score_date, pn)"""

DAILY_BACKFILL = f"""
    SELECT score_date, pn, listing_id, demand_all_time, base_score, priority_score,
        rank() OVER (PARTITION BY score_date ORDER BY priority_score DESC) AS score_rank
    FROM {sql.with_scores(_DAILY_ROWS, by="score_date")}"""
