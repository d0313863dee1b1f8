"""DuckDB reference queries for the preset jobs."""

from shelfrank.plans import common_sql as sql
from shelfrank.plans import extracts_sql, steps_sql

CATEGORIZED_BATCH = f"WITH listings AS (FROM main.listings WHERE category IS NOT NULL) {extracts_sql.SCORING_BATCH}"

AUTHORIZED_LISTINGS = f"WITH listings AS (FROM main.listings WHERE source_type = 'Authorized') {steps_sql.BATCH_FILTER}"

TRIAL_SCORES_EXPORT = f"""
    SELECT listing_id, demand_id, nullif(pn, '') AS pn, nullif(descr, '') AS descr, {sql.SCORE_COLUMNS}
    FROM {sql.with_scores(sql.LISTING_ROWS, sql.weighted_sum((0.30, 0.25, 0, 0, 0.10)))}"""
