"""DuckDB reference queries for the output of the listing streams once all input has been processed."""

from shelfrank.plans import catalog_sql, cleaning_sql
from shelfrank.plans import common_sql as sql

STREAM_LISTING_INGEST = f"""
    SELECT DISTINCT listing_id, pn, {sql.day("ts")} AS listing_date, inventory, leadtime_weeks,
        CASE WHEN coalesce(pn, '') = '' THEN 'no_key'
            WHEN coalesce(inventory, -1) < 0 THEN 'bad_inventory' ELSE 'accepted' END AS verdict
    FROM {sql.LISTINGS}"""

STREAM_LATEST_LISTING = f"""
    SELECT pn, listing_id, ts, inventory, moq, leadtime, source_type FROM ({cleaning_sql.LATEST_LISTING})"""

STREAM_CHANGED_PARTS = f"""
    SELECT {sql.day("ts")} AS change_date, pn, bool_or(is_listing) AS listing_changed,
        bool_or(NOT is_listing) AS demand_changed
    FROM (SELECT pn, ts, true AS is_listing FROM listings UNION ALL SELECT pn, created_at, false FROM demand)
    WHERE pn IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

STREAM_CATALOG_SCORES = f"""
    SELECT pn, listing_id, demand_all_time, {sql.SCORE_COLUMNS} FROM ({catalog_sql.CATALOG_SCORES})"""

_COMPONENT_AND_LISTING_ROWS = f"""
    SELECT *, true AS fitted FROM components
    UNION ALL BY NAME
    SELECT listing_id, {sql.SCORER_INPUT}, false AS fitted
    FROM {sql.LISTINGS} LEFT JOIN {sql.LATEST_VALID_DEMAND} USING (pn) WHERE pn <> '' AND inventory >= 0"""

STREAM_LISTING_SCORES = f"""
    SELECT listing_id, pn, leadtime_weeks, demand_all_time, base_score, boosted_score, priority_score
    FROM {sql.with_scores(_COMPONENT_AND_LISTING_ROWS, fitted_on="fitted")} WHERE NOT fitted"""
