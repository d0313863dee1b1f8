"""DuckDB reference queries for the extract jobs that do not use random sampling."""

from shelfrank.plans import common_sql as sql

LISTING_SAMPLE = f"""
    SELECT {sql.OFFER_COLUMNS}, leadtime_weeks FROM {sql.LISTINGS}
    WHERE pn <> '' AND inventory >= 0 AND {sql.on_or_after("ts", "2024-01-10")}
    {sql.qualify_first_row("pn_clean", sql.PREFERRED_LISTING_ORDER)}
    ORDER BY inventory DESC, listing_id DESC LIMIT 1000"""

DEMAND_SAMPLE = f"""
    SELECT demand_id, pn, demand_all_time, demand_totals, demand_index, demand_periods FROM {sql.DEMAND}
    WHERE pn <> '' AND demand_all_time >= 0 AND demand_index IS NOT NULL
    ORDER BY demand_all_time DESC, demand_id DESC LIMIT 1000"""

SCORING_BATCH = f"""
    FROM (
        SELECT listing_id, demand_id, {sql.SCORER_INPUT}, {sql.EXTRACT_FEATURES},
            {sql.RUN_TIME} AS processed_at
        FROM (
            FROM {sql.LISTINGS}
            WHERE pn IS NOT NULL AND {sql.on_or_after("ts", "2024-02-06")}
            {sql.qualify_first_row("pn", sql.LATEST_LISTING_ORDER)})
        LEFT JOIN {sql.DEMAND} USING (pn))
    WHERE inventory <> 0 OR leadtime_weeks <= 12
    ORDER BY demand_all_time DESC, availability_score DESC, listing_id DESC, demand_id DESC LIMIT 1000"""

INCREMENTAL_BATCH = f"FROM ({sql.CHANGED_ROWS}) ORDER BY demand_all_time DESC, listing_id DESC LIMIT 1000"

TOP_DEMAND_SAMPLE = """
    SELECT row_id, row_number() OVER (ORDER BY demand_all_time DESC NULLS LAST, row_id) AS sample_position,
        pn, category, inventory, demand_all_time
    FROM components QUALIFY sample_position <= 10000"""
