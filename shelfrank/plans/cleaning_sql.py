"""DuckDB reference queries for the cleaning jobs."""

from shelfrank.plans import common_sql as sql

CLEAN_LISTINGS = f"""
    SELECT listing_id, pn, ts, inventory, moq, leadtime, leadtime_weeks
    FROM {sql.LISTINGS} WHERE pn <> '' AND inventory >= 0"""

DEMAND_FROM_JSON = f"SELECT demand_id, pn, demand_all_time, demand_index, demand_periods FROM {sql.DEMAND}"

DEMAND_FROM_ARRAY = f"""
    SELECT demand_id, pn, demand_all_time, {sql.nan_to_null("demand_totals[1].demand_index")} AS demand_index,
        len(demand_totals) AS demand_periods
    FROM demand_native"""

JOIN_DEMAND = sql.LISTING_ROWS

LATEST_LISTING = f"""
    SELECT {sql.OFFER_COLUMNS} FROM listings WHERE pn IS NOT NULL {sql.qualify_first_row("pn", sql.LATEST_LISTING_ORDER)}"""

BEST_LISTING = f"""
    SELECT {sql.OFFER_COLUMNS} FROM listings WHERE pn <> '' AND inventory >= 0
    {sql.qualify_first_row("pn_clean", sql.PREFERRED_LISTING_ORDER)}"""

CHANGED_PARTS = f"""
    SELECT pn, bool_or(is_listing) AS listing_changed, bool_or(NOT is_listing) AS demand_changed
    FROM (SELECT pn, ts, true AS is_listing FROM listings UNION ALL SELECT pn, created_at, false FROM demand)
    WHERE pn IS NOT NULL AND {sql.on_or_after("ts", "2024-02-08")} GROUP BY pn"""

FIRST_PRICES = f"""
    SELECT pn, listing_id, ts, {sql.json_number("pricing", "$.pricing[0].price")} AS first_price
    FROM listings WHERE pn <> '' AND first_price IS NOT NULL {sql.qualify_first_row("pn", sql.LATEST_LISTING_ORDER)}"""

PART_FAMILIES = """
    WITH RECURSIVE
        pairs AS (SELECT DISTINCT pn, nullif(pn_clean, '') AS pn_clean FROM listings WHERE pn <> ''),
        links AS (SELECT DISTINCT a.pn AS one, b.pn AS other FROM pairs a JOIN pairs b USING (pn_clean)),
        reach (pn, relative) AS (
            SELECT pn, pn FROM pairs UNION SELECT pn, other FROM reach JOIN links ON relative = one)
    SELECT pn, min(relative) AS family_pn, count(*) AS family_size FROM reach GROUP BY pn"""
