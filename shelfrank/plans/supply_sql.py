"""DuckDB reference queries for the supply gap jobs."""

from shelfrank.plans import cleaning_sql
from shelfrank.plans import common_sql as sql

_PN_WITHOUT_PACKAGING = "regexp_replace(pn, '(/TR|-CT|#LF) *$', '', 'i')"
_NORMALIZED_KEY = rf"upper(array_to_string(regexp_extract_all({_PN_WITHOUT_PACKAGING}, '\.[0-9]|[\p{{L}}\p{{N}}]'), ''))"

NEAR_MISS_DEMAND = f"""
    SELECT pn, demand_all_time, listed_pn, listed_spellings
    FROM (SELECT *, {_NORMALIZED_KEY} AS loose FROM demand {sql.qualify_first_row("pn", sql.LATEST_DEMAND_ORDER)})
    JOIN (
        SELECT {_NORMALIZED_KEY} AS loose, min(pn) AS listed_pn, count(DISTINCT pn) AS listed_spellings
        FROM listings GROUP BY loose) USING (loose)
    ANTI JOIN listings USING (pn)
    WHERE loose <> '' AND demand_all_time > 0"""

STOCKOUT_SPELLS = f"""
    WITH days AS (
        SELECT pn, {sql.day("ts")} AS seen, max(inventory) AS stock FROM listings
        WHERE pn <> '' AND inventory >= 0 AND ts IS NOT NULL GROUP BY ALL),
    ends AS (
        FROM days QUALIFY stock > 0 OR (lead(seen) OVER (PARTITION BY pn ORDER BY seen) - seen <= 30) IS NOT TRUE)
    SELECT dry.pn, min(dry.seen) AS first_date, max(dry.seen) AS last_date, count(*) AS days_seen,
        CASE WHEN ends.stock > 0 THEN ends.seen END AS restocked_date
    FROM (FROM days WHERE stock = 0) dry
    ASOF JOIN ends ON dry.pn = ends.pn AND dry.seen <= ends.seen
    GROUP BY dry.pn, ends.seen, ends.stock"""

_FAMILY_MEMBERS = f"""(
    FROM ({sql.CATALOG_ROWS}) JOIN ({cleaning_sql.PART_FAMILIES}) USING (pn)
    JOIN (SELECT DISTINCT listing_id, ts FROM listings) USING (listing_id))"""

_WITH_FAMILY_DEMAND = f"""
    SELECT * REPLACE (coalesce(family_demand, 0)::BIGINT AS demand_all_time),
        count(*) OVER (PARTITION BY family_pn) AS members_scored
    FROM {_FAMILY_MEMBERS}
    LEFT JOIN (
        SELECT family_pn, sum(demand_all_time) AS family_demand
        FROM ({cleaning_sql.PART_FAMILIES}) JOIN {sql.LATEST_VALID_DEMAND} USING (pn) GROUP BY family_pn)
    USING (family_pn)
    {sql.qualify_first_row("family_pn", sql.PREFERRED_LISTING_ORDER)}"""

FAMILY_SCORES = f"SELECT family_pn, members_scored, pn, demand_all_time, {sql.SCORE_COLUMNS} FROM {sql.with_scores(_WITH_FAMILY_DEMAND)}"

SUBSTITUTE_PARTS = f"""
    WITH members AS {sql.with_scores(f"FROM {_FAMILY_MEMBERS}")}
    SELECT family_pn, wanted.pn, wanted.demand_all_time, best.pn AS substitute_pn,
        best.inventory AS substitute_inventory, best.priority_score AS substitute_score
    FROM members wanted
    JOIN (FROM members WHERE inventory > 0 {sql.qualify_first_row("family_pn", "priority_score DESC, pn")}) best
    USING (family_pn)
    WHERE wanted.inventory = 0 AND wanted.demand_all_time > 0"""
