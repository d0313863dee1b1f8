"""DuckDB reference queries for the enrichment gap and score change attribution jobs."""

from shelfrank.plans import common_sql as sql

_FIELDS = """unnest(['descr', 'category', 'manuf', 'datasheet']) AS field_name,
    unnest([descr, category, manuf, datasheet]) AS stated"""

ENRICHMENT_GAPS = f"""
    SELECT pn, field_name, priority_score, proposed_value,
        coalesce(support, 0) AS supporting_listings, coalesce(choices, 0) AS candidate_values
    FROM (SELECT pn, priority_score, {_FIELDS} FROM {sql.with_scores(sql.CATALOG_ROWS)})
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY pn, field_name) AS choices
        FROM (
            SELECT pn, field_name, stated AS proposed_value, count(DISTINCT listing_id) AS support
            FROM (SELECT pn, listing_id, {_FIELDS} FROM listings) WHERE stated <> '' GROUP BY ALL)
        {sql.qualify_first_row("pn, field_name", "support DESC, proposed_value")})
    USING (pn, field_name)
    WHERE coalesce(stated, '') = ''"""

_CUTOFF = "TIMESTAMPTZ '2024-02-09 00:00:00+00'"

_PREVIOUS_CATALOG_ROWS = f"""
    WITH listings AS (FROM main.listings WHERE loaded_at < {_CUTOFF}),
        demand AS (FROM main.demand WHERE created_at IS NULL OR created_at < {_CUTOFF})
    {sql.CATALOG_ROWS}"""

_CURRENT_AND_PREVIOUS_ROWS = f"SELECT *, true AS is_current FROM ({sql.CATALOG_ROWS}) UNION ALL SELECT *, false FROM ({_PREVIOUS_CATALOG_ROWS})"

SCORE_CHANGE_CAUSES = f"""
    SELECT pn, previous_score, carried_score, current_score,
        round(carried_score - previous_score, 2) AS catalog_effect,
        round(current_score - carried_score, 2) AS own_effect
    FROM (
        SELECT pn, max(priority_score) FILTER (WHERE NOT is_current) AS carried_score,
            max(priority_score) FILTER (WHERE is_current) AS current_score
        FROM {sql.with_scores(_CURRENT_AND_PREVIOUS_ROWS, fitted_on="is_current")} GROUP BY pn)
    LEFT JOIN (SELECT pn, priority_score AS previous_score FROM {sql.with_scores(_PREVIOUS_CATALOG_ROWS)}) USING (pn)"""
