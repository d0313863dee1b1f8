"""DuckDB reference queries for the contents of the score table after each publishing job."""

from shelfrank.plans import common_sql as sql

_SCORED_CATALOG = sql.with_scores(sql.CATALOG_ROWS)
_SCORED_CHANGES = sql.with_scores(sql.CHANGED_ROWS)

FULL_SCORE_SAVE = f"""
    SELECT listing_id, demand_id, pn, {sql.SCORE_COLUMNS}, {sql.AUDIT_COLUMNS} FROM {sql.with_scores(sql.LISTING_ROWS)}"""

CHECKED_OVERWRITE = f"""
    SELECT 'backup' AS held_in, pn, priority_score, processed_at, job_version FROM stored_scores
    UNION ALL SELECT 'current', pn, priority_score, {sql.AUDIT_COLUMNS} FROM {_SCORED_CATALOG}"""

APPEND_SCORES = f"""
    SELECT pn, priority_score, NULL::DOUBLE AS boosted_score, processed_at, job_version FROM stored_scores
    UNION ALL SELECT pn, priority_score, boosted_score, {sql.AUDIT_COLUMNS} FROM {_SCORED_CHANGES}"""

REPLACE_SCORE_DAY = f"""
    SELECT pn, category, demand_all_time, priority_score, processed_at, job_version FROM stored_scores
    WHERE {sql.day("processed_at")} IS DISTINCT FROM DATE '2024-02-09'
    UNION ALL SELECT pn, category, demand_all_time, priority_score, {sql.AUDIT_COLUMNS} FROM {_SCORED_CATALOG}"""

INCREMENTAL_UPSERT = f"""
    WITH changes AS {_SCORED_CHANGES}
    SELECT pn, priority_score, processed_at, 'kept' AS change_kind
    FROM {sql.STORED_SCORES} WHERE pn NOT IN (SELECT pn FROM changes)
    {sql.qualify_first_row("pn", "processed_at DESC NULLS LAST, priority_score DESC NULLS LAST")}
    UNION ALL
    SELECT pn, priority_score, {sql.RUN_TIME},
        CASE WHEN pn IN (SELECT pn FROM stored_scores) THEN 'updated' ELSE 'inserted' END
    FROM changes"""
