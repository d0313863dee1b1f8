"""DuckDB reference query for scoring with a saved model."""

from shelfrank.plans import common_sql as sql

_CATALOG_AND_CHANGED_ROWS = f"""
    SELECT *, true AS in_catalog FROM ({sql.CATALOG_ROWS})
    UNION ALL SELECT *, false FROM ({sql.CHANGED_ROWS})"""

FROZEN_MODEL_SCORES = f"""
    SELECT pn, listing_id, base_score, boosted_score, priority_score
    FROM {sql.with_scores(_CATALOG_AND_CHANGED_ROWS, fitted_on="in_catalog")}
    QUALIFY NOT in_catalog AND bool_or(in_catalog) OVER ()"""
