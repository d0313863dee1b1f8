"""DuckDB reference queries for the individual pipeline steps."""

from shelfrank.plans import common_sql as sql
from shelfrank.plans import exports_sql as exports

_LISTING = "SELECT listing_id, pn, ts, inventory, moq FROM listings"
_DEMAND = "SELECT demand_id, pn, demand_all_time, created_at FROM demand"
_STORED = "SELECT pn, priority_score, processed_at FROM stored_scores"
_FEATURES = f"({sql.with_features('FROM components')})"
_SCORED = sql.with_scores("FROM components")

TABLE_SCAN = f"SELECT {sql.OFFER_COLUMNS} FROM listings"
VALID_LISTINGS = f"{_LISTING} WHERE pn <> '' AND inventory >= 0"
VALID_DEMAND = f"{_DEMAND} WHERE pn IS NOT NULL AND demand_all_time >= 0"
RECENT_DAYS = f"{_LISTING} WHERE {sql.day('ts')} >= DATE '2024-02-09' - 7"
RECENT_INTERVAL = f"{_STORED} WHERE processed_at >= {sql.RUN_TIME} - INTERVAL 168 HOURS"
ORDERABLE_LISTINGS = f"{_LISTING} WHERE inventory > 0 OR moq < 10000"
SCORE_THRESHOLD = f"{_STORED} WHERE {sql.nan_to_null('priority_score')} >= 80"
LEADTIME_WEEKS = f"SELECT listing_id, leadtime, leadtime_weeks FROM {sql.LISTINGS}"

DROP_UNAVAILABLE = """
    SELECT row_id, pn, inventory, leadtime_weeks FROM components
    WHERE inventory <> 0 OR leadtime_weeks <= 12"""

BATCH_FILTER = f"{_LISTING} WHERE pn IS NOT NULL {sql.qualify_first_row('pn', sql.LATEST_LISTING_ORDER)}"

NORMALIZE_TYPES = f"""
    SELECT file_name, {exports.integer_field("inventory")} AS inventory, {exports.decimal_field("moq")} AS moq,
        {exports.text_field("inventory")} AS inventory_text, {exports.text_field("moq")} AS moq_text
    FROM {exports.EXPORT_RECORDS}"""

IMPUTE_DEFAULTS = f"""
    SELECT row_id, inventory, leadtime_weeks, moq, demand_all_time FROM ({sql.with_imputed_defaults("FROM components")})"""

PROJECT_SCORES = """
    SELECT pn, processed_at, priority_score AS stored_score, score_percentile AS stored_percentile
    FROM stored_scores"""

LOG_FEATURES = f"SELECT row_id, log_inventory, log_moq FROM {_FEATURES}"
INVERSE_FEATURES = f"SELECT row_id, inv_leadtime_weeks, inv_moq FROM {_FEATURES}"
BINARY_FEATURES = f"SELECT row_id, {sql.FLAGS} FROM components"
AVAILABILITY_SCORE = f"SELECT row_id, availability_score FROM {_FEATURES}"
DEMAND_SCORE = f"SELECT row_id, demand_score FROM {_FEATURES}"

ROBUST_SCALE = f"""
    SELECT row_id, {sql.robust_scale("inventory")} AS inventory, {sql.robust_scale("first_price")} AS first_price
    FROM components"""

BASE_SCORE = f"SELECT row_id, base_score FROM {_SCORED}"
ZERO_UNAVAILABLE = f"SELECT row_id, base_score, {sql.weighted_sum(sql.BALANCED_WEIGHTS)} AS weighted_sum FROM {_SCORED}"
BOOSTED_SCORE = f"SELECT row_id, base_score, boosted_score FROM {_SCORED}"

NORMALIZE_SCORES = f"""
    SELECT pn, processed_at, base_score, {sql.min_max_scale("base_score")} AS normalized_score
    FROM stored_scores WHERE NOT isnan(base_score)
    UNION ALL SELECT pn, processed_at, NULL, NULL FROM stored_scores WHERE isnan(base_score) IS NOT FALSE"""

SCORE_PERCENTILE = f"""
    SELECT *, {sql.percentile("round(priority_score, 9)", "processed_at")} AS score_percentile
    FROM ({_STORED} WHERE NOT isnan(priority_score))
    UNION ALL BY NAME {_STORED} WHERE isnan(priority_score) IS NOT FALSE"""

LISTED_DEMAND = f"{_DEMAND} WHERE pn IN (SELECT pn FROM listings)"
PARTS_WITH_DEMAND = (
    f"{_LISTING} WHERE pn IN (SELECT pn FROM demand WHERE demand_all_time > 0)"
)
CHANGED_LISTINGS = f"{_LISTING} WHERE pn IN {sql.CHANGED_KEYS}"
DISTINCT_PARTS = "SELECT DISTINCT pn FROM listings WHERE pn IS NOT NULL"
TOP_K = "SELECT row_id, pn, inventory FROM components ORDER BY inventory DESC NULLS LAST, row_id LIMIT 1000"

CONCAT_BATCHES = f"""
    SELECT pn, batch_id, priority_score, processed_at FROM stored_scores
    UNION ALL SELECT pn, batch_id, priority_score, {sql.RUN_TIME} FROM {sql.with_scores("FROM components", by="batch_id")}"""

SAVE_SCORES = (
    f"SELECT row_id, pn, {sql.SCORE_COLUMNS}, {sql.AUDIT_COLUMNS} FROM {_SCORED}"
)

CSV_SINK = """
    SELECT nullif(pn, '') AS pn, nullif(descr, '') AS descr, priority_score, processed_at FROM stored_scores"""

PARTITIONED_TABLES = (
    f"SELECT *, {sql.day('processed_at')} AS processed_date FROM stored_scores"
)
