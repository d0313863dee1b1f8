"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Every rule and constant is deliberately reimplemented in simple single-node SQL, with no imports from
the Spark code, so that a bug there is not inherited by the reference queries.
"""

from __future__ import annotations

RUN_TIME = "TIMESTAMPTZ '2024-02-09 23:59:59+00'"
AUDIT_COLUMNS = f"{RUN_TIME} AS processed_at, '1.0.0' AS job_version"

OFFER_COLUMNS = "listing_id, pn, pn_clean, ts, leadtime, descr, category, manuf, inventory, moq, source_type, datasheet"
SCORER_INPUT = """pn, pn_clean, descr, category, manuf, inventory, leadtime_weeks, moq, source_type, datasheet,
    coalesce(demand_all_time, 0) AS demand_all_time, coalesce(demand_index, 0) AS demand_index"""
SCORE_COLUMNS = "base_score, boosted_score, priority_score, score_percentile"

LATEST_LISTING_ORDER = "ts DESC NULLS LAST, listing_id DESC"
LATEST_DEMAND_ORDER = "created_at DESC NULLS LAST, demand_id DESC"
PREFERRED_LISTING_ORDER = f"inventory > 0 DESC, source_type IS NOT DISTINCT FROM 'Authorized' DESC, {LATEST_LISTING_ORDER}"


def nan_to_null(expr: str) -> str:
    """Convert NaN to null. Comparing against NaN is unreliable because Parquet statistics exclude it."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"timezone('UTC', {timestamp})::DATE"


def on_or_after(timestamp: str, start_date: str) -> str:
    """Build a predicate matching timestamps at or after midnight UTC on ``start_date``."""
    return f"{timestamp} >= TIMESTAMPTZ '{start_date} 00:00:00+00'"


def count_if(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def qualify_first_row(keys: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def number(expr: str) -> str:
    """Parse a decimal string as a double, or null if it is malformed."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def json_number(json_expr: str, path: str) -> str:
    """Extract the number at ``path`` from a JSON string."""
    return number(
        f"json_extract_string(CASE WHEN json_valid({json_expr}) THEN {json_expr} END, '{path}')"
    )


LISTINGS = r"""(
    SELECT *, try_cast(regexp_extract(leadtime, '([0-9]+)[ \t\n\f\r]*Week', 1) AS BIGINT) AS leadtime_weeks
    FROM listings)"""

DEMAND = f"""(
    SELECT * EXCLUDE (periods),
        {json_number("demand_totals", "$.demand_totals[0].demand_index")} AS demand_index,
        CASE WHEN json_type(periods) = 'ARRAY' THEN json_array_length(periods)::BIGINT END AS demand_periods
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(demand_totals) THEN demand_totals END, '$.demand_totals')
            AS periods
        FROM demand))"""

LISTING_ROWS = f"""
    SELECT listing_id, demand_id, {SCORER_INPUT}
    FROM {LISTINGS} LEFT JOIN (FROM {DEMAND} WHERE demand_all_time >= 0) USING (pn)
    WHERE pn IS NOT NULL AND inventory >= 0"""

LATEST_VALID_DEMAND = f"(FROM {DEMAND} WHERE demand_all_time >= 0 {qualify_first_row('pn', LATEST_DEMAND_ORDER)})"

CATALOG_ROWS = f"""
    SELECT {SCORER_INPUT}, listing_id
    FROM (FROM {LISTINGS} WHERE pn <> '' AND inventory >= 0 {qualify_first_row("pn", LATEST_LISTING_ORDER)})
    LEFT JOIN {LATEST_VALID_DEMAND} USING (pn)"""

CHANGED_KEYS = f"""(
    SELECT pn FROM listings WHERE {on_or_after("ts", "2024-02-08")}
    UNION SELECT pn FROM demand WHERE {on_or_after("created_at", "2024-02-08")})"""

CHANGED_ROWS = f"""
    SELECT {SCORER_INPUT}, listing_id
    FROM (FROM {LISTINGS} WHERE pn IN {CHANGED_KEYS} AND {on_or_after("ts", "2024-02-02")}
        {qualify_first_row("pn", LATEST_LISTING_ORDER)})
    LEFT JOIN (FROM {DEMAND} {qualify_first_row("pn", LATEST_DEMAND_ORDER)}) USING (pn)"""

FLAGS = """
    ((source_type = 'Authorized') IS TRUE)::BIGINT AS is_authorized,
    (datasheet IS NOT NULL)::BIGINT AS has_datasheet,
    ((inventory > 0) IS TRUE)::BIGINT AS in_stock,
    ((leadtime_weeks = 0) IS TRUE)::BIGINT AS immediate_availability"""

WEIGHTED_SCALED_FEATURES = (
    "demand_score",
    "availability_score",
    "inv_leadtime_weeks",
    "inv_moq",
)
BALANCED_WEIGHTS = (0.35, 0.35, 0.15, 0.10, 0.05)
STRATEGIES = {
    "balanced": BALANCED_WEIGHTS,
    "demand_focused": (0.50, 0.25, 0.15, 0.05, 0.05),
    "availability_focused": (0.20, 0.50, 0.20, 0.05, 0.05),
}

IS_UNAVAILABLE = "(inventory = 0 AND leadtime_weeks > 12) IS TRUE"
BOOSTS = {
    "ample_stock": (f"inventory >= 10 * {nan_to_null('moq')}", 1.1),
    "immediate_ship": ("leadtime_weeks = 0", 1.15),
    "authorized_source": ("source_type = 'Authorized'", 1.05),
    "high_demand": ("demand_score > 100", 1.08),
}


def with_features(query: str) -> str:
    """Add the unscaled scoring features to a query."""
    moq = f"greatest(coalesce({nan_to_null('moq')}, 0), 0)"
    return f"""
        SELECT *,
            ln(1e0 + greatest(coalesce(inventory, 0), 0)) AS log_inventory,
            ln(1e0 + {moq}) AS log_moq,
            1 / (1e0 + greatest(coalesce(leadtime_weeks, 0), 0)) AS inv_leadtime_weeks,
            1 / (1e0 + {moq}) AS inv_moq,
            {FLAGS},
            CASE WHEN inventory IS NOT NULL AND NOT isnan(moq) THEN greatest(0, least(2,
                0.5e0 * in_stock + 0.3e0 * immediate_availability
                + 0.2e0 * least(inventory / greatest(moq, 1), 10))) END AS availability_score,
            coalesce(demand_all_time, 0)::DOUBLE AS demand_score
        FROM ({query})"""


def robust_scale(expr: str, window: str = "OVER ()") -> str:
    """Scale an expression using its median and interquartile range over a window."""
    filled = f"coalesce({nan_to_null(f'({expr})::DOUBLE')}, 0)"
    q1, q2, q3 = (
        f"quantile_cont({filled}, {quantile}) {window}"
        for quantile in (0.25, 0.5, 0.75)
    )
    return f"({filled} - {q2}) / CASE WHEN {q3} - {q1} < 2.2e-15 THEN 1 ELSE {q3} - {q1} END"


def weighted_sum(weights: tuple[float, ...]) -> str:
    """Build the weighted sum of the five standard features."""
    return " + ".join(
        f"{weight}e0 * {name}"
        for weight, name in zip(weights, [*WEIGHTED_SCALED_FEATURES, "is_authorized"])
    )


def factors(boosts: dict[str, tuple[str, float]]) -> str:
    """Build the product of the multipliers of all matching boosts."""
    return " * ".join(
        f"CASE WHEN {condition} THEN {multiplier}e0 ELSE 1 END"
        for condition, multiplier in boosts.values()
    )


def min_max_scale(score: str, window: str = "OVER ()") -> str:
    """Min-max scale a score to 0..100 over a window."""
    low = f"min({score}) {window}"
    high = f"max({score}) {window}"
    clamped = f"least(greatest(({score} - {low}) / ({high} - {low}) * 100, 0), 100)"
    return f"CASE WHEN {low} < {high} THEN round_even({clamped} * 100, 0) / 100 ELSE 50 END"


def percentile(score: str, by: str = "true") -> str:
    """Compute a score's percentile rank within its group, using the average rank for ties."""
    tie_count = f"count(*) OVER (PARTITION BY {by}, {score})"
    partition_clause = f"PARTITION BY {by}"
    return f"(rank() OVER ({partition_clause} ORDER BY {score}) + ({tie_count} - 1) / 2) / count(*) OVER ({partition_clause}) * 100"


def with_scores(
    query: str,
    base_score: str = weighted_sum(BALANCED_WEIGHTS),
    boost: str = factors(BOOSTS),
    by: str = "true",
    fitted_on: str = "true",
) -> str:
    """Build a subquery that adds the scaled features and the four score columns to a query.

    Scaling statistics are computed per ``by`` group, over the rows that match ``fitted_on``.
    """
    window = f"FILTER (WHERE {fitted_on}) OVER (PARTITION BY {by})"
    scaled_columns = ", ".join(
        f"{robust_scale(name, window)} AS {name}" for name in WEIGHTED_SCALED_FEATURES
    )
    return f"""(
        SELECT *, {percentile("priority_score", by)} AS score_percentile FROM (
            SELECT *, {min_max_scale("boosted_score", window)} AS priority_score FROM (
                SELECT *, CASE WHEN {IS_UNAVAILABLE} THEN 0e0 ELSE {base_score} END AS base_score,
                    base_score * {boost} AS boosted_score
                FROM (SELECT * REPLACE ({scaled_columns}) FROM ({with_features(query)})))))"""


def with_strategy_scores(query: str, key: str) -> str:
    """Select ``key``, ``pn`` and one score per standard strategy. ``key`` must uniquely identify each row."""
    subqueries = [
        f"(SELECT {key}, pn, priority_score AS {name}_score FROM {with_scores(query, weighted_sum(weights))}) AS {name}"
        for name, weights in STRATEGIES.items()
    ]
    return f"""(
        SELECT {key}, balanced.pn, balanced_score, demand_focused_score, availability_focused_score
        FROM {subqueries[0]} JOIN {subqueries[1]} USING ({key}) JOIN {subqueries[2]} USING ({key}))"""


def with_imputed_defaults(query: str) -> str:
    """Fill a query's missing scorer inputs with default values."""
    return f"""
        SELECT * REPLACE (
            coalesce(inventory, 0) AS inventory, coalesce(leadtime_weeks, 0) AS leadtime_weeks,
            coalesce({nan_to_null("moq")}, 1) AS moq, coalesce(demand_all_time, 0) AS demand_all_time)
        FROM ({query})"""


EXTRACT_FEATURES = f"""{FLAGS},
    0.5e0 * in_stock + 0.3e0 * immediate_availability
        + 0.2e0 * coalesce(inventory / nullif({nan_to_null("moq")}, 0), 0) AS availability_score,
    ln(CASE WHEN coalesce(inventory, 0) > -1 THEN 1e0 + coalesce(inventory, 0) END) AS log_inventory,
    ln(CASE WHEN coalesce({nan_to_null("moq")}, 1) > -1 THEN 1 + coalesce({nan_to_null("moq")}, 1) END) AS log_moq,
    1 / (1e0 + coalesce(leadtime_weeks, 0)) AS inv_leadtime,
    1 / nullif(1 + coalesce({nan_to_null("moq")}, 1), 0) AS inv_moq"""

STORED_SCORES = f"(SELECT * REPLACE ({nan_to_null('priority_score')} AS priority_score) FROM stored_scores)"

PRIORITY_BANDS = f"""
    {count_if("priority_score >= 90")} AS high_priority,
    {count_if("priority_score >= 70 AND priority_score < 90")} AS medium_priority,
    {count_if("priority_score >= 50 AND priority_score < 70")} AS low_priority,
    {count_if("priority_score > 0 AND priority_score < 50")} AS very_low_priority"""
