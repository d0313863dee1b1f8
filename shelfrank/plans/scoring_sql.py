"""DuckDB reference queries for the scoring jobs."""

from shelfrank.plans import common_sql as sql

_COMPONENTS = "FROM components"
_SCORED = sql.with_scores(_COMPONENTS)

PRIORITY_SCORES = f"SELECT row_id, pn, {sql.SCORE_COLUMNS} FROM {_SCORED}"

CUSTOM_WEIGHTS = f"""
    SELECT row_id, pn, {sql.SCORE_COLUMNS}
    FROM {sql.with_scores(_COMPONENTS, sql.weighted_sum((0.40, 0.20, 0.15, 0.10, 0.05)))}"""

_INVERSE_PRICE = f"1 / (1 + greatest(coalesce({sql.nan_to_null('first_price')}, 0), 0))"
_WITH_PRICE_FEATURE = (
    f"SELECT *, {sql.robust_scale(_INVERSE_PRICE)} AS inv_first_price FROM components"
)
_PRICE_AWARE_SUM = """0.25e0 * demand_score + 0.25e0 * availability_score + 0.15e0 * inv_leadtime_weeks
    + 0.1e0 * inv_first_price + 0.1e0 * inv_moq + 0.1e0 * is_authorized + 0.05e0 * has_datasheet"""

PRICE_AWARE_SCORES = f"""
    SELECT row_id, pn, inv_first_price, {sql.SCORE_COLUMNS} FROM {sql.with_scores(_WITH_PRICE_FEATURE, _PRICE_AWARE_SUM)}"""

UNNORMALIZED_SCORES = f"""
    SELECT row_id, pn, base_score, boosted_score, boosted_score AS priority_score,
        {sql.percentile("round(boosted_score, 9)")} AS score_percentile
    FROM {_SCORED}"""

IMPUTED_SCORES = f"""
    SELECT row_id, pn, inventory, leadtime_weeks, moq, demand_all_time, {sql.SCORE_COLUMNS}
    FROM {sql.with_scores(sql.with_imputed_defaults(_COMPONENTS))}"""

_RAW_DEMAND_BOOST = sql.factors(
    {**sql.BOOSTS, "high_demand": ("demand_all_time > 100", 1.08)}
)

RAW_DEMAND_SCORES = f"""
    SELECT row_id, pn, demand_all_time, {sql.SCORE_COLUMNS}, default_score
    FROM {sql.with_scores(_COMPONENTS, boost=_RAW_DEMAND_BOOST)}
    JOIN (SELECT row_id, priority_score AS default_score FROM {_SCORED}) USING (row_id)"""

_BOOST_WITHOUT_MOQ = sql.factors(
    {"ample_stock": ("inventory >= 10", 1.1), "high_demand": sql.BOOSTS["high_demand"]}
)
_WITHOUT_LEADTIME = "SELECT * REPLACE (NULL::BIGINT AS leadtime_weeks) FROM components"

PARTIAL_SCHEMA_SCORES = f"""
    SELECT 'stock_only' AS column_set, row_id, {sql.SCORE_COLUMNS} FROM {sql.with_scores(_COMPONENTS, "0")}
    UNION ALL SELECT 'stock_demand', row_id, {sql.SCORE_COLUMNS}
        FROM {sql.with_scores(_WITHOUT_LEADTIME, "0.35e0 * demand_score", _BOOST_WITHOUT_MOQ)}
    UNION ALL SELECT 'no_leadtime', row_id, {sql.SCORE_COLUMNS}
        FROM {sql.with_scores(_WITHOUT_LEADTIME, sql.weighted_sum((0.35, 0.35, 0, 0.10, 0.05)))}"""

_NUMERIC_COLUMNS = (
    "row_id",
    "inventory",
    "first_price",
    "leadtime_weeks",
    "moq",
    "demand_all_time",
    "demand_index",
)
_STRING_COLUMNS = (
    "pn",
    "pn_clean",
    "descr",
    "category",
    "manuf",
    "source_type",
    "datasheet",
    "batch_id",
)
_RULE_PATTERN = (
    r"^(\w+) +(==|!=|<=|>=|<|>) +(?:(''[^'']*'')|([-+.0-9eE]+)(?: +\* +(\w+))?)$"
)


def _numeric_column_value(name_expr: str) -> str:
    return sql.nan_to_null(
        f"CASE {name_expr} "
        + " ".join(
            f"WHEN '{column}' THEN {column}::DOUBLE" for column in _NUMERIC_COLUMNS
        )
        + " END"
    )


def _comparison_expr(left: str, right: str) -> str:
    when_clauses = (
        f"WHEN '{op}' THEN {left} {op} {right}"
        for op in ("==", "!=", "<", "<=", ">", ">=")
    )
    return f"CASE r.sign {' '.join(when_clauses)} END"


_STRING_COLUMN_VALUE = (
    "CASE r.subject "
    + " ".join(f"WHEN '{name}' THEN {name}" for name in _STRING_COLUMNS)
    + " END"
)
_OPERAND = f"{sql.number('r.amount')} * CASE WHEN r.other = '' THEN 1 ELSE {_numeric_column_value('r.other')} END"
_WITH_RULES = f"""
    SELECT *, coalesce(matches, 0) AS rules_matched FROM components LEFT JOIN (
        SELECT row_id, count(*) AS matches, product(multiplier) AS rule_factor
        FROM components JOIN (
            SELECT multiplier, regexp_extract(
                rule_text, '{_RULE_PATTERN}', ['subject', 'sign', 'quoted', 'amount', 'other']) AS r
            FROM boost_rules WHERE NOT isnan(multiplier))
        ON CASE WHEN r.quoted <> '' THEN {_comparison_expr(_STRING_COLUMN_VALUE, "r.quoted[2:-2]")}
            ELSE {_comparison_expr(_numeric_column_value("r.subject"), _OPERAND)} END
        GROUP BY row_id) USING (row_id)"""

RULE_BOOSTS = f"""
    SELECT row_id, base_score, rules_matched, boosted_score, priority_score
    FROM {sql.with_scores(_WITH_RULES, boost="coalesce(rule_factor, 1)")}"""

_MATCHED_BOOSTS = ", ".join(
    f"CASE WHEN {condition} THEN '{name}' END"
    for name, (condition, _) in sql.BOOSTS.items()
)

SCORE_EXPLANATIONS = f"""
    SELECT row_id, 0.35e0 * demand_score AS demand_term, 0.35e0 * availability_score AS availability_term,
        0.15e0 * inv_leadtime_weeks AS leadtime_term, 0.1e0 * inv_moq AS moq_term,
        0.05e0 * is_authorized AS source_term, {sql.IS_UNAVAILABLE} AS zeroed,
        [name FOR name IN [{_MATCHED_BOOSTS}] IF name IS NOT NULL] AS boosts,
        {sql.factors(sql.BOOSTS)} AS boost_factor, boosted_score
    FROM {_SCORED}"""

BOOST_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS boost, {factor}e0 AS multiplier, {sql.count_if(condition)} AS matched_rows FROM {_SCORED}"
    for name, (condition, factor) in sql.BOOSTS.items()
)

ENRICHMENT_QUEUE = f"""
    SELECT row_id, pn, descr, category, priority_score, score_percentile
    FROM {_SCORED} WHERE priority_score >= 80"""

RANK_ORDER = f"""
    SELECT row_id, pn, priority_score,
        row_number() OVER (ORDER BY priority_score DESC, pn NULLS LAST, row_id) AS work_position,
        rank() OVER (ORDER BY priority_score DESC) AS score_rank
    FROM {_SCORED}"""

CATEGORY_LEADERS = f"""
    SELECT row_id, category,
        row_number() OVER (PARTITION BY category ORDER BY priority_score DESC, row_id) AS category_position,
        count(*) OVER (PARTITION BY category) AS category_rows, pn, priority_score
    FROM {sql.with_scores(_COMPONENTS, by="category")} QUALIFY category_position <= 10"""
