"""DuckDB reference queries for the strategy comparison jobs."""

from shelfrank.plans import common_sql as sql
from shelfrank.plans import features_sql

COMPARE_STRATEGIES = f"FROM {sql.with_strategy_scores('FROM components', 'row_id')}"

_ROUNDED_SCORES = ", ".join(
    f"round_even({name}_score * 10, 0) / 10 AS {name}_score" for name in sql.STRATEGIES
)

CONSENSUS_RANKING = f"""
    SELECT *, (balanced_score + demand_focused_score + availability_focused_score) / 3 AS avg_score
    FROM (SELECT row_id, pn, {_ROUNDED_SCORES} {COMPARE_STRATEGIES})"""

_STACKED_SCORES = " UNION ALL ".join(
    f"""SELECT '{name}' AS strategy, row_id, priority_score, score_percentile
    FROM {sql.with_scores("FROM components", sql.weighted_sum(weights))}"""
    for name, weights in sql.STRATEGIES.items()
)

STRATEGY_SUMMARY = f"""
    SELECT strategy, count(*) AS row_count, avg(priority_score) AS avg_score,
        min(priority_score) AS min_score, max(priority_score) AS max_score,
        {sql.count_if("priority_score > 80")} AS above_80
    FROM ({_STACKED_SCORES}) GROUP BY strategy"""

STRATEGY_AGREEMENT = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY strategy ORDER BY priority_score DESC, row_id) AS place
        FROM ({_STACKED_SCORES}))
    SELECT a.strategy AS strategy_a, b.strategy AS strategy_b,
        {sql.nan_to_null("corr(a.score_percentile, b.score_percentile)")} AS rank_correlation,
        avg(abs(a.priority_score - b.priority_score)) AS mean_abs_difference,
        {sql.count_if("a.place <= 1000 AND b.place <= 1000")} AS top_overlap
    FROM placed a JOIN placed b ON a.row_id = b.row_id AND a.strategy < b.strategy GROUP BY ALL"""

_SWEEP_ROWS = f"""
    WITH feature_values AS (
        UNPIVOT (
            SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE
            FROM (FROM ({features_sql.ENGINEER_FEATURES}) JOIN (
                SELECT row_id, inventory, first_price, leadtime_weeks, moq FROM components) USING (row_id)))
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE amount)
    FROM (SELECT *, unnest((SELECT list(DISTINCT strategy) FROM weight_sets)) AS strategy FROM components)
    LEFT JOIN (
        SELECT strategy, row_id, sum({sql.nan_to_null("weight * amount")} ORDER BY feature) AS total
        FROM feature_values JOIN weight_sets USING (feature) GROUP BY ALL) USING (strategy, row_id)"""

WEIGHT_SWEEP = f"""
    SELECT strategy, row_id, base_score, priority_score
    FROM {sql.with_scores(_SWEEP_ROWS, "coalesce(total, 0)", by="strategy")}"""
