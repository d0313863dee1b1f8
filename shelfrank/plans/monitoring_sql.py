"""DuckDB reference queries for the monitoring reports."""

from shelfrank.plans import common_sql as sql


def _round_metric(expr: str) -> str:
    return f"round(({expr})::DECIMAL(28, 9), 2)::DOUBLE"


def _percent(condition: str) -> str:
    return _round_metric(f"{sql.count_if(condition)} * 100 / count(*)")


SCORE_ANALYSIS = f"""
    SELECT {sql.day("processed_at")} AS score_date, count(*) AS total_parts,
        {sql.count_if("priority_score > 0")} AS scored_parts,
        {_percent("priority_score > 0")} AS scoring_rate_pct,
        {_round_metric("avg(priority_score)")} AS avg_score,
        {_round_metric("stddev_samp(priority_score)")} AS score_stddev,
        min(priority_score) AS min_score, max(priority_score) AS max_score, {sql.PRIORITY_BANDS},
        {_percent("inventory > 0")} AS in_stock_pct, {_percent("leadtime_weeks = 0")} AS immediate_avail_pct,
        {_percent("source_type = 'Authorized'")} AS authorized_pct,
        {_percent("has_datasheet = 1")} AS datasheet_pct
    FROM {sql.STORED_SCORES} WHERE processed_at >= TIMESTAMPTZ '2024-02-02 23:59:59+00'
    GROUP BY score_date ORDER BY score_date DESC"""

RUN_METRICS = f"""
    SELECT processed_at AS run_timestamp, count(*) AS total_processed,
        {sql.count_if("priority_score > 0")} AS total_scored, total_scored / total_processed AS success_rate,
        avg(priority_score) AS avg_score, {sql.count_if("priority_score >= 90")} AS very_high,
        {sql.count_if("priority_score >= 70 AND priority_score < 90")} AS high,
        {sql.count_if("priority_score >= 50 AND priority_score < 70")} AS medium,
        {sql.count_if("priority_score >= 30 AND priority_score < 50")} AS low,
        {sql.count_if("priority_score > 0 AND priority_score < 30")} AS very_low,
        {sql.count_if("priority_score <= 0")} AS zero
    FROM {sql.STORED_SCORES} WHERE processed_at IS NOT NULL GROUP BY processed_at"""

METRIC_ALERTS = """
    FROM (
        SELECT run_id, run_timestamp, environment,
            unnest(['processing_rate', 'success_rate', 'avg_score']) AS metric,
            unnest([
                CASE WHEN processing_duration_seconds > 0
                    THEN total_processed / processing_duration_seconds END,
                success_rate, avg_score]) AS observed,
            unnest([1000e0, 0.95e0, 30e0]) AS threshold
        FROM (SELECT DISTINCT * FROM run_log))
    WHERE observed < threshold"""


def _count_in_bands(*bands: str) -> str:
    return " + ".join(f"coalesce(sum(score_distribution.{band}), 0)" for band in bands)


_HAS_DURATION_FILTER = f"FILTER (WHERE total_processed IS NOT NULL AND {sql.nan_to_null('processing_duration_seconds')} > 0)"

RUN_HEALTH = f"""
    SELECT {sql.day("run_timestamp")} AS run_date, environment, count(*) AS runs,
        coalesce(sum(total_processed), 0)::BIGINT AS total_processed,
        sum(total_processed) {_HAS_DURATION_FILTER} / sum(processing_duration_seconds) {_HAS_DURATION_FILTER} AS rows_per_second,
        ({_count_in_bands("very_high", "high")})
            / nullif({_count_in_bands("very_high", "high", "medium", "low", "very_low", "zero")}, 0) AS high_share
    FROM (SELECT DISTINCT * FROM run_log WHERE run_timestamp IS NOT NULL) GROUP BY run_date, environment"""

QUALITY_TRENDS = f"""
    WITH reports AS (
        SELECT DISTINCT *, {sql.day("report_timestamp")} AS report_date FROM quality_log
        WHERE report_timestamp IS NOT NULL)
    SELECT report_date, coalesce(covered.field_name, issue.field_name) AS field_name,
        count(covered.field_name) AS coverage_entries,
        avg({sql.nan_to_null("covered.coverage_pct")}) AS avg_coverage_pct,
        min({sql.nan_to_null("covered.coverage_pct")}) AS min_coverage_pct,
        coalesce(sum(covered.null_count), 0)::BIGINT AS null_count, count(issue.field_name) AS issue_count,
        {sql.count_if("issue.severity = 'critical'")} AS critical_count
    FROM (
        SELECT report_date, unnest(field_coverage) AS covered FROM reports
        UNION ALL BY NAME SELECT report_date, unnest(issues) AS issue FROM reports)
    WHERE field_name IS NOT NULL GROUP BY ALL"""

MISSED_LATE_LISTINGS = f"""
    SELECT load_date, count(*) AS loaded_listings, {sql.count_if("missed")} AS missed_listings,
        count(DISTINCT pn) - count(DISTINCT pn) FILTER (WHERE NOT missed) AS missed_keys
    FROM (
        SELECT DISTINCT listing_id, pn, {sql.day("loaded_at")} AS load_date,
            ts IS NULL OR {sql.day("ts")} < load_date - 1 AS missed
        FROM listings WHERE pn IS NOT NULL)
    GROUP BY load_date"""

STALE_SCORES = """
    SELECT pn, greatest(listed, requested) AS last_change, last_scored,
        CASE WHEN last_scored IS NULL THEN 'never_scored' ELSE 'outdated' END AS reason
    FROM (SELECT pn, max(loaded_at) AS listed FROM listings WHERE pn <> '' GROUP BY pn)
    LEFT JOIN (SELECT pn, max(created_at) AS requested FROM demand GROUP BY pn) USING (pn)
    LEFT JOIN (SELECT pn, max(processed_at) AS last_scored FROM stored_scores GROUP BY pn) USING (pn)
    WHERE last_scored IS NULL OR last_scored < last_change"""

UNMET_DEMAND = f"""
    SELECT pn, demand_all_time, count(DISTINCT listing_id) AS listing_count, max(ts) AS last_seen
    FROM (FROM demand WHERE pn <> '' {sql.qualify_first_row("pn", sql.LATEST_DEMAND_ORDER)})
    ANTI JOIN (FROM listings WHERE inventory > 0 AND {sql.on_or_after("ts", "2024-01-10")}) USING (pn)
    LEFT JOIN listings USING (pn)
    WHERE demand_all_time > 0 GROUP BY ALL"""

_PROFILED_COLUMNS = "pn pn_clean descr category manuf inventory leadtime_weeks source_type datasheet demand_all_time".split()
_PROFILED_DOUBLE_COLUMNS = ("first_price", "moq", "demand_index")

QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT batch_id, '{name}' AS field_name, count(*) AS total_rows, count(*) AS valid_rows,
        100e0 AS quality_score, count(*) - count({expr}) AS null_count,
        100e0 * count({expr}) / count(*) AS coverage_pct, count(DISTINCT {expr}) AS unique_values
    FROM components GROUP BY batch_id"""
    for name, expr in [
        *zip(_PROFILED_COLUMNS, _PROFILED_COLUMNS),
        *((name, sql.nan_to_null(name)) for name in _PROFILED_DOUBLE_COLUMNS),
    ]
)
