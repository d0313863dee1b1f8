"""DuckDB reference queries for the CSV jobs."""

from shelfrank.plans import common_sql as sql

_SPLIT_LINES = """(
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM export_lines)"""

EXPORT_RECORDS = f"""(
    FROM (FROM {_SPLIT_LINES} WHERE line_no <> 0 AND line_text <> '')
    LEFT JOIN (SELECT file_name, fields AS names FROM {_SPLIT_LINES} WHERE line_no = 0) USING (file_name))"""


def text_field(name: str) -> str:
    """Look up a record's field by its column name in the file header."""
    return f"fields[list_position(names, '{name}')]"


def decimal_field(name: str) -> str:
    """Parse a field as a double."""
    return sql.number(text_field(name))


def integer_field(name: str) -> str:
    """Parse a field as an integer."""
    return f"CASE WHEN {decimal_field(name)} % 1 = 0 THEN try_cast({text_field(name)} AS BIGINT) END"


_TYPED_COLUMNS = f"""
    {text_field("pn")} AS pn, {text_field("pn_clean")} AS pn_clean, {text_field("desc")} AS descr,
    {text_field("category")} AS category, {text_field("manuf")} AS manuf,
    {integer_field("inventory")} AS inventory, {integer_field("leadtime_weeks")} AS leadtime_weeks,
    {decimal_field("moq")} AS moq, {text_field("source_type")} AS source_type,
    {text_field("datasheet")} AS datasheet, {integer_field("demand_all_time")} AS demand_all_time,
    {decimal_field("demand_index")} AS demand_index, {decimal_field("first_price")} AS first_price"""

CSV_SOURCE = f"SELECT file_name, {_TYPED_COLUMNS} FROM {EXPORT_RECORDS}"

VALIDATE_BATCH = f"""
    SELECT file_name, len(issue_types) = 0 AS is_valid, total_rows,
        CASE WHEN is_valid THEN total_rows ELSE 0 END AS valid_rows, issue_types,
        100e0 - 25 * len(issue_types) AS quality_score
    FROM (
        SELECT file_name, {sql.count_if("line_no <> 0 AND line_text <> ''")} AS total_rows,
            CASE WHEN total_rows = 0 THEN ['empty_dataframe'] ELSE [] END
            || CASE WHEN bool_or(line_no = 0 AND list_contains(fields, 'pn')) THEN []
                ELSE ['missing_columns'] END AS issue_types
        FROM {_SPLIT_LINES} GROUP BY file_name)"""

SCORES_CSV_EXPORT = f"""
    SELECT listing_id, demand_id, nullif(pn, '') AS pn, nullif(descr, '') AS descr, {sql.SCORE_COLUMNS}
    FROM {sql.with_scores(sql.LISTING_ROWS)}"""

_KEYED_RECORDS = f"SELECT file_name, line_no, {_TYPED_COLUMNS} FROM {EXPORT_RECORDS} WHERE list_contains(names, 'pn')"

CSV_STRATEGY_COMPARISON = f"""
    SELECT * EXCLUDE (file_name, line_no) FROM {sql.with_strategy_scores(sql.with_imputed_defaults(_KEYED_RECORDS), "file_name, line_no")}"""
