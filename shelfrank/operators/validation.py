"""Validate batches before they are scored or stored, and profile their fields."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row

from shelfrank.functions.sql import nan_to_null, literal, quoted
from shelfrank.functions.times import to_utc
from shelfrank.operators.columns import aggregate, unpivot, with_columns

log = logging.getLogger(__name__)

KEY_COLUMN = "pn"
PENALTY_PER_ISSUE = 25
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


class ValidationError(ValueError):
    """Raised when a batch has critical issues and ``fail_on_issues`` is set."""


def add_validation_results(batches: DataFrame, has_key_expr: str) -> DataFrame:
    """Add ``issues``, ``is_valid``, ``valid_rows`` and ``quality_score`` to batch summaries with ``total_rows``.

    A valid batch is non-empty and has the key column. Column values are not checked.
    """

    def build_issue_expr(
        condition: str, issue_type: str, message: str, field: str | None
    ) -> str:
        issue_struct = (
            f"struct('{issue_type}' AS issue_type, 'critical' AS severity, {literal(message)} AS message, "
            f"total_rows AS affected_rows, string({literal(field)}) AS field_name)"
        )
        return f"array_repeat({issue_struct}, int({condition}))"

    empty_batch = build_issue_expr(
        "total_rows = 0", "empty_dataframe", "The batch has no rows", None
    )
    missing_key = build_issue_expr(
        f"NOT ({has_key_expr})",
        "missing_columns",
        f"The column {KEY_COLUMN} is missing",
        KEY_COLUMN,
    )
    return batches.selectExpr(
        "*", f"concat({empty_batch}, {missing_key}) AS issues"
    ).selectExpr(
        "*",
        "size(issues) = 0 AS is_valid",
        "if(size(issues) = 0, total_rows, 0L) AS valid_rows",
        f"100D - {PENALTY_PER_ISSUE} * size(issues) AS quality_score",
    )


def validate(df: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows`` and the columns from :func:`add_validation_results`."""
    return add_validation_results(
        df.selectExpr("count(*) AS total_rows"), literal(KEY_COLUMN in df.columns)
    )


def validate_table(df: DataFrame, fail_on_issues: bool = False) -> Row:
    """Validate a table eagerly. Log any issues, or raise :class:`ValidationError` if ``fail_on_issues`` is set."""
    result = validate(df).collect()[0]
    issue_summary = "; ".join(
        f"{issue.severity} {issue.issue_type}: {issue.message}"
        for issue in result.issues
    )
    if issue_summary and fail_on_issues:
        raise ValidationError(issue_summary)
    if issue_summary:
        log.warning("validation found issues: %s", issue_summary)
    return result


def profile_fields(
    df: DataFrame, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``total_rows``, ``null_count`` and exact ``unique_values`` per group and ``field_name``.

    The shuffle key includes the value, so a skewed group is still spread across all tasks.
    """
    string_exprs = {
        name: f"string({expr})"
        for name, expr in _normalized_value_exprs(df, fields).items()
    }
    unpivoted = unpivot(df, by, string_exprs, "field_name", "_value")
    counts = aggregate(unpivoted, [*by, "field_name", "_value"], {"_rows": "count(*)"})
    metrics = {
        "total_rows": "sum(_rows)",
        "null_count": "sum(if(_value IS NULL, _rows, 0L))",
        "unique_values": "count(_value)",
    }
    return aggregate(counts, [*by, "field_name"], metrics)


def approx_profile_fields(
    df: DataFrame, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Like :func:`profile_fields`, but estimate ``unique_values`` with HyperLogLog to avoid shuffling values."""
    field_structs = ", ".join(
        f"struct({literal(name)} AS field_name, count(*) AS total_rows, count_if({expr} IS NULL) AS null_count, "
        f"hll_sketch_estimate({distinct_sketch(expr)}) AS unique_values)"
        for name, expr in _normalized_value_exprs(df, fields).items()
    )
    return aggregate(df, by, {"_fields": f"array({field_structs})"}).selectExpr(
        *map(quoted, by), "inline(_fields)"
    )


def distinct_sketch(expr: str) -> str:
    """Return an aggregate expression for a mergeable HyperLogLog sketch of the distinct non-null values.

    Values are hashed first because the sketch does not support doubles and ignores empty strings.
    """
    return f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {SKETCH_BITS})"


def build_quality_reports(
    df: DataFrame,
    fields: Sequence[str],
    run_time: datetime,
    whole_batch: str | None = None,
) -> DataFrame:
    """Build one nested report per ``batch_id``, with validation results and per-field coverage.

    If ``whole_batch`` is given, all rows form a single batch with that ID, which is reported even if empty.
    Report IDs are derived from the run time and batch ID, so a rerun produces the same IDs.
    """
    by = [] if whole_batch else ["batch_id"]
    coverage = "100D * (total_rows - null_count) / total_rows AS coverage_pct"
    batches = aggregate(
        profile_fields(df, fields, by),
        by,
        {
            "total_rows": "coalesce(max(total_rows), 0L)",
            "field_coverage": f"sort_array(collect_list(struct(field_name, {coverage}, null_count, unique_values)))",
        },
    )
    if whole_batch:
        batches = with_columns(batches, {"batch_id": literal(whole_batch)})
    return with_columns(
        add_validation_results(batches, literal(KEY_COLUMN in df.columns)).drop(
            "is_valid"
        ),
        {
            "report_id": f"concat_ws('/', '{to_utc(run_time):%Y%m%dT%H%M%S}', batch_id)",
            "report_timestamp": literal(run_time),
        },
    )


def _normalized_value_exprs(df: DataFrame, fields: Sequence[str]) -> Mapping[str, str]:
    """Return a SQL expression per field that converts NaN to null and -0.0 to 0.0."""
    dtypes = dict(df.dtypes)
    return {
        name: (
            f"({nan_to_null(quoted(name))} + 0D)"
            if dtypes[name] in ("float", "double")
            else quoted(name)
        )
        for name in fields
    }
