"""Tests for CSV ingestion and export, data validation and profiling."""

import csv
import gzip
import logging

import pandas as pd
import pytest

from shelfrank import open_table, validate
from shelfrank.plans.exports import (
    csv_source,
    csv_strategy_comparison,
    scores_csv_export,
    validate_batch,
)
from shelfrank.plans.monitoring import quality_report
from tests.awkward_tables import CSV_EXPORTS
from tests.helpers import (
    assert_same_rows,
    column,
    run_duckdb_query,
    get_reference_sql,
    table,
)

HAS_HEADER_FILTER = "file_name NOT IN ('headless.csv', 'blank.csv')"


@pytest.fixture(params=["\n", "\r\n"], ids=["LF", "CRLF"])
def delivered(request, tmp_path):
    csv_dir = tmp_path / "exports"
    csv_dir.mkdir()
    for name, lines in CSV_EXPORTS.items():
        (csv_dir / name).write_text(
            "".join(line + request.param for line in lines), newline=""
        )
    return {"export_lines": str(csv_dir)}


def read_exported_rows(output_dir):
    rows = []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_directory_input_matches_export_lines_table(spark, awkward, delivered):
    for job in (csv_source, validate_batch):
        assert_same_rows(
            job(spark, delivered),
            run_duckdb_query(
                awkward, f"FROM ({get_reference_sql(job)}) WHERE {HAS_HEADER_FILTER}"
            ),
        )


def test_strategy_comparison_writes_sorted_csv_and_logs_summary(
    spark, awkward, delivered, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "shelfrank"):
        comparison_df = csv_strategy_comparison(
            spark, delivered, target=str(tmp_path / "out")
        )
    assert_same_rows(
        comparison_df,
        run_duckdb_query(awkward, get_reference_sql(csv_strategy_comparison)),
    )
    scores = [
        float(row["balanced_score"]) for row in read_exported_rows(tmp_path / "out")
    ]
    assert scores == sorted(scores, reverse=True)
    for message in (
        "Unit_PRICE, first_price",
        "keyless.csv, neither.csv",
        "strategy demand_focused: 10 rows",
    ):
        assert message in caplog.text


def test_csv_source_reads_single_file(spark, awkward, delivered):
    sources = {"export_lines": f"{delivered['export_lines']}/priced.csv"}
    expected_sql = (
        f"FROM ({get_reference_sql(csv_source)}) WHERE file_name = 'priced.csv'"
    )
    assert_same_rows(
        csv_source(spark, sources), run_duckdb_query(awkward, expected_sql)
    )


def test_validate_batch_handles_empty_files_gzip_and_special_file_names(
    spark, tmp_path
):
    contents = {
        "nothing.csv": b"",
        "blank.csv": b"\n\n",
        "100% a+b.CSV": "\ufeffpn\nP1\n".encode(),
        "packed.csv.gz": gzip.compress(b"pn\nP1\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    validation_df = validate_batch(spark, {"export_lines": str(tmp_path)})
    assert column(validation_df, "quality_score", "file_name") == dict(
        zip(contents, [50, 50, 100, 100])
    )


def test_record_with_malformed_quotes_parses_as_one_row(spark):
    # The malformed records are synthetic test data.
    lines = [
        ("f", line_no, text)
        for line_no, text in enumerate(["pn,desc", 'a,"open', 'b,"x"y"', "c,fine"])
    ]
    lines_df = table(spark, "file_name string, line_no long, line_text string", lines)
    assert sorted(column(csv_source(spark, {"export_lines": lines_df}), "pn")) == [
        "a",
        "b",
        "c",
    ]


def test_export_writes_standard_csv_sorted_by_score(
    spark, awkward, configured, tmp_path
):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        result = scores_csv_export(spark, awkward, target=str(tmp_path / "out"))
    rows = read_exported_rows(tmp_path / "out")
    scores = [float(row["priority_score"]) for row in rows]
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    assert scores == sorted(scores, reverse=True)
    assert {row["descr"] or None for row in rows} == set(column(result, "descr"))
    assert {"inventory", "log_inventory", "is_authorized", "score_percentile"} <= rows[
        0
    ].keys()


def test_validate_handles_arbitrary_schemas(spark):
    valid = validate(table(spark, "pn string", [(None,), ("",)])).first()
    assert (
        valid.is_valid,
        valid.total_rows,
        valid.valid_rows,
        valid.quality_score,
        valid.issues,
    ) == (True, 2, 2, 100, [])
    no_key = validate(spark.range(3)).first()
    assert (
        no_key.is_valid,
        no_key.total_rows,
        no_key.valid_rows,
        no_key.quality_score,
    ) == (False, 3, 0, 75)
    empty_result = validate(spark.range(0).drop("id")).first()
    issues = [
        (issue.issue_type, issue.severity, bool(issue.message))
        for issue in empty_result.issues
    ]
    assert issues == [
        ("empty_dataframe", "critical", True),
        ("missing_columns", "critical", True),
    ]
    assert empty_result.quality_score == 50


def test_quality_report_matches_pandas_and_is_idempotent(spark, awkward, tmp_path):
    components_pdf = pd.read_parquet(f"{awkward}/components.parquet").drop(
        columns="row_id"
    )
    expected = [
        (
            batch_id if batch_id == batch_id else None,
            name,
            len(values),
            len(values),
            100.0,
        )
        + (values.isna().sum(), 100 * values.notna().mean(), values.nunique())
        for batch_id, batch_pdf in components_pdf.groupby("batch_id", dropna=False)
        for name, values in batch_pdf.drop(columns="batch_id").items()
    ]
    for _ in range(2):
        report_df = quality_report(spark, awkward, target=str(tmp_path))
        assert_same_rows(report_df, table(spark, report_df.schema.toDDL(), expected))
    assert open_table(
        spark, str(tmp_path)
    ).read().count() == components_pdf.batch_id.nunique(dropna=False)
    assert (tmp_path / "report_date=2024-02-09").is_dir()
