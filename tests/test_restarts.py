"""Jobs that write tables are idempotent: a single run, a rerun and a resumed run produce the same output."""

import logging
import uuid
from dataclasses import replace
from datetime import date

import pytest

from shelfrank import AlertThresholds, RunSettings, Sampling, open_table
from shelfrank.plans import catalog, history, monitoring, nightly
from shelfrank.plans.cleaning import clean_listings
from shelfrank.schemas import OUTPUT_TABLES, SCORER_INPUT
from shelfrank.sources.tables import SchemaError
from tests.helpers import (
    NOW,
    assert_same_rows,
    column,
    get_physical_plan,
    run_duckdb_query,
    get_reference_sql,
    utc,
)


def test_completed_batches_are_not_rewritten_when_new_batches_arrive(
    spark, awkward, tmp_path
):
    components_df = spark.read.parquet(f"{awkward}/components.parquet")
    target_table = open_table(spark, str(tmp_path))
    initial_df = components_df.filter("batch_id IS NULL OR batch_id = 'b1'")
    catalog.batch_scores(spark, {"components": initial_df}, target=str(tmp_path))
    initial_files = set(target_table.read().inputFiles())
    result_df = catalog.batch_scores(spark, awkward, target=str(tmp_path))
    assert_same_rows(
        result_df, run_duckdb_query(awkward, get_reference_sql(catalog.batch_scores))
    )
    all_files = set(target_table.read().inputFiles())
    catalog.batch_scores(spark, awkward, target=str(tmp_path))
    assert initial_files < all_files == set(target_table.read().inputFiles())


def test_partially_written_batch_is_completed(spark, awkward, tmp_path):
    components_df = spark.read.parquet(f"{awkward}/components.parquet")
    for predicate in ("batch_id IS NOT NULL OR row_id < 100", "batch_id IS NULL"):
        result_df = catalog.batch_scores(
            spark, {"components": components_df.filter(predicate)}, target=str(tmp_path)
        )
    assert_same_rows(
        result_df, run_duckdb_query(awkward, get_reference_sql(catalog.batch_scores))
    )


def test_retention_is_idempotent_and_rewrites_no_files(spark, awkward):
    table_name = f"t{uuid.uuid4().hex}"
    history.snapshot_retention(spark, awkward, daily=1000, target=table_name)
    initial_files = set(spark.table(table_name).inputFiles())
    for _ in range(2):
        pruned_df = history.snapshot_retention(spark, awkward, target=table_name)
        assert_same_rows(
            pruned_df,
            run_duckdb_query(awkward, get_reference_sql(history.snapshot_retention)),
        )
    assert set(spark.table(table_name).inputFiles()) < initial_files
    short_retention_df = history.snapshot_retention(
        spark, awkward, daily=1, monthly=1, target=table_name
    )
    assert column(short_retention_df, "kept_as", "snapshot_date") == {
        date(2024, 2, 9): "daily",
        date(2024, 2, 1): "monthly",
    }


def test_nightly_runs_populate_catalog_tables_and_views(spark, tiny, caplog):
    database = f"d{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    settings = RunSettings(environment="staging", alerts=AlertThresholds(0, 0, 99))
    next_run_time = utc("2024-02-10 23:00")
    nightly.nightly_run(spark, tiny, settings=settings, target=database)
    with caplog.at_level(logging.WARNING, "shelfrank"):
        sampled_settings = replace(settings, sampling=Sampling("top_demand", 20))
        nightly.nightly_run(
            spark,
            tiny,
            run_time=next_run_time,
            settings=sampled_settings,
            target=database,
        )
    assert {
        record.args[0] for record in caplog.records if record.msg.startswith("alert")
    } == {"avg_score"}

    for name, layout in OUTPUT_TABLES.items():
        assert dict(spark.table(f"{database}.{name}").dtypes) == {
            **layout.columns,
            layout.partition: "date",
        }
    run_log_df = spark.table(f"{database}.run_log")
    assert column(run_log_df, "environment", "run_timestamp") == {
        NOW: "staging",
        next_run_time: "staging",
    }
    assert all(
        sum(run.score_distribution) == run.total_processed
        for run in run_log_df.collect()
    )
    assert [
        len(entries)
        for entries in column(spark.table(f"{database}.quality_log"), "field_coverage")
    ] == [12, 12]
    latest_df = spark.table(f"{database}.latest_scores")
    assert column(latest_df, "processed_at") == [next_run_time] * 20
    assert "PartitionFilters: [isnotnull(processed_date" in get_physical_plan(latest_df)
    assert spark.table(f"{database}.top_parts").count() == 19
    assert_same_rows(history.latest_scores(spark, database), latest_df)


def test_loaded_tables_match_source_and_are_clustered(spark, awkward, tmp_path):
    nightly.create_output_tables(spark, awkward, target=str(tmp_path))
    for name, layout in OUTPUT_TABLES.items():
        loaded_df = (
            open_table(spark, str(tmp_path / name)).read().select(*layout.columns)
        )
        source_df = spark.read.parquet(f"{awkward}/{name}.parquet")
        assert (
            loaded_df.exceptAll(source_df).isEmpty()
            and loaded_df.count() == source_df.count()
        )
    for path in (tmp_path / "score_snapshots").glob("*/*.parquet"):
        file_query = f"SELECT category, score_rank FROM '{path}'"
        assert run_duckdb_query(awkward, file_query) == run_duckdb_query(
            awkward, f"{file_query} ORDER BY ALL NULLS FIRST"
        )
    for view in (history.latest_scores, history.top_parts):
        assert_same_rows(
            spark.table(view.__name__),
            run_duckdb_query(awkward, get_reference_sql(view)),
        )
    reports = (
        monitoring.score_analysis,
        monitoring.metric_alerts,
        monitoring.run_health,
    )
    for report in (*reports, history.rank_movers, history.align_score_tables):
        assert_same_rows(
            report(spark, str(tmp_path)),
            run_duckdb_query(awkward, get_reference_sql(report)),
        )


def test_load_defaults_created_at_and_rejects_type_mismatches(
    spark, tiny, empty, tmp_path
):
    sources = {name: f"{empty}/{name}.parquet" for name in OUTPUT_TABLES}
    snapshots_df = (
        spark.read.parquet(f"{tiny}/score_snapshots.parquet")
        .drop("created_at")
        .limit(3)
    )
    nightly.create_output_tables(
        spark, {**sources, "score_snapshots": snapshots_df}, target=str(tmp_path)
    )
    assert (
        column(open_table(spark, f"{tmp_path}/score_snapshots").read(), "created_at")
        == [NOW] * 3
    )
    wrong_type_df = snapshots_df.selectExpr(
        "pn", "string(priority_score) AS priority_score"
    )
    with pytest.raises(SchemaError, match="priority_score is string"):
        nightly.create_output_tables(
            spark, {**sources, "stored_scores": wrong_type_df}, target=str(tmp_path)
        )


def test_valid_and_rejected_listings_reconcile_with_input(spark, awkward, tmp_path):
    valid_ids = column(
        clean_listings(spark, awkward, rejects=str(tmp_path)), "listing_id"
    )
    rejected_rows = open_table(spark, str(tmp_path)).read().collect()
    input_ids = run_duckdb_query(awkward, "SELECT listing_id FROM listings")[
        "listing_id"
    ].to_pylist()
    assert sorted(valid_ids + [row.listing_id for row in rejected_rows]) == sorted(
        input_ids
    )
    assert all(
        row.verdict == ("bad_inventory" if row.pn else "no_key")
        for row in rejected_rows
    )
