"""Replaced, pruned and re-exported outputs stay consistent for all readers, regardless of where a run fails."""

import itertools
import shutil
import uuid
from datetime import date

import pytest
from pyspark.sql import SparkSession

from shelfrank import open_table
from shelfrank.plans import catalog, history, monitoring, steps
from shelfrank.plans.exports import csv_source
from shelfrank.schemas import SNAPSHOTS_LAYOUT, TableLayout
from shelfrank.sources.inputs import SourceError
from shelfrank.sources.tables import SchemaError
from shelfrank.storage.files import StoragePath
from tests.helpers import (
    assert_same_rows,
    column,
    run_duckdb_query,
    get_reference_sql,
    table,
    utc,
)

KIND_PARTITIONED_LAYOUT = TableLayout(partition="kind")


def create_single_part_df(spark, pn):
    return table(spark, "pn string, kind string", [(pn, "k")])


def inject_failure(patch, target, method_name, fail_on_call, permanent):
    """Make call number ``fail_on_call`` raise; if ``permanent``, later calls also raise to simulate a crash."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        call_number = next(call_counter)
        if call_number == fail_on_call or permanent and call_number > fail_on_call:
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    patch.setattr(target, method_name, wrapper)


def test_directory_with_unrelated_files_is_rejected_before_writing(
    spark, tiny, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(SchemaError, match="notes.txt"):
        open_table(spark, str(tmp_path)).replace(create_single_part_df(spark, "new"))
    with pytest.raises(SourceError, match="notes.txt"):
        steps.csv_sink(spark, tiny, target=str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    ("move", "for_good", "held"),
    [(1, True, "old"), (2, False, "old"), (2, True, "new")],
)
def test_directory_table_stays_consistent_when_swap_is_interrupted(
    spark, tmp_path, move, for_good, held
):
    target_table = open_table(spark, str(tmp_path))
    target_table.replace(create_single_part_df(spark, "old"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        inject_failure(patch, StoragePath, "move_to", move, for_good)
        target_table.replace(create_single_part_df(spark, "new"))
    assert column(target_table.read(), "pn") == [held]
    target_table.replace(target_table.read().selectExpr("pn || ' again' AS pn"))
    assert column(spark.read.parquet(str(tmp_path)), "pn") == [f"{held} again"]


@pytest.mark.parametrize("for_good", [False, True], ids=["error", "death"])
def test_catalog_table_stays_readable_when_replace_fails_at_any_statement(
    spark, for_good
):
    table_name = f"t{uuid.uuid4().hex}"
    target_table = open_table(spark, table_name, KIND_PARTITIONED_LAYOUT)
    target_table.replace(create_single_part_df(spark, "old"))
    for statement_number in itertools.count(1):
        try:
            with pytest.MonkeyPatch.context() as patch:
                inject_failure(patch, SparkSession, "sql", statement_number, for_good)
                target_table.replace(create_single_part_df(spark, "new"))
            break
        except RuntimeError:
            assert column(
                target_table.read() if for_good else spark.table(table_name), "pn"
            ) in (["old"], ["new"] * for_good)
    assert statement_number > 3 and column(spark.table(table_name), "pn") == ["new"]


def test_pruned_partitions_are_hidden_from_all_readers(spark, awkward, tmp_path):
    open_table(spark, str(tmp_path), SNAPSHOTS_LAYOUT).append_missing(
        spark.read.parquet(f"{awkward}/score_snapshots.parquet")
    )
    pruned = history.snapshot_retention(
        spark, {"score_snapshots": str(tmp_path)}, target=str(tmp_path)
    ).toArrow()
    assert_same_rows(
        pruned, run_duckdb_query(awkward, get_reference_sql(history.snapshot_retention))
    )
    catalog_table = open_table(spark, str(tmp_path), SNAPSHOTS_LAYOUT).register(
        f"t{uuid.uuid4().hex}"
    )
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == catalog_table.read().count()
        == pruned.num_rows
    )


def test_retention_rejects_snapshots_not_partitioned_by_date(spark, awkward, tmp_path):
    spark.read.parquet(f"{awkward}/score_snapshots.parquet").write.parquet(
        str(tmp_path / "score_snapshots")
    )
    with pytest.raises(SchemaError, match="not stored by snapshot_date"):
        history.snapshot_retention(
            spark, str(tmp_path), target=str(tmp_path / "score_snapshots")
        )


def test_backfill_rewrites_only_the_incomplete_partition(spark, tiny, tmp_path):
    target = str(tmp_path / "days")
    backfill_kwargs = {"first": date(2024, 2, 3)}
    expected = catalog.daily_backfill(
        spark, tiny, target=target, **backfill_kwargs
    ).toArrow()
    partition_dir = tmp_path / "days" / "score_date=2024-02-05"
    shutil.move(partition_dir, tmp_path / "whole day")
    spark.read.parquet(str(tmp_path / "whole day")).limit(5).write.parquet(
        str(partition_dir)
    )
    other_partition_files = {
        path for path in spark.read.parquet(target).inputFiles() if "02-05" not in path
    }
    assert_same_rows(
        catalog.daily_backfill(spark, tiny, target=target, **backfill_kwargs), expected
    )
    assert other_partition_files < set(spark.read.parquet(target).inputFiles())


def test_run_metrics_are_updated_when_a_run_gains_rows(spark, tmp_path):
    def compute_processed_counts(*hours):
        rows = [(utc(f"2024-02-09 {hour}:00"), 50.0) for hour in hours]
        scores_df = table(spark, "processed_at timestamp, priority_score double", rows)
        return column(
            monitoring.run_metrics(
                spark, {"stored_scores": scores_df}, target=str(tmp_path)
            ),
            "total_processed",
        )

    assert compute_processed_counts(10, 11) == [1, 1]
    assert compute_processed_counts(11, 11, 11) == [3]
    assert sorted(
        column(open_table(spark, str(tmp_path)).read(), "total_processed")
    ) == [1, 3]


def test_csv_export_can_be_rerun_and_round_trips_descriptions(
    spark, tiny, awkward, tmp_path
):
    steps.csv_sink(spark, awkward, target=str(tmp_path))
    exported_df = steps.csv_sink(spark, tiny, target=str(tmp_path)).select(
        "pn", "descr"
    )
    expected = run_duckdb_query(
        tiny,
        "SELECT nullif(pn, '') AS pn, nullif(descr, '') AS descr FROM stored_scores",
    )
    assert_same_rows(exported_df, expected)
    assert_same_rows(
        csv_source(spark, {"export_lines": str(tmp_path)}).select("pn", "descr"),
        expected,
    )
