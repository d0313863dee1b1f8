"""Streaming jobs converge to the batch result regardless of micro-batch boundaries, input order and restarts."""

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from shelfrank import open_table, stage
from shelfrank.jobs import JOBS
from shelfrank.operators.listings import newest_listing
from shelfrank.plans.catalog import catalog_scores
from shelfrank.schemas import TableLayout
from shelfrank.sources.inputs import SourceError
from shelfrank.streaming.deliveries import TriggerSettings
from shelfrank.streaming.listings import (
    stream_catalog_scores,
    stream_changed_parts,
    stream_listing_ingest,
    stream_listing_scores,
)
from shelfrank.streaming.monitoring import stream_feed_quality
from shelfrank.streaming.upserts import LatestRecordStore
from tests.helpers import (
    assert_same_rows,
    column,
    run_duckdb_query,
    get_reference_sql,
    stopping,
    table,
    utc,
)

STREAMING_INPUTS_BY_JOB = {
    "stream_listing_ingest": ["listings"],
    "stream_latest_listing": ["listings"],
    "stream_changed_parts": ["listings", "demand"],
    "stream_catalog_scores": ["listings", "demand"],
    "stream_listing_scores": ["listings"],
    "stream_feed_quality": ["listings"],
    "stream_score_analysis": ["stored_scores"],
    "stream_metric_alerts": ["run_log"],
}


class StreamingFileSource:
    """Landing directories that receive each named table in three chunks, with rows out of event-time order."""

    def __init__(self, dataset_dir, landing_dir, names):
        self.tables = dataset_dir
        self.folders = {name: landing_dir / name for name in names}
        static_sources = {
            name: f"{dataset_dir}/{name}.parquet" for name in ("demand", "components")
        }
        self.sources = {
            **static_sources,
            **{name: str(path) for name, path in self.folders.items()},
        }
        for path in self.folders.values():
            path.mkdir()

    def receive(self, *chunk_ids):
        for name, source_dir in self.folders.items():
            arrow_table = pq.read_table(f"{self.tables}/{name}.parquet")
            for chunk_id in chunk_ids:
                pq.write_table(
                    arrow_table.take(list(range(chunk_id, len(arrow_table), 3))),
                    source_dir / "_arriving",
                )
                (source_dir / "_arriving").rename(source_dir / f"{chunk_id}.parquet")


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_all_streaming_jobs_are_covered():
    assert set(STREAMING_INPUTS_BY_JOB) == {
        name for name in JOBS if name.startswith("stream_")
    }


@pytest.mark.parametrize("name", STREAMING_INPUTS_BY_JOB)
def test_restart_after_write_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, name
):
    job = JOBS[name]
    file_source = StreamingFileSource(awkward, tmp_path, STREAMING_INPUTS_BY_JOB[name])
    target = str(tmp_path / "out")
    assert job(spark, file_source.sources, target=target).count() == 0
    file_source.receive(2)
    with stopping(after_writes=1):
        job(spark, file_source.sources, target=target)
    file_source.receive(0, 1)
    result_df = job(
        spark,
        file_source.sources,
        target=target,
        pace=TriggerSettings(files_per_delivery=1),
    )
    assert_same_rows(result_df, run_duckdb_query(awkward, get_reference_sql(job)))


def test_published_catalog_is_up_to_date_after_each_micro_batch(
    spark, awkward, tmp_path
):
    file_source = StreamingFileSource(awkward, tmp_path, ["listings", "demand"])
    results = []
    for chunk_id in range(2):
        file_source.receive(chunk_id)
        scores_df = stream_catalog_scores(
            spark, file_source.sources, target=str(tmp_path / "out")
        )
        results.append(
            (
                scores_df,
                catalog_scores(spark, file_source.sources).select(scores_df.columns),
            )
        )
    for scores_df, expected_df in results:
        assert_same_rows(scores_df, expected_df)


def test_listings_only_micro_batch_does_not_rewrite_demand(spark, awkward, tmp_path):
    file_source = StreamingFileSource(awkward, tmp_path, ["listings"])
    target = tmp_path / "out"
    demand_files = []
    for chunk_id in range(2):
        file_source.receive(chunk_id)
        stream_catalog_scores(spark, file_source.sources, target=str(target))
        demand_files.append(set((target / "requests").rglob("*.parquet")))
    assert demand_files[0] and demand_files[0] == demand_files[1]


def test_small_upserts_are_stored_as_deltas_until_compaction_threshold(spark, tmp_path):
    schema = "pn string, listing_id long, ts timestamp"
    store = LatestRecordStore(spark, str(tmp_path), newest_listing, fold_at=0.25)
    store.create(table(spark, schema, []).schema)
    noon, earlier, later = (utc(f"2024-02-09 {hour}:00") for hour in (12, 11, 13))
    store.upsert(table(spark, schema, [(f"P{i}", i, noon) for i in range(40)]), 0)
    base_files = store.base.read().inputFiles()

    for _ in range(2):
        store.upsert(
            table(
                spark,
                schema,
                [("P0", 100, earlier), ("P1", 101, later), ("NEW", 102, None)],
            ),
            1,
        )
    expected = {**{f"P{i}": i for i in range(40)}, "P1": 101, "NEW": 102}
    assert sorted(
        map(tuple, store.read().select("pn", "listing_id").collect())
    ) == sorted(expected.items())
    assert store.base.read().inputFiles() == base_files

    store.upsert(table(spark, schema, [("P2", i, noon) for i in range(200, 210)]), 2)
    assert column(store.base.read(), "listing_id", "pn") == {**expected, "P2": 209}
    assert store.read().count() == 41


def test_queue_partition_is_restored_after_interrupted_overwrite(
    spark, awkward, tmp_path
):
    file_source = StreamingFileSource(awkward, tmp_path, ["listings", "demand"])
    target = str(tmp_path / "out")
    file_source.receive(0, 1)
    stream_changed_parts(spark, file_source.sources, target=target)
    file_source.receive(2)
    with stopping(after_writes=1):
        stream_changed_parts(spark, file_source.sources, target=target)
    queue_table = open_table(
        spark, f"{target}/queue", TableLayout(partition="change_date")
    )
    queue_table.replace_partitions(
        stage(queue_table.read().filter("change_date = '2024-02-08'").limit(1))
    )
    restored_df = stream_changed_parts(spark, file_source.sources, target=target)
    assert_same_rows(
        restored_df, run_duckdb_query(awkward, get_reference_sql(stream_changed_parts))
    )


def test_running_stream_processes_new_files(spark, awkward, tmp_path):
    file_source = StreamingFileSource(awkward, tmp_path, ["listings"])
    metrics_table = open_table(spark, f"{tmp_path}/out/figures")
    total_rows = pq.read_table(f"{awkward}/listings.parquet").num_rows
    trigger = TriggerSettings(every="200 milliseconds")
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            stream_feed_quality,
            spark,
            file_source.sources,
            target=f"{tmp_path}/out",
            pace=trigger,
        )
        try:
            wait_until(lambda: spark.streams.active)
            file_source.receive(0, 1, 2)
            wait_until(
                lambda: sum(column(metrics_table.read(), "row_count")) == total_rows
            )
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_same_rows(
            future.result(),
            run_duckdb_query(awkward, get_reference_sql(stream_feed_quality)),
        )


def test_restart_scores_with_saved_model(spark, awkward, tmp_path):
    file_source = StreamingFileSource(awkward, tmp_path, ["listings"])
    target = str(tmp_path / "out")
    file_source.receive(0)
    stream_listing_scores(spark, file_source.sources, target=target)
    file_source.receive(1, 2)
    del file_source.sources["components"]
    result_df = stream_listing_scores(spark, file_source.sources, target=target)
    assert_same_rows(
        result_df, run_duckdb_query(awkward, get_reference_sql(stream_listing_scores))
    )


def test_ingest_quarantines_rejected_listings_and_partitions_by_date(
    spark, awkward, tmp_path
):
    stream_listing_ingest(spark, awkward, target=str(tmp_path))
    for name, expected_verdicts in {
        "accepted": {"accepted"},
        "quarantine": {"no_key", "bad_inventory"},
    }.items():
        assert (
            set(column(open_table(spark, str(tmp_path / name)).read(), "verdict"))
            == expected_verdicts
        )
    assert (tmp_path / "accepted" / "listing_date=2024-02-09").is_dir()


def test_streams_from_catalog_table_and_array_typed_demand_feed(spark, awkward):
    table_name = f"t{uuid.uuid4().hex}"
    spark.read.parquet(f"{awkward}/listings.parquet").write.saveAsTable(table_name)
    sources = {"listings": table_name, "demand": f"{awkward}/demand_native.parquet"}
    streamed_df = stream_catalog_scores(spark, sources, demand_as_array=True)
    assert_same_rows(
        streamed_df, catalog_scores(spark, sources).select(streamed_df.columns)
    )


def test_error_names_missing_source(spark, tmp_path):
    with pytest.raises(SourceError, match="source 'listings' is missing"):
        stream_listing_ingest(spark, str(tmp_path))
