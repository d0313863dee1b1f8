"""Helpers for reading a source as a stream and processing it in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank.schemas import UNPARTITIONED_LAYOUT, TableLayout, to_ddl
from shelfrank.session import SETTINGS_LOCK, session_settings
from shelfrank.sources.inputs import SourceError, Sources, resolve_source
from shelfrank.sources.tables import FolderTable, VersionedTable, is_table_name
from shelfrank.storage.files import StoragePath
from shelfrank.storage.scratch import staging_scope

AGGREGATE_SHUFFLE_PARTITIONS = "4"


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and retention settings for a streaming job.

    Attributes:
        files_per_delivery: Maximum number of files per micro-batch.
        every: Processing-time trigger interval, such as '5 minutes'. If None, process the files
            available at startup and then stop.
        keep_versions_hours: How long a superseded table version is retained for its readers.
    """

    files_per_delivery: int = 10_000
    every: str | None = None
    keep_versions_hours: float = 24

    def table(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout = UNPARTITIONED_LAYOUT,
    ) -> VersionedTable:
        """Return a versioned output table with the configured retention period."""
        return VersionedTable(
            spark, folder, layout, timedelta(hours=self.keep_versions_hours)
        )


AVAILABLE_NOW = TriggerSettings()


def read_source_stream(
    spark: SparkSession,
    sources: Sources,
    name: str,
    columns: Mapping[str, str],
    pace: TriggerSettings,
) -> DataFrame:
    """Read a source as a stream with the declared columns. The source may also be a streaming DataFrame."""
    source = resolve_source(spark, sources, name)
    if isinstance(source, str):
        # By default Spark ignores files that are a week older than the newest one it has seen.
        reader = spark.readStream.options(
            maxFilesPerTrigger=pace.files_per_delivery, maxFileAge="36500d"
        )
        if is_table_name(source):
            source = reader.table(source)
        else:
            source = reader.schema(to_ddl(columns)).parquet(
                _resolve_stream_path(spark, source, name)
            )
    return source.selectExpr(*columns)


def _resolve_stream_path(spark: SparkSession, location: str, name: str) -> str:
    """Return the path to monitor. The file source rejects a single file, but accepts a glob that matches one."""
    path = StoragePath(spark, location)
    if not path.exists():
        raise SourceError(f"source '{name}' is missing: nothing to read at {location}")
    folder, _, file_name = path.uri.rpartition("/")
    return (
        FolderTable(spark, location).data_folder()
        if path.is_folder()
        else f"{folder}/{{{file_name}}}"
    )


def run_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: str,
    pace: TriggerSettings,
    totals: bool = False,
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch ID, checkpointing under ``folder``.

    Set ``totals`` for a small aggregation: in complete output mode, every call receives the full result.
    An unfinished micro-batch is replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch_in_scope).outputMode(
        "complete" if totals else "append"
    )
    # A query keeps the number of state partitions it starts with, and commits files for each of them.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": AGGREGATE_SHUFFLE_PARTITIONS} if totals else {}
    )
    with SETTINGS_LOCK, session_settings(stream_df.sparkSession, shuffle_conf):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{folder}/progress")
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
