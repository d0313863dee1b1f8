"""Setup of the four output tables, and the nightly run that populates them."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank import clock
from shelfrank.functions.sql import literal
from shelfrank.functions.times import to_utc
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    select_columns,
    with_columns,
)
from shelfrank.operators.history import latest_scores_view, top_parts_view
from shelfrank.operators.joins import join_group_statistics
from shelfrank.operators.metrics import (
    RUN_AGGREGATES,
    find_threshold_breaches,
    build_run_records,
)
from shelfrank.operators.sampling import sample
from shelfrank.operators.scoring import add_score_rank
from shelfrank.operators.validation import validate_table, build_quality_reports
from shelfrank.plans.catalog import stage_catalog
from shelfrank.plans.feeds import FEEDS
from shelfrank.plans.publishing import score_records
from shelfrank.schemas import (
    OUTPUT_TABLES,
    QUALITY_LOG_LAYOUT,
    RUN_LOG_LAYOUT,
    SCORER_INPUT,
)
from shelfrank.session import run_concurrently
from shelfrank.settings import DEFAULT_RUN, RunSettings
from shelfrank.sources.inputs import Sources, resolve_output_table, read_source
from shelfrank.sources.tables import (
    CatalogTable,
    Table,
    conform_to_schema,
    is_table_name,
)
from shelfrank.storage.scratch import scratch_path, stage

log = logging.getLogger(__name__)

VIEWS = {"latest_scores": latest_scores_view, "top_parts": top_parts_view}


def open_output_tables(
    spark: SparkSession, target: str | None, sources: Sources, reads: Iterable[str]
) -> dict[str, Table]:
    """Open the four output tables in a directory or catalog database and return them keyed by name."""
    target = target or scratch_path(spark, "output")
    if is_table_name(target) and not spark.catalog.databaseExists(target):
        raise ValueError(
            f"there is no database {target}; write ./{target} if you mean a folder"
        )
    separator = "." if is_table_name(target) else "/"
    return {
        name: resolve_output_table(
            spark, f"{target}{separator}{name}", sources, reads, layout
        )
        for name, layout in OUTPUT_TABLES.items()
    }


def define_views(scores: Table) -> None:
    """Create the ``latest_scores`` and ``top_parts`` views in a catalog table's database, or else as temp views."""
    spark, scores_df = scores.spark, scores.read()
    for name, build_query in VIEWS.items():
        if isinstance(scores, CatalogTable):
            database = scores.location.rpartition(".")[0]
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS {build_query(scores.location, scores_df.columns)}"
            )
        else:
            spark.sql(
                build_query("{scores}", scores_df.columns), scores=scores_df
            ).createOrReplaceTempView(name)


def create_output_tables(
    spark: SparkSession,
    sources: Sources,
    *,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Create the four output tables, partitioned by day, and backfill them with the existing records.

    Existing tables keep their rows, and only missing records are appended. Returns the row count per
    table and day.
    """
    run_time = run_time or clock.now()
    tables = open_output_tables(spark, target, sources, OUTPUT_TABLES)

    def backfill_table(name: str) -> DataFrame:
        table = tables[name]
        source_df = read_source(spark, sources, name, needs=table.layout.required)
        if "created_at" not in source_df.columns:
            source_df = with_columns(source_df, {"created_at": literal(run_time)})
        table.append_missing(conform_to_schema(source_df, table.layout.columns))
        partition_keys_df = select_columns(
            table.read(), table_name=literal(name), stored_day=table.layout.partition
        )
        return aggregate(
            partition_keys_df, partition_keys_df.columns, {"row_count": "count(*)"}
        )

    row_count_dfs = run_concurrently(spark, backfill_table, tables)
    define_views(tables["stored_scores"])
    return union_by_name(row_count_dfs)


def nightly_run(
    spark: SparkSession,
    sources: Sources,
    *,
    run_time: datetime | None = None,
    settings: RunSettings = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Run the nightly pipeline from the raw feeds to scores, a ranked snapshot, metrics and a quality report.

    Scores and the snapshot overwrite the run date's partition; the report and metrics are appended once
    per run time. Writes are therefore idempotent: a rerun or restart completes the tables without creating
    duplicates. The metrics record is written last and serves as the completion marker. Returns each
    component's score and rank joined with the run-level metrics, as read back from the four tables.
    """
    run_time = run_time or clock.now()
    start_time = time.monotonic()
    run_date = to_utc(run_time).date()
    tables = open_output_tables(spark, target, sources, FEEDS)

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return (
            df if settings.dry_run else _write_run_records(tables[name], df, run_time)
        )

    catalog_df = stage_catalog(spark, sources, SCORER_INPUT)
    if settings.sampling:
        catalog_df = stage(sample(catalog_df, settings.sampling, ["pn"]))
    validate_table(catalog_df, settings.fail_on_issues)

    batch_id = f"catalog-{run_date:%Y%m%d}"
    scored_df = score_records(
        with_columns(catalog_df, {"batch_id": literal(batch_id)}),
        run_time,
        settings.scoring,
    )
    ranked_df = add_score_rank(
        stage(select_columns(scored_df, "pn", "priority_score", "category")),
        normalized=settings.scoring.normalize,
    )
    output_dfs = {
        "stored_scores": scored_df,
        "score_snapshots": with_columns(
            ranked_df,
            {"snapshot_date": literal(run_date), "created_at": literal(run_time)},
        ),
        "quality_log": build_quality_reports(
            catalog_df, SCORER_INPUT, run_time, whole_batch=batch_id
        ),
    }
    stored_scores_df, snapshot_df, report_df = run_concurrently(
        spark, lambda name: write_output(name, output_dfs[name]), output_dfs
    )

    run_stats_df = aggregate(
        stored_scores_df, [], {"run_timestamp": literal(run_time), **RUN_AGGREGATES}
    )
    duration_seconds = time.monotonic() - start_time
    metrics_df = write_output(
        "run_log",
        build_run_records(
            run_stats_df,
            duration_seconds,
            settings.environment,
            settings.config_version,
        ),
    )
    for alert in find_threshold_breaches(metrics_df, settings.alerts).collect():
        log.warning(
            "alert: %s is %.4g, below %.4g",
            alert.metric,
            alert.observed,
            alert.threshold,
        )
    if not settings.dry_run:
        define_views(tables["stored_scores"])

    summary_df = select_columns(
        stored_scores_df, "pn", "priority_score", "processed_at"
    ).join(select_columns(snapshot_df, "pn", "score_rank"), "pn")
    summary_df = join_group_statistics(
        summary_df,
        select_columns(metrics_df, "total_processed", "total_scored", "avg_score"),
    )
    return join_group_statistics(summary_df, select_columns(report_df, "quality_score"))


def _write_run_records(table: Table, df: DataFrame, run_time: datetime) -> DataFrame:
    """Write a run's rows to one of the output tables and read them back."""
    layout = table.layout
    run_filter = layout.written_at(run_time)
    if layout in (RUN_LOG_LAYOUT, QUALITY_LOG_LAYOUT):
        table.append_missing(
            conform_to_schema(df, layout.columns), [layout.day_of], among=run_filter
        )
    else:
        table.replace_partitions(conform_to_schema(df, layout.columns))
    return table.read().filter(run_filter)
