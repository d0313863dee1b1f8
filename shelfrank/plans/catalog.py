"""Jobs that score the catalog in full, per day or per batch."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank import clock
from shelfrank.functions.sql import is_in, literal, quoted
from shelfrank.operators.catalog import (
    BATCH_LOOKBACK,
    build_catalog,
    build_daily_catalog,
)
from shelfrank.operators.columns import (
    aggregate,
    union_by_name,
    select_columns,
    with_columns,
)
from shelfrank.operators.joins import join_lookup, null_safe_join
from shelfrank.operators.ranking import sort_by_score_desc
from shelfrank.operators.scoring import select_scoring_columns, score, add_score_rank
from shelfrank.plans.feeds import FEEDS, read_components, read_feeds
from shelfrank.schemas import SCORE_COLUMNS, SCORER_INPUT, TableLayout
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.sources.inputs import Sources, resolve_output_table
from shelfrank.sources.tables import Table
from shelfrank.storage.documents import load_document, save_document
from shelfrank.storage.scratch import stage, staging_scope

BACKFILL_DAYS = 30
BY_SCORE_DATE = TableLayout(partition="score_date")
BY_WAVE = TableLayout(partition="wave", shuffle=False)

_BACKFILL_INPUTS = ("score_date", "pn", "listing_id", "demand_all_time")
_BACKFILL_COLUMNS = (*_BACKFILL_INPUTS, "base_score", "priority_score")
_FINISHED_DAYS = "_finished_days"


def stage_catalog(
    spark: SparkSession,
    sources: Sources,
    columns: Sequence[str] = (*SCORER_INPUT, "listing_id"),
) -> DataFrame:
    """Materialize one row of scorer input per component, so the scorer's repeated scans do not recompute it."""
    return stage(select_columns(build_catalog(*read_feeds(spark, sources)), *columns))


def catalog_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> DataFrame:
    """Main job: score each component from its latest valid listing and demand, highest score first."""
    return sort_by_score_desc(score(stage_catalog(spark, sources), settings))


def batch_scores(
    spark: SparkSession,
    sources: Sources,
    *,
    batch: str = "batch_id",
    settings: ScoringSettings = DEFAULT_SCORING,
    rows_per_wave: int = 5_000_000_000,
    target: str | None = None,
) -> DataFrame:
    """Score each batch against its own statistics and write the results to one table. Interrupted runs resume.

    Batches are hash-partitioned into waves of about ``rows_per_wave`` rows. The batches in a wave are scored
    together and written as one partition. Batches that are already fully written are skipped.
    """
    table = resolve_output_table(spark, target, sources, ["components"], BY_WAVE)
    pending = read_components(spark, sources)
    next_wave = 0
    is_resuming = table.exists()
    if is_resuming:
        stored_batches = stage(
            aggregate(
                table.read(), [batch], {"wave": "max(wave)", "stored_rows": "count(*)"}
            )
        )
        _rescore_partial_batches(table, stored_batches, pending, batch, settings)
        next_wave = stored_batches.selectExpr("coalesce(max(wave) + 1, 0)").collect()[
            0
        ][0]
        pending = join_lookup(
            pending,
            select_columns(stored_batches, batch),
            [batch],
            "left_anti",
            match_nulls=True,
        )

    num_waves = max(math.ceil(pending.count() / rows_per_wave), 0 if is_resuming else 1)
    offset = f"pmod(xxhash64({quoted(batch)}), {num_waves})" if num_waves > 1 else "0"
    with_wave = with_columns(pending, {"wave": f"int({next_wave} + {offset})"})
    if num_waves > 1:
        with_wave = stage(with_wave, partition_by="wave")
    for wave in range(next_wave, next_wave + num_waves):
        with staging_scope():
            table.replace_partitions(
                score(with_wave.filter(f"wave = {wave}"), settings, by=[batch])
            )
    return select_columns(table.read(), "row_id", batch, "pn", *SCORE_COLUMNS)


def _rescore_partial_batches(
    table: Table,
    stored: DataFrame,
    components: DataFrame,
    batch: str,
    settings: ScoringSettings,
) -> None:
    """Rescore stored batches that are missing rows, e.g. after an interrupted write or late-arriving data."""
    input_counts = aggregate(components, [batch], {"given_rows": "count(*)"})
    partial_batches = stage(
        null_safe_join(stored, input_counts, [batch]).filter("stored_rows < given_rows")
    )
    for [wave] in select_columns(partial_batches, "wave").distinct().collect():
        keys = select_columns(partial_batches.filter(f"wave = {wave}"), batch, "wave")
        unchanged = join_lookup(
            table.read().filter(f"wave = {wave}"),
            keys,
            [batch],
            "left_anti",
            match_nulls=True,
        )
        to_rescore = join_lookup(components, keys, [batch], "inner", match_nulls=True)
        with staging_scope():
            table.replace_partitions(
                stage(
                    union_by_name([unchanged, score(to_rescore, settings, by=[batch])])
                )
            )


def daily_backfill(
    spark: SparkSession,
    sources: Sources,
    *,
    first: date | None = None,
    last: date | None = None,
    settings: ScoringSettings = DEFAULT_SCORING,
    days_per_write: int = 31,
    target: str | None = None,
) -> DataFrame:
    """Backfill daily scores and ranks for a date range, using the data as of each day.

    The range defaults to the 30 days ending today. Up to ``days_per_write`` days are computed from one scan
    of the feeds, then checkpointed with a fingerprint of their row count and settings. A rerun skips days that
    still match their fingerprint and recomputes the rest, so a partially written day is never treated as complete.
    """
    last = last or clock.today()
    first = first or last - timedelta(days=BACKFILL_DAYS - 1)
    table = resolve_output_table(spark, target, sources, FEEDS, BY_SCORE_DATE)
    date_filter = f"score_date BETWEEN {literal(first)} AND {literal(last)}"
    pending_days, fingerprints = [
        first + timedelta(days=offset) for offset in range((last - first).days + 1)
    ], {}
    if not pending_days:
        raise ValueError(f"the range from {first} to {last} holds no day")
    if table.exists():
        fingerprints = (
            load_document(spark, f"{table.data_folder()}/{_FINISHED_DAYS}") or {}
        )
        completed_days = dict(
            _build_day_fingerprints(table.read().filter(date_filter), settings).items()
            & fingerprints.items()
        )
        pending_days = [day for day in pending_days if str(day) not in completed_days]

    by = ["score_date"]
    for start in range(0, len(pending_days), days_per_write):
        days = pending_days[start : start + days_per_write]
        catalog = build_daily_catalog(
            *read_feeds(spark, sources, since=days[0] - BATCH_LOOKBACK),
            days[0],
            days[-1],
        )
        with staging_scope():
            inputs_df = stage(
                select_scoring_columns(
                    catalog.filter(is_in("score_date", days)),
                    settings,
                    *_BACKFILL_INPUTS,
                )
            )
            scored = select_columns(
                score(inputs_df, settings, by=by, percentile=False), *_BACKFILL_COLUMNS
            )
            table.replace_partitions(add_score_rank(scored, by, settings.normalize))
            fingerprints |= _build_day_fingerprints(inputs_df, settings)
        save_document(spark, f"{table.data_folder()}/{_FINISHED_DAYS}", fingerprints)
    return select_columns(
        table.read().filter(date_filter), *_BACKFILL_COLUMNS, "score_rank"
    )


def _build_day_fingerprints(
    rows: DataFrame, settings: ScoringSettings
) -> dict[str, str]:
    settings_checksum = f"settings {zlib.crc32(repr(settings).encode()):08x}"
    return {
        str(day): f"{count} rows, {settings_checksum}"
        for day, count in rows.groupBy("score_date").count().collect()
    }
