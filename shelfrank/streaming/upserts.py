"""A merge-on-read table of the latest record per key, with cheap upserts for small micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from shelfrank.functions.sql import literal
from shelfrank.operators.columns import union_by_name, select_columns, with_columns
from shelfrank.schemas import MICRO_BATCH_LAYOUT
from shelfrank.sources.tables import FolderTable
from shelfrank.streaming.deliveries import AVAILABLE_NOW, TriggerSettings


class LatestRecordStore:
    """Stores the latest record per ``pn`` as a large ``base`` table plus incremental ``changes``.

    Rewriting a Parquet table for every micro-batch would cost the same for ten new rows as for a
    billion. Micro-batches are therefore stored separately until they reach the fraction ``fold_at`` of the
    base row count, and only then compacted into it. With ``fold_at=0``, ``base`` is always the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        select_latest: Callable[[DataFrame], DataFrame],
        fold_at: float,
        pace: TriggerSettings = AVAILABLE_NOW,
    ):
        self.newest, self.fold_at = select_latest, fold_at
        self.base = pace.table(spark, f"{folder}/base", MICRO_BATCH_LAYOUT)
        self.changes = FolderTable(spark, f"{folder}/changes", MICRO_BATCH_LAYOUT)

    def create(self, schema: StructType) -> None:
        """Create empty base and changes tables if they do not exist."""
        for table in (self.base, self.changes):
            table.create(StructType([*schema, StructField("delivery", LongType())]))

    def read(self) -> DataFrame:
        """Return the latest record per key. Only keys with uncompacted changes are deduplicated."""
        base_df, changes_df = self._parts()
        if changes_df.isEmpty():
            return base_df
        changed_keys_df = select_columns(changes_df, "pn").distinct()
        candidates_df = union_by_name(
            [base_df.join(changed_keys_df, "pn", "left_semi"), changes_df]
        )
        return union_by_name(
            [
                base_df.join(changed_keys_df, "pn", "left_anti"),
                self.newest(candidates_df),
            ]
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently. An empty batch writes nothing."""
        batch_row_count = batch_df.count()
        if not batch_row_count:
            return
        base_df, changes_df = self._parts()
        batch_id_column = {"delivery": literal(batch_id)}
        base_row_count = base_df.count()
        if (
            base_row_count
            and changes_df.count() + batch_row_count < self.fold_at * base_row_count
        ):
            self.changes.replace_partitions(
                with_columns(self.newest(batch_df), batch_id_column)
            )
        else:
            self.base.replace(
                with_columns(
                    self.newest(union_by_name([base_df, changes_df, batch_df])),
                    batch_id_column,
                )
            )

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the base table and the changes that have not been compacted into it yet."""
        base_df = self.base.read()
        last_compacted_batch_id = max(
            (row.delivery for row in select_columns(base_df, "delivery").take(1)),
            default=-1,
        )
        return base_df.drop("delivery"), self.changes.read().filter(
            f"delivery > {last_compacted_batch_id}"
        ).drop("delivery")
