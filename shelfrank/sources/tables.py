"""Output tables backed by Parquet directories or catalog tables, with idempotent writes.

Plain Parquet has no transactions, so each write mode uses its own mechanism to be safe to retry:

* ``replace`` writes a new directory and swaps it in only once it is complete;
* ``replace_partitions`` uses Spark's dynamic partition overwrite;
* ``append_missing`` excludes rows already written by an earlier attempt.

Superseded data and dropped partitions are left for storage lifecycle rules to clean up.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from fnmatch import fnmatch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfrank.functions.sql import is_in, literal, quoted
from shelfrank.functions.times import utc_day
from shelfrank.operators.columns import estimated_bytes, with_columns
from shelfrank.operators.copies import except_all
from shelfrank.operators.joins import anti_join
from shelfrank.schemas import UNPARTITIONED_LAYOUT, TableLayout
from shelfrank.session import SETTINGS_LOCK, session_settings
from shelfrank.storage.files import StoragePath
from shelfrank.storage.replacing import (
    VISIBLE_GLOB,
    complete_interrupted_swap,
    find_interrupted_swap,
    replace_contents,
    hide_entries,
)
from shelfrank.storage.scratch import stage, staging_scope

SMALL_TABLE_BYTES = 64 << 20
SMALL_TABLE_WRITERS = 8

# A replaced directory keeps all its data under this single partition, so a full swap takes only two renames.
CURRENT_PARTITION = "contents=current"
_TABLE_ENTRY_GLOBS = ("*.parquet", "part-*", "*=*", "version-*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}")


class SchemaError(ValueError):
    """Raised when data does not match the target table's schema or layout."""


def is_table_name(location: str) -> bool:
    """Return whether ``location`` is a catalog table name. Specify a relative directory as ``./name``."""
    return bool(
        _TABLE_NAME_PATTERN.fullmatch(location)
    ) and not location.lower().endswith((".parquet", ".csv"))


def open_table(
    spark: SparkSession, location: str, layout: TableLayout = UNPARTITIONED_LAYOUT
) -> Table:
    """Return the table for a path or catalog name. The table need not exist yet."""
    table_class = CatalogTable if is_table_name(location) else FolderTable
    return table_class(spark, location, layout)


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` in order, filling missing ones with null. Raise :class:`SchemaError` on a type mismatch."""
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {data_type}"
        for name, data_type in columns.items()
        if actual_types.get(name, data_type) not in (data_type, "void")
    ]
    if mismatches:
        raise SchemaError("wrong column types: " + "; ".join(mismatches))
    return rows.selectExpr(
        *(
            f"CAST({quoted(name) if name in actual_types else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in columns.items()
        )
    )


class Table(ABC):
    """Base class for a stored table with a :class:`TableLayout`. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: TableLayout = UNPARTITIONED_LAYOUT,
    ):
        self.spark = spark
        self.location = location
        self.layout = layout

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current data, including the partition column if there is one."""

    @abstractmethod
    def places(self) -> set[str]:
        """Return the table's fully qualified names and storage paths."""

    @abstractmethod
    def data_folder(self) -> str:
        """Return the directory containing the current data."""

    @abstractmethod
    def days(self) -> list[date | None]:
        """List the partition dates of a date-partitioned table without scanning data."""

    @abstractmethod
    def drop_days(self, days: Sequence[date | None]) -> None:
        """Drop date partitions for all readers. Their files are hidden, not rewritten or deleted."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. A failed attempt leaves the previous data readable."""

    @abstractmethod
    def _create(self, schema: StructType) -> None:
        """Create an empty table."""

    @abstractmethod
    def _schema(self) -> StructType:
        """Return the existing table's schema."""

    @abstractmethod
    def _is_stored_by(self, column: str) -> bool:
        """Return whether the existing table is partitioned by exactly this column."""

    @abstractmethod
    def _add_columns(self, new_fields: list[StructField]) -> None:
        """Add columns to the schema. Existing rows read as null in the new columns."""

    @abstractmethod
    def _insert(self, rows: DataFrame, mode: str) -> None:
        """Write rows that match the table schema. ``mode`` is 'append', or 'overwrite' to replace their partitions."""

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._create(schema)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions untouched."""
        if not self.layout.partition:
            raise ValueError(f"{self.location} has no partitions")
        self._insert(self._fitted(rows), "overwrite")

    def replace_rows(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` by ``keys``, matching and rewriting only the partitions present in ``rows``."""
        rows = self._fitted(rows)
        unmatched_df = (
            self.read()
            .filter(self.partitions_of(rows))
            .join(rows.select(*keys), list(keys), "left_anti")
        )
        with staging_scope():
            self.replace_partitions(stage(unmatched_df.unionByName(rows)))

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str] = (), among: str | None = None
    ) -> None:
        """Append only the rows not already in the table, so that retries are idempotent.

        Rows are matched on ``keys``, which must be non-null, or on all columns if no keys are given. The
        ``among`` predicate selects the existing rows to compare against and defaults to the partitions in ``rows``.
        New columns are added to the table schema; type changes are rejected.
        """
        rows = self._fitted(rows)
        existing_df = self.read().filter(among or self.partitions_of(rows))
        if not existing_df.isEmpty():
            rows = (
                anti_join(rows, existing_df, keys)
                if keys
                else except_all(rows, existing_df)
            )
        self._insert(rows, "append")

    def partitions_of(self, rows: DataFrame) -> str:
        """Return a predicate that prunes a table scan to the partitions present in ``rows``."""
        if not self.layout.partition or self.read().isEmpty():
            return "true"
        column = quoted(self.layout.partition)
        return is_in(
            column, (row[0] for row in rows.selectExpr(column).distinct().collect())
        )

    def _day_folders(self, days: Sequence[date | None]) -> list[str]:
        return [f"{self.layout.partition}={day or _NULL_PARTITION}" for day in days]

    def _days_of(self, partition_names: Iterable[str]) -> list[date | None]:
        if not self._is_stored_by(self.layout.partition):
            raise SchemaError(
                f"{self.location} is not stored by {self.layout.partition}"
            )
        values = [name.partition("=")[2] for name in partition_names]
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def _checked(self, rows: DataFrame) -> DataFrame:
        """Derive the partition column and add not-null checks that fail the write for required columns."""
        layout = self.layout
        expressions = {
            name: f"coalesce({quoted(name)}, raise_error({literal(f'{name} must not be null')}))"
            for name in layout.required
        }
        if layout.day_of:
            expressions[layout.partition] = utc_day(layout.day_of)
        return with_columns(rows, expressions)

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema, creating the table or evolving its schema as needed."""
        rows = self._checked(rows)
        self.create(rows.schema)
        if self.layout.partition and not self._is_stored_by(self.layout.partition):
            raise SchemaError(
                f"{self.location} is not stored by {self.layout.partition}"
            )
        schema = self._schema()
        new_fields = [
            column for column in rows.schema if column.name not in schema.names
        ]
        ordered_fields = sorted(
            [*schema, *new_fields],
            key=lambda column: column.name == self.layout.partition,
        )
        conformed_df = conform_to_schema(
            rows,
            {column.name: column.dataType.simpleString() for column in ordered_fields},
        )
        if new_fields:
            self._add_columns(new_fields)
        return conformed_df

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition rows evenly across write tasks, co-locating them by partition and clustering columns.

        Skewed partitions and clustering keys are split across multiple tasks, either by AQE
        rebalancing or by using the input partition ID as the last range key.
        """
        if not (self.layout.partition and self.layout.shuffle):
            return rows
        if not self.layout.cluster_by:
            return rows.hint("rebalance", self.layout.partition)
        keys = [self.layout.partition, *self.layout.cluster_by]
        # AQE sizes write tasks well, but would leave a single task to write every partition of a small table.
        num_partitions_arg = (
            [SMALL_TABLE_WRITERS] if estimated_bytes(rows) <= SMALL_TABLE_BYTES else []
        )
        salted_df = rows.selectExpr("*", "spark_partition_id() AS _origin")
        return (
            salted_df.repartitionByRange(*num_partitions_arg, *keys, "_origin")
            .drop("_origin")
            .sortWithinPartitions(*keys)
        )


class FolderTable(Table):
    """A Parquet directory that any Spark job can read by path.

    A ``_schema-N.json`` sidecar file stores the schema. It allows empty tables, avoids reading every Parquet
    footer after schema evolution, and serves as the commit marker for a :class:`VersionedTable` version.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: TableLayout = UNPARTITIONED_LAYOUT,
    ):
        super().__init__(spark, location, layout)
        self._root = StoragePath(spark, location)

    def exists(self) -> bool:
        return bool(self._schema_file()) or any(
            not name.startswith("version-")
            for name in self._root.matching(VISIBLE_GLOB)
        )

    def read(self) -> DataFrame:
        schema_file = self._schema_file()
        reader = (
            self.spark.read.schema(self._read_schema(schema_file))
            if schema_file
            else self.spark.read
        )
        return reader.parquet(self._folder_of(schema_file))

    def places(self) -> set[str]:
        return {self._root.uri}

    def data_folder(self) -> str:
        return self._folder_of(self._schema_file())

    def days(self) -> list[date | None]:
        return self._days_of(
            StoragePath(self.spark, self.data_folder()).matching(VISIBLE_GLOB)
        )

    def drop_days(self, days: Sequence[date | None]) -> None:
        if not self._schema_file():
            self._create(self._schema())
        hide_entries(
            StoragePath(self.spark, self.data_folder()), self._day_folders(days)
        )

    def replace(self, rows: DataFrame) -> None:
        for name in self._root.matching(VISIBLE_GLOB):
            if not any(fnmatch(name, pattern) for pattern in _TABLE_ENTRY_GLOBS):
                raise SchemaError(
                    f"{self.location} is not just a table: it also holds {name}"
                )

        def write_staged(staging_dir: StoragePath) -> None:
            self._write_whole(rows, staging_dir.child(CURRENT_PARTITION))
            # Must run after the write: the new rows may be derived from data staged by an interrupted swap.
            complete_interrupted_swap(self._root, CURRENT_PARTITION)

        replace_contents(self._root, write_staged)

    def register(self, name: str) -> CatalogTable:
        """Register the current data in the catalog as an external table."""
        location = literal(self.data_folder())
        partition = self.layout.partition
        columns_ddl = ", ".join(
            f"{quoted(c.name)} {c.dataType.simpleString()}" for c in self._schema()
        )
        partition_clause = f"PARTITIONED BY ({quoted(partition)})" if partition else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition:
            self.spark.catalog.recoverPartitions(name)
        return CatalogTable(self.spark, name, self.layout)

    def _create(self, schema: StructType) -> None:
        self._write_schema(self._root, schema)

    def _schema(self) -> StructType:
        schema_file = self._schema_file()
        return self._read_schema(schema_file) if schema_file else self.read().schema

    def _is_stored_by(self, column: str) -> bool:
        entry = next(
            StoragePath(self.spark, self.data_folder()).matching(VISIBLE_GLOB), None
        )
        return entry is None or entry.startswith(f"{column}=")

    def _add_columns(self, new_fields: list[StructField]) -> None:
        self._write_schema(
            StoragePath(self.spark, self.data_folder()),
            StructType([*self._schema(), *new_fields]),
        )

    def _insert(self, rows: DataFrame, mode: str) -> None:
        self._writer(rows).mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.data_folder())

    def _fitted(self, rows: DataFrame) -> DataFrame:
        complete_interrupted_swap(self._root, CURRENT_PARTITION)
        return super()._fitted(rows)

    def _write_whole(self, rows: DataFrame, directory: StoragePath) -> None:
        rows = self._checked(rows)
        self._writer(rows).mode("errorifexists").parquet(directory.uri)
        self._write_schema(directory, rows.schema)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = self._arranged(rows).write
        return (
            writer.partitionBy(self.layout.partition)
            if self.layout.partition
            else writer
        )

    def _schema_file(self) -> str:
        """Return the latest schema file's path relative to the table root, or an empty string if there is none."""
        if current_file := max(
            self._root.matching(f"{CURRENT_PARTITION}/_schema-*.json"), default=""
        ):
            return current_file
        pending_dir = find_interrupted_swap(self._root, CURRENT_PARTITION)
        dir_glob = (
            pending_dir.uri.removeprefix(f"{self._root.uri}/")
            if pending_dir
            else "version-*"
        )
        candidates = list(
            self._root.matching(f"{dir_glob}/_schema-*.json")
        ) or self._root.matching("_schema-*.json")
        return max(candidates, default="")

    def _folder_of(self, schema_file: str) -> str:
        return f"{self._root.uri}/{schema_file}".rpartition("/")[0]

    def _read_schema(self, schema_file: str) -> StructType:
        return StructType.fromJson(
            json.loads(self._root.child(schema_file).read_text())
        )

    @staticmethod
    def _write_schema(directory: StoragePath, schema: StructType) -> None:
        version = len(list(directory.matching("_schema-*.json"))) + 1
        directory.child(f"_schema-{version:04d}.json").create_text(schema.json())


class VersionedTable(FolderTable):
    """A table that supports frequent overwrites during reads. Current data is in the latest committed ``version-N``.

    Versions are never moved, so overwrites do not disrupt readers. External tools can locate the current
    version with :meth:`data_folder`. If ``keep_for`` is set, versions written by this instance are deleted
    once they have been superseded for that retention period.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: TableLayout = UNPARTITIONED_LAYOUT,
        keep_for: timedelta | None = None,
    ):
        super().__init__(spark, location, layout)
        self._keep_for = keep_for
        self._published: list[tuple[StoragePath, float]] = []

    def replace(self, rows: DataFrame) -> None:
        versions = [
            int(name.removeprefix("version-"))
            for name in self._root.matching("version-*")
        ]
        version_dir = self._root.child(f"version-{max(versions, default=0) + 1:08d}")
        self._write_whole(rows, version_dir)
        if self._keep_for is None:
            return
        self._published.append((version_dir, time.monotonic()))
        # A version's retention period starts when the next version is published.
        while (
            self._published[1:]
            and self._published[1][1] + self._keep_for.total_seconds()
            <= time.monotonic()
        ):
            expired_dir, _ = self._published.pop(0)
            expired_dir.filesystem.delete(expired_dir.handle, True)


class CatalogTable(Table):
    """A table in the session catalog. Tables created by this class are external Parquet tables."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.location) or self._finish_renaming()

    def read(self) -> DataFrame:
        self.exists()
        return self.spark.table(self.location)

    def places(self) -> set[str]:
        locations = {".".join(self._database_and_name())}
        if self.exists() and (data_dir := self._details().get("Location")):
            locations.add(StoragePath(self.spark, data_dir).uri)
        return locations

    def data_folder(self) -> str:
        return self._details()["Location"]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table, swapping in the new data with ``SET LOCATION`` if possible, or else two renames.

        An error between the renames rolls back the first. If the process crashes at that point, the
        next access to the table through this class completes the second.
        """
        backing_table = self._files()
        backing_table.replace(rows)
        if self.exists() and self._can_point_to(backing_table):
            self.spark.sql(
                f"ALTER TABLE {self.location} SET LOCATION {literal(backing_table.data_folder())}"
            )
            self.spark.catalog.refreshTable(self.location)
            return
        suffix = uuid.uuid4().hex[:8]
        staging_name = f"{self.location}_incoming_{suffix}"
        backup_name = f"{self.location}_replaced_{suffix}"
        backing_table.register(staging_name)
        try:
            if self.exists():
                self._rename(self.location, backup_name)
            self._rename(staging_name, self.location)
        except BaseException:
            if self.spark.catalog.tableExists(
                backup_name
            ) and not self.spark.catalog.tableExists(self.location):
                self._rename(backup_name, self.location)
            raise

    def days(self) -> list[date | None]:
        return self._days_of(
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.location}").collect()
        )

    def drop_days(self, days: Sequence[date | None]) -> None:
        if self._details().get("Type") != "EXTERNAL":
            raise ValueError(
                f"{self.location} is not external, so dropping days would delete their files"
            )
        if days:
            # Hide the directories first: a crash in between leaves the partitions in the catalog for a retry to drop.
            data_dir = StoragePath(self.spark, self.data_folder())
            hide_entries(
                data_dir,
                [
                    name
                    for name in self._day_folders(days)
                    if data_dir.child(name).exists()
                ],
            )
            column = quoted(self.layout.partition)
            partition_specs = ", ".join(
                f"PARTITION ({column} = {literal(day)})" for day in days
            )
            self.spark.sql(
                f"ALTER TABLE {self.location} DROP IF EXISTS {partition_specs}"
            )

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")

    def _finish_renaming(self) -> bool:
        """Complete a swap that was interrupted between its two renames, and return whether there was one."""
        database, name = self._database_and_name()
        if not self.spark.catalog.databaseExists(database):
            return False
        tables = {
            row.tableName
            for row in self.spark.sql(
                f"SHOW TABLES IN {database} LIKE '{name}_*'"
            ).collect()
        }
        suffixes = [
            table.rpartition("_")[2]
            for table in tables
            if re.fullmatch(f"{name}_incoming_[0-9a-f]+", table)
        ]
        suffix = next(
            (suffix for suffix in suffixes if f"{name}_replaced_{suffix}" in tables),
            None,
        )
        if suffix:
            self._rename(f"{self.location}_incoming_{suffix}", self.location)
        return suffix is not None

    def _create(self, schema: StructType) -> None:
        backing_table = self._files(f"_{uuid.uuid4().hex[:8]}")
        backing_table._create(schema)
        backing_table.register(self.location)

    def _schema(self) -> StructType:
        return self.read().schema

    def _is_stored_by(self, column: str) -> bool:
        return [
            entry.name
            for entry in self.spark.catalog.listColumns(self.location)
            if entry.isPartition
        ] == [column]

    def _add_columns(self, new_fields: list[StructField]) -> None:
        columns_ddl = ", ".join(
            f"{quoted(column.name)} {column.dataType.simpleString()}"
            for column in new_fields
        )
        self.spark.sql(f"ALTER TABLE {self.location} ADD COLUMNS ({columns_ddl})")

    def _insert(self, rows: DataFrame, mode: str) -> None:
        writer = self._arranged(rows).write
        if mode == "append":
            writer.insertInto(self.location)
            return
        # insertInto ignores the partitionOverwriteMode writer option, and static mode truncates the table.
        dynamic_overwrite = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        with SETTINGS_LOCK, session_settings(rows.sparkSession, dynamic_overwrite):
            writer.insertInto(self.location, overwrite=True)

    def _database_and_name(self) -> tuple[str, str]:
        database, _, name = (
            self.location.lower().removeprefix("spark_catalog.").rpartition(".")
        )
        return database or self.spark.catalog.currentDatabase(), name

    def _files(self, suffix: str = "") -> FolderTable:
        database, name = self._database_and_name()
        database_uri = self.spark.catalog.getDatabase(database).locationUri
        return VersionedTable(
            self.spark, f"{database_uri}/{name}_files{suffix}", self.layout
        )

    def _details(self) -> dict[str, str]:
        return {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.location}").collect()
        }

    def _can_point_to(self, backing_table: FolderTable) -> bool:
        """Return whether the table can switch to the new files atomically with ``SET LOCATION``."""
        details = self._details()
        return (
            (details.get("Type"), details.get("Provider")) == ("EXTERNAL", "parquet")
            and "# Partition Information" not in details
            and not self.layout.partition
            and self._schema().simpleString() == backing_table._schema().simpleString()
        )
