"""Resolve and read a job's input tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import nan_to_null, quoted
from shelfrank.operators.columns import derived, with_columns
from shelfrank.schemas import INPUT_TABLES, UNPARTITIONED_LAYOUT, TableLayout
from shelfrank.sources.tables import Table, is_table_name, open_table
from shelfrank.storage.files import StoragePath
from shelfrank.storage.scratch import scratch_path

UPSTREAM_COLUMN_RENAMES = {"desc": "descr", "timestamp": "ts"}

Sources = str | Mapping[str, str | DataFrame]
"""The location of a job's inputs.

Either a directory containing each table as ``<name>.parquet`` or ``<name>``, a catalog database, or a mapping
from table name to a path, a catalog table name, or a DataFrame from any connector.
"""


class SourceError(ValueError):
    """Raised when an input is missing or invalid, or when a write would overwrite one."""


def resolve_source(spark: SparkSession, sources: Sources, name: str) -> str | DataFrame:
    """Resolve the source ``name`` to a path, catalog table name or DataFrame."""
    if isinstance(sources, str):
        parquet_path = f"{sources}/{name}.parquet"
        if StoragePath(spark, parquet_path).exists():
            return parquet_path
        return f"{sources}.{name}" if is_table_name(sources) else f"{sources}/{name}"
    if name not in sources:
        raise SourceError(
            f"source '{name}' is missing: only {sorted(sources)} were given"
        )
    return sources[name]


def read_source(
    spark: SparkSession, sources: Sources, name: str, needs: Iterable[str] = ()
) -> DataFrame:
    """Read a source, raising :class:`SourceError` if it is missing or lacks any column in ``needs``."""
    source = resolve_source(spark, sources, name)
    if isinstance(source, str):
        try:
            source = open_table(spark, source).read()
        except AnalysisException as error:
            if not re.search(
                "NOT_FOUND|UNABLE_TO_INFER_SCHEMA", error.getCondition() or ""
            ):
                raise
            raise SourceError(
                f"source '{name}' is missing: nothing to read at {source}"
            ) from error
    return require_columns(source, name, needs)


def require_columns(df: DataFrame, name: str, needs: Iterable[str]) -> DataFrame:
    """Validate that the source ``name`` has every column in ``needs``, and return ``df`` unchanged."""
    if missing := [column for column in needs if column not in df.columns]:
        raise SourceError(f"source '{name}' lacks the columns {missing}")
    return df


def scan_source(
    spark: SparkSession, sources: Sources, name: str, columns: Iterable[str]
) -> DataFrame:
    """Read a source and select only the given columns."""
    columns = list(columns)
    return read_source(spark, sources, name, columns).selectExpr(*map(quoted, columns))


def adapt_feed(df: DataFrame, id_column: str) -> DataFrame:
    """Adapt an external feed to the expected schema, renaming ``desc`` to ``descr`` and ``timestamp`` to ``ts``.

    ``id_column`` is used for tie-breaking and deduplication. If absent, it is populated with a row hash, so
    timestamp ties are resolved by row content. The batch jobs apply these steps automatically.
    """
    renames = {
        old: new
        for old, new in UPSTREAM_COLUMN_RENAMES.items()
        if old in df.columns and new not in df.columns
    }
    renamed_df = df.withColumnsRenamed(renames) if renames else df
    if id_column in df.columns:
        return renamed_df
    if dict(df.dtypes).get("moq") in ("double", "float"):
        renamed_df = with_columns(renamed_df, {"moq": nan_to_null("moq")})
    row_json = "to_json(struct(*), map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    return renamed_df.select(derived(f"xxhash64({row_json})", id_column), "*")


def is_source(spark: SparkSession, target: str, sources: Sources, name: str) -> bool:
    """Return whether ``target`` exists and is the same table as the source ``name``."""
    source = (
        resolve_source(spark, sources, name)
        if isinstance(sources, str)
        else sources.get(name)
    )
    table = open_table(spark, target)
    return (
        isinstance(source, str)
        and table.exists()
        and table.places() == open_table(spark, source).places()
    )


def check_target_not_source(
    spark: SparkSession, target: str, sources: Sources, source_names: Iterable[str]
) -> None:
    """Raise :class:`SourceError` if ``target`` overlaps a source.

    For a mapping, every entry is checked. For a directory or database, ``INPUT_TABLES`` and ``source_names`` are.
    """
    target_paths = open_table(spark, target).places()
    for name in {*source_names, *INPUT_TABLES} if isinstance(sources, str) else sources:
        source = resolve_source(spark, sources, name)
        if isinstance(source, str):
            source_paths = open_table(spark, source).places()
        else:
            source_paths = {
                re.sub(r"^(\w+):///", r"\1:/", path) for path in source.inputFiles()
            }
        if any(
            _paths_overlap(left, right)
            for left in target_paths
            for right in source_paths
        ):
            raise SourceError(
                f"refusing to write to {target}: it overlaps the source '{name}'"
            )


def _paths_overlap(left: str, right: str) -> bool:
    return f"{left}/".startswith(f"{right}/") or f"{right}/".startswith(f"{left}/")


def resolve_output_folder(
    spark: SparkSession,
    target: str | None,
    sources: Sources,
    source_names: Iterable[str],
) -> str:
    """Resolve the directory ``target`` after checking that it overlaps no source. Use a scratch directory if None."""
    return resolve_output_table(
        spark, target and StoragePath(spark, target).uri, sources, source_names
    ).location


def resolve_output_table(
    spark: SparkSession,
    target: str | None,
    sources: Sources,
    source_names: Iterable[str],
    layout: TableLayout = UNPARTITIONED_LAYOUT,
) -> Table:
    """Open the table ``target`` after checking that it overlaps no source. Use a scratch table if None."""
    if target is None:
        return open_table(spark, scratch_path(spark, "output"), layout)
    check_target_not_source(spark, target, sources, source_names)
    return open_table(spark, target, layout)
