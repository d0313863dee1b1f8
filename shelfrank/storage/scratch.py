"""Staging of intermediate results in the cluster's shared checkpoint directory.

Scoring scans its input several times, once for each table-wide statistic. An input that is expensive to
compute is therefore materialized once as Parquet: later passes read only the columns they need, Spark knows
its size when it picks a join strategy, and losing an executor loses no data.

Every directory created here has a unique random name, and only those directories are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfrank.storage.files import StoragePath

_current_scope: ContextVar[StagingScope | None] = ContextVar(
    "current_scope", default=None
)
_folder_of: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_folder()


@cache
def _get_local_scratch_folder() -> str:
    """Return a temp directory for local mode, where all tasks run on this machine. Does not modify the session."""
    return tempfile.mkdtemp(prefix="shelfrank-")


def _new_scratch_folder(spark: SparkSession) -> StoragePath:
    folder = StoragePath(
        spark, f"{get_shared_folder(spark)}/shelfrank-{uuid.uuid4().hex}"
    )
    folder.filesystem.mkdirs(folder.handle)
    folder.filesystem.deleteOnExit(folder.handle)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared directory. Data written there is deleted when the application exits."""
    return f"{_new_scratch_folder(spark).uri}/{name}"


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    folder = _new_scratch_folder(spark)
    if scope := _current_scope.get():
        scope.folders.append(folder)
    df.write.parquet(f"{folder.uri}/staged", partitionBy=partition_by)
    staged_df = spark.read.schema(df.schema).parquet(f"{folder.uri}/staged")
    _folder_of[staged_df] = folder
    return staged_df


def unstage(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. They must not be read afterwards."""
    for df in staged_dfs:
        _delete_folder(_folder_of.pop(df))


def _delete_folder(folder: StoragePath) -> None:
    folder.filesystem.cancelDeleteOnExit(folder.handle)
    folder.filesystem.delete(folder.handle, True)


@dataclass
class StagingScope:
    """Tracks the staging directories created inside a :func:`staging_scope`."""

    outer: StagingScope | None
    folders: list[StoragePath] = field(default_factory=list)

    def keep(self, staged_df: DataFrame) -> DataFrame:
        """Exclude a staged DataFrame from this scope's cleanup, moving it to the outer scope if there is one."""
        self.folders.remove(_folder_of[staged_df])
        if self.outer:
            self.outer.folders.append(_folder_of[staged_df])
        return staged_df


@contextmanager
def staging_scope() -> Iterator[StagingScope]:
    """Delete data staged inside the block on exit, so that a long-running job does not accumulate files."""
    scope = StagingScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            _delete_folder(folder)
