"""Spark helpers shared by the corpus operators: document keys, result joins and checkpointing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.sql import quoted
from shelfrank.operators.columns import select_columns
from shelfrank.session import SETTINGS_LOCK, session_settings
from shelfrank.storage.scratch import stage

MAX_DOC_ID = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Documents and lines are keyed and ordered by ``doc_id`` and ``part``. The high 32 bits of ``part`` hold the
# line number; the low 32 bits hold a checksum that distinguishes different texts with the same id.
DOCUMENT_KEY_EXPRS = {
    "doc_id": f"nvl(bigint(doc_id), {MAX_DOC_ID}L)",
    "part": "nvl(crc32(binary(text)), 0L)",
}
LINE_BITS = 32
LINE_NUMBER = f"int(shiftright(part, {LINE_BITS}))"
DOCUMENT_PART = f"part & {2**LINE_BITS - 1}L"

HAS_WORDS = r"nvl(text RLIKE '[^\\x20\\x09-\\x0D]', false)"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id``, ``part`` and ``text`` of every document."""
    configure_arrow_batch_size(docs.sparkSession)
    return select_columns(docs, **DOCUMENT_KEY_EXPRS, text="string(text)")


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return ``name``, suffixed with underscores as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def extend(
    docs: DataFrame,
    result_cols: Mapping[str, Column],
    joined_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``result_cols`` to the columns of ``docs``, overwriting any with the same name.

    If given, ``joined_df`` is ``docs`` with extra columns and is used as the source of the projection.
    """
    new_cols = {name: column.alias(name) for name, column in result_cols.items()}
    existing_cols = [
        new_cols.pop(name.lower(), F.col(quoted(name))) for name in docs.columns
    ]
    return (docs if joined_df is None else joined_df).select(
        *existing_cols, *new_cols.values()
    )


def join_results(docs: DataFrame, results_df: DataFrame) -> tuple[DataFrame, Column]:
    """Left join ``results_df``, which must have at most one row per ``doc_id`` and ``part``.

    Return the joined DataFrame and a struct column holding the result, which is null for unmatched rows.
    """
    left_key, right_key, result_col = (
        unique_column_name(docs, name) for name in ("own_name", "result_name", "result")
    )
    value_cols = [name for name in results_df.columns if name not in DOCUMENT_KEY_EXPRS]
    left_df = docs.withColumn(
        left_key,
        F.struct(
            *(F.expr(expr).alias(name) for name, expr in DOCUMENT_KEY_EXPRS.items())
        ),
    )
    right_df = results_df.select(
        F.struct(*DOCUMENT_KEY_EXPRS).alias(right_key),
        F.struct(*value_cols).alias(result_col),
    )
    return left_df.join(right_df, F.col(left_key) == F.col(right_key), "left"), F.col(
        result_col
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size from 64 MB to 2 MB, unless the session already sets it.

    The operators process small chunks anyway, and each batch is held twice off-heap. The setting is not
    restored afterwards because results are evaluated lazily, when the caller writes them.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up the shuffle files that only it depended on."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with SETTINGS_LOCK, session_settings(df.sparkSession, cleanup_conf):
        return stage(df)
