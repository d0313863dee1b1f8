"""Turn raw documents into packed training sequences: quality filtering, three deduplication passes, and packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns, regardless of their names or nulls, and update ``n_chars`` when the text
changes. Every stage handles texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import quoted
from shelfrank.llm.corpus import HAS_WORDS, checkpoint
from shelfrank.llm.jaccard_join import group_similar_documents
from shelfrank.llm.jobs import BYTE_LEVEL_TOKENIZER, with_checksum
from shelfrank.llm.line_dedup import remove_similar_lines
from shelfrank.llm.packing import pack_sequences
from shelfrank.llm.quality_rules import assess_quality
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.vocabularies import resolve_tokenizer_path
from shelfrank.operators.columns import aliased_exprs
from shelfrank.sources.inputs import read_source
from shelfrank.storage.scratch import staging_scope, unstage


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. A null language or source forms its own group, IDs are
    ignored, and duplicate rows are kept or dropped together.
    """
    return _restore_columns(
        docs, assess_quality(_wrap_columns(docs, "lang", "source")).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Null and empty texts are unchanged. Null IDs sort last, and duplicate rows are treated identically.
    """
    return _restore_columns(
        docs,
        remove_similar_lines(_wrap_columns(docs)),
        edited="size(removed_lines) > 0",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Null and empty texts are kept ungrouped. Null IDs sort last, and rows with the same ID and text are deduplicated.
    """
    deduped_df = _restore_columns(
        docs,
        group_similar_documents(_wrap_columns(docs), width=5, threshold=0.8).filter(
            "kept"
        ),
    )
    # Check the IDs first to avoid shuffling the texts again in the common case where IDs are unique.
    has_unique_ids = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        deduped_df if has_unique_ids else deduped_df.dropDuplicates(["doc_id", "text"])
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier passages, and drop documents left with no words as a result.

    Null and empty texts are unchanged. Null IDs sort last, and duplicate rows are treated identically.
    """
    return _restore_columns(
        docs,
        remove_repeated_passages(_wrap_columns(docs)),
        edited="n_removed_words > 0",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the chunks with their IDs.

    Every row is packed regardless of its ID. A null or empty text yields only the end-of-text token ID.
    """
    return with_checksum(
        pack_sequences(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_outliers),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next
    stage. The stage's input and intermediate data are then released.
    """
    source_df = docs = read_source(spark, sf_dir, "documents", ["doc_id", "text"])
    for _, stage_fn in STAGES:
        with staging_scope() as scope:
            result = scope.keep(checkpoint(stage_fn(spark, docs, sf_dir)))
        if docs is not source_df:
            unstage(docs)
        docs = result
    return docs


def _wrap_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns, and nest all non-text columns in a struct to avoid name collisions."""
    passthrough_cols = ", ".join(
        quoted(name) for name in docs.columns if name != "text"
    )
    available_cols = [name for name in input_cols if name in docs.columns]
    return docs.selectExpr(
        "doc_id", "text", *available_cols, f"struct({passthrough_cols}) AS carried"
    )


def _restore_columns(
    docs: DataFrame, result: DataFrame, edited: str = "false"
) -> DataFrame:
    """Project an operator's result onto the columns of ``docs``, dropping ``edited`` rows with no words left."""
    column_exprs = {name: f"carried.{quoted(name)}" for name in docs.columns} | {
        "text": "text"
    }
    if "n_chars" in column_exprs:
        column_exprs["n_chars"] = (
            f"if({edited}, CAST(length(text) AS {dict(docs.dtypes)['n_chars']}), carried.n_chars)"
        )
    return result.filter(f"NOT ({edited}) OR {HAS_WORDS}").selectExpr(
        *aliased_exprs(column_exprs)
    )
