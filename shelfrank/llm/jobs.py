"""Jobs that apply each operator to the full ``documents`` table with production settings.

Like the library's other jobs, each takes a Spark session and the location of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.llm.exact_dedup import find_exact_duplicates
from shelfrank.llm.jaccard_join import group_similar_documents
from shelfrank.llm.line_dedup import remove_similar_lines
from shelfrank.llm.packing import pack_sequences
from shelfrank.llm.quality_classifier import fit_quality_model, score_quality
from shelfrank.llm.quality_rules import assess_quality
from shelfrank.llm.segmentation import encode_nbest
from shelfrank.llm.sharding import shard_by_bytes
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.token_counts import count_tokens
from shelfrank.llm.vocabularies import resolve_tokenizer_path
from shelfrank.operators.columns import select_columns
from shelfrank.sources.inputs import Sources, scan_source

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, sources: Sources, *more: str) -> DataFrame:
    return scan_source(spark, sources, "documents", ["doc_id", "text", *more])


def quality_outliers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute text statistics and flag documents that fail the base rules or are outliers for their language and source."""
    assessed_df = assess_quality(
        _read_documents(spark, sources, "lang", "source"), keep=["doc_id"]
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def line_dedup(spark: SparkSession, sources: Sources) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line, and report their indices."""
    deduped_df = remove_similar_lines(_read_documents(spark, sources))
    return select_columns(
        deduped_df,
        "doc_id",
        "text",
        "removed_lines",
        n_removed_lines="bigint(size(removed_lines))",
    )


def substring_dedup(spark: SparkSession, sources: Sources) -> DataFrame:
    """Remove passages of 50 or more words that duplicate earlier ones, and report their positions."""
    return remove_repeated_passages(_read_documents(spark, sources))


def balanced_shards(
    spark: SparkSession, sources: Sources, *, shards: int = 40
) -> DataFrame:
    """Assign each document a slot in one of ``shards`` shards balanced by byte size, and add a text checksum."""
    sharded_df = shard_by_bytes(_read_documents(spark, sources), shards)
    checksum_expr = "crc32(binary(nvl(text, ''))) AS text_crc32"
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        checksum_expr,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_counts(
    spark: SparkSession,
    sources: Sources,
    *,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a context length of ``limit`` tokens."""
    counts_df = count_tokens(
        _read_documents(spark, sources),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    n_bytes_expr = "bigint(nvl(octet_length(text), 0)) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes_expr, "n_tokens", f"n_tokens > {literal(limit)} AS over_limit"
    )


def quality_scores(
    spark: SparkSession, sources: Sources, *, cutoff: float = 0.3
) -> DataFrame:
    """Train a quality model and score each document. A fifth of the ids are held out and their labels never used."""
    is_held_out = "nvl(crc32(binary(string(doc_id))) % 5 = 0, false)"
    docs = _read_documents(spark, sources, "n_chars")
    labels_df = scan_source(spark, sources, "labels", ["doc_id", "quality"]).filter(
        f"NOT {is_held_out}"
    )
    scored_df = score_quality(
        docs,
        fit_quality_model(
            docs, select_columns(labels_df, "doc_id", label="quality"), ["n_chars"]
        ),
    )
    prediction_expr = f"int(score >= {literal(cutoff)}) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", prediction_expr
    )


def exact_dedup(spark: SparkSession, sources: Sources) -> DataFrame:
    """Map each document to the first one with identical text after whitespace normalization."""
    return find_exact_duplicates(_read_documents(spark, sources))


def packed_pieces(
    spark: SparkSession, sources: Sources, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    pieces_df = pack_sequences(
        _read_documents(spark, sources),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
    )
    return with_checksum(pieces_df).drop("ids")


def with_checksum(pieces_df: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces so that consumers can verify the token ids."""
    placement_cols = ["doc_tokens", "sequence_id", "offset", "curve_key"]
    return pieces_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *placement_cols, "ids"
    )


def nbest_segmentations(
    spark: SparkSession, sources: Sources, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's four best subword segmentations, and check that its token ids decode back to its text."""
    encoded_df = encode_nbest(
        _read_documents(spark, sources),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return select_columns(
        encoded_df,
        "doc_id",
        "ids",
        "score",
        "runners_up",
        "round_trip",
        n_tokens="bigint(size(ids))",
    )


def near_duplicates(spark: SparkSession, sources: Sources) -> DataFrame:
    """Map each document to the first in its near-duplicate cluster (Jaccard similarity >= 0.9 on three-word shingles)."""
    grouped_df = group_similar_documents(
        _read_documents(spark, sources), width=3, threshold=0.9
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")
