"""Exact deduplication by a binomial tree merge of sorted digest runs, using only built-in Spark functions.

Each partition starts as one run with one entry per distinct text. In round r, runs whose ids differ only in
digit r (base ``fan_in``) are merged into the one with the lowest id. Every run is hash-partitioned across all
tasks by digest, so even the final run stays distributed. Duplicates collapse in the first merge that contains
them, so after the initial aggregation no task sees more than ``fan_in`` entries for the same text.

Entries with equal digests are merged only if their texts are also equal. To avoid shuffling the whole corpus at
each level, an entry includes its text only if another row has the same digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.llm.corpus import DOCUMENT_KEY_EXPRS, checkpoint
from shelfrank.operators.columns import aggregate, select_columns
from shelfrank.operators.joins import join_lookup
from shelfrank.storage.scratch import unstage

NORMALISED_TEXT = r"regexp_replace(nvl(text, ''), '[\\x20\\x09-\\x0D]+', ' ')"

# Runs are sorted by the short digest; the other two keys are compared only to break ties.
_DEDUP_KEYS = ["digest", "sha256", "witness"]


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, digest_bits: int = 64, compare_texts: bool = True
) -> DataFrame:
    """Group texts that are identical after collapsing consecutive ASCII whitespace to a single space.

    Return one row per input row with ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept`` and ``text_sha256``. ``fan_in`` runs are merged at a time; 2 gives the classic binomial tree.
    Set ``compare_texts`` to False to rely on SHA-256 equality, which avoids shuffling any text.

    Null text is treated as empty, and text is never truncated. Null ids sort last.
    Exactly one row per group is kept, even with duplicate ids or duplicate rows. Other columns are not
    read, and empty input produces empty output.
    """
    if fan_in < 2 or not 1 <= digest_bits <= 64:
        raise ValueError(
            "at least two runs must be merged at a time, and a digest has 1 to 64 bits"
        )
    digest_expr = f"shiftright(xxhash64({{}}), {64 - digest_bits})".format
    texts_df = select_columns(docs, "doc_id", "text", id=DOCUMENT_KEY_EXPRS["doc_id"])
    if compare_texts:
        texts_df = texts_df.join(
            _ids_with_duplicate_digests(
                select_columns(texts_df, "id", digest=digest_expr(NORMALISED_TEXT))
            ),
            "id",
            "left",
        )
    entries_df = checkpoint(
        select_columns(
            select_columns(
                texts_df,
                "doc_id",
                normal=NORMALISED_TEXT,
                shared="shared" if compare_texts else "false",
            ),
            owner="struct(doc_id IS NULL AS unnamed, doc_id, monotonically_increasing_id() AS serial)",
            run="bigint(spark_partition_id())",
            digest=digest_expr("normal"),
            sha256="unhex(sha2(normal, 256))",
            witness="if(shared, normal, '')",
        )
    )
    merged_df = _merge_tree_level(entries_df, "run", "1L")
    max_run_id = aggregate(entries_df, [], {"last": "nvl(max(run), 0)"}).first().last
    while max_run_id:
        merged_df = _merge_tree_level(merged_df, f"run DIV {fan_in}", "group_size")
        max_run_id = max_run_id // fan_in

    duplicate_groups_df = checkpoint(
        select_columns(
            merged_df.filter("group_size > 1"),
            *_DEDUP_KEYS,
            "group_size",
            keeper="owner",
        )
    )
    return select_columns(
        join_lookup(entries_df, duplicate_groups_df, _DEDUP_KEYS),
        doc_id="owner.doc_id",
        keep_id="nvl(keeper, owner).doc_id",
        group_size="nvl(group_size, 1L)",
        kept="nvl(keeper.serial = owner.serial, true)",
        text_sha256="lower(hex(sha256))",
    )


def _ids_with_duplicate_digests(digests_df: DataFrame) -> DataFrame:
    digests_df = checkpoint(digests_df)
    duplicates_df = (
        aggregate(digests_df, ["digest"], {"rows": "count(*)"})
        .filter("rows > 1")
        .select("digest")
    )
    ids_df = checkpoint(
        select_columns(
            join_lookup(digests_df, duplicates_df, ["digest"], "left_semi"),
            "id",
            shared="true",
        ).distinct()
    )
    unstage(digests_df)
    return ids_df


def _merge_tree_level(
    entries_df: DataFrame, target_run_expr: str, count_expr: str
) -> DataFrame:
    """Merge one level of the tree. Taking the minimum of a struct makes Spark use a sort-based aggregation."""
    reassigned_df = select_columns(
        entries_df, *_DEDUP_KEYS, "owner", run=target_run_expr, group_size=count_expr
    )
    return aggregate(
        reassigned_df,
        ["run", *_DEDUP_KEYS],
        {"owner": "min(owner)", "group_size": "sum(group_size)"},
    )
