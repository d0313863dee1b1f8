"""Test sharding by histogram sort and exact deduplication by tree-merging digests."""

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import jobs, jobs_sql
from shelfrank.llm.exact_dedup import find_exact_duplicates
from shelfrank.llm.sharding import shard_by_bytes
from shelfrank.llm.splitters import compute_balanced_ranges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_in_input_order,
    add_null_and_duplicate_ids,
)


def test_ranges_are_refined_until_skewed_keys_balance_within_tolerance(spark):
    rng = np.random.default_rng(0)
    keys = np.concatenate(
        [rng.integers(0, 2**62, 3000), 2**40 + np.arange(7000), [0, 2**62 - 1]]
    )
    weights = rng.integers(1, 10, len(keys))
    ranges = compute_balanced_ranges(
        spark.createDataFrame(pa.table({"key": keys, "weight": weights})), 8, 0.002
    )
    assert ranges.rounds > 2
    assert ranges.weight_before.tolist() == [
        weights[keys < lower_bound].sum() for lower_bound in ranges.first_keys
    ]
    assert ranges.rows_before.tolist() == [
        (keys < lower_bound).sum() for lower_bound in ranges.first_keys
    ]
    assert ranges.weight_before == pytest.approx(
        np.arange(8) * weights.sum() / 8, abs=0.002 * weights.sum() / 8 + 1
    )


def collect_shards(rows):
    shards = defaultdict(list)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 16
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark, configured):
    generator = TextGenerator(10)
    texts, ids = add_null_and_duplicate_ids(
        [
            *(generator.line(1 + n % 30) for n in range(2000)),
            *[generator.line(20)] * 1000,
            *EDGE_CASE_TEXTS,
        ]
    )
    with configured({"spark.sql.shuffle.partitions": "9"}):
        rows = collect_in_input_order(
            shard_by_bytes(create_documents_df(spark, texts, ids), 5)
        )
        rerun_rows = collect_in_input_order(
            shard_by_bytes(create_documents_df(spark, texts, ids, partitions=1), 5)
        )
    # The first and last rows are the same document, so their slots may be assigned in either order.
    assert rows[1:-1] == rerun_rows[1:-1] and {rows[0]["slot"], rows[-1]["slot"]} == {
        rerun_rows[0]["slot"],
        rerun_rows[-1]["slot"],
    }
    shard_sizes = {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in collect_shards(rows).items()
    }
    assert sorted(shard_sizes) == list(range(5)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert [row["text"] for row in rows] == texts


def test_few_rows_with_oversized_document_leave_empty_shards(spark):
    rows = collect_in_input_order(
        shard_by_bytes(
            create_documents_df(
                spark, [None, "x" * 3_000_000, "b", "b"], [None, 1, 2, 2]
            ),
            6,
        )
    )
    assert (
        len(rows) == 4
        and set(collect_shards(rows)) <= set(range(6))
        and rows[2]["shard"] == rows[3]["shard"]
    )


@pytest.mark.parametrize(
    "options", [{"fan_in": 2}, {"digest_bits": 1}, {"compare_texts": False}]
)
def test_exact_dedup_keeps_smallest_id_despite_digest_collisions(spark, options):
    texts = [
        *(f"text{' ' * (1 + n % 3)}{n % 40}" for n in range(200)),
        *["hot"] * 100,
        " hot",
        "Hot",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts, ids = add_null_and_duplicate_ids(
        [
            *texts,
            "long " * 300_000 + "a",
            "long\n" * 300_000 + "a",
            "long " * 300_000 + "b",
        ]
    )
    ids_by_digest = defaultdict(list)
    for text, doc_id in zip(texts, ids):
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    expected = [
        (doc_id, group_ids[0], len(group_ids), not rank, digest)
        for digest, group_ids in ids_by_digest.items()
        for rank, doc_id in enumerate(group_ids)
    ]
    actual = find_exact_duplicates(
        create_documents_df(spark, texts, ids, partitions=7), **options
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_exact_dedup_matches_reference_sql(spark, small):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{small}/documents.parquet'"
    )
    expected = connection.execute(jobs_sql.EXACT_DEDUP_SQL).fetchall()
    assert sorted(map(tuple, jobs.exact_dedup(spark, small).collect())) == sorted(
        expected
    )
