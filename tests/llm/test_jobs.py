"""Test the jobs on the sample corpus, including determinism after shuffle output is lost."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfrank.llm import jobs
from shelfrank.llm.__main__ import main
from tests.helpers import CLUSTER_LIKE_CONF, assert_stable_after_shuffle_loss, column
from tests.llm.corpora import (
    find_component_roots,
    build_shingle_set,
    find_similar_pairs,
    split_words,
)


@pytest.fixture(scope="module")
def texts(small):
    documents = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def test_near_duplicates_match_brute_force(spark, small, texts):
    shingle_sets = [
        set(map(hash, build_shingle_set(text, 3))) for text in texts.values()
    ]
    ids = list(texts)
    roots = find_component_roots(
        len(shingle_sets), find_similar_pairs(shingle_sets, 0.9)
    )
    actual = column(jobs.near_duplicates(spark, small), "component_id", "doc_id")
    assert actual == {doc_id: ids[root] for doc_id, root in zip(ids, roots)}


def test_substring_dedup_removes_all_repeats_and_preserves_other_documents(
    spark, small, texts
):
    def find_docs_with_repeated_ngrams(corpus, length):
        doc_ids_by_ngram = defaultdict(list)
        for doc_id, text in corpus.items():
            words = split_words(text, lower=True)
            for start in range(len(words) - length + 1):
                doc_ids_by_ngram[hash(tuple(words[start : start + length]))].append(
                    doc_id
                )
        return {
            doc_id
            for doc_ids in doc_ids_by_ngram.values()
            if len(doc_ids) > 1
            for doc_id in doc_ids
        }

    deduplicated = column(jobs.substring_dedup(spark, small), "text", "doc_id")
    assert find_docs_with_repeated_ngrams(
        texts, 50
    ) and not find_docs_with_repeated_ngrams(deduplicated, 50)
    assert {
        doc_id for doc_id, text in texts.items() if deduplicated[doc_id] != text
    } <= find_docs_with_repeated_ngrams(texts, 25)


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, small, texts):
    rows = jobs.balanced_shards(spark, small).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 40] * 40, abs=max(row.size for row in rows)
    )


def test_cli_runs_job_and_saves_output(spark, tiny, tmp_path):
    main(["token_counts", "--data", tiny, "--save", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == spark.read.parquet(f"{tiny}/documents.parquet").count()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_outliers,
        jobs.line_dedup,
        jobs.substring_dedup,
        jobs.balanced_shards,
        jobs.exact_dedup,
        jobs.packed_pieces,
        jobs.near_duplicates,
    ],
)
def test_partitioning_is_deterministic_after_shuffle_loss(spark, tiny, configured, job):
    sources = {
        "documents": spark.read.parquet(f"{tiny}/documents.parquet").repartition(
            4, "doc_id"
        )
    }
    with configured(CLUSTER_LIKE_CONF):
        assert_stable_after_shuffle_loss(job(spark, sources))
