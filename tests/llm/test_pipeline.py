"""Test each stage of the corpus pipeline, and the jobs' handling of empty input."""

from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm import jobs
from shelfrank.llm.vocabularies import resolve_tokenizer_path
from shelfrank.storage.files import StoragePath
from shelfrank.storage.scratch import get_shared_folder
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
)


def test_pipeline_removes_defects_by_stage_and_packs_remaining_text(
    spark, tmp_path, monkeypatch
):
    generator = TextGenerator(11)
    clean_texts = ["\n".join(generator.line(40) for _ in range(4)) for _ in range(80)]
    unique_line, prefix, suffix = (generator.line(60) for _ in range(3))
    # These defects are synthetic.
    defective_texts = {
        80: generator.line(100).replace(" ", "### "),
        81: clean_texts[1],
        82: f"{unique_line}\n{clean_texts[2].splitlines()[0]} too",
        83: clean_texts[3].replace("\n", " "),
        84: f"{prefix} {' '.join(clean_texts[4].split()[10:70])} {suffix}",
    }
    texts = [*clean_texts, *defective_texts.values(), *EDGE_CASE_TEXTS, clean_texts[5]]
    ids = [*range(len(texts) - 1), None]
    docs_df = create_documents_df(
        spark,
        texts,
        ids,
        lang=["en"] * len(texts),
        source=[None] * len(texts),
        kept=["mine"] * len(texts),
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df.union(docs_df.filter("doc_id = 6")).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    stage_inputs = []

    def spy_on_stage(stage_fn):
        def wrapper(spark, input_df, sf_dir):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs.append(
                {row["doc_id"]: row for row in input_df.toArrow().to_pylist()}
            )
            return stage_fn(spark, input_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    scratch_dir = StoragePath(spark, get_shared_folder(spark))
    existing_paths = set(scratch_dir.matching("shelfrank-*"))
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).toArrow().sort_by("start").to_pylist()
    )
    assert len(set(scratch_dir.matching("shelfrank-*")) - existing_paths) == 1

    defective_ids_by_stage = [set(rows) ^ set(range(80)) for rows in stage_inputs[1:]]
    assert defective_ids_by_stage == [
        {81, 82, 83, 84, None},
        {82, 83, 84},
        {82, 84},
        {82, 84},
    ]
    expected = dict(enumerate(clean_texts)) | {
        82: unique_line,
        84: f"{prefix} {suffix}",
    }
    for doc_id, row in stage_inputs[-1].items():
        assert (row["text"], row["n_chars"], row["kept"]) == (
            expected[doc_id],
            len(expected[doc_id]),
            "mine",
        )
        assert all(row[name] == f"{name}{doc_id}" for name in CONFLICTING_COLUMNS)
    token_ids_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(jobs.BYTE_LEVEL_TOKENIZER).removeprefix("file://")
    )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "apply", [stage_fn for _, stage_fn in corpus_pipeline.STAGES[1:4]]
)
def test_dedup_stages_preserve_edge_case_rows(spark, apply):
    docs_df = create_documents_df(
        spark,
        EDGE_CASE_TEXTS,
        [None, *range(1, len(EDGE_CASE_TEXTS))],
        carried=EDGE_CASE_TEXTS,
        removed_lines=EDGE_CASE_TEXTS,
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(None).cast("long"))
    assert_same_rows(apply(spark, docs_df, ""), docs_df)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.balanced_shards,
        jobs.token_counts,
        jobs.quality_scores,
        jobs.exact_dedup,
        jobs.nbest_segmentations,
    ],
)
def test_empty_input_returns_empty_result(spark, tiny, job):
    sources = {
        name: spark.read.parquet(f"{tiny}/{name}.parquet").limit(0)
        for name in ("documents", "labels")
    }
    result_df = job(spark, sources)
    assert "doc_id" in result_df.columns and result_df.collect() == []
