"""Test token counting, segmentation and packing against the tokenizer libraries and exhaustive search."""

import os
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import vocabularies
from shelfrank.llm.jobs import BYTE_LEVEL_TOKENIZER, PIECE_MODEL
from shelfrank.llm.packing import assemble_sequences, hilbert_index, pack_sequences
from shelfrank.llm.segmentation import (
    SCORE_UNIT,
    PieceTrie,
    decode,
    encode_nbest,
    explode_nbest,
)
from shelfrank.llm.token_counts import count_tokens, bpe_token_count
from shelfrank.llm.vocabularies import (
    ByteLevelVocabulary,
    BoundedCache,
    PieceVocabulary,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_in_input_order,
    add_null_and_duplicate_ids,
)

TEXT_FRAGMENTS = [
    *"aAeé1.' \n\t\x1c\x85  　漢😀▁",
    "  ",
    "the",
    "'s",
    "ing",
    "<|endoftext|>",
    "<s>",
    " " * 19,
]


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary(read_tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def byte_level():
    return ByteLevelVocabulary(read_tokenizer_file(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_buffer(read_tokenizer_file(BYTE_LEVEL_TOKENIZER))


def build_mixed_texts():
    generator = TextGenerator(4)
    fuzz_texts = [
        "".join(generator.random.choices(TEXT_FRAGMENTS, k=length % 25))
        for length in range(400)
    ]
    return [
        *(generator.line(length) for length in range(1, 40)),
        *fuzz_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_token_counts_match_sentencepiece(spark, pieces):
    texts, ids = add_null_and_duplicate_ids(
        [
            *build_mixed_texts(),
            TextGenerator(5).line(200_000),
            "ab" * 40_000,
            " " * 5000,
        ]
    )
    rows = collect_in_input_order(
        count_tokens(
            create_documents_df(spark, texts, ids), resolve_tokenizer_path(PIECE_MODEL)
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        len(pieces.processor.encode(text or "")) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    char_ranks = dict.fromkeys("abcd", 9)
    assert bpe_token_count("abcd", char_ranks | {"ab": 1, "cd": 2, "bc": 3}) == 2
    assert bpe_token_count("abcd", char_ranks | {"ab": 1, "cd": 2, "bc": 0}) == 3
    assert bpe_token_count("aaab", char_ranks | {"aa": 1, "ab": 2}) == 2
    assert bpe_token_count("a€", char_ranks) == 4


def test_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 200)
    cache = BoundedCache(
        lambda missing_keys: pa.array(
            [int(key) for key in missing_keys.to_pylist()], pa.int64()
        )
    )
    for numbers in np.random.default_rng(0).integers(0, 1000, (30, 20)).tolist():
        indices = cache.rows_of(
            pa.array([str(number) for number in numbers], pa.large_binary())
        )
        assert (
            cache.results.take(indices).to_pylist() == numbers
            and len(cache.results) <= 40
        )


def compute_nbest_scores(text, vocabulary, scores, n):
    """Return the top ``n`` segmentation scores using n-best Viterbi over the lattice of the whole text."""
    text = vocabulary.processor.normalize(text or "").replace("▁", " ")
    best_scores = [[0]]
    for end in range(1, len(text) + 1):
        token_ids = {
            start: vocabulary.ids.get(text[start:end], -1)
            for start in range(max(end - 16, 0), end)
        }
        edges = [
            (start, token_id)
            for start, token_id in token_ids.items()
            if token_id >= 0 or start == end - 1
        ]
        candidates = [
            score + scores[token_id]
            for start, token_id in edges
            for score in best_scores[start]
        ]
        best_scores.append(sorted(candidates, reverse=True)[:n])
    return [score * SCORE_UNIT for score in best_scores[-1]]


@pytest.mark.parametrize("n", [1, 6])
def test_nbest_segmentations_match_reference_and_round_trip(spark, pieces, n):
    texts = [*build_mixed_texts(), TextGenerator(6).line(3000), "ab" * 2000]
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    scores = PieceTrie(pieces).scores
    token_scores = scores.copy()
    token_scores[np.delete(pieces.byte_ids, range(0x80, 0xC0))] = scores[-1]
    encoded_df = encode_nbest(create_documents_df(spark, texts), model_path, n)
    paths_by_doc = defaultdict(list)
    for row in (
        decode(explode_nbest(encoded_df), model_path)
        .toArrow()
        .sort_by("rank")
        .to_pylist()
    ):
        paths_by_doc[row["doc_id"]].append(row)
        assert (
            row["text"]
            == pieces.processor.decode(row["ids"])
            == (texts[row["doc_id"]] or "").replace("▁", " ")
        )
        assert row["score"] == token_scores[row["ids"]].sum() * SCORE_UNIT
    for doc_id, (text, row) in enumerate(
        zip(texts, collect_in_input_order(encoded_df), strict=True)
    ):
        assert [path["score"] for path in paths_by_doc[doc_id]] == compute_nbest_scores(
            text, pieces, scores, n
        )
        assert len({tuple(path["ids"]) for path in paths_by_doc[doc_id]}) == len(
            paths_by_doc[doc_id]
        )
        assert row["round_trip"] == ("▁" not in (text or ""))


def test_decode_handles_null_special_and_invalid_ids(spark, pieces):
    word_ids = pieces.processor.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 99_999],
        [int(pieces.byte_ids[0xE2])],
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    texts = [
        row.text
        for row in decode(ids_df, resolve_tokenizer_path(PIECE_MODEL)).collect()
    ]
    assert texts == ["", "", "word", "word ⁇  ⁇ ", "�"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_byte_level_ids_match_tokenizers_library(byte_level, library, texts):
    cache = BoundedCache(byte_level.encode)
    segments, offsets = byte_level.stretches(pa.array(texts))
    indices = cache.rows_of(segments)
    actual = [
        cache.results.take(indices[start:stop]).flatten().to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encodes_very_long_whitespace_run(byte_level):
    segments, _ = byte_level.stretches(pa.array(["\n" * 1_200_000 + " a"]))
    assert len(byte_level.encode(segments).flatten()) == 600_001


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteLevelVocabulary(read_tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_packing_emits_each_token_once_in_hilbert_order(spark, library, configured):
    texts, ids = add_null_and_duplicate_ids(
        [*build_mixed_texts(), TextGenerator(7).line(20_000), *["the same again"] * 300]
    )
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    sort_keys = [("sequence_id", "ascending"), ("offset", "ascending")]
    packed_df = pack_sequences(
        create_documents_df(spark, texts, ids), tokenizer_path, length=100
    )
    table = packed_df.toArrow().sort_by(sort_keys)
    token_stream, documents = [], []
    for row in table.to_pylist():
        token_ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert divmod(len(token_stream), 100) == (row["sequence_id"], row["offset"])
        assert 0 < row["length"] == len(token_ids) <= 100 - row["offset"]
        documents += [(row["doc_id"], row["doc_tokens"], [])] * (row["start"] == 0)
        assert row["start"] == len(documents[-1][2])
        documents[-1][2].extend(token_ids)
        token_stream += token_ids
    expected_tokens = [
        [*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    assert sorted(documents, key=str) == sorted(
        zip(ids, map(len, expected_tokens), expected_tokens), key=str
    )
    assert table["curve_key"].to_pylist() == sorted(table["curve_key"].to_pylist())

    sequences = (
        assemble_sequences(packed_df, length=100).toArrow().sort_by("sequence_id")
    )
    padding = (
        0 if (len(token_stream) % 100).bit_count() == 1 else -len(token_stream) % 100
    )
    assert (
        np.frombuffer(b"".join(sequences["ids"].to_pylist()), "<u4").tolist()
        == token_stream + [0] * padding
    )
    with configured({"spark.sql.shuffle.partitions": "7"}):
        assert (
            pack_sequences(
                create_documents_df(spark, texts, ids, 1), tokenizer_path, length=100
            )
            .toArrow()
            .sort_by(sort_keys)
            == table
        )


def test_hilbert_order_clusters_documents_by_topic(spark):
    generators = [TextGenerator(seed, 40) for seed in range(8)]
    texts = [generators[doc_id % 8].line(300) for doc_id in range(400)]
    packed_df = pack_sequences(
        create_documents_df(spark, texts), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    ).filter("start = 0")
    topics = [
        doc_id % 8
        for *_, doc_id in sorted(
            packed_df.select("sequence_id", "offset", "doc_id").collect()
        )
    ]
    assert sum(left == right for left, right in pairwise(topics)) > 0.7 * len(topics)
