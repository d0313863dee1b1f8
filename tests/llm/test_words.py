"""Test the vectorised batch helpers against pure-Python reference implementations."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.arrays import union_pairs, rebatch_by_group
from shelfrank.llm.statistics import count
from shelfrank.llm.words import TokenizedTexts, iter_chunks, shingles
from tests.llm.corpora import find_component_roots, split_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "abcdefgh",
    "#",
    "\x00",
    " ",
    "\x1c",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "a b c ",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = TokenizedTexts(
        pa.array(["unused", *texts], pa.string())[1:], lower=True
    )
    hashes, offsets = shingles(tokenized.hashes, tokenized.bounds, width)
    expected = []
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        words = split_words(text, lower=True)
        assert stop - start == max(len(words) - width + 1, bool(words))
        expected += [
            tuple(words[position : position + width])
            for position in range(stop - start)
        ]
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_text_statistics_match_reference(texts):
    counts = count(TokenizedTexts(pa.array(texts, pa.string())))
    for row_idx, text in enumerate(texts):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        assert counts["n_words"][row_idx] == len(words)
        assert counts["word_chars"][row_idx] == sum(map(len, words))
        assert counts["n_symbols"][row_idx] == len(re.findall("[#*$%&|<>]", text or ""))
        assert counts["n_dup_lines"][row_idx] == len(lines) - len(set(lines))
        assert counts["n_repeat_words"][row_idx] == len(repeated_positions)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_pairs_finds_connected_components(pairs):
    roots = np.arange(20)
    union_pairs(roots, *np.array(pairs, int).reshape(-1, 2).T)
    assert roots.tolist() == find_component_roots(20, pairs)


def test_chunking_and_rebatching_do_not_split_texts_or_groups():
    texts = ["x" * 30, None, "ab", "cd", "", "efg"]
    chunks = iter_chunks([pa.array(texts), pa.array([], pa.string())], 4)
    assert [chunk.to_pylist() for chunk in chunks] == [texts[:1], texts[1:3], texts[3:]]
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    rebatched = rebatch_by_group(batches, "key")
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatched
        for start, stop in pairwise(offsets)
    ]
    assert groups == [[1, 1, 1], [2, 2, 2], [3], [4]]
