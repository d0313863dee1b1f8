"""Test line, document and passage deduplication against brute-force pairwise comparison."""

from itertools import groupby

import numpy as np
import pytest

from shelfrank.llm.jaccard_join import choose_size_boundary, group_similar_documents
from shelfrank.llm.line_dedup import remove_similar_lines
from shelfrank.llm.substring_dedup import (
    band_keys,
    remove_repeated_passages,
    tune_bands,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    find_component_roots,
    create_documents_df,
    collect_in_input_order,
    build_shingle_set,
    find_similar_pairs,
    add_null_and_duplicate_ids,
    split_words,
)


def test_line_is_removed_iff_similar_to_earlier_line(spark, task_limits):
    generator = TextGenerator(1)
    lines = generator.families(
        [1, 3, 4, 5, 9, 10, 20, 45, 90, 300, 700], 14, lambda length: 1 + length // 5
    )
    lines += generator.families([25], 120, lambda length: 5) + [
        TextGenerator(seed % 2, 12).line(9 + seed) for seed in range(30)
    ]
    lines = generator.random.sample(lines + ["", " \t"] * 5, len(lines) + 10)
    long_line = generator.line(20_000)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    texts += [
        "p q r s\nS r q p t\np q r u v",
        long_line,
        generator.edited(long_line, 50),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts, ids = add_null_and_duplicate_ids(texts)

    lines_by_doc = [(text or "").split("\n") for text in texts[:-1]]
    indexed_lines = [
        (row_idx, line_idx, line)
        for row_idx, doc_lines in enumerate(lines_by_doc)
        for line_idx, line in enumerate(doc_lines)
    ]
    expected_removed = {
        indexed_lines[j][:2]
        for _, j in find_similar_pairs(
            [build_shingle_set(line, 1) for *_, line in indexed_lines], 0.8
        )
    }
    *rows, duplicate_row = collect_in_input_order(
        remove_similar_lines(create_documents_df(spark, texts, ids))
    )
    assert {
        (row_idx, line_idx)
        for row_idx, row in enumerate(rows)
        for line_idx in row["removed_lines"]
    } == expected_removed
    assert 100 < len(expected_removed) < len(indexed_lines) - 100
    for row_idx, (text, row) in enumerate(zip(texts, rows)):
        remaining_lines = [
            line
            for line_idx, line in enumerate((text or "").split("\n"))
            if (row_idx, line_idx) not in expected_removed
        ]
        assert row["text"] == (text and "\n".join(remaining_lines))
    assert duplicate_row["text"] == rows[0]["text"]


def test_line_dedup_keeps_first_occurrences_in_large_repetitive_document(spark):
    lines = [f"line{line_idx}" for line_idx in range(20_000)]
    [row] = collect_in_input_order(
        remove_similar_lines(
            create_documents_df(spark, ["\n".join(lines * 5 + ["end"] * 100_000)])
        )
    )
    assert row["text"] == "\n".join([*lines, "end"])


def test_distinguishes_different_texts_with_same_id(spark):
    generator = TextGenerator(12)
    common_prefix = generator.line(200)
    docs_df = create_documents_df(
        spark,
        [
            f"{common_prefix} one",
            f"{common_prefix} two",
            generator.line(80),
            generator.line(80),
        ],
        [7, 7, None, None],
    )
    rows = collect_in_input_order(group_similar_documents(docs_df))
    assert [row["component_id"] for row in rows] == [7, 7, None, None]
    assert rows[0]["kept"] != rows[1]["kept"] and rows[2]["kept"] and rows[3]["kept"]


def build_near_duplicate_corpus():
    generator = TextGenerator(2)
    texts = generator.families(
        [12, 21, 22, 30, 39, 40, 41, 44, 80, 200, 900],
        10,
        lambda length: 1 + length // 40,
    )
    texts += generator.families([120], 100, lambda length: 3)
    edit_chain = [generator.line(150)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    long_text = generator.line(30_000)
    pair_at_threshold = ["a b c d e f g h i j k", "A b c\td e f g h i j k l"]
    texts += [*edit_chain[::2], *edit_chain[1::2], *pair_at_threshold]
    return add_null_and_duplicate_ids(
        [*texts, long_text, long_text + " end", *EDGE_CASE_TEXTS * 2]
    )


def assert_components_match_reference(spark, width, threshold, boundary):
    texts, ids = build_near_duplicate_corpus()
    shingle_sets = [build_shingle_set(text, width) for text in texts]
    roots = find_component_roots(
        len(texts), find_similar_pairs(shingle_sets, threshold)
    )
    rows = collect_in_input_order(
        group_similar_documents(
            create_documents_df(spark, texts, ids), width, threshold, boundary
        )
    )
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == [ids[root] for root in roots]
    assert [row["kept"] for row in rows] == [
        ids[root] == doc_id for root, doc_id in zip(roots, ids)
    ]
    assert 30 < len(set(roots)) < len(texts) - 100


def test_components_match_brute_force(spark, task_limits):
    assert_components_match_reference(spark, 3, 0.9, boundary=40)


def test_components_match_brute_force_with_cost_based_boundary(spark):
    assert_components_match_reference(spark, 5, 0.8, boundary=None)


@pytest.mark.parametrize("boundary", [None, 40])
def test_heavily_duplicated_single_shingle_texts_each_form_one_component(
    spark, boundary
):
    generator = TextGenerator(4, vocabulary=12)
    frequent_texts = ["page not found", "ha ha ha ha ha"]
    base_texts = [
        *frequent_texts,
        "Ha ha ha",
        "gone",
        *(generator.line(5) for _ in range(600)),
    ]
    roots = find_component_roots(
        len(base_texts),
        find_similar_pairs([build_shingle_set(text, 3) for text in base_texts], 0.9),
    )
    texts = base_texts + frequent_texts * 7000
    roots = roots + roots[:2] * 7000
    rows = collect_in_input_order(
        group_similar_documents(create_documents_df(spark, texts), 3, 0.9, boundary)
    )
    assert {row["doc_id"] for row in rows if row["kept"]} == set(roots)
    assert [row["component_id"] for row in rows] == roots


def test_size_boundary_is_break_even_point_of_subset_enumeration():
    assert (
        choose_size_boundary(
            [(5, 1, 50), (10, 4, 50), (20, 30, 40), (40, 500, 10), (80, 900, 10)], 0.9
        )
        == 21
    )
    assert (
        choose_size_boundary([(5, 9, 1), (10, 40, 2)], 0.9)
        == choose_size_boundary([], 0.9)
        == 0
    )


def repeated_lines(texts):
    """Yield the row, line index, word positions and first occurrence of each line removed by paragraph deduplication."""
    paragraphs, lines = [], []
    for row_idx, text in enumerate(texts):
        words = split_words(text)
        doc_lines = []
        position = 0
        for line_idx, line in enumerate((text or "").split("\n")):
            length = len(split_words(line))
            doc_lines += [(row_idx, line_idx, range(position, position + length))] * (
                length > 0
            )
            position += length
        lines += doc_lines
        for is_short, (*run,) in groupby(doc_lines, key=lambda line: len(line[2]) < 50):
            for paragraph in [run] * (
                is_short and sum(len(line[2]) for line in run) >= 50
            ) + [[line] for line in run]:
                kind = "run" if len(paragraph) > 1 else "short" if is_short else "long"
                paragraphs.append(
                    (
                        paragraph,
                        kind,
                        build_shingle_set(
                            " ".join(
                                words[paragraph[0][2].start : paragraph[-1][2].stop]
                            ),
                            5,
                        ),
                    )
                )
    paragraph_lines, kinds, shingle_sets = zip(*paragraphs)
    pairs = [
        (i, j)
        for i, j in find_similar_pairs(shingle_sets, 0.8)
        if {kinds[i], kinds[j]} != {"run", "short"}
    ]
    first_occurrences, seen_by_root = {}, {}
    for paragraph, root in zip(
        paragraph_lines, find_component_roots(len(paragraphs), pairs)
    ):
        if any(
            paragraph[0] not in previous
            for previous in seen_by_root.setdefault(root, [])
        ):
            first_occurrences |= dict.fromkeys(paragraph, paragraph_lines[root][0][:2])
        seen_by_root[root].append(paragraph)
    for (_, is_duplicate), (*span_lines,) in groupby(
        lines, key=lambda line: (line[0], line in first_occurrences)
    ):
        if is_duplicate and sum(len(line[2]) for line in span_lines) >= 50:
            yield from ((*line, *first_occurrences[line]) for line in span_lines)


def test_removes_near_duplicate_short_lines_totalling_at_least_50_words(spark):
    def build_text(prefix, line_lengths, edited_positions=()):
        words = (
            f"{prefix}{position}{'x' * (position in edited_positions)}"
            for position in range(sum(line_lengths))
        )
        return "\n".join(
            " ".join(next(words) for _ in range(length)) for length in line_lengths
        )

    before = build_text("before", [30])
    after = build_text("after", [30])
    unchanged_texts = [
        build_text("a", [25, 48, 2, 21]),
        build_text("b", [25, 25]),
        build_text("c", [90]),
        build_text("d", [25, 24]),
    ]
    unchanged_texts += [
        f"{build_text('e', [30])}\n{unchanged_texts[3]}",
        unchanged_texts[3],
        build_text("f", [49]),
        build_text("f", [49, 3]),
    ]
    cases = [(text, text) for text in unchanged_texts] + [
        (build_text("a", [25, 48, 2, 21], edited_positions=[25, 46]), ""),
        (
            f"{before}\n{build_text('b', [25, 0, 25], edited_positions=[24, 49])}\n{after}",
            f"{before}\n{after}",
        ),
        (build_text("c", [9] * 10, edited_positions=[45]), ""),
        (f"{unchanged_texts[2]}\n{build_text('g', [48, 4])}", build_text("g", [48, 4])),
        (build_text("g", [52], edited_positions=[49]), ""),
    ]
    texts, expected = zip(*cases)
    rows = collect_in_input_order(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [row["text"] for row in rows] == list(expected)
    assert [tuple(line.values()) for line in rows[9]["removed_paragraphs"]] == [
        (1, 1, 0),
        (3, 1, 1),
    ]


def test_removes_only_repeated_paragraphs_and_passages(spark, task_limits):
    generator = TextGenerator(3)
    paragraphs = generator.families(
        [49, 50, 60, 110, 300], 8, lambda length: length // 50
    )
    paragraphs += generator.families([130], 40, lambda length: 2)
    texts = [
        f"{generator.line(8)}\n{first}\n{second}"
        for first, second in zip(paragraphs[::2], paragraphs[1::2])
    ]
    for passage in (generator.line(length).split() for length in (49, 50, 51, 75, 140)):
        for start, stop in [(0, 30), (0, None), (0, None), (10, None), (0, 60)]:
            excerpt = " ".join(passage[start:stop]).replace(" ", "\n", start)
            texts.append(f"{generator.line(70)} {excerpt} {generator.line(90)}")
    long_text = generator.line(20_000)
    texts += ["ha " * 51, "tick tock " * 60]
    texts, ids = add_null_and_duplicate_ids(
        [*texts, long_text, long_text[5000:].upper(), *EDGE_CASE_TEXTS * 2]
    )

    seen_windows = set()
    removed_positions_by_doc = [set() for _ in texts]
    for row_idx, text in enumerate(texts[:-1]):
        words = split_words(text, lower=True)
        for start in range(len(words) - 49):
            window = " ".join(words[start : start + 50])
            removed_positions_by_doc[row_idx].update(
                range(start, start + 50) if window in seen_windows else ()
            )
            seen_windows.add(window)
    removed_paragraphs_by_doc = [[] for _ in texts]
    for row_idx, line_idx, positions, first_row_idx, first_line_idx in repeated_lines(
        texts[:-1]
    ):
        removed_positions_by_doc[row_idx].update(positions)
        removed_paragraphs_by_doc[row_idx].append(
            {
                "line": line_idx,
                "first_doc_id": ids[first_row_idx],
                "first_line": first_line_idx,
            }
        )

    *rows, duplicate_row = collect_in_input_order(
        remove_repeated_passages(create_documents_df(spark, texts, ids))
    )
    for text, removed_positions, removed_paragraphs, row in zip(
        texts, removed_positions_by_doc, removed_paragraphs_by_doc, rows
    ):
        assert split_words(row["text"]) == [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        assert (row["n_removed_words"], row["removed_paragraphs"]) == (
            len(removed_positions),
            removed_paragraphs,
        )
        remaining_bytes = bytearray((text or "").encode())
        for span in reversed(row["removed_spans"]):
            del remaining_bytes[span["start"] : span["end"]]
        assert row["text"] == (remaining_bytes.decode() if removed_positions else text)
    assert duplicate_row["text"] == rows[0]["text"]


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.999), (0.9, 0.99), (0.6, 0.95)])
def test_tune_bands_maximises_rows_per_band_for_target_recall(threshold, recall):
    num_bands, rows_per_band = tune_bands(threshold, recall, 64)
    assert (
        num_bands * rows_per_band <= 64
        and 1 - (1 - threshold**rows_per_band) ** num_bands >= recall
    )
    assert (
        1 - (1 - threshold ** (rows_per_band + 1)) ** (64 // (rows_per_band + 1))
        < recall
    )


def test_lsh_collision_rate_at_threshold_meets_target_recall():
    unions = np.random.default_rng(0).integers(0, 2**62, (20_000, 50))
    left_keys, right_keys = (
        band_keys(
            sets.ravel(), np.arange(0, sets.size + 1, 45), *tune_bands(0.8, 0.999, 64)
        )
        for sets in (unions[:, :45], unions[:, 5:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.9985


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="cannot give a recall"):
        tune_bands(0.6, 0.999, 4)
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(create_documents_df(spark, ["a"]), threshold=0.3)
