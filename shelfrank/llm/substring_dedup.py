"""Remove duplicate passages from documents using paragraph-level MinHash LSH.

A paragraph is either a line of any length or a maximal run of short lines, since a single changed word can
push a short line below the similarity threshold. MinHash signatures are split into bands tuned for a target
recall, and paragraphs that collide in a band are verified by exact Jaccard similarity. In each connected
component of similar paragraphs, all but the first are duplicates. Adjacent duplicates are removed if their
combined length reaches the minimum passage length.

Paragraph matching misses passages that are embedded in a long paragraph or span several short ones, so the
same technique is also applied to a paragraph-sized sliding window. That pass only looks for exact matches,
so a single one-row band is enough, and its value changes only about every dozen words. Only windows that
collide in that band are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    to_binary,
    from_binary,
    splitmix64,
    segment_ids,
    reduce_segments,
    runs,
)
from shelfrank.llm.corpus import (
    LINE_BITS,
    LINE_NUMBER,
    DOCUMENT_PART,
    checkpoint,
    extend,
    unique_column_name,
    join_results,
    select_keyed_texts,
)
from shelfrank.llm.similarity.candidates import postings
from shelfrank.llm.similarity.join import (
    UNIT_KEYS,
    component_classes,
    components,
    find_similarity_edges,
    expand_to_duplicates,
)
from shelfrank.llm.similarity.sets import SimilarityConfig, build_distinct_sets
from shelfrank.llm.words import (
    TokenizedTexts,
    iter_chunks,
    window_hashes,
    window_starts,
)
from shelfrank.operators.columns import aggregate, union_by_name, select_columns
from shelfrank.operators.joins import join_lookup
from shelfrank.storage.scratch import unstage

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_LINES_TYPE = "array<struct<line: int, first_doc_id: long, first_line: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    num_hashes: int = 64,
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping the first by ``doc_id`` and position.

    Every line is a paragraph, as is each maximal run of lines under ``min_words`` words that totals at least
    ``min_words``. A paragraph is a duplicate if its set of ``width``-word shingles is connected to an earlier
    paragraph's through Jaccard similarities of at least ``threshold``; runs are not compared with individual
    short lines. Duplicates are removed when they reach ``min_words`` words, alone or with adjacent duplicates.
    A pair exactly at the threshold is detected with probability ``recall``, using at most ``num_hashes`` MinHash
    values. Verbatim duplicate passages are always removed, regardless of paragraph boundaries. Words are
    compared by hash after ASCII lowercasing.

    Returns all input rows with the deduplicated ``text``; ``n_removed_words``; ``removed_spans``, as UTF-8 byte
    offsets into the original; and ``removed_paragraphs``, which lists each removed line with the start of the
    first paragraph in its component.

    Null, empty and short texts are unchanged, long texts are never truncated, and a text with all its words
    removed becomes blank. Null ids sort last, different texts with the same id are ordered by position and
    checksum, and duplicate rows count as one document and get the same result. Other columns pass through,
    and empty input yields empty output.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    lsh_params = tune_bands(threshold, recall, num_hashes)
    config = SimilarityConfig(width, threshold, by_line=True, passage_words=min_words)
    paragraphs = _find_duplicate_paragraphs(docs, config, *lsh_params)
    joined_df, duplicates = join_results(
        docs,
        paragraphs.join(_find_duplicate_windows(docs, min_words), UNIT_KEYS, "full"),
    )

    @F.arrow_udf(
        f"text string, words long, spans array<struct<start: long, end: long>>, lines {_LINES_TYPE}"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            pa.record_batch(list(batch), ["text", "paragraphs", "windows"])
            for batch in batches
        ):
            yield _remove_spans(chunk, min_words)

    result_col = unique_column_name(joined_df, "cut")
    joined_df = joined_df.withColumn(
        result_col,
        remove_spans_udf(
            F.col("text").cast("string"), duplicates.paragraphs, duplicates.windows
        ),
    )
    output_columns = {
        "text": F.col(result_col).text,
        "n_removed_words": F.col(result_col).words,
        "removed_spans": F.col(result_col).spans,
        "removed_paragraphs": F.col(result_col).lines,
    }
    return extend(docs, output_columns, joined_df)


def tune_bands(threshold: float, recall: float, num_hashes: int) -> tuple[int, int]:
    """Return the most selective LSH ``(num_bands, rows_per_band)`` that reaches the target recall."""
    if not (0 < recall < 1 and 0 < threshold <= 1):
        raise ValueError(
            "the recall must lie between 0 and 1, and the threshold must be above 0 and at most 1"
        )
    for rows_per_band in range(num_hashes, 0, -1):
        for num_bands in range(1, num_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{num_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
    )


def band_keys(
    elements: np.ndarray, bounds: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Hash each LSH band of each set's MinHash signature."""
    multipliers = (
        splitmix64(np.arange(num_bands * rows_per_band))
        .astype(np.uint32)
        .reshape(num_bands, rows_per_band)
        | 1
    )
    element_hashes = splitmix64(elements).astype(np.uint32)
    keys = np.tile(splitmix64(np.arange(num_bands)), (len(bounds) - 1, 1))
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[:, band] = splitmix64(
            keys[:, band]
            + reduce_segments(np.minimum, element_hashes * multiplier, bounds)
        )
    return keys


def _find_duplicate_paragraphs(
    docs: DataFrame, config: SimilarityConfig, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return each document's ``paragraphs`` that are not the first in their connected component."""

    def compute_band_keys(
        elements: np.ndarray, bounds: np.ndarray
    ) -> dict[str, pa.Array]:
        return {
            "keys": to_binary(
                band_keys(elements, bounds, num_bands, rows_per_band).ravel(),
                np.arange(len(bounds)) * num_bands,
            )
        }

    def iter_band_postings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        keys, bounds = from_binary(batch["keys"], np.uint64)
        yield postings(batch, segment_ids(bounds), keys)

    sets = build_distinct_sets(docs, config, compute_band_keys, "keys binary")
    edges = find_similarity_edges(
        docs, sets, config, iter_band_postings, component_classes
    )
    root_exprs = f"root_id AS first_doc_id, int(shiftright(root_part, {LINE_BITS})) AS first_number"
    same_text_expr = f"root_id = doc_id AND (root_part ^ part) & {2**LINE_BITS - 1}L = 0 AS same_text"
    paragraph_expr = f"struct({LINE_NUMBER} AS number, {root_exprs}, {same_text_expr})"
    members = expand_to_duplicates(components(edges), sets)
    duplicates = select_columns(
        members, "doc_id", part=DOCUMENT_PART, paragraph=paragraph_expr
    )
    return aggregate(
        duplicates, UNIT_KEYS, {"paragraphs": "sort_array(collect_set(paragraph))"}
    )


def _find_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each document's ``windows`` of ``window_size`` words that exactly match an earlier window.

    Each entry covers ``count`` consecutive windows starting at word ``first``. Consecutive windows with the
    same band hash form a span, whose ``part`` encodes its word position. Identical spans are deduplicated as
    a whole. Only the first occurrence of each distinct span is exploded into individual windows, and only
    if a different span shares its band hash.
    """
    schema = "doc_id long, part long, band long, content long, count long"

    def build_span_batch(
        keys: pa.RecordBatch, first_word: np.ndarray, *values: np.ndarray
    ) -> pa.RecordBatch:
        part = keys["part"].to_numpy() + (first_word << LINE_BITS)
        columns = [keys["doc_id"], part, *(column.view(np.int64) for column in values)]
        return pa.record_batch(columns, [*UNIT_KEYS, "band", "content", "count"])

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], lower=True)
            starts, bounds = window_starts(words.bounds, window_size)
            band, min_changed = (
                values[starts] for values in _sliding_minhash(words.hashes, window_size)
            )
            text_idx = segment_ids(bounds)
            span_starts = np.flatnonzero(
                min_changed | (starts == words.bounds[text_idx])
            )
            span_bounds = np.append(span_starts, len(starts))
            text_idx = text_idx[span_starts]
            content_hash = reduce_segments(
                np.add,
                splitmix64(window_hashes(words.hashes, window_size)[starts]),
                span_bounds,
            )
            first_word = starts[span_starts] - words.bounds[text_idx]
            yield build_span_batch(
                chunk.select(UNIT_KEYS).take(text_idx),
                first_word,
                band[span_starts],
                content_hash,
                np.diff(span_bounds),
            )

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, spans = TokenizedTexts(chunk["text"], lower=True), chunk["stretches"]
            band, first_word, count = (
                field.to_numpy() for field in spans.flatten().flatten()
            )
            text_idx = np.repeat(spans.value_parent_indices().to_numpy(), count)
            first_word = runs(first_word, count)
            content_hash = window_hashes(words.hashes, window_size)[
                words.bounds[text_idx] + first_word
            ]
            yield build_span_batch(
                chunk.select(UNIT_KEYS).take(text_idx),
                first_word,
                np.repeat(band, count),
                content_hash,
                np.ones_like(first_word),
            )

    def collect_by_document(df: DataFrame, output_col: str, fields: str) -> DataFrame:
        with_positions = select_columns(
            df,
            "doc_id",
            "band",
            "count",
            part=DOCUMENT_PART,
            first=f"shiftright(part, {LINE_BITS})",
        )
        return aggregate(
            with_positions, UNIT_KEYS, {output_col: f"collect_set(struct({fields}))"}
        )

    texts = select_keyed_texts(docs)
    all_spans = checkpoint(texts.mapInArrow(extract_spans, schema))
    flagged_spans = checkpoint(
        _flag_duplicate_spans(checkpoint(_filter_band_collisions(all_spans)))
    )
    unstage(all_spans)
    candidate_spans = collect_by_document(
        _filter_band_collisions(flagged_spans.filter("NOT later")),
        "stretches",
        "band, first, count",
    )
    flagged_windows = _flag_duplicate_spans(
        checkpoint(
            texts.join(candidate_spans, UNIT_KEYS).mapInArrow(explode_windows, schema)
        )
    )
    return checkpoint(
        collect_by_document(
            union_by_name([flagged_spans, flagged_windows]).filter("later"),
            "windows",
            "first, count",
        )
    )


def _sliding_minhash(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's MinHash over half-window shingles, and a mask of where the minimizing shingle changes."""
    shingle_width = (window_size + 1) // 2
    shingle_hashes = splitmix64(window_hashes(hashes, shingle_width))
    min_hashes, covered = shingle_hashes, 1
    while step := min(covered, window_size - shingle_width + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    min_changed = np.ones(len(min_hashes), bool)
    min_changed[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
        shingle_hashes[: len(min_hashes)] == min_hashes
    )[:-1]
    return min_hashes, min_changed


def _filter_band_collisions(spans: DataFrame) -> DataFrame:
    colliding_bands = aggregate(spans, ["band"], {"stretches": "count(*)"}).filter(
        "stretches > 1"
    )
    return join_lookup(spans, colliding_bands.select("band"), ["band"], "left_semi")


def _flag_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Flag each span as ``later`` if an identical span precedes it."""
    first_occurrences = aggregate(
        spans, ["band", "content"], {"earliest": "min(struct(doc_id, part))"}
    )
    joined_df = join_lookup(spans, first_occurrences, ["band", "content"], "inner")
    return select_columns(
        joined_df, *UNIT_KEYS, "band", "count", later="struct(doc_id, part) != earliest"
    )


def _coverage_mask(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by any of the given ranges."""
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, starts + lengths, -1)
    return np.cumsum(deltas[:-1]) > 0


def _find_long_repeats(
    words: TokenizedTexts, paragraphs: pa.ListArray, min_words: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a word mask and per-text line lists for adjacent duplicates totaling at least ``min_words`` words."""
    starts, lengths, passages_by_text = words.passages(min_words)
    passage_number, root_doc_id, root_number, same_text = (
        field.to_numpy(False) for field in paragraphs.flatten().flatten()
    )
    text_offset = passages_by_text[paragraphs.value_parent_indices().to_numpy()]
    passage_idx = text_offset + passage_number
    root_idx = text_offset + root_number * same_text
    # A later text can put a run and its own lines in one component. The first such line is not a duplicate.
    within_root = np.flatnonzero(
        same_text & (starts[root_idx] + lengths[root_idx] > starts[passage_idx])
    )
    duplicates = np.delete(
        np.arange(len(passage_idx)),
        within_root[np.unique(root_idx[within_root], return_index=True)[1]],
    )

    line_bounds = np.append(starts[1::2], len(words.starts))
    lines_by_text = passages_by_text // 2
    line_counts = (
        np.searchsorted(line_bounds, (starts + lengths)[passage_idx[duplicates]])
        - passage_idx[duplicates] // 2
    )
    # A line sorts after its run, so the line's own match takes precedence.
    match_by_line = np.full(len(line_bounds) - 1, -1)
    np.maximum.at(
        match_by_line,
        runs(passage_idx[duplicates] // 2, line_counts),
        np.repeat(duplicates, line_counts),
    )
    line_idx = np.flatnonzero((match_by_line >= 0) & (lengths[1::2] > 0))
    text_idx = segment_ids(lines_by_text)[line_idx]
    word_counts = lengths[1::2][line_idx]
    # Duplicate lines in a text are adjacent if the same number of non-duplicate words precedes them.
    group_ids = np.unique(
        line_bounds[line_idx + 1] - np.cumsum(word_counts) + text_idx,
        return_inverse=True,
    )[1]
    is_long = np.bincount(group_ids, word_counts)[group_ids] >= min_words
    line_idx = line_idx[is_long]
    text_idx = text_idx[is_long]
    word_counts = word_counts[is_long]

    columns = [
        (line_idx - lines_by_text[text_idx]).astype(np.int32),
        root_doc_id[match_by_line[line_idx]],
        root_number[match_by_line[line_idx]] // 2,
    ]
    removed_lines = pa.StructArray.from_arrays(
        columns, ["line", "first_doc_id", "first_line"]
    )
    offsets = np.searchsorted(line_idx, lines_by_text).astype(np.int32)
    return _coverage_mask(
        words, line_bounds[line_idx], word_counts
    ), pa.ListArray.from_arrays(offsets, removed_lines)


def _remove_spans(chunk: pa.RecordBatch, min_words: int) -> pa.StructArray:
    """Remove long duplicate paragraphs and windows, keeping the adjacent whitespace on the side with a line break."""
    words = TokenizedTexts(chunk["text"])
    paragraph_mask, removed_lines = _find_long_repeats(
        words, chunk["paragraphs"], min_words
    )
    first_word, count = (
        field.to_numpy() for field in chunk["windows"].flatten().flatten()
    )
    first_word = (
        first_word + words.bounds[chunk["windows"].value_parent_indices().to_numpy()]
    )
    removed_mask = paragraph_mask | _coverage_mask(
        words, first_word, count + min_words - 1
    )
    removed_counts = reduce_segments(np.add, removed_mask, words.bounds, np.int64)

    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    spans = [[] for _ in removed_counts]
    for row in np.flatnonzero(removed_counts):
        word_slice = slice(*words.bounds[row : row + 2])
        text_offset = words.text_bounds[row]
        text = texts[row]
        starts = words.starts[word_slice] - text_offset
        ends = words.ends[word_slice] - text_offset
        fragments, cursor = [], 0
        for begin, stop in np.flatnonzero(
            np.diff(removed_mask[word_slice], prepend=False, append=False)
        ).reshape(-1, 2):
            left = ends[begin - 1] if begin else 0
            right = starts[stop] if stop < len(starts) else len(text)
            if begin and stop < len(starts):
                has_newline_after = b"\n" in text[ends[stop - 1] : right]
                left, right = (
                    (left, ends[stop - 1])
                    if has_newline_after
                    else (starts[begin], right)
                )
            fragments.append(text[cursor:left])
            spans[row].append((left, right))
            cursor = right
        texts[row] = b"".join([*fragments, text[cursor:]])
    columns = [
        pa.array(texts, pa.binary()).view(pa.string()),
        removed_counts,
        pa.array(spans, _SPANS_TYPE),
        removed_lines,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "words", "spans", "lines"])
