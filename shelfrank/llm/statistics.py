"""Word, line and character counts used by the quality rules and the quality classifier."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.arrays import splitmix64, segment_ids, reduce_segments
from shelfrank.llm.words import (
    TokenizedTexts,
    iter_chunks,
    window_hashes,
    window_starts,
)

REPEAT_NGRAM_SIZE = 3

# The bytes matched by each character count. A UTF-8 code point has exactly one byte outside 0x80..0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes({*range(0x80), *range(0xC0, 0x100)} - set(b" \t\n\v\f\r")),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
COUNT_FIELDS = ("n_words", "n_repeat_words", "n_lines", "n_dup_lines", *_BYTE_CLASSES)


def text_counts(text: Column) -> Column:
    """Return a struct of the :data:`COUNT_FIELDS` for a text. All counts are 0 for null input."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches):
            yield pa.StructArray.from_arrays(
                list(count(TokenizedTexts(texts)).values()), COUNT_FIELDS
            )

    return compute_counts(text.cast("string"))


def count(tokens: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNT_FIELDS` for each text.

    ``n_lines`` counts the non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    """
    data = tokens.data.tobytes()
    byte_offsets = tokens.text_bounds.tolist()
    per_text = np.array(
        [
            _line_and_character_counts(data[start:stop])
            for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]
    )
    return dict(
        zip(
            COUNT_FIELDS,
            [np.diff(tokens.bounds), _count_repeated_words(tokens), *per_text.T.copy()],
        )
    )


def _line_and_character_counts(text: bytes) -> list[int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = [
        len(text) - len(text.translate(None, byte_class))
        for byte_class in _BYTE_CLASSES.values()
    ]
    return [len(lines), len(lines) - len(set(lines)), *char_counts]


def _count_repeated_words(tokens: TokenizedTexts) -> np.ndarray:
    starts, offsets = window_starts(tokens.bounds, REPEAT_NGRAM_SIZE)
    ngram_hashes = (
        window_hashes(tokens.hashes, REPEAT_NGRAM_SIZE)[starts]
        + splitmix64(np.arange(len(offsets)))[segment_ids(offsets)]
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(tokens.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return reduce_segments(np.add, is_repeated, tokens.bounds, np.int64)
