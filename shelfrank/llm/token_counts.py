"""Count SentencePiece BPE tokens without materializing them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import reduce_segments
from shelfrank.llm.corpus import extend, configure_arrow_batch_size
from shelfrank.llm.vocabularies import (
    MEMO_CHUNK_BYTES,
    BoundedCache,
    PieceVocabulary,
    broadcast_file,
)
from shelfrank.llm.words import iter_chunks


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text excluding BOS and EOS tokens. Requires no shuffle.

    Null and empty texts have 0 tokens, and long texts are never truncated. Strings such as ``<s>`` are treated
    as plain text. Rows are processed independently, so null ids, ties and duplicates need no special handling.
    An existing ``n_tokens`` column is replaced, other columns pass through, and empty input yields empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    model = broadcast_file(docs.sparkSession, model_path)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PieceVocabulary(model.value)
        rank_by_id = np.unique(-vocabulary.scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[id_] for piece, id_ in vocabulary.ids.items()}
        cache = BoundedCache(
            lambda misses: pa.array(
                [bpe_token_count(text.decode(), ranks) for text in misses.to_pylist()],
                pa.int64(),
            )
        )
        for texts in iter_chunks(batches, MEMO_CHUNK_BYTES):
            segments, bounds = vocabulary.stretches(texts)
            indices = cache.rows_of(segments)
            yield pa.array(
                reduce_segments(np.add, cache.results.to_numpy()[indices], bounds)
            )

    return extend(docs, {"n_tokens": count_tokens_udf(F.col("text").cast("string"))})


def bpe_token_count(text: str, ranks: Mapping[str, int]) -> int:
    """Count the symbols left after repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Symbols are identified by start offset and stored in a doubly linked list. The heap holds candidate
    pairs that form a vocabulary piece; entries invalidated by an earlier merge are skipped when popped.
    An out-of-vocabulary character counts as one token per UTF-8 byte.
    """
    size, get_rank = len(text), ranks.get
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(text[left : left + 2])) is not None
    ]
    heapify(heap)
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 2))
    num_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if next_start[right] != end:
            continue
        next_start[left], next_start[right], prev_start[end] = end, size, left
        num_merges += 1
        if left and (rank := get_rank(text[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], end))
        if end < size and (rank := get_rank(text[left : next_start[end]])) is not None:
            heappush(heap, (rank, left, next_start[end]))
    num_symbols = (
        size
        if text.isascii()
        else sum(1 if char in ranks else len(char.encode()) for char in text)
    )
    return num_symbols - num_merges
