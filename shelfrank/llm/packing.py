"""Pack tokenized documents into training sequences, placing similar documents next to each other.

Each document's bag of tokens is hashed to a low-dimensional vector, which is normalised and mapped to a
Hilbert curve index. Documents are range-partitioned and sorted by that index, concatenated, and split into
fixed-length sequences. Only the last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.arrays import (
    to_binary,
    offsets_from_counts,
    from_binary,
    splitmix64,
    reduce_segments,
)
from shelfrank.llm.corpus import checkpoint, configure_arrow_batch_size
from shelfrank.llm.splitters import KEY_BITS, compute_balanced_ranges
from shelfrank.llm.vocabularies import (
    MEMO_CHUNK_BYTES,
    ByteLevelVocabulary,
    BoundedCache,
    broadcast_file,
)
from shelfrank.llm.words import iter_chunks
from shelfrank.operators.columns import aggregate, select_columns, shuffle_partitions

# The remaining sort key bits are a hash of the id, a salt that lets large duplicate groups span several ranges.
HILBERT_BITS = 40
_RANGE_TOLERANCE = 0.1


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    eos_id: int = 1,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and pack them into sequences of ``length`` tokens.

    Returns one row per document fragment: ``doc_id``, ``doc_tokens``, ``curve_key``, the fragment's ``start`` in
    the document, its ``length``, its ``ids`` as little-endian unsigned 32-bit integers, and its ``offset`` in
    the sequence ``sequence_id``. Sequences are numbered from 0 in Hilbert order, regardless of partitioning.

    A null or empty text yields only the EOS token, and a long text spans as many sequences as needed. Ties on
    the Hilbert index are broken by a hash of the id. Null ids are treated like any other id, and duplicate rows
    are each packed. Other columns are not read, and empty input produces empty output.
    """
    if length < 1 or not 1 <= dimensions <= 8:
        raise ValueError(
            "a sequence needs room for a token, and the curve has 1 to 8 dimensions"
        )
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)
    token_dtype = np.dtype(
        "<u2"
        if max(ByteLevelVocabulary(tokenizer.value).size - 1, eos_id) < 2**16
        else "<u4"
    )
    id_bits = KEY_BITS - HILBERT_BITS

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteLevelVocabulary(tokenizer.value)
        cache = BoundedCache(vocabulary.encode)
        token_hashes = splitmix64(np.arange(vocabulary.size))
        for chunk in iter_chunks(batches, MEMO_CHUNK_BYTES):
            stretches, text_offsets = vocabulary.stretches(chunk["text"])
            cache_indices = cache.rows_of(stretches)
            encoded = cache.results.take(cache_indices)
            ids, offsets = (
                encoded.values.to_numpy(),
                encoded.offsets.to_numpy()[text_offsets],
            )
            # Use the bytes of each token's hash as its random projection vector.
            coordinates = token_hashes[ids].view(np.int8).reshape(-1, 8).T[:dimensions]
            points = np.stack(
                [
                    reduce_segments(np.add, axis, offsets, np.int64)
                    for axis in coordinates
                ]
            )
            offsets_with_eos = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "key": _hilbert_keys(points) << id_bits | chunk["tie"].to_numpy(),
                    "weight": np.diff(offsets_with_eos),
                    "ids": to_binary(
                        np.insert(ids.astype(token_dtype), offsets[1:], eos_id),
                        offsets_with_eos,
                    ),
                }
            )

    tiebreaker = f"pmod(xxhash64(doc_id), {2**id_bits})"
    texts = select_columns(
        docs,
        doc_id="bigint(doc_id)",
        tie=tiebreaker,
        text="make_valid_utf8(string(text))",
    )
    tokenized = checkpoint(
        texts.mapInArrow(tokenize, "doc_id long, key long, weight long, ids binary")
    )
    ranges = compute_balanced_ranges(
        tokenized, shuffle_partitions(docs), _RANGE_TOLERANCE
    )
    range_offsets = ranges.weight_before

    def split_into_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_seen = 0
        for chunk in iter_chunks(batches, column="ids"):
            sizes = chunk["weight"].to_numpy()
            base = range_offsets[chunk["range"][0].as_py()] + tokens_seen
            doc_offsets = offsets_from_counts(sizes)
            fragment_offsets = np.union1d(
                doc_offsets, np.arange(-base % length, doc_offsets[-1], length)
            )
            doc_indices = (
                np.searchsorted(doc_offsets, fragment_offsets[:-1], "right") - 1
            )
            tokens_seen += doc_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "doc_tokens": sizes[doc_indices],
                    "curve_key": chunk["key"].to_numpy()[doc_indices] >> id_bits,
                    "start": fragment_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(fragment_offsets),
                    "sequence_id": (base + fragment_offsets[:-1]) // length,
                    "offset": (base + fragment_offsets[:-1]) % length,
                    "ids": to_binary(
                        from_binary(chunk["ids"], token_dtype)[0].astype("<u4"),
                        fragment_offsets,
                    ),
                }
            )

    long_cols = [
        "doc_id",
        "doc_tokens",
        "curve_key",
        "start",
        "length",
        "sequence_id",
        "offset",
    ]
    sorted_docs = ranges.exchange(tokenized).sortWithinPartitions(
        "key", "doc_id", "ids"
    )
    return sorted_docs.mapInArrow(
        split_into_fragments,
        "".join(f"{name} long, " for name in long_cols) + "ids binary",
    )


def assemble_sequences(
    fragments: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens`` and ``ids`` per sequence, padded to ``length`` unless ``n_tokens`` is a power of two."""
    sorted_expr = "sort_array(collect_list(struct(offset, ids)))"
    aggs = {
        "n_tokens": "sum(length)",
        "ids": f"aggregate({sorted_expr}, X'', (done, piece) -> done || piece.ids)",
    }
    padded = f"rpad(ids, {4 * length}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    sequences = aggregate(fragments, ["sequence_id"], aggs)
    return select_columns(
        sequences,
        "sequence_id",
        "n_tokens",
        ids=f"if(bit_count(n_tokens) = 1, ids, {padded})",
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell.

    ``cells`` has one row per axis, with coordinates below 2**bits. The algorithm follows Skilling,
    "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= low_mask * level_bit | swap_mask
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _hilbert_keys(points: np.ndarray) -> np.ndarray:
    bits = HILBERT_BITS // len(points)
    unit_vectors = points / np.maximum(np.linalg.norm(points, axis=0), 1)
    return hilbert_index(
        np.minimum((unit_vectors + 1) * 2 ** (bits - 1), 2**bits - 1), bits
    )
