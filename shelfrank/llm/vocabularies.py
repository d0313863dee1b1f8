"""Load tokenizer files and split texts into segments (``stretches``) that can be tokenized independently.

Most segments are words, and most words recur. Each task therefore tokenizes a distinct segment once
and assembles its documents from the results held in a :class:`BoundedCache`.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from shelfrank.llm.arrays import from_binary
from shelfrank.storage.files import StoragePath

MEMO_CHUNK_BYTES = 2 << 20
MEMO_BYTES = 16 << 20

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(StoragePath(spark, path).read_bytes())


class BoundedCache:
    """Cache the result of ``compute`` for each segment. When full, evict the most recently added half."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.stretches = pa.array([], pa.large_binary())
        self.results = compute(self.stretches)

    def rows_of(self, stretches: pa.Array) -> np.ndarray:
        """Return each segment's index in ``results``, computing cache misses. Valid only until the next call."""
        num_cached = len(self.stretches)
        if self.stretches.nbytes + self.results.nbytes > MEMO_BYTES:
            num_cached //= 2
        encoded = pa.concat_arrays(
            [self.stretches[:num_cached], stretches]
        ).dictionary_encode()
        self.stretches = encoded.dictionary
        pa.default_memory_pool().release_unused()
        self.results = pa.concat_arrays(
            [self.results[:num_cached], self.compute(self.stretches[num_cached:])]
        )
        return encoded.indices.to_numpy()[num_cached:]


def _split_spans(
    data: np.ndarray, bounds: np.ndarray, start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at the marked bytes and at text boundaries, returning the segments and their per-text bounds."""
    start_mask[bounds] = True
    offsets = np.flatnonzero(start_mask)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, bounds)


class PieceVocabulary:
    """A SentencePiece model with byte fallback and no user-defined symbols. Pieces are stored with plain spaces."""

    def __init__(self, model: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(processor.get_piece_size()))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError("the SentencePiece model has no byte fallback")
        special_checks = [
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        ]
        regular_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        self.ids = dict(
            zip(
                (
                    piece.replace(SPACE_MARK, " ")
                    for piece in processor.id_to_piece(regular_ids)
                ),
                regular_ids,
            )
        )
        self.scores = np.array(processor.get_score(ids))
        # It is safe to split between two bytes that are never adjacent in a piece. 0xFF never occurs in UTF-8.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self._parted = np.ones((256, 256), bool)
        self._parted[piece_bytes[:-1], piece_bytes[1:]] = self._parted[:, 0x80:0xC0] = (
            False
        )

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize texts and split them at positions no piece can span, returning segments and per-text bounds."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = [
            self.processor.normalize(text).replace(SPACE_MARK.encode(), b" ")
            for text in raw_texts
        ]
        data, bounds = from_binary(pa.array(normalized, pa.large_binary()))
        start_mask = np.zeros(len(data) + 1, bool)
        start_mask[1:-1] = self._parted.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return _split_spans(data, bounds, start_mask)


class ByteLevelVocabulary:
    """A plain byte-level BPE tokenizer in the JSON format of ``tokenizers``, giving the same ids as that library.

    The merging is left to ``tiktoken``, which is several times faster and agrees for such files.
    """

    def __init__(self, content: bytes):
        self._content = content
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level_bpe = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and model["type"] == "BPE"
        )
        unsupported_options = [
            config[name] for name in ("normalizer", "truncation", "padding")
        ]
        unsupported_options += [
            pre_tokenizer.get("add_prefix_space"),
            model.get("dropout"),
        ]
        unsupported_options += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if not is_byte_level_bpe or any(unsupported_options):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError("the tokenizer's ids must follow the order of its merges")

        # The file stores printable bytes as is and maps the rest, in order, to code points starting at U+0100.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), 0x100))
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        if any(" " in token for token in special_tokens):
            raise ValueError("added tokens must not contain spaces")
        regular_tokens = {
            token: id_
            for token, id_ in model["vocab"].items()
            if token not in special_tokens
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in regular_tokens.items()
        }
        self._encoding = tiktoken.Encoding(
            "",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self.size = self._encoding.n_vocab
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._token_bytes[list(special_tokens.values())] = [
            len(token.encode()) for token in special_tokens
        ]

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each word's leading space, returning segments and per-text bounds. Requires valid UTF-8."""
        data, bounds = from_binary(texts)
        return _split_spans(data, bounds, _word_boundary_mask(data, bounds))

    def encode(self, stretches: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment."""
        data, bounds = from_binary(stretches)
        # A segment that starts at a word boundary cannot affect the previous one, so both are encoded in one call.
        split_points = np.append(bounds[~_word_boundary_mask(data, bounds)[bounds]], 0)
        offsets = np.unique(split_points).tolist()
        content = data.tobytes()
        encoded = [
            self._ids_of(content[start:stop].decode())
            for start, stop in pairwise(offsets)
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded]).view(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, "right"), ids
        )

    def _ids_of(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            fallback_tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
            return np.array(
                fallback_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )


def _word_boundary_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that are followed, in the same text, by a character that cannot be whitespace."""
    mask = np.append(data == ord(" "), False)
    mask[bounds - 1] = False
    spaces = np.flatnonzero(mask)
    # 0xC2 and 0xE1-0xE3 are the UTF-8 lead bytes of non-ASCII whitespace characters.
    next_bytes = data[spaces + 1]
    mask[spaces] = (next_bytes > ord(" ")) & ~np.isin(
        next_bytes, [0xC2, 0xE1, 0xE2, 0xE3]
    )
    return mask
