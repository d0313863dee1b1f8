"""Encode texts as their n-best SentencePiece segmentations, and decode token ids to text.

The pieces that match a text form a lattice. A forward Viterbi pass computes the best score from the start to
every node. A* then searches backwards from the end with those scores as its heuristic. Because the heuristic is
exact, complete paths are produced strictly from best to worst.

A text's lattice is a chain of small lattices, one per pre-tokenized span ("stretch"). The n best paths can differ
from the best path only in the n - 1 spans with the smallest gap between their best and second-best scores, so
the search is restricted to those spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush, nsmallest
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    offsets_from_counts,
    from_binary,
    segment_ids,
    reduce_segments,
    runs,
)
from shelfrank.llm.corpus import extend, unique_column_name, configure_arrow_batch_size
from shelfrank.llm.vocabularies import BoundedCache, PieceVocabulary, broadcast_file
from shelfrank.llm.words import iter_chunks

# Paths are compared using fixed-point integer scores in this unit, so sums are exact in any order.
SCORE_UNIT = 2.0**-20
UNKNOWN_PENALTY = 10.0
_UNREACHABLE_COST = 1 << 62
_AGENDA_SLACK = 256
_CODE_POINT_BITS = 21
_SENTINEL_CODE_POINT = 2**_CODE_POINT_BITS - 1

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_RESULT_COLUMN_TYPES = {
    "ids": "array<int>",
    "score": "double",
    "runners_up": "array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>",
    "round_trip": "boolean",
}


def encode_nbest(docs: DataFrame, model_path: str, n: int = 4) -> DataFrame:
    """Add the ``ids`` and ``score`` of each text's best segmentation, plus the next ``n`` - 1, without a shuffle.

    A score is the sum of the pieces' log probabilities. A BPE model only ranks its pieces, so they are assigned
    Zipfian probabilities, and the best path may differ from the result of BPE merging. Out-of-vocabulary
    characters use byte fallback, with a penalty. ``runners_up`` lists the alternative segmentations, best first,
    each as a score and the ``edits`` that replace ``length`` ids from ``start`` with other ``ids``;
    :func:`explode_nbest` expands them. ``round_trip`` indicates whether the ids decode to the original text. It
    is false only where the model's normalisation is lossy, such as for text containing its whitespace marker.

    A null or empty text has a single segmentation with no ids and score 0. Long texts are not truncated, and
    ties between segmentations are broken deterministically. Rows are encoded independently, so null ids and
    duplicates need no special handling. Other columns pass through unless their names collide with output
    columns, and empty input produces empty output.
    """
    if n < 1:
        raise ValueError("at least one segmentation must be asked for")
    configure_arrow_batch_size(docs.sparkSession)
    model = broadcast_file(docs.sparkSession, model_path)

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_COLUMN_TYPES.items())
    )
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PieceVocabulary(model.value)
        trie = PieceTrie(vocabulary)
        decoder = Decoder(vocabulary)
        cache = BoundedCache(lambda stretches: Lattice(stretches, trie).best_paths())
        for texts in iter_chunks(batches):
            stretches, text_offsets = vocabulary.stretches(texts)
            cache_indices = cache.rows_of(stretches)
            paths, scores, losses = cache.results.take(cache_indices).flatten()
            id_offsets = paths.offsets.to_numpy()
            totals = reduce_segments(np.add, scores.to_numpy(), text_offsets)
            ids = pa.ListArray.from_arrays(id_offsets[text_offsets], paths.values)
            alts = _nbest_alternatives(
                stretches,
                text_offsets,
                id_offsets,
                totals,
                losses.to_numpy(),
                trie,
                n - 1,
            )
            round_trip = pc.equal(
                decoder.decode(ids), texts.cast(pa.binary()).fill_null(b"")
            )
            yield pa.StructArray.from_arrays(
                [ids, totals * SCORE_UNIT, alts, round_trip], list(_RESULT_COLUMN_TYPES)
            )

    temp_col = unique_column_name(docs, "segmented")
    encoded = docs.withColumn(temp_col, encode_batches(F.col("text").cast("string")))
    return extend(
        docs, {field: F.col(temp_col)[field] for field in _RESULT_COLUMN_TYPES}, encoded
    )


def explode_nbest(encoded: DataFrame) -> DataFrame:
    """Return one row per :func:`encode_nbest` segmentation: ``doc_id``, 1-based ``rank``, ``score`` and ``ids``."""
    edit_expr = "concat(slice(done, 1, edit.start), edit.ids, slice(done, edit.start + edit.length + 1, size(done)))"
    edited_ids = f"aggregate(reverse(other.edits), ids, (done, edit) -> {edit_expr})"
    alts = f"transform(runners_up, other -> struct(other.score AS score, {edited_ids} AS ids))"
    ranked = encoded.selectExpr(
        "doc_id",
        f"posexplode(array_prepend({alts}, struct(score, ids))) AS (place, path)",
    )
    return ranked.selectExpr("doc_id", "place + 1 AS rank", "path.*")


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``.

    A null or empty array decodes to the empty string. Control ids are skipped, null or unknown ids decode to the
    model's unknown-piece symbol, and invalid UTF-8 becomes the replacement character. Other columns pass through.
    """
    model = broadcast_file(df.sparkSession, model_path)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(PieceVocabulary(model.value)).decode, batches)

    return extend(df, {"text": F.make_valid_utf8(decode_batches("ids").cast("string"))})


class Decoder:
    """Decodes lists of token ids to text bytes."""

    def __init__(self, vocabulary: PieceVocabulary):
        processor = vocabulary.processor
        self.unknown = processor.unk_id()
        self.adds_space = len(processor.normalize("a")) > 1
        surfaces = {id_: piece.encode() for piece, id_ in vocabulary.ids.items()}
        surfaces |= {
            id_: bytes([byte]) for byte, id_ in enumerate(vocabulary.byte_ids.tolist())
        }
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        self.surfaces = pa.array(
            [surfaces.get(id_, b"") for id_ in range(len(vocabulary.scores))]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids, stripping the dummy prefix space if the model adds one."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        offsets = offsets_from_counts(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        has_dummy_prefix = pc.and_(pc.starts_with(texts, " "), self.adds_space)
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


class PieceTrie:
    """A code point trie of a vocabulary's pieces and their scores. Id -1 denotes an unknown character."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.byte_ids = vocabulary.byte_ids
        ids = np.array(list(vocabulary.ids.values()))
        scores = vocabulary.scores[ids]
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.zeros(len(vocabulary.scores) + 1, np.int64)
        self.scores[np.append(ids, -1)] = np.round(
            np.append(scores, scores.min() - UNKNOWN_PENALTY) / SCORE_UNIT
        )

        # Sorting prefixes by length, then lexicographically, numbers the states in transition key order.
        prefixes = sorted(
            {piece[:end] for piece in vocabulary.ids for end in range(len(piece) + 1)}
        )
        prefixes.sort(key=len)
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = [
            states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        self._steps = pa.array([-1, *transitions])
        self._ids = np.array(
            [vocabulary.ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def matches(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every matching piece and unknown character, shortest first."""
        starts = np.flatnonzero(code_points != _SENTINEL_CODE_POINT)
        states = np.zeros(len(starts), np.int64)
        matches_by_length = []
        while len(starts) or not matches_by_length:
            transitions = (
                states << _CODE_POINT_BITS
                | code_points[starts + len(matches_by_length)]
            )
            states = (
                pc.index_in(pa.array(transitions), self._steps)
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
            )
            ids = self._ids[states]
            matched = np.flatnonzero(ids >= 0) if matches_by_length else slice(None)
            matches_by_length.append(
                (
                    starts[matched],
                    starts[matched] + len(matches_by_length) + 1,
                    ids[matched],
                )
            )
            active = np.flatnonzero(states)
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Lattice:
    """The lattices of a batch of spans (``stretches``), scored by one vectorised forward Viterbi pass.

    Nodes are character boundaries, from ``first`` to ``last`` for each span, and edges are pieces.
    ``best`` is a node's Viterbi score, and ``chosen`` is its backpointer: the longest edge that attains it.
    """

    def __init__(self, stretches: pa.Array, trie: PieceTrie):
        self.pieces = trie
        data, offsets = from_binary(stretches)
        lengths = reduce_segments(np.add, data >> 6 != 2, offsets, np.int64)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self.codes = np.insert(code_points, np.cumsum(lengths), _SENTINEL_CODE_POINT)
        self.nodes = offsets_from_counts(lengths + 1)
        self.first, self.last = self.nodes[:-1], self.nodes[1:] - 1
        self.start, self.end, self.ids = trie.matches(self.codes)
        self.score = trie.scores[self.ids]

        self.best = np.full(len(self.codes), -_UNREACHABLE_COST)
        self.best[self.first] = 0
        depth = runs(0, lengths + 1).astype(np.min_scalar_type(lengths.max(initial=0)))[
            self.end
        ]
        by_depth = np.argsort(depth, kind="stable")
        for edges in (
            by_depth[start:stop]
            for start, stop in pairwise(offsets_from_counts(np.bincount(depth)))
        ):
            np.maximum.at(
                self.best,
                self.end[edges],
                self.best[self.start[edges]] + self.score[edges],
            )
        self.loss = self.best[self.end] - self.best[self.start] - self.score
        self.chosen = np.full(len(self.codes), -1)
        optimal_edges = np.flatnonzero(self.loss == 0)
        np.maximum.at(self.chosen, self.end[optimal_edges], optimal_edges)

    def best_paths(self) -> pa.StructArray:
        """Return each span's best path (``ids`` and ``score``) and the score gap (``loss``) to its second best."""
        visited = np.zeros(len(self.codes), bool)
        nodes = self.last
        while len(nodes := nodes[self.chosen[nodes] >= 0]):
            visited[nodes] = True
            nodes = self.start[self.chosen[nodes]]
        nodes = np.flatnonzero(visited)
        offsets = np.searchsorted(nodes, self.nodes)
        # The second-best path enters a node of the best path by a different edge, then follows it to the end.
        edge_losses = self.loss.copy()
        min_node_losses = np.full(len(self.codes), _UNREACHABLE_COST)
        edge_losses[self.chosen[nodes]] = _UNREACHABLE_COST
        np.minimum.at(min_node_losses, self.end, edge_losses)
        losses = reduce_segments(np.minimum, min_node_losses[nodes], offsets)
        paths = self.ids_of(self.chosen[nodes], offsets)
        return pa.StructArray.from_arrays(
            [paths, self.best[self.last], losses], ["ids", "score", "loss"]
        )

    def ids_of(self, edges: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of the given paths, using byte fallback for unknown characters."""
        ids = self.ids[edges]
        unknown = self.codes[self.start[edges[ids < 0]]]
        counts = np.ones(len(ids), np.int64)
        counts[ids < 0] = 1 + np.searchsorted([0x80, 0x800, 0x10000], unknown, "right")
        ids = np.repeat(ids, counts)
        ids[ids < 0] = self.pieces.byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return pa.ListArray.from_arrays(offsets_from_counts(counts)[offsets], ids)


class BackwardSearch:
    """Backward A* search over a chain of spans in a lattice."""

    def __init__(self, lattice: Lattice):
        order = np.argsort(lattice.end, kind="stable")
        self.into = np.searchsorted(
            lattice.end[order], np.arange(len(lattice.codes) + 1)
        ).tolist()
        self.edges = list(
            zip(
                order.tolist(),
                lattice.start[order].tolist(),
                lattice.score[order].tolist(),
            )
        )
        self.best = lattice.best.tolist()
        self.first = lattice.first.tolist()
        self.last = lattice.last.tolist()

    def paths(
        self, chain: Sequence[int], count: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the ``count`` best paths in order, each as its score and its edges in every span."""
        best, prefix_scores = self.best, [0]
        for span in chain:
            prefix_scores.append(prefix_scores[-1] + best[self.last[span]])
        # Ties are broken last-in, first-out, so the first path matches the Viterbi backpointers.
        heap = [(-prefix_scores[-1], 0, len(chain) - 1, self.last[chain[-1]], 0, None)]
        push_count = 0
        while heap and count:
            if len(heap) > count + _AGENDA_SLACK:
                # Pruning is safe: every entry leads to a path whose score equals its estimate.
                heap = nsmallest(count, heap)
            _, _, pos, node, suffix_score, suffix = heappop(heap)
            if node == self.first[chain[pos]]:
                if not pos:
                    edges = [[] for _ in chain]
                    while suffix:
                        pos, edge, suffix = suffix
                        edges[pos].append(edge)
                    yield suffix_score, edges
                    count -= 1
                    continue
                pos, node = pos - 1, self.last[chain[pos - 1]]
            for edge, start, score in self.edges[self.into[node] : self.into[node + 1]]:
                push_count += 1
                estimate = prefix_scores[pos] + best[start] + score + suffix_score
                heappush(
                    heap,
                    (
                        -estimate,
                        -push_count,
                        pos,
                        start,
                        suffix_score + score,
                        (pos, edge, suffix),
                    ),
                )


def _nbest_alternatives(
    stretches: pa.Array,
    text_offsets: np.ndarray,
    id_offsets: np.ndarray,
    total_scores: np.ndarray,
    losses: np.ndarray,
    trie: PieceTrie,
    count: int,
) -> pa.ListArray:
    """Return the ``count`` next-best segmentations of each text, given the offsets of each span's best-path ids."""
    candidates = [
        start + _smallest_loss_indices(losses[start:stop], count)
        for start, stop in zip(text_offsets, text_offsets[1:])
    ]
    span_indices = np.concatenate(candidates)
    chain_offsets = offsets_from_counts(list(map(len, candidates)))
    distinct = stretches.take(span_indices).dictionary_encode()
    lattice = Lattice(distinct.dictionary, trie)
    search = BackwardSearch(lattice)
    edge_ids = lattice.ids_of(
        np.arange(len(lattice.ids)), np.arange(len(lattice.ids) + 1)
    ).to_pylist()
    edit_starts = (
        id_offsets[span_indices] - id_offsets[text_offsets[segment_ids(chain_offsets)]]
    )
    edit_ranges = list(
        zip(edit_starts.tolist(), np.diff(id_offsets)[span_indices].tolist())
    )
    span_ids = distinct.indices.to_pylist()

    results = []
    for total_score, start, stop in zip(
        total_scores.tolist(), chain_offsets.tolist(), chain_offsets[1:].tolist()
    ):
        results.append([])
        if start == stop:
            continue
        (best_score, best_path), *alternatives = search.paths(
            span_ids[start:stop], count + 1
        )
        for score, path in alternatives:
            edits = [
                (*edit_range, [id_ for edge in edges for id_ in edge_ids[edge]])
                for edit_range, edges, best_edges in zip(
                    edit_ranges[start:stop], path, best_path
                )
                if edges != best_edges
            ]
            results[-1].append(((total_score + score - best_score) * SCORE_UNIT, edits))
    return pa.array(results, _ALTERNATIVES_TYPE)


def _smallest_loss_indices(losses: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest losses among spans that have an alternative path.

    Ties are broken by the lowest index.
    """
    threshold = (
        np.partition(losses, count)[count] if count < len(losses) else _UNREACHABLE_COST
    )
    candidates = np.flatnonzero(losses <= min(threshold, _UNREACHABLE_COST - 1))
    return np.sort(candidates[np.argsort(losses[candidates], kind="stable")[:count]])
