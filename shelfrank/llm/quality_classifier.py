"""Score document quality with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and metadata columns. Each feature has a linear weight
and a latent vector, and pairwise interactions are dot products of those vectors. All interactions are computed
in linear time as half the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.sql import literal, over, quoted
from shelfrank.llm.arrays import (
    offsets_from_counts,
    distinct_per_segment,
    segment_ids,
    reduce_segments,
    runs,
)
from shelfrank.llm.corpus import checkpoint, extend, configure_arrow_batch_size
from shelfrank.llm.statistics import count
from shelfrank.llm.words import TokenizedTexts, iter_chunks
from shelfrank.operators.columns import aggregate, numeric_columns, select_columns
from shelfrank.operators.sampling import sample_rows, ticket
from shelfrank.storage.documents import load_document, save_document
from shelfrank.storage.scratch import staging_scope

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 12
STATISTICS, BINS_PER_STATISTIC = 10, 16
NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + STATISTICS * (1 + BINS_PER_STATISTIC)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    Training uses a seeded sample of at most ``max_documents`` labelled documents, truncated further to at most
    ``max_entries`` feature entries in total. Only this sample, at 8 bytes per entry, is collected to the driver.
    """

    max_documents: int = 20_000
    max_entries: int = 8_000_000
    rank: int = 8
    steps: int = 300
    batch_size: int = 48
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


class SparseFeatures(NamedTuple):
    """A CSR matrix with one row per document: feature indices (``numbers``), values and row offsets (``bounds``)."""

    numbers: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        """Return the rows at the given indices."""
        sizes = np.diff(self.bounds)[row_indices]
        entries = runs(self.bounds[row_indices], sizes)
        return SparseFeatures(
            self.numbers[entries], self.values[entries], offsets_from_counts(sizes)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted, fixed-size model. ``factors`` holds one latent vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: Sequence[str] = ()

    def forward(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of label 1 and the weighted sum of its latent vectors."""
        indices, values, offsets = features
        vectors = self.factors.take(indices, axis=0) * values[:, None]
        sums = reduce_segments(np.add, vectors, offsets)
        unary_terms = (
            self.weights[indices] * values - np.einsum("ij,ij->i", vectors, vectors) / 2
        )
        logits = (
            self.bias
            + reduce_segments(np.add, unary_terms, offsets, np.float64)
            + (sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Fit a model that predicts each ``doc_id``'s binary ``label`` from its text and ``metadata`` columns.

    Null ids, null labels and labels with no matching document are ignored. Multiple labels for one id are
    averaged, and documents are deduplicated by id. With no training examples, every score will be 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    mean_labels = aggregate(
        labels.filter("label IS NOT NULL"), ["doc_id"], {"label": "avg(double(label))"}
    )
    with staging_scope():
        matched_labels = checkpoint(
            mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sample = sample_rows(
            matched_labels, config.max_documents, ["doc_id"], config.seed
        )
        inputs = docs.select(
            "doc_id",
            F.col("text").cast("string"),
            _metadata_hashes(docs, metadata).alias("metadata"),
        )
        labelled = inputs.join(F.broadcast(sample), "doc_id")
        keyed = select_columns(
            labelled,
            "label",
            "text",
            "metadata",
            ticket=ticket(["doc_id"], config.seed),
        )
        featurized = keyed.mapInArrow(
            _featurize_batches,
            "ticket long, label double, numbers array<int>, values array<float>",
        )
        examples = aggregate(
            featurized,
            ["ticket", "label"],
            {"features": "min(struct(numbers, values))"},
        )
        examples = checkpoint(
            examples.selectExpr(
                "ticket", "label", "features.*", "size(features.numbers) AS size"
            )
        )
        running_totals = select_columns(
            examples, "ticket", entries=f"sum(size) {over([], 'ticket')}"
        )
        cutoff_key = (
            running_totals.filter(f"entries <= {config.max_entries}")
            .agg(F.max("ticket"))
            .first()[0]
        )
        table = (
            examples.filter(f"ticket <= {literal(cutoff_key)}")
            .toArrow()
            .sort_by("ticket")
        )
    indices, values = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("numbers", "values")
    )
    features = SparseFeatures(
        indices, values, offsets_from_counts(table["size"].to_numpy())
    )
    return train(features, table["label"].to_numpy(), config, tuple(metadata))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a ``score`` column with the model's probability of label 1, without a shuffle.

    A null or empty text is scored as having no words, long texts are not truncated, and null metadata is treated
    like any other value. Rows are scored independently, so null ids, ties and duplicates need no special handling.
    Other columns pass through, an existing ``score`` column is replaced, and empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.bias, model.weights, model.factors)
    )

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        executor_model = FactorisationMachine(*broadcast_params.value)
        for chunk in iter_chunks(
            pa.record_batch(list(batch), ["text", "metadata"]) for batch in batches
        ):
            yield pa.array(executor_model.forward(_extract_features(chunk))[0])

    return extend(
        docs,
        {
            "score": score(
                F.col("text").cast("string"), _metadata_hashes(docs, model.metadata)
            )
        },
    )


def save_model(
    spark: SparkSession, model: FactorisationMachine, model_dir: str
) -> None:
    """Save the model as a new version in ``model_dir``."""
    arrays = {"weights": model.weights.tolist(), "factors": model.factors.tolist()}
    save_document(
        spark,
        model_dir,
        {"bias": model.bias, "metadata": list(model.metadata), **arrays},
    )


def load_model(spark: SparkSession, model_dir: str) -> FactorisationMachine:
    """Load the latest model version from ``model_dir``."""
    payload = load_document(spark, model_dir)
    if payload is None:
        raise FileNotFoundError(f"no model in {model_dir}")
    weights, factors = (
        np.array(payload[name], np.float32) for name in ("weights", "factors")
    )
    return FactorisationMachine(
        payload["bias"], weights, factors, tuple(payload["metadata"])
    )


def train(
    features: SparseFeatures,
    labels: np.ndarray,
    config: TrainingConfig,
    metadata: Sequence[str] = (),
) -> FactorisationMachine:
    """Minimise the L2-regularised logistic loss with AdaGrad, updating only the features present in each batch."""
    parameters = np.zeros((NUM_FEATURES, 1 + config.rank), np.float32)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FactorisationMachine(bias, parameters[:, 0], parameters[:, 1:], metadata)
    rng = np.random.default_rng(config.seed)
    seen_features = np.flatnonzero(np.bincount(features.numbers))
    parameters[seen_features, 1:] = rng.normal(
        0, 0.01, (len(seen_features), config.rank)
    )
    grad_sq_sum = np.zeros_like(parameters)
    for _ in range(config.steps if len(labels) else 0):
        rows = rng.integers(len(labels), size=config.batch_size)
        batch = features.take(rows)
        predicted, sums = model.forward(batch)
        active, inverse = np.unique(batch.numbers, return_inverse=True)
        dense_batch = np.zeros((len(active), len(rows)), np.float32)
        np.add.at(
            dense_batch.ravel(),
            inverse * len(rows) + segment_ids(batch.bounds),
            batch.values,
        )
        errors = ((predicted - labels[rows]) / len(rows)).astype(np.float32)
        current = parameters.take(active, axis=0)
        gradient = (
            dense_batch @ np.column_stack([errors, errors[:, None] * sums])
            + config.penalty * current
        )
        gradient[:, 1:] -= (dense_batch**2 @ errors)[:, None] * current[:, 1:]
        grad_sq_sum[active] = active_sq_sum = (
            grad_sq_sum.take(active, axis=0) + gradient**2
        )
        parameters[active] = current - config.learning_rate * gradient / (
            np.sqrt(active_sq_sum) + 1e-2
        )
    return model


def _metadata_hashes(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column's name and value, bucketing numeric values by order of magnitude."""
    numeric_cols = numeric_columns(docs)
    hashes = []
    for name in metadata:
        value = (
            f"rint(2 * asinh(double({quoted(name)})))"
            if name in numeric_cols
            else f"string({quoted(name)})"
        )
        hashes.append(f"xxhash64({literal(name)}, {value})")
    return F.expr(f"CAST(array({', '.join(hashes)}) AS array<long>)")


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        indices, values, offsets = _extract_features(chunk)
        lists = [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (indices.astype(np.int32), values)
        ]
        yield pa.record_batch(
            [chunk["ticket"], chunk["label"], *lists],
            ["ticket", "label", "numbers", "values"],
        )


def _extract_features(chunk: pa.RecordBatch) -> SparseFeatures:
    """Build features from L2-normalised distinct words, metadata, and both continuous and binned text statistics."""
    words = TokenizedTexts(chunk["text"])
    buckets, offsets = distinct_per_segment(
        (words.hashes % WORD_BUCKETS).astype(np.int32), words.bounds
    )
    distinct_counts = np.diff(offsets)
    statistics = _text_statistics(count(words), distinct_counts)
    stat_indices = (
        WORD_BUCKETS
        + METADATA_BUCKETS
        + np.arange(STATISTICS) * (1 + BINS_PER_STATISTIC)
    )
    bins = (
        stat_indices
        + 1
        + np.minimum(statistics * BINS_PER_STATISTIC, BINS_PER_STATISTIC - 1).astype(
            np.int64
        )
    )
    metadata = (
        WORD_BUCKETS
        + chunk["metadata"].flatten().to_numpy().reshape(len(chunk), -1)
        % METADATA_BUCKETS
    )
    indices = np.hstack([np.broadcast_to(stat_indices, bins.shape), bins, metadata])
    values = np.hstack(
        [2 * statistics, np.full(bins.shape, 0.5), np.full(metadata.shape, 0.5)]
    )

    insert_positions = np.repeat(offsets[1:], indices.shape[1])
    word_weights = np.repeat(
        np.maximum(distinct_counts, 1) ** -0.5, distinct_counts
    ).astype(np.float32)
    return SparseFeatures(
        np.insert(buckets.astype(np.int64), insert_positions, indices.ravel()),
        np.insert(word_weights, insert_positions, values.ravel()),
        offsets_from_counts(distinct_counts + indices.shape[1]),
    )


def _text_statistics(
    counts: dict[str, np.ndarray], distinct_counts: np.ndarray
) -> np.ndarray:
    """Compute :data:`STATISTICS` statistics per text, each clipped to [0, 1]."""
    words, characters, lines = (
        counts[name] + 1 for name in ("n_words", "word_chars", "n_lines")
    )
    ratios = [
        counts[name] / characters
        for name in ("n_symbols", "n_capitals", "n_digits", "n_stops")
    ]
    ratios += [
        counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words,
        distinct_counts / words,
    ]
    log_lengths = [
        np.log(words) / 12,
        np.log(words / lines) / 8,
        np.log(characters / words) / 3,
    ]
    return np.clip(np.column_stack([*np.sqrt(ratios), *log_lengths]), 0, 1)
