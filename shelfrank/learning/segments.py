"""K-means clustering of components on a few scaled features.

K-means is sensitive to initialization, and each restart on a large table costs many scans. The table is
therefore first aggregated into a bounded-size grid in one scan. A local search on that grid picks the initial
centroids, so Lloyd's iterations over the full table, one aggregation each, converge quickly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.sql import literal, quoted
from shelfrank.operators.columns import aggregate, select_columns, with_columns
from shelfrank.operators.scaling import Quartiles
from shelfrank.storage.documents import load_document, save_document

MAX_GRID_CELLS = 100_000
SWAPS_PER_CENTROID = 6
MOST_ITERATIONS = 200
# Stop iterating once at most this fraction of rows is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.01
# Round the means so that results do not depend on floating-point summation order across tasks.
MEAN_DECIMALS = 11


@dataclass(frozen=True)
class SegmentationModel:
    """A k-means model that assigns rows to the nearest of ``centres``; ``means`` holds the resulting cluster means.

    ``quartiles`` optionally stores the feature scaling parameters, so new rows can be scaled the same way.
    """

    features: Sequence[str]
    centres: list[list[float]]
    means: list[list[float]]
    quartiles: Quartiles | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], count: int, seed: int
    ) -> SegmentationModel:
        """Cluster rows into ``count`` non-empty segments, or fewer only if there are too few distinct points."""
        cell_means, cell_counts = _aggregate_to_grid(df, features)
        if not len(cell_means):
            return cls(features, [[0.0] * len(features)], [[0.0] * len(features)])
        centroids = _init_centroids(cell_means, cell_counts, count, seed)
        # The previous iteration's centroids, whose cluster means are `centroids`; None right after a (re)start.
        prev_centroids = None
        for _ in range(MOST_ITERATIONS):
            cluster_stats = _compute_cluster_stats(
                df, features, centroids, prev_centroids or centroids
            )
            num_reassigned = sum(row.moved for row in cluster_stats)
            num_rows = sum(row.size for row in cluster_stats)
            if prev_centroids and num_reassigned <= CONVERGENCE_TOLERANCE * num_rows:
                return cls(features, prev_centroids, centroids)
            means = np.round(
                [row.mean for row in cluster_stats], MEAN_DECIMALS
            ).tolist()
            splittable_ids = [row.segment for row in cluster_stats if row.mixed]
            if len(means) < count and splittable_ids:
                prev_centroids = None
                centroids = [
                    *means,
                    _find_farthest_point(df, features, centroids, splittable_ids),
                ]
            elif len(means) < len(centroids):
                prev_centroids, centroids = None, means
            else:
                prev_centroids, centroids = centroids, means
        raise ValueError(
            f"the segments have not settled after {MOST_ITERATIONS} iterations; try another seed"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SegmentationModel:
        """Load the latest model saved in ``model_dir``."""
        model_params = load_document(spark, model_dir)
        if model_params is None:
            raise FileNotFoundError(f"no segments are saved in {model_dir}")
        return cls(**model_params)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, including its centroids and cluster means, to ``model_dir``."""
        save_document(spark, model_dir, asdict(self))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``segment`` and its ``squared_distance`` to that segment's mean."""
        assigned_df = _with_nearest_centroid(df, self.features, self.centres, "segment")
        return with_columns(
            assigned_df,
            {
                "squared_distance": _distance_to_assigned_centroid(
                    self.features, self.means
                )
            },
        )


def _aggregate_to_grid(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and row count of each non-empty grid cell, for at most ``MAX_GRID_CELLS`` cells."""
    num_intervals = int(MAX_GRID_CELLS ** (1 / len(features))) - 1
    bounds = df.selectExpr(
        *(f"array(min({quoted(name)}), max({quoted(name)}))" for name in features)
    ).collect()[0]
    if bounds[0][0] is None:
        return np.empty((0, len(features))), np.empty(0)
    if not np.isfinite(bounds).all():
        raise ValueError("features must be finite to be clustered")
    bin_exprs = {
        f"_axis_{i}": f"rint(({quoted(name)} - {literal(low)}) * {literal(num_intervals / (high - low or 1.0))})"
        for i, (name, (low, high)) in enumerate(zip(features, bounds))
    }
    agg_exprs = {
        "size": "count(*)",
        **{name: f"avg({quoted(name)})" for name in features},
    }
    cell_stats = np.array(
        sorted(aggregate(with_columns(df, bin_exprs), bin_exprs, agg_exprs).collect())
    )[:, len(bin_exprs) :]
    return cell_stats[:, 1:].round(MEAN_DECIMALS), cell_stats[:, 0]


def _init_centroids(
    cell_means: np.ndarray, cell_counts: np.ndarray, count: int, seed: int
) -> list[list[float]]:
    """Run weighted k-means on the grid, then refine it by swapping one centroid at a time for a high-cost cell.

    These swaps escape the local optima that Lloyd's algorithm gets stuck in (Lattanzi and Sohler, "A
    Better k-means++ Algorithm via Local Search", 2019).
    """
    rng = np.random.default_rng(seed)

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            np.square(cell_coords - centroid_coords[:, None])
            for cell_coords, centroid_coords in zip(cell_means.T, centroids.T)
        )

    def run_kmeans(centroids: np.ndarray) -> tuple[float, np.ndarray]:
        while len(centroids) < count:
            sampling_weights = (
                cell_counts * compute_squared_distances(centroids).min(axis=0)
                if len(centroids)
                else cell_counts
            )
            if not sampling_weights.any():
                break
            centroids = np.vstack(
                [
                    centroids,
                    cell_means[
                        rng.choice(
                            len(cell_means), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        cost = np.inf
        while True:
            distances = compute_squared_distances(centroids)
            prev_cost = cost
            cost = (cell_counts * distances.min(axis=0)).sum()
            if cost >= prev_cost * (1 - 1e-4):
                return cost, centroids
            assignments = distances.argmin(axis=0)
            weights = np.bincount(assignments, cell_counts)
            sums = np.column_stack(
                [
                    np.bincount(assignments, cell_counts * cell_coords)
                    for cell_coords in cell_means.T
                ]
            )
            centroids = sums[weights > 0] / weights[weights > 0, None]

    best_cost, best_centroids = run_kmeans(cell_means[:0])
    for swap in range(SWAPS_PER_CENTROID * count):
        cost, centroids = run_kmeans(
            np.delete(best_centroids, swap % len(best_centroids), axis=0)
        )
        if cost < best_cost:
            best_cost, best_centroids = cost, centroids
    return sorted(best_centroids.tolist())


def _compute_cluster_stats(
    df: DataFrame, features: Sequence[str], centroids: list, prev_centroids: list
) -> list[Row]:
    """Return each non-empty cluster's size, reassigned row count, mean, and whether it has multiple distinct points."""
    assigned_df = _with_nearest_centroid(
        _with_nearest_centroid(df, features, centroids, "segment"),
        features,
        prev_centroids,
        "_earlier",
    )
    feature_cols = [quoted(name) for name in features]
    agg_exprs = {
        "size": "count(*)",
        "moved": "count_if(segment != _earlier)",
        "mean": f"array({', '.join(f'avg({name})' for name in feature_cols)})",
        "mixed": " OR ".join(f"min({name}) < max({name})" for name in feature_cols),
    }
    return sorted(aggregate(assigned_df, ["segment"], agg_exprs).collect())


def _find_farthest_point(
    df: DataFrame, features: Sequence[str], centroids: list, cluster_ids: list[int]
) -> list[float]:
    """Return the point in the given clusters that is farthest from its assigned centroid."""
    candidates_df = _with_nearest_centroid(df, features, centroids, "segment").filter(
        F.col("segment").isin(cluster_ids)
    )
    sorted_df = candidates_df.orderBy(
        F.expr(_distance_to_assigned_centroid(features, centroids)).desc(), *features
    )
    return list(select_columns(sorted_df, *features).first())


def _squared_distance(features: Sequence[str], coordinates: Sequence[str]) -> str:
    diffs = [
        f"({quoted(name)} - {coordinate})"
        for name, coordinate in zip(features, coordinates)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _distance_to_assigned_centroid(features: Sequence[str], centroids: list) -> str:
    centroid_coords = [
        f"array({', '.join(map(literal, axis))})[int(segment)]"
        for axis in zip(*centroids)
    ]
    return _squared_distance(features, centroid_coords)


def _with_nearest_centroid(
    df: DataFrame, features: Sequence[str], centroids: list, output_col: str
) -> DataFrame:
    distance_exprs = ", ".join(
        _squared_distance(features, list(map(literal, centroid)))
        for centroid in centroids
    )
    distances_df = df.selectExpr("*", f"array({distance_exprs}) AS _distances")
    return with_columns(
        distances_df,
        {output_col: "array_position(_distances, array_min(_distances)) - 1"},
    ).drop("_distances")
