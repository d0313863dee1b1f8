"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the most concentrated fraction of a group's points. It is computed
with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): refit on the points nearest to the
current estimate until the determinant stops decreasing. A ridge term keeps the covariance invertible when most
points have the same value for a feature, as in the regularized estimator of Boudt et al. (2020).

As in their algorithm, several initializations are first tried on a bounded sample of each group. The best one is
then refined on all points. Each C-step is one aggregation: tasks sum moments by group and narrow distance bin, so
a group of a billion points is as cheap to shuffle as one of a thousand. Nothing is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.sql import literal, over
from shelfrank.llm.arrays import rebatch_by_group
from shelfrank.llm.corpus import checkpoint
from shelfrank.operators.columns import aggregate, union_by_name, select_columns
from shelfrank.operators.joins import join_lookup

DISTANCE_BINS_PER_DOUBLING = 32
CONVERGENCE_TOLERANCE = 0.02
REWEIGHT_LEVEL = 0.975
INITIAL_SAMPLE_SIZE = 1000
_ESTIMATE_SCHEMA = (
    "group long, center array<double>, whitening array<double>, log_det double"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(half_value + 10 * math.sqrt(half_value)) + 40)
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile: the squared distance covering this fraction of normally distributed points."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(
    features: Sequence[str], center: str = "center", whitening: str = "whitening"
) -> str:
    """Build the SQL expression for a point's squared Mahalanobis distance under an estimate."""
    n_features = len(features)
    centered = [
        f"({feature} - {center}[{index}])" for index, feature in enumerate(features)
    ]
    whitened = [
        " + ".join(
            f"{whitening}[{i * n_features + j}] * {centered[j]}" for j in range(i + 1)
        )
        for i in range(n_features)
    ]
    return " + ".join(f"pow({expr}, 2)" for expr in whitened)


def fit_robust_covariance(
    points: DataFrame, min_stddevs: dict[str, float], support_fraction: float = 0.75
) -> DataFrame:
    """Estimate each ``group``'s ``center`` and ``whitening`` matrix, the inverse Cholesky factor of its covariance.

    ``min_stddevs`` maps each feature column to the minimum standard deviation to assume for it. The points
    should be distinct and have a ``size`` column with the size of their group. The estimate is robust to a
    fraction of up to 1 - ``support_fraction`` of arbitrarily distant outliers.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("the support must be at least 0.5 and below 1")
    active_df = checkpoint(_initial_estimates(points, min_stddevs, support_fraction))
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        step_df = checkpoint(
            _refit(
                _trimmed_moments(
                    points, active_df, list(min_stddevs), support_fraction
                ),
                min_stddevs,
                support_fraction,
            )
        )
        converged_dfs.append(step_df.filter(f"gain < {CONVERGENCE_TOLERANCE}"))
        active_df = step_df.filter(f"gain >= {CONVERGENCE_TOLERANCE}")

    # Reweighting step: refit on all inliers of the raw estimate to improve statistical efficiency.
    is_inlier = f"{squared_distance(list(min_stddevs))} <= {literal(chi_square_quantile(REWEIGHT_LEVEL, len(min_stddevs)))}"
    inliers_df = join_lookup(
        points, union_by_name(converged_dfs), ["group"], "inner"
    ).filter(is_inlier)
    return checkpoint(
        _refit(
            aggregate(
                inliers_df, ["group", "log_det"], _moment_aggregates(min_stddevs)
            ),
            min_stddevs,
            REWEIGHT_LEVEL,
        )
    )


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``fraction``."""
    return fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)


def _build_estimates_batch(
    groups: pa.Array, centers: np.ndarray, covariances: np.ndarray
) -> pa.RecordBatch:
    whitening = np.linalg.inv(np.linalg.cholesky(covariances)).reshape(
        len(covariances), -1
    )
    columns = [
        groups,
        centers.tolist(),
        whitening.tolist(),
        np.linalg.slogdet(covariances).logabsdet,
    ]
    return pa.record_batch(columns, ["group", "center", "whitening", "log_det"])


def _initial_estimates(
    points: DataFrame, min_stddevs: dict[str, float], support_fraction: float
) -> DataFrame:
    """Fit an initial estimate on a sample of each group. ``log_det`` is infinite unless the sample is the whole group."""
    min_scale = np.array(list(min_stddevs.values()))
    correction = _consistency_factor(support_fraction, len(min_stddevs))

    def run_c_steps(
        sample: np.ndarray, center: np.ndarray, scale: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        best = math.inf, center, np.diag(scale**2 + min_scale**2)
        while True:
            centered = sample - best[1]
            distances = (centered @ np.linalg.inv(best[2]) * centered).sum(axis=1)
            nearest = sample[
                np.argsort(distances, kind="stable")[
                    : math.ceil(support_fraction * len(sample))
                ]
            ]
            covariance = correction * np.cov(nearest.T, bias=True) + np.diag(
                min_scale**2
            )
            log_det = np.linalg.slogdet(covariance).logabsdet
            if log_det > best[0] - 1e-9:
                return best
            best = log_det, nearest.mean(axis=0), covariance

    def fit_sample(sample: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        q1, median, q3 = np.quantile(sample, [0.25, 0.5, 0.75], axis=0)
        initializations = [
            (median, q3 - q1),
            (median, min_scale),
            (sample.mean(axis=0), sample.std(axis=0)),
        ]
        return min(
            (run_c_steps(sample, *init) for init in initializations),
            key=lambda estimate: estimate[0],
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "group"):
            matrix, first_rows = np.column_stack(
                [batch[name].to_numpy() for name in min_stddevs]
            ), batch.take(offsets[:-1])
            _, centers, covariances = zip(
                *(fit_sample(matrix[start:stop]) for start, stop in pairwise(offsets))
            )
            yield _build_estimates_batch(
                first_rows["group"], np.array(centers), np.array(covariances)
            ).append_column("size", first_rows["size"])

    sampled_df = points.filter(
        f"pmod(xxhash64({', '.join(min_stddevs)}), size) < {INITIAL_SAMPLE_SIZE}"
    )
    partitioned_df = sampled_df.repartition("group").sortWithinPartitions(
        "group", *min_stddevs
    )
    estimates_df = partitioned_df.mapInArrow(
        fit_partition, f"{_ESTIMATE_SCHEMA}, size long"
    )
    log_det_expr = f"if(size <= {INITIAL_SAMPLE_SIZE}, log_det, {literal(math.inf)})"
    return select_columns(
        estimates_df, "group", "center", "whitening", log_det=log_det_expr
    )


def _moment_aggregates(features: Iterable[str]) -> dict[str, str]:
    """Build aggregates that sum the pairwise products of ``[1, *features]``, in lower-triangular order."""
    factors = ["1D", *features]
    return {
        f"m{i}_{j}": f"sum({factors[i]} * {factors[j]})"
        for i, j in zip(*np.tril_indices(len(factors)))
    }


def _trimmed_moments(
    points: DataFrame,
    estimates_df: DataFrame,
    features: Sequence[str],
    support_fraction: float,
) -> DataFrame:
    """Aggregate the moments of each group's nearest points. The bin that crosses ``support_fraction`` gets partial weight."""
    moment_aggs = _moment_aggregates(features)
    bin_expr = f"floor({DISTANCE_BINS_PER_DOUBLING} * log2({squared_distance(features)} + 0.01D))"
    binned_df = select_columns(
        join_lookup(points, estimates_df, ["group"], "inner"),
        "group",
        "log_det",
        *features,
        shell=bin_expr,
    )
    bin_moments_df = aggregate(binned_df, ["group", "log_det", "shell"], moment_aggs)
    support_size_expr = (
        f"ceil({literal(support_fraction)} * sum(m0_0) {over(['group'])})"
    )
    weight_expr = f"least(1D, 1 + ({support_size_expr} - sum(m0_0) {over(['group'], 'shell')}) / m0_0)"
    weighted_df = bin_moments_df.selectExpr("*", f"{weight_expr} AS inside").filter(
        "inside > 0"
    )
    return aggregate(
        weighted_df,
        ["group", "log_det"],
        {name: f"sum(inside * {name})" for name in moment_aggs},
    )


def _refit(
    moments_df: DataFrame, min_stddevs: dict[str, float], fraction: float
) -> DataFrame:
    """Refit each group from the moments of its central ``fraction``. ``gain`` is the decrease in log determinant."""
    n_features = len(min_stddevs)
    moment_cols = list(_moment_aggregates(min_stddevs))
    ridge = np.diag(np.square(list(min_stddevs.values())))
    correction = _consistency_factor(fraction, n_features)

    def refit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = np.tril_indices(n_features + 1)
        for batch in batches:
            means = np.zeros((len(batch), n_features + 1, n_features + 1))
            sums = np.column_stack([batch[name].to_numpy() for name in moment_cols])
            means[:, rows, columns] = means[:, columns, rows] = sums / sums[:, :1]
            centers = means[:, 0, 1:]
            covariances = (
                correction
                * (means[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :])
                + ridge
            )
            estimates = _build_estimates_batch(batch["group"], centers, covariances)
            yield estimates.append_column(
                "gain",
                pa.array(batch["log_det"].to_numpy() - estimates["log_det"].to_numpy()),
            )

    return moments_df.mapInArrow(refit_partition, f"{_ESTIMATE_SCHEMA}, gain double")
