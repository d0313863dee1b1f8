"""Fit scoring weights to historical scores."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.scores import weighted_sum
from shelfrank.functions.sql import nan_to_null, literal, quoted
from shelfrank.operators.scoring import FeatureSet
from shelfrank.settings import DEFAULT_SCORING, WEIGHTED_FEATURES, ScoringSettings
from shelfrank.storage.documents import load_document, save_document


@dataclass(frozen=True)
class WeightFit:
    """A fitted linear scoring model. ``rmse`` is the training error, or None if there were no training rows."""

    intercept: float
    coefficients: dict[str, float]
    rmse: float | None

    @property
    def weights(self) -> dict[str, float]:
        """The coefficients normalized to sum to 1, or an empty dict if all are 0."""
        total = sum(self.coefficients.values())
        return (
            {name: value / total for name, value in self.coefficients.items()}
            if total
            else {}
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the weights as scoring settings that :func:`load_settings` can read."""
        save_document(spark, directory, {"weights": self.weights})


def load_settings(spark: SparkSession, directory: str) -> ScoringSettings:
    """Load the most recently saved weights from ``directory`` as scoring settings."""
    content = load_document(spark, directory)
    if content is None:
        raise FileNotFoundError(f"no weights are saved in {directory}")
    return ScoringSettings.from_dict(content)


def fit_weights(df: DataFrame, label_col: str = "priority_score") -> WeightFit:
    """Fit a non-negative least squares regression of ``label_col`` on the five standard features.

    A single aggregation computes the means and covariances of the features and the label, which are
    sufficient to solve for the coefficients. Unlabeled rows are ignored.
    """
    train_df = (
        FeatureSet.build(
            df.filter(f"{nan_to_null(quoted(label_col))} IS NOT NULL"), DEFAULT_SCORING
        )
        .scaled()
        .rows
    )
    columns = [*WEIGHTED_FEATURES, quoted(label_col)]
    upper_indices = np.triu_indices(len(columns))
    moments = train_df.selectExpr(
        *(f"avg({name})" for name in columns),
        *(f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(*upper_indices)),
    ).collect()[0]
    if moments[0] is None:
        return WeightFit(0.0, dict.fromkeys(WEIGHTED_FEATURES, 0.0), None)

    means = np.array(moments[: len(columns)])
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments[len(columns) :]
    solution = non_negative_least_squares(covariance[:-1, :-1], covariance[:-1, -1])
    intercept = float(means[-1] - means[:-1] @ solution)
    coefficients = dict(zip(WEIGHTED_FEATURES, solution.tolist()))

    prediction_expr = f"{literal(intercept)} + {weighted_sum(coefficients)}"
    residuals_df = train_df.selectExpr(
        f"{prediction_expr} - {quoted(label_col)} AS error"
    )
    return WeightFit(
        intercept,
        coefficients,
        residuals_df.selectExpr("sqrt(avg(error * error))").collect()[0][0],
    )


def non_negative_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes x'Gx - 2t'x, where G is ``gram`` and t is ``target``.

    The optimum solves the unconstrained problem restricted to its support, so an exhaustive search
    over supports is feasible for a small number of features.
    """
    best_solution = np.zeros(len(target))
    best_loss = 0.0
    for size in range(1, len(target) + 1):
        for support in map(list, combinations(range(len(target)), size)):
            candidate = np.zeros(len(target))
            candidate[support] = np.linalg.lstsq(
                gram[np.ix_(support, support)], target[support], rcond=None
            )[0]
            loss = candidate @ gram @ candidate - 2 * target @ candidate
            if candidate.min() >= 0 and loss < best_loss:
                best_solution, best_loss = candidate, loss
    return best_solution
