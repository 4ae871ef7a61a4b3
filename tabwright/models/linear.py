"""Ordinary least squares, ridge and lasso regression.

Means and cross products are sufficient statistics for all three. Spark computes them for all folds in a
single scan, and the resulting small scatter matrix can be reused for any number of penalties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from tabwright.functions.expressions import double_sql, quoted
from tabwright.operators.moments import Scatter, scatter_matrices
from tabwright.operators.reshape import drop_null_rows

_MAX_SWEEPS = 50_000
# Tolerances on the relative change. The looser one applies after _MAX_SWEEPS and is still sufficient in practice.
_TOLERANCE = 1e-14
_ACCEPTED_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and one coefficient per feature, on the original feature scale."""

    intercept: float
    slopes: dict[str, float]

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = [
            f"{double_sql(coef)} * {quoted(name)}" for name, coef in self.slopes.items()
        ]
        return expr(" + ".join([double_sql(self.intercept), *terms]))

    def mean_squared_error(self, rows: Scatter) -> float:
        """Compute the mean squared error from the scatter statistics of the features and label."""
        residual_coefs = np.append(list(self.slopes.values()), -1.0)
        variance = max(residual_coefs @ rows.products @ residual_coefs, 0.0) / rows.n
        return float(variance + (self.intercept + residual_coefs @ rows.mean) ** 2)


def prediction_or_null(model: LinearModel | None) -> Column:
    """Return the model's prediction, or null if there was no training data to fit a model."""
    return model.prediction() if model else lit(None).cast("double")


def training_scatter(
    fold_stats: Mapping[int, Scatter], held_out: int
) -> Scatter | None:
    """Pool the scatter statistics of all folds except ``held_out``."""
    return Scatter.pool(
        [scatter for fold, scatter in fold_stats.items() if fold != held_out]
    )


def _coordinate_descent(
    gram: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise ``w'Gw/2 - t'w + sum(p * |w|)`` for a unit-diagonal G (Friedman, Hastie and Tibshirani 2010)."""
    weights = np.zeros(len(target))
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in range(len(weights)):
            rho = target[j] - gram[j] @ weights + weights[j]
            weights[j] = rho - min(max(rho, -penalties[j]), penalties[j])
        max_change = np.abs(weights - prev_weights).max()
        if max_change <= _TOLERANCE * np.abs(target).max():
            break
    if max_change > _ACCEPTED_TOLERANCE * np.abs(target).max():
        raise ArithmeticError(
            "the lasso did not converge; remove nearly collinear features or raise the penalty"
        )
    return weights


@dataclass(frozen=True)
class LinearLearner:
    """Minimises ``RSS + l2 * sum(w**2) + 2 * n * l1 * sum(|w|)`` with an unpenalised intercept.

    ``w`` is the coefficient vector; with ``normalize``, it applies to centred, unit-norm features. Rows with
    missing values are excluded from training, and constant features get a coefficient of 0.
    """

    features: Sequence[str]
    label: str
    l1: float = 0.0
    l2: float = 0.0
    normalize: bool = False

    def scatter(self, df: DataFrame) -> Scatter | None:
        """Compute scatter statistics over all complete rows. Learners with the same columns can reuse them."""
        cols = [*self.features, self.label]
        return scatter_matrices(drop_null_rows(df, cols), cols).get(0)

    def fold_scatters(self, df: DataFrame) -> dict[int, Scatter]:
        """Compute scatter statistics for each ``fold``."""
        cols = [*self.features, self.label]
        return scatter_matrices(drop_null_rows(df, [*cols, "fold"]), cols, part="fold")

    def solve(self, rows: Scatter | None) -> LinearModel | None:
        """Fit a model from scatter statistics, or return None if there are no rows."""
        if rows is None:
            return None
        norms = np.sqrt(np.diag(rows.products)[:-1])
        valid = np.flatnonzero((norms > 0) & np.isfinite(norms))
        coefs = np.zeros(len(norms))
        if len(valid):
            norm = norms[valid]
            penalty_scale = np.ones(len(valid)) if self.normalize else 1 / norm
            scale = norm * np.sqrt(1 + self.l2 * penalty_scale**2)
            gram = rows.products[np.ix_(valid, valid)] / np.outer(scale, scale)
            np.fill_diagonal(gram, 1.0)
            xty = rows.products[valid, -1] / scale
            if self.l1:
                coefs[valid] = (
                    _coordinate_descent(
                        gram, xty, rows.n * self.l1 * penalty_scale * norm / scale
                    )
                    / scale
                )
            else:
                coefs[valid] = np.linalg.lstsq(gram, xty, rcond=1e-12)[0] / scale
        return LinearModel(
            float(rows.mean[-1] - coefs @ rows.mean[:-1]),
            dict(zip(self.features, coefs.tolist())),
        )

    def fit(self, df: DataFrame) -> LinearModel | None:
        """Fit a model on ``df``, or return None if it has no complete rows."""
        return self.solve(self.scatter(df))

    def predict_by_fold(self, df: DataFrame, k: int) -> DataFrame:
        """Add a ``predictions`` array with one prediction from each fold's model."""
        fold_stats = self.fold_scatters(df)
        models = [self.solve(training_scatter(fold_stats, fold)) for fold in range(k)]
        return df.withColumn("predictions", array(*map(prediction_or_null, models)))


def linear_regression(features: Sequence[str], label: str) -> LinearLearner:
    """Create an ordinary least squares learner."""
    return LinearLearner(features, label)


def ridge(
    features: Sequence[str], label: str, alpha: float = 0.01, normalize: bool = True
) -> LinearLearner:
    """Create a ridge learner that minimises ``RSS + alpha * sum(w**2)``."""
    return LinearLearner(features, label, l2=alpha, normalize=normalize)


def lasso(
    features: Sequence[str], label: str, alpha: float, normalize: bool = False
) -> LinearLearner:
    """Create a lasso learner that minimises ``RSS / (2 * n) + alpha * sum(|w|)``."""
    return LinearLearner(features, label, l1=alpha, normalize=normalize)
