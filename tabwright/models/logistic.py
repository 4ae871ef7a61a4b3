"""L2-regularised logistic regression using Newton's method.

Each iteration runs one SQL aggregation that computes the loss, gradient and Hessian of every model being
fitted, so all cross-validation folds converge together in a few passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, exp, expr, inline, lit

from tabwright.functions.expressions import literal, quoted
from tabwright.models.linear import LinearModel
from tabwright.operators.reshape import drop_null_rows

_MAX_STEPS = 100
_STEP_TOLERANCE = 1e-7
_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticModel:
    """A linear log-odds model. Single-class training data has no finite optimum, so that class is stored instead."""

    log_odds: LinearModel | None
    only_outcome: int | None = None

    def probability(self) -> Column:
        """Return the probability of class 1, or null if ``log_odds`` is None."""
        return (
            1 / (1 + exp(-self.log_odds.prediction()))
            if self.log_odds
            else lit(None).cast("double")
        )

    def prediction(self) -> Column:
        """Return 1 if the probability exceeds 0.5, else 0. Fall back to ``only_outcome`` if ``log_odds`` is None."""
        return (
            self.log_odds.prediction() > 0 if self.log_odds else lit(self.only_outcome)
        ).cast("int")


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises ``c * sum(log_loss) + sum(coefs**2) / 2`` with an unpenalised intercept.

    ``weight`` names a column of frequency weights. The input is scanned once per iteration.
    """

    features: Sequence[str]
    label: str
    c: float = 1.0
    weight: str | None = None

    def fit(self, df: DataFrame) -> LogisticModel:
        """Fit a model on all complete rows."""
        return self._fit_without(df.withColumn("fold", lit(0)), [_NO_FOLD])[_NO_FOLD]

    def predict_by_fold(self, df: DataFrame, k: int) -> DataFrame:
        """Add a ``predictions`` array with one prediction from each fold's model."""
        models = self._fit_without(df, range(k))
        return df.withColumn(
            "predictions", array(*[models[fold].prediction() for fold in range(k)])
        )

    def _derivatives(self, df: DataFrame, betas: dict[int, np.ndarray]) -> list[Row]:
        """For each held-out fold, compute the training loss, gradient and Hessian at the given coefficients."""
        inputs = ["1D", *[f"x{i}" for i in range(len(self.features))]]
        fold_params = [
            {"held_out": fold, "beta": beta.tolist()} for fold, beta in betas.items()
        ]
        margin = " + ".join(f"beta[{i}] * {x}" for i, x in enumerate(inputs))
        gradient = ", ".join(f"sum(w * (p - y) * {x})" for x in inputs)
        index_pairs = zip(*np.triu_indices(len(inputs)))
        hessian = ", ".join(
            f"sum(w * p * (1 - p) * {inputs[i]} * {inputs[j]})" for i, j in index_pairs
        )
        return (
            df.select(
                "*",
                inline(
                    literal(
                        fold_params, "array<struct<held_out:int,beta:array<double>>>"
                    )
                ),
            )
            .filter("fold != held_out")
            .selectExpr("*", f"{margin} AS z")
            .selectExpr("*", "1 / (1 + exp(-z)) AS p")
            .groupBy("held_out")
            .agg(
                expr("sum(w * (greatest(z, 0) - y * z + log1p(exp(-abs(z))))) AS loss"),
                expr(f"array({gradient}) AS gradient"),
                expr(f"array({hessian}) AS curvature"),
                expr("IF(min(y) = max(y), min(y), NULL) AS only_outcome"),
            )
            .collect()
        )

    def _fit_without(
        self, df: DataFrame, held_out: Sequence[int]
    ) -> dict[int, LogisticModel]:
        train_df = drop_null_rows(df, [*self.features, self.label]).selectExpr(
            "fold",
            f"CAST({quoted(self.label)} AS INT) AS y",
            f"CAST({quoted(self.weight) if self.weight else 1} AS DOUBLE) AS w",
            *[
                f"CAST({quoted(name)} AS DOUBLE) AS x{i}"
                for i, name in enumerate(self.features)
            ],
        )
        n_params = len(self.features) + 1
        penalty = np.append(0.0, np.full(n_params - 1, 1 / self.c))
        models = dict.fromkeys(held_out, LogisticModel(None))
        next_betas = {fold: np.zeros(n_params) for fold in held_out}
        last_accepted = {fold: (np.inf, beta) for fold, beta in next_betas.items()}
        for _ in range(_MAX_STEPS):
            betas, next_betas = next_betas, {}
            for stats in self._derivatives(train_df, betas):
                fold, beta = stats.held_out, betas[stats.held_out]
                loss, (last_loss, last_beta) = (
                    stats.loss + penalty @ beta**2 / 2,
                    last_accepted[fold],
                )
                if stats.only_outcome is not None:
                    models[fold] = LogisticModel(None, stats.only_outcome)
                elif loss > last_loss * (1 + 1e-9):
                    next_betas[fold] = (beta + last_beta) / 2
                else:
                    last_accepted[fold] = loss, beta
                    step = _newton_step(stats, beta, penalty)
                    intercept, *coefs = (beta - step).tolist()
                    models[fold] = LogisticModel(
                        LinearModel(intercept, dict(zip(self.features, coefs)))
                    )
                    if np.abs(step).max() > _STEP_TOLERANCE:
                        next_betas[fold] = beta - step
            if not next_betas:
                return models
        raise ArithmeticError(
            f"logistic regression did not converge in {_MAX_STEPS} steps"
        )


def _newton_step(stats: Row, beta: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    upper = np.zeros((len(beta), len(beta)))
    upper[np.triu_indices(len(beta))] = stats.curvature
    return np.linalg.solve(
        upper + np.triu(upper, 1).T + np.diag(penalty), stats.gradient + penalty * beta
    )


def logistic_regression(
    features: Sequence[str], label: str, c: float = 1.0, weight: str | None = None
) -> LogisticLearner:
    """Create a binary logistic regression learner. ``c`` is the inverse L2 regularisation strength."""
    return LogisticLearner(features, label, c, weight)
