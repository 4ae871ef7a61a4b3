"""Cross-validation, hyperparameter search and early stopping."""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, desc_nulls_last, get, lit, stddev_pop

from tabwright.models.linear import LinearLearner, LinearModel, training_scatter
from tabwright.operators.moments import Scatter
from tabwright.runtime import create_local_df
from tabwright.sources.storage import checkpoint

# Takes a DataFrame and its label, prediction and grouping columns, like the functions in ``metrics``.
Metric = Callable[[DataFrame, str, str, Sequence[str]], DataFrame]


class Learner(Protocol):
    """An estimator that supports cross-validation."""

    features: Sequence[str]
    label: str

    def predict_by_fold(self, df: DataFrame, k: int) -> DataFrame:
        """Add ``predictions``, an array whose entry i comes from a model fitted on all folds except i.

        Rows with a null ``fold`` get predictions but are excluded from training.
        """


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results: the input rows with every fold model's ``predictions``, and the models' ``scores``.

    ``scores`` has one row per ``fold`` and ``part``, where ``part`` is the model's training set ('train'),
    its validation fold ('held_out') or both combined ('overall').
    """

    predicted: DataFrame
    scores: DataFrame

    def held_out(self, metric_col: str) -> DataFrame:
        """Return ``fold, n_test`` and the held-out metric, with its mean and population standard deviation over folds."""
        fold_scores = self.scores.filter("part = 'held_out'").selectExpr(
            "fold", "n_rows AS n_test", metric_col
        )
        mean, stddev = fold_scores.agg(avg(metric_col), stddev_pop(metric_col)).first()
        return fold_scores.withColumns(
            {
                f"mean_{metric_col}": lit(mean).cast("double"),
                f"std_{metric_col}": lit(stddev).cast("double"),
            }
        )

    def best_fold(self, metric_col: str) -> int:
        """Return the fold whose model has the highest 'overall' ``metric_col``. Ties go to the lowest fold."""
        overall = self.scores.filter("part = 'overall'")
        best = overall.orderBy(desc_nulls_last(metric_col), "fold").first()
        return best.fold if best else 0


def cross_validate(
    df: DataFrame, learner: Learner, k: int, metric: Metric
) -> CrossValidation:
    """Fit and score one model per value of column ``fold``, sharing passes over the data between the models."""
    predicted = checkpoint(learner.predict_by_fold(df, k))
    per_model = (
        predicted.filter("fold IS NOT NULL")
        .selectExpr("*", "posexplode(predictions) AS (_model, prediction)")
        .selectExpr(
            "*",
            "explode(array(IF(fold = _model, 'held_out', 'train'), 'overall')) AS part",
        )
    )
    scores = metric(
        per_model, learner.label, "prediction", ["_model", "part"]
    ).withColumnRenamed("_model", "fold")
    return CrossValidation(
        predicted, create_local_df(df.sparkSession, scores.collect(), scores.schema)
    )


def best_fold_model(result: CrossValidation, metric_col: str) -> DataFrame:
    """Return every row with ``best_fold`` and the ``prediction`` of that fold's model."""
    best_fold = result.best_fold(metric_col)
    output_cols = {
        "best_fold": lit(best_fold),
        "prediction": get("predictions", best_fold),
    }
    return result.predicted.withColumns(output_cols).drop("predictions")


def grid_search(
    df: DataFrame,
    learner_factory: Callable[[float], LinearLearner],
    grid: Sequence[float],
    k: int = 5,
) -> tuple[DataFrame, LinearModel | None]:
    """Select a linear model's regularisation strength by held-out mean squared error over column ``fold``.

    A single scan computes each fold's moments, from which all fits and errors are derived. Returns the table
    ``grid_index, alpha, mean_mse, std_mse, is_best`` and the best model refitted on all rows. If any fold is
    empty, returns an empty table and ``None``.
    """
    schema = (
        "grid_index int, alpha double, mean_mse double, std_mse double, is_best boolean"
    )
    learners = [learner_factory(alpha) for alpha in grid]
    folds = learners[0].fold_scatters(df)
    if len(folds) < k:
        return create_local_df(df.sparkSession, [], schema), None
    errors = [
        [
            learner.solve(training_scatter(folds, fold)).mean_squared_error(held_out)
            for fold, held_out in folds.items()
        ]
        for learner in learners
    ]
    best = min(range(len(grid)), key=lambda index: fmean(errors[index]))
    rows = [
        (index, float(grid[index]), fmean(mse), pstdev(mse), index == best)
        for index, mse in enumerate(errors)
    ]
    return create_local_df(df.sparkSession, rows, schema), learners[best].solve(
        Scatter.pool(list(folds.values()))
    )


@dataclass(frozen=True)
class Uniform:
    """A continuous uniform distribution in a search space."""

    low: float
    high: float


def random_search(
    evaluate: Callable[[list[dict[str, Any]]], Sequence[float | None]],
    space: Mapping[str, Sequence[Any] | Uniform],
    n_iter: int = 20,
    seed: int = 42,
) -> list[tuple[dict[str, Any], float | None, bool]]:
    """Sample parameter sets from ``space`` and return ``(params, score, is_best)`` for each. Ties go to the first.

    ``evaluate`` receives all trials at once, so they can share passes over the data.
    """
    rng = random.Random(seed)

    def sample_value(choices: Sequence[Any] | Uniform) -> Any:
        if isinstance(choices, Uniform):
            return rng.uniform(choices.low, choices.high)
        return rng.choice(choices)

    trials = [
        {name: sample_value(choices) for name, choices in space.items()}
        for _ in range(n_iter)
    ]
    scores = evaluate(trials)
    best = max(
        range(n_iter),
        key=lambda trial: float("-inf") if scores[trial] is None else scores[trial],
    )
    return [(trials[trial], scores[trial], trial == best) for trial in range(n_iter)]


def early_stopping(
    history: Sequence[float], patience: int | None = 10
) -> tuple[int, bool]:
    """Return the first step (1-based) with the highest metric, and whether ``patience`` steps have passed since."""
    best_step = max(range(len(history)), key=history.__getitem__) + 1
    return best_step, patience is not None and len(history) - best_step >= patience
