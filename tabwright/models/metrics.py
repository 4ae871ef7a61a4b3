"""Evaluation metrics for regression, classification and ranking. Division by zero yields null."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from tabwright.functions.expressions import Names, as_column, as_list, quoted
from tabwright.functions.numbers import round_to
from tabwright.operators.ordering import SortKeys, with_window_columns
from tabwright.runtime import collect_bounded

MAX_GRADES = 64


def regression_metrics(
    df: DataFrame, label: str, pred: str, by: Names = ()
) -> DataFrame:
    """Compute ``n_rows, mse, mae, r2`` per ``by`` group. ``r2`` is null for a constant label."""
    actual = as_column(label).cast("double")
    error = actual - as_column(pred)
    mse = avg(error * error)
    return df.groupBy(*as_list(by)).agg(
        F.count(error).alias("n_rows"),
        mse.alias("mse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
    )


def accuracy(
    df: DataFrame, label: str, pred: str, by: Names = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and ``percent`` (accuracy as a percentage rounded to two decimals).

    ``weight`` names a column of frequency weights.
    """
    weights = as_column(weight) if weight else lit(1)
    score = try_divide(
        F.sum(when(as_column(label) == as_column(pred), weights).otherwise(0)),
        F.sum(weights),
    )
    return df.groupBy(*as_list(by)).agg(
        coalesce(F.sum(weights), lit(0)).alias("n_rows"),
        score.alias("accuracy"),
        round_to(100 * score, 0.01).alias("percent"),
    )


def binary_metrics(
    df: DataFrame, label: str, pred: str, positive: Any, by: Names = ()
) -> DataFrame:
    """Compute ``tp, tn, fp, fn`` and ``accuracy, sensitivity, precision, f1`` per ``by`` group."""
    actual = as_column(label) == positive
    predicted = as_column(pred) == positive
    counts_df = df.groupBy(*as_list(by)).agg(
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & ~predicted).alias("tn"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + tn + fp + fn) AS accuracy",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def confusion_matrix(
    df: DataFrame, label: str, pred: str, classes: Sequence[Any], by: Names = ()
) -> DataFrame:
    """Compute ``n_rows`` for each ``true_class, predicted_class`` pair, and its ``share`` of the true class."""
    is_actual = {value: as_column(label) == value for value in classes}
    is_predicted = {value: as_column(pred) == value for value in classes}
    cells = []
    for actual in classes:
        support = count_if(is_actual[actual] & as_column(pred).isin(*classes))
        for predicted in classes:
            count = count_if(is_actual[actual] & is_predicted[predicted])
            cells.append(
                struct(lit(actual), lit(predicted), count, try_divide(count, support))
            )
    counts_df = df.groupBy(*as_list(by)).agg(array(*cells).alias("cells"))
    return counts_df.select(
        *as_list(by),
        inline("cells").alias("true_class", "predicted_class", "n_rows", "share"),
    )


def _positive_grades(df: DataFrame, labels: Sequence[str]) -> list[int]:
    grades_df = df.select(
        explode(array(*[as_column(label).cast("int") for label in labels])).alias(
            "grade"
        )
    )
    grade_rows = collect_bounded(
        grades_df.filter("grade > 0").distinct(), MAX_GRADES, "grades"
    )
    return sorted(row.grade for row in grade_rows) or [1]


def ranking_metrics(
    df: DataFrame, group: Names, labels: Names, order_by: SortKeys, k: int | None = None
) -> DataFrame:
    """Compute NDCG and average precision for the ``order_by`` ranking of each group, in one sorted pass.

    Labels are integer relevance grades with gain ``2 ** grade - 1``; rows with a grade above 0 are positive. Returns
    ``label_column, n_rows, n_positives, ndcg, average_precision``. If ``k`` is set, only the top ``k`` ranks are
    scored. Groups with no positives score 1.
    """
    group, labels = as_list(group), as_list(labels)
    grades = _positive_grades(df, labels)
    running_sums = {}
    totals = {}
    metrics = []
    for i, label in enumerate(labels):
        grade = f"CAST({quoted(label)} AS INT)"
        running_cols = {value: f"_met{i}_{value}" for value in grades}
        offset_cols = {value: f"_better{i}_{value}" for value in grades[:-1]}
        running_sums |= {
            name: expr(f"IF({grade} = {value}, 1, 0)")
            for value, name in running_cols.items()
        }
        totals |= {
            name: expr(f"IF({grade} > {value}, 1, 0)")
            for value, name in offset_cols.items()
        }
        # A row's ideal rank is the running count of its grade plus the number of rows with a higher grade.
        cases = " ".join(
            f"WHEN {value} THEN {col} + {offset_cols.get(value, 0)}"
            for value, col in running_cols.items()
        )
        ideal_rank, gain = f"CASE {grade} {cases} END", f"(pow(2, {grade}) - 1)"
        hit, ideal_hit = (
            f"{grade} > 0" + (f" AND {rank} <= {k}" if k else "")
            for rank in ("_rank", ideal_rank)
        )
        ndcg = f"sum(IF({hit}, {gain} / log2(_rank + 1), 0)), sum(IF({ideal_hit}, {gain} / log2({ideal_rank} + 1), 0))"
        precision = f"sum(IF({hit}, ({' + '.join(running_cols.values())}) / _rank, 0)), count_if({ideal_hit})"
        metrics.append(
            struct(
                lit(label).alias("label_column"),
                expr("count(*) AS n_rows"),
                expr(f"count_if({grade} > 0) AS n_positives"),
                expr(f"least(coalesce(try_divide({ndcg}), 1), 1) AS ndcg"),
                expr(f"coalesce(try_divide({precision}), 1) AS average_precision"),
            )
        )
    ranked_df = with_window_columns(
        df, order_by, group, rank="_rank", sums=running_sums, totals=totals
    )
    return (
        ranked_df.groupBy(*group)
        .agg(array(*metrics).alias("measures"))
        .select(*group, inline("measures"))
    )
