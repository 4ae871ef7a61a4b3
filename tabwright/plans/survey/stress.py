"""Train and evaluate models that predict stress from the other survey answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get

from tabwright.models.forest import random_forest
from tabwright.models.linear import lasso
from tabwright.models.metrics import accuracy, confusion_matrix, regression_metrics
from tabwright.models.neighbours import knn_classify, nearest_neighbours
from tabwright.models.selection import Learner, Metric, best_fold_model, cross_validate
from tabwright.operators.reshape import drop_null_rows, union_all
from tabwright.operators.sampling import assign_folds, split_rows
from tabwright.plans.survey.answers import load_responses
from tabwright.plans.survey.features import (
    FEATURES,
    ORDERED_FEATURES,
    STRESS_CLASSES,
    encode_responses,
)
from tabwright.runtime import run_concurrently
from tabwright.sources.storage import OutputFolder, checkpoint

FOLDS = 5
TEST_FRACTION = 0.25
NEIGHBOURS = 10

# Probing this many of the nearest cells gives about 98% recall@10 on one million responses.
APPROXIMATE_PROBES = 16

LASSO = lasso(ORDERED_FEATURES, "stress", alpha=0.5)
KNN = knn_classify(FEATURES, "stress_class", "row_id", NEIGHBOURS)
FOREST = random_forest(FEATURES, "stress_class", trees=10, depth=5, max_features=5)


def _load_complete_responses(
    spark: SparkSession, data_dir: str, feature_cols: Sequence[str]
) -> DataFrame:
    encoded_df, _ = encode_responses(load_responses(spark, data_dir))
    return checkpoint(
        drop_null_rows(
            encoded_df.select("row_id", *feature_cols, "stress", "stress_class")
        )
    )


def _select_model_and_predict(
    out: OutputFolder,
    df: DataFrame,
    learner: Learner,
    metric: Metric,
    metric_name: str,
    stratify: Sequence[str] = (),
) -> DataFrame:
    """Hold out a test set, cross-validate on the rest, and predict all rows with the best model by ``metric_name``."""
    split_df = split_rows(df, "row_id", TEST_FRACTION)
    folds_df = assign_folds(
        split_df.filter("split = 'train'"), FOLDS, "row_id", stratify
    )
    cv_result = cross_validate(
        checkpoint(union_all([folds_df, split_df.filter("split = 'test'")])),
        learner,
        FOLDS,
        metric,
    )
    predictions_df = best_fold_model(cv_result, metric_name)
    outputs = out.tables(
        predictions=lambda: predictions_df.select(
            "row_id", learner.label, "split", "fold", "best_fold", "prediction"
        ),
        fold_scores=lambda: cv_result.scores,
        split_scores=lambda: metric(
            predictions_df, learner.label, "prediction", ["split"]
        ),
    )
    return outputs["predictions"]


def _classify(out: OutputFolder, df: DataFrame, learner: Learner) -> DataFrame:
    predictions_df = _select_model_and_predict(
        out, df, learner, accuracy, "accuracy", stratify=["stress_class"]
    )
    out.table(
        "confusion",
        lambda: confusion_matrix(
            predictions_df, "stress_class", "prediction", STRESS_CLASSES, "split"
        ),
    )
    return predictions_df


def survey_stress_lasso(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict stress with the best lasso model from five-fold cross-validation, and write fold and test scores."""
    out = OutputFolder(spark, out_dir, "survey_stress_lasso")
    return _select_model_and_predict(
        out,
        _load_complete_responses(spark, data_dir, ORDERED_FEATURES),
        LASSO,
        regression_metrics,
        "r2",
    )


def survey_stress_knn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the stress class with k-nearest neighbours (k=10), and write scores and confusion matrices."""
    out = OutputFolder(spark, out_dir, "survey_stress_knn")
    return _classify(out, _load_complete_responses(spark, data_dir, FEATURES), KNN)


def survey_stress_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the stress class with a small random forest, and write scores and confusion matrices."""
    out = OutputFolder(spark, out_dir, "survey_stress_forest")
    return _classify(out, _load_complete_responses(spark, data_dir, FEATURES), FOREST)


def survey_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all three stress models on the same encoded responses, and compare their training and test scores."""
    root = OutputFolder(spark, out_dir, "survey_model_comparison")
    encoded_df = checkpoint(encode_responses(load_responses(spark, data_dir))[0])

    def evaluate_model(
        name: str,
        learner: Learner,
        metric: Metric,
        metric_name: str,
        stratify: Sequence[str] = (),
    ) -> DataFrame:
        out = OutputFolder(spark, root.path(name), name)
        responses_df = drop_null_rows(encoded_df, [*learner.features, "stress"])
        predictions_df = _select_model_and_predict(
            out, responses_df, learner, metric, metric_name, stratify
        )
        return metric(
            predictions_df, learner.label, "prediction", ["split"]
        ).selectExpr(
            f"'{name}' AS model",
            "split",
            "n_rows",
            f"'{metric_name}' AS measure",
            f"{metric_name} AS score",
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: evaluate_model("lasso", LASSO, regression_metrics, "r2"),
            lambda: evaluate_model(
                "neighbours", KNN, accuracy, "accuracy", ["stress_class"]
            ),
            lambda: evaluate_model(
                "forest", FOREST, accuracy, "accuracy", ["stress_class"]
            ),
        )
    )


def survey_lasso_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the stress lasso on all complete responses, and flag the fold with the best overall fit."""
    responses_df = _load_complete_responses(spark, data_dir, ORDERED_FEATURES)
    cv_result = cross_validate(
        assign_folds(responses_df, FOLDS, "row_id"), LASSO, FOLDS, regression_metrics
    )
    pivot_cols = {
        "n_test": ("held_out", "n_rows"),
        "train_mse": ("train", "mse"),
        "train_r2": ("train", "r2"),
        "test_mse": ("held_out", "mse"),
        "test_r2": ("held_out", "r2"),
        "overall_r2": ("overall", "r2"),
    }
    fold_scores_df = cv_result.scores.groupBy("fold").agg(
        *[
            expr(f"max(IF(part = '{part}', {metric_name}, NULL)) AS {name}")
            for name, (part, metric_name) in pivot_cols.items()
        ],
        F.max("n_rows").alias("n_forms"),
    )
    valid_scores_df = fold_scores_df.filter(col("n_forms") >= FOLDS).drop("n_forms")
    return valid_scores_df.withColumn(
        "is_best", col("fold") == cv_result.best_fold("r2")
    )


def survey_knn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stress class confusion matrix for exact k-NN (k=10) under five-fold cross-validation."""
    folds_df = checkpoint(
        assign_folds(
            _load_complete_responses(spark, data_dir, FEATURES),
            FOLDS,
            "row_id",
            "stress_class",
        )
    )
    out_of_fold_df = KNN.predict_by_fold(folds_df, FOLDS).withColumn(
        "prediction", get("predictions", "fold")
    )
    confusion_df = confusion_matrix(
        out_of_fold_df, "stress_class", "prediction", STRESS_CLASSES
    )
    return confusion_df.withColumnRenamed("n_rows", "n_forms")


def survey_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per response, probing only the nearest cells in feature space."""
    responses_df = _load_complete_responses(spark, data_dir, FEATURES)
    return nearest_neighbours(
        responses_df, FEATURES, "row_id", NEIGHBOURS, APPROXIMATE_PROBES
    )


JOBS = (
    survey_stress_lasso,
    survey_stress_knn,
    survey_stress_forest,
    survey_model_comparison,
    survey_lasso_cross_validation,
    survey_knn_confusion,
    survey_neighbours_approx,
)
