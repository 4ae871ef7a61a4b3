"""Passenger survival prediction.

The encoded features have low cardinality, so the models train on one count-weighted row per feature combination
and label. This is exact, and after aggregation the training cost is independent of the number of passengers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.models.forest import extra_trees, random_forest
from tabwright.models.logistic import logistic_regression
from tabwright.models.metrics import accuracy
from tabwright.models.selection import Learner, cross_validate
from tabwright.models.trees.tree import feature_importance
from tabwright.operators.aggregates import group_count, group_sum
from tabwright.operators.imputation import fill_constant
from tabwright.operators.joins import align_columns, left_join
from tabwright.operators.reshape import union_all
from tabwright.operators.sampling import assign_folds
from tabwright.plans.passengers.features import (
    FEATURES,
    encode_both_tables,
    encode_passengers,
)
from tabwright.runtime import run_concurrently
from tabwright.sources.delimited import write_csv
from tabwright.sources.storage import OutputFolder, checkpoint
from tabwright.sources.tables import load_table

FOLDS = 10

RANDOM_FOREST = random_forest(FEATURES, "survived", weight="n_rows")
EXTRA_TREES = extra_trees(FEATURES, "survived", weight="n_rows")
LOGISTIC = logistic_regression(FEATURES, "survived", weight="n_rows")


def _count_by_features(encoded: DataFrame, *extra_keys: str) -> DataFrame:
    return checkpoint(
        group_count(
            fill_constant(encoded, 0, FEATURES), [*FEATURES, "survived", *extra_keys]
        )
    )


def _load_counts_and_test_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    train, test = encode_both_tables(spark, data_dir).values()
    return run_concurrently(
        spark,
        lambda: _count_by_features(train),
        lambda: checkpoint(fill_constant(test, 0, FEATURES)),
    )


def _predict_per_combination(test: DataFrame, **prediction_cols: Column) -> DataFrame:
    """Evaluate expensive prediction expressions once per distinct feature combination."""
    return test.select(*FEATURES).distinct().withColumns(prediction_cols)


def _training_accuracy(counts: DataFrame, prediction: Column) -> DataFrame:
    return accuracy(
        counts.withColumn("prediction", prediction),
        "survived",
        "prediction",
        weight="n_rows",
    )


def survival_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict test passenger survival with a random forest; write a predictions CSV and the training accuracy."""
    counts, test = _load_counts_and_test_rows(spark, data_dir)
    prediction_col = RANDOM_FOREST.fit(counts).prediction()
    scored = left_join(
        test,
        _predict_per_combination(test, survived=prediction_col),
        FEATURES,
        "passenger_id",
    )
    out = OutputFolder(spark, out_dir, "survival_prediction")
    predictions = out.tables(
        predictions=lambda: scored.select("passenger_id", "survived"),
        training_accuracy=lambda: _training_accuracy(counts, prediction_col),
    )["predictions"]
    export_df = predictions.toDF("PassengerId", "Survived")
    out.once(
        "predictions_csv",
        lambda path: write_csv(export_df, path, export_df.columns, "PassengerId"),
    )
    return predictions


def survival_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test passenger's survival probability with extremely randomised trees.

    ``n_matching`` is the support for a prediction: the number of training passengers with the same features.
    """
    counts, test = _load_counts_and_test_rows(spark, data_dir)
    probabilities = _predict_per_combination(
        test, probability=EXTRA_TREES.fit(counts).probability(1)
    )
    with_support = align_columns(
        probabilities, [group_sum(counts, FEATURES, "n_rows")], FEATURES
    )
    return left_join(test, with_support, FEATURES, "passenger_id").selectExpr(
        "passenger_id",
        "coalesce(n_rows, 0) AS n_matching",
        "probability",
        "int(probability > 0.5) AS survived",
    )


def survival_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict test set survival probabilities with regularised logistic regression; write the training accuracy."""
    counts, test = _load_counts_and_test_rows(spark, data_dir)
    model = LOGISTIC.fit(counts)
    out = OutputFolder(spark, out_dir, "survival_logistic")
    out.table(
        "training_accuracy", lambda: _training_accuracy(counts, model.prediction())
    )
    probabilities = test.select(
        "passenger_id", model.probability().alias("probability")
    )
    return probabilities.withColumn("survived", expr("int(probability > 0.5)"))


def survival_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their share of the impurity decrease in a random forest and in extra trees."""
    counts = _count_by_features(
        encode_passengers(load_table(spark, data_dir, "passengers"))
    )
    forests = run_concurrently(
        spark, lambda: RANDOM_FOREST.fit(counts), lambda: EXTRA_TREES.fit(counts)
    )
    importances = [
        feature_importance(spark, forest.ensemble).drop("n_splits")
        for forest in forests
    ]
    return union_all(
        dict(zip(("random_forest", "extra_trees"), importances)), source="model"
    )


def passenger_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the passengers to ten stratified folds in ``passenger_id`` order."""
    passengers = load_table(spark, data_dir, "passengers").select(
        "passenger_id", "survived"
    )
    return assign_folds(passengers, FOLDS, "passenger_id", "survived")


def _cross_validated_accuracy(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    def weighted_accuracy(*args) -> DataFrame:
        return accuracy(*args, weight="n_rows")

    encoded = checkpoint(encode_passengers(load_table(spark, data_dir, "passengers")))
    counts = _count_by_features(
        assign_folds(encoded, FOLDS, "passenger_id", "survived"), "fold"
    )
    return cross_validate(counts, learner, FOLDS, weighted_accuracy).held_out(
        "accuracy"
    )


def survival_logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the logistic model's accuracy by stratified ten-fold cross-validation."""
    return _cross_validated_accuracy(spark, data_dir, LOGISTIC)


def survival_forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the random forest's accuracy by stratified ten-fold cross-validation."""
    return _cross_validated_accuracy(spark, data_dir, RANDOM_FOREST)


JOBS = (
    survival_prediction,
    survival_extra_trees,
    survival_logistic,
    survival_feature_importance,
    passenger_stratified_folds,
    survival_logistic_cross_validation,
    survival_forest_cross_validation,
)
