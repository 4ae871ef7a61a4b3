import numpy as np
import pytest
from numpy.testing import assert_allclose

from tabwright.plans import load_reference_sql
from tabwright.plans.passengers import survival
from tabwright.plans.passengers.features import passenger_features
from tests.brute_force import linear_predict, logistic_fit, sigmoid, stratified_folds
from tests.support import connect_duckdb, read_csv_lines, local

FEATURES = ["pclass", "sex", "age_band", "embarked", "fare_band"]


def load_encoded_passengers(data_dir):
    encoded_df = (
        connect_duckdb(data_dir).execute(load_reference_sql(passenger_features)).df()
    )
    encoded_df = (
        encoded_df.set_index(["source_table", "passenger_id"])
        .sort_index()
        .fillna(0)
        .astype(int)
    )
    return encoded_df.loc["passengers"], encoded_df.loc["passengers_test"]


def with_match_statistics(df, train):
    """Add the count and survival rate of the training rows with identical features to each row."""
    return df.join(
        train.groupby(FEATURES)["survived"].agg(matching="size", share="mean"),
        on=FEATURES,
    )


def test_forest_predicts_clear_majority_labels_and_exports_results(
    spark, data_dir, tmp_path
):
    train, test = load_encoded_passengers(data_dir)
    predicted = local(
        survival.survival_prediction(spark, data_dir, str(tmp_path)), "passenger_id"
    )["survived"]
    assert list(predicted.index) == list(test.index)
    clear_majority_df = with_match_statistics(test, train).query(
        "matching >= 10 and abs(share - 0.5) >= 0.2"
    )
    assert len(clear_majority_df) > 0
    assert list(predicted[clear_majority_df.index]) == list(
        (clear_majority_df["share"] > 0.5).astype(int)
    )
    assert (
        test.assign(predicted=predicted).groupby(FEATURES)["predicted"].nunique().max()
        == 1
    )
    expected_lines = [
        f"{passenger_id},{survived}" for passenger_id, survived in predicted.items()
    ]
    assert read_csv_lines(tmp_path / "predictions_csv") == (
        {"PassengerId,Survived"},
        expected_lines,
    )
    [report] = spark.read.parquet(str(tmp_path / "training_accuracy")).collect()
    max_accuracy = (
        (with_match_statistics(train, train)["share"] > 0.5) == train["survived"]
    ).mean()
    assert report.n_rows == len(train)
    assert max_accuracy - 0.005 <= report.accuracy <= max_accuracy
    assert report.percent == round(100 * report.accuracy, 2)


def test_extra_trees_reproduce_survival_rate_of_matching_training_rows(spark, data_dir):
    train, test = load_encoded_passengers(data_dir)
    expected = with_match_statistics(test, train)
    result = local(survival.survival_extra_trees(spark, data_dir), "passenger_id")
    has_match = expected["matching"].notna()
    assert list(result["n_matching"]) == list(expected["matching"].fillna(0))
    assert_allclose(
        result["probability"][has_match], expected["share"][has_match], atol=1e-12
    )
    assert list(result["survived"][has_match]) == list(
        expected["share"][has_match] > 0.5
    )
    assert result["probability"].between(0, 1).all()


def test_feature_importance_ranks_sex_first(spark, medium_dir):
    result = local(
        survival.survival_feature_importance(spark, medium_dir), "model", "feature"
    )
    for model in ("random_forest", "extra_trees"):
        importances = result.loc[model]
        assert importances["importance"].sum() == pytest.approx(1)
        assert list(importances.sort_values("importance", ascending=False)["rank"]) == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert importances.loc["sex", "rank"] == 1
        assert importances.loc["sex", "importance"] > 0.4
        assert importances.loc["pclass", "rank"] < importances.loc["embarked", "rank"]


def test_logistic_probabilities(spark, data_dir, tmp_path):
    train, test = load_encoded_passengers(data_dir)
    beta = logistic_fit(train[FEATURES].to_numpy(), train["survived"].to_numpy())
    expected = sigmoid(linear_predict(beta, test[FEATURES].to_numpy()))
    result = local(
        survival.survival_logistic(spark, data_dir, str(tmp_path)), "passenger_id"
    )
    assert_allclose(result["probability"], expected, atol=1e-10)
    assert list(result["survived"]) == list(expected > 0.5)
    is_correct = (linear_predict(beta, train[FEATURES].to_numpy()) > 0) == train[
        "survived"
    ]
    assert spark.read.parquet(
        str(tmp_path / "training_accuracy")
    ).first().percent == round(100 * is_correct.mean(), 2)


def test_logistic_cross_validation(spark, data_dir):
    train, _ = load_encoded_passengers(data_dir)
    x = train[FEATURES].to_numpy()
    y = train["survived"].to_numpy()
    folds = stratified_folds(train["survived"], 10)
    models = [logistic_fit(x[folds != fold], y[folds != fold]) for fold in range(10)]
    scores = [
        np.mean(((linear_predict(beta, x) > 0) == y)[folds == fold])
        for fold, beta in enumerate(models)
    ]
    expected = [
        [(folds == fold).sum(), score, np.mean(scores), np.std(scores)]
        for fold, score in enumerate(scores)
    ]
    assert_allclose(
        local(survival.survival_logistic_cross_validation(spark, data_dir), "fold"),
        expected,
    )


def test_forest_cross_validation_accuracy_is_close_to_exact_match_baseline(
    spark, medium_dir
):
    train, _ = load_encoded_passengers(medium_dir)
    folds = stratified_folds(train["survived"], 10)
    fold_dfs = [
        with_match_statistics(train[folds == fold], train[folds != fold])
        for fold in range(10)
    ]
    baseline = np.mean(
        [((df["share"] > 0.5) == df["survived"]).mean() for df in fold_dfs]
    )
    result = local(survival.survival_forest_cross_validation(spark, medium_dir), "fold")
    assert list(result["n_test"]) == list(map(len, fold_dfs))
    assert_allclose(result["mean_accuracy"], result["accuracy"].mean())
    assert_allclose(result["std_accuracy"], result["accuracy"].std(ddof=0))
    assert abs(result["accuracy"].mean() - baseline) < 0.03
