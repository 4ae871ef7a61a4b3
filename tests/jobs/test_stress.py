import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tabwright.plans import load_reference_sql
from tabwright.plans.survey import stress
from tabwright.plans.survey.features import FEATURES, ORDERED_FEATURES, survey_features
from tests.brute_force import (
    consecutive_folds,
    linear_fit,
    linear_predict,
    nearest,
    knn_predict,
    stratified_folds,
)
from tests.support import connect_duckdb, local


def load_complete_responses(data_dir, features, label):
    df = (
        connect_duckdb(data_dir)
        .execute(load_reference_sql(survey_features))
        .df()
        .set_index("row_id")
        .sort_index()
    )
    df = df.dropna(subset=list(features))
    return df.index.to_numpy(), df[list(features)].to_numpy(float), df[label].to_numpy()


def r2(y_true, y_pred):
    return 1 - np.mean((y_true - y_pred) ** 2) / y_true.var()


def validate_and_get_folds(result, ids, strata):
    """Validate the split and fold sizes, then return each row's fold (NaN for test rows)."""
    assert list(result.index) == list(ids)
    assert list(result["fold"].isna()) == list(result["split"] == "test")
    assert result["fold"].isna().sum() == math.ceil(len(ids) / 4)
    fold_sizes = pd.crosstab(strata, result["fold"].to_numpy())
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    return result["fold"].to_numpy()


def test_lasso_uses_best_fold_model(spark, data_dir, tmp_path):
    ids, x, y = load_complete_responses(data_dir, ORDERED_FEATURES, "stress")
    result = local(stress.survey_stress_lasso(spark, data_dir, str(tmp_path)), "row_id")
    folds = validate_and_get_folds(result, ids, np.zeros(len(ids)))
    train = ~np.isnan(folds)
    fold_train_masks = [train & (folds != fold) for fold in range(5)]
    predictions = [
        linear_predict(linear_fit(x[mask], y[mask], l1=0.5), x)
        for mask in fold_train_masks
    ]
    best_fold = np.argmax([r2(y[train], y_pred[train]) for y_pred in predictions])
    assert set(result["best_fold"]) == {best_fold}
    assert_allclose(result["prediction"], predictions[best_fold], atol=1e-6)
    scores = local(spark.read.parquet(str(tmp_path / "split_scores")), "split")
    assert scores.loc["test", "r2"] == pytest.approx(
        r2(y[~train], predictions[best_fold][~train])
    )
    assert spark.read.parquet(str(tmp_path / "fold_scores")).count() == 15


def test_lasso_cross_validation_scores(spark, data_dir):
    _, x, y = load_complete_responses(data_dir, ORDERED_FEATURES, "stress")
    result = local(stress.survey_lasso_cross_validation(spark, data_dir), "fold")
    assert list(result.index[result.pop("is_best")]) == [result["overall_r2"].idxmax()]
    for fold in range(5):
        held_out = consecutive_folds(len(y), 5) == fold
        y_pred = linear_predict(linear_fit(x[~held_out], y[~held_out], l1=0.5), x)
        expected = [held_out.sum()]
        for mask in (~held_out, held_out):
            expected += [np.mean((y - y_pred)[mask] ** 2), r2(y[mask], y_pred[mask])]
        assert_allclose(result.loc[fold], [*expected, r2(y, y_pred)], rtol=1e-7)


def test_knn_uses_best_fold_model(spark, data_dir, tmp_path):
    ids, x, y = load_complete_responses(data_dir, FEATURES, "stress_class")
    result = local(stress.survey_stress_knn(spark, data_dir, str(tmp_path)), "row_id")
    folds = validate_and_get_folds(result, ids, y)
    train = ~np.isnan(folds)
    y_preds = [
        knn_predict(x, x[train & (folds != f)], y[train & (folds != f)], 10)
        for f in range(5)
    ]
    best_fold = np.argmax([np.mean((y_pred == y)[train]) for y_pred in y_preds])
    assert set(result["best_fold"]) == {best_fold}
    assert list(result["prediction"]) == list(y_preds[best_fold])
    confusion = local(
        spark.read.parquet(str(tmp_path / "confusion")),
        "split",
        "true_class",
        "predicted_class",
    )
    assert confusion.loc[("train", 1, 2), "share"] == pytest.approx(
        np.mean(y_preds[best_fold][train & (y == 1)] == 2)
    )


def test_knn_confusion_matrix(spark, data_dir):
    _, x, y = load_complete_responses(data_dir, FEATURES, "stress_class")
    folds = stratified_folds(pd.Series(y), 5).to_numpy()
    counts = np.zeros((3, 3))
    for fold in range(5):
        y_pred = knn_predict(x[folds == fold], x[folds != fold], y[folds != fold], 10)
        np.add.at(counts, (y[folds == fold], y_pred), 1)
    result = local(
        stress.survey_knn_confusion(spark, data_dir), "true_class", "predicted_class"
    )
    assert list(result["n_forms"]) == list(counts.ravel())
    assert_allclose(
        result["share"], (counts / counts.sum(axis=1, keepdims=True)).ravel()
    )


def test_model_comparison_matches_individual_job_scores(spark, small_dir):
    result = local(stress.survey_model_comparison(spark, small_dir), "model", "split")[
        "score"
    ]
    for split, split_df in local(stress.survey_stress_lasso(spark, small_dir)).groupby(
        "split"
    ):
        assert result["lasso", split] == pytest.approx(
            r2(split_df["stress"].to_numpy(), split_df["prediction"])
        )
    for model, job in (
        ("neighbours", stress.survey_stress_knn),
        ("forest", stress.survey_stress_forest),
    ):
        for split, split_df in local(job(spark, small_dir)).groupby("split"):
            assert result[model, split] == pytest.approx(
                split_df.eval("stress_class == prediction").mean()
            )


@pytest.mark.parametrize("scale", ["medium_dir", "large_dir"])
def test_forest_beats_majority_class_baseline_on_test_split(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    ids, _, y = load_complete_responses(data_dir, FEATURES, "stress_class")
    result = local(stress.survey_stress_forest(spark, data_dir), "row_id")
    test = np.isnan(validate_and_get_folds(result, ids, y))
    assert (
        np.mean((result["prediction"] == y)[test])
        > np.bincount(y[test]).max() / test.sum() + 0.07
    )


def test_approximate_neighbours_have_exact_distances_and_high_recall(spark, data_dir):
    ids, x, _ = load_complete_responses(data_dir, FEATURES, "stress_class")
    result = local(stress.survey_neighbours_approx(spark, data_dir), "row_id", "rank")
    assert list(result.index) == [
        (row_id, rank) for row_id in ids for rank in range(1, 11)
    ]
    neighbours, distances = (
        result[name].to_numpy().reshape(-1, 10) for name in ("neighbour_id", "distance")
    )
    assert all(
        len({row_id, *neighbour_ids}) == 11
        for row_id, neighbour_ids in zip(ids, neighbours)
    )
    assert_allclose(
        distances,
        np.linalg.norm(x[np.searchsorted(ids, neighbours)] - x[:, None], axis=2),
    )
    assert (np.lexsort((neighbours, distances)) == np.arange(10)).all()
    kth_distances = np.array([nearest(query, x, 11)[1][-1] for query in x])
    assert np.mean(distances <= kth_distances[:, None] + 1e-9) >= 0.97
