import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tabwright.models import linear, naive_bayes
from tabwright.models.linear import lasso, linear_regression, ridge
from tabwright.models.logistic import logistic_regression
from tabwright.models.pca import fit_pca, pca_project, pca_variance
from tabwright.runtime import create_local_df
from tests.brute_force import linear_fit, logistic_fit
from tests.support import assert_same_rows, local, rows

FEATURES = ["a", "b", "c", "constant"]


@pytest.mark.parametrize("normalize", [False, True])
def test_ridge_and_lasso_on_correlated_features_with_different_scales(spark, normalize):
    noise = np.random.default_rng(0).normal(size=(200, 4))
    x = np.column_stack(
        [
            noise[:, 0],
            1000 * (noise[:, 0] + noise[:, 1]),
            noise[:, 2] / 100,
            np.full(200, 0.25),
        ]
    )
    y = 3 * x[:, 0] - x[:, 1] / 500 + noise[:, 3]
    df = create_local_df(
        spark,
        np.column_stack([x, y]).tolist(),
        "a double, b double, c double, constant double, y double",
    )
    for estimator, penalty in ((ridge, "l2"), (lasso, "l1")):
        model = estimator(FEATURES, "y", 0.02, normalize).fit(df.repartition(3))
        expected = linear_fit(x, y, normalize=normalize, **{penalty: 0.02})
        assert_allclose(
            [model.intercept, *model.slopes.values()], expected, rtol=1e-9, atol=1e-14
        )
        assert model.slopes["constant"] == 0
    assert model.slopes["c"] == 0


def test_linear_regression_fits_collinear_features_and_skips_rows_with_nulls(spark):
    df = create_local_df(
        spark,
        [(1, 2, 5), (2, 4, 8), (3, 6, 11), (None, 1, 99), (4, 8, None)],
        "a int, b int, y int",
    )
    model = linear_regression(["a", "b"], "y").fit(df)
    assert [value for (value,) in rows(df.select(model.prediction()))] == pytest.approx(
        [5, 8, 11, None, 14]
    )


def test_lasso_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_SWEEPS", 3)
    df = create_local_df(
        spark, [(1, 2, 1), (2, 4, 5), (3, 7, 4), (4, 8, 9)], "a int, b int, y int"
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        lasso(["a", "b"], "y", 1e-6).fit(df)


@pytest.mark.parametrize("c", [0.1, 5.0])
def test_logistic_sample_weights_match_repeated_rows_on_separable_data(spark, c):
    weighted = np.array([[0, 1, 0, 4], [1, 0, 0, 1], [3, 1, 1, 2], [4, 0, 1, 3]])
    df = create_local_df(spark, weighted.tolist(), "a int, b int, y int, n int")
    log_odds = logistic_regression(["a", "b"], "y", c, weight="n").fit(df).log_odds
    repeated = weighted.repeat(weighted[:, 3], axis=0)
    expected = logistic_fit(repeated[:, :2], repeated[:, 2], c)
    assert_allclose(
        [log_odds.intercept, *log_odds.slopes.values()], expected, atol=1e-9
    )


def test_logistic_returns_null_probability_for_single_class(spark):
    df = create_local_df(spark, [(0, 1), (5, 1)], "a int, y int")
    model = logistic_regression(["a"], "y").fit(df)
    assert set(rows(df.select(model.probability(), model.prediction()))) == {(None, 1)}


def test_pca_ignores_constant_and_all_null_columns(spark):
    df = create_local_df(
        spark,
        [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)],
        "a int, b double, c double",
    )
    model = fit_pca(df, df.columns)
    spectrum = local(pca_variance(spark, model), "component")
    assert_allclose(
        spectrum[["eigenvalue", "variance_ratio"]], [[1.5, 1], [0, 0], [0, 0]]
    )
    assert_allclose(
        np.ravel(rows(df.select(pca_project(model, components=1)))),
        np.array([-1, 1, 0]) * math.sqrt(1.5),
    )
    assert pca_variance(spark, fit_pca(df.limit(1), df.columns)).count() == 0


@pytest.fixture
def corpus(spark):
    return create_local_df(
        spark, [("ham", "a a b"), ("spam", "b c")], "label string, text string"
    )


def test_naive_bayes_smooths_only_provided_counts(corpus):
    def compute_likelihoods(counts):
        return naive_bayes.nb_log_likelihoods(counts).selectExpr(
            "concat(label, ' ', token)", "exp(log_likelihood)"
        )

    counts = naive_bayes.nb_token_counts(corpus, "text", "label")
    assert_same_rows(
        compute_likelihoods(counts),
        {"ham a": 3 / 5, "ham b": 2 / 5, "spam b": 1 / 2, "spam c": 1 / 2}.items(),
    )
    expected = {
        "ham a": 3 / 6,
        "ham b": 2 / 6,
        "ham c": 1 / 6,
        "spam a": 1 / 5,
        "spam b": 2 / 5,
        "spam c": 2 / 5,
    }
    assert_same_rows(
        compute_likelihoods(naive_bayes.nb_complete_counts(counts, ["ham", "spam"])),
        expected.items(),
    )


def test_naive_bayes_ignores_unknown_tokens_and_breaks_ties_by_label(
    spark, corpus, tmp_path
):
    counts = naive_bayes.nb_token_counts(corpus, "text", "label")
    model = naive_bayes.nb_model(counts, naive_bayes.nb_log_priors(corpus, "label"))
    naive_bayes.save_naive_bayes(model, str(tmp_path / "m"))
    texts_df = create_local_df(
        spark, [(1, "a c z"), (2, None), (3, "c c")], "id int, text string"
    )
    scored_df = naive_bayes.nb_predict(
        naive_bayes.load_naive_bayes(spark, str(tmp_path / "m")), texts_df, "text", "id"
    )
    expected = [
        (1, 1 / 10, 1 / 12, "ham"),
        (2, 1 / 2, 1 / 2, "ham"),
        (3, 1 / 18, 1 / 8, "spam"),
    ]
    assert_same_rows(
        scored_df.selectExpr("id", "exp(score_ham)", "exp(score_spam)", "prediction"),
        expected,
    )
