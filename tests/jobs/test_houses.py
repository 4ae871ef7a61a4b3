import math
from statistics import NormalDist

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tabwright.plans.houses import exploration, prices
from tests.brute_force import consecutive_folds, linear_fit, linear_predict
from tests.support import read_csv_lines, frame, local

FEATURES = ["overall_qual", "gr_liv_area", "garage_area"]
COEFFICIENTS = ["intercept", *(f"slope_{name}" for name in FEATURES)]
PENALTIES = {
    "linear": {},
    "ridge": {"l2": 0.01, "normalize": True},
    "lasso": {"l1": 0.001, "normalize": True},
}


@pytest.fixture
def sales(data_dir):
    houses = frame(data_dir, "houses").dropna(subset=FEATURES).query("sale_price >= 0")
    return houses[FEATURES].to_numpy(float), np.log1p(houses["sale_price"].to_numpy())


@pytest.fixture
def sorted_prices(data_dir):
    return np.sort(frame(data_dir, "houses").query("sale_price >= 0")["sale_price"])


def test_linear_models_match_reference_fits(spark, data_dir, sales):
    x, y = sales
    fits = local(
        prices.house_linear_fits(spark, data_dir).union(
            prices.house_lasso_fit(spark, data_dir)
        ),
        "model",
    )
    for name, penalty in PENALTIES.items():
        expected = linear_fit(x, y, **penalty)
        residuals = y - linear_predict(expected, x)
        metrics = [
            len(y),
            np.mean(residuals**2),
            np.mean(np.abs(residuals)),
            1 - np.mean(residuals**2) / y.var(),
        ]
        assert_allclose(fits.loc[name, COEFFICIENTS], expected, rtol=1e-9)
        assert_allclose(
            fits.loc[name, ["n_rows", "mse", "mae", "r2"]], metrics, rtol=1e-9
        )


def test_missing_prices_are_predicted_with_ridge(spark, data_dir, sales, tmp_path):
    unpriced = frame(data_dir, "houses").query("sale_price.isna()")
    result = local(
        prices.house_price_prediction(spark, data_dir, str(tmp_path)), "house_id"
    )
    expected = linear_predict(
        linear_fit(*sales, **PENALTIES["ridge"]), unpriced[FEATURES].to_numpy(float)
    )
    assert list(result.index) == list(unpriced.index) != []
    assert_allclose(
        result, np.column_stack([expected, np.exp(expected) - 1]), rtol=1e-8
    )
    headers, lines = read_csv_lines(tmp_path / "estimates_csv")
    assert headers == {"house_id,estimated_price"}
    exported = [[float(field or "nan") for field in line.split(",")] for line in lines]
    assert_allclose(exported, result["estimated_price"].reset_index(), rtol=0)


def test_holdout_models_fit_on_training_split_only(spark, data_dir, sales, tmp_path):
    x, y = sales
    result = local(
        prices.house_price_models(spark, data_dir, str(tmp_path)), "house_id"
    )
    errors = local(spark.read.parquet(str(tmp_path / "test_errors")), "model")
    is_test = (result["split"] == "test").to_numpy()
    assert is_test.sum() == math.ceil(33 * len(y) / 100)
    for name, penalty in PENALTIES.items():
        expected = linear_predict(linear_fit(x[~is_test], y[~is_test], **penalty), x)
        assert_allclose(result[f"pred_{name}"], expected, rtol=1e-9)
        assert errors.loc[name, "mse"] == pytest.approx(
            np.mean((y - expected)[is_test] ** 2)
        )


@pytest.mark.parametrize(
    ("job", "kind", "normalize"),
    [
        (prices.house_ridge_grid_search, "l2", True),
        (prices.house_lasso_grid_search, "l1", False),
    ],
)
def test_grid_search_scores_every_alpha_and_refits_best_model(
    spark, data_dir, sales, tmp_path, job, kind, normalize
):
    x, y = sales
    folds = consecutive_folds(len(y), 5)
    result = local(job(spark, data_dir, str(tmp_path)), "grid_index")
    assert list(result["alpha"]) == [
        1e-15,
        1e-10,
        1e-8,
        1e-4,
        0.001,
        0.01,
        1,
        5,
        10,
        20,
    ]
    for row in result.itertuples():
        fits = [
            linear_fit(
                x[folds != f], y[folds != f], normalize=normalize, **{kind: row.alpha}
            )
            for f in range(5)
        ]
        fold_mses = [
            np.mean((y - linear_predict(fit, x))[folds == f] ** 2)
            for f, fit in enumerate(fits)
        ]
        assert_allclose(
            [row.mean_mse, row.std_mse],
            [np.mean(fold_mses), np.std(fold_mses)],
            rtol=1e-8,
        )
    [best] = result[result["is_best"]].itertuples()
    assert best.mean_mse == result["mean_mse"].min()
    refitted = local(spark.read.parquet(str(tmp_path / "best_model")))[COEFFICIENTS]
    assert_allclose(
        refitted.iloc[0],
        linear_fit(x, y, normalize=normalize, **{kind: best.alpha}),
        rtol=1e-8,
    )


def test_qq_plot(spark, data_dir, sorted_prices):
    n = len(sorted_prices)
    positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    quantiles = np.array([NormalDist().inv_cdf(p) for p in positions])
    result = local(exploration.house_price_qq(spark, data_dir), "scale", "rank")
    for scale, values in (("raw", sorted_prices), ("log", np.log1p(sorted_prices))):
        fitted_line = np.polyval(np.polyfit(quantiles, values, 1), quantiles)
        assert list(result.loc[scale].index) == list(range(1, n + 1))
        assert_allclose(
            result.loc[scale],
            np.column_stack([values, quantiles, fitted_line]),
            rtol=1e-10,
            atol=1e-9,
        )


def test_anderson_darling_statistic(spark, data_dir, sorted_prices):
    log_prices = np.log1p(sorted_prices)
    n = len(log_prices)
    z = (log_prices - log_prices.mean()) / log_prices.std(ddof=1)
    terms = [
        (2 * i - 1) * math.log(math.erfc(-v / 2**0.5) / 2)
        + (2 * (n - i) + 1) * math.log(math.erfc(v / 2**0.5) / 2)
        for i, v in enumerate(z, 1)
    ]
    statistic = -n - math.fsum(terms) / n
    critical_values = np.array([0.576, 0.656, 0.787, 0.918, 1.092]) / (
        1 + 4 / n - 25 / n**2
    )
    result = local(exploration.house_price_normality(spark, data_dir), "level").loc[
        ["15%", "10%", "5%", "2.5%", "1%"]
    ]
    assert_allclose(result["statistic"], statistic, rtol=1e-9)
    assert_allclose(result["critical_value"], critical_values, rtol=1e-12)
    assert list(result["rejected"]) == list(statistic > critical_values)


def test_price_histograms_and_density_curves_integrate_to_one(
    spark, data_dir, tmp_path
):
    exploration.house_price_distribution(spark, data_dir, str(tmp_path))
    histograms = local(spark.read.parquet(str(tmp_path / "histograms")), "scale", "bin")
    curves = local(
        spark.read.parquet(str(tmp_path / "density_curves")), "scale", "point"
    )
    for scale in ("raw", "log"):
        assert histograms.loc[scale].eval(
            "density * (upper_edge - lower_edge)"
        ).sum() == pytest.approx(1)
        assert np.trapezoid(
            curves.loc[scale, "density"], curves.loc[scale, "x"]
        ) == pytest.approx(1, abs=0.005)


def test_tuning_uses_training_split_only(spark, data_dir, sales):
    is_test = (
        local(prices.house_price_models(spark, data_dir), "house_id")["split"] == "test"
    ).to_numpy()
    (x, y), (test_x, test_y) = (
        (sales[0][mask], sales[1][mask]) for mask in (~is_test, is_test)
    )
    folds = consecutive_folds(len(y), 5)
    result = local(prices.house_tuned_model_errors(spark, data_dir), "model")
    alpha = result["alpha"]
    best_params = {
        "linear": {},
        "ridge": {"l2": alpha["ridge"], "normalize": True},
        "lasso": {"l1": alpha["lasso"]},
    }
    for name, penalty in best_params.items():
        fits = [
            linear_fit(x[folds != fold], y[folds != fold], **penalty)
            for fold in range(5)
        ]
        cv_mse = np.mean(
            [
                np.mean((y - linear_predict(fit, x))[folds == f] ** 2)
                for f, fit in enumerate(fits)
            ]
        )
        test_mse = np.mean(
            (test_y - linear_predict(linear_fit(x, y, **penalty), test_x)) ** 2
        )
        assert_allclose(
            result.loc[name, ["cross_validated_mse", "mse"]],
            [cv_mse, test_mse],
            rtol=1e-8,
        )
    assert (
        result["cross_validated_mse"].max()
        <= result.loc["linear", "cross_validated_mse"] + 1e-12
    )
