"""Linear models of the log sale price."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expm1

from tabwright.functions.numbers import log1p
from tabwright.models.linear import (
    LinearLearner,
    LinearModel,
    lasso,
    linear_regression,
    prediction_or_null,
    ridge,
)
from tabwright.models.metrics import regression_metrics
from tabwright.models.selection import grid_search
from tabwright.operators.joins import align_columns
from tabwright.operators.reshape import drop_null_rows, stack_columns, union_all
from tabwright.operators.sampling import assign_folds, split_rows
from tabwright.runtime import create_local_df
from tabwright.sources.delimited import write_csv
from tabwright.sources.storage import OutputFolder, checkpoint
from tabwright.sources.tables import load_table

FEATURES = ("overall_qual", "gr_liv_area", "garage_area")
TARGET = "log_price"
TEST_FRACTION = 0.33
FOLDS = 5

# Candidate regularisation strengths for the grid searches.
ALPHA_GRID = (1e-15, 1e-10, 1e-8, 1e-4, 1e-3, 1e-2, 1, 5, 10, 20)

LEARNERS = {
    "linear": linear_regression(FEATURES, TARGET),
    "ridge": ridge(FEATURES, TARGET, alpha=0.01),
    "lasso": lasso(FEATURES, TARGET, alpha=0.001, normalize=True),
}


def _load_complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    houses = load_table(spark, data_dir, "houses")
    return drop_null_rows(
        houses.select("house_id", *FEATURES, log1p("sale_price").alias(TARGET))
    )


def _fit_models(sales: DataFrame, *model_names: str) -> dict[str, LinearModel | None]:
    """Fit the named models from a single scan of the data."""
    moments = LEARNERS[model_names[0]].scatter(sales)
    return {name: LEARNERS[name].solve(moments) for name in model_names}


def _coefficients_table(
    spark: SparkSession, models: Mapping[str, LinearModel | None]
) -> DataFrame:
    rows = [
        (name, model.intercept, *model.slopes.values())
        for name, model in models.items()
        if model
    ]
    slopes_ddl = ", ".join(f"slope_{feature} double" for feature in FEATURES)
    return create_local_df(spark, rows, f"model string, intercept double, {slopes_ddl}")


def _evaluate_models(
    sales: DataFrame, models: Mapping[str, LinearModel | None]
) -> DataFrame:
    predictions = sales.withColumns(
        {name: prediction_or_null(model) for name, model in models.items()}
    )
    unpivoted = stack_columns(
        predictions, list(models), keep=[TARGET]
    ).withColumnRenamed("column_name", "model")
    return regression_metrics(unpivoted, TARGET, "value", "model")


def _build_fit_report(
    spark: SparkSession, data_dir: str, *model_names: str
) -> DataFrame:
    sales = _load_complete_sales(spark, data_dir)
    models = _fit_models(sales, *model_names)
    coefficients = _coefficients_table(spark, models)
    report = align_columns(coefficients, [_evaluate_models(sales, models)], "model")
    return report.select(
        "model", "n_rows", *coefficients.columns[1:], "mse", "mae", "r2"
    )


def house_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares and ridge models on all sales, and report their coefficients and error metrics."""
    return _build_fit_report(spark, data_dir, "linear", "ridge")


def house_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso on normalised features over all sales, and report its coefficients and error metrics."""
    return _build_fit_report(spark, data_dir, "lasso")


def house_price_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit least squares, ridge and lasso on one training split, score every sale, and write the test metrics."""
    sales = split_rows(_load_complete_sales(spark, data_dir), "house_id", TEST_FRACTION)
    models = _fit_models(sales.filter("split = 'train'"), *LEARNERS)
    out = OutputFolder(spark, out_dir, "house_price_models")
    out.table(
        "test_errors", lambda: _evaluate_models(sales.filter("split = 'test'"), models)
    )
    prediction_cols = [
        prediction_or_null(model).alias(f"pred_{name}")
        for name, model in models.items()
    ]
    return sales.select("house_id", TARGET, "split", *prediction_cols)


def house_price_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict missing house prices with a ridge model fitted on all sales, and export the predictions as CSV.

    The prediction is null if a feature is missing or the training set is empty.
    """
    model = LEARNERS["ridge"].fit(_load_complete_sales(spark, data_dir))
    unpriced = load_table(spark, data_dir, "houses").filter("sale_price IS NULL")
    predictions = unpriced.select("house_id", prediction_or_null(model).alias(TARGET))
    predictions = predictions.withColumn("estimated_price", expm1(TARGET))
    export = partial(
        write_csv,
        predictions,
        cols=["house_id", "estimated_price"],
        order_by="house_id",
    )
    OutputFolder(spark, out_dir, "house_price_prediction").once("estimates_csv", export)
    return predictions


def _tune_alpha(
    out: OutputFolder, data_dir: str, name: str, learner: Callable[..., LinearLearner]
) -> DataFrame:
    with_folds = assign_folds(
        _load_complete_sales(out.spark, data_dir), FOLDS, "house_id"
    )
    scores, best_model = grid_search(
        with_folds, partial(learner, FEATURES, TARGET), ALPHA_GRID, FOLDS
    )
    out.table("best_model", lambda: _coefficients_table(out.spark, {name: best_model}))
    return scores


def house_ridge_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the ridge alpha by five-fold cross-validation, and save the best model refitted on all sales."""
    return _tune_alpha(
        OutputFolder(spark, out_dir, "house_ridge_grid_search"),
        data_dir,
        "ridge",
        ridge,
    )


def house_lasso_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the lasso alpha on unscaled features by five-fold cross-validation, and save the refitted best model."""
    return _tune_alpha(
        OutputFolder(spark, out_dir, "house_lasso_grid_search"),
        data_dir,
        "lasso",
        lasso,
    )


def house_tuned_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ridge and lasso on the training split, and compare the best models with least squares on the test split."""
    sales = split_rows(_load_complete_sales(spark, data_dir), "house_id", TEST_FRACTION)
    with_folds = checkpoint(
        assign_folds(sales.filter("split = 'train'"), FOLDS, "house_id")
    )
    models, best_scores = {}, {}
    for name, learner, grid in (
        ("linear", ridge, [0]),
        ("ridge", ridge, ALPHA_GRID),
        ("lasso", lasso, ALPHA_GRID),
    ):
        scores, models[name] = grid_search(
            with_folds, partial(learner, FEATURES, TARGET), grid, FOLDS
        )
        best_scores[name] = scores.filter("is_best").selectExpr(
            "alpha", "mean_mse AS cross_validated_mse"
        )
    test_metrics = _evaluate_models(sales.filter("split = 'test'"), models)
    return align_columns(
        union_all(best_scores, source="model"), [test_metrics], "model"
    )


JOBS = (
    house_linear_fits,
    house_lasso_fit,
    house_price_models,
    house_price_prediction,
    house_ridge_grid_search,
    house_lasso_grid_search,
    house_tuned_model_errors,
)
