"""Principal component analysis (PCA) of standardised columns in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabwright.functions.expressions import number_columns
from tabwright.operators.moments import Scatter, scatter_matrices
from tabwright.runtime import to_list_array, create_local_df, to_matrix


@dataclass(frozen=True)
class PrincipalComponents:
    """Feature scaling and unit-norm ``loadings``, one row per component in descending ``sums_of_squares`` order."""

    features: Sequence[str]
    n_rows: int
    means: np.ndarray
    scales: np.ndarray
    sums_of_squares: np.ndarray
    loadings: np.ndarray


def fit_pca(df: DataFrame, features: Sequence[str]) -> PrincipalComponents:
    """Fit all components after imputing nulls with the mean and scaling by the population standard deviation.

    Constant and all-null columns are treated as zeros. Each component's largest-magnitude loading is made positive.
    """
    n_features = len(features)
    scatter = scatter_matrices(df, features).get(
        0, Scatter(0, np.zeros(n_features), np.zeros((n_features, n_features)))
    )
    stddevs = np.sqrt(np.diag(scatter.products) / max(scatter.n, 1))
    scales = np.divide(1, stddevs, out=np.zeros(n_features), where=stddevs > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter.products * np.outer(scales, scales)
    )
    loadings = eigenvectors.T[::-1]
    signs = np.sign(loadings[np.arange(n_features), np.abs(loadings).argmax(axis=1)])
    return PrincipalComponents(
        features,
        scatter.n,
        scatter.mean,
        scales,
        eigenvalues[::-1].clip(0),
        loadings * signs[:, None],
    )


def pca_variance(spark: SparkSession, model: PrincipalComponents) -> DataFrame:
    """Return ``component, eigenvalue, variance_ratio, loadings``; empty if fitted on fewer than two rows."""
    total = model.sums_of_squares.sum()
    rows = [
        (
            component,
            sum_sq / (model.n_rows - 1),
            sum_sq / total if total else None,
            loadings.tolist(),
        )
        for component, (sum_sq, loadings) in enumerate(
            zip(model.sums_of_squares, model.loadings), 1
        )
        if model.n_rows > 1
    ]
    return create_local_df(
        spark,
        rows,
        "component int, eigenvalue double, variance_ratio double, loadings array<double>",
    )


def pca_project(model: PrincipalComponents, components: int | None = None) -> Column:
    """Project each row onto the leading components (all by default), using one matrix product per batch."""
    means = model.means
    weights = (model.loadings[:components] * model.scales).T

    def project(*columns: pa.Array) -> pa.Array:
        return to_list_array(np.nan_to_num(to_matrix(columns).T - means) @ weights)

    return arrow_udf(project, "array<double>")(*number_columns(model.features))
