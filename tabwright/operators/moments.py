"""Single-pass means and co-moments of all column pairs, used for correlations and linear models.

A wide table has too many pairs for one SQL aggregate each, so every task reduces its Arrow batches with
matrix products and emits one row per pair. Spark merges these partial aggregates (Chan, Golub and LeVeque 1979).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tabwright.functions.expressions import number_columns, quoted
from tabwright.runtime import to_matrix

_PARTIAL_SCHEMA = (
    "part bigint, a bigint, b bigint, n double, origin_a double, origin_b double, "
    "offset_a double, offset_b double, squares_a double, squares_b double, products double"
)

# To avoid catastrophic cancellation, recompute a pair if centring leaves less than this fraction of a sum of squares.
_CANCELLATION_LIMIT = 1e-4


@dataclass(frozen=True)
class _PairSums:
    """Partial aggregates where entry ``[a, b]`` describes column a over the rows with both a and b present.

    Each mean is stored as an observed ``origin`` plus an ``offset``. This preserves precision for large values
    such as identifiers and gives a constant column a sum of squares of exactly 0.
    """

    n: np.ndarray
    origin: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def __add__(self, other: _PairSums) -> _PairSums:
        n = self.n + other.n
        other_fraction = other.n / np.maximum(n, 1)
        origin = np.where(self.n > 0, self.origin, other.origin)
        delta = (other.origin - origin) + (other.offset - self.offset)
        weight = self.n * other_fraction
        return _PairSums(
            n,
            origin,
            self.offset + delta * other_fraction,
            self.squares + other.squares + weight * delta * delta,
            self.products + other.products + weight * delta * delta.T,
        )


def _pair_sums(values: np.ndarray) -> _PairSums:
    """Compute pairwise sums for a matrix of shape ``(n_cols, n_rows)``, where NaN marks a missing value."""
    n_cols = len(values)
    present = ~np.isnan(values)
    first_values = np.nan_to_num(values[np.arange(n_cols), present.argmax(axis=1)])[
        :, None
    ]
    shifted = np.where(present, values - first_values, 0.0)
    mask = present.astype(float)
    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    origin = np.repeat(first_values, n_cols, axis=1)
    offset = sums / np.maximum(n, 1)
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - sums * offset.T
    imprecise = squares < _CANCELLATION_LIMIT * raw_squares
    for a, b in zip(*np.nonzero(np.triu(imprecise | imprecise.T))):
        pair = values[[a, b]][:, present[a] & present[b]]
        pair_indices = ([a, b], [b, a])
        origin[pair_indices] = pair[:, 0]
        pair = pair - pair[:, :1]
        offset[pair_indices] = pair.mean(axis=1)
        pair -= pair.mean(axis=1, keepdims=True)
        squares[pair_indices], products[pair_indices] = (pair**2).sum(axis=1), pair[
            0
        ] @ pair[1]
    return _PairSums(n, origin, offset, squares, products)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, _PairSums] = {}
    for batch in batches:
        parts = batch["part"].to_numpy()
        values = to_matrix(batch.columns[1:])
        for part in np.unique(parts).tolist():
            sums = _pair_sums(values.compress(parts == part, axis=1))
            totals[part] = totals[part] + sums if part in totals else sums
    for part, sums in totals.items():
        a, b = np.nonzero(np.triu(sums.n))
        fields = {"part": np.full(len(a), part), "a": a, "b": b, "n": sums.n[a, b]}
        for name, matrix in (
            ("origin", sums.origin),
            ("offset", sums.offset),
            ("squares", sums.squares),
        ):
            fields |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(fields | {"products": sums.products[a, b]})


def pairwise_moments(
    df: DataFrame, cols: Sequence[str], part: str | None = None
) -> DataFrame:
    """Compute moments for each pair of column indices ``a <= b`` over pairwise-complete rows.

    Returns ``part, a, b, n, mean_a, mean_b`` and the centred sums ``squares_a, squares_b, products``.
    ``part`` may name a non-null, low-cardinality integer column to group by, such as a fold ID.
    Pairs with no complete rows are omitted.
    """
    numeric_df = df.select(
        expr(f"CAST({quoted(part) if part else 0} AS BIGINT) AS part"),
        *number_columns(cols),
    )
    window = "OVER (PARTITION BY part, a, b)"
    partials = (
        numeric_df.mapInArrow(_partial_moments, _PARTIAL_SCHEMA)
        .selectExpr("*", *[f"min(origin_{s}) {window} AS base_{s}" for s in "ab"])
        .selectExpr(
            "*", *[f"(origin_{s} - base_{s}) + offset_{s} AS own_{s}" for s in "ab"]
        )
        .selectExpr(
            "*",
            *[
                f"own_{s} - sum(n * own_{s}) {window} / sum(n) {window} AS gap_{s}"
                for s in "ab"
            ],
        )
    )
    return partials.groupBy("part", "a", "b").agg(
        expr("CAST(sum(n) AS BIGINT) AS n"),
        *[expr(f"min(base_{s}) + sum(n * own_{s}) / sum(n) AS mean_{s}") for s in "ab"],
        *[
            expr(f"sum(squares_{s} + n * gap_{s} * gap_{s}) AS squares_{s}")
            for s in "ab"
        ],
        expr("sum(products + n * gap_a * gap_b) AS products"),
    )


@dataclass(frozen=True)
class Scatter:
    """The row count, column means and centred cross products of a table. Adding two merges their statistics."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    def __add__(self, other: Scatter) -> Scatter:
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Scatter(
            n,
            self.mean + delta * (other.n / n),
            self.products + other.products + between_scatter,
        )

    @staticmethod
    def pool(parts: Sequence[Scatter]) -> Scatter | None:
        """Merge ``parts`` into a single ``Scatter``, or return None if the sequence is empty."""
        return reduce(Scatter.__add__, parts) if parts else None


def scatter_matrices(
    df: DataFrame, cols: Sequence[str], part: str | None = None
) -> dict[int, Scatter]:
    """Compute the scatter matrix of ``cols`` for each value of ``part`` (0 if omitted). Nulls are mean-imputed."""
    n_cols = len(cols) + 1
    # The appended constant column is never null, so pairing it with itself gives the row count.
    moments = (
        pairwise_moments(df.withColumn("_one", lit(1)), [*cols, "_one"], part)
        .toArrow()
        .to_pandas()
    )
    scatters = {}
    for part_id, rows in moments.groupby("part"):
        a, b = rows["a"].to_numpy(), rows["b"].to_numpy()
        mean = np.zeros(n_cols)
        products = np.zeros((n_cols, n_cols))
        mean[a[a == b]] = rows["mean_a"][a == b]
        recentred = rows["products"] + rows["n"] * (rows["mean_a"] - mean[a]) * (
            rows["mean_b"] - mean[b]
        )
        products[a, b] = products[b, a] = recentred
        scatters[int(part_id)] = Scatter(
            int(rows["n"].max()), mean[:-1], products[:-1, :-1]
        )
    return scatters
