"""Chart data for histograms, scatter plots and trend lines, computed without sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit, posexplode

from tabwright.functions.expressions import (
    ColumnOrName,
    Names,
    as_column,
    as_list,
    count_at_most,
    double_array,
    double_sql,
    literal,
)
from tabwright.functions.numbers import equal_width_bin
from tabwright.operators.profiles import column_statistics
from tabwright.runtime import create_local_df

_Z_SCORE_95 = 1.96


def histogram(df: DataFrame, col: ColumnOrName, edges: Sequence[float]) -> DataFrame:
    """Compute ``n_values`` and ``share`` for each bin defined by the ascending ``edges``.

    Each bin includes its lower edge, and the last also includes its upper edge. Out-of-range values are ignored.
    """
    edges = [float(edge) for edge in edges]
    values = df.select(as_column(col).cast("double").alias("value")).filter(
        F.col("value").between(edges[0], edges[-1])
    )
    bin_index = (
        count_at_most(
            literal(edges[:-1], "array<double>"), len(edges) - 1, F.col("value")
        )
        - 1
    )
    counts = dict(values.groupBy(bin_index.alias("bin")).count().collect())
    total = sum(counts.values())
    bins = [
        (
            index,
            lower,
            upper,
            counts.get(index, 0),
            counts.get(index, 0) / total if total else None,
        )
        for index, (lower, upper) in enumerate(pairwise(edges))
    ]
    schema = (
        "bin int, lower_edge double, upper_edge double, n_values bigint, share double"
    )
    return create_local_df(df.sparkSession, bins, schema)


def pair_grid(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = 10,
    measures: Mapping[str, Column] | None = None,
    ranges_from: DataFrame | None = None,
) -> DataFrame:
    """Compute a 2D histogram with equal-width bins for every pair of ``cols``.

    Returns ``column_a, column_b, bin_a, bin_b, n_rows`` for the non-empty cells, plus the aggregates in
    ``measures``, which a chart can map to colour or size. Bins span each column's range in ``ranges_from``,
    which defaults to ``df``.
    """
    ranges = column_statistics(
        df if ranges_from is None else ranges_from,
        cols,
        low="min(value)",
        high="max(value)",
    )
    bin_cols = {
        f"_bin{index}": equal_width_bin(
            as_column(name).cast("double"),
            expr(double_sql(ranges[name].low)),
            expr(double_sql(ranges[name].high)),
            lit(bins),
        )
        for index, name in enumerate(cols)
    }
    cell_ids_sql = ", ".join(
        f"{a} * {bins} + {b}" for a, b in combinations(bin_cols, 2)
    )
    cell_stats = (
        df.withColumns(bin_cols)
        .selectExpr("*", f"posexplode(array({cell_ids_sql})) AS (_pair, _cell)")
        .filter("_cell IS NOT NULL")
        .groupBy("_pair", "_cell")
        .agg(
            count("*").alias("n_rows"),
            *[measure.alias(name) for name, measure in (measures or {}).items()],
        )
    )
    pair = get(literal(list(combinations(cols, 2)), "array<array<string>>"), "_pair")
    return cell_stats.select(
        pair[0].alias("column_a"),
        pair[1].alias("column_b"),
        expr(f"CAST(_cell DIV {bins} AS INT) AS bin_a"),
        expr(f"_cell % {bins} AS bin_b"),
        "n_rows",
        *(measures or {}),
    )


def trend_line(
    df: DataFrame, x: Names, y: ColumnOrName, points: int = 100
) -> DataFrame:
    """Fit a least-squares line of ``y`` on each ``x`` column, with a 95% confidence band for the mean.

    Returns ``feature, point, x, slope, intercept, fitted, band_low, band_high`` at evenly spaced points
    across the feature's range. Features that are constant or have fewer than three rows are omitted.
    """
    features = as_list(x)
    pairs = df.select(
        as_column(y).cast("double").alias("y"),
        posexplode(double_array(features)).alias("place", "v"),
    )
    aggregates = (
        "count(*) AS n",
        "min(v) AS low",
        "max(v) AS high",
        "avg(v) AS centre",
        "regr_sxx(y, v) AS sxx",
        "regr_syy(y, v) AS syy",
        "regr_slope(y, v) AS slope",
        "regr_intercept(y, v) AS intercept",
    )
    fits = (
        pairs.dropna()
        .groupBy("place")
        .agg(*map(expr, aggregates))
        .filter("n >= 3 AND high > low")
    )
    residual_variance = "greatest(syy - slope * slope * sxx, 0) / (n - 2)"
    margin = f"{double_sql(_Z_SCORE_95)} * sqrt({residual_variance} * (1 / n + pow(x - centre, 2) / sxx))"
    return (
        fits.withColumn("feature", get(literal(features, "array<string>"), "place"))
        .withColumn("point", expr(f"explode(sequence(0, {points - 1}))"))
        .withColumn("x", expr(f"low + (high - low) * point / {points - 1}"))
        .withColumn("fitted", expr("intercept + slope * x"))
        .selectExpr(
            "feature",
            "point",
            "x",
            "slope",
            "intercept",
            "fitted",
            f"fitted - {margin} AS band_low",
            f"fitted + {margin} AS band_high",
        )
    )
