"""Exact quantiles, box plot statistics, densities and normality checks for numeric columns.

All statistics derive from one frequency table. It is built with map-side aggregation, so even a heavily
skewed value reduces to a single row, and no aggregate ever holds a whole column in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, posexplode

from tabwright.functions.expressions import (
    Names,
    as_column,
    as_list,
    double_array,
    double_sql,
    literal,
    quoted,
)
from tabwright.functions.normal import log_normal_cdf, normal_density, normal_quantile
from tabwright.functions.numbers import equal_width_bin, log1p
from tabwright.operators.joins import align_columns, left_join
from tabwright.operators.ordering import with_window_columns
from tabwright.operators.reshape import drop_null_rows
from tabwright.sources.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Anderson-Darling critical values for a normal distribution with estimated parameters (Stephens 1974).
CRITICAL_VALUES = {"15%": 0.576, "10%": 0.656, "5%": 0.787, "2.5%": 0.918, "1%": 1.092}

# Frequent values are exploded back into rows in chunks of this size to spread the work across tasks.
_RUN_LENGTH = 50_000


def _value_at(position: str) -> str:
    """Build a SQL aggregate for the value at a zero-based position in the sorted column."""
    return f"max(IF(below <= {position}, value, NULL))"


def _quantile(p: float) -> str:
    position = f"({double_sql(p)} * (n_values - 1))"
    lower = _value_at(f"floor({position})")
    upper = _value_at(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


class Distribution:
    """The empirical distribution of each column in ``cols``, per ``by`` group.

    Every result starts with the ``by`` columns and ``column_name``. Rows with a null group key are excluded.
    """

    def __init__(self, df: DataFrame, cols: Names, by: Names = ()) -> None:
        cols, by = as_list(cols), as_list(by)
        self.keys = [*by, "column_name"]
        unpivoted = drop_null_rows(df, by).select(
            *by, posexplode(double_array(cols)).alias("_place", "value")
        )
        value_counts = unpivoted.groupBy(*by, "_place", "value").agg(
            expr("count(*) AS n")
        )
        column_name = get(literal(cols, "array<string>"), "_place").alias("column_name")
        self.frequencies = checkpoint(
            value_counts.select(*by, column_name, "value", "n")
        )

    def pooled(self) -> Distribution:
        """Merge all groups into one distribution, reusing their frequencies to avoid another scan."""
        merged = object.__new__(Distribution)
        merged.keys = ["column_name"]
        merged.frequencies = checkpoint(
            self.frequencies.groupBy("column_name", "value").agg(expr("sum(n) AS n"))
        )
        return merged

    @cached_property
    def cumulative(self) -> DataFrame:
        """The frequency table with the count ``below`` each value and the column's ``n_values`` and ``mean``."""
        n_non_null = expr("IF(value IS NULL, 0, n)")
        totals = {"n_values": n_non_null, "_sum": expr("value * n")}
        windowed = with_window_columns(
            self.frequencies,
            "value",
            self.keys,
            sums={"_upto": n_non_null},
            totals=totals,
        )
        return windowed.selectExpr(
            *map(quoted, self.keys),
            "value",
            "n",
            "_upto - n AS below",
            "n_values",
            "try_divide(_sum, n_values) AS mean",
        )

    def _per_column(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *[expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items()]
        )

    def _observed_with(self, statistics: DataFrame) -> DataFrame:
        """Left join the per-column ``statistics`` onto the frequencies of non-null values."""
        return left_join(
            self.frequencies.filter("value IS NOT NULL"),
            statistics,
            self.keys,
            row_key="value",
        )

    def quantiles(
        self,
        interpolated: Mapping[str, float],
        stepped: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Compute exact quantiles, using the mapping keys as output column names.

        ``interpolated`` quantiles are linearly interpolated at zero-based position ``p * (n - 1)`` of the
        sorted values. ``stepped`` quantiles take the value at position ``floor(p * n)``.
        """
        aggregates = {name: _quantile(p) for name, p in interpolated.items()}
        aggregates |= {
            name: _value_at(f"floor({double_sql(p)} * n_values)")
            for name, p in (stepped or {}).items()
        }
        return self._per_column(self.cumulative, **aggregates)

    @cached_property
    def summary(self) -> DataFrame:
        """Summary statistics: ``n_values, n_nulls, mean, std, min_value, q1, median, q3, max_value``.

        ``std`` is the sample standard deviation.
        """
        sum_of_squares = "IF(min(value) = max(value), 0, sum(n * pow(value - mean, 2)))"
        return checkpoint(
            self._per_column(
                self.cumulative,
                n_values="max(n_values)",
                n_nulls="sum(n) - max(n_values)",
                mean="least(greatest(max(mean), min(value)), max(value))",
                std=f"sqrt(try_divide({sum_of_squares}, max(n_values) - 1))",
                min_value="min(value)",
                **{name: _quantile(p) for name, p in QUARTILES.items()},
                max_value="max(value)",
            )
        )

    @property
    def _varying(self) -> DataFrame:
        return self.summary.filter("max_value > min_value")

    def normal_fit(self) -> DataFrame:
        """Fit a normal distribution by maximum likelihood, returning the ``mean`` and population ``std``."""
        std = expr("coalesce(std * sqrt((n_values - 1) / n_values), 0) AS std")
        return self.summary.filter("n_values > 0").select(*self.keys, "mean", std)

    def box_stats(self, whis: float = 1.5) -> DataFrame:
        """Compute the quartiles, whiskers and ``n_outliers`` for a box plot.

        Whiskers extend to the most extreme values within ``whis`` interquartile ranges of the box.
        """
        quartiles = self.summary.select(*self.keys, "n_values", *QUARTILES)
        fence_offset = (
            double_sql(whis)
            if whis == float("inf")
            else f"{double_sql(whis)} * (q3 - q1)"
        )
        is_inlier = f"value >= q1 - {fence_offset} AND value <= q3 + {fence_offset}"
        return self._per_column(
            self._observed_with(quartiles),
            **{name: f"max({name})" for name in ("n_values", *QUARTILES)},
            whisker_low=f"min(IF({is_inlier}, value, NULL))",
            whisker_high=f"max(IF({is_inlier}, value, NULL))",
            n_outliers=f"sum(IF({is_inlier}, 0, n))",
        )

    def density_histogram(self, max_bins: int = 50) -> DataFrame:
        """Compute a unit-area histogram using the Freedman-Diaconis rule, including empty bins.

        Returns ``bin, lower_edge, upper_edge, n_values, density``. Constant columns are omitted.
        """
        fd_bins = (
            "ceil((max_value - min_value) / (2 * (q3 - q1) / pow(n_values, 1 / 3)))"
        )
        n_bins = expr(
            f"CAST(least(IF(q3 > q1, {fd_bins}, floor(sqrt(n_values))), {max_bins}) AS INT) AS bins"
        )
        bin_spec = self._varying.select(
            *self.keys, expr("n_values AS total"), "min_value", "max_value", n_bins
        )
        bin_index = equal_width_bin(
            F.col("value"), F.col("min_value"), F.col("max_value"), F.col("bins")
        )
        counts = (
            self._observed_with(bin_spec)
            .groupBy(*self.keys, bin_index.alias("bin"))
            .agg(expr("sum(n) AS n"))
        )
        all_bins = bin_spec.selectExpr(
            "*",
            "explode(sequence(0, bins - 1)) AS bin",
            "(max_value - min_value) / bins AS width",
        )
        return align_columns(all_bins, [counts], [*self.keys, "bin"]).selectExpr(
            *map(quoted, self.keys),
            "bin",
            "min_value + bin * width AS lower_edge",
            "IF(bin = bins - 1, max_value, min_value + (bin + 1) * width) AS upper_edge",
            "coalesce(n, 0) AS n_values",
            "coalesce(n, 0) / (total * width) AS density",
        )

    def kde(
        self, points: int = 100, bandwidth: float | None = None, cut: float = 3.0
    ) -> DataFrame:
        """Compute a Gaussian kernel density estimate over all values, extending ``cut`` bandwidths past their range.

        The bandwidth defaults to Scott's rule, ``std * n ** -0.2``. Returns ``point, x, bandwidth, density``.
        Constant columns are omitted.
        """
        bandwidth_sql = (
            "std * pow(n_values, -0.2D)" if bandwidth is None else double_sql(bandwidth)
        )
        margin = f"{double_sql(cut)} * {bandwidth_sql}"
        grid_spec = self._varying.selectExpr(
            *map(quoted, self.keys),
            "n_values",
            f"{bandwidth_sql} AS bandwidth",
            f"min_value - {margin} AS low",
            f"max_value + {margin} AS high",
        )
        grid = (
            self._observed_with(grid_spec)
            .filter("bandwidth IS NOT NULL")
            .withColumn("point", expr(f"explode(sequence(0, {points - 1}))"))
            .withColumn("x", expr(f"low + (high - low) * point / {points - 1}"))
            .withColumn("height", normal_density(expr("(x - value) / bandwidth")))
        )
        return grid.groupBy(*self.keys, "point").agg(
            expr("max(x) AS x"),
            expr("max(bandwidth) AS bandwidth"),
            expr("sum(n * height) / max(n_values * bandwidth) AS density"),
        )

    def qq_points(self) -> DataFrame:
        """Compute a normal Q-Q plot point for every value, using Filliben plotting positions.

        Returns ``rank, value, normal_quantile`` and ``fitted``, the value predicted by the least-squares line.
        """
        chunks = self.cumulative.filter("value IS NOT NULL").withColumn(
            "start", expr(f"explode(sequence(below + 1, below + n, {_RUN_LENGTH}))")
        )
        position = """CASE rank WHEN n_values THEN pow(0.5D, 1 / n_values)
                                WHEN 1 THEN 1 - pow(0.5D, 1 / n_values)
                                ELSE (rank - 0.3175D) / (n_values + 0.365D) END"""
        points = checkpoint(
            chunks.repartition(*self.keys, "start")
            .withColumn(
                "rank",
                expr(
                    f"explode(sequence(start, least(start + {_RUN_LENGTH - 1}, below + n)))"
                ),
            )
            .withColumn("position", expr(position))
            .select(
                *self.keys,
                "rank",
                "value",
                normal_quantile(F.col("position")).alias("normal_quantile"),
            )
        )
        coefficients = self._per_column(
            points,
            slope="regr_slope(value, normal_quantile)",
            intercept="regr_intercept(value, normal_quantile)",
        )
        joined = left_join(points, coefficients, self.keys, row_key="rank")
        return joined.withColumn(
            "fitted", expr("intercept + slope * normal_quantile")
        ).drop("slope", "intercept")

    def anderson_darling(self) -> DataFrame:
        """Run the Anderson-Darling normality test, producing one row per significance level.

        Returns ``level, n_values, statistic, critical_value, rejected``. Constant columns are omitted.
        """
        observed = self.cumulative.filter("value IS NOT NULL")
        std_devs = self._varying.select(*self.keys, "std")
        z_scores = (
            left_join(
                observed,
                std_devs,
                self.keys,
                row_key="value",
                keys_like=self.frequencies,
            )
            .filter("std > 0")
            .withColumn("z", expr("(value - mean) / std"))
            .withColumns(
                {
                    "log_lower": log_normal_cdf(F.col("z")),
                    "log_upper": log_normal_cdf(-F.col("z")),
                }
            )
        )
        # For tied values, the weights 2i - 1 average to 2 * below + n.
        terms = "(2 * below + n) * log_lower + (2 * (n_values - below) - n) * log_upper"
        stats = self._per_column(
            z_scores,
            n_values="max(n_values)",
            statistic=f"-sum(n * (1 + ({terms}) / n_values))",
        )
        levels = explode(literal(CRITICAL_VALUES, "map<string,double>")).alias(
            "level", "asymptotic"
        )
        critical_value = expr(
            "asymptotic / (1 + 4 / n_values - 25 / pow(n_values, 2)) AS critical_value"
        )
        return (
            stats.select("*", levels)
            .select(*self.keys, "level", "n_values", "statistic", critical_value)
            .withColumn("rejected", expr("statistic > critical_value"))
        )


def analyze_target(
    df: DataFrame, col: str, scales: Sequence[str] = ("raw", "log")
) -> Distribution:
    """Return the distribution of non-negative target values on the original ('raw') and ``log1p`` ('log') scales."""
    target = as_column(col)
    return Distribution(
        df.filter(target >= 0).select(target.alias("raw"), log1p(target).alias("log")),
        scales,
    )
