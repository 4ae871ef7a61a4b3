"""Missing value imputation and outlier replacement.

Each fitting function takes the training data and returns a fitted transformer. Transformers are callable, so
``test_df.transform(impute_mean(train_df, cols))`` applies one without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, element_at, lit, pmod, when

from tabwright.functions.expressions import (
    Names,
    as_column,
    as_list,
    count_at_most,
    literal,
    quoted,
)
from tabwright.functions.numbers import round_to
from tabwright.operators.aggregates import group_count
from tabwright.operators.distribution import Distribution
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import top_k, with_rank
from tabwright.operators.profiles import column_statistics
from tabwright.operators.reshape import numeric_columns
from tabwright.operators.sampling import seeded_hash
from tabwright.sources.storage import checkpoint

# Hot-deck imputation inlines up to this many distinct donor values as literals to avoid a join.
MAX_INLINE_DONORS = 4096


def fill_constant(
    df: DataFrame, value: float = -2, cols: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls in ``cols`` (default: all numeric columns) with a sentinel value."""
    return df.fillna(
        value,
        [quoted(name) for name in (numeric_columns(df) if cols is None else cols)],
    )


@dataclass(frozen=True)
class Fill:
    """Fills nulls with one fitted value per column. Columns that had no training values keep their nulls."""

    values: dict[str, Any]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(as_column(name), lit(value))
                for name, value in self.values.items()
            }
        )


def impute_mean(train: DataFrame, cols: Names) -> Fill:
    """Fit an imputer that fills nulls with the column mean."""
    # Clamp to [min, max] so floating-point error cannot shift the mean of a constant column.
    means = column_statistics(
        train, as_list(cols), mean="least(greatest(avg(value), min(value)), max(value))"
    )
    return Fill({name: row.mean for name, row in means.items()})


def impute_median(
    train: DataFrame, cols: Names, rounded: bool = False, q: float = 0.5
) -> Fill:
    """Fit an imputer that fills nulls with the exact quantile ``q`` (default: the median).

    If ``rounded`` is set, the fill value is rounded half-even to a whole number.
    """
    if q == 0:
        quantiles = column_statistics(train, as_list(cols), fill="min(value)")
    else:
        quantiles = {
            row.column_name: row
            for row in Distribution(train, cols).quantiles({"fill": q}).collect()
        }
    fill_values = {
        name: row.fill for name, row in quantiles.items() if row.fill is not None
    }
    return Fill(
        {
            name: round(value, 0) if rounded else value
            for name, value in fill_values.items()
        }
    )


def impute_mode(train: DataFrame, cols: Names) -> Fill:
    """Fit an imputer that fills nulls with the most frequent value, breaking ties by the smallest value."""
    modes = {
        name: top_k(group_count(train, name), "n_rows", name, k=1).first()
        for name in as_list(cols)
    }
    return Fill({name: row[name] for name, row in modes.items() if row})


@dataclass(frozen=True)
class GroupFill:
    """Fills nulls in ``col`` with a value fitted per ``by`` group. Null and unseen groups keep their nulls."""

    col: str
    by: list[str]
    values: DataFrame

    def __call__(self, df: DataFrame) -> DataFrame:
        joined = left_join(df, self.values, self.by)
        return joined.withColumn(self.col, coalesce(as_column(self.col), "_fill")).drop(
            "_fill"
        )


def impute_group_median(
    train: DataFrame, col: str, by: Names, step: float | None = 0.5
) -> GroupFill:
    """Fit an imputer that fills nulls with each group's exact median, rounded half-up to a multiple of ``step``."""
    by = as_list(by)
    medians = Distribution(train, col, by).quantiles({"_fill": 0.5})
    fill_value = round_to("_fill", step, "half_up") if step else F.col("_fill")
    return GroupFill(
        col, by, checkpoint(medians.select(*by, fill_value.alias("_fill")))
    )


@dataclass(frozen=True)
class HotDeck:
    """Fills each null in ``col`` with a training value sampled by hashing the unique ``key``.

    The hash selects a position in the sorted observed values. Low-cardinality columns look it up in the
    cumulative counts; other columns join to the ranked ``donors``. Both strategies return the same value.
    """

    col: str
    key: list[str]
    seed: int
    n_observed: int
    starts: dict[float, int] | None
    donors: DataFrame | None

    def __call__(self, df: DataFrame) -> DataFrame:
        if self.n_observed == 0:
            return df
        value = as_column(self.col)
        position = pmod(seeded_hash(self.key, self.seed), lit(self.n_observed))
        if self.donors is None:
            index = count_at_most(
                literal(list(self.starts.values()), "array<bigint>"),
                len(self.starts),
                position,
            )
            donor_value = element_at(literal(list(self.starts), "array<double>"), index)
            return df.withColumn(
                self.col,
                coalesce(value, donor_value.cast(df.schema[self.col].dataType)),
            )
        null_rows = df.filter(value.isNull()).join(
            self.donors, F.col("_position") == position + 1
        )
        imputed = null_rows.withColumn(self.col, F.col("_donated")).drop(
            "_position", "_donated"
        )
        return df.filter(value.isNotNull()).unionByName(imputed)


def impute_hot_deck(train: DataFrame, col: str, key: Names, seed: int = 0) -> HotDeck:
    """Fit a hot-deck imputer that samples a numeric column's observed values uniformly with replacement."""
    key = as_list(key)
    counts = (
        group_count(train, col)
        .orderBy(as_column(col))
        .limit(MAX_INLINE_DONORS + 1)
        .collect()
    )
    if len(counts) <= MAX_INLINE_DONORS:
        start_offsets, n_observed = {}, 0
        for value, count in counts:
            start_offsets[float(value)] = n_observed
            n_observed += count
        return HotDeck(col, key, seed, n_observed, start_offsets, None)
    observed = train.filter(as_column(col).isNotNull()).select(
        *key, as_column(col).alias("_donated")
    )
    donors = checkpoint(
        with_rank(observed, ["_donated", *key], name="_position").drop(*key)
    )
    return HotDeck(col, key, seed, donors.count(), None, donors)


@dataclass(frozen=True)
class UpperTailReplacer:
    """Replaces values in ``col`` that exceed a threshold. Nulls are preserved."""

    col: str
    threshold: float | None
    replacement: float | None

    def __call__(self, df: DataFrame) -> DataFrame:
        value = as_column(self.col)
        return df.withColumn(
            self.col, when(value > self.threshold, self.replacement).otherwise(value)
        )


def replace_upper_tail(train: DataFrame, col: str, q: float = 0.9) -> UpperTailReplacer:
    """Fit a transformer that replaces values above quantile ``q`` with the median.

    The threshold is the sorted value at zero-based position ``floor(q * n)``.
    """
    stats = (
        Distribution(train, col)
        .quantiles({"median": 0.5}, stepped={"threshold": q})
        .first()
    )
    return (
        UpperTailReplacer(col, stats.threshold, stats.median)
        if stats
        else UpperTailReplacer(col, None, None)
    )
