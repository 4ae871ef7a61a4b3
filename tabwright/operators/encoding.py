"""Label encoding and one-hot encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from tabwright.functions.expressions import Names, as_column, as_list
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import with_rank
from tabwright.runtime import collect_bounded
from tabwright.sources.storage import checkpoint

MAX_ONE_HOT_LEVELS = 2000


@dataclass(frozen=True)
class Codebook:
    """Encodes the categories in ``cols`` as integer codes. Null and unseen categories map to null.

    ``table`` is the ``code, answer`` lookup table and can also be used for decoding. It is not collected
    to the driver because free text has unbounded cardinality.
    """

    cols: list[str]
    table: DataFrame
    row_key: str

    def __call__(self, df: DataFrame) -> DataFrame:
        encoded = df
        for name in self.cols:
            codes = self.table.select(
                F.col("answer").alias(name), F.col("code").alias("_code")
            )
            joined = left_join(encoded, codes, name, self.row_key, keys_like=df)
            encoded = joined.withColumn(name, F.col("_code")).drop("_code")
        return encoded


def index_shared(train: DataFrame, cols: Sequence[str], order_by: str) -> Codebook:
    """Fit a shared codebook for ``cols``, assigning zero-based codes by first appearance, column by column.

    Null is assigned a code in the lookup table like any other value.
    """
    unpivoted = train.select(
        order_by, posexplode(array(*map(as_column, cols))).alias("_place", "answer")
    )
    first_seen = unpivoted.groupBy("answer", "_place").agg(
        F.min(order_by).alias("_row")
    )
    if len(cols) > 1:
        aggregates = expr("min(_place) AS _place"), expr("min_by(_row, _place) AS _row")
        first_seen = first_seen.groupBy("answer").agg(*aggregates)
    ranked = with_rank(checkpoint(first_seen), ["_place", "_row"], data_type="int")
    return Codebook(
        list(cols),
        checkpoint(ranked.selectExpr("rank - 1 AS code", "answer")),
        order_by,
    )


def index_categories(train: DataFrame, col: str, order_by: str) -> Codebook:
    """Fit a codebook for one column, assigning zero-based codes by first appearance."""
    return index_shared(train, [col], order_by)


@dataclass(frozen=True)
class OneHot:
    """Replaces each column with 0/1 indicators named ``<column>_<level>``. Null and unseen levels map to all zeros."""

    levels: dict[str, list]

    @property
    def columns(self) -> list[str]:
        """The names of the indicator columns, in order."""
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def __call__(self, df: DataFrame) -> DataFrame:
        indicators = [
            as_column(name).eqNullSafe(level).cast("int")
            for name, levels in self.levels.items()
            for level in levels
        ]
        return df.withColumns(dict(zip(self.columns, indicators))).drop(*self.levels)


def one_hot(train: DataFrame, cols: Names, drop_first: bool = True) -> OneHot:
    """Fit a one-hot encoder with each column's levels in ascending order, dropping the first by default."""
    levels = {}
    for name in as_list(cols):
        values = train.select(as_column(name).alias("level")).dropna().distinct()
        sorted_levels = sorted(
            row.level
            for row in collect_bounded(values, MAX_ONE_HOT_LEVELS, f"levels of {name}")
        )
        levels[name] = sorted_levels[1:] if drop_first else sorted_levels
    return OneHot(levels)
