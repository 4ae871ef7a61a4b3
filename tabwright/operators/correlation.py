"""Pearson correlations over pairwise-complete rows.

Every result has ``n_pairs``, the number of rows where both columns are present, and ``correlation``, which is
null if there are fewer than two such rows or either column is constant across them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tabwright.operators.moments import pairwise_moments
from tabwright.operators.ordering import with_rank
from tabwright.operators.reshape import numeric_columns
from tabwright.runtime import create_local_df
from tabwright.sources.storage import checkpoint


def _correlate(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Compute one correlation row for each ``(block, column_a, column_b)`` in ``pairs``, in a single scan."""
    cols = list(dict.fromkeys(chain.from_iterable(pair for _, *pair in pairs)))
    col_indices = {name: index for index, name in enumerate(cols)}
    pairs_df = create_local_df(
        df.sparkSession,
        [
            (block, a, b, *sorted((col_indices[a], col_indices[b])))
            for block, a, b in pairs
        ],
        "block string, column_a string, column_b string, a bigint, b bigint",
    )
    coefficient = "IF(a = b, 1, greatest(-1, least(1, products / sqrt(squares_a) / sqrt(squares_b))))"
    return pairs_df.join(pairwise_moments(df, cols), ["a", "b"], "left").selectExpr(
        "block",
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n_pairs",
        f"IF(squares_a > 0 AND squares_b > 0, {coefficient}, NULL) AS correlation",
    )


def corr_blocks(df: DataFrame, blocks: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute the correlation matrix of each named column group, as ``block, column_a, column_b`` rows."""
    return _correlate(
        df,
        [
            (block, a, b)
            for block, cols in blocks.items()
            for a, b in product(cols, repeat=2)
        ],
    )


def corr_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Correlate every ordered pair ``column_a, column_b`` of ``cols`` (default: all numeric columns)."""
    return corr_blocks(df, {"all": numeric_columns(df) if cols is None else cols}).drop(
        "block"
    )


def corr_with(
    df: DataFrame, target: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Correlate each ``column_name`` with ``target`` and assign a ``rank`` by ascending correlation."""
    pairs = [
        ("all", name, target)
        for name in (numeric_columns(df) if cols is None else cols)
    ]
    corr_df = checkpoint(
        _correlate(df, pairs).selectExpr(
            "column_a AS column_name", "n_pairs", "correlation"
        )
    )
    return with_rank(
        corr_df,
        [isnull("correlation"), F.round("correlation", 9), "column_name"],
        data_type="int",
    )
