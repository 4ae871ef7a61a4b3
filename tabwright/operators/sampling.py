"""Exact-size samples, holdout splits and cross-validation folds.

Sampling uses a seeded hash of a key, so it is deterministic across runs and independent of
partitioning. The hash threshold for a sample is found from bucket counts; the rows themselves are
never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, when, xxhash64

from tabwright.functions.expressions import Names, as_column, as_list
from tabwright.operators.joins import semi_join
from tabwright.operators.ordering import SortKeys, with_window_columns

# Each counting pass resolves this many bits of the hash threshold and returns at most 2**bits counts.
_BITS_PER_PASS = 12


def seeded_hash(key: Names, seed: int) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of ``key``."""
    return xxhash64(lit(seed), *map(as_column, as_list(key)))


def _exact_sample_condition(
    df: DataFrame, key_hash: Column, size: Callable[[int], int]
) -> Column:
    """Build a predicate that selects the ``size(n)`` lowest hashes among the ``n`` rows of ``df``."""
    candidates_df = df.select(key_hash.alias("draw"))
    remaining = None
    for shift in (*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0):
        counts_df = candidates_df.groupBy(shiftright("draw", shift)).agg(
            F.min("draw"), F.max("draw"), F.count("*")
        )
        buckets = sorted(row[1:] for row in counts_df.collect())
        if remaining is None:
            n_rows = sum(count for _, _, count in buckets)
            remaining = min(size(n_rows), n_rows)
            if remaining == 0:
                return lit(False)
        for min_hash, max_hash, count in buckets:
            if remaining <= count:
                break
            remaining -= count
        if remaining in (1, count) or min_hash == max_hash:
            break
        candidates_df = candidates_df.filter(col("draw").between(min_hash, max_hash))
    return key_hash <= (min_hash if remaining == 1 else max_hash)


def sample_n(df: DataFrame, n: int, key: Names, seed: int = 0) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer. ``key`` must be unique."""
    return df.filter(_exact_sample_condition(df, seeded_hash(key, seed), lambda _: n))


def holdout_split_column(
    df: DataFrame, key: Names, test_size: float, seed: int = 0, held_out: str = "test"
) -> Column:
    """Label ``ceil(n * test_size)`` of the ``n`` unique keys as ``held_out`` and the rest as 'train'.

    The returned expression applies to any table with that key, so related rows can be labelled without a join.
    """
    test_fraction = Fraction(str(test_size))
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    is_holdout = _exact_sample_condition(
        df, seeded_hash(key, seed), lambda n: math.ceil(n * test_fraction)
    )
    return when(is_holdout, held_out).otherwise("train")


def split_rows(
    df: DataFrame, key: Names, test_size: float = 0.25, seed: int = 0
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(n * test_size)`` random rows, else 'train'."""
    return df.withColumn("split", holdout_split_column(df, key, test_size, seed))


def split_groups(
    df: DataFrame,
    group: Names,
    test_size: float = 0.25,
    seed: int = 0,
    held_out: str = "validation",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``, holding out whole groups so that no group appears in both splits.

    Pass ``groups`` when a smaller table contains the same group keys as ``df``.
    """
    group_keys_df = (
        (df if groups is None else groups).select(*as_list(group)).distinct()
    )
    return df.withColumn(
        "split", holdout_split_column(group_keys_df, group, test_size, seed, held_out)
    )


def keep_positive_groups(
    df: DataFrame, group: Names, label: str, row_key: Names | None = None
) -> DataFrame:
    """Return all rows of the groups that contain at least one row where ``label`` is 1."""
    return semi_join(df, df.filter(as_column(label) == 1), group, row_key)


def assign_folds(
    df: DataFrame, k: int, order_by: SortKeys, stratify: Names = ()
) -> DataFrame:
    """Add ``fold``: ``k`` contiguous folds per stratum whose sizes differ by at most one, larger folds first."""
    if k < 2:
        raise ValueError("cross-validation needs at least two folds")
    ranked_df = with_window_columns(
        df, order_by, stratify, rank="_place", totals={"_size": lit(1)}
    )
    base_size = f"(_size DIV {k})"
    num_larger_folds = f"(_size % {k})"
    fold = expr(
        f"""CASE WHEN _place <= {num_larger_folds} * ({base_size} + 1) THEN (_place - 1) DIV ({base_size} + 1)
                 ELSE (_place - 1 - {num_larger_folds}) DIV {base_size} END"""
    )
    return ranked_df.withColumn("fold", fold.cast("int")).drop("_place", "_size")
