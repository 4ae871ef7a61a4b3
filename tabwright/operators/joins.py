"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tabwright.functions.expressions import Names, as_list, quoted
from tabwright.operators.skew import KeySample, count_hot_keys, key_struct, sample_keys
from tabwright.sources.storage import checkpoint_as_table

_SALT = "_salt"

# Row numbers that differ only in this many low-order bits go to the same shuffle partition.
_RUN_BITS = 5


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_scan_only(plan) -> bool:
    if plan.nodeName() in ("Project", "Filter"):
        return _is_scan_only(plan.child())
    return plan.nodeName() in ("LogicalRelation", "LocalRelation")


def _skew_aware_join(
    df: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    row_key: Names | None,
    sampler: Callable[[], KeySample],
) -> DataFrame:
    """Join with the left side's hot keys salted, unless the right side is small enough for Spark to broadcast.

    The planner estimates an aggregate to be as large as its input, so a derived right side that looks too large
    is materialized and measured before resorting to a shuffle of the left side. Plain table scans are used as is.
    Only hot keys are salted, so only their right-side rows are replicated.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = _estimate_size_bytes(right)
    if 0 <= broadcast_threshold < size_bytes and not _is_scan_only(
        right._jdf.queryExecution().optimizedPlan()
    ):
        right = checkpoint_as_table(right)
        size_bytes = _estimate_size_bytes(right)
    if size_bytes <= broadcast_threshold:
        return df.join(right, on, how)
    sample = sampler()
    hot_groups = sample.hot_groups(len(on))
    if not hot_groups:
        return df.join(right, on, how)
    n_hot_salts = 2 * max(map(len, hot_groups))
    is_hot = array_contains(
        sample.constant([g[0] for g in hot_groups]),
        key_struct(on).try_cast(sample.key_type),
    )
    n_salts = when(is_hot, n_hot_salts).otherwise(1).cast("long")
    row_hash = xxhash64(*map(quoted, as_list(row_key or df.columns)))
    salted = df.withColumn(_SALT, pmod(row_hash, n_salts))
    replicated = right.withColumn(
        _SALT, explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def left_join(
    df: DataFrame,
    right: DataFrame,
    on: Names,
    row_key: Names | None = None,
    keys_like: DataFrame | None = None,
    left_rows: str | None = None,
) -> DataFrame:
    """Left join ``df`` with ``right``, handling skewed keys. Null join keys never match.

    ``row_key`` names the columns that distinguish rows with the same join key (default: all columns).
    ``keys_like`` is a cheaper DataFrame with the same keys as ``df``, sampled to detect hot keys. Sampling is
    skipped if ``left_rows`` names a column of ``right`` that holds the row count of ``df`` for each key.
    """
    on = as_list(on)
    if left_rows:
        sampler = partial(count_hot_keys, right, on, left_rows)
    else:
        sampler = partial(sample_keys, df if keys_like is None else keys_like, on)
    right_cols = [name for name in right.columns if name not in on]
    return _skew_aware_join(df, right, on, "left", row_key, sampler).selectExpr(
        *map(quoted, df.columns + right_cols)
    )


def _filtering_join(
    df: DataFrame, keys: DataFrame, on: list[str], how: str, row_key: Names | None
) -> DataFrame:
    joined = _skew_aware_join(
        df, keys.select(*on).distinct(), on, how, row_key, partial(sample_keys, df, on)
    )
    return joined.selectExpr(*map(quoted, df.columns))


def semi_join(
    df: DataFrame, keys: DataFrame, on: Names, row_key: Names | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose join key has a match in ``keys``."""
    return _filtering_join(df, keys, as_list(on), "left_semi", row_key)


def anti_join(
    df: DataFrame, keys: DataFrame, on: Names, row_key: Names | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose join key has no match in ``keys``."""
    return _filtering_join(df, keys, as_list(on), "left_anti", row_key)


def _join_by_key_range(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    renamed_right = right.withColumnsRenamed({key: "_other_key", "_run": "_other_run"})
    # Use >= and <= because an equality would make this an equi-join key, and Spark would hash-partition by it.
    join_condition = expr(
        f"_run = _other_run AND {quoted(key)} >= _other_key AND {quoted(key)} <= _other_key"
    )
    return left.join(renamed_right, join_condition, "left").drop(
        "_other_key", "_other_run"
    )


def align_columns(
    df: DataFrame, others: Sequence[DataFrame], key: Names, in_runs: bool = False
) -> DataFrame:
    """Left join ``df`` with each of ``others`` on a shared unique ``key``.

    With ``in_runs``, the key must be a single integer column, and runs of consecutive keys stay in one partition.
    When adjacent rows are similar, as in a log, this greatly improves shuffle and output file compression.
    """
    if not in_runs:
        return reduce(
            lambda left, right: left.join(right, as_list(key), "left"), others, df
        )
    [key_col] = as_list(key)
    tables = [
        table.withColumn("_run", shiftright(quoted(key_col), _RUN_BITS))
        for table in (df, *others)
    ]
    joined = reduce(partial(_join_by_key_range, key=key_col), tables).drop("_run")
    return joined.selectExpr(*map(quoted, dict.fromkeys([key_col, *joined.columns])))
