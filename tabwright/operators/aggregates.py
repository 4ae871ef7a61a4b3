"""Counts, sums and rates per key.

All use map-side partial aggregation, so a hot key shuffles only one row per task. Rows with a null key
are excluded, and the sum of an all-null group is 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from tabwright.functions.dates import calendar_month
from tabwright.functions.expressions import (
    ColumnOrName,
    Names,
    as_column,
    as_list,
    descending,
    quoted,
)
from tabwright.operators.ordering import with_rank
from tabwright.operators.reshape import cast_columns, derive_columns, stack_columns
from tabwright.runtime import collect_bounded
from tabwright.sources.storage import checkpoint

MAX_CROSSTAB_COLUMNS = 1000


def _group_by_non_null_keys(df: DataFrame, keys: Names):
    key_cols = [quoted(key) for key in as_list(keys)]
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols)).groupBy(
        *key_cols
    )


def _sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce(F.sum(as_column(value)), lit(0))


def group_sum(
    df: DataFrame, keys: Names, col: str, name: str | None = None
) -> DataFrame:
    """Sum ``col`` per key."""
    return _group_by_non_null_keys(df, keys).agg(_sum_or_zero(col).alias(name or col))


def group_mean(df: DataFrame, keys: Names, cols: Names, prefix: str = "") -> DataFrame:
    """Average each column per key, ignoring nulls. The mean of an all-null group is null."""
    return _group_by_non_null_keys(df, keys).agg(
        *[
            expr(f"avg({quoted(col)}) AS {quoted(prefix + col)}")
            for col in as_list(cols)
        ]
    )


def group_count(
    df: DataFrame, keys: Names, col: str | None = None, name: str = "n_rows"
) -> DataFrame:
    """Count the rows per key, or the non-null values of ``col`` if given."""
    return _group_by_non_null_keys(df, keys).agg(
        count(as_column(col) if col else "*").alias(name)
    )


def value_counts(
    df: DataFrame,
    col: str,
    where: Column | None = None,
    by: Names = (),
    name: str = "n_rows",
) -> DataFrame:
    """Count each value and add its ``rank`` per ``by`` group, by descending count with ties broken by value."""
    counts = group_count(
        df if where is None else df.filter(where), [*as_list(by), col], name=name
    )
    return with_rank(checkpoint(counts), [*descending(name), col], by)


def distinct_values(
    df: DataFrame, col: str, order_by: str | None = None, by: Names = ()
) -> DataFrame:
    """Return distinct values per ``by`` group, including null, with the minimum ``order_by`` as ``first_seen``."""
    keys = [quoted(name) for name in [*as_list(by), col]]
    if order_by is None:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.min(as_column(order_by)).alias("first_seen"))


def crosstab(
    df: DataFrame,
    row: Names,
    col: str,
    values: Mapping[str, Any] | None = None,
    total: str = "n_total",
) -> DataFrame:
    """Build a zero-filled contingency table, with a ``total`` that also counts unlisted and null values.

    ``values`` maps each output column to the value it counts; by default every value gets ``n_<value>``.
    """
    pivot_col = as_column(col)
    if values is None:
        levels = collect_bounded(
            df.select(pivot_col).dropna().distinct(),
            MAX_CROSSTAB_COLUMNS,
            f"values of {col}",
        )
        values = {f"n_{level}": level for (level,) in sorted(levels)}
    counts = [
        count_if(pivot_col == level).alias(name) for name, level in values.items()
    ]
    return _group_by_non_null_keys(df, row).agg(*counts, count("*").alias(total))


def answer_crosstabs(
    df: DataFrame, row: str, answers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Cross-tabulate ``row`` against several questions in a single pass.

    Returns ``row, question, answer, n_rows, n_total``, zero-filled for every listed answer.
    """
    cells = [
        struct(
            lit(question).alias("question"),
            lit(answer).alias("answer"),
            count_if(as_column(question) == answer).alias("n_rows"),
        )
        for question, choices in answers.items()
        for answer in choices
    ]
    counts = _group_by_non_null_keys(df, row).agg(
        array(*cells).alias("cells"), count("*").alias("n_total")
    )
    return counts.select(as_column(row), inline("cells"), "n_total")


def multi_answer_crosstab(
    df: DataFrame,
    answer_cols: Sequence[str],
    by: str,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Unpivot the answer columns and count each ``answer`` by the values of ``by``."""
    unpivoted = stack_columns(df, answer_cols, keep=[by]).withColumnRenamed(
        "value", "answer"
    )
    return crosstab(unpivoted, "answer", by, values)


def target_rate(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Compute the positive rate of a 0/1 target per category of each feature, ranked in descending order.

    Returns ``feature, value, n_positive, n_negative, rate, rank``, with the values cast to strings.
    """
    unpivoted = stack_columns(
        cast_columns(df, dict.fromkeys(cols, "string")), cols, keep=[target]
    )
    counts = crosstab(
        unpivoted, ["column_name", "value"], target, {"n_positive": 1, "n_negative": 0}
    )
    rates = counts.selectExpr(
        "column_name AS feature",
        "value",
        "n_positive",
        "n_negative",
        "try_divide(n_positive, n_positive + n_negative) AS rate",
    )
    return with_rank(checkpoint(rates), [*descending("rate"), "value"], "feature")


def entity_rates(
    df: DataFrame, key: Names, label: str, event: str = "positive"
) -> DataFrame:
    """Compute ``<event>_count`` (the sum of a 0/1 label), ``impression_count`` and ``<event>_rate`` per key."""
    counts = _group_by_non_null_keys(df, key).agg(
        _sum_or_zero(label).alias(f"{event}_count"),
        count("*").alias("impression_count"),
    )
    return derive_columns(
        counts, ratios={f"{event}_rate": (f"{event}_count", "impression_count")}
    )


def positives_per_group(df: DataFrame, group: Names, label: str) -> DataFrame:
    """Count the groups (``n_groups``) by their number of positive rows (``n_positives``)."""
    return group_count(
        group_sum(df, group, label, "n_positives"), "n_positives", name="n_groups"
    )


def monthly_totals(
    df: DataFrame, ts: ColumnOrName, col: str, name: str | None = None
) -> DataFrame:
    """Compute ``n_rows`` and the sum of ``col`` per ``month``. Null timestamps are grouped under 'unknown'."""
    by_month = df.groupBy(calendar_month(ts).alias("month"))
    return by_month.agg(
        count("*").alias("n_rows"), _sum_or_zero(col).alias(name or col)
    )
