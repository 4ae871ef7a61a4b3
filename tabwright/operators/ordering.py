"""Skew-resistant ranks, running aggregates and row ranges that avoid single-task bottlenecks.

A window processes each of its partitions in one task. Here, oversized groups are split into slices
(contiguous key ranges) at sampled sort keys. The window runs within each slice, and the contribution
of the preceding slices is added from an offset table with one row per slice.

Sort keys are names or expressions, ascending with nulls first; see ``descending`` for the reverse.
They should uniquely identify a row within its group. The input is scanned up to three times, so
checkpoint it first if it is expensive to compute or nondeterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    count,
    desc_nulls_last,
    expr,
    get,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    when,
)

from tabwright.functions.expressions import (
    ColumnOrName,
    Names,
    as_column,
    as_list,
    quoted,
)
from tabwright.operators.skew import key_struct, sample_keys
from tabwright.runtime import create_local_df

SortKeys = ColumnOrName | Iterable[ColumnOrName]
Outputs = Mapping[str, ColumnOrName]

_SLICE = "_slice"


def _search_slices(
    keyed_df: DataFrame, boundaries: Column, num_slices: int
) -> DataFrame:
    """Add the index of the last boundary at or before each row's ``_slice_key``, or -1 if there is none.

    Each step of the binary search is its own projection, which Spark compiles; a lambda would be interpreted.
    """
    sliced_df = keyed_df.withColumn(_SLICE, lit(-1))
    for bit in reversed(range(num_slices.bit_length())):
        next_index = expr(f"{_SLICE} + {1 << bit}")
        should_advance = get(boundaries, next_index) <= F.col("_slice_key")
        sliced_df = sliced_df.withColumn(
            _SLICE, when(should_advance, next_index).otherwise(F.col(_SLICE))
        )
    return sliced_df


def _slice(
    df: DataFrame, by: list[str], sort_keys: list[Column]
) -> tuple[DataFrame, list[range]]:
    """Assign slice IDs to the rows of hot groups, and return the result with each group's range of IDs.

    Rows of other groups get a null ID. Without ``by``, the table is a single group with at least one slice.
    """
    sample = sample_keys(df, [*by, *sort_keys])
    hot_groups = sample.hot_groups(len(by))
    if by and not hot_groups:
        return df.withColumn(_SLICE, lit(None).cast("int")), []
    group_ends = list(accumulate(map(len, hot_groups))) or [1]
    boundaries = sort_array(
        sample.constant(list(chain.from_iterable(hot_groups)) or [()])
    )
    sliced_df = _search_slices(
        df.withColumn("_slice_key", key_struct([*by, *sort_keys])),
        boundaries,
        group_ends[-1],
    )
    if by:
        group_fields = sample.key_type.names[: len(by)]
        same_group = " AND ".join(
            f"_slice_start.{name} <=> _slice_key.{name}" for name in group_fields
        )
        sliced_df = sliced_df.withColumn("_slice_start", get(boundaries, _SLICE))
        sliced_df = sliced_df.withColumn(
            _SLICE, expr(f"IF({same_group}, {_SLICE}, NULL)")
        )
    return sliced_df.drop("_slice_key", "_slice_start"), list(
        map(range, [0, *group_ends], group_ends)
    )


def with_slice(
    df: DataFrame, order_by: SortKeys, by: Names, name: str = "slice"
) -> DataFrame:
    """Split hot ``by`` groups into sort key ranges with ascending IDs. Other groups get a null ID."""
    sliced_df, _ = _slice(
        df, as_list(by), [as_column(key) for key in as_list(order_by)]
    )
    return sliced_df.withColumnRenamed(_SLICE, name)


def _null_safe_add(left, right):
    return right if left is None else left if right is None else left + right


def _slice_contributions(kind: str, partials: list) -> Iterator:
    """Compute what the rest of a group contributes to each slice, given the per-slice partial aggregates."""
    if kind == "latest":
        return accumulate(
            [None, *partials[:-1]], lambda acc, value: acc if value is None else value
        )
    prefix_sums = accumulate([None, *partials[:-1]], _null_safe_add)
    if kind == "sum":
        return prefix_sums
    suffix_sums = reversed(list(accumulate([None, *partials[:0:-1]], _null_safe_add)))
    return map(_null_safe_add, prefix_sums, suffix_sums)


def _carried(
    df: DataFrame, groups: list[range], aggregates: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Build the offset table, with one row per slice and a ``_carried<i>`` column per aggregate.

    Its size is bounded by the key sample.
    """
    names = [f"_carried{index}" for index in range(len(aggregates))]
    partials_df = df.groupBy(_SLICE).agg(
        *[agg_expr.alias(name) for name, (_, agg_expr) in zip(names, aggregates)]
    )
    partials_by_slice = {row[_SLICE]: row.asDict() for row in partials_df.collect()}
    offset_rows = []
    for group in groups:
        columns = [
            _slice_contributions(
                kind,
                [partials_by_slice.get(slice_id, {}).get(name) for slice_id in group],
            )
            for name, (kind, _) in zip(names, aggregates)
        ]
        offset_rows += zip(group, *columns)
    return create_local_df(df.sparkSession, offset_rows, partials_df.schema)


def with_window_columns(
    df: DataFrame,
    order_by: SortKeys,
    by: Names = (),
    *,
    rank: str | None = None,
    sums: Outputs | None = None,
    totals: Outputs | None = None,
    latest: Outputs | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Add window columns within each ``by`` group, all in one shuffle.

    ``rank`` names a 1-based row number column. The mappings go from output name to input value: ``sums`` are
    running sums including the current row, ``totals`` are sums over the whole group, and ``latest`` is the
    last non-null value up to the current row. ``limit`` keeps the rows up to that rank.
    """
    by = as_list(by)
    sort_keys = [as_column(key) for key in as_list(order_by)]
    sliced_df, groups = _slice(df, by, sort_keys)
    window = Window.partitionBy(*map(as_column, by), _SLICE).orderBy(*sort_keys)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    outputs: dict[str, Column] = {}
    aggregates: list[tuple[str, Column]] = []
    if rank:
        outputs[rank] = row_number().over(window).cast("long")
        aggregates.append(("sum", count("*")))
    for kind, frame, values in (
        ("sum", running_frame, sums),
        ("total", full_frame, totals),
    ):
        for name, value in (values or {}).items():
            outputs[name] = F.sum(as_column(value)).over(frame)
            aggregates.append((kind, F.sum(as_column(value))))
    for name, value in (latest or {}).items():
        value = as_column(value)
        outputs[name] = last(value, ignorenulls=True).over(running_frame)
        aggregates.append(
            ("latest", max_by(value, when(value.isNotNull(), key_struct(sort_keys))))
        )

    if any(len(group) > 1 for group in groups):
        sliced_df = sliced_df.join(
            broadcast(_carried(sliced_df, groups, aggregates)), _SLICE, "left"
        )
        for index, (name, (kind, _)) in enumerate(zip(outputs, aggregates)):
            local = outputs[name]
            offset = F.col(f"_carried{index}")
            outputs[name] = (
                coalesce(local, offset)
                if kind == "latest"
                else coalesce(local + offset, local, offset)
            )
        if limit is not None:
            sliced_df = sliced_df.filter(coalesce("_carried0", lit(0)) < limit)
    result = sliced_df.withColumns(outputs).selectExpr(
        *map(quoted, dict.fromkeys([*df.columns, *outputs]))
    )
    return result if limit is None else result.filter(as_column(rank) <= limit)


def with_rank(
    df: DataFrame,
    order_by: SortKeys,
    by: Names = (),
    name: str = "rank",
    limit: int | None = None,
    data_type: str = "bigint",
) -> DataFrame:
    """Add a 1-based row number within each group, optionally keeping only the first ``limit`` rows."""
    by = as_list(by)
    # Up to this threshold, Spark applies the group limit before the shuffle, which already handles skew.
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if by and limit is not None and limit <= group_limit_threshold:
        window = Window.partitionBy(*map(as_column, by)).orderBy(
            *map(as_column, as_list(order_by))
        )
        ranked_df = df.withColumn(name, row_number().over(window)).filter(
            as_column(name) <= limit
        )
    else:
        ranked_df = with_window_columns(df, order_by, by, rank=name, limit=limit)
    return ranked_df.withColumn(name, as_column(name).cast(data_type))


def sort_rows(df: DataFrame, by: SortKeys, desc: bool = False) -> DataFrame:
    """Sort all rows, with nulls last in either direction."""
    direction = desc_nulls_last if desc else asc_nulls_last
    return df.orderBy(*[direction(as_column(key)) for key in as_list(by)])


def slice_rows(
    df: DataFrame, order_by: SortKeys, stop: int, start: int = 0, name: str = "row_no"
) -> DataFrame:
    """Return the rows at positions ``start`` to ``stop - 1``, with their 0-based position in column ``name``.

    The first sort key is ranked on its own to find an upper bound, so the other columns are read and sorted
    only up to that bound.
    """
    first_key = as_column(as_list(order_by)[0])
    upper_bound = (
        with_rank(df.select(first_key.alias("key")), "key", limit=stop)
        .agg(F.max("key"))
        .first()[0]
    )
    df = df.filter(first_key.isNull() | (first_key <= lit(upper_bound)))
    indexed_df = with_rank(df, order_by, name=name, limit=stop).withColumn(
        name, as_column(name) - 1
    )
    return indexed_df.filter(as_column(name) >= start)


def top_k(df: DataFrame, col: ColumnOrName, key: SortKeys, k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the largest non-null ``col``, breaking ties by ascending ``key``."""
    value = as_column(col)
    return (
        df.filter(value.isNotNull())
        .orderBy(value.desc(), *map(as_column, as_list(key)))
        .limit(k)
    )
