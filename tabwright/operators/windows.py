"""Group aggregate and window features.

Group statistics are aggregated first and joined back, and order-dependent operations run in slices
(key ranges), so no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    avg,
    collect_list,
    count,
    expr,
    inline,
    sort_array,
    struct,
    transform,
)

from tabwright.functions.dates import date_parts
from tabwright.functions.expressions import (
    ColumnOrName,
    Names,
    as_column,
    as_list,
    descending,
)
from tabwright.operators.aggregates import entity_rates, group_count
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import SortKeys, with_window_columns, with_rank
from tabwright.operators.skew import key_struct, sample_keys
from tabwright.sources.storage import checkpoint, checkpoint_as_table


def group_mean_features(
    df: DataFrame,
    keys: Mapping[str, str],
    cols: Sequence[str],
    row_key: Names | None = None,
    values_in: DataFrame | None = None,
) -> DataFrame:
    """Add the means of ``cols`` for several groupings. ``keys`` maps an output prefix to its grouping key.

    One scan computes the means of all grouping sets, plus the row counts used to detect hot keys. If ``df`` has
    only the keys, pass a table with the same rows that also contains ``cols`` as ``values_in``.
    """
    key_columns = list(dict.fromkeys(keys.values()))
    values_df = df if values_in is None else values_in
    grouped = values_df.groupingSets(
        [[as_column(key)] for key in key_columns], *map(as_column, key_columns)
    )
    means = [
        avg(as_column(col)).alias(f"_mean{index}") for index, col in enumerate(cols)
    ]
    stats_df = checkpoint_as_table(
        grouped.agg(F.grouping_id().alias("_set"), count("*").alias("_rows"), *means)
    )
    result = df
    for prefix, key in keys.items():
        grouping_id = sum(
            1 << bit
            for bit, other_key in enumerate(reversed(key_columns))
            if other_key != key
        )
        feature_cols = [
            F.col(f"_mean{index}").alias(prefix + col) for index, col in enumerate(cols)
        ]
        key_stats_df = stats_df.filter(F.col("_set") == grouping_id).select(
            as_column(key), "_rows", *feature_cols
        )
        result = left_join(result, key_stats_df, key, row_key, left_rows="_rows").drop(
            "_rows"
        )
    return result


def _argsort_with_arrays(
    df: DataFrame, group: str, col: str, order_by: str, name: str
) -> DataFrame:
    fields = list(
        dict.fromkeys(
            [order_by, col, *(field for field in df.columns if field != group)]
        )
    )
    sorted_rows = sort_array(
        collect_list(struct(*[as_column(field).alias(field) for field in fields]))
    )
    grouped_df = df.groupBy(as_column(group)).agg(sorted_rows.alias("_rows"))
    sort_keys = transform(
        "_rows",
        lambda row, index: struct(row[col].isNull(), row[col], index.alias("_place")),
    )
    argsort_df = grouped_df.select(
        as_column(group), "_rows", sort_array(sort_keys)["_place"].alias("_sources")
    )
    exploded_df = argsort_df.select(
        as_column(group), inline(arrays_zip("_rows", "_sources"))
    )
    # Pass the original grouping column through so that a downstream join on it avoids another shuffle.
    unpacked_cols = [
        F.col("_rows")[field].alias(field) for field in fields if field != group
    ]
    return exploded_df.select(
        as_column(group), *unpacked_cols, F.col("_sources").cast("long").alias(name)
    )


def _argsort_with_ranges(
    df: DataFrame, group: str, col: str, order_by: str, name: str
) -> DataFrame:
    indexed_df = checkpoint(with_rank(df, order_by, group, "_place"))
    ranked_df = with_rank(
        indexed_df, [as_column(col).isNull(), col, order_by], group, "_rank"
    )
    argsort_df = ranked_df.select(
        as_column(group).alias("_group"), "_rank", (F.col("_place") - 1).alias(name)
    )
    join_condition = as_column(group).eqNullSafe(F.col("_group")) & (
        F.col("_place") == F.col("_rank")
    )
    return indexed_df.join(argsort_df, join_condition).drop("_place", "_group", "_rank")


def group_argsort(
    df: DataFrame, group: str, col: str, order_by: str, name: str, keep: Names = ()
) -> DataFrame:
    """For the i-th row of each group, compute the 0-based position of the group's i-th smallest ``col``.

    Positions follow the unique column ``order_by``, which also breaks ties; nulls sort last. Values
    30, 10, 20 give 1, 2, 0. Returns ``order_by``, the columns in ``keep`` and ``name``. A group that fits in one
    slice is sorted as an array, in one shuffle; only hot groups are ranked twice and joined.
    """
    input_df = df.select(
        *map(as_column, dict.fromkeys([order_by, group, col, *as_list(keep)]))
    )
    sample = sample_keys(input_df, [group])
    if hot_groups := sample.hot_groups(1):
        is_hot = array_contains(
            sample.constant([boundaries[0] for boundaries in hot_groups]),
            key_struct([group]),
        )
        result = _argsort_with_arrays(
            input_df.filter(~is_hot), group, col, order_by, name
        )
        result = result.unionByName(
            _argsort_with_ranges(input_df.filter(is_hot), group, col, order_by, name)
        )
    else:
        result = _argsort_with_arrays(input_df, group, col, order_by, name)
    return result.select(*map(as_column, [order_by, *as_list(keep), name]))


def rank_in_group(
    df: DataFrame,
    group: Names,
    col: str,
    key: Names,
    desc: bool = True,
    k: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` by ``col`` per group, with nulls last and ties broken by ``key``; keep the top ``k``."""
    sort_keys = descending(col) if desc else [as_column(col).isNull(), col]
    return with_rank(df, [*sort_keys, *as_list(key)], group, limit=k, data_type="int")


def entity_rate_features(
    df: DataFrame,
    key: Names,
    label: str,
    event: str = "positive",
    row_key: Names | None = None,
) -> DataFrame:
    """Add each entity's event count, impression count and event rate to all of its rows."""
    return left_join(df, entity_rates(df, key, label, event), key, row_key)


def monthly_count_feature(
    df: DataFrame,
    key: str,
    ts: ColumnOrName,
    sums: Mapping[str, str] | None = None,
    row_key: Names | None = None,
) -> DataFrame:
    """Add ``year``, ``month`` and ``monthly_count``, the row count per key and calendar month across all years.

    ``sums`` maps additional output names to columns that are summed over the same groups.
    """
    dated_df = df.withColumns(date_parts(ts))
    totals = [F.sum(as_column(col)).alias(name) for name, col in (sums or {}).items()]
    counts_df = dated_df.groupBy(key, "month").agg(
        count("*").alias("monthly_count"), *totals
    )
    return left_join(dated_df, counts_df, [key, "month"], row_key)


def group_offsets(df: DataFrame, group: str) -> DataFrame:
    """Return each group's ``n_rows``, ``first_row`` and ``last_row``, using 0-based row offsets in group order."""
    cumulative_df = with_window_columns(
        checkpoint(group_count(df, group)), group, sums={"_end": "n_rows"}
    )
    return cumulative_df.withColumns(
        {"first_row": expr("_end - n_rows"), "last_row": expr("_end - 1")}
    ).drop("_end")


def forward_fill(
    df: DataFrame, cols: Names, order_by: SortKeys, by: Names = ()
) -> DataFrame:
    """Replace each null with the previous non-null value in its group. Leading nulls remain null."""
    return with_window_columns(
        df, order_by, by, latest={name: name for name in as_list(cols)}
    )
