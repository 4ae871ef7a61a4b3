"""Approximate column profiles computed in one scan, shuffling only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, spark_partition_id

from tabwright.operators.distribution import QUARTILES
from tabwright.operators.profiles import aggregate_columns
from tabwright.runtime import create_local_df

# Merge sketches in two stages so that no single task has to read a sketch from every input partition.
MERGE_GROUPS = 1024


def _partial_sketches(
    df: DataFrame, cols: Sequence[str], **templates: str
) -> GroupedData:
    """Compute up to ``MERGE_GROUPS`` partial aggregates per column, grouped by ``column_name`` for the final merge."""
    partials_df = aggregate_columns(
        df.groupBy(spark_partition_id() % MERGE_GROUPS), cols, **templates
    )
    column_names_df = create_local_df(df.sparkSession, zip(cols), "column_name string")
    return partials_df.unionByName(column_names_df, allowMissingColumns=True).groupBy(
        "column_name"
    )


def approx_quartiles(
    df: DataFrame, cols: Sequence[str], sketch_size: int = 8192
) -> DataFrame:
    """Return exact ``n_values, min_value, max_value`` and KLL sketch quartiles (Karnin, Lang and Liberty 2016).

    With the default size, the rank error is within 0.04% at 99% confidence.
    """
    merged_df = _partial_sketches(
        df,
        cols,
        n="count({0})",
        low="CAST(min({0}) AS DOUBLE)",
        high="CAST(max({0}) AS DOUBLE)",
        sketch=f"kll_sketch_agg_double(CAST({{0}} AS DOUBLE), {sketch_size})",
    ).agg(
        expr("coalesce(sum(n), 0) AS n_values"),
        expr("min(low) AS min_value"),
        expr("max(high) AS max_value"),
        expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"),
    )
    quartiles = [
        f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch, {p}D), NULL) AS {name}"
        for name, p in QUARTILES.items()
    ]
    return merged_df.selectExpr(
        "column_name", "n_values", "min_value", *quartiles, "max_value"
    )


def approx_cardinality(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return ``has_nulls`` and a HyperLogLog estimate of ``n_distinct`` per column, counting null as a value.

    The default precision has a standard error of 0.8%.
    """
    sketch = (
        f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {precision_bits})"
    )
    has_nulls = "coalesce(bool_or(nulls), false)"
    return _partial_sketches(
        df, df.columns, nulls="count({0}) < count(*)", sketch=sketch
    ).agg(
        expr(f"{has_nulls} AS has_nulls"),
        expr(
            f"hll_sketch_estimate(hll_union_agg(sketch)) + int({has_nulls}) AS n_distinct"
        ),
    )
