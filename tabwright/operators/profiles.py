"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, element_at, expr, lit

from tabwright.functions.expressions import (
    Names,
    as_column,
    as_list,
    descending,
    literal,
    quoted,
)
from tabwright.operators.aggregates import distinct_values
from tabwright.operators.distribution import Distribution
from tabwright.operators.joins import align_columns
from tabwright.operators.ordering import with_rank
from tabwright.operators.reshape import (
    cast_columns,
    numeric_columns,
    project,
    stack_columns,
)
from tabwright.runtime import create_local_df
from tabwright.sources.storage import checkpoint


def aggregate_columns(
    df: DataFrame | GroupedData, cols: Sequence[str], **templates: str
) -> DataFrame:
    """Apply the same aggregates to many columns in one scan, returning one row per column (and group).

    In each SQL template, ``{0}`` is the column placeholder. The result starts with ``column_name, ordinal``.
    """

    def render_fields(col: str) -> str:
        return ", ".join(
            f"{template.format(quoted(col))} AS {name}"
            for name, template in templates.items()
        )

    structs = ", ".join(
        f"struct({ordinal} AS ordinal, {render_fields(col)})"
        for ordinal, col in enumerate(cols, 1)
    )
    agg_df = df.agg(expr(f"array({structs}) AS records")).selectExpr("inline(records)")
    return agg_df.select(
        element_at(literal(list(cols), "array<string>"), F.col("ordinal")).alias(
            "column_name"
        ),
        "*",
    )


def column_statistics(
    df: DataFrame, cols: Sequence[str], as_type: str = "double", **aggregates: str
) -> dict[str, Row]:
    """Collect SQL aggregates of ``value`` for fitting, keyed by column name. All are null for an empty table.

    The columns are unpivoted first: one narrow aggregation compiles and runs faster than hundreds of expressions.
    """
    values = ", ".join(f"CAST({quoted(name)} AS {as_type})" for name in cols)
    grouped = df.selectExpr(f"posexplode(array({values})) AS (place, value)").groupBy(
        "place"
    )
    stats = grouped.agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    ).collect()
    return dict.fromkeys(cols, Row(**dict.fromkeys(aggregates))) | {
        cols[row.place]: row for row in stats
    }


def _column_metadata(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    types = dict(df.dtypes)
    rows = [(name, ordinal, types[name]) for ordinal, name in enumerate(cols, 1)]
    return create_local_df(
        df.sparkSession, rows, "column_name string, ordinal int, data_type string"
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type and non-null count, with the table's column and row counts."""
    counts_df = aggregate_columns(
        df, df.columns, n_rows="count(*)", n_non_null="count({0})"
    )
    types = literal([data_type for _, data_type in df.dtypes], "array<string>")
    return counts_df.select(
        "column_name",
        "ordinal",
        element_at(types, F.col("ordinal")).alias("data_type"),
        lit(len(df.columns)).alias("n_columns"),
        "n_rows",
        "n_non_null",
    )


def describe(
    df: DataFrame, cols: Sequence[str] | None = None, known: Distribution | None = None
) -> DataFrame:
    """Return the type, counts, mean, sample standard deviation, min, max and exact quartiles of numeric columns.

    Pass a precomputed distribution as ``known`` to avoid scanning the table.
    """
    cols = numeric_columns(df) if cols is None else cols
    summary_df = align_columns(
        _column_metadata(df, cols),
        [(known or Distribution(df, cols)).summary],
        "column_name",
    )
    return summary_df.fillna(0, ["n_values", "n_nulls"])


def summary_statistics(
    df: DataFrame, cols: Sequence[str] | None = None, known: Distribution | None = None
) -> DataFrame:
    """Return the ``describe`` statistics with a ``rank`` by descending non-null count."""
    return with_rank(
        describe(df, cols, known), [*descending("n_values"), "ordinal"], data_type="int"
    ).drop("ordinal")


def summary_by_class(
    df: DataFrame, label: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``describe`` statistics grouped by ``label``."""
    return Distribution(
        df, numeric_columns(df) if cols is None else cols, by=label
    ).summary


def null_profile(
    df: DataFrame, only_nulls: bool = False, max_null_fraction: float = 0.1
) -> DataFrame:
    """Return ``n_nulls``, ``percent_present``, ``is_sparse`` and a ``rank`` by descending null count per column."""
    threshold = Fraction(str(max_null_fraction))
    null_count = "(count(*) - count({0}))"
    profile = aggregate_columns(
        df,
        df.columns,
        n_nulls=null_count,
        percent_present="100 * try_divide(count({0}), count(*))",
        is_sparse=f"{null_count} * {threshold.denominator}BD > count(*) * {threshold.numerator}BD",
    )
    ranked_df = with_rank(
        checkpoint(profile), [*descending("n_nulls"), "ordinal"], data_type="int"
    ).drop("ordinal")
    return ranked_df.filter("n_nulls > 0") if only_nulls else ranked_df


def drop_sparse_columns(
    df: DataFrame, max_null_fraction: float = 0.1, profile: DataFrame | None = None
) -> DataFrame:
    """Drop columns that exceed ``max_null_fraction``, or those a precomputed ``null_profile`` marks as sparse."""
    if profile is None:
        profile = null_profile(df, max_null_fraction=max_null_fraction)
    return project(
        df, drop=[row.column_name for row in profile.filter("is_sparse").collect()]
    )


def group_null_profile(df: DataFrame, key: str, cols: Names) -> DataFrame:
    """Report whether nulls in ``cols`` could be imputed from other rows of the same entity.

    Of ``n_entities``, ``n_without_value`` have only nulls, ``n_fillable`` have both null and non-null
    values, and ``n_varying`` have more than one distinct non-null value.
    """
    cols = as_list(cols)
    entity_stats = [
        expr(
            f"struct(count({c}) AS filled, count(*) AS size, min({c}) < max({c}) AS varies) AS {c}"
        )
        for c in map(quoted, cols)
    ]
    return aggregate_columns(
        df.filter(as_column(key).isNotNull()).groupBy(key).agg(*entity_stats),
        cols,
        n_entities="count(*)",
        n_without_value="count_if({0}.filled = 0)",
        n_fillable="count_if({0}.filled > 0 AND {0}.filled < {0}.size)",
        n_varying="count_if({0}.varies)",
    ).drop("ordinal")


def columns_equal(
    df: DataFrame, left_col: str, right_col: str, tolerance: float | None = None
) -> DataFrame:
    """Compare two columns with null-safe equality, returning one row of ``n_rows, n_different, equal``."""
    is_equal = as_column(left_col).eqNullSafe(as_column(right_col))
    if tolerance is not None:
        is_equal |= coalesce(
            F.abs(as_column(left_col) - as_column(right_col)) <= tolerance, lit(False)
        )
    counts_df = df.agg(
        count("*").alias("n_rows"), count_if(~is_equal).alias("n_different")
    )
    return counts_df.withColumn("equal", F.col("n_different") == 0)


def cardinality_profile(
    df: DataFrame, order_by: str, list_threshold: int = 6
) -> DataFrame:
    """Return the exact ``n_distinct`` of every column except ``order_by``, counting null as a value.

    Columns with cardinality below ``list_threshold`` also list their ``values`` as strings, in first-seen order.
    """
    cols = [name for name in df.columns if name != order_by]
    unpivoted_df = stack_columns(
        cast_columns(df, dict.fromkeys(cols, "string")), cols, keep=[order_by]
    )
    distinct_df = checkpoint(
        distinct_values(unpivoted_df, "value", order_by, by="column_name")
    )
    counts_df = distinct_df.groupBy("column_name").agg(expr("count(*) AS n"))
    head_df = with_rank(distinct_df, "first_seen", "column_name", limit=list_threshold)
    values_df = head_df.groupBy("column_name").agg(
        expr("sort_array(collect_list(struct(rank, value))).value AS few")
    )
    return align_columns(
        _column_metadata(df, cols), [counts_df, values_df], "column_name"
    ).selectExpr(
        "column_name",
        "coalesce(n, 0) AS n_distinct",
        f"IF(coalesce(n, 0) < {list_threshold}, coalesce(few, array()), NULL) AS values",
    )
