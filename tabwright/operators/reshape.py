"""Projections, filters, derived columns, unions and unpivots."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, try_divide
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tabwright.functions.expressions import as_column, double_array, quoted


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def apply_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply fitted transformations in sequence."""
    return reduce(lambda acc, step: step(acc), steps, df)


def project(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] = (),
    rename: Mapping[str | int, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns by name or position. An unknown column raises an error."""
    columns = df.columns

    def resolve_name(column: str | int) -> str:
        return columns[column if isinstance(column, int) else columns.index(column)]

    dropped_cols = set(map(resolve_name, drop))
    selected_cols = [
        name
        for name in map(resolve_name, columns if keep is None else keep)
        if name not in dropped_cols
    ]
    new_names = {resolve_name(old): new for old, new in (rename or {}).items()}
    return df.selectExpr(
        *[
            f"{quoted(name)} AS {quoted(new_names.get(name, name))}"
            for name in selected_cols
        ]
    )


def filter_rows(df: DataFrame, *predicates: Column | str) -> DataFrame:
    """Return the rows that satisfy all predicates. A comparison that evaluates to null excludes the row."""
    return reduce(lambda acc, predicate: acc.filter(predicate), predicates, df)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as a non-null value larger than any other."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def drop_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``cols`` (all columns by default)."""
    return df.dropna(
        subset=[quoted(name) for name in (df.columns if cols is None else cols)]
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Integer casts truncate, and values that cannot be cast become null."""
    return df.withColumns(
        {name: as_column(name).try_cast(data_type) for name, data_type in types.items()}
    )


def derive_columns(
    df: DataFrame,
    differences: Mapping[str, tuple[str, str]] | None = None,
    ratios: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add differences and ratios of column pairs. Division by zero yields null."""
    derived = {
        name: as_column(a) - as_column(b)
        for name, (a, b) in (differences or {}).items()
    }
    derived |= {
        name: try_divide(as_column(a), as_column(b))
        for name, (a, b) in (ratios or {}).items()
    }
    return df.withColumns(derived)


def assemble_features(
    df: DataFrame, cols: Sequence[str], name: str = "features"
) -> DataFrame:
    """Replace ``cols`` with a single ``array<double>`` column of their values, in the given order."""
    return df.withColumn(name, double_array(cols)).drop(*cols)


def union_all(
    tables: Sequence[DataFrame] | Mapping[str, DataFrame], source: str = "source_table"
) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null.

    Given a mapping, column ``source`` holds the key of each row's source table.
    """
    if isinstance(tables, Mapping):
        tables = [
            table.select(lit(name).alias(source), "*") for name, table in tables.items()
        ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def stack_columns(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), distinct: bool = False
) -> DataFrame:
    """Unpivot ``cols`` into ``column_name`` and ``value``, with ``keep`` as the identifier columns.

    With ``distinct``, drop ``column_name`` and deduplicate, giving the set union of the columns.
    """
    unpivoted_df = df.unpivot(
        list(map(quoted, keep)), list(map(quoted, cols)), "column_name", "value"
    )
    return unpivoted_df.drop("column_name").distinct() if distinct else unpivoted_df
