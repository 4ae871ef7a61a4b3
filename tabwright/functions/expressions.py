"""Helpers for building expressions from arbitrary column names and fitted constants."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, lit, try_element_at, when
from pyspark.sql.types import DataType

ColumnOrName = Column | str
Names = str | Iterable[str]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column. Columns are returned unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def as_list(values: ColumnOrName | Iterable[ColumnOrName]) -> list:
    """Convert a single column name or expression, or an iterable of them, to a list."""
    return [values] if isinstance(values, (str, Column)) else list(values)


def double_sql(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def number_columns(cols: Iterable[str], data_type: str = "double") -> list[Column]:
    """Cast columns to one numeric type and alias them by position as ``_x0``, ``_x1``, etc."""
    return [
        expr(f"CAST({quoted(name)} AS {data_type}) AS _x{index}")
        for index, name in enumerate(cols)
    ]


def double_array(cols: Iterable[str]) -> Column:
    """Combine columns into an ``array<double>``, preserving nulls."""
    return expr(
        "array(" + ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in cols) + ")"
    )


def literal(value: Any, data_type: DataType | str) -> Column:
    """Build a nested literal of the given type as a single expression, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def descending(value: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that put the largest number first and nulls last."""
    value = as_column(value)
    return [value.isNull(), -value]


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = [1 << bit for bit in reversed(range(length.bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step
        return when(
            try_element_at(sorted_array, candidate) <= value, candidate
        ).otherwise(count)

    return aggregate(literal(steps, "array<int>"), lit(0), advance)
