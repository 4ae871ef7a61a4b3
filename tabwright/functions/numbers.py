"""Numeric parsing, rounding, range validation and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, log10, rint, try_divide, when

from tabwright.functions.expressions import ColumnOrName, as_column

# Spark's casts also accept padding, "NaN", "Infinity" and suffixes such as "1d"; these patterns do not.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, or return null if it is malformed or overflows ``data_type``."""
    text = as_column(text)
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double, or return null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )


def clip_log10(value: ColumnOrName, floor: float = 1.0) -> Column:
    """Clip values to a minimum of ``floor`` and take the base-10 logarithm, preserving nulls."""
    value = as_column(value)
    return log10(when(value < floor, floor).otherwise(value))


def log1p(value: ColumnOrName) -> Column:
    """Apply ``ln(1 + x)`` to a skewed amount. Negative amounts are invalid and return null."""
    value = as_column(value)
    return when(value >= 0, F.log1p(value))


def round_to(value: ColumnOrName, step: float = 1.0, mode: str = "half_even") -> Column:
    """Round to the nearest multiple of ``step``. Ties round to even, or towards +infinity with ``half_up``."""
    if mode not in ("half_even", "half_up"):
        raise ValueError(f"unknown rounding mode {mode!r}")
    scale = 1 / step
    scaled = as_column(value).cast("double") * scale
    rounded = rint(scaled)
    if mode == "half_up":
        rounded = when(scaled - rounded == 0.5, rounded + 1).otherwise(rounded)
    return rounded / scale


def truncate(value: ColumnOrName) -> Column:
    """Truncate a double towards zero, keeping the double type to avoid integer overflow."""
    value = as_column(value)
    return value - value % 1


def nullify_invalid(
    value: ColumnOrName,
    lo: float | None = None,
    hi: float | None = None,
    values: Sequence[float] = (),
) -> Column:
    """Replace the value with null if it is below ``lo``, above ``hi`` or in ``values``."""
    value = as_column(value)
    is_valid = ~value.isin(list(values))
    if lo is not None:
        is_valid &= value >= lo
    if hi is not None:
        is_valid &= value <= hi
    return when(is_valid, value)


def bucketize(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the right-closed bucket index, which is the number of ``edges`` the value exceeds."""
    value = as_column(value)
    first, *rest = [(value > edge).cast("int") for edge in edges]
    return sum(rest, first)


def equal_width_bin(
    value: Column, low: Column, high: Column, num_bins: Column
) -> Column:
    """Return the zero-based index among equal-width bins from ``low`` to ``high``, or 0 for a zero-width range."""
    bin_index = F.floor(try_divide((value - low) * num_bins, high - low))
    return when(
        value.isNotNull(), least(coalesce(bin_index, lit(0)), num_bins - 1)
    ).cast("int")
