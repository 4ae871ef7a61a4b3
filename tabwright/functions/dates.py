"""Strict date and timestamp parsing, and calendar arithmetic."""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    lit,
    month,
    substring,
    try_to_date,
    when,
    year,
)

from tabwright.functions.expressions import ColumnOrName, as_column

# Dot-separated date formats, in order of precedence.
DOTTED_DATE_FORMATS = ("d.M.yyyy", "M.d.yyyy", "yyyy.M.d")

_YEAR = "(?!0000)[0-9]{4}"
_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "yyyy": _YEAR,
}
_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _date_format_to_regex(date_format: str) -> str:
    """Build an exact-match regex for a numeric date format; Spark's parser alone allows signs and extra digits."""
    parts = re.split("(d+|M+|y+)", date_format)
    return (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(part) or re.escape(part) for part in parts)
        + r"\z"
    )


def parse_date(
    text: ColumnOrName, formats: Sequence[str] = DOTTED_DATE_FORMATS
) -> Column:
    """Parse the whole string with the first of the numeric ``formats`` that yields a valid date, or return null."""
    text = as_column(text)
    return coalesce(
        *[
            when(text.rlike(_date_format_to_regex(fmt)), try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone, or return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def age_years(birth_date: ColumnOrName, as_of: datetime.date) -> Column:
    """Return the age in completed years on ``as_of``. Later birth dates give negative ages."""
    birth_date = as_column(birth_date)
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - is_before_birthday.cast("int")


def date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date or timestamp, as a mapping for ``withColumns``."""
    timestamp = as_column(timestamp)
    return {"year": year(timestamp), "month": month(timestamp)}


def calendar_month(timestamp: ColumnOrName, default: str = "unknown") -> Column:
    """Format the month as ``yyyy-MM``, or return ``default`` for null input."""
    return coalesce(
        substring(as_column(timestamp).cast("date").cast("string"), 1, 7), lit(default)
    )
