"""Text cleaning and tokenization."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    trim,
)

from tabwright.functions.expressions import ColumnOrName, as_column
from tabwright.functions.numbers import parse_integer


def trim_trailing(text: ColumnOrName) -> Column:
    """Remove trailing spaces, preserving tabs, non-breaking spaces and leading spaces."""
    return rtrim(as_column(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only Unicode letters, numbers, underscores and whitespace."""
    return regexp_replace(lower(as_column(text)), r"(?U)[^\p{L}\p{N}_\s]+", "")


def extract_hour(text: ColumnOrName, default: int | None = 0) -> Column:
    """Parse up to two characters before the first colon as an integer, or return ``default`` if parsing fails."""
    digits = trim(regexp_extract(as_column(text), "([^:]{0,2}):", 1))
    return coalesce(parse_integer(digits, "int"), lit(default))


def tokenize(text: ColumnOrName) -> Column:
    """Split on Unicode whitespace, preserving case and duplicates. Null text returns an empty array."""
    return regexp_extract_all(coalesce(as_column(text), lit("")), lit(r"(?U)\S+"), 0)


def remove_stop_words(tokens: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Remove tokens that exactly match one of ``stop_words``, preserving order and duplicates."""
    return F.filter(as_column(tokens), lambda token: ~token.isin(list(stop_words)))
