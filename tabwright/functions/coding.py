"""Value recoding and rule-based labelling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tabwright.functions.expressions import ColumnOrName, as_column


def label_by_rules(rules: Sequence[tuple[Column, Any]], default: Any = 0) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule, or ``default``."""
    if not rules:
        return lit(default)
    case_expr = when(*rules[0])
    for condition, label in rules[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], unmatched: str = "null"
) -> Column:
    """Replace exact matches using ``mapping``. Other values become null unless ``unmatched='keep'``."""
    if unmatched not in ("null", "keep"):
        raise ValueError(f"unmatched must be 'null' or 'keep', not {unmatched!r}")
    value = as_column(value)
    rules = [(value == old, new) for old, new in mapping.items()]
    return label_by_rules(rules, value if unmatched == "keep" else None)
