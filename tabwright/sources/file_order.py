"""Recover the original row order of source files, which a DataFrame does not preserve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions.expressions import Names
from tabwright.operators.ordering import with_rank
from tabwright.sources.storage import checkpoint

FILE_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_split": "_metadata.file_block_start",
    "_row": "monotonically_increasing_id()",
}


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add internal columns with the source file and position of each row of a file scan."""
    return scan.withColumns(
        {name: expr(sql) for name, sql in FILE_POSITION_COLUMNS.items()}
    )


def number_in_file_order(df: DataFrame, output_col: str, by: Names = ()) -> DataFrame:
    """Replace the ``with_file_position`` columns with a 1-based row number, ordered by file path and position."""
    return with_rank(checkpoint(df), list(FILE_POSITION_COLUMNS), by, output_col).drop(
        *FILE_POSITION_COLUMNS
    )
