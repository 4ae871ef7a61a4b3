"""Generate adversarial and empty copies of the sample tables."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tabwright.sources.tables import SCHEMAS, table_path

NON_NULL_COLUMNS = {
    "row_id",
    "srch_id",
    "prop_id",
    "position",
    "click_bool",
    "booking_bool",
    "line_id",
    "file_name",
    "line",
    "content",
    "passenger_id",
    "survived",
    "house_id",
    "word",
}
ID_COLUMNS = {
    "row_id",
    "srch_id",
    "prop_id",
    "srch_destination_id",
    "line_id",
    "passenger_id",
    "house_id",
}
SKEWED_COLUMNS = {
    "srch_id",
    "prop_id",
    "srch_destination_id",
    "price_usd",
    "sale_price",
    "fare",
}
COPIED_TABLES = {"survey_answers", "messages", "ranking_lines"}


def _make_adversarial_table(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    n_rows, columns = table.num_rows, {}
    is_duplicate = (rng.random(n_rows) < 1 / 3) & (table_name in COPIED_TABLES)
    for column_index, (column, values) in enumerate(
        zip(table.column_names, table.columns)
    ):
        if column not in NON_NULL_COLUMNS:
            values = pc.if_else(rng.random(n_rows) < 0.02, None, values)
        if column in SKEWED_COLUMNS:
            values = pc.if_else(
                rng.random(n_rows) < 1 / 3, values.drop_null()[0], values
            )
        if column_index > 0:
            values = pc.if_else(is_duplicate, table[column][1], values)
        columns[column] = pc.add(values, 2**33) if column in ID_COLUMNS else values
    return pa.table(columns).take(rng.permutation(n_rows))


def write_adversarial_copy(source_dir: str, output_dir: Path) -> str:
    """Write each table as three files of shuffled rows, with large IDs, extra nulls, and a third of the rows on one key."""
    rng = np.random.default_rng(7)
    for table_name in SCHEMAS:
        table = _make_adversarial_table(
            table_name, pq.read_table(table_path(source_dir, table_name)), rng
        )
        table_dir = Path(table_path(str(output_dir), table_name))
        table_dir.mkdir()
        for part, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), 3)
        ):
            pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")
    return str(output_dir)


def write_empty_copy(source_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(source_dir, table_name)).empty_table(),
            table_path(str(output_dir), table_name),
        )
    return str(output_dir)
