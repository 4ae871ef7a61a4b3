"""Test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tabwright.runtime import create_local_df
from tabwright.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read a table as a list of dicts, one per row."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def frame(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table into a pandas DataFrame, indexed and sorted by its first column."""
    pdf = pq.read_table(table_path(data_dir, table_name)).to_pandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def local(df: DataFrame, *index_columns: str) -> pd.DataFrame:
    """Convert ``df`` to pandas, indexed and sorted by the given unique key columns, if any."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_columns), verify_integrity=True).sort_index()
        if index_columns
        else pdf
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each of ``values``, preserving order."""
    return [
        value
        for (value,) in rows(
            create_local_df(spark, zip(values), f"x {data_type}").select(expression)
        )
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a tolerance of 1e-9 for doubles.

    The non-double columns must uniquely identify each row.
    """
    key_indices = [
        i for i, (_, data_type) in enumerate(actual.dtypes) if "double" not in data_type
    ]

    def sort_rows(unsorted_rows: Iterable[Sequence]) -> list:
        return sorted(
            unsorted_rows, key=lambda row: repr([row[i] for i in key_indices])
        )

    actual_rows = sort_rows(rows(actual))
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    assert [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close(left, right)
    ][:3] == []


def read_csv_lines(directory: Path) -> tuple[set[str], list[str]]:
    """Return the distinct headers of a directory's CSV part files, and their data lines in file order."""
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(directory.glob("part-*"))
    ]
    return {lines[0] for lines in lines_per_file}, [
        line for lines in lines_per_file for line in lines[1:]
    ]


def max_task_row_fraction(build_df: Callable[[], DataFrame], column: str) -> float:
    """Measure skew as the largest fraction of rows in any of the 64 tasks that compute ``column``."""
    conf = SparkSession.active().conf
    conf_overrides = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {key: conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            conf.set(key, value)
        partition_ids = (
            build_df()
            .select(spark_partition_id().alias("task"), column)
            .toArrow()["task"]
            .to_pandas()
        )
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
    return partition_ids.value_counts(normalize=True).max()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum a metric, such as ``shuffleRecordsWritten``, over the shuffles in its plan."""

    def sum_plan_metric(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_plan_metric(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_plan_metric(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_plan_metric(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_plan_metric(df._jdf.queryExecution().executedPlan())
