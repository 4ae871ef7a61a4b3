"""Helpers for transferring small datasets between the driver and executors, and for managing parallelism."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class TooLargeError(ValueError):
    """Raised when data that must fit on the driver, such as a list of classes, exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``TooLargeError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit} {description}")
    return rows


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a small object to the executors. Its classes are serialised with cloudpickle, like task code."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack floating-point Arrow columns as the rows of a NumPy matrix, converting nulls to NaN."""
    return np.array([column.to_numpy(zero_copy_only=False) for column in columns])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def from_list_array(list_array: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the ``with`` block, skipping keys already set on the session."""
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in missing_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has fewer partitions than cores. Otherwise, skip the shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
