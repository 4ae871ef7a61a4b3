"""Exactly-once sinks on plain Parquet.

Spark may replay a micro-batch after a restart. To make writes idempotent, each batch is committed under
its batch ID, and IDs that are already committed are skipped.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from tabwright.operators.reshape import union_all
from tabwright.runtime import create_local_df
from tabwright.sources.storage import (
    list_committed_outputs,
    is_committed,
    write_atomically,
    size_in_bytes,
)

FILES_PER_BATCH = 1000

# Compact change batches into a snapshot once there are this many and their total size reaches the previous snapshot's.
MIN_CHANGES_TO_COMPACT = 16

BUCKET_COLUMN = "bucket"


class BatchLog:
    """An append-only table with one ``batch=N`` directory per micro-batch, optionally partitioned by an integer ``bucket``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.bucket = bucket
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _folder(self, batch_id: int) -> str:
        return posixpath.join(self.path, f"batch={batch_id}")

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in list_committed_outputs(self.spark, self.path)
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return is_committed(self.spark, self._folder(batch_id))

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            size_in_bytes(self.spark, self._folder(batch_id)) for batch_id in batch_ids
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch atomically."""
        rows = rows.select(*self.schema.names)
        if self.bucket is None:
            writer = rows.write
        else:
            writer = (
                rows.withColumn(BUCKET_COLUMN, self.bucket)
                .hint("rebalance", BUCKET_COLUMN)
                .write.partitionBy(BUCKET_COLUMN)
            )
        write_atomically(self.spark, self._folder(batch_id), writer.parquet)

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column and, if configured, ``bucket``."""
        read_schema = StructType([*self.schema]).add("batch", "long")
        if self.bucket is not None:
            read_schema.add(BUCKET_COLUMN, "long")
        if not batch_ids:
            return create_local_df(self.spark, [], read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.batches()).drop("batch")


class UpsertTable:
    """A merge-on-read table that upserts each batch by ``keys``.

    An upsert writes only its own rows: they are appended to ``changes``, and readers take each key's latest
    version. Snapshots limit the cost of that merge. Files older than the last snapshot are left for a retention
    policy to remove. ``bucket`` is an integer expression of the keys that must stay the same for the life of the
    table; filtering on it prunes the partitions of all other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket: Column | None = None,
    ) -> None:
        self.keys = keys
        self.changes = BatchLog(spark, posixpath.join(path, "changes"), schema, bucket)
        self.snapshots = BatchLog(
            spark, posixpath.join(path, "snapshots"), schema, bucket
        )

    def _live(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.changes.batches()
            if batch_id > max(snapshot_ids, default=-1)
        ]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.changes.has(batch_id)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one batch, which must not contain duplicate keys."""
        self.changes.write(rows, batch_id)
        snapshot_ids, change_ids = self._live()
        if len(change_ids) >= MIN_CHANGES_TO_COMPACT and self.changes.size(
            change_ids
        ) >= self.snapshots.size(snapshot_ids):
            self.snapshots.write(self.read(), batch_id)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered by a ``where`` predicate on the keys and bucket."""
        snapshot_ids, change_ids = self._live()
        versions_df = union_all(
            [self.snapshots.scan(snapshot_ids), self.changes.scan(change_ids)]
        )
        if where is not None:
            versions_df = versions_df.filter(where)
        columns = self.changes.schema.names
        if len(snapshot_ids) + len(change_ids) > 1:
            latest_exprs = [
                max_by(name, "batch").alias(name)
                for name in columns
                if name not in self.keys
            ]
            versions_df = versions_df.groupBy(*self.keys).agg(*latest_exprs)
        return versions_df.select(*columns)


def run_available_now(
    stream_df: DataFrame,
    sink: BatchLog | UpsertTable,
    checkpoint_path: str,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Write all available data from ``stream_df`` to ``sink``, and return the sink's contents.

    Streaming aggregations emit only updated groups. ``checkpoint_path`` stores offsets and state.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        if sink.has(batch_id):
            # A replayed batch still has to be computed, or Spark would not commit its aggregation state.
            rows.write.format("noop").mode("append").save()
        else:
            sink.write(transform_batch(rows), batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer.foreachBatch(write_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    return sink.read()
