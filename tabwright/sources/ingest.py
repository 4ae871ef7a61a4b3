"""Idempotent ingestion into a landing table, with a quarantine for rejected records."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabwright.operators.joins import anti_join
from tabwright.sources.storage import list_committed_outputs, write_atomically

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def ingest(
    raw_df: DataFrame, key: str, parse: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Parse and append the ``raw_df`` rows whose ``key`` is not yet at ``path``, and return all stored rows.

    ``parse`` must preserve ``key`` and add ``status``. One pass writes the 'ok' rows to
    ``load=N/table=accepted`` and all others to ``load=N/table=quarantine``. Each load is committed
    atomically, so reruns and restarts do not create duplicates.
    """
    spark = raw_df.sparkSession
    loads = list_committed_outputs(spark, path)
    if loads:
        raw_df = anti_join(
            raw_df, spark.read.schema(raw_df.select(key).schema).parquet(path), key
        )
    parsed_df = parse(raw_df)
    routed_df = parsed_df.withColumn(
        "table", when(col("status") == "ok", ACCEPTED).otherwise(QUARANTINE)
    )
    write_atomically(
        spark,
        posixpath.join(path, f"load={len(loads)}"),
        routed_df.write.partitionBy("table").parquet,
    )
    return spark.read.schema(parsed_df.schema).parquet(path).drop("load", "table")


def read_ingested(spark: SparkSession, path: str, table: str = ACCEPTED) -> DataFrame:
    """Read the accepted or quarantined rows from all loads at ``path``."""
    return spark.read.parquet(path).filter(col("table") == table).drop("table")
