"""Assign indivisible groups of rows to shards using best-fit decreasing bin packing.

Spark aggregates the group sizes and sorts them in descending order. Bin packing only needs a histogram of those sizes.
A total size of at most T allows fewer than sqrt(2T) distinct positive sizes, so the histogram is small for any
corpus, as is the broadcast plan that maps ranges of the sorted groups to shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, struct, xxhash64

from tabwright.functions.expressions import ColumnOrName, as_column
from tabwright.llm.best_fit import BinRuns, pack_best_fit, pack_into_bins
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import with_rank
from tabwright.runtime import broadcast_model
from tabwright.sources.storage import Workspace, checkpoint_as_table, write_atomically


def _shard_for_rank(spark: SparkSession, runs: BinRuns, rank_col: str) -> Column:
    """Look up a group's shard from its one-based rank by descending size."""
    counts, shards = np.array(runs, np.int64).reshape(-1, 2).T
    plan = broadcast_model(spark, (np.cumsum(counts), shards.astype(np.int32)))

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        last_ranks, shard_ids = plan.value
        return pa.array(shard_ids[np.searchsorted(last_ranks, ranks.to_numpy())])

    return lookup_shard(rank_col)


def assign_shards(
    df: DataFrame,
    group: ColumnOrName,
    size: ColumnOrName,
    id_col: str = "doc_id",
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, keeping each group in one shard.

    Pass either ``capacity``, to pack into as few shards of that size as best-fit decreasing allows, or ``shards``, to
    use roughly the minimum capacity that fits within that many shards. A group larger than the capacity gets its own
    shard, and trailing shards may be empty if there are few groups. Within a shard, groups are ordered by hash and
    their rows by id. All columns go through two shuffles, so exclude text columns and use ``write_shards``.

    A null group key is treated as a regular group. Sizes that are null or below 1 count as 1. Ties in group size are
    broken by hash, and duplicate rows get consecutive slots. Existing ``shard`` and ``slot`` columns are overwritten,
    and empty input produces no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed = df.select(
        struct("*").alias("row"),
        as_column(id_col).alias("id"),
        xxhash64(as_column(group)).alias("key"),
        greatest(as_column(size).cast("long"), lit(1)).alias("size"),
    )
    with Workspace(df.sparkSession) as work:
        keyed = work.store(keyed)
        groups = work.store(keyed.groupBy("key").agg(F.sum("size").alias("size")))
        size_counts = (
            groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
        )
        histogram = list(
            zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
        )
        runs = (
            pack_best_fit(histogram, capacity)
            if capacity
            else pack_into_bins(histogram, shards)
        )
        ranked = with_rank(groups, [-col("size"), "key"])
        group_shards = work.store(
            ranked.select(
                "key", _shard_for_rank(df.sparkSession, runs, "rank").alias("shard")
            )
        )
        sharded = checkpoint_as_table(
            left_join(keyed.drop("size"), group_shards, "key", row_key="id")
        )
    columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return with_rank(sharded, ["key", "id"], by="shard").select(
        *columns, "shard", (col("rank") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame, assignment: DataFrame, output_dir: str, id_col: str = "doc_id"
) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``.

    ``assignment`` is the output of ``assign_shards``. The join key ``id_col`` must be unique. A large shard is
    written by multiple tasks; reading its files in name order preserves the row order.
    """
    sharded = docs.drop("shard", "slot").join(
        assignment.select(id_col, "shard", "slot"), id_col
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_atomically(
        docs.sparkSession, output_dir, ordered.write.partitionBy("shard").parquet
    )
