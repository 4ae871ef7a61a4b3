"""Training data, binned and packed into blocks for repeated scans during tree training.

A block is one DataFrame row that holds the arrays for thousands of training rows, so a pass over the
data transfers a few large values between the JVM and Python instead of millions of small ones.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Buffer, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from tabwright.models.trees.binning import Binning
from tabwright.models.trees.tree import tree_inputs
from tabwright.runtime import to_matrix
from tabwright.sources.storage import checkpoint

BLOCK_ROWS = 32_768
BLOCKS_PER_PARTITION = 64

# Small inputs use smaller blocks so that they still run in parallel on several cores.
SMALL_BLOCK_ROWS = 4096
MAX_SMALL_BLOCKS = 8

# Spark's default batch sizes suit narrow rows and would load a whole partition of blocks at once. These settings
# keep about one block in memory per task, regardless of partition size.
BLOCK_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**20,
    "spark.sql.inMemoryColumnarStorage.batchSize": 1,
}

Block = dict[str, Any]


def serialize_payload(payload: Any) -> bytes:
    """Serialize built-in containers of arrays to a single binary value."""
    return pickle.dumps(payload, pickle.HIGHEST_PROTOCOL)


def load(payload: Buffer) -> Any:
    """Deserialize a value from ``serialize_payload``. Payloads come from the same run, never from external input."""
    return pickle.loads(payload)


def deserialize_payloads(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Any]:
    """Lazily deserialize the values of column ``payload``."""
    return (load(value.as_buffer()) for batch in batches for value in batch["payload"])


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with one serialized block per ``payload``.

    Each block contains its ``number``, a ``bins`` matrix with one row per feature, and the extra columns it
    was packed with. Bin 0 holds the missing values.
    """

    frame: DataFrame
    partitions: int
    binning: Binning

    def checkpointed(self) -> Blocks:
        """Return a checkpointed copy, so that later passes do not recompute the blocks."""
        return replace(self, frame=checkpoint(self.frame))


def pack_blocks(
    df: DataFrame,
    n_rows: int,
    features: Sequence[str],
    binning: Binning,
    extra_cols: Sequence[str],
    group_hash: Column,
    order_by: Sequence[str],
    keep_values: bool = False,
) -> Blocks:
    """Bin ``df`` and pack it into blocks, each sorted by ``order_by``, a unique key drawn from ``extra_cols``.

    Rows with the same ``group_hash`` share a block. The blocks are independent of the input partitioning,
    so seeded fits are exactly reproducible. ``keep_values`` adds the unbinned matrix as ``values``.
    """
    n_blocks = max(
        2,
        min(MAX_SMALL_BLOCKS, math.ceil(n_rows / SMALL_BLOCK_ROWS)),
        math.ceil(n_rows / BLOCK_ROWS),
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_blocks, max(parallelism, math.ceil(n_blocks / BLOCKS_PER_PARTITION))
    )

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in order_by])
        values = to_matrix(table.columns[: len(features)])
        values[np.isnan(values)] = -np.inf
        block = {"number": table["_block"][0].as_py(), "bins": binning.bins(values)}
        block |= {"values": values} if keep_values else {}
        return pa.table(
            {
                "payload": [
                    serialize_payload(
                        block | {name: table[name].to_numpy() for name in extra_cols}
                    )
                ]
            }
        )

    block_id = pmod(group_hash, lit(n_blocks)).cast("int")
    keyed = df.select(*tree_inputs(features), *extra_cols, block_id.alias("_block"))
    packed = (
        keyed.repartitionById(n_partitions, "_block")
        .groupBy("_block")
        .applyInArrow(pack_block, "payload binary")
    )
    return Blocks(packed, n_partitions, binning)
