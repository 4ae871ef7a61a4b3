"""Skew detection: find hot keys with more rows than a single task should process.

The estimates only affect how work is partitioned. Query results do not depend on the sample.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from tabwright.functions.expressions import ColumnOrName, as_column, literal
from tabwright.runtime import shuffle_partitions

# A group is split into slices (key ranges) once it exceeds the slice size. Hash partitioning distributes
# slices unevenly, so they are smaller than an average shuffle partition, but never below MIN_SLICE_ROWS.
MIN_SLICE_ROWS = 50_000
RANGES_PER_TASK = 3
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 8

# Row i of a partition is sampled with probability p = min(1, _DOWNSAMPLING_THRESHOLD / i) and given weight 1 / p.
_DOWNSAMPLING_THRESHOLD = 4096


def key_struct(keys: Sequence[ColumnOrName]) -> Column:
    """Combine the keys into one comparable struct that matches the schema of sampled keys."""
    return struct(
        *[as_column(key).alias(f"k{index}") for index, key in enumerate(keys)]
    )


@dataclass(frozen=True)
class KeySample:
    """At most ``MAX_RANGES * SAMPLES_PER_RANGE`` sorted keys, each weighted by the number of rows it represents."""

    keys: list[tuple[tuple, float]]
    slice_rows: float
    key_type: StructType

    def hot_groups(self, width: int) -> list[list[tuple]]:
        """Return the slice start keys of each group that needs several slices, grouping by the first ``width`` fields.

        The first boundary holds only the group key. Its other fields are null, so it precedes all of the group's rows.
        """
        group_boundaries = []
        for group_key, samples in groupby(
            self.keys, key=lambda entry: entry[0][:width]
        ):
            boundaries, cumulative_weight = [group_key], 0.0
            for key, weight in samples:
                if cumulative_weight >= len(boundaries) * self.slice_rows:
                    boundaries.append(key)
                cumulative_weight += weight
            if len(boundaries) > 1:
                group_boundaries.append(boundaries)
        return group_boundaries

    def constant(self, keys: Sequence[tuple]) -> Column:
        """Build an array literal of keys, or null-padded key prefixes, that are comparable with ``key_struct``."""
        return literal(
            [dict(zip(self.key_type.names, key)) for key in keys],
            ArrayType(self.key_type),
        )


def _range_count(df: DataFrame) -> int:
    return min(RANGES_PER_TASK * shuffle_partitions(df.sparkSession), MAX_RANGES)


def count_hot_keys(
    counts: DataFrame, keys: Sequence[ColumnOrName], count: str
) -> KeySample:
    """Find keys whose precomputed row count exceeds the slice size, repeating each key once per slice it needs."""
    row_count = as_column(count)
    keyed_df = counts.select(key_struct(keys).alias("key"), count)
    slice_rows = max(
        MIN_SLICE_ROWS,
        (keyed_df.agg(F.sum(row_count)).first()[0] or 0) // _range_count(counts) + 1,
    )
    hot_keys = (
        keyed_df.filter(row_count > slice_rows)
        .select(to_json("key"), ceil(row_count / slice_rows))
        .collect()
    )
    key_type = keyed_df.schema["key"].dataType.toNullable()
    slice_counts = [
        (tuple(map(json.loads(key).get, key_type.names)), num_slices)
        for key, num_slices in hot_keys
    ]
    slices = [
        (key, slice_rows) for key, num_slices in slice_counts for _ in range(num_slices)
    ]
    return KeySample(slices, slice_rows, key_type)


def sample_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> KeySample:
    """Sample the keys in one pass, without a row count, by taking one weighted sample from each random stratum."""
    num_slices = _range_count(df)
    num_strata = num_slices * SAMPLES_PER_RANGE
    partition_row_index = f"monotonically_increasing_id() % {2**33}"
    weight_expr = expr(
        f"greatest(1, {partition_row_index} / {_DOWNSAMPLING_THRESHOLD}) AS weight"
    )
    weighted_df = df.select(key_struct(keys).alias("key"), weight_expr)
    key_type = weighted_df.schema["key"].dataType.toNullable()
    sampled_fields = ", ".join(
        f"min_by(key.{name}, wait) AS {name}" for name in key_type.names
    )
    strata = (
        weighted_df.filter("rand(1) * weight < 1")
        .selectExpr(
            "*",
            f"floor(rand(1000000) * {num_strata}) AS stratum",
            "-log1p(-rand(2000000)) / weight AS wait",
        )
        .groupBy("stratum")
        .agg(expr("sum(weight) AS weight"), expr(f"struct({sampled_fields}) AS key"))
        .orderBy("key")
        .limit(num_strata)
        .selectExpr("to_json(key) AS key", "weight")
        .collect()
    )
    return KeySample(
        keys=[
            (tuple(map(json.loads(key).get, key_type.names)), weight)
            for key, weight in strata
        ],
        slice_rows=max(
            MIN_SLICE_ROWS, sum(weight for _, weight in strata) / num_slices
        ),
        key_type=key_type,
    )
