"""Helpers for the NumPy code that runs on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tabwright.functions.expressions import ColumnOrName, as_column

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits narrow rows. Full documents and their derived arrays would exhaust executor memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def readable_text(col: ColumnOrName) -> Column:
    """Sanitize text for Python workers, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(col).cast("string"), lit("")))


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the total length."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to evenly distributed hashes using the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Lazily group sorted batches by key, yielding each key with its batch slices. Keys must not be null."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            boundaries = {0}.union(
                *[pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys]
            )
            for start, end in pairwise(sorted(boundaries)):
                yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]

    for key, group in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
