"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each sliding byte window is assigned an entropy class, and the classes are ranked by their rarity in a corpus.
A window is selected as a feature if it is the rarest in enough overlapping neighbourhoods. Selection depends only
on the surrounding bytes, so a passage yields the same features at any offset. The features are inserted into a
chain of small Bloom filters, and two chains are compared by their bit overlap beyond that expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tabwright.functions.expressions import ColumnOrName, as_column
from tabwright.llm.batches import (
    bytes_and_offsets,
    limit_batch_bytes,
    lengths_to_offsets,
    readable_text,
    mix64,
)

# Bytes per window and windows per neighbourhood. Half the usual size for disk images, as documents are short.
WINDOW = 32
MIN_VOTES = WINDOW // 4
ENTROPY_CLASSES = 1001
# Windows below this entropy class, such as horizontal rules and padding, are rare but uninformative.
MIN_INFORMATIVE_CLASS = 100

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Batch sizes for scanning bytes and for comparing filter pairs.
SCAN_BYTES = 1 << 16
_FILTER_PAIRS_PER_BATCH = 1 << 13
_FILTER_WORDS = FILTER_BITS // 64


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the entropy class of each sliding window, from 0 (all bytes equal) to 1000 (all distinct)."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int32)
    counts = np.arange(WINDOW + 1)
    scale = (ENTROPY_CLASSES - 1) << 16
    increments = np.diff(
        np.rint(counts * np.log2(counts.clip(1)) / (WINDOW * np.log2(WINDOW)) * scale)
    ).astype(np.int32)
    # Update the window's sum of c log c incrementally. The change depends only on how often the incoming byte
    # occurs in the bytes just before it, and the outgoing byte in the bytes just after it.
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    deltas = increments.take(matches_before)
    deltas[WINDOW:] -= increments.take(matches_after[:-WINDOW])
    return (scale - np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :]) >> 16


def _scan_windows(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entropy class of each window starting in ``[start, stop)`` and the bytes remaining in its text."""
    classes = entropy_classes(data[start : stop + WINDOW - 1])
    stop = start + len(classes)
    return classes, np.repeat(
        offsets[1:], np.diff(offsets.clip(start, stop))
    ) - np.arange(start, stop)


def _count_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ENTROPY_CLASSES, np.int64)
    for batch in batches:
        data, offsets = bytes_and_offsets(batch["text"])
        for start in range(0, len(data), SCAN_BYTES):
            classes, remaining_bytes = _scan_windows(
                data, offsets, start, start + SCAN_BYTES
            )
            counts += np.bincount(
                classes[remaining_bytes >= WINDOW], minlength=ENTROPY_CLASSES
            )
    yield pa.record_batch({"entropy": np.arange(ENTROPY_CLASSES), "windows": counts})


def entropy_profile(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Count the ``windows`` in each ``entropy`` class across all texts. Null texts contribute no windows.

    Fingerprints are comparable only if they were built with the same profile, so store it alongside them.
    """
    limit_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(readable_text(text_col).alias("text")).mapInArrow(
        _count_classes, "entropy long, windows long"
    )
    return partial_counts.groupBy("entropy").agg(F.sum("windows").alias("windows"))


def _rarity_ranks(profile: DataFrame) -> np.ndarray:
    counts = np.zeros(ENTROPY_CLASSES)
    for entropy, window_count in profile.select("entropy", "windows").take(
        ENTROPY_CLASSES
    ):
        counts[entropy] = window_count
    counts[:MIN_INFORMATIVE_CLASS] = np.inf
    return counts.argsort(kind="stable").argsort().astype(np.uint32)


def select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the start offsets of windows that are the leftmost rarest in at least ``MIN_VOTES`` neighbourhoods."""
    feature_starts = [np.zeros(0, np.int64)]
    index_bits = (SCAN_BYTES + 2 * WINDOW).bit_length()
    for start in range(0, len(data), SCAN_BYTES):
        scan_start = max(start - WINDOW + 1, 0)
        classes, remaining_bytes = _scan_windows(
            data, offsets, scan_start, start + SCAN_BYTES + WINDOW - 1
        )
        rarest = ranks.take(classes) << index_bits | np.arange(
            len(classes), dtype=np.uint32
        )
        for bit in range(WINDOW.bit_length() - 1):
            rarest = np.minimum(rarest[: -(1 << bit)], rarest[1 << bit :])
        rarest_indices = rarest[remaining_bytes[: len(rarest)] >= 2 * WINDOW - 1] & (
            (1 << index_bits) - 1
        )
        selected = scan_start + np.flatnonzero(np.bincount(rarest_indices) >= MIN_VOTES)
        feature_starts.append(
            selected[(start <= selected) & (selected < start + SCAN_BYTES)]
        )
    return np.concatenate(feature_starts)


def _feature_hashes(
    texts: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes in order, ending with its full-text hash, and their text indices."""
    data, offsets = bytes_and_offsets(texts)
    starts = select_features(data, offsets, ranks)
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    hashes = np.zeros(len(starts), np.uint64)
    for word_offset in range(0, WINDOW, 8):
        hashes = mix64(hashes + words[starts + word_offset])
    text_hashes = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in pairwise(offsets)],
        np.uint64,
    )
    bounds = np.searchsorted(starts, offsets)
    hashes = np.insert(hashes, bounds[1:], text_hashes)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)
    is_first_occurrence = ~pd.Index(hashes + text_idx.view(np.uint64)).duplicated()
    return hashes[is_first_occurrence], text_idx[is_first_occurrence]


def _build_filter_chains(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """Return the concatenated Bloom filters of each text."""
    hashes, text_idx = _feature_hashes(texts, ranks)
    counts = np.bincount(text_idx, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_idx = (
        filter_offsets[text_idx]
        + (np.arange(len(text_idx)) - lengths_to_offsets(counts)[text_idx])
        // FEATURES_PER_FILTER
    )
    packed = np.zeros(filter_offsets[-1] * FILTER_BITS // 8, np.uint8)
    for _ in range(BITS_PER_FEATURE):
        bit_idx = filter_idx * FILTER_BITS + (hashes % FILTER_BITS).view(np.int64)
        np.bitwise_or.at(packed, bit_idx >> 3, (1 << (bit_idx & 7)).astype(np.uint8))
        hashes = hashes // FILTER_BITS
    return [
        packed[start:end].tobytes()
        for start, end in pairwise(filter_offsets * (FILTER_BITS // 8))
    ]


class _BloomFilterChains:
    """A batch of Bloom filter chains that tracks each filter's best bit overlap with another filter so far."""

    def __init__(self, chains: list[bytes]) -> None:
        self.words = np.frombuffer(b"".join(chains), np.uint64).reshape(
            -1, _FILTER_WORDS
        )
        self.counts = np.array(
            [len(chain) * 8 // FILTER_BITS for chain in chains], np.int64
        )
        self.starts = lengths_to_offsets(self.counts)[:-1]
        self.bits = np.bitwise_count(self.words).sum(axis=1, dtype=float)
        self.shared = np.zeros(len(self.words))

    def per_chain(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def _chain_similarity(
    left_chains: list[bytes], right_chains: list[bytes]
) -> np.ndarray:
    left = _BloomFilterChains(left_chains)
    right = _BloomFilterChains(right_chains)
    pair_offsets = lengths_to_offsets(left.counts * right.counts)
    for start in range(0, pair_offsets[-1], _FILTER_PAIRS_PER_BATCH):
        pair_idx = np.arange(
            start, min(start + _FILTER_PAIRS_PER_BATCH, pair_offsets[-1])
        )
        chain_idx = np.searchsorted(pair_offsets, pair_idx, "right") - 1
        left_idx, right_idx = np.divmod(
            pair_idx - pair_offsets[chain_idx], right.counts[chain_idx]
        )
        left_idx = left_idx + left.starts[chain_idx]
        right_idx = right_idx + right.starts[chain_idx]
        overlap = np.bitwise_count(left.words[left_idx] & right.words[right_idx]).sum(
            axis=1
        )
        max_overlap = np.minimum(left.bits[left_idx], right.bits[right_idx])
        expected_overlap = left.bits[left_idx] * right.bits[right_idx] / FILTER_BITS
        adjusted_overlap = max_overlap * (
            (overlap - expected_overlap) / (max_overlap - expected_overlap)
        )
        adjusted_overlap[overlap < expected_overlap + 3 * np.sqrt(expected_overlap)] = 0
        np.maximum.at(left.shared, left_idx, adjusted_overlap)
        np.maximum.at(right.shared, right_idx, adjusted_overlap)
    matched_bits = left.per_chain(left.shared) + right.per_chain(right.shared)
    return matched_bits / (left.per_chain(left.bits) + right.per_chain(right.bits))


def _encode_base64(chains: list[bytes]) -> pa.Array:
    return pa.array(map(base64.b64encode, chains), pa.string())


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the symmetric similarity of two fingerprints, from 0 to 1, or null if either is null or empty.

    Each filter is matched to the filter in the other chain with the highest chance-adjusted bit overlap. The score
    is the total overlap divided by the total set bits, which approximates the fraction of content the texts share.
    """

    @arrow_udf("double")
    def compare_fingerprints(
        left_fingerprints: pa.Array, right_fingerprints: pa.Array
    ) -> pa.Array:
        sides = [
            np.array(
                [base64.b64decode(encoded or "") for encoded in side.to_pylist()],
                object,
            )
            for side in (left_fingerprints, right_fingerprints)
        ]
        both_present = sides[0].astype(bool) & sides[1].astype(bool)
        scores = np.zeros(len(both_present))
        scores[both_present] = _chain_similarity(
            *[side[both_present].tolist() for side in sides]
        )
        return pa.array(scores, mask=~both_present)

    return compare_fingerprints(as_column(left), as_column(right))


def with_fingerprints(
    docs: DataFrame,
    profile: DataFrame,
    text_col: str = "text",
    compare_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a Base64 ``fingerprint`` of each full text, using an ``entropy_profile`` to rank feature rarity.

    ``compare_cols`` maps names to additional text columns. Each entry adds a ``<name>_fingerprint`` column and a
    ``near_<name>`` column holding its ``fingerprint_similarity`` to the main text.

    Identical texts have identical fingerprints, and null is treated as empty. The full text is always one feature,
    so a text shorter than a neighbourhood matches only exact duplicates. A fingerprint grows by about one filter
    per 4 kB of text. Rows are processed independently, including duplicates. Existing columns with the output
    names are overwritten.
    """
    limit_batch_bytes(docs.sparkSession)
    ranks, compare_cols = _rarity_ranks(profile), compare_cols or {}
    output_cols = [
        "fingerprint",
        *[f"{name}_fingerprint" for name in compare_cols],
        *[f"near_{name}" for name in compare_cols],
    ]
    fields = [f"f{i}" for i in range(len(output_cols))]
    types = ["string"] * (1 + len(compare_cols)) + ["double"] * len(compare_cols)

    @arrow_udf(", ".join(map(" ".join, zip(fields, types))))
    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        texts = pa.concat_arrays(columns).dictionary_encode()
        chains = _build_filter_chains(texts.dictionary, ranks)
        codes_by_column = texts.indices.to_numpy().reshape(len(columns), -1)
        main_chains, *other_chains = (
            [chains[code] for code in codes] for codes in codes_by_column
        )
        scores = [
            pa.array(_chain_similarity(main_chains, other)) for other in other_chains
        ]
        return pa.StructArray.from_arrays(
            [*map(_encode_base64, [main_chains, *other_chains]), *scores], fields
        )

    result = compute_fingerprints(
        *map(readable_text, [text_col, *compare_cols.values()])
    )
    return docs.withColumns(
        {name: result[field] for name, field in zip(output_cols, fields)}
    )
