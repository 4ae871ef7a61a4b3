"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

The similarity of weights x and y is the sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i).
If no shingle repeats within a text, this equals the standard Jaccard similarity. See Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabwright.llm.batches import lengths_to_offsets, concat_ranges, mix64
from tabwright.llm.words import iter_passages

_STRIDE = 0xD1342543DE82EF95
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Compute signatures for this many texts at a time so that the arrival times fit in the CPU cache.
_TEXTS_PER_BATCH = 64


class ShingleBag(NamedTuple):
    """The sorted hashes of a text's distinct shingles and their occurrence counts."""

    keys: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ShingleBagBatch:
    """The shingle bags of multiple texts, stored as concatenated arrays with offsets."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> ShingleBag:
        span = slice(self.offsets[text], self.offsets[text + 1])
        return ShingleBag(self.keys[span], self.weights[span])


def shingle(texts: Sequence[str], width: int) -> ShingleBagBatch:
    """Count the shingles of ``width`` lowercased, whitespace-separated words in each of one or more texts.

    A text with fewer than ``width`` words, including an empty text, produces a single shingle.
    """
    chunks = [
        (part.owners, part.hashes)
        for part in iter_passages(texts, lambda char: not char.isspace())
    ]
    text_idx, word_hashes = map(np.concatenate, zip(*chunks))
    word_counts = np.bincount(text_idx, minlength=len(texts))
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= _STRIDE
        rolling_hashes += padded[shift:][: len(rolling_hashes)]
    counts = np.diff(padded_offsets) - width + 1
    keys = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    return ShingleBagBatch(
        keys[starts[:-1]],
        np.diff(starts).astype(float),
        np.searchsorted(starts, offsets),
    )


def _compute_signatures(
    keys: np.ndarray, weights: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    # Positive doubles sort like their bit patterns, so one integer minimum tracks both arrival time and shingle.
    earliest = np.full((len(sizes), num_registers), np.iinfo(np.uint64).max)
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    last_times = np.zeros(len(keys))
    num_draws = 0
    while len(keys):
        counters = num_draws + 1 + np.arange(1 + num_draws // 2, dtype=np.uint64)
        random_bits = mix64(keys + counters[:, None] * _STRIDE)
        intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
        times = last_times + np.cumsum(intervals, axis=0) / weights
        targets = text_idx * num_registers + (
            (random_bits & _LOW_32_BITS_MASK) * num_registers >> 32
        ).view(np.int64)
        packed = times.view(np.uint64) & ~_LOW_32_BITS_MASK | keys & _LOW_32_BITS_MASK
        np.minimum.at(earliest.ravel(), targets.ravel(), packed.ravel())
        active = np.flatnonzero(packed[-1] < earliest.max(axis=1)[text_idx])
        keys = keys[active]
        weights = weights[active]
        text_idx = text_idx[active]
        last_times = times[-1, active]
        num_draws += len(counters)
    return earliest.astype(np.uint32)


def signatures(bags: ShingleBagBatch, num_registers: int) -> np.ndarray:
    """Compute one signature row per text. A register's collision probability equals the two texts' similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a random
    register, which stores 32 bits of the earliest shingle's hash. A process stops once its arrival time exceeds
    the maximum across all registers, since it can no longer update any of them.
    """
    batches = []
    for start in range(0, len(bags), _TEXTS_PER_BATCH):
        offsets = bags.offsets[start : start + _TEXTS_PER_BATCH + 1]
        span = slice(offsets[0], offsets[-1])
        batches.append(
            _compute_signatures(
                bags.keys[span], bags.weights[span], np.diff(offsets), num_registers
            )
        )
    return np.concatenate(batches)


def band_keys(sigs: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-length LSH bands and return a 64-bit hash per band."""
    keys = np.arange(num_bands, dtype=np.uint64) << 32
    for registers in sigs.reshape(len(sigs), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + registers)
    return keys.view(np.int64)


def _lookup_weights(bag: ShingleBag, keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(bag.keys[:-1], keys)
    return bag.weights[indices] * (bag.keys[indices] == keys)


def similarity(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity."""
    x = _lookup_weights(left, right.keys)
    x, y = x[x > 0], right.weights[x > 0]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # Sorted by x / y, the max term comes from y for shared shingles up to i, and from x for those after it.
    x_sums = left.weights.sum() - np.cumsum(x)
    y_sums = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


def similarity_upper_bounds(
    bag: ShingleBag, others: ShingleBagBatch, indices: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on the similarity between ``bag`` and the bags at ``indices`` in ``others``.

    The bounds use the fraction of each bag's weight on shared shingles, and are exact when no shingle repeats.
    """
    sizes = others.offsets[indices + 1] - others.offsets[indices]
    entries = concat_ranges(others.offsets[indices], sizes)
    starts = lengths_to_offsets(sizes)[:-1]
    x = _lookup_weights(bag, others.keys[entries])
    y = others.weights[entries]
    x_overlap = np.add.reduceat(x, starts) / bag.weights.sum()
    y_overlap = np.add.reduceat(y * (x > 0), starts) / np.add.reduceat(y, starts)
    return (
        x_overlap
        * y_overlap
        / np.maximum(
            x_overlap + y_overlap - x_overlap * y_overlap, np.finfo(float).tiny
        )
    )
