"""Vectorised word tokenisation and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from tabwright.llm.batches import lengths_to_offsets, mix64

# Approximate number of characters scanned per batch, regardless of document length.
PASSAGE_CHARS = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = re.compile(r"\s")


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class SpanHasher:
    """64-bit polynomial rolling hash over character spans. Equal spans hash equally regardless of position."""

    def __init__(self, points: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(points) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points + 1) * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(_BASE, -len(points), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unshift
        )


class Passage:
    """Concatenated, lowercased text chunks with the span and source document index of each word.

    ``hash_spans`` treats every non-word character as a space, and every word has a space on both sides.
    """

    def __init__(
        self,
        doc_indices: list[int],
        chunks: list[str],
        is_word_char: Callable[[str], bool],
    ) -> None:
        chunks = [chunk.lower() for chunk in chunks]
        self.text = " ".join(["", *chunks, ""])
        points = code_points(self.text)
        word_char_lookup = np.zeros(points.max() + 1, bool)
        word_char_lookup[points] = True
        distinct_points = np.flatnonzero(word_char_lookup)
        word_char_lookup[distinct_points] = [
            is_word_char(chr(point)) for point in distinct_points
        ]
        word_mask = word_char_lookup[points]
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        word_offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(chunk) + 1 for chunk in chunks])
        )
        self.owners = np.repeat(doc_indices, np.diff(word_offsets))
        self.hash_spans = SpanHasher(np.where(word_mask, points, ord(" ")))
        self.hashes = self.hash_spans(self.starts, self.ends)


def _split_at_white_space(text: str) -> Iterator[str]:
    start = 0
    while separator := _WHITE_SPACE.search(text, start + PASSAGE_CHARS):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


def iter_passages(
    texts: Iterable[str], is_word_char: Callable[[str], bool]
) -> Iterator[Passage]:
    """Yield tokenised batches of ``texts`` in order. A word is a run of characters that satisfy ``is_word_char``."""
    doc_indices, chunks, n_chars = [], [], 0
    for doc_index, text in enumerate(texts):
        for chunk in _split_at_white_space(text):
            doc_indices.append(doc_index)
            chunks.append(chunk)
            n_chars += len(chunk)
            if n_chars >= PASSAGE_CHARS:
                yield Passage(doc_indices, chunks, is_word_char)
                doc_indices, chunks, n_chars = [], [], 0
    if chunks:
        yield Passage(doc_indices, chunks, is_word_char)
