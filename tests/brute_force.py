"""Brute-force reference implementations that depend on neither Spark nor the library under test."""

from __future__ import annotations

import csv
import io
import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd


def linear_fit(
    x: np.ndarray, y: np.ndarray, l1: float = 0, l2: float = 0, normalize: bool = False
) -> np.ndarray:
    """Fit the intercept and slopes on raw rows: ridge by augmented least squares, lasso by proximal gradient descent."""
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    norms = np.linalg.norm(x_centred, axis=0)
    norms[norms == 0] = 1
    penalty_scale = np.ones_like(norms) if normalize else 1 / norms
    x_scaled = x_centred / norms
    if l1:
        gram = x_scaled.T @ x_scaled
        xty = x_scaled.T @ y_centred
        weights = np.zeros(len(norms))
        step_size = 1 / np.linalg.norm(gram, 2)
        for _ in range(5000):
            updated = weights - step_size * (gram @ weights - xty)
            weights = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * len(y) * l1 * penalty_scale, 0
            )
    else:
        x_augmented = np.vstack([x_scaled, np.diag(math.sqrt(l2) * penalty_scale)])
        weights = np.linalg.lstsq(
            x_augmented, np.append(y_centred, np.zeros(len(norms)))
        )[0]
    return np.append(y.mean() - x.mean(axis=0) @ (weights / norms), weights / norms)


def linear_predict(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    return coefficients[0] + x @ coefficients[1:]


def logistic_fit(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Fit the intercept and slopes using Newton-style steps with a fixed upper bound on the Hessian."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1 / c] * x.shape[1])
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + penalty)
    beta = np.zeros(design.shape[1])
    for _ in range(2000):
        beta -= inv_hessian_bound @ (
            design.T @ (sigmoid(design @ beta) - y) + penalty @ beta
        )
    return beta


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def consecutive_folds(n_rows: int, k: int) -> np.ndarray:
    return np.repeat(
        np.arange(k), [len(fold) for fold in np.array_split(np.arange(n_rows), k)]
    )


def stratified_folds(labels: pd.Series, k: int) -> pd.Series:
    return labels.groupby(labels).transform(
        lambda group: consecutive_folds(len(group), k)
    )


def nearest(
    query: np.ndarray, train_x: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest neighbours, breaking ties by lowest index."""
    distances = np.sqrt(((train_x - query) ** 2).sum(axis=1))
    indices = np.argsort(distances, kind="stable")[:k]
    return indices, distances[indices]


def knn_predict(
    queries: np.ndarray, train_x: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    return np.array(
        [
            np.bincount(labels[nearest(query, train_x, k)[0]]).argmax()
            for query in queries
        ]
    )


def ndcg(labels: Sequence[int]) -> float:
    """Compute NDCG from relevance labels in ranked order."""

    def dcg(ranked_labels):
        return sum(
            (2**label - 1) / math.log2(rank + 1)
            for rank, label in enumerate(ranked_labels, 1)
        )

    return dcg(labels) / dcg(sorted(labels, reverse=True)) if any(labels) else 1.0


def random_order_ndcg(labels: Sequence[int]) -> float:
    """Return the expected ``ndcg`` over all permutations of the labels."""
    discounts = 1 / np.log2(np.arange(len(labels)) + 2)
    gains = 2.0 ** np.sort(labels)[::-1] - 1
    return gains.sum() * discounts.mean() / (gains @ discounts) if any(labels) else 1.0


def average_precision(labels: Sequence[int]) -> float:
    ranks = [rank for rank, label in enumerate(labels, 1) if label]
    return (
        float(np.mean([hits / rank for hits, rank in enumerate(ranks, 1)]))
        if ranks
        else 1.0
    )


def pair_derivatives(
    labels: np.ndarray, scores: np.ndarray, weight_by_ndcg: bool
) -> np.ndarray:
    """Compute one query group's gradients and Hessians pair by pair, explicitly swapping rows for the NDCG weight."""
    order = list(np.argsort(-scores, kind="stable"))
    derivatives = np.zeros((2, len(labels)))
    for high, low in np.argwhere(labels[:, None] > labels):
        swapped = [{high: low, low: high}.get(row, row) for row in order]
        weight = (
            abs(ndcg(list(labels[order])) - ndcg(list(labels[swapped])))
            if weight_by_ndcg
            else 1
        )
        probability = sigmoid(scores[low] - scores[high])
        derivatives[0, [high, low]] += np.array([-1, 1]) * weight * probability
        derivatives[1, [high, low]] += weight * probability * (1 - probability)
    return derivatives


def all_pair_derivatives(
    labels: np.ndarray, scores: np.ndarray, weight_by_ndcg: bool
) -> np.ndarray:
    """Compute ``pair_derivatives`` for large groups, covering every pair but vectorising over the less relevant rows."""
    discounts = 1 / np.log2(np.arange(len(labels)) + 2)
    gains = 2.0**labels - 1
    row_discounts = discounts[np.argsort(-scores, kind="stable").argsort()]
    derivatives = np.zeros((2, len(labels)))
    ideal_dcg = np.sort(gains)[::-1] @ discounts
    for high in np.flatnonzero(labels):
        delta_ndcg = (
            (gains[high] - gains) * abs(row_discounts[high] - row_discounts) / ideal_dcg
        )
        weight = (labels < labels[high]) * (delta_ndcg if weight_by_ndcg else 1)
        probability = sigmoid(scores - scores[high])
        terms = np.array(
            [weight * probability, weight * probability * (1 - probability)]
        )
        derivatives += terms
        derivatives[:, high] += [-1, 1] * terms.sum(axis=1)
    return derivatives


def normalised(text: str) -> str:
    return "".join(
        c
        for c in text.lower()
        if c == "_" or c.isspace() or unicodedata.category(c)[0] in "LN"
    )


def fit_naive_bayes(
    examples: Iterable[tuple[str, list[str]]],
) -> Callable[[list[str]], str]:
    """Fit naive Bayes with add-one smoothing of each label's observed tokens; other known tokens get 1 / vocabulary size."""
    examples = list(examples)
    doc_counts = Counter(label for label, _ in examples)
    token_counts = Counter(
        (label, token) for label, tokens in examples for token in tokens
    )
    vocabulary = {token for _, token in token_counts}
    totals = {
        label: sum(
            n + 1
            for (token_label, _), n in token_counts.items()
            if token_label == label
        )
        for label in doc_counts
    }

    def joint_log_likelihood(label: str, tokens: list[str]) -> float:
        likelihoods = [
            (
                (token_counts[label, token] + 1) / totals[label]
                if token_counts[label, token]
                else 1 / len(vocabulary)
            )
            for token in tokens
            if token in vocabulary
        ]
        return math.fsum(
            map(math.log, [doc_counts[label] / len(examples), *likelihoods])
        )

    return lambda tokens: max(
        sorted(doc_counts), key=lambda label: joint_log_likelihood(label, tokens)
    )


def parse_message_records(files: Iterable[dict]) -> list[tuple]:
    """Parse files into ``(file_name, record_no, label, text, status)`` tuples with the standard library CSV reader."""
    records = []
    for file in files:
        reader = csv.reader(
            io.StringIO(file["content"].removeprefix("\ufeff"), newline=""),
            delimiter=";",
        )
        for record_no, fields in list(enumerate(filter(None, reader)))[1:]:
            label, text = (field or None for field in [*fields, ""][:2])
            status = (
                "field_count"
                if len(fields) > 4
                else "ok" if label in ("ham", "spam") else "bad_label"
            )
            records.append((file["file_name"], record_no, label, text, status))
    return records
