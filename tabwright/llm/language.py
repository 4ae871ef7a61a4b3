"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the longest n-gram length with a match. A text is scored by the
mean over its words. Words are lower-cased runs of letters and combining marks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    length,
    lit,
    log,
    regexp_extract_all,
    when,
)

from tabwright.functions.expressions import as_column
from tabwright.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    concat_ranges,
    readable_text,
)
from tabwright.llm.words import Passage, SpanHasher, code_points, iter_passages
from tabwright.operators.joins import left_join
from tabwright.runtime import TooLargeError, broadcast_model
from tabwright.sources.storage import Workspace, checkpoint_as_table

UNDETERMINED = "und"

# The model is broadcast to every executor. Training keeps it within this limit for any corpus.
MAX_MODEL_ROWS = 10_000_000

# A feature missing from a language is treated as this many times rarer than the minimum frequency cutoff.
_ABSENCE_PENALTY = 10
_WHOLE_WORD_GRAM = 0
_PART_CHARS = 64


def _is_word_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each distinct key."""
    codes, uniques = pd.factorize(keys)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(keys))
    return codes, unique_idx


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language_codes = (
            batch["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        for passage in iter_passages(batch["text"].to_pylist(), _is_word_char):
            codes, unique_idx = _factorize(
                passage.hashes + language_codes[passage.owners]
            )
            spans = zip(
                passage.starts[unique_idx].tolist(), passage.ends[unique_idx].tolist()
            )
            words = pa.array(
                [passage.text[start:end] for start, end in spans], pa.string()
            )
            text_idx = passage.owners[unique_idx]
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(text_idx),
                    "feature": words,
                    "n": np.bincount(codes),
                }
            )


def _count_ngrams(word_counts: DataFrame, max_ngram_size: int) -> DataFrame:
    """Count character n-grams per language from word counts, padding each word with a space on both sides."""
    padded = word_counts.selectExpr("lang", "n", "concat(' ', feature, ' ') AS word")
    # Indexing into a string takes linear time, so split very long words into overlapping chunks first.
    chunk_pattern = (
        f"(?=(.{{1,{_PART_CHARS + max_ngram_size - 1}}})).{{1,{_PART_CHARS}}}"
    )
    long_word_chunks = when(
        length("word") > _PART_CHARS, regexp_extract_all("word", lit(chunk_pattern), 1)
    )
    chunks = padded.withColumn(
        "word", explode(long_word_chunks.otherwise(array("word")))
    )
    starts = chunks.selectExpr("*", "length(word) AS size")
    starts = starts.withColumn(
        "at", expr(f"explode(sequence(1, least(size, {_PART_CHARS})))")
    )
    spans = starts.withColumn(
        "gram", explode(array(*map(lit, range(1, max_ngram_size + 1))))
    )
    ngrams = spans.where("at + gram - 1 <= size").selectExpr(
        "lang", "gram", "substring(word, at, gram) AS feature", "n"
    )
    return (
        ngrams.where("feature != ' '")
        .groupBy("lang", "gram", "feature")
        .agg(F.sum("n").alias("n"))
    )


def fit_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_ngram_size: int = 4,
    max_rows: int = MAX_MODEL_ROWS,
) -> DataFrame:
    """Fit a model table ``(lang, gram, feature, weight)`` from the word counts of all labelled texts.

    ``gram`` is the n-gram length, or 0 for a whole word. ``weight`` is the log ratio of a feature's frequency to
    the frequency assumed for a missing feature. A feature is retained if its relative frequency within its
    ``(lang, gram)`` group is at least (number of groups) / ``max_rows``, which caps the model at ``max_rows`` rows.
    Pruned words are still scored by their n-grams.

    Unlabelled rows and null or empty texts are ignored. Duplicate rows are counted each time.
    """
    labelled = docs.select(
        as_column(lang_col).cast("string").alias("lang"),
        readable_text(text_col).alias("text"),
    )
    limit_batch_bytes(docs.sparkSession)
    partial_counts = labelled.where("lang IS NOT NULL").mapInArrow(
        _count_words, "lang string, feature string, n long"
    )
    with Workspace(docs.sparkSession) as workspace:
        word_counts = workspace.store(
            partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        counts = workspace.store(
            _count_ngrams(word_counts, max_ngram_size)
        ).unionByName(word_counts.withColumn("gram", lit(_WHOLE_WORD_GRAM)))
        totals = workspace.store(
            counts.groupBy("lang", "gram").agg(F.sum("n").alias("total"))
        )
        min_frequency = totals.count() / max_rows
        frequency = col("n") / col("total")
        frequent_features = left_join(
            counts, totals, ["lang", "gram"], row_key="feature"
        ).where(frequency >= min_frequency)
        weight = log(frequency * _ABSENCE_PENALTY / min_frequency).cast("float")
        return checkpoint_as_table(
            frequent_features.select("lang", "gram", "feature", weight.alias("weight"))
        )


def _sum_by_sorted_key(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the rows for each. ``keys`` must be sorted."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(rows, starts)


class BackoffScorer:
    """Scores texts using a model table stored as a sparse matrix, with rows indexed by feature hash."""

    def __init__(self, model: pa.Table) -> None:
        language_codes, self.languages = pd.factorize(
            model["lang"].to_numpy(), sort=True
        )
        ngram_sizes = model["gram"].to_numpy()
        offsets = lengths_to_offsets(pc.utf8_length(model["feature"]).to_numpy())
        hasher = SpanHasher(code_points("".join(model["feature"].to_pylist())))
        codes, keys = pd.factorize(
            hasher(offsets[:-1], offsets[1:]) + ngram_sizes.astype(np.uint64)
        )
        feature_order = np.argsort(codes)
        self._longest_gram = int(ngram_sizes.max(initial=0))
        self._keys = pd.Index(keys)
        self._sizes = np.append(np.bincount(codes), 0)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._columns = language_codes[feature_order]
        self._weights = model["weight"].to_numpy()[feature_order]

    def _evidence(self, keys: np.ndarray) -> np.ndarray:
        """Return each feature's weight per language, plus a final column that is 1 if the feature is in the model."""
        feature_idx = self._keys.get_indexer(keys)
        sizes = self._sizes[feature_idx]
        entries = concat_ranges(self._starts[feature_idx], sizes)
        evidence = np.zeros((len(keys), len(self.languages) + 1))
        evidence[np.repeat(np.arange(len(keys)), sizes), self._columns[entries]] = (
            self._weights[entries]
        )
        evidence[:, -1] = feature_idx >= 0
        return evidence

    def _word_evidence(self, passage: Passage, word_idx: np.ndarray) -> np.ndarray:
        evidence = self._evidence(passage.hashes[word_idx] + _WHOLE_WORD_GRAM)
        for ngram_size in range(self._longest_gram, 0, -1):
            unknown_idx = np.flatnonzero(evidence[:, -1] == 0)
            padded_starts = passage.starts[word_idx[unknown_idx]] - 1
            padded_ends = passage.ends[word_idx[unknown_idx]] + 1
            counts = (padded_ends - padded_starts - ngram_size + 1).clip(0)
            starts = concat_ranges(padded_starts, counts)
            codes, keys = pd.factorize(
                passage.hash_spans(starts, starts + ngram_size) + ngram_size
            )
            scored_idx, sums = _sum_by_sorted_key(
                self._evidence(keys).take(codes, axis=0), np.repeat(unknown_idx, counts)
            )
            evidence[scored_idx] = sums / sums[:, -1:].clip(1)
        return evidence

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its score."""
        is_scorable = np.array(
            [len(self.languages) > 0 and any(map(str.isalpha, text)) for text in texts],
            bool,
        )
        if not is_scorable.any():
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for passage in iter_passages(texts, _is_word_char):
            codes, unique_idx = _factorize(passage.hashes)
            evidence = self._word_evidence(passage, unique_idx)
            evidence[:, -1] = 1
            text_idx, sums = _sum_by_sorted_key(
                evidence.take(codes, axis=0), passage.owners
            )
            totals[text_idx] += sums
        means = totals[:, :-1] / totals[:, -1:].clip(1)
        scores = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
        return (
            np.where(is_scorable, self.languages[means.argmax(axis=1)], UNDETERMINED),
            scores * is_scorable,
        )


def _predict_language(model: DataFrame, text_col: str) -> Column:
    if model.count() > MAX_MODEL_ROWS:
        raise TooLargeError(f"a language model of more than {MAX_MODEL_ROWS} rows")
    limit_batch_bytes(model.sparkSession)
    scorer = broadcast_model(model.sparkSession, BackoffScorer(model.toArrow()))

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = scorer.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang", "score"]
        )

    return predict(readable_text(text_col))


def identify_language(
    docs: DataFrame, model: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, based only on each full text and a ``fit_language_model`` model.

    ``score`` is the predicted language's softmax probability over the mean word scores. It is near 1 for plain
    monolingual text, about 0.5 for an even mix of two languages, and 1 / (number of languages) for a script unseen
    in training. Ties are broken alphabetically. Texts that are null or have no letters get ``und`` and 0, as do
    all texts if the model is empty. Rows are processed independently without a shuffle, including duplicates.
    Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _predict_language(model, text_col)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: DataFrame, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows for which ``identify_language`` detects a language scoring above ``min_score``."""
    prediction = _predict_language(model, text_col)
    return docs.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] > min_score)
    )
