"""These tests use synthetic languages, each generated from its own alphabet."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from tabwright.llm.jobs import document_languages
from tabwright.llm.language import (
    identify_language,
    filter_by_language_score,
    fit_language_model,
)
from tabwright.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import records, rows

ALPHABETS = {"aa": "abcdeé", "bb": "defghß", "cc": "αβγδε"}
TRAINING_ROWS = [
    (lang, random_text(seed, 100, letters))
    for lang, letters in ALPHABETS.items()
    for seed in range(5)
] + [
    ("aa", "ab" * 99 + " " + "c" * 63 + " " + "d" * 62),
    ("aa", None),
    ("bb", ""),
    (None, "zzz"),
]


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def extract_ngrams(word, n):
    padded = f" {word} "
    return (
        [word]
        if n == 0
        else [padded[start : start + n] for start in range(len(padded) - n + 1)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_local_df(spark, TRAINING_ROWS, "lang string, text string"),
        max_rows=20_000,
    )


def test_model_stores_weights_for_features_meeting_min_frequency(model):
    counts, totals = Counter(), Counter()
    for lang, text in TRAINING_ROWS[:-1]:
        features = [
            (n, ngram)
            for word in extract_words(text)
            for n in range(5)
            for ngram in extract_ngrams(word, n)
        ]
        features = [feature for feature in features if feature != (1, " ")]
        counts.update((lang, *feature) for feature in features)
        totals.update((lang, n) for n, _ in features)
    min_freq = len(totals) / 20_000
    frequencies = {key: count / totals[key[:2]] for key, count in counts.items()}
    expected = {
        key: math.log(10 * freq / min_freq)
        for key, freq in frequencies.items()
        if freq >= min_freq
    }
    assert len(expected) < len(frequencies)
    assert {row[:3]: row[3] for row in rows(model)} == pytest.approx(expected, rel=1e-6)


def test_scores_match_word_by_word_backoff(spark, model):
    weights = {row[:3]: row[3] for row in rows(model)}

    def score_word(word):
        for n in (0, 4, 3, 2, 1):
            scores = [
                [weights.get((lang, n, ngram), 0) for lang in ALPHABETS]
                for ngram in extract_ngrams(word, n)
            ]
            if in_vocab_scores := list(filter(any, scores)):
                return np.mean(in_vocab_scores, axis=0)
        return np.zeros(len(ALPHABETS))

    texts = [
        random_text(seed, seed % 7 + 1, letters + "xy")
        for letters in ALPHABETS.values()
        for seed in range(20)
    ]
    texts += EDGE_CASE_TEXTS
    docs = create_local_df(
        spark, [(text, "clash") for text in texts], "text string, score string"
    )
    for text, lang, score in rows(
        identify_language(docs, model).select("text", "lang_pred", "score")
    ):
        if any(map(str.isalpha, text or "")):
            mean_scores = np.mean(
                [score_word(word) for word in extract_words(text)], axis=0
            )
            assert lang == list(ALPHABETS)[mean_scores.argmax()]
            assert score == pytest.approx(
                1 / np.exp(mean_scores - mean_scores.max()).sum()
            )
        else:
            assert (lang, score) == ("und", 0)


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        random_text(50, 120_000, ALPHABETS["aa"])
        + " "
        + random_text(51, 300_000, ALPHABETS["cc"])
    )
    assert (
        identify_language(create_local_df(spark, [(text,)], "text string"), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_filter_drops_texts_with_unrecognised_language(spark, model):
    valid_text = random_text(60, 30, ALPHABETS["bb"])
    docs = create_local_df(
        spark, zip([valid_text, valid_text, "漢字", "123", None]), "text string"
    )
    assert rows(filter_by_language_score(docs, model)) == [(valid_text,), (valid_text,)]
    assert set(
        rows(
            identify_language(docs, model.filter("false")).select("lang_pred", "score")
        )
    ) == {("und", 0)}


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in records(medium_dir, "documents")}
    result = document_languages(spark, medium_dir).collect()
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in result} == held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.95
    )
