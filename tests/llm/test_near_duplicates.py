from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import near_duplicates, words
from tabwright.llm.jobs import document_duplicates
from tabwright.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tabwright.llm.probminhash import (
    shingle,
    signatures,
    similarity,
    similarity_upper_bounds,
)
from tabwright.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    random_text,
    reference_connected_components,
)
from tests.support import records, rows

SMALL_VOCAB_TEXTS = st.lists(st.sampled_from(["a", "B", "b", "cc"]), max_size=40).map(
    " ".join
)


def count_shingles(text, width=5):
    tokens = (text or "").lower().split()
    return Counter(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    )


def probability_jaccard(x, y):
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    candidate_pairs = [
        (a, b)
        for a, b in combinations(bags, 2)
        if not bags[a].keys().isdisjoint(bags[b])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-12
    ]
    return sorted(
        (doc_id, root, doc_id == root)
        for doc_id, root in reference_connected_components(bags, edges).items()
    )


@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS)
@settings(deadline=None, database=None)
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(left, right):
    bags = shingle([left, right], 2)
    expected = probability_jaccard(count_shingles(left, 2), count_shingles(right, 2))
    assert similarity(bags[0], bags[1]) == pytest.approx(expected)
    assert similarity_upper_bounds(bags[0], bags, np.array([1]))[0] >= expected - 1e-12


def test_signatures_estimate_probability_jaccard_not_set_jaccard():
    bags = shingle(["a " * 30 + "b c d", "a b b b c d"], 1)
    left, right = signatures(bags, 8192)
    exact_similarity = similarity(bags[0], bags[1])
    assert exact_similarity < 0.3
    assert np.mean(left == right) == pytest.approx(exact_similarity, abs=0.02)


def test_signatures_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = [random_text(seed, 3 * seed) for seed in range(100)] + EDGE_CASE_TEXTS[1:]
    batch_signatures = signatures(shingle(texts, 5), 192)
    monkeypatch.setattr(words, "PASSAGE_CHARS", 50)
    assert np.array_equal(
        batch_signatures,
        np.concatenate([signatures(shingle([text], 5), 192) for text in texts]),
    )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_near_threshold_match_brute_force_across_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 3)
    base = random_text(0, 150)
    prefix = random_text(1, 70)
    chain = [random_text(2, 100)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], step, 1))
    variants = [mutate_text(base, seed, seed % 5) for seed in range(90)]
    subvariants = [
        mutate_text(text, 1000 + seed, 1) for seed, text in enumerate(variants)
    ]
    prefixed_texts = [
        f"{prefix} {random_text(seed, 5 + seed % 20)}" for seed in range(100, 160)
    ]
    long_text = random_text(3, 120_000)
    long_texts = [
        long_text,
        mutate_text(long_text, 1, 500),
        long_text[:400_000] + random_text(4, 60_000),
    ]
    all_texts = (
        variants
        + subvariants
        + prefixed_texts
        + chain
        + long_texts
        + EDGE_CASE_TEXTS
        + [base.upper()] * 60
    )
    ids = np.random.default_rng(0).permutation(len(all_texts)) * 2**33 - 5
    texts = dict(zip(ids.tolist(), all_texts))
    docs = create_local_df(spark, texts.items(), "doc_id long, text string")
    result = near_duplicate_classes(docs, settings=MinHashSettings(block_bytes=40_000))
    assert sorted(rows(result)) == brute_force_clusters(texts)


def test_long_shared_prefix_does_not_trigger_cross_block_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_stray_seats", pytest.fail)
    prefix = random_text(0, 170)
    texts = [
        (doc_id, f"{prefix} own{doc_id} {random_text(doc_id + 1, 29)}")
        for doc_id in range(600)
    ]
    docs = create_local_df(spark, texts, "id long, t string")
    result = near_duplicate_classes(
        docs, "id", "t", MinHashSettings(block_bytes=60_000)
    )
    assert sorted(rows(result)) == [(doc_id, doc_id, True) for doc_id in range(600)]


def test_sample_documents_match_brute_force(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in records(small_dir, "documents")}
    expected = brute_force_clusters(texts)
    assert not all(is_representative for *_, is_representative in expected)
    assert sorted(rows(document_duplicates(spark, small_dir))) == expected


def test_deduplication_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark,
):
    text = random_text(0, 100)
    other_text = random_text(1, 100)
    data = [
        (2, text),
        (2, text),
        (3, mutate_text(text, 0, 1)),
        (None, text),
        (4, other_text),
        (5, None),
        (6, ""),
    ]
    schema = "doc_id long, text string, id string, row string, kept string"
    docs = create_local_df(spark, [(*row, "a", "b", "c") for row in data], schema)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, text), (None, text), (4, other_text), (5, None)]
    assert Counter(rows(deduplicated_df)) == Counter(
        (*row, "a", "b", "c") for row in expected
    )
