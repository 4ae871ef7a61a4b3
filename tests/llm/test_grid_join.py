from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tabwright.llm import grid_join
from tabwright.llm.grid_join import find_candidate_block_pairs, embedding_classes
from tabwright.runtime import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import rows


def assert_matches_brute_force(spark, embeddings, block_rows):
    rng = np.random.default_rng(1)
    embeddings = embeddings.astype(np.float32)
    ids = rng.permutation(len(embeddings)) * 2**33
    labels = (rng.random(len(embeddings)) < 0.2).astype(int)
    data = zip(ids.tolist(), embeddings.tolist(), labels.tolist())
    vectors_df = create_local_df(
        spark, data, "vec_id long, embedding array<float>, label int"
    )

    unit_vectors = embeddings.astype(float) / np.linalg.norm(
        embeddings.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (key, deg, roots[key], key == roots[key])
        for key, deg in zip(ids.tolist(), adjacency.sum(axis=1))
    ]
    result = embedding_classes(
        vectors_df, within="label", grid_dims=3, block_rows=block_rows
    )
    assert sorted(rows(result)) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    background = rng.normal(size=(1200, 6))
    dense_cluster = background[0] + 0.15 * rng.normal(size=(600, 6))
    assert_matches_brute_force(
        spark,
        np.concatenate([background, dense_cluster, np.tile(background[0], (900, 1))]),
        300,
    )


def test_near_duplicates_are_linked_at_block_level(spark, monkeypatch):
    def links_spy(sequence, fused_pairs_df):
        fused_pair_counts.append(fused_pairs_df.count())
        return original_fn(sequence, fused_pairs_df)

    fused_pair_counts = []
    original_fn = grid_join._links_of_fused
    monkeypatch.setattr(grid_join, "_links_of_fused", links_spy)
    rng = np.random.default_rng(0)
    # Cosine similarity is right at the threshold between clusters 1 and 2, and well above it between clusters 2 and 3.
    angles = np.repeat([0, np.arccos(0.98), 0.3], [500, 150, 150])
    centroids = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((len(angles), 4))]
    )
    near_dups = centroids + 0.002 * rng.normal(size=centroids.shape)
    assert_matches_brute_force(
        spark,
        np.concatenate([rng.normal(size=(200, 6)), near_dups, near_dups[::7]]),
        25,
    )
    assert fused_pair_counts[0] > 50


def test_candidate_block_pairs_are_exactly_those_within_epsilon(spark):
    boxes = [("a", node, [float(node), 0.0], [node + 0.9, 1.0]) for node in range(40)]
    boxes_df = create_local_df(
        spark, boxes, "scope string, node long, low array<float>, high array<float>"
    )
    expected = [
        ("a", left, right)
        for left, right in combinations_with_replacement(range(40), 2)
        if right - left <= 1
    ]
    assert (
        sorted(rows(find_candidate_block_pairs(boxes_df, dims=2, epsilon=0.2)))
        == expected
    )


def test_invalid_vectors_and_null_keys_form_singletons(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [0.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, -inf],
    ] * 2
    data = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e298], 1),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], 2),
        (6, [1.0, 0.0, 0.0], 1),
        (7, [2.0, 0.0, 0.1], 1),
        (8, [-3.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    schema = (
        "vec_id long, embedding array<double>, label int, scope int, id int, kept int"
    )
    result = embedding_classes(
        create_local_df(spark, [(*row, 0, 0, 0) for row in data], schema),
        within="label",
    )
    singletons = [
        (key, 0, key, True)
        for key in (*range(100, 100 + len(invalid_vectors)), 3, 4, 5, 8, None)
    ]
    clustered = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert Counter(rows(result)) == Counter(singletons + clustered)
