import numpy as np
import pytest

from tabwright.models import neighbours
from tabwright.models.neighbours import knn_classify, nearest_neighbours
from tabwright.models.space_partition import SpacePartition
from tabwright.runtime import create_local_df
from tests.brute_force import nearest, knn_predict
from tests.support import assert_same_rows, local, rows, sum_shuffle_metric

FEATURES = ["a", "b", "c"]
SCHEMA = "id bigint, a double, b double, c double, y int, fold int"
WIDE_ROWS = 12_000


@pytest.fixture
def points(monkeypatch):
    """Return grid points with tied distances, one-third duplicates and extreme outliers, and force small cells."""
    monkeypatch.setattr(neighbours, "CELL_ROWS", 24)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    monkeypatch.setattr(neighbours, "LEVELS_PER_PASS", 3)
    monkeypatch.setattr(neighbours, "GATHER_FAN_IN", 5)
    rng = np.random.default_rng(0)
    x = rng.integers(0, [30, 8, 2], size=(600, 3)).astype(float)
    x[::3] = x[0]
    x[[1, 2, 4], 0] = 1e25, -1e12, 1e25
    return x, rng.integers(0, 3, 600), np.arange(600) // 200


def table(spark, x, y, folds):
    return create_local_df(
        spark, zip(range(len(x)), *x.T.tolist(), y.tolist(), folds.tolist()), SCHEMA
    ).repartition(4)


def test_nearest_neighbours_match_brute_force(spark, as_if_large, points):
    x, expected = points[0], []
    for row_id, point in enumerate(x):
        matches = [
            (int(other_id), distance)
            for other_id, distance in zip(*nearest(point, x, 6))
            if other_id != row_id
        ]
        expected += [
            (row_id, rank, *neighbour) for rank, neighbour in enumerate(matches[:5], 1)
        ]
    assert_same_rows(
        nearest_neighbours(table(spark, *points), FEATURES, "id", k=5), expected
    )


def test_knn_fold_predictions_match_brute_force(spark, points):
    x, y, folds = points
    result = local(
        knn_classify(FEATURES, "y", "id", k=4).predict_by_fold(
            table(spark, *points), 3
        ),
        "id",
    )
    expected = np.column_stack(
        [knn_predict(x, x[folds != fold], y[folds != fold], 4) for fold in range(3)]
    )
    assert np.array_equal(np.stack(result["predictions"]), expected)


def test_knn_with_many_queries_and_small_training_set(spark, points):
    (x, y, _), df = points, table(spark, *points)
    result = local(
        knn_classify(FEATURES, "y", "id").predict(df, train=df.filter("id < 30")), "id"
    )
    assert list(result["prediction"]) == list(knn_predict(x, x[:30], y[:30], 10))


def test_knn_with_fewer_than_k_rows_and_null_features(spark):
    df = create_local_df(
        spark, [(1, 0, 0, 0, 2, 0), (2, 3, 4, 0, 1, 0), (3, None, 0, 0, 0, 0)], SCHEMA
    )
    assert_same_rows(
        nearest_neighbours(df, FEATURES, "id"), [(1, 1, 2, 5), (2, 1, 1, 5)]
    )
    predictions_df = (
        knn_classify(FEATURES, "y", "id")
        .predict_by_fold(df, 2)
        .select("id", "predictions")
    )
    assert sorted(rows(predictions_df)) == [(1, [None, 1]), (2, [None, 1]), (3, None)]


def test_knn_training_keeps_duplicate_ids_and_excludes_rows_with_nulls(spark, points):
    x, y, folds = points
    valid_rows = list(zip(range(len(x)), *x.T.tolist(), y.tolist(), folds.tolist()))
    valid_rows = sorted(
        valid_rows
        + valid_rows[::2]
        + [(*row[:5], (row[5] + 1) % 3) for row in valid_rows[::5]]
    )
    query_only_rows = [
        (None, 1, 1, 1, 2, 0),
        (700, 2, 2, 1, None, 1),
        (701, 3, 3, 0, 2, None),
    ]
    df = create_local_df(
        spark, [*valid_rows, *query_only_rows, (702, None, 1, 1, 2, 0)], SCHEMA
    ).repartition(4)
    x, y, folds = (
        np.array([row[columns] for row in valid_rows])
        for columns in (slice(1, 4), 4, 5)
    )
    queries = np.vstack([x, [row[1:4] for row in query_only_rows]])
    labels = np.column_stack(
        [
            knn_predict(queries, x[folds != fold], y[folds != fold], 4)
            for fold in range(3)
        ]
    )
    expected = [
        *zip([row[0] for row in valid_rows + query_only_rows], labels.tolist()),
        (702, None),
    ]
    predictions_df = knn_classify(FEATURES, "y", "id", k=4).predict_by_fold(df, 3)
    assert_same_rows(predictions_df.select("id", "predictions"), expected)


def test_knn_with_empty_input_or_empty_training_set(spark):
    knn = knn_classify(FEATURES, "y", "id")
    df = create_local_df(spark, [(1, 0, 0, 0, 2, 0), (2, 3, 4, 0, 1, 0)], SCHEMA)
    assert rows(knn.predict_by_fold(df.limit(0), 2)) == []
    assert_same_rows(
        knn.predict(df, train=df.limit(0)).select("id", "prediction"),
        [(1, None), (2, None)],
    )
    assert_same_rows(
        knn.predict_by_fold(df, 1).select("id", "predictions"),
        [(1, [None]), (2, [None])],
    )


@pytest.fixture
def wide_vote(spark, as_if_large):
    """Return five-fold k-NN predictions on twelve features, where space partitioning prunes few cells."""
    feature_cols = [f"x{i}" for i in range(12)]
    rng = np.random.default_rng(0)
    x = rng.integers(0, 20, size=(WIDE_ROWS, len(feature_cols))).tolist()
    schema = ", ".join(f"{name} int" for name in ("id", "y", "fold", *feature_cols))
    df = create_local_df(
        spark,
        [(row_id, row_id % 3, row_id % 5, *point) for row_id, point in enumerate(x)],
        schema,
    )
    return (
        knn_classify(feature_cols, "y", "id")
        .predict_by_fold(df, 5)
        .select("predictions")
    )


def test_shuffle_records_per_query_are_bounded(wide_vote):
    assert sum_shuffle_metric(wide_vote, "shuffleRecordsWritten") < 16 * WIDE_ROWS


def test_neighbours_in_query_cell_are_not_shuffled(spark, as_if_large):
    x = np.random.default_rng(0).random((WIDE_ROWS, 3))
    df = table(spark, x, np.arange(WIDE_ROWS) % 3, np.arange(WIDE_ROWS) % 5)
    results = (
        knn_classify(FEATURES, "y", "id", k)
        .predict_by_fold(df, 5)
        .select("predictions")
        for k in (1, 20)
    )
    small_k_bytes, large_k_bytes = (
        sum_shuffle_metric(result, "shuffleBytesWritten") for result in results
    )
    assert large_k_bytes < 1.3 * small_k_bytes


def test_small_search_radius_probes_few_cells():
    x = np.random.default_rng(0).random((4096, 2))
    partition = SpacePartition.fit(x, depth=8)
    assert set(np.bincount(partition.cell_of(x))) == {16}
    query_indices, _ = partition.cells_near(x, np.full(len(x), 0.02**2))
    assert len(query_indices) < 3 * len(x)


def test_two_pass_partitioning_matches_single_pass():
    x = np.random.default_rng(0).random((1024, 3))
    coarse = SpacePartition.fit(x, depth=2)
    refined = coarse.subdivided(
        3,
        {
            cell: SpacePartition.fit(x[coarse.cell_of(x) == cell], 3)
            for cell in range(4)
        },
    )
    assert np.array_equal(refined.cell_of(x), SpacePartition.fit(x, depth=5).cell_of(x))


@pytest.mark.parametrize("depth", [6, 12])
def test_fixed_probe_count_maintains_recall_up_to_a_million_rows(depth):
    x = np.random.default_rng(0).exponential(
        0.75 ** np.arange(15), size=(neighbours.PROBED_CELL_ROWS << depth, 15)
    )
    partition = SpacePartition.fit(x[: neighbours.SAMPLES_PER_CELL << depth], depth)
    queries = x[-40:]
    squared_norms = (x**2).sum(axis=1)
    query_indices, cells = partition.cells_near(
        queries, np.full(len(queries), np.inf), probes=16
    )
    assert set(np.bincount(query_indices)) == {16}
    exact_neighbours = [
        np.argpartition(squared_norms - 2 * (x @ query), 10)[:11] for query in queries
    ]
    hits = [
        np.isin(partition.cell_of(x[ids]), cells[query_indices == i])
        for i, ids in enumerate(exact_neighbours)
    ]
    assert np.mean(hits) > 0.92
