import numpy as np
import pytest
from pyspark.sql.functions import col

from tabwright.models import forest
from tabwright.models.forest import extra_trees, random_forest
from tabwright.runtime import TooLargeError, create_local_df
from tests.support import rows

FEATURES = ["a", "b", "noise", "constant"]


@pytest.fixture
def examples(spark):
    """Return a three-class dataset with labels derived from two features and 10% label noise."""
    rng = np.random.default_rng(0)
    a, b, noise = rng.integers(0, 12, size=(3, 1500))
    label = np.where(
        rng.random(1500) < 0.1, rng.integers(0, 3, 1500), (a > 5) * 1 + (b > 8)
    )
    data = zip(
        range(1500), a.tolist(), b.tolist(), noise.tolist(), [1] * 1500, label.tolist()
    )
    return create_local_df(
        spark, data, "id int, a int, b int, noise int, constant int, y int"
    )


def exhaustive_leaf_totals(bins, stats, params, depth=0):
    """Return the summed statistics of each row's leaf, evaluating every feature and threshold at every node."""

    def score(mask):
        return stats[0, mask].sum() ** 2 / (stats[1, mask].sum() + params.l2)

    all_rows = np.ones(bins.shape[1], bool)
    splits = [
        column <= threshold for column in bins for threshold in np.unique(column)[:-1]
    ]
    valid_splits = [
        left
        for left in splits
        if min(stats[1, left].sum(), stats[1, ~left].sum()) >= params.min_child_weight
    ]
    best_split = max(
        valid_splits, key=lambda left: score(left) + score(~left), default=all_rows
    )
    totals = np.tile(stats.sum(axis=1), (len(all_rows), 1))
    if (
        depth < params.max_depth
        and score(best_split) + score(~best_split) - score(all_rows) > params.min_gain
    ):
        for child_mask in (best_split, ~best_split):
            totals[child_mask] = exhaustive_leaf_totals(
                bins[:, child_mask], stats[:, child_mask], params, depth + 1
            )
    return totals


def test_unpruned_trees_allow_zero_gain_splits_and_distinguish_nulls(spark):
    data = [
        (0, 0, "no"),
        (0, 1, "yes"),
        (1, 0, "yes"),
        (1, 1, "no"),
        (None, 0, "maybe"),
    ]
    df = create_local_df(spark, data, "a int, b int, y string")
    assert (
        rows(
            df.select(
                "a", "b", extra_trees(["a", "b"], "y", trees=3).fit(df).prediction()
            )
        )
        == data
    )


def test_rare_value_in_large_dataset_gets_its_own_threshold(spark):
    df = spark.range(300_000).selectExpr(
        "id AS noise", "IF(id % 100000 = 7, 1, id % 2 * 2) AS a", "int(a = 1) AS y"
    )
    model = random_forest(
        ["a", "noise"],
        "y",
        trees=1,
        depth=2,
        max_features=2,
        bootstrap=False,
        max_bins=5,
    ).fit(df)
    assert set(
        rows(df.filter("id % 1000 < 9").select("y", model.probability(1)).distinct())
    ) == {(0, 0), (1, 1)}


@pytest.mark.parametrize("max_bins", [4, 256])
def test_unpruned_trees_separate_all_distinct_values(spark, max_bins):
    df = spark.range(1000).selectExpr("nullif(id, 500) AS a", "id % 2 AS y")
    model = extra_trees(["a"], "y", trees=2, max_bins=max_bins).fit(df)
    assert df.filter(model.probability(1) != col("y")).isEmpty()


def test_fold_model_excludes_held_out_fold_from_training(spark):
    df = create_local_df(
        spark, [(0, 0, 0), (1, 1, 1), (2, 2, None)], "a int, y int, fold int"
    )
    assert {
        tuple(row[-1])
        for row in rows(extra_trees(["a"], "y", trees=2).predict_by_fold(df, 2))
    } == {(1, 0)}


def test_fit_raises_when_forest_could_exceed_node_limit(examples, monkeypatch):
    monkeypatch.setattr(forest, "MAX_FOREST_NODES", 1000)
    with pytest.raises(TooLargeError, match="limit the depth"):
        random_forest(FEATURES, "y").fit(examples)


def test_oversized_forest_is_stored_and_scored_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(forest, "MAX_FOREST_NODES", 200)
    df = spark.range(50).selectExpr("id AS a", "id % 2 AS y")
    model = extra_trees(["a"], "y", trees=3).fit_in_parts(df, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "trees-from-0",
        "trees-from-2",
    ]
    assert sorted(rows(model.predict(df))) == [
        (a, a % 2, [0, 3] if a % 2 else [3, 0], a % 2) for a in range(50)
    ]
