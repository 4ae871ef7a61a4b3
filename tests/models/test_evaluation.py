import math

from tabwright.models import metrics
from tabwright.models.selection import Uniform, early_stopping, random_search
from tabwright.runtime import create_local_df
from tests.brute_force import average_precision, ndcg
from tests.support import assert_same_rows


def test_regression_metrics_return_null_r2_for_constant_label(spark):
    data = [("a", 1, 2), ("a", 5, 3), ("b", 0.1, 0.1), ("b", 0.1, 1.1)]
    scores = metrics.regression_metrics(
        create_local_df(spark, data, "g string, y double, p double"), "y", "p", "g"
    )
    assert_same_rows(scores, [("a", 2, 2.5, 1.5, 0.375), ("b", 2, 0.5, 0.5, None)])


def test_classification_metrics(spark):
    df = create_local_df(
        spark, [(1, 1)] * 3 + [(0, 0)] * 2 + [(0, 1)] + [(1, 0)] * 2, "y int, p int"
    )
    assert_same_rows(metrics.accuracy(df, "y", "p"), [(8, 5 / 8, 62.5)])
    assert_same_rows(
        metrics.binary_metrics(df, "y", "p", positive=1),
        [(3, 2, 1, 2, 5 / 8, 3 / 5, 3 / 4, 2 / 3)],
    )
    assert_same_rows(
        metrics.binary_metrics(df, "y", "p", positive=2),
        [(0, 8, 0, 0, 1, None, None, None)],
    )
    cells = [
        [(2, 2 / 3), (1, 1 / 3), (0, 0)],
        [(2, 0.4), (3, 0.6), (0, 0)],
        [(0, None)] * 3,
    ]
    expected = [(y, p, *cells[y][p]) for y in range(3) for p in range(3)]
    assert_same_rows(metrics.confusion_matrix(df, "y", "p", [0, 1, 2]), expected)


def test_ranking_metrics_at_k(spark):
    df = create_local_df(
        spark,
        [(1, 1, 0), (1, 2, 1), (1, 3, 1), (1, 4, 1), (2, 1, 0)],
        "g int, place int, y int",
    )
    rank_2_discount = 1 / math.log2(3)
    expected = [
        (1, "y", 4, 3, rank_2_discount / (1 + rank_2_discount), 0.25),
        (2, "y", 1, 0, 1, 1),
    ]
    assert_same_rows(metrics.ranking_metrics(df, "g", "y", "place", k=2), expected)


def test_ranking_metrics_with_graded_relevance(spark):
    rankings = {
        "best": [5, 1, 0],
        "swapped": [1, 5, 0],
        "worst": [0, 0, 5],
        "long": [1, 0, 2, 5, 1, 5, 0],
    }
    data = [
        (name, position, grade)
        for name, grades in rankings.items()
        for position, grade in enumerate(grades)
    ]
    result = metrics.ranking_metrics(
        create_local_df(spark, data, "g string, place int, y int"), "g", "y", "place"
    )
    assert [round(ndcg(grades), 2) for grades in rankings.values()][:3] == [
        1,
        0.65,
        0.5,
    ]
    expected = [
        (name, ndcg(grades), average_precision(grades))
        for name, grades in rankings.items()
    ]
    assert_same_rows(result.select("g", "ndcg", "average_precision"), expected)


def test_early_stopping_does_not_count_ties_as_improvement():
    assert early_stopping([0.1, 0.3, 0.3], patience=2) == (2, False)
    assert early_stopping([0.1, 0.3, 0.3, 0.2], patience=2) == (2, True)
    assert early_stopping([0.3, 0.2, 0.1], patience=None) == (1, False)


def test_random_search_is_deterministic_and_flags_first_best_trial():
    def run_search():
        return random_search(
            lambda trials: [t["depth"] for t in trials],
            {"depth": [1, 2], "rate": Uniform(3, 4)},
        )

    trials = run_search()
    assert trials == run_search()
    assert all(3 <= params["rate"] <= 4 for params, _, _ in trials)
    assert [i for i, (*_, is_best) in enumerate(trials) if is_best] == [
        [score for _, score, _ in trials].index(2)
    ]
