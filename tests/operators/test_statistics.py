import math
from fractions import Fraction

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tabwright.operators import distribution, profiles
from tabwright.operators.charts import histogram, trend_line
from tabwright.operators.correlation import corr_matrix
from tabwright.operators.distribution import Distribution
from tabwright.operators.sketches import approx_cardinality, approx_quartiles
from tabwright.runtime import create_local_df
from tests.support import assert_same_rows, local, rows


@pytest.fixture
def odd(spark):
    data = [(v, 0.1, None, 5.0 if v == 1 else None) for v in (1, 2, 3, 4, 100)] + [
        (None, 0.1, None, None)
    ]
    return create_local_df(
        spark, data, "varied int, constant double, empty double, single double"
    ).repartition(3)


def test_describe_handles_degenerate_columns(odd):
    assert_same_rows(
        profiles.describe(odd).drop("ordinal", "data_type"),
        [
            ("varied", 5, 1, 22, np.std([1, 2, 3, 4, 100], ddof=1), 1, 2, 3, 4, 100),
            ("constant", 6, 0, 0.1, 0, *[0.1] * 5),
            ("empty", 0, 6, *[None] * 7),
            ("single", 1, 5, 5, None, *[5] * 5),
        ],
    )


def test_charts_skip_columns_with_undefined_statistics(odd):
    dist = Distribution(odd, odd.columns)
    for chart in (dist.density_histogram(), dist.kde(), dist.anderson_darling()):
        assert {name for name, *_ in rows(chart)} == {"varied"}
    expected_boxes = [
        ("varied", 5, 2, 3, 4, 1, 4, 1),
        ("constant", 6, *[0.1] * 5, 0),
        ("single", 1, *[5] * 5, 0),
    ]
    assert_same_rows(dist.box_stats(), expected_boxes)
    assert_same_rows(
        dist.box_stats(whis=math.inf),
        [("varied", 5, 2, 3, 4, 1, 100, 0), *expected_boxes[1:]],
    )
    assert rows(dist.qq_points().filter("column_name = 'single'")) == [
        ("single", 1, 5, 0, None)
    ]
    assert trend_line(odd, ["constant", "empty", "single"], "varied").count() == 0


def test_quantiles_are_exact_across_partitions(spark, as_if_large):
    values = np.append(np.random.default_rng(0).lognormal(size=600), np.full(300, 1.5))
    probs = {f"p{i}": prob for i, prob in enumerate([0, 0.001, 0.3, 0.5, 0.77, 1])}
    result = Distribution(
        create_local_df(spark, zip(values), "x double"), "x"
    ).quantiles(probs, stepped={"step": 0.9})
    assert_same_rows(
        result,
        [("x", *np.quantile(values, list(probs.values())), np.sort(values)[810])],
    )


def test_qq_points_assign_consecutive_ranks_to_duplicates(spark, monkeypatch):
    monkeypatch.setattr(distribution, "_RUN_LENGTH", 7)
    values = [1.0] + [2.0] * 30 + [3.0] * 7
    points = Distribution(
        create_local_df(spark, zip(values), "x double"), "x"
    ).qq_points()
    assert_same_rows(points.select("rank", "value"), enumerate(values, 1))


def test_histogram_uses_square_root_rule_when_iqr_is_zero(spark):
    histogram_df = Distribution(
        create_local_df(spark, zip([0] * 16 + [8]), "x int"), "x"
    ).density_histogram()
    assert list(local(histogram_df, "bin")["n_values"]) == [16, 0, 0, 1]


def test_only_last_bin_includes_upper_edge(spark):
    df = create_local_df(spark, zip([-1, 0, 1, 3, 4, None]), "x int")
    assert [row[3] for row in rows(histogram(df, "x", [0, 1, 2, 2.5, 3]))] == [
        1,
        1,
        0,
        1,
    ]


def exact_correlation(pairs):
    xs, ys = ([Fraction(pair[i]) for pair in pairs] for i in (0, 1))

    def scaled_covariance(left, right):
        return len(left) * sum(a * b for a, b in zip(left, right)) - sum(left) * sum(
            right
        )

    denominator = math.sqrt(scaled_covariance(xs, xs) * scaled_covariance(ys, ys))
    return float(scaled_covariance(xs, ys)) / denominator if denominator else None


def test_pairwise_correlations_are_numerically_stable(spark):
    noise = np.random.default_rng(1).normal(size=(300, 2))
    data = [
        (
            2**50 + n,
            1e15 if n % 2 == 0 else a,
            a + b if n % 2 else None,
            0.1 if n % 2 else 7.0,
            a if n == 5 else None,
        )
        for n, (a, b) in enumerate(noise.tolist())
    ]
    df = create_local_df(
        spark,
        data,
        "huge bigint, two_scales double, half double, flat_there double, once double",
    )
    expected = []
    for a, name_a in enumerate(df.columns):
        for b, name_b in enumerate(df.columns):
            pairs = [(row[a], row[b]) for row in data if None not in (row[a], row[b])]
            expected.append((name_a, name_b, len(pairs), exact_correlation(pairs)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        assert_same_rows(corr_matrix(df.repartition(3)), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_kde_uses_explicit_bandwidth(spark):
    curve = local(
        Distribution(create_local_df(spark, zip([0, 4]), "x int"), "x").kde(
            points=3, bandwidth=2.0
        ),
        "point",
    )
    assert_allclose(curve["x"], [-6, 2, 10])
    assert curve.loc[1, "density"] == pytest.approx(
        math.exp(-0.5) / (2 * math.sqrt(2 * math.pi))
    )


def test_merged_sketches_stay_within_error_bounds_after_compression(spark):
    size = 2_000_000
    df = spark.range(size, numPartitions=16).selectExpr(
        "id AS sorted", f"id * 7919 % {size} AS mixed"
    )
    quartiles = local(approx_quartiles(df, df.columns))[["q1", "median", "q3"]]
    assert_allclose(quartiles / size, [[0.25, 0.5, 0.75]] * 2, atol=0.001)
    assert_allclose(local(approx_cardinality(df))["n_distinct"], size, rtol=0.05)


def test_column_is_sparse_only_when_null_fraction_exceeds_threshold(spark):
    df = spark.range(10).selectExpr(
        "id", "nullif(id, 0) AS tenth", "IF(id < 2, NULL, id) AS fifth"
    )
    assert profiles.drop_sparse_columns(df, 0.1).columns == ["id", "tenth"]
    expected = [("fifth", 2, 80, True, 1), ("tenth", 1, 90, False, 2)]
    assert_same_rows(profiles.null_profile(df, only_nulls=True), expected)


def test_columns_equal_is_null_safe(odd):
    assert rows(profiles.columns_equal(odd, "single", "empty")) == [(6, 1, False)]
    assert rows(profiles.columns_equal(odd, "varied", "varied")) == [(6, 0, True)]
