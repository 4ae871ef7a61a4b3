from collections import Counter

import pytest

from tabwright.operators import sampling
from tabwright.operators.sampling import (
    assign_folds,
    keep_positive_groups,
    sample_n,
    split_groups,
    split_rows,
)
from tabwright.runtime import create_local_df
from tests.brute_force import consecutive_folds
from tests.support import assert_same_rows, local, rows


@pytest.mark.parametrize("size", [0, 1, 777, 1999, 2000, 5000])
def test_sample_n_selects_lowest_hashes_across_multiple_passes(
    spark, monkeypatch, size
):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    df = spark.range(2000)
    assert_same_rows(
        sample_n(df.repartition(7), size, "id"),
        rows(df.orderBy(sampling.seeded_hash("id", 0)))[:size],
    )


def test_different_seeds_produce_different_samples(spark):
    assert set(rows(sample_n(spark.range(500), 50, "id", seed=1))) != set(
        rows(sample_n(spark.range(500), 50, "id"))
    )


@pytest.mark.parametrize(
    ("size", "share", "held_out"),
    [(100, 0.07, 7), (101, 0.25, 26), (1, 0.33, 1), (9, 0, 0)],
)
def test_split_rows_rounds_test_size_up_without_floating_point_error(
    spark, size, share, held_out
):
    assert (
        split_rows(spark.range(size), "id", share).filter("split = 'test'").count()
        == held_out
    )


def test_split_groups_keeps_groups_intact_regardless_of_size(spark):
    df = spark.range(900).selectExpr("IF(id % 3 = 0, 'hot', string(id % 60)) AS g")
    assert Counter(split for _, split in set(rows(split_groups(df, "g")))) == {
        "validation": 11,
        "train": 30,
    }


def test_keeps_only_groups_with_positive_label(spark):
    df = create_local_df(
        spark, [(1, 0), (1, 1), (1, 1), (2, 0), (3, None)], "g int, y int"
    )
    assert_same_rows(keep_positive_groups(df, "g", "y"), [(1, 0), (1, 1), (1, 1)])


def test_stratified_folds_are_contiguous_with_larger_folds_first(spark, as_if_large):
    sizes = {"a": 23, "b": 4, "c": 30}
    df = create_local_df(
        spark,
        [(label, 7 * n) for label, size in sizes.items() for n in range(size)],
        "y string, id int",
    )
    folds = local(assign_folds(df, 10, "id", stratify="y"), "y", "id")["fold"]
    for label, size in sizes.items():
        assert list(folds[label]) == list(consecutive_folds(size, 10))
