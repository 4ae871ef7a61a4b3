import pytest

from tabwright.operators import imputation
from tabwright.operators.encoding import index_categories, index_shared, one_hot
from tabwright.runtime import create_local_df
from tests.support import assert_same_rows, rows


@pytest.fixture
def column(spark):
    return lambda values, data_type="double": create_local_df(
        spark, enumerate(values), f"id int, x {data_type}"
    )


def apply_step(step, df):
    return [row[1:] if len(row) > 2 else row[1] for row in sorted(rows(step(df)))]


def test_imputers_fit_on_training_rows_only(column):
    train_df = column([1, 2, 3, 10, None])
    test_df = column([None, 500])
    assert apply_step(imputation.impute_mean(train_df, "x"), test_df) == [4, 500]
    assert apply_step(imputation.impute_median(train_df, "x"), test_df) == [2.5, 500]
    assert apply_step(
        imputation.impute_median(train_df, "x", rounded=True), test_df
    ) == [2, 500]
    assert apply_step(imputation.impute_median(train_df, "x", q=0), test_df) == [1, 500]
    assert apply_step(imputation.fill_constant, test_df) == [-2, 500]


def test_steps_fitted_on_all_null_column_are_no_ops(column):
    train_df = column([None])
    imputers = [
        fit(train_df, "x")
        for fit in (
            imputation.impute_mean,
            imputation.impute_median,
            imputation.impute_mode,
        )
    ]
    for step in (
        *imputers,
        imputation.impute_hot_deck(train_df, "x", "id"),
        imputation.replace_upper_tail(train_df, "x"),
    ):
        assert apply_step(step, column([None, 3])) == [None, 3]


def test_impute_mode_breaks_ties_by_lowest_value(column):
    ports_df = column(["S", "C", "S", "C", "Q", None, None, None], "string")
    assert apply_step(imputation.impute_mode(ports_df, "x"), ports_df)[-1] == "C"


def test_impute_group_median_rounds_to_nearest_half_and_skips_null_groups(spark):
    data = [
        (1, "a", 28.0),
        (2, "a", 28.5),
        (3, "a", None),
        (4, None, 9.0),
        (5, None, None),
        (6, "b", None),
    ]
    df = create_local_df(spark, data, "id int, g string, age double")
    imputed = apply_step(imputation.impute_group_median(df, "age", "g"), df)
    assert [age for _, age in imputed] == [28, 28.5, 28.5, 9, None, None]


def test_hot_deck_inline_and_join_paths_match(column, monkeypatch, as_if_large):
    df = column([None if n % 2 else n % 30 for n in range(400)], "int")
    inline_result = apply_step(imputation.impute_hot_deck(df, "x", "id"), df)
    assert set(inline_result[1::2]) == set(range(0, 30, 2))
    monkeypatch.setattr(imputation, "MAX_INLINE_DONORS", 3)
    assert (
        apply_step(imputation.impute_hot_deck(df.repartition(5), "x", "id"), df)
        == inline_result
    )


def test_replace_upper_tail_uses_observed_value_as_exclusive_threshold(column):
    large_df = column([*range(1, 20), 1000, None])
    small_df = column([*range(1, 10), 1000])
    assert apply_step(imputation.replace_upper_tail(large_df, "x"), large_df)[-3:] == [
        19,
        10.5,
        None,
    ]
    assert (
        apply_step(imputation.replace_upper_tail(small_df, "x"), small_df)[-1] == 1000
    )


def test_one_hot_drops_lowest_category(column):
    step = one_hot(column([2.5, 0, None, 10]), "x")
    assert step.columns == ["x_2.5", "x_10.0"]
    assert apply_step(step, column([0, 2.5, 10, 7, None])) == [
        (0, 0),
        (1, 0),
        (0, 1),
        (0, 0),
        (0, 0),
    ]


def test_index_categories_reserves_index_for_null_but_outputs_null(column):
    step = index_categories(column(["z", None, "a", "z"], "string"), "x", "id")
    assert apply_step(step, column(["a", "z", None, "new"], "string")) == [
        2,
        0,
        None,
        None,
    ]


def test_index_shared_assigns_indices_in_column_order(spark, as_if_large):
    df = create_local_df(
        spark, [(1, "sun", "tea"), (2, "run", "sun")], "id int, a string, b string"
    )
    step = index_shared(df, ["a", "b"], "id")
    assert_same_rows(step.table, [(0, "sun"), (1, "run"), (2, "tea")])
    assert apply_step(step, df) == [(0, 2), (1, 0)]
