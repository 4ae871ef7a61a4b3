import pytest
from pyspark.sql.functions import col

from tabwright.operators import aggregates, reshape, tokens
from tabwright.runtime import TooLargeError, create_local_df
from tests.support import assert_same_rows, rows


@pytest.fixture
def df(spark):
    data = [
        (1, "a", 2.5, 1),
        (2, "a", None, 0),
        (3, "b", None, None),
        (4, None, -1.9, 1),
    ]
    return create_local_df(spark, data, "id int, g string, `x.y` double, flag int")


def test_projection_by_name_and_position(df):
    assert reshape.project(
        df, keep=[2, "id", -1], drop=["flag"], rename={2: "x"}
    ).columns == ["x", "id"]
    with pytest.raises(ValueError, match="missing"):
        reshape.project(df, drop=["missing"])


def test_filter_rows_and_drop_null_rows_exclude_nulls(df):
    assert reshape.filter_rows(df, "`x.y` < 3", col("id") > 1).count() == 1
    assert rows(reshape.drop_null_rows(df).select("id")) == [(1,)]
    assert reshape.drop_null_rows(df, ["x.y"]).count() == 2


def test_casts_truncate_and_division_by_zero_returns_null(df):
    cast_df = reshape.cast_columns(df, {"x.y": "int", "g": "int"})
    assert [row[1:3] for row in rows(cast_df)] == [
        (None, 2),
        (None, None),
        (None, None),
        (None, -1),
    ]
    derived_df = reshape.derive_columns(
        df, {"gap": ("id", "flag")}, {"ratio": ("id", "flag")}
    )
    assert rows(derived_df.select("gap", "ratio")) == [
        (0, 1),
        (2, None),
        (None, None),
        (3, 4),
    ]


def test_assemble_stack_and_union(df):
    assert rows(reshape.assemble_features(df, ["flag", "x.y"]))[1] == (
        2,
        "a",
        [0, None],
    )
    assert reshape.stack_columns(df, ["id", "flag"], keep=["g"]).count() == 8
    assert_same_rows(
        reshape.stack_columns(df, ["id", "flag"], distinct=True),
        zip([None, 0, 1, 2, 3, 4]),
    )
    union_df = reshape.union_all(
        {"wide": df.select("g", "id"), "narrow": df.select("id")}
    ).filter("id = 1")
    assert_same_rows(union_df, [("wide", "a", 1), ("narrow", None, 1)])


def test_group_aggregates_drop_null_keys_and_sum_nulls_to_zero(df):
    assert_same_rows(aggregates.group_sum(df, "g", "x.y"), [("a", 2.5), ("b", 0)])
    assert_same_rows(aggregates.group_mean(df, "g", "x.y"), [("a", 2.5), ("b", None)])
    assert_same_rows(aggregates.group_count(df, "g", "flag"), [("a", 2), ("b", 0)])
    assert_same_rows(
        aggregates.value_counts(df, "g", where=col("id") > 1),
        [("a", 1, 1), ("b", 1, 2)],
    )
    assert_same_rows(
        aggregates.distinct_values(df, "g", "id"), [("a", 1), ("b", 3), (None, 4)]
    )


def test_crosstab_infers_columns_and_enforces_column_limit(df, monkeypatch):
    crosstab_df = aggregates.crosstab(df, "g", "flag")
    assert crosstab_df.columns == ["g", "n_0", "n_1", "n_total"]
    assert_same_rows(crosstab_df, [("a", 1, 1, 2), ("b", 0, 0, 1)])
    monkeypatch.setattr(aggregates, "MAX_CROSSTAB_COLUMNS", 3)
    with pytest.raises(TooLargeError):
        aggregates.crosstab(df, "g", "id")


@pytest.mark.parametrize("inline_limit", [0, 10])
def test_word_filter_inline_and_join_paths_match(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(tokens, "MAX_INLINE_WORDS", inline_limit)
    texts_df = create_local_df(
        spark,
        [(1, ["z", "a", "A", "z", "b"]), (2, ["a"]), (3, [])],
        "id int, t array<string>",
    )
    stop_words_df = create_local_df(spark, zip(["a", "a", "unused"]), "word string")
    filtered_df = tokens.without_listed_words(
        texts_df, "t", stop_words_df, "id", "kept"
    ).drop("t")
    assert_same_rows(filtered_df, [(1, ["z", "A", "z", "b"]), (2, []), (3, [])])
