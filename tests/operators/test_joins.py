import pytest

from tabwright.operators.joins import align_columns, anti_join, left_join, semi_join
from tabwright.runtime import create_local_df
from tests.support import assert_same_rows, max_task_row_fraction, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one join key and another third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k", "'x' AS tag"
    )


@pytest.mark.parametrize("keys", [range(0, 100, 2), range(1, 100, 2)])
@pytest.mark.parametrize(
    ("join", "how"), [(left_join, "left"), (semi_join, "semi"), (anti_join, "anti")]
)
def test_salted_joins_match_unsalted_joins(spark, as_if_large, skewed, join, how, keys):
    right_df = create_local_df(
        spark,
        [(k, "x", f"v{k}") for k in [*keys, 4, None]],
        "k int, tag string, v string",
    )
    result = join(skewed, right_df, ["k", "tag"])
    assert result.columns[:3] == skewed.columns
    assert_same_rows(
        result, rows(skewed.join(right_df, ["k", "tag"], how).select(*result.columns))
    )


def test_hot_and_null_keys_are_distributed_across_tasks(as_if_large, skewed):
    counts = skewed.groupBy("k").count()
    assert (
        max_task_row_fraction(lambda: skewed.join(counts, "k", "left"), "count") > 0.33
    )
    assert (
        max_task_row_fraction(
            lambda: left_join(skewed, counts, "k", row_key="id"), "count"
        )
        < 0.1
    )
    assert (
        max_task_row_fraction(
            lambda: left_join(skewed, counts, "k", "id", left_rows="count"), "count"
        )
        < 0.1
    )


def test_small_table_is_broadcast_without_salting(spark, skewed, capsys):
    left_join(
        skewed, create_local_df(spark, [(4, "four")], "k bigint, v string"), "k"
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_small_aggregate_of_large_input_is_measured_and_broadcast(
    spark, skewed, capsys
):
    left_join(
        skewed,
        spark.range(5_000_000).selectExpr("id % 5 AS k").groupBy("k").count(),
        "k",
    ).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_align_columns_preserves_left_rows(spark):
    left_df = create_local_df(spark, [(1, 1), (2, 2)], "k int, a int")
    right_df = create_local_df(spark, [(2, 5), (3, 6)], "k int, b int")
    assert_same_rows(align_columns(left_df, [right_df], "k"), [(1, 1, None), (2, 2, 5)])


def test_align_columns_in_runs_matches_default_for_edge_case_keys(spark, as_if_large):
    keys = [None, -(2**63), -33, -1, 0, 1, 1, 31, 32, 2**63 - 1]
    left_df = create_local_df(spark, enumerate([*keys, 5]), "a int, k bigint")
    right_dfs = [
        create_local_df(spark, enumerate([*keys, 6]), f"{name} int, k bigint")
        for name in "bc"
    ]
    assert_same_rows(
        align_columns(left_df, right_dfs, "k", in_runs=True),
        rows(align_columns(left_df, right_dfs, "k")),
    )


def test_align_columns_in_runs_colocates_adjacent_keys_without_skew(spark, as_if_large):
    def measure_skew(n_rows):
        left_df = spark.range(n_rows)
        right_df = spark.range(n_rows).selectExpr("id", "-id AS b")
        return max_task_row_fraction(
            lambda: align_columns(left_df, [right_df], "id", in_runs=True), "b"
        )

    assert measure_skew(32) == 1
    assert measure_skew(20_000) < 0.1
