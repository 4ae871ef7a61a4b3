import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tabwright.functions.expressions import descending
from tabwright.operators.ordering import (
    with_window_columns,
    slice_rows,
    sort_rows,
    top_k,
    with_rank,
)
from tabwright.operators.windows import (
    forward_fill,
    group_argsort,
    group_offsets,
    rank_in_group,
)
from tabwright.runtime import create_local_df
from tests.support import assert_same_rows, max_task_row_fraction, rows

GROUPS = st.sampled_from(["hot", "hot", "hot", "é", "", None])
KEYS = st.sampled_from([None, -1e300, -0.5, 0.0, 0.1, 0.1, 7.0])
VALUES = st.none() | st.integers(-5, 5)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(GROUPS, KEYS, VALUES), max_size=60), st.booleans())
def test_window_columns_match_sequential_reference(
    spark, as_if_large, records, grouped
):
    data = [(row_id, *record) for row_id, record in enumerate(records)]
    expected = []
    for row in data:
        group_rows = [other for other in data if not grouped or other[1] == row[1]]
        group_rows.sort(key=lambda other: (other[2] is not None, other[2], other[0]))
        rank = group_rows.index(row) + 1
        running_values, group_values = (
            [r[3] for r in frame if r[3] is not None]
            for frame in (group_rows[:rank], group_rows)
        )
        sums = [
            sum(values) if values else None for values in (running_values, group_values)
        ]
        expected.append(
            (*row, rank, *sums, running_values[-1] if running_values else None)
        )
    df = create_local_df(spark, data, "id int, g string, key double, v int")
    outputs = {
        "rank": "rank",
        "sums": {"sum": "v"},
        "totals": {"total": "v"},
        "latest": {"latest": "v"},
    }
    assert_same_rows(
        with_window_columns(df, ["key", "id"], ["g"] if grouped else [], **outputs),
        expected,
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_with_rank_distributes_skewed_group_across_tasks_despite_ties(
    spark, as_if_large, by
):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, id, -1) AS g", "IF(id % 2 = 0, 1, id) AS v"
    )
    assert max_task_row_fraction(lambda: with_rank(df, ["v", "id"], by), "rank") < 0.2


@pytest.mark.parametrize("limit", [3, 1500])
def test_with_rank_applies_limit_per_group(spark, as_if_large, limit):
    df = spark.range(8000).selectExpr("id", "id % 2 AS g")
    expected = [(7999 - i, (7999 - i) % 2, i // 2 + 1) for i in range(2 * limit)]
    assert_same_rows(with_rank(df, descending("id"), "g", limit=limit), expected)


def test_slice_rows_uses_sort_key_not_physical_order(spark, as_if_large):
    keys = random.Random(0).sample(range(10**12), 500)
    df = create_local_df(spark, zip(keys), "k bigint").repartition(5)
    assert_same_rows(
        slice_rows(df, "k", stop=130, start=100),
        zip(sorted(keys)[100:130], range(100, 130)),
    )


def test_sorting_and_top_k_put_nulls_last(spark):
    df = create_local_df(
        spark, [(1, 2.0), (2, None), (3, 5.0), (4, 5.0)], "id int, v double"
    )
    assert [v for _, v in rows(sort_rows(df, "v"))] == [2, 5, 5, None]
    assert [v for _, v in rows(sort_rows(df, "v", desc=True))] == [5, 5, 2, None]
    assert rows(top_k(df, "v", "id", k=1)) == [(3, 5.0)]
    ranked_df = rank_in_group(df.withColumn("g", lit(0)), "g", "v", "id", desc=False)
    assert_same_rows(ranked_df.select("id", "rank"), [(1, 1), (3, 2), (4, 3), (2, 4)])


def test_group_argsort_returns_sort_indices_not_ranks(spark, as_if_large):
    data = [(1, 7, 30.0), (2, 7, 10.0), (5, 7, 20.0), (3, None, None), (4, None, 1.0)]
    df = create_local_df(spark, data, "id int, g int, v double")
    assert_same_rows(
        group_argsort(df, "g", "v", "id", "order"),
        [(1, 1), (2, 2), (5, 0), (3, 1), (4, 0)],
    )


def test_forward_fill_propagates_across_all_null_partitions(spark, as_if_large):
    df = spark.range(400).selectExpr(
        "id", "CASE id WHEN 10 THEN 'a' WHEN 390 THEN 'b' END AS v"
    )
    assert_same_rows(
        forward_fill(df, "v", "id"), enumerate([None] * 10 + ["a"] * 380 + ["b"] * 10)
    )


def test_group_offsets_cover_every_row_once(spark):
    df = create_local_df(spark, zip([9, 2, 9, 2, 2, 5]), "g int")
    assert_same_rows(group_offsets(df, "g"), [(2, 3, 0, 2), (5, 1, 3, 3), (9, 2, 4, 5)])
