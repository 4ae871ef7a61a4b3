"""Check the physical plans executed during job tests for operators that do not scale."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

PLAN_ANTIPATTERNS = {
    "a cross join": "CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": "BatchEvalPython",
    "a window over the whole table": r"- Window [^\n]*\n[^\n]*Sort[^\n]*\n[^\n]*Exchange SinglePartition",
}


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [
        description
        for description, pattern in PLAN_ANTIPATTERNS.items()
        if re.search(pattern, plan)
    ] == []


@pytest.fixture(autouse=True)
def check_plans(monkeypatch):
    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            assert_scalable(df)
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("collect", "toArrow", "checkpoint"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
