"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tabwright.operators import skew
from tabwright.session import build_session
from tests.datasets import write_empty_copy, write_adversarial_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(small_dir, tmp_path_factory) -> str:
    return write_adversarial_copy(small_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small tables by disabling automatic broadcast joins and splitting skewed groups."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request) -> str:
    """Provide the unmodified sample tables, or a skewed copy with edge cases that uses the large-table code paths."""
    if request.param == "sample":
        return request.getfixturevalue("medium_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("hostile_dir")
