"""An overview of all tabular inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.profiles import schema_profile
from tabwright.operators.reshape import union_all
from tabwright.sources.tables import table_path

TABULAR_INPUTS = (
    "search_log",
    "search_test",
    "survey_answers",
    "passengers",
    "passengers_test",
    "houses",
)


def input_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input's columns, types, sizes and non-null counts, using its stored rather than declared schema."""
    profiles = {
        name: schema_profile(spark.read.parquet(table_path(data_dir, name)))
        for name in TABULAR_INPUTS
    }
    return union_all(profiles, source="table_name")


JOBS = (input_schema_profile,)
