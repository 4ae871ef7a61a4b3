"""Encode raw survey answers as numeric features."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions.coding import recode
from tabwright.functions.numbers import bucketize
from tabwright.functions.text import extract_hour
from tabwright.operators.encoding import Codebook, index_categories, index_shared
from tabwright.operators.imputation import impute_median, replace_upper_tail
from tabwright.operators.reshape import apply_steps, union_all
from tabwright.plans.survey.answers import (
    COLLECTED_ON,
    age,
    load_responses,
    number,
    stress_level,
)
from tabwright.runtime import run_concurrently
from tabwright.sources.storage import OutputFolder, checkpoint

# The answers encoded as 1 and 0 for each binary question. 'unknown' is also encoded as 0.
BINARY_ANSWERS = {
    "took_ml": ("yes", "no"),
    "took_ir": ("1", "0"),
    "took_stats": ("mu", "sigma"),
    "took_db": ("ja", "nee"),
    "gender": ("female", "male"),
    "stood_up": ("yes", "no"),
}
STRESS_CLASS_EDGES = (25, 50)
STRESS_CLASSES = (0, 1, 2)

FEATURES = (
    "programme",
    "took_ml",
    "took_ir",
    "took_stats",
    "took_db",
    "gender",
    "chocolate",
    "age",
    "neighbours",
    "stood_up",
    "money",
    "random_number",
    "bedtime",
    "good_day_1",
    "good_day_2",
)
NOMINAL_FEATURES = ("programme", "chocolate", "good_day_1", "good_day_2")

# Nominal category codes are unordered, so they are excluded from linear models.
ORDERED_FEATURES = tuple(name for name in FEATURES if name not in NOMINAL_FEATURES)


def _fit_codebooks(responses_df: DataFrame) -> dict[str, Codebook]:
    fit_tasks = {
        "programme": lambda: index_categories(responses_df, "programme", "row_id"),
        "chocolate": lambda: index_categories(responses_df, "chocolate", "row_id"),
        "good_day": lambda: index_shared(
            responses_df, ["good_day_1", "good_day_2"], "row_id"
        ),
    }
    return dict(
        zip(fit_tasks, run_concurrently(responses_df.sparkSession, *fit_tasks.values()))
    )


def _decoding_table(codebooks: Mapping[str, Codebook]) -> DataFrame:
    return union_all(
        {name: codebook.table for name, codebook in codebooks.items()},
        source="dictionary",
    )


def encode_responses(
    responses_df: DataFrame, as_of: datetime.date = COLLECTED_ON
) -> tuple[DataFrame, DataFrame]:
    """Return ``FEATURES``, ``stress`` and ``stress_class`` for each response, and the category code lookup table.

    Missing age, money and stress values and the top 10% of ``random_number`` are replaced with the column median.
    """
    parsed_df = checkpoint(
        responses_df.select(
            "row_id",
            *NOMINAL_FEATURES,
            *[
                recode(name, {yes: 1, no: 0, "unknown": 0}).alias(name)
                for name, (yes, no) in BINARY_ANSWERS.items()
            ],
            age(as_of).alias("age"),
            number("neighbours").alias("neighbours"),
            number(recode("money", {"-": "0"}, unmatched="keep")).alias("money"),
            number("random_number").alias("random_number"),
            extract_hour("bedtime").alias("bedtime"),
            stress_level().alias("stress"),
        )
    )
    codebooks, *imputers = run_concurrently(
        responses_df.sparkSession,
        lambda: _fit_codebooks(parsed_df),
        lambda: impute_median(parsed_df, ["age", "money"], rounded=True),
        lambda: impute_median(parsed_df, "stress"),
        lambda: replace_upper_tail(parsed_df, "random_number"),
    )
    encoded_df = apply_steps(parsed_df, [*codebooks.values(), *imputers]).withColumn(
        "age", col("age").cast("int")
    )
    stress_class = bucketize("stress", STRESS_CLASS_EDGES).alias("stress_class")
    return encoded_df.select(
        "row_id", *FEATURES, "stress", stress_class
    ), _decoding_table(codebooks)


def survey_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode responses as 15 numeric features, a stress level and a stress class; write them and the category codes."""
    features_df, codes_df = encode_responses(load_responses(spark, data_dir))
    outputs = OutputFolder(spark, out_dir, "survey_features").tables(
        features=lambda: features_df, codes=lambda: codes_df
    )
    return outputs["features"]


def survey_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign category codes to the programme, chocolate and good-day answers in order of first appearance."""
    return _decoding_table(_fit_codebooks(load_responses(spark, data_dir)))


JOBS = (survey_features, survey_category_codes)
