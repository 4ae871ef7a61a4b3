"""Descriptive statistics and crosstabs of the survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions.numbers import nullify_invalid
from tabwright.functions.text import extract_hour
from tabwright.operators.aggregates import answer_crosstabs, multi_answer_crosstab
from tabwright.operators.charts import histogram
from tabwright.operators.distribution import Distribution
from tabwright.operators.profiles import cardinality_profile, describe
from tabwright.plans.survey.answers import age, load_responses, number, stress_level
from tabwright.plans.survey.features import BINARY_ANSWERS

CROSSTAB_QUESTIONS = ("gender", "took_ml", "took_ir", "took_stats", "took_db")


def survey_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct answers to each question, and list them if there are fewer than six."""
    return cardinality_profile(
        load_responses(spark, data_dir), "row_id"
    ).withColumnRenamed("values", "answers")


def survey_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the parsed ages, neighbour counts and stress levels before imputation."""
    parsed_df = load_responses(spark, data_dir).select(
        age().alias("age"),
        number("neighbours").alias("neighbours"),
        stress_level().alias("stress"),
    )
    return describe(parsed_df).drop("ordinal", "data_type")


def survey_programme_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students in each programme by gender and by courses taken."""
    answers = {
        question: (*BINARY_ANSWERS[question], "unknown")
        for question in CROSSTAB_QUESTIONS
    }
    counts_df = answer_crosstabs(load_responses(spark, data_dir), "programme", answers)
    return counts_df.withColumnsRenamed(
        {"n_rows": "n_forms", "n_total": "programme_total"}
    )


def survey_good_day_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good-day answers by gender, combining both answer columns."""
    genders = {"n_male": "male", "n_female": "female", "n_unknown": "unknown"}
    return multi_answer_crosstab(
        load_responses(spark, data_dir), ["good_day_1", "good_day_2"], "gender", genders
    )


def survey_bedtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly histogram of bedtimes. Unparseable values count as midnight."""
    histogram_df = histogram(
        load_responses(spark, data_dir),
        extract_hour("bedtime"),
        [hour - 0.5 for hour in range(25)],
    )
    return histogram_df.selectExpr("bin AS hour", "n_values AS n_forms", "share")


def survey_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outliers for stress by programme, stress by gender and age by gender."""
    stack_expr = """stack(3, 'stress_by_programme', programme, stress,
                         'stress_by_gender', gender, stress,
                         'age_by_gender', gender, double(age)) AS (chart, group_value, measure)"""
    # An age of 0 means the respondent entered the current year as their birth year.
    parsed_df = load_responses(spark, data_dir).withColumns(
        {"stress": stress_level(), "age": age()}
    )
    unpivoted_df = parsed_df.withColumn(
        "age", nullify_invalid("age", values=[0])
    ).select(expr(stack_expr))
    return (
        Distribution(unpivoted_df, "measure", by=["chart", "group_value"])
        .box_stats()
        .drop("column_name")
    )


JOBS = (
    survey_cardinality_profile,
    survey_numeric_summary,
    survey_programme_crosstabs,
    survey_good_day_by_gender,
    survey_bedtime_histogram,
    survey_box_stats,
)
