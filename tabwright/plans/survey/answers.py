"""Load survey responses and parse individual answers."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim

from tabwright.functions.dates import age_years, parse_date
from tabwright.functions.expressions import ColumnOrName, as_column
from tabwright.functions.numbers import nullify_invalid, parse_decimal
from tabwright.functions.text import trim_trailing
from tabwright.runtime import ensure_parallelism
from tabwright.sources.ingest import ingest
from tabwright.sources.storage import OutputFolder
from tabwright.sources.tables import SURVEY_QUESTIONS, load_table
from tabwright.sources.workbooks import parse_workbooks

# Compute ages as of the survey collection date, so results do not depend on the run date.
COLLECTED_ON = datetime.date(2020, 4, 8)


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per response, trimming trailing spaces from ``programme``."""
    return load_table(spark, data_dir, "survey_answers").withColumn(
        "programme", trim_trailing("programme")
    )


def number(answer: ColumnOrName) -> Column:
    """Trim an answer and parse it as a finite number; return null for words, units and decimal commas."""
    return parse_decimal(trim(as_column(answer)))


def stress_level() -> Column:
    """Parse the reported stress level, returning null outside the range 0 to 100."""
    return nullify_invalid(number("stress"), lo=0, hi=100)


def age(as_of: datetime.date = COLLECTED_ON) -> Column:
    """Return the age in years on ``as_of``, or null if the birthday cannot be parsed."""
    return age_years(parse_date("birthday"), as_of)


def survey_workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest survey workbooks into a single answers table, and quarantine unreadable files."""

    def parse_files(files_df: DataFrame) -> DataFrame:
        return parse_workbooks(
            ensure_parallelism(files_df, "file_name"), SURVEY_QUESTIONS
        )

    path = OutputFolder(spark, out_dir, "survey_workbook_ingest").path("answers")
    return ingest(
        load_table(spark, data_dir, "survey_workbooks"), "file_name", parse_files, path
    )


def survey_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birthdays in any of three day/month/year orderings, and compute ages."""
    birth_dates_df = load_responses(spark, data_dir).select(
        "row_id", parse_date("birthday").alias("birth_date")
    )
    return birth_dates_df.withColumn("age", age_years("birth_date", COLLECTED_ON))


JOBS = (survey_workbook_ingest, survey_ages)
