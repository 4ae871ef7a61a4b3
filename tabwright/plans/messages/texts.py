"""Message ingestion and text preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.functions.coding import label_by_rules
from tabwright.functions.text import normalize_text, tokenize
from tabwright.operators.sampling import split_rows
from tabwright.operators.tokens import without_listed_words
from tabwright.sources.delimited import parse_csv_files
from tabwright.sources.ingest import ingest
from tabwright.sources.storage import OutputFolder
from tabwright.sources.tables import load_table

LABELS = ("ham", "spam")
TEST_FRACTION = 0.33
FILE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("label", "text", "note", "spare")]
)


def filter_labelled(messages: DataFrame) -> DataFrame:
    """Return the messages whose label is exactly 'ham' or 'spam'."""
    return messages.filter(col("label").isin(*LABELS))


def split_labelled(messages: DataFrame) -> DataFrame:
    """Return the labelled messages with a deterministic ``split`` column of 'train' or 'test'."""
    return split_rows(filter_labelled(messages), "row_id", TEST_FRACTION)


def parse_message_files(files: DataFrame) -> DataFrame:
    """Parse files into ``file_name, record_no, label, text`` and a ``status`` of 'field_count', 'bad_label' or 'ok'."""
    rules = [
        (col("n_fields") > len(FILE_SCHEMA), "field_count"),
        (col("label").isin(*LABELS), "ok"),
    ]
    records = parse_csv_files(files, FILE_SCHEMA, sep=";")
    return records.select(
        "file_name",
        "record_no",
        "label",
        "text",
        label_by_rules(rules, "bad_label").alias("status"),
    )


def message_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest semicolon-separated message files with quoted, multi-line text, and quarantine invalid records."""
    path = OutputFolder(spark, out_dir, "message_csv_ingest").path("messages")
    return ingest(
        load_table(spark, data_dir, "message_files"),
        "file_name",
        parse_message_files,
        path,
    )


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's tokens, tokens without stop words, and normalised text."""
    preprocessed = load_table(spark, data_dir, "messages").select(
        "row_id",
        tokenize("text").alias("tokens"),
        normalize_text("text").alias("normalised_text"),
    )
    stop_words = load_table(spark, data_dir, "stop_words")
    filtered = without_listed_words(
        preprocessed, "tokens", stop_words, "row_id", "kept_tokens"
    )
    return filtered.select("row_id", "tokens", "kept_tokens", "normalised_text")


def message_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled messages into training and test sets of exact sizes."""
    return split_labelled(load_table(spark, data_dir, "messages")).select(
        "row_id", "label", "split"
    )


JOBS = (message_csv_ingest, message_tokens, message_holdout_split)
