"""Import source CSV files and workbooks into the input tables that the jobs read."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.ordering import with_rank
from tabwright.sources.csv_files import CsvFiles, accepted, rejected
from tabwright.sources.file_order import number_in_file_order
from tabwright.sources.storage import (
    Workspace,
    checkpoint,
    materialize,
    write_atomically,
)
from tabwright.sources.tables import (
    SCHEMAS,
    SURVEY_QUESTIONS,
    load_table,
    table_path,
    drop_fields,
)
from tabwright.sources.workbooks import read_workbooks

CSV_TABLES = (
    "search_log",
    "search_test",
    "passengers",
    "passengers_test",
    "houses",
    "messages",
    "stop_words",
)
IMPORTABLE_TABLES = (*CSV_TABLES, "survey_answers")

# Key and label columns that downstream jobs require to be non-null.
REQUIRED_COLUMNS = (
    "row_id",
    "srch_id",
    "prop_id",
    "position",
    "click_bool",
    "booking_bool",
    "passenger_id",
    "survived",
    "house_id",
    "word",
)

# Header names that differ from their column name by more than case and underscores.
HEADER_ALIASES = {"id": "houseid", "1stflrsf": "firstflrsf"}


def _normalize_header(caption: str) -> str:
    normalized = caption.lower().replace("_", "")
    return HEADER_ALIASES.get(normalized, normalized)


def rejected_path(data_dir: str, table: str) -> str:
    """Return the quarantine path for CSV records rejected while importing ``table``."""
    return posixpath.join(data_dir, f"{table}.rejected")


def _from_csv(
    spark: SparkSession, table: str, source: str, data_dir: str, workspace: Workspace
) -> DataFrame:
    schema = SCHEMAS[table]
    is_messages = table == "messages"
    files = CsvFiles(
        spark,
        source,
        sep=";" if is_messages else ",",
        multi_line=is_messages,
        normalise=_normalize_header,
    )
    needs_row_id = "row_id" in schema.names and _normalize_header("row_id") not in map(
        _normalize_header, files.captions
    )
    csv_schema = drop_fields(schema, "row_id") if needs_row_id else schema
    records = workspace.store(
        files.typed(
            csv_schema,
            required=[name for name in csv_schema.names if name in REQUIRED_COLUMNS],
        )
    )
    materialize(spark, lambda: rejected(records), rejected_path(data_dir, table))
    return accepted(
        number_in_file_order(records, "row_id") if needs_row_id else records, schema
    )


def _from_workbooks(spark: SparkSession, source: str) -> DataFrame:
    responses = checkpoint(read_workbooks(spark, source, SURVEY_QUESTIONS))
    unreadable = responses.filter("status != 'ok'").first()
    if unreadable:
        raise ValueError(f"{unreadable.file_name} is not a readable workbook")
    return with_rank(responses, ["file_name", "sheet_row"], name="row_id").select(
        "row_id", *SURVEY_QUESTIONS
    )


def import_table(
    spark: SparkSession, table: str, source: str, data_dir: str
) -> DataFrame:
    """Import the files at ``source`` as input table ``table``: workbooks for the survey, otherwise CSV.

    CSV headers are matched to columns ignoring order, case and underscores; extra columns are dropped.
    If the files have no ``row_id``, records are numbered in file order. A CSV record with the wrong field count,
    an unparseable value or a missing key or label is written to ``rejected_path`` with its file, text and status.
    """
    if table not in IMPORTABLE_TABLES:
        raise ValueError(
            f"cannot import {table}; choose from {', '.join(IMPORTABLE_TABLES)}"
        )
    with Workspace(spark) as workspace:
        is_csv = table in CSV_TABLES
        df = (
            _from_csv(spark, table, source, data_dir, workspace)
            if is_csv
            else _from_workbooks(spark, source)
        )
        write_atomically(spark, table_path(data_dir, table), df.write.parquet)
    return load_table(spark, data_dir, table)
