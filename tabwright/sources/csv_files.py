"""Read folders of CSV files using each file's header, without silently dropping records or values.

Spark's CSV reader maps columns by position across all files and converts unparseable values to null. This module
only uses it to read the raw text of each record, which is then split, mapped by its file's header, and validated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    count,
    format_string,
    get,
    lit,
    ltrim,
    raise_error,
    rtrim,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.functions.expressions import Names, as_list, literal, quoted
from tabwright.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tabwright.operators.joins import left_join
from tabwright.operators.profiles import column_statistics
from tabwright.runtime import collect_bounded
from tabwright.sources.delimited import (
    MISSING_TOKENS,
    quote_field,
    record_status,
    split_fields,
    typed_fields,
)
from tabwright.sources.file_order import FILE_POSITION_COLUMNS, with_file_position
from tabwright.sources.ingest import ACCEPTED, QUARANTINE
from tabwright.sources.storage import (
    OutputFolder,
    checkpoint_as_table,
    write_atomically,
)

MAX_DISTINCT_HEADERS = 10_000


def _read_raw_records(
    spark: SparkSession, path: str, sep: str, multi_line: bool
) -> DataFrame:
    """Read each non-empty record into ``_record``, along with its file position columns."""
    if multi_line:
        # With a single-field schema, Spark treats any wider record as corrupt and returns its raw text.
        reader = spark.read.schema("single string, raw string")
        scan = reader.csv(
            path,
            sep=sep,
            escape='"',
            multiLine=True,
            lineSep="\n",
            columnNameOfCorruptRecord="raw",
        )
        text = btrim(
            coalesce("raw", quote_field(rtrim("single", lit("\r")), sep)), lit("\r\n")
        )
    else:
        scan, text = spark.read.text(path), col("value")
    records = with_file_position(scan).select(
        *FILE_POSITION_COLUMNS, ltrim(text, lit("\ufeff")).alias("_record")
    )
    return records.filter("_record != ''")


class CsvFiles:
    """Reader for the CSV files at ``path``, each starting with a header. Collecting the headers takes one pass.

    ``multi_line`` allows line breaks inside quoted fields, but makes files non-splittable. A header name
    matches a column if the two are equal after applying ``normalise``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sep: str = ",",
        multi_line: bool = False,
        normalise: Callable[[str], str] = str,
    ) -> None:
        self._sep, self._normalise = sep, normalise
        self._records = _read_raw_records(spark, path, sep, multi_line)
        first_row = F.min(struct("_split", "_row", "_record"))
        per_file = self._records.groupBy("_file").agg(
            first_row["_record"].alias("_header"), count("*").alias("_rows")
        )
        self._files = checkpoint_as_table(per_file)
        distinct_headers = self._files.groupBy("_header").agg(
            F.min("_file").alias("example")
        )
        parsed_headers = distinct_headers.withColumn(
            "captions", split_fields(col("_header"), sep, missing=())
        )
        headers = collect_bounded(
            parsed_headers, MAX_DISTINCT_HEADERS, "different headers"
        )
        self._headers = sorted(headers, key=lambda header: header.example)

    @property
    def captions(self) -> list[str]:
        """The header names of the first file."""
        return self._headers[0].captions if self._headers else []

    def _layout(
        self, file_path: str, header_names: Sequence[str], columns: Sequence[str]
    ) -> dict:
        header_names = list(map(self._normalise, header_names))
        if unresolved := [
            name for name in columns if header_names.count(self._normalise(name)) != 1
        ]:
            raise ValueError(
                f"the header of {file_path} lacks or repeats these columns: {', '.join(unresolved)}"
            )
        return {
            "width": len(header_names),
            "places": [header_names.index(self._normalise(name)) for name in columns],
        }

    def typed(self, schema: StructType, required: Sequence[str] = ()) -> DataFrame:
        """Parse records into the ``schema`` columns, plus file position, raw ``_record`` text and ``_status``.

        Rejected records (see ``record_status``) keep only their ``required`` values. ``MISSING_TOKENS`` become
        null and repeated header lines are skipped. Raises ``ValueError`` if a header lacks or duplicates a column.
        """
        layouts = [
            self._layout(header.example, header.captions, schema.names)
            for header in self._headers
        ]
        headers = literal(
            [header["_header"] for header in self._headers], "array<string>"
        )
        header_pos = array_position(headers, col("_header"))
        layout = get(
            literal(layouts, "array<struct<width int, places array<int>>>"),
            (header_pos - 1).cast("int"),
        )
        files = self._files.withColumn("_layout", layout)
        records = left_join(
            self._records, files, "_file", row_key="_record", left_rows="_rows"
        )
        has_all_fields = size("_given") == col("_layout.width")
        return (
            records.filter("NOT _record <=> _header")
            .withColumn(
                "_given", split_fields(col("_record"), self._sep, MISSING_TOKENS)
            )
            .withColumn(
                "_fields",
                transform("_layout.places", lambda index: get("_given", index)),
            )
            .withColumn(
                "_status",
                record_status(col("_fields"), has_all_fields, schema, required),
            )
            .selectExpr(
                *FILE_POSITION_COLUMNS,
                "_record",
                "_status",
                *typed_fields("_fields", "_status", schema, required),
            )
        )

    def infer_schema(self) -> StructType:
        """Infer each of the first file's columns as the narrowest of bigint, double and string that fits all values."""
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.captions if name]
        )
        n_integers = rf"count_if(value RLIKE r'\A{INTEGER_PATTERN}\z' AND try_cast(value AS BIGINT) IS NOT NULL)"
        n_decimals = rf"count_if(value RLIKE r'\A{DECIMAL_PATTERN}\z' AND abs(try_cast(value AS DOUBLE)) < double('inf'))"
        type_sql = f"CASE nullif(count(value), 0) WHEN {n_integers} THEN 'bigint' WHEN {n_decimals} THEN 'double' END"
        stats = column_statistics(
            self.typed(string_schema), string_schema.names, "string", data_type=type_sql
        )
        columns = [
            f"{quoted(name)} {row.data_type or 'string'}" for name, row in stats.items()
        ]
        return StructType.fromDDL(", ".join(columns))


def accepted(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the ``schema`` columns of the valid records from ``CsvFiles.typed``."""
    return records.filter("_status = 'ok'").select(*map(quoted, schema.names))


def rejected(records: DataFrame) -> DataFrame:
    """Return ``file_name, record, status`` for the invalid records from ``CsvFiles.typed``."""
    return records.filter("_status != 'ok'").selectExpr(
        "_file AS file_name", "_record AS record", "_status AS status"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | None = None,
    multi_line: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read typed rows with ``CsvFiles``. If no schema is given, an extra pass infers the numeric columns.

    A record with the wrong field count, or a value that cannot be cast to its type, fails the job that reads
    it. If ``quarantine`` is set to a new folder, such records are written there instead.
    """
    files = CsvFiles(spark, path, sep, multi_line)
    schema = files.infer_schema() if schema is None else schema
    records = files.typed(schema)
    if quarantine:
        write_atomically(spark, quarantine, rejected(records).write.parquet)
        return accepted(records, schema)
    error_expr = raise_error(
        format_string("%s in %s: %s", "_status", "_file", "_record")
    )
    return records.filter(
        when(col("_status") == "ok", True).otherwise(error_expr)
    ).select(*map(quoted, schema.names))


def import_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Names,
    out_dir: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Load CSV files into a typed table and a quarantine table, and return every record with its ``status``.

    One pass writes ``records/table=accepted`` and ``records/table=quarantine``; rejected records keep their ``key``,
    ``file_name`` and raw ``record`` text. ``status_counts`` stores the record count per status.
    """
    out = OutputFolder(spark, out_dir, "import_csv_folder")
    is_ok = col("_status") == "ok"

    def write_records(path: str) -> None:
        routed_df = (
            CsvFiles(spark, folder, sep, multi_line=True)
            .typed(schema, as_list(key))
            .select(
                *map(quoted, schema.names),
                col("_status").alias("status"),
                when(~is_ok, col("_file")).alias("file_name"),
                when(~is_ok, col("_record")).alias("record"),
                when(is_ok, ACCEPTED).otherwise(QUARANTINE).alias("table"),
            )
        )
        write_atomically(spark, path, routed_df.write.partitionBy("table").parquet)

    records = spark.read.schema(StructType([*schema]).add("status", "string")).parquet(
        out.once("records", write_records)
    )
    out.table(
        "status_counts",
        lambda: records.groupBy("status").agg(count("*").alias("n_records")),
    )
    return records.drop("table")
