"""Ingestion, export, sampling and splitting of search data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabwright.operators.aggregates import group_count
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import slice_rows
from tabwright.operators.sampling import sample_n
from tabwright.operators.windows import group_offsets
from tabwright.plans.searches.common import (
    ROW_KEYS,
    booked_searches,
    load_search_log,
    load_new_searches,
    priced,
    split_booked_searches,
)
from tabwright.runtime import ensure_parallelism
from tabwright.sources.delimited import parse_csv_lines
from tabwright.sources.ingest import ingest
from tabwright.sources.ranking_text import (
    dense_features,
    parse_ranking_lines,
    read_svmlight,
    write_svmlight,
)
from tabwright.sources.storage import OutputFolder, write_atomically
from tabwright.sources.tables import SEARCH_LOG, load_table, drop_fields

SAMPLE_ROWS = 5000
SAMPLE_COLUMNS = (
    "position",
    "price_usd",
    "prop_review_score",
    "prop_starrating",
    "prop_location_score2",
    "click_bool",
    "booking_bool",
)
PREVIEW_ROWS = 100_000
EXPORTED_FEATURES = (
    "price_usd",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "prop_starrating",
)
IMPORTED_FEATURE_COUNT = 12


def _keep_rejected_text(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line", when(col("status") != "ok", col("line")))


def search_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and ingest search log CSV lines into a typed table, and quarantine invalid lines."""

    def parse(lines: DataFrame) -> DataFrame:
        deduplicated = ensure_parallelism(lines, "line_id").distinct()
        parsed = parse_csv_lines(
            deduplicated,
            drop_fields(SEARCH_LOG, "row_id"),
            required=["srch_id", "prop_id"],
        )
        return _keep_rejected_text(parsed)

    path = OutputFolder(spark, out_dir, "search_csv_ingest").path("search_rows")
    return ingest(
        load_table(spark, data_dir, "search_lines"), "line_id", parse, path
    ).drop("line")


def ranking_text_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse SVMlight ranking lines into labelled vectors with their group sizes, and quarantine malformed lines."""

    def parse(lines: DataFrame) -> DataFrame:
        parsed = _keep_rejected_text(parse_ranking_lines(lines, IMPORTED_FEATURE_COUNT))
        return parsed.withColumn(
            "features", dense_features(IMPORTED_FEATURE_COUNT)
        ).drop("indices", "entries")

    path = OutputFolder(spark, out_dir, "ranking_text_import").path("examples")
    examples = ingest(
        load_table(spark, data_dir, "ranking_lines"), "line_id", parse, path
    ).drop("line")
    return left_join(
        examples, group_count(examples, "qid", name="group_size"), "qid", "line_id"
    )


def ranking_text_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the booked searches in SVMlight format for external tools, and read the exported records back."""
    search_log = priced(load_search_log(spark, data_dir))

    def write(path: str) -> None:
        write_svmlight(
            booked_searches(search_log),
            path,
            "booking_bool",
            "srch_id",
            EXPORTED_FEATURES,
            "row_id",
        )

    path = OutputFolder(spark, out_dir, "ranking_text_export").once(
        "ranking_text", write
    )
    lines = read_svmlight(spark, path, len(EXPORTED_FEATURES))
    return lines.selectExpr(
        "qid AS srch_id", "int(line_no)", "int(label)", "indices", "entries", "line"
    )


def search_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of exactly 5000 rows for charts."""
    return sample_n(load_search_log(spark, data_dir), SAMPLE_ROWS, "row_id").select(
        *ROW_KEYS, *SAMPLE_COLUMNS
    )


def search_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100,000 rows of the search log in arrival (``row_id``) order, as a preview."""
    search_log = load_search_log(spark, data_dir)
    return slice_rows(search_log, "row_id", PREVIEW_ROWS).selectExpr(
        "int(row_no)", *search_log.columns
    )


def booked_search_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the booked searches into training and validation sets, keeping each search's rows together.

    Both are written in a single pass, as the partitions ``rows/split=train`` and ``rows/split=validation``.
    """
    search_log = load_search_log(spark, data_dir)

    def write(path: str) -> None:
        write_atomically(
            spark,
            path,
            split_booked_searches(search_log).write.partitionBy("split").parquet,
        )

    path = OutputFolder(spark, out_dir, "booked_search_split").once("rows", write)
    split_df = spark.read.schema(f"{SEARCH_LOG.toDDL()}, split string").parquet(path)
    return split_df.select(*ROW_KEYS, "booking_bool", "split")


def search_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new search's group size and first and last row numbers, as required by grouped ranking formats."""
    return group_offsets(load_new_searches(spark, data_dir), "srch_id")


JOBS = (
    search_csv_ingest,
    ranking_text_import,
    ranking_text_export,
    search_sample,
    search_first_rows,
    booked_search_split,
    search_group_offsets,
)
