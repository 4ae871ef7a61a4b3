"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_ID = LongType()
_INT = IntegerType()
_REAL = DoubleType()
_TEXT = StringType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


_COMPETITOR_TYPES = {
    f"comp{competitor}_{metric}": data_type
    for competitor in range(1, 9)
    for metric, data_type in (
        ("rate", _INT),
        ("inv", _INT),
        ("rate_percent_diff", _REAL),
    )
}
COMPETITOR_COLUMNS = tuple(_COMPETITOR_TYPES)

# Outcome columns, only known after the search results have been shown.
SEARCH_OUTCOMES = ("position", "click_bool", "gross_bookings_usd", "booking_bool")

SEARCH_LOG = _struct(
    row_id=_ID,
    srch_id=_ID,
    date_time=_TEXT,
    site_id=_ID,
    visitor_location_country_id=_ID,
    visitor_hist_starrating=_REAL,
    visitor_hist_adr_usd=_REAL,
    prop_country_id=_ID,
    prop_id=_ID,
    prop_starrating=_INT,
    prop_review_score=_REAL,
    prop_brand_bool=_INT,
    prop_location_score1=_REAL,
    prop_location_score2=_REAL,
    prop_log_historical_price=_REAL,
    position=_INT,
    price_usd=_REAL,
    promotion_flag=_INT,
    srch_destination_id=_ID,
    srch_length_of_stay=_INT,
    srch_booking_window=_INT,
    srch_adults_count=_INT,
    srch_children_count=_INT,
    srch_room_count=_INT,
    srch_saturday_night_bool=_INT,
    srch_query_affinity_score=_REAL,
    orig_destination_distance=_REAL,
    random_bool=_INT,
    **_COMPETITOR_TYPES,
    click_bool=_INT,
    gross_bookings_usd=_REAL,
    booking_bool=_INT,
)

# Survey questions, in the order they appear on the form.
SURVEY_QUESTIONS = (
    "programme",
    "took_ml",
    "took_ir",
    "took_stats",
    "took_db",
    "gender",
    "chocolate",
    "birthday",
    "neighbours",
    "stood_up",
    "stress",
    "money",
    "random_number",
    "bedtime",
    "good_day_1",
    "remark",
    "good_day_2",
)

PASSENGERS = _struct(
    passenger_id=_ID,
    survived=_INT,
    pclass=_INT,
    name=_TEXT,
    sex=_TEXT,
    age=_REAL,
    sibsp=_INT,
    parch=_INT,
    ticket=_TEXT,
    fare=_REAL,
    cabin=_TEXT,
    embarked=_TEXT,
)

HOUSES = _struct(
    house_id=_ID,
    lot_area=_INT,
    overall_qual=_INT,
    total_bsmt_sf=_INT,
    first_flr_sf=_INT,
    gr_liv_area=_INT,
    garage_cars=_INT,
    garage_area=_INT,
    yr_sold=_INT,
    sale_price=_REAL,
)

SCHEMAS = {
    "search_log": SEARCH_LOG,
    "search_test": drop_fields(SEARCH_LOG, *SEARCH_OUTCOMES),
    "search_lines": _struct(line_id=_ID, file_name=_TEXT, line=_TEXT),
    "ranking_lines": _struct(line_id=_ID, line=_TEXT),
    "survey_answers": _struct(row_id=_ID, **dict.fromkeys(SURVEY_QUESTIONS, _TEXT)),
    "survey_workbooks": _struct(file_name=_TEXT, content=BinaryType()),
    "passengers": PASSENGERS,
    "passengers_test": drop_fields(PASSENGERS, "survived"),
    "houses": HOUSES,
    "messages": _struct(row_id=_ID, label=_TEXT, text=_TEXT),
    "message_files": _struct(file_name=_TEXT, content=_TEXT),
    "stop_words": _struct(word=_TEXT),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read table ``name`` as a stream that picks up new files as they arrive."""
    # The file stream source requires a folder or a glob; a glob with one alternative also matches a single file.
    glob_pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )
