"""Shared loaders, filters and aggregations for the search log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.operators.aggregates import entity_rates
from tabwright.operators.joins import left_join
from tabwright.operators.reshape import filter_rows
from tabwright.operators.sampling import keep_positive_groups, split_groups
from tabwright.operators.windows import rank_in_group
from tabwright.sources.storage import checkpoint
from tabwright.sources.tables import SEARCH_LOG, load_table, drop_fields

# Prices at or above this threshold are outliers and are almost never booked.
PRICE_CUTOFF = 1000
VALIDATION_FRACTION = 0.25

ROW_KEYS = ("row_id", "srch_id", "prop_id")
NUMERIC_COLUMNS = tuple(drop_fields(SEARCH_LOG, "row_id", "date_time").names)


def load_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical searches with their click and booking outcomes."""
    return load_table(spark, data_dir, "search_log")


def load_new_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabelled searches to be ranked."""
    return load_table(spark, data_dir, "search_test")


def priced(search_log: DataFrame) -> DataFrame:
    """Return the rows with a non-null price below the cut-off."""
    return filter_rows(search_log, col("price_usd") < PRICE_CUTOFF)


def bookings(search_log: DataFrame) -> DataFrame:
    """Return the rows that resulted in a booking."""
    return filter_rows(search_log, "booking_bool = 1")


def booked_searches(search_log: DataFrame) -> DataFrame:
    """Return all rows of the searches with at least one booking."""
    return keep_positive_groups(search_log, "srch_id", "booking_bool", "row_id")


def split_booked_searches(
    search_log: DataFrame, validation_fraction: float = VALIDATION_FRACTION
) -> DataFrame:
    """Return ``booked_searches`` with a deterministic train/validation ``split`` column, assigned per search."""
    return split_groups(
        booked_searches(search_log),
        "srch_id",
        validation_fraction,
        groups=bookings(search_log),
    )


def hotel_rates(search_log: DataFrame) -> DataFrame:
    """Compute ``booking_count, impression_count, booking_rate`` per hotel."""
    return entity_rates(search_log, "prop_id", "booking_bool", "booking")


def rank_by_booking_rate(
    impressions: DataFrame, rates: DataFrame, k: int | None = None
) -> DataFrame:
    """Rank the distinct hotels in each search by historical ``booking_rate``, with nulls last."""
    candidates = impressions.select("srch_id", "prop_id").distinct()
    with_rates = left_join(
        candidates,
        rates.select("prop_id", "booking_rate"),
        "prop_id",
        keys_like=impressions,
    )
    return rank_in_group(
        checkpoint(with_rates) if k is None else with_rates,
        "srch_id",
        "booking_rate",
        "prop_id",
        k=k,
    )
