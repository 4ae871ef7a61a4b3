"""Booking analysis by country, hotel, result position and month."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tabwright.functions.dates import parse_timestamp
from tabwright.functions.expressions import descending
from tabwright.operators.aggregates import (
    crosstab,
    group_sum,
    monthly_totals,
    positives_per_group,
    value_counts,
)
from tabwright.operators.correlation import corr_matrix
from tabwright.operators.distribution import Distribution
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import with_rank
from tabwright.operators.profiles import summary_statistics
from tabwright.operators.reshape import derive_columns, project, stack_columns
from tabwright.plans.searches.common import (
    NUMERIC_COLUMNS,
    PRICE_CUTOFF,
    ROW_KEYS,
    bookings,
    hotel_rates,
    load_search_log,
    priced,
)
from tabwright.runtime import run_concurrently
from tabwright.sources.storage import OutputFolder, checkpoint


def booking_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked and unbooked rows to measure class imbalance."""
    return value_counts(load_search_log(spark, data_dir), "booking_bool")


def booking_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank bookings by origin country and by destination country."""
    directions = {"visitor_location_country_id": "from", "prop_country_id": "to"}
    trips = project(
        bookings(load_search_log(spark, data_dir)), list(directions), rename=directions
    )
    counts = value_counts(
        stack_columns(trips, trips.columns), "value", by="column_name"
    )
    return counts.selectExpr(
        "column_name AS direction",
        "value AS country_id",
        "n_rows AS n_bookings",
        "int(rank)",
    )


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destination countries by impression count within each visitor country."""
    flows = value_counts(
        load_search_log(spark, data_dir),
        "prop_country_id",
        by="visitor_location_country_id",
    )
    return flows.withColumn("rank", col("rank").cast("int"))


def _bookings_by_position(search_log: DataFrame) -> DataFrame:
    counts = crosstab(
        search_log,
        "position",
        "booking_bool",
        {"n_booked": 1, "n_not_booked": 0},
        total="n_rows",
    )
    return derive_columns(counts, ratios={"booking_rate": ("n_booked", "n_rows")})


def position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate for each position on the results page."""
    return _bookings_by_position(priced(load_search_log(spark, data_dir)))


def bookings_per_search_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by their number of bookings, flagging more than one booking as a violation."""
    counts = positives_per_group(
        priced(load_search_log(spark, data_dir)), "srch_id", "booking_bool"
    )
    return counts.selectExpr(
        "n_positives AS n_bookings",
        "n_groups AS n_searches",
        "n_positives > 1 AS is_violation",
    )


def bookings_by_month(search_log: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_bookings`` per calendar month for a batch or streaming search log."""
    return monthly_totals(
        search_log, parse_timestamp("date_time"), "booking_bool", "n_bookings"
    )


def monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and bookings per calendar month, grouping unparseable timestamps under 'unknown'."""
    return bookings_by_month(load_search_log(spark, data_dir))


def monthly_booking_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of monthly bookings: quartiles, with whiskers at the minimum and maximum."""
    monthly_counts = monthly_bookings(spark, data_dir).filter("month != 'unknown'")
    box_stats = Distribution(monthly_counts, "n_bookings").box_stats(whis=math.inf)
    return box_stats.drop("column_name", "n_outliers").withColumnRenamed(
        "n_values", "n_months"
    )


def most_booked_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hotels by their number of bookings."""
    counts = group_sum(
        priced(load_search_log(spark, data_dir)),
        "prop_id",
        "booking_bool",
        "booking_count",
    )
    return with_rank(checkpoint(counts), [*descending("booking_count"), "prop_id"])


def expensive_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bookings above the price cut-off by ascending price, to show what the outlier filter drops."""
    outliers = bookings(load_search_log(spark, data_dir)).filter(
        col("price_usd") > PRICE_CUTOFF
    )
    return with_rank(outliers.select(*ROW_KEYS, "price_usd"), ["price_usd", "row_id"])


def _search_totals(search_log: DataFrame) -> DataFrame:
    """Count rows, clicks and bookings per search, before (``all``) and after (``priced``) the price filter."""
    metrics = {"rows": "1", "clicks": "click_bool", "bookings": "booking_bool"}
    agg_exprs = [
        expr(f"sum(IF({condition}, {value}, 0)) AS {stage}_{name}")
        for stage, condition in (("all", "true"), ("priced", "is_priced"))
        for name, value in metrics.items()
    ]
    return (
        search_log.groupBy("srch_id")
        .agg(*agg_exprs)
        .withColumn("is_booked", col("priced_bookings") > 0)
    )


def _summary_metrics(searches: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute metrics for the three filter stages. Stages are nested, so hotels are counted by their last stage."""
    stages = {
        "all": ("all", "true"),
        "priced": ("priced", "priced_rows > 0"),
        "booked_searches": ("priced", "is_booked"),
    }
    max_stage_col = expr(
        "max(CASE WHEN is_priced AND is_booked THEN 2 WHEN is_priced THEN 1 ELSE 0 END) AS furthest"
    )
    hotel_counts = (
        impressions.groupBy("prop_id")
        .agg(max_stage_col)
        .groupBy("furthest")
        .count()
        .collect()
    )
    stage_metrics = [
        struct(
            lit(stage).alias("stage"),
            expr(
                f"coalesce(sum({prefix}_rows) FILTER (WHERE {condition}), 0) AS n_rows"
            ),
            expr(f"count_if({condition}) AS n_searches"),
            lit(sum(count for max_stage, count in hotel_counts if max_stage >= index))
            .cast("long")
            .alias("n_hotels"),
            expr(
                f"coalesce(sum({prefix}_clicks) FILTER (WHERE {condition}), 0) AS n_clicks"
            ),
            expr(f"coalesce(sum({prefix}_bookings), 0) AS n_bookings"),
            expr(
                f"try_divide(sum({prefix}_bookings), sum({prefix}_rows) FILTER (WHERE {condition})) AS booking_rate"
            ),
            expr(
                f"max({prefix}_bookings) FILTER (WHERE {condition}) AS max_bookings_per_search"
            ),
        )
        for index, (stage, (prefix, condition)) in enumerate(stages.items())
    ]
    return searches.agg(array(*stage_metrics).alias("stages")).select(inline("stages"))


def search_booking_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the booking report for the search log, and return summary metrics for each filter stage.

    The output tables contain column summaries, correlations, hotel popularity, position bias and totals per search.
    """
    out = OutputFolder(spark, out_dir, "search_booking_report")
    search_log = load_search_log(spark, data_dir).withColumn(
        "is_priced", col("price_usd") < PRICE_CUTOFF
    )

    def write_summaries() -> None:
        get_distribution = cache(
            lambda: Distribution(search_log, NUMERIC_COLUMNS, by="booking_bool")
        )
        out.table("summary_by_booking", lambda: get_distribution().summary)
        out.table(
            "summary",
            lambda: summary_statistics(
                search_log, NUMERIC_COLUMNS, known=get_distribution().pooled()
            ),
        )

    def write_search_tables() -> DataFrame:
        searches = out.table("searches", lambda: _search_totals(search_log))
        search_flags = searches.select("srch_id", "is_booked", "all_rows")
        joined = left_join(
            search_log, search_flags, "srch_id", "row_id", left_rows="all_rows"
        )
        return out.tables(
            booked_search_correlations=lambda: corr_matrix(
                joined.filter("is_priced AND is_booked"), NUMERIC_COLUMNS
            ),
            headline=lambda: _summary_metrics(searches, joined),
        )["headline"]

    def write_impression_tables() -> None:
        out.tables(
            correlations=lambda: corr_matrix(search_log, NUMERIC_COLUMNS),
            hotel_rates=lambda: hotel_rates(priced(search_log)),
            positions=lambda: _bookings_by_position(priced(search_log)),
        )

    return run_concurrently(
        spark, write_search_tables, write_summaries, write_impression_tables
    )[0]


JOBS = (
    booking_class_balance,
    booking_countries,
    country_flows,
    position_bias,
    bookings_per_search_audit,
    monthly_bookings,
    monthly_booking_spread,
    most_booked_hotels,
    expensive_bookings,
    search_booking_report,
)
