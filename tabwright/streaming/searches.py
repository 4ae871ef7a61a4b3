"""Streaming booking aggregates and rankings over the search log.

Watermarks are deliberately omitted: rows can arrive weeks late and must still be counted. The aggregation
state has one entry per hotel or month, not per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, pmod, xxhash64

from tabwright.plans.searches.bookings import bookings_by_month
from tabwright.plans.searches.common import (
    hotel_rates,
    load_search_log,
    priced,
    rank_by_booking_rate,
)
from tabwright.sources.storage import OutputFolder, checkpoint
from tabwright.sources.tables import stream_table
from tabwright.streaming.sinks import (
    BUCKET_COLUMN,
    FILES_PER_BATCH,
    UpsertTable,
    run_available_now,
)

RANKING_SCHEMA = "srch_id bigint, prop_id bigint, booking_rate double, rank int"
SEARCH_BUCKETS = 32


def stream_hotel_booking_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each hotel's impression count, booking count and booking rate."""
    out = OutputFolder(spark, out_dir, "stream_hotel_booking_rates")
    search_log = stream_table(spark, data_dir, "search_log", files_per_batch)
    rates = hotel_rates(priced(search_log)).select(
        "prop_id", "impression_count", "booking_count", "booking_rate"
    )
    return run_available_now(
        rates,
        UpsertTable(spark, out.path("hotel_rates"), rates.schema, ["prop_id"]),
        out.path("progress"),
    )


def stream_monthly_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update monthly booking totals; late-arriving rows update their event-time month."""
    out = OutputFolder(spark, out_dir, "stream_monthly_bookings")
    totals = bookings_by_month(
        stream_table(spark, data_dir, "search_log", files_per_batch)
    )
    return run_available_now(
        totals,
        UpsertTable(spark, out.path("months"), totals.schema, ["month"]),
        out.path("progress"),
    )


def stream_search_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rank each incoming search's hotels by historical booking rate, re-ranking a search when it gets new rows."""
    out = OutputFolder(spark, out_dir, "stream_search_ranking")
    keys = ["srch_id", "prop_id"]
    rates = out.table(
        "hotel_rates", lambda: hotel_rates(priced(load_search_log(spark, data_dir)))
    )
    bucket = pmod(xxhash64("srch_id"), SEARCH_BUCKETS)
    ranking = UpsertTable(spark, out.path("ranking"), RANKING_SCHEMA, keys, bucket)

    def rerank_affected_searches(batch_df: DataFrame) -> DataFrame:
        # Hotels are only ever added to a search, so upserting all of its rows leaves no stale ranks.
        incoming_df = checkpoint(batch_df.distinct())
        buckets, *id_range = incoming_df.agg(
            collect_set(bucket), F.min("srch_id"), F.max("srch_id")
        ).first()
        stored_df = ranking.read(
            col(BUCKET_COLUMN).isin(buckets) & col("srch_id").between(*id_range)
        )
        affected_df = stored_df.select(*keys).join(
            checkpoint(incoming_df.select("srch_id").distinct()), "srch_id", "left_semi"
        )
        return rank_by_booking_rate(affected_df.unionByName(incoming_df), rates)

    candidates = stream_table(spark, data_dir, "search_test", files_per_batch).select(
        *keys
    )
    return run_available_now(
        candidates, ranking, out.path("progress"), rerank_affected_searches
    )


JOBS = (stream_hotel_booking_rates, stream_monthly_bookings, stream_search_ranking)
