"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pytest
from tabwright.runtime import create_local_df
from tabwright.streaming import messages, searches, sinks
from tests.support import assert_same_rows, connect_duckdb, local

STREAMED_TABLES = {
    searches.stream_hotel_booking_rates: "search_log",
    searches.stream_monthly_bookings: "search_log",
    searches.stream_search_ranking: "search_test",
    messages.stream_spam_token_counts: "messages",
    messages.stream_spam_filter: "messages",
}


def copy_all_but_last_file(source, target, table):
    shutil.copytree(
        source,
        target,
        ignore=lambda folder, _: (
            ["part-2.parquet"] if Path(folder).stem == table else []
        ),
    )


def copy_last_file(source, target, table):
    shutil.copy(
        Path(source, f"{table}.parquet", "part-2.parquet"),
        Path(target, f"{table}.parquet"),
    )


def test_spam_filter_reuses_initial_model_after_restart(spark, hostile_dir, tmp_path):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    copy_all_but_last_file(hostile_dir, input_dir, "messages")
    messages.stream_spam_filter(spark, input_dir, output_dir)
    copy_last_file(hostile_dir, input_dir, "messages")
    scored = local(messages.stream_spam_filter(spark, input_dir, output_dir), "row_id")
    texts = (
        connect_duckdb(input_dir)
        .execute("SELECT row_id, text FROM messages")
        .df()
        .set_index("row_id")["text"]
    )
    assert set(scored.index) == set(texts.index)
    assert scored["score"].round(9).groupby(texts).nunique().max() == 1


def test_late_search_reads_only_its_own_bucket(spark, hostile_dir, tmp_path):
    input_dir = shutil.copytree(hostile_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    searches.stream_search_ranking(spark, str(input_dir), str(output_dir))
    target_bucket, *other_buckets = sorted(
        output_dir.glob("ranking/changes/batch=0/bucket=*")
    )
    stored_df = spark.read.parquet(str(target_bucket))
    search_id = stored_df.first().srch_id
    for file in (file for bucket in other_buckets for file in bucket.glob("*.parquet")):
        file.write_text("spoiled by the test, so that opening it would fail")
    late_df = spark.sql(f"SELECT {search_id}L AS srch_id, -1L AS prop_id")
    late_df.write.mode("append").parquet(str(input_dir / "search_test.parquet"))
    searches.stream_search_ranking(spark, str(input_dir), str(output_dir))
    assert other_buckets
    updated_df = spark.read.parquet(str(output_dir / "ranking/changes/batch=1"))
    assert updated_df.count() == stored_df.filter(f"srch_id = {search_id}").count() + 1


def test_upsert_table_reads_only_latest_snapshot_and_later_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MIN_CHANGES_TO_COMPACT", 4)
    table = sinks.UpsertTable(spark, str(tmp_path), "k int, v int", ["k"])
    for batch in range(13):
        table.write(
            create_local_df(
                spark, [(batch % 5, None if batch == 12 else batch)], "k int, v int"
            ),
            batch,
        )
    assert_same_rows(table.read(), [(0, 10), (1, 11), (2, None), (3, 8), (4, 9)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=11",
        "batch=12",
    }
