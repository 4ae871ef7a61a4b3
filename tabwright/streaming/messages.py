"""Streaming spam classification, and incremental token counts from labelled messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, explode

from tabwright.functions.coding import recode
from tabwright.functions.text import tokenize
from tabwright.models.naive_bayes import load_naive_bayes, nb_predict, save_naive_bayes
from tabwright.operators.aggregates import group_count
from tabwright.plans.messages.spam import train_spam_filter
from tabwright.plans.messages.texts import LABELS, filter_labelled
from tabwright.runtime import collect_bounded
from tabwright.sources.storage import OutputFolder
from tabwright.sources.tables import load_table, stream_table
from tabwright.streaming.sinks import (
    FILES_PER_BATCH,
    BatchLog,
    UpsertTable,
    run_available_now,
)

# Sentinel token used to count messages in the same table as their tokens. Real tokens are never empty.
_MESSAGE_MARKER = ""


def stream_spam_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify each incoming message once, using a model trained and saved on the first run."""
    out = OutputFolder(spark, out_dir, "stream_spam_filter")
    train_df = load_table(spark, data_dir, "messages")
    model = load_naive_bayes(
        spark,
        out.once(
            "model", lambda path: save_naive_bayes(train_spam_filter(train_df), path)
        ),
    )
    predictions = BatchLog(
        spark, out.path("predictions"), "row_id bigint, prediction string, score double"
    )
    messages = stream_table(spark, data_dir, "messages", files_per_batch).select(
        "row_id", "text"
    )
    return run_available_now(
        messages,
        predictions,
        out.path("progress"),
        lambda df: nb_predict(model, df, "text", "row_id"),
    )


def stream_spam_token_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the spam model's token and message counts as labelled messages arrive."""
    out = OutputFolder(spark, out_dir, "stream_spam_token_counts")
    keys = ["label", "token"]
    messages = filter_labelled(
        stream_table(spark, data_dir, "messages", files_per_batch)
    )
    tokens = messages.select(
        "label", explode(array_append(tokenize("text"), _MESSAGE_MARKER)).alias("token")
    )
    updates = group_count(tokens, keys, name="n_occurrences")
    counts = run_available_now(
        updates,
        UpsertTable(spark, out.path("counts"), updates.schema, keys),
        out.path("progress"),
    )
    is_marker = col("token") == _MESSAGE_MARKER
    messages_per_label = dict(
        collect_bounded(counts.filter(is_marker).drop("token"), len(LABELS), "labels")
    )
    return counts.filter(~is_marker).withColumn(
        "label_messages", recode("label", messages_per_label).cast("bigint")
    )


JOBS = (stream_spam_filter, stream_spam_token_counts)
