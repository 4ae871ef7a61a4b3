"""Reconstruct conversations from event logs and render them as training text with a loss mask.

Uses only built-in Spark expressions and shuffles the log once. A turn is rendered as
``<|im_start|>role\\ntext<|im_end|>\\n``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    length,
    lit,
    rank,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tabwright.functions.expressions import ColumnOrName, as_column
from tabwright.operators.ordering import with_slice

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# These events discard the message's previous content.
_RESET_EVENT_TYPES = ("create", "edit", "regenerate", "delete")

# Keys identifying a conversation, or a slice of a hot one. The log is partitioned by their hash alone: without hot
# keys the slice is a constant, which Spark drops from groupings but not from a partitioning, causing another shuffle.
_SLICE_KEYS = ("unit_hash", "conv_id", "slice")


def escape(text: ColumnOrName) -> Column:
    """Escape ``<|...|>`` special tokens by inserting a backslash between ``<`` and ``|``.

    An existing run of backslashes in that position also gains one, so escaping is reversible. All other text
    is unchanged.
    """
    return regexp_replace(as_column(text), r"<(?=\\*+\|)", r"<\\")


def unescape(text: ColumnOrName) -> Column:
    """Undo ``escape``."""
    return regexp_replace(as_column(text), r"<\\(?=\\*+\|)", "<")


def _compact_events_by_slice(events_df: DataFrame) -> DataFrame:
    """Return the final messages, partitioned by conversation, with hot conversations further split by ``slice``."""
    valid_df = events_df.filter(col("kind").isin(*_RESET_EVENT_TYPES, "delta"))
    log_df = valid_df.select("conv_id", "message", "seq", "kind", "role", "text")
    log_df = with_slice(log_df, "message", by="conv_id")
    log_df = log_df.withColumn("unit_hash", xxhash64("conv_id", "slice")).repartition(
        "unit_hash"
    )
    sort_keys = ["seq", col("kind") == "delta", "kind", "role", "text"]
    event_window = Window.partitionBy(*_SLICE_KEYS, "message").orderBy(*sort_keys)
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = log_df.withColumns(
        {
            "step": row_number().over(event_window),
            "first_copy": rank().over(event_window),
        }
    )
    last_reset = F.max(
        when(col("kind").isin(*_RESET_EVENT_TYPES), col("step")).otherwise(0)
    ).over(full_window)
    deduped_df = ranked_df.filter("step = first_copy").withColumn(
        "live", col("step") >= last_reset
    )
    messages_df = deduped_df.groupBy(*_SLICE_KEYS, "message").agg(
        expr("coalesce(max_by(role, IF(role IS NULL, NULL, step)), '') AS role"),
        expr(
            "array_join(sort_array(collect_list(IF(live, struct(step, text), NULL))).text, '') AS text"
        ),
        expr("bool_or(live AND kind = 'delete') AS deleted"),
    )
    return messages_df.filter("NOT deleted").drop("deleted")


def compact_events(events_df: DataFrame) -> DataFrame:
    """Compact an event log into the final ``(conv_id, message, role, text)`` of each message.

    An event has ``conv_id``, ``message`` (any sortable value that identifies a message and orders it within
    the conversation), ``seq`` (the event order), ``kind``, ``role`` and ``text``. The kinds are:

    - ``create``, ``edit`` and ``regenerate`` overwrite the message's text,
    - ``delta`` appends to it,
    - ``delete`` removes the message, until a later event sets its text again.

    The latest non-null role is used. Null text and a role that is never set become empty strings. Events with
    an unknown or null kind are ignored, and redelivered events are deduplicated. Ties on ``seq`` are ordered
    with deltas last, then by kind, role and text. A null ``conv_id``, ``message`` or ``seq`` is treated as a
    regular value and sorts first. Other columns are ignored, and an empty log returns no rows.
    """
    return _compact_events_by_slice(events_df).drop("unit_hash", "slice")


def format_conversations(
    events_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = 512,
) -> DataFrame:
    """Compact an event log as in ``compact_events`` and render each conversation without truncating text.

    Returns ``conv_id``, ``n_turns``, ``text`` and ``loss_spans``: the zero-based ``start`` and the ``length``, in
    code points, of each message from ``trained_roles``. Texts are escaped and roles percent-encoded, so no message
    can inject a turn.

    To bound row and task size, a conversation that exceeds ``turns_per_row`` or a task's share of the log is
    split into multiple rows with ``complete`` set to false. Concatenating their texts in ``first_message`` order
    gives the full conversation.
    """
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turns_df = _compact_events_by_slice(events_df).withColumns(
        {"header": header, "text": escape("text")}
    )
    turn_window = Window.partitionBy(*_SLICE_KEYS).orderBy("message")
    num_turns = count("*").over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    turns_df = turns_df.withColumns(
        {
            "row": floor((row_number().over(turn_window) - 1) / turns_per_row),
            "complete": col("slice").isNull() & (num_turns <= turns_per_row),
            "length": length("text"),
        }
    )
    running_window = (
        Window.partitionBy(*_SLICE_KEYS, "row")
        .orderBy("message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(length("header") + col("length") + len(TURN_END)).over(
        running_window
    )
    turns_df = turns_df.withColumn(
        "start", (end_offset - len(TURN_END) - col("length")).cast("int")
    )
    rendered_turn = struct(
        "start", concat("header", "text", lit(TURN_END)).alias("turn")
    )
    loss_span = when(col("role").isin(*trained_roles), struct("start", "length"))
    conversations_df = turns_df.groupBy(*_SLICE_KEYS, "row", "complete").agg(
        F.min("message").alias("first_message"),
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(rendered_turn))["turn"], "").alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
    return conversations_df.drop("unit_hash", "slice", "row")


def parse_turns(text: ColumnOrName) -> Column:
    """Parse rendered text into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"), unescape(substr(turn, length(header) + 2)).alias("text")
        )

    return transform(
        array_remove(split(as_column(text), re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_texts(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return an array of the unescaped texts covered by the loss mask ``spans``."""
    text = as_column(text)
    return transform(
        as_column(spans),
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )
