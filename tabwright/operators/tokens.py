"""Filter token arrays against a table of stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, posexplode

from tabwright.functions.expressions import as_column
from tabwright.functions.text import remove_stop_words
from tabwright.operators.joins import align_columns, anti_join

MAX_INLINE_WORDS = 5000


def without_listed_words(
    df: DataFrame, tokens: str, words_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add ``name``: the ``tokens`` not found in column ``word`` of ``words_df``, preserving order and duplicates.

    A small word list is inlined in the expression. A large one is anti-joined against the exploded tokens,
    which are then regrouped by the unique ``key``.
    """
    stop_df = words_df.selectExpr("word AS token").dropna().distinct()
    collected_words = stop_df.limit(MAX_INLINE_WORDS + 1).collect()
    if len(collected_words) <= MAX_INLINE_WORDS:
        return df.withColumn(
            name, remove_stop_words(tokens, [row.token for row in collected_words])
        )
    filtered_df = anti_join(
        df.select(key, posexplode(as_column(tokens)).alias("place", "token")),
        stop_df,
        "token",
    )
    arrays_df = filtered_df.groupBy(key).agg(
        expr("sort_array(collect_list(struct(place, token))).token").alias(name)
    )
    empty_array = F.slice(as_column(tokens), 1, 0)
    return align_columns(df, [arrays_df], key).withColumn(
        name, coalesce(as_column(name), empty_array)
    )
