"""Multinomial naive Bayes for text.

The vocabulary grows with the corpus, so the model is stored as a table: training counts occurrences by
label and token, and scoring joins on the token. Only per-label aggregates are collected to the driver.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    log,
    struct,
    when,
)

from tabwright.functions.coding import label_by_rules, recode
from tabwright.functions.expressions import ColumnOrName, Names, as_column, as_list
from tabwright.functions.text import tokenize
from tabwright.operators.aggregates import group_count
from tabwright.operators.joins import anti_join, left_join
from tabwright.runtime import collect_bounded, create_local_df
from tabwright.sources.storage import (
    checkpoint_as_table,
    is_committed,
    write_atomically,
)

MAX_LABELS = 100

# Scores within this relative tolerance are tied, so floating-point summation order cannot change a prediction.
_TIE_TOLERANCE = 1e-13

_PRIORS_SCHEMA = "label string, log_prior double"
_VOCABULARY_SCHEMA = "token string, log_likelihoods array<double>"


def nb_log_priors(df: DataFrame, label: str) -> dict[str, float]:
    """Return the log of each label's share of the labelled documents, sorted by label."""
    counts = dict(sorted(collect_bounded(group_count(df, label), MAX_LABELS, "labels")))
    return {
        name: math.log(count / sum(counts.values())) for name, count in counts.items()
    }


def nb_token_counts(df: DataFrame, text: ColumnOrName, label: str) -> DataFrame:
    """Return ``n_occurrences`` for each observed ``label`` and ``token`` pair."""
    tokens = df.select(
        as_column(label).alias("label"), explode(tokenize(text)).alias("token")
    )
    return group_count(tokens, ["label", "token"], name="n_occurrences")


def nb_remove_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove the stop words in column ``word`` from the vocabulary, so scoring also ignores them."""
    return anti_join(counts, stop_words.selectExpr("word AS token"), "token")


def nb_complete_counts(counts: DataFrame, labels: Collection[str]) -> DataFrame:
    """Add a zero count for every unobserved pair of label and vocabulary token."""
    if not labels:
        return counts
    per_label = [
        struct(
            lit(label).alias("label"),
            F.sum(when(col("label") == label, col("n_occurrences")).otherwise(0)).alias(
                "n_occurrences"
            ),
        )
        for label in labels
    ]
    zero_filled = (
        counts.groupBy("token")
        .agg(array(*per_label).alias("labels"))
        .select("token", inline("labels"))
    )
    return zero_filled.select(*counts.columns)


def nb_log_likelihoods(counts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add ``log_likelihood``, the log of each count's share of its label's total after additive ``smoothing``."""
    smoothed = col("n_occurrences") + smoothing
    totals = dict(
        collect_bounded(
            counts.groupBy("label").agg(F.sum(smoothed)), MAX_LABELS, "labels"
        )
    )
    return counts.withColumn("log_likelihood", log(smoothed / recode("label", totals)))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: ``log_priors`` by label, and a table of ``log_likelihoods`` per ``token`` in the same order."""

    log_priors: dict[str, float]
    vocabulary: DataFrame


def nb_model(
    counts: DataFrame, log_priors: dict[str, float], smoothing: float = 1.0
) -> NaiveBayes:
    """Build a model from token counts. Missing label and token pairs get likelihood ``1 / vocabulary size``."""
    vocab_size = counts.select("token").distinct().count()
    fallback = lit(-math.log(max(vocab_size, 1)))
    per_label = [
        coalesce(F.max(when(col("label") == label, col("log_likelihood"))), fallback)
        for label in log_priors
    ]
    likelihoods = array(*per_label).cast("array<double>").alias("log_likelihoods")
    vocabulary = nb_log_likelihoods(counts, smoothing).groupBy("token").agg(likelihoods)
    return NaiveBayes(log_priors, checkpoint_as_table(vocabulary))


def nb_predict(
    model: NaiveBayes,
    df: DataFrame,
    text: ColumnOrName,
    key: Names,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each ``score_<label>``, the highest ``score`` and its label as ``prediction`` for each unique ``key``.

    Out-of-vocabulary tokens are ignored, and ties go to the lowest label. Columns in ``keep`` are passed through.
    """
    columns = [*as_list(key), *keep]
    tokens = df.select(*columns, explode_outer(tokenize(text)).alias("token"))
    score_cols = {label: f"score_{label}" for label in model.log_priors}
    score_exprs = [
        (expr(f"coalesce(sum(log_likelihoods[{index}]), 0)") + prior).alias(
            score_cols[label]
        )
        for index, (label, prior) in enumerate(model.log_priors.items())
    ]
    if not score_exprs:
        return df.select(
            *columns, expr("double(NULL) AS score"), expr("string(NULL) AS prediction")
        )
    scored = (
        left_join(tokens, model.vocabulary, "token", row_key=key)
        .groupBy(*columns)
        .agg(*score_exprs)
    )
    tie_threshold = col("score") * (1 + _TIE_TOLERANCE)
    prediction = label_by_rules(
        [
            (as_column(name) >= tie_threshold, label)
            for label, name in score_cols.items()
        ],
        None,
    )
    max_score = array_max(array(*map(as_column, score_cols.values())))
    return scored.withColumn("score", max_score).withColumn("prediction", prediction)


def save_naive_bayes(model: NaiveBayes, path: str) -> None:
    """Write the priors and the vocabulary as Parquet tables in one atomic commit."""
    spark = model.vocabulary.sparkSession

    def write_tables(output_dir: str) -> None:
        priors = create_local_df(spark, model.log_priors.items(), _PRIORS_SCHEMA)
        priors.write.parquet(posixpath.join(output_dir, "priors"))
        model.vocabulary.write.parquet(posixpath.join(output_dir, "vocabulary"))

    write_atomically(spark, path, write_tables)


def load_naive_bayes(spark: SparkSession, path: str) -> NaiveBayes:
    """Load a model saved by ``save_naive_bayes``. Raise ``FileNotFoundError`` if the write was not committed."""
    if not is_committed(spark, path):
        raise FileNotFoundError(f"no completely written model at {path}")
    priors = spark.read.schema(_PRIORS_SCHEMA).parquet(posixpath.join(path, "priors"))
    vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
        posixpath.join(path, "vocabulary")
    )
    return NaiveBayes(
        dict(sorted(collect_bounded(priors, MAX_LABELS, "labels"))), vocabulary
    )
