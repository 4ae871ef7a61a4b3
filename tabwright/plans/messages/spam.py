"""The naive Bayes spam filter, in three variants: on raw text, without stop words, and on normalised text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tabwright.functions.coding import recode
from tabwright.functions.text import normalize_text
from tabwright.models.metrics import binary_metrics
from tabwright.models.naive_bayes import (
    NaiveBayes,
    nb_complete_counts,
    nb_log_likelihoods,
    nb_log_priors,
    nb_model,
    nb_predict,
    nb_token_counts,
    nb_remove_stop_words,
)
from tabwright.operators.reshape import union_all
from tabwright.plans.messages.texts import (
    LABELS,
    filter_labelled,
    parse_message_files,
    split_labelled,
)
from tabwright.runtime import run_concurrently
from tabwright.sources.storage import OutputFolder, checkpoint
from tabwright.sources.tables import load_table

POSITIVE_LABEL = "ham"
VARIANTS = ("raw", "stop_words", "normalised")


def train_spam_filter(messages: DataFrame) -> NaiveBayes:
    """Train a naive Bayes model on the raw text of all labelled messages."""
    train = filter_labelled(messages)
    return nb_model(
        checkpoint(nb_token_counts(train, "text", "label")),
        nb_log_priors(train, "label"),
    )


def _predict_variants(
    train: DataFrame, stop_words: DataFrame, messages: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Classify ``messages`` with each variant, returning ``variant``, ``key``, ``label`` and ``prediction``."""
    spark = train.sparkSession
    raw_text = col("text")
    normalised_text = normalize_text("text")
    log_priors, raw_counts, normalised_counts = run_concurrently(
        spark,
        lambda: nb_log_priors(train, "label"),
        lambda: checkpoint(nb_token_counts(train, raw_text, "label")),
        lambda: checkpoint(nb_token_counts(train, normalised_text, "label")),
    )

    def predict(counts: DataFrame, text: Column) -> DataFrame:
        return nb_predict(
            nb_model(counts, log_priors), messages, text, key, ["label"]
        ).select(*key, "label", "prediction")

    predictions = run_concurrently(
        spark,
        lambda: predict(raw_counts, raw_text),
        lambda: predict(nb_remove_stop_words(raw_counts, stop_words), raw_text),
        lambda: predict(normalised_counts, normalised_text),
    )
    return union_all(dict(zip(VARIANTS, predictions, strict=True)), source="variant")


def _variant_metrics(predictions: DataFrame) -> DataFrame:
    return binary_metrics(
        predictions.filter("prediction IS NOT NULL"),
        "label",
        "prediction",
        POSITIVE_LABEL,
        "variant",
    )


def _model_table(counts: DataFrame, log_priors: dict[str, float]) -> DataFrame:
    return nb_log_likelihoods(checkpoint(counts)).withColumn(
        "log_prior", recode("label", log_priors).cast("double")
    )


def spam_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled messages; return the count, log likelihood and log prior per observed token-label pair."""
    train = filter_labelled(load_table(spark, data_dir, "messages"))
    return _model_table(
        nb_token_counts(train, "text", "label"), nb_log_priors(train, "label")
    )


def spam_completed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without stop words, with Laplace smoothing over the whole vocabulary so that each label has every token."""
    train = filter_labelled(load_table(spark, data_dir, "messages"))
    log_priors = nb_log_priors(train, "label")
    counts = nb_remove_stop_words(
        nb_token_counts(train, "text", "label"),
        load_table(spark, data_dir, "stop_words"),
    )
    return _model_table(nb_complete_counts(counts, log_priors), log_priors)


def spam_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled messages and classify them as ham or spam."""
    messages = load_table(spark, data_dir, "messages")
    model = train_spam_filter(messages)
    null_scores = {
        f"score_{label}": lit(None).cast("double")
        for label in LABELS
        if label not in model.log_priors
    }
    scored = nb_predict(
        model, messages.filter("label IS NULL"), "text", "row_id"
    ).withColumns(null_scores)
    return scored.select("row_id", "score_ham", "score_spam", "prediction")


def spam_filter_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the three variants on one split, classify the held-out messages, and write each variant's metrics."""

    def build_predictions() -> DataFrame:
        messages = split_labelled(load_table(spark, data_dir, "messages"))
        train = messages.filter("split = 'train'")
        test = messages.filter("split = 'test'")
        test_predictions = _predict_variants(
            train, load_table(spark, data_dir, "stop_words"), test, ["row_id"]
        )
        train_rows = train.select(
            explode(lit(list(VARIANTS))).alias("variant"), "row_id", "label"
        )
        combined = union_all(
            {"train": train_rows, "test": test_predictions}, source="split"
        )
        return combined.select("variant", "row_id", "label", "split", "prediction")

    out = OutputFolder(spark, out_dir, "spam_filter_evaluation")
    predictions = out.table("predictions", build_predictions)
    out.table("metrics", lambda: _variant_metrics(predictions))
    return predictions


def spam_filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three variants on all labelled messages, and evaluate them on incoming message files."""
    valid_messages = checkpoint(
        parse_message_files(load_table(spark, data_dir, "message_files"))
    ).filter("status = 'ok'")
    train = filter_labelled(load_table(spark, data_dir, "messages"))
    stop_words = load_table(spark, data_dir, "stop_words")
    return _variant_metrics(
        _predict_variants(train, stop_words, valid_messages, ["file_name", "record_no"])
    )


JOBS = (
    spam_token_model,
    spam_completed_model,
    spam_classify,
    spam_filter_evaluation,
    spam_filter_metrics,
)
