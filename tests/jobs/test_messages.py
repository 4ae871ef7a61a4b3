import math
from collections import Counter

import pytest

from tabwright.plans.messages import spam, texts
from tabwright.sources.ingest import QUARANTINE, read_ingested
from tests.brute_force import fit_naive_bayes, parse_message_records, normalised
from tests.support import assert_same_rows, local, records


@pytest.fixture
def variants(data_dir):
    stop_words = {row["word"] for row in records(data_dir, "stop_words")}
    return {
        "raw": lambda text: (text or "").split(),
        "stop_words": lambda text: [
            token for token in (text or "").split() if token not in stop_words
        ],
        "normalised": lambda text: normalised(text or "").split(),
    }


@pytest.fixture
def labelled(data_dir):
    return [
        row for row in records(data_dir, "messages") if row["label"] in ("ham", "spam")
    ]


def metrics_row(variant, label_prediction_pairs):
    counts = Counter(label_prediction_pairs)
    tp, tn, fp, fn = (
        counts[pair]
        for pair in [("ham", "ham"), ("spam", "spam"), ("spam", "ham"), ("ham", "spam")]
    )
    metrics = (
        (tp + tn) / counts.total(),
        tp / (tp + fn),
        tp / (tp + fp),
        2 * tp / (2 * tp + fp + fn),
    )
    return variant, tp, tn, fp, fn, *metrics


def test_ingest_matches_python_csv_reader(spark, data_dir, tmp_path):
    expected = parse_message_records(records(data_dir, "message_files"))
    assert_same_rows(texts.message_csv_ingest(spark, data_dir, str(tmp_path)), expected)
    quarantined_df = read_ingested(spark, str(tmp_path / "messages"), QUARANTINE).drop(
        "load"
    )
    assert_same_rows(
        quarantined_df, [record for record in expected if record[-1] != "ok"]
    )


def test_holdout_split_has_exact_size_and_is_uniform(spark, data_dir, labelled):
    result = local(texts.message_holdout_split(spark, data_dir), "row_id")
    is_test = result["split"] == "test"
    assert result["label"].to_dict() == {
        row["row_id"]: row["label"] for row in labelled
    }
    assert is_test.sum() == math.ceil(33 * len(labelled) / 100)
    quartiles = [4 * i // len(result) for i in range(len(result))]
    for _, group in [*is_test.groupby(result["label"]), *is_test.groupby(quartiles)]:
        assert abs(group.mean() - 0.33) <= 2.5 / math.sqrt(len(group))


def test_evaluation_matches_reference_naive_bayes(
    spark, data_dir, labelled, variants, tmp_path
):
    result = local(
        spam.spam_filter_evaluation(spark, data_dir, str(tmp_path)), "variant", "row_id"
    )
    splits = result.loc["raw", "split"]
    expected_metrics = []
    assert (splits == "test").sum() == math.ceil(33 * len(labelled) / 100)
    train, test = (
        [row for row in labelled if splits[row["row_id"]] == split]
        for split in ("train", "test")
    )
    for variant, tokenize in variants.items():
        classify = fit_naive_bayes(
            (row["label"], tokenize(row["text"])) for row in train
        )
        expected = {row["row_id"]: classify(tokenize(row["text"])) for row in test}
        assert (
            result.loc[variant, "prediction"].to_dict()
            == {row["row_id"]: None for row in train} | expected
        )
        expected_metrics.append(
            metrics_row(
                variant, [(row["label"], expected[row["row_id"]]) for row in test]
            )
        )
    assert_same_rows(spark.read.parquet(str(tmp_path / "metrics")), expected_metrics)


def test_metrics_on_ingested_files(spark, data_dir, labelled, variants):
    valid_messages = [
        record[2:4]
        for record in parse_message_records(records(data_dir, "message_files"))
        if record[-1] == "ok"
    ]
    expected = []
    for variant, tokenize in variants.items():
        classify = fit_naive_bayes(
            (row["label"], tokenize(row["text"])) for row in labelled
        )
        expected.append(
            metrics_row(
                variant,
                [(label, classify(tokenize(text))) for label, text in valid_messages],
            )
        )
    assert_same_rows(spam.spam_filter_metrics(spark, data_dir), expected)
