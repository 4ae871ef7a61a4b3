import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from tabwright.llm.jobs import source_mix
from tabwright.llm.mixing import plan_mix, word_count
from tabwright.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import evaluate, records, rows


def redistribute_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name, weight in weights.items()
            if scale * weight > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_word_count_splits_on_ascii_whitespace(spark):
    assert evaluate(spark, word_count("x"), EDGE_CASE_TEXTS) == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.usefixtures("as_if_large")
def test_schedule_matches_sequential_weighted_fair_queueing(spark):
    rng = random.Random(0)
    counts = {
        "hot": 1500,
        "Z": 30,
        "a": 250,
        "\uff5e": 400,
        "🙂": 60,
        "": 300,
        None: 200,
    }
    data = [
        (source, rng.randrange(40))
        for source, count in counts.items()
        for _ in range(count)
    ] + [("void", 0)]
    docs = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(data)],
        "doc_id long, source string, n long",
    )
    mix = plan_mix(docs.repartition(5), (5, 2, 1), size="n")

    sizes = Counter()
    for source, size in data:
        sizes[source] += size
    targets = dict(rows(mix.targets().select("source", "target")))
    assert targets == pytest.approx(redistribute_targets(sizes))

    epochs_df = docs.filter("n > 0").withColumn("epoch", explode(lit([0, 1, 2])))
    queued_sizes, queue = Counter(), []
    for doc_id, source, size, epoch in rows(
        epochs_df.orderBy("epoch", xxhash64(lit(0), "epoch", "doc_id"))
    ):
        if queued_sizes[source] < targets[source]:
            queued_sizes[source] += size
            queue.append(
                (
                    queued_sizes[source] / targets[source],
                    source is None,
                    source,
                    epoch,
                    doc_id,
                    size,
                )
            )
    cumulative_size, expected = 0, []
    for finish_time, _, source, epoch, doc_id, size in sorted(queue):
        if (cumulative_size := cumulative_size + size) <= sum(sizes.values()):
            expected.append((len(expected), doc_id, source, size, epoch, finish_time))
    assert sorted(rows(mix.schedule())) == expected


def test_named_weights_handle_duplicates_nulls_and_column_name_collisions(spark):
    duplicate = (1, "a", "x y")
    null_id = (None, "a", "x y")
    null_source = (3, None, "x y z")
    data = [
        duplicate,
        duplicate,
        null_id,
        null_source,
        (2, "a", None),
        (4, "b", "x " * 9),
    ]
    schema = "doc_id long, source string, text string, queue int, position int"
    docs = create_local_df(spark, [(*row, 7, 8) for row in data], schema)
    mixed_df = plan_mix(docs, {"a": 2, None: 1}).apply(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:4] for row in rows(mixed_df)) == {
        (*duplicate, 7): 4,
        (*null_id, 7): 2,
        (*null_source, 7): 2,
    }


def test_sampled_source_sizes_are_close_to_targets(spark, medium_dir):
    data = records(medium_dir, "documents")
    docs = {
        doc["doc_id"]: (doc["source"], len(doc["text"].encode().split()))
        for doc in data
    }
    result = source_mix(spark, medium_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert sorted((row.doc_id, (row.source, row.size)) for row in result) == sorted(
        docs.items()
    )
    for row in result:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    targets = redistribute_targets(sizes)
    assert all(row.source_size == sizes[row.source] for row in result)
    assert all(row.target == pytest.approx(targets[row.source]) for row in result)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) < max(
            row.size for row in result if row.source == source
        )
