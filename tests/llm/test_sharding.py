import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.best_fit import pack_best_fit, pack_into_bins
from tabwright.llm.jobs import document_shards
from tabwright.llm.sharding import assign_shards, write_shards
from tabwright.runtime import create_local_df
from tests.support import records

SIZES = st.lists(st.integers(1, 12) | st.integers(1, 200), max_size=60)


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def expand_bin_runs(runs):
    return [bin_id for count, bin_id in runs for _ in range(count)]


def reference_best_fit(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_id = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (bin_id == len(free_space))
        free_space[bin_id] -= size
        assignments.append(bin_id)
    return assignments


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(SIZES, st.integers(1, 150))
@settings(deadline=None, database=None)
def test_run_length_packing_matches_per_item_best_fit(sizes, capacity):
    assert expand_bin_runs(
        pack_best_fit(histogram(sizes), capacity)
    ) == reference_best_fit(sizes, capacity)


@given(SIZES, st.integers(1, 8))
@settings(deadline=None, database=None)
def test_packing_never_exceeds_bin_count(sizes, n_bins):
    assignments = expand_bin_runs(pack_into_bins(histogram(sizes), n_bins))
    assert len(assignments) == len(sizes)
    assert set(assignments) <= set(range(n_bins))


def test_packing_scales_with_distinct_sizes_and_bins_not_item_count():
    assert (
        len(
            pack_best_fit(
                [(size, 10**9) for size in range(1000, 0, -1)], capacity=10**11
            )
        )
        < 30_000
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_are_packed_by_best_fit_without_splitting(spark):
    rng = random.Random(0)
    data = [
        (i, "hot" if i % 3 == 0 else str(rng.randrange(400)), rng.randrange(1, 60))
        for i in range(1500)
    ]
    data += [(None, None, None), (7, None, -4), (7, None, -4)]
    schema = "doc_id long, key string, size long, shard string, row string"
    docs = create_local_df(spark, [(*row, "x", "y") for row in data], schema)
    result = assign_shards(docs, "key", "size", capacity=2000).collect()
    assert Counter(row[:4] for row in result) == Counter((*row, "y") for row in data)
    group_sizes = Counter()
    for row in result:
        group_sizes[row.key, row.shard] += max(row.size or 1, 1)
    assert len(group_sizes) == len({key for _, key, _ in data})
    expected = zip(
        sorted(group_sizes.values(), reverse=True),
        reference_best_fit(group_sizes.values(), 2000),
    )
    assert Counter(
        (size, shard) for (_, shard), size in group_sizes.items()
    ) == Counter(expected)
    assert_contiguous_slots(result)


def test_sample_documents_fill_forty_balanced_shards(spark, medium_dir, tmp_path):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in records(medium_dir, "documents")
    }
    assignments_df = document_shards(spark, medium_dir)
    result = assignments_df.collect()
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    for row in result:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) < 1.05 * min(shard_sizes.values())
    assert len({(texts[row.doc_id], row.shard) for row in result}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(result)

    write_shards(
        spark.read.parquet(f"{medium_dir}/documents.parquet"),
        assignments_df,
        str(tmp_path / "shards"),
    )
    written_ids = pq.read_table(tmp_path / "shards" / "shard=39")["doc_id"].to_pylist()
    assert written_ids == [
        row.doc_id
        for row in sorted(result, key=lambda row: row.slot)
        if row.shard == 39
    ]
