"""Cluster near-duplicate texts using ProbMinHash signatures, LSH banding and exact verification.

Texts whose signatures match in a band share a bucket and become candidates. A bucket can hold a third
of the corpus, so candidate pairs are never materialized. The texts are co-located instead:

1. Exact duplicates are collapsed, and the smallest id in each bucket becomes its leader.
2. Candidates are sorted by their smallest leader, which makes similar texts adjacent, and split into blocks
   of bounded size. A task verifies the texts assigned to a block (residents) against each other and against
   their bucket leaders. This resolves a cluster of near-identical texts of any size while shuffling each text once.
3. If a bucket still spans multiple classes and blocks, members outside its largest class are replicated to its
   other blocks (as visitors). Heavily skewed buckets, such as those caused by shared boilerplate, are first
   pruned of members that have too many unique shingles to reach the threshold with any other text.

After that, every candidate pair has been verified, ruled out by a bound, or is already in the same class.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    octet_length,
    struct,
    xxhash64,
)

from tabwright.functions.expressions import as_column
from tabwright.llm.batches import limit_batch_bytes, readable_text, group_sorted_batches
from tabwright.llm.components import connected_components
from tabwright.llm.probminhash import (
    ShingleBag,
    ShingleBagBatch,
    band_keys,
    shingle,
    signatures,
    similarity,
    similarity_upper_bounds,
)
from tabwright.operators.ordering import with_window_columns
from tabwright.runtime import to_list_array, shuffle_partitions
from tabwright.sources.storage import Workspace, checkpoint_as_table

# Per-row overhead added to the text size when sizing blocks. It limits blocks of short texts to about a thousand
# rows, since members of the same bucket are compared pairwise.
_ROW_BYTES = 4096
# When a bucket spans more blocks than this, counting its members' shingles is cheaper than replicating the members.
CROWDED_BLOCKS = 16
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is 6 in 100,000 for a pair exactly at the threshold, and below one
    in a million at 0.85. ``block_bytes`` only controls partitioning; results do not depend on it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    block_bytes: int = 4 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum matching registers for a pair to be verified: six standard deviations below the threshold."""
        expected = self.registers * self.threshold
        return expected - 6 * math.sqrt(expected * (1 - self.threshold))

    def sketch(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[ShingleBagBatch, np.ndarray]:
        """Compute the shingle bags and signatures of one or more texts."""
        bags = shingle(texts.to_pylist(), self.shingle_words)
        return bags, signatures(bags, self.registers)


def _sketch_batches(
    settings: MinHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        bags, sigs = settings.sketch(batch["text"])
        content_hashes = [
            xxhash.xxh3_128_digest(b"".join(bags[index])) for index in range(len(bags))
        ]
        columns = {
            "content": content_hashes,
            "buckets": to_list_array(band_keys(sigs, settings.bands)),
        }
        yield pa.record_batch({"id": batch["id"], "bytes": batch["bytes"], **columns})


class _CandidateBlock:
    """The resident texts of one block, each labelled with the smallest id known to be in its class."""

    def __init__(self, residents: pa.Table, settings: MinHashSettings) -> None:
        self.settings = settings
        self.ids = residents["id"].to_numpy()
        self.roots = residents["root"].to_numpy().copy()
        self.bags, self.signatures = settings.sketch(residents["text"])
        self.buckets = residents["buckets"].to_pylist()
        members = defaultdict(list)
        for index, buckets in enumerate(self.buckets):
            for bucket in buckets:
                members[bucket].append(index)
        self.members = {
            bucket: np.array(indices) for bucket, indices in members.items()
        }

    def _candidates(
        self, root: int, signature: np.ndarray, buckets: list[int], stop: int
    ) -> np.ndarray:
        """Return indices of residents in other classes that share a bucket with a text, best signature match first."""
        shares_bucket = np.zeros(len(self.ids), bool)
        for bucket in self.members.keys() & buckets:
            shares_bucket[self.members[bucket]] = True
        indices = np.flatnonzero(shares_bucket[:stop] & (self.roots[:stop] != root))
        match_counts = np.count_nonzero(self.signatures[indices] == signature, axis=1)
        num_candidates = np.count_nonzero(match_counts >= self.settings.least_agreement)
        return indices[np.argsort(-match_counts, kind="stable")[:num_candidates]]

    def _link(
        self, root: int, bag: ShingleBag, candidates: np.ndarray
    ) -> list[tuple[int, int]]:
        """Merge a text's class with each class that has a similar candidate, and return the merged label pairs."""
        edges = []
        chunk_size = 1
        threshold = self.settings.threshold - _ROUNDING_TOLERANCE
        while len(candidates):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            for index in chunk[
                similarity_upper_bounds(bag, self.bags, chunk) >= threshold
            ]:
                other_root = int(self.roots[index])
                if (
                    other_root != root
                    and similarity(bag, self.bags[index]) >= threshold
                ):
                    edges.append((root, other_root))
                    self.roots[self.roots == max(root, other_root)] = min(
                        root, other_root
                    )
                    root = min(root, other_root)
            candidates = candidates[self.roots[candidates] != root]
            chunk_size = 8 * chunk_size
        return edges

    def link_residents(self) -> None:
        for index, buckets in enumerate(self.buckets):
            root = int(self.roots[index])
            self._link(
                root,
                self.bags[index],
                self._candidates(root, self.signatures[index], buckets, index),
            )

    def link_visitors(self, visitors: pa.RecordBatch) -> pa.RecordBatch:
        bags, sigs = self.settings.sketch(visitors["text"])
        edges = []
        for index, (root, buckets) in enumerate(
            zip(visitors["root"].to_pylist(), visitors["buckets"].to_pylist())
        ):
            edges += self._link(
                root,
                bags[index],
                self._candidates(root, sigs[index], buckets, len(self.ids)),
            )
        ids, roots = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.record_batch(
            {"id": ids, "root": roots, "class_size": pa.nulls(len(ids), pa.int64())}
        )

    def classes(self) -> pa.RecordBatch:
        _, codes, sizes = np.unique(self.roots, return_inverse=True, return_counts=True)
        return pa.record_batch(
            {"id": self.ids, "root": self.roots, "class_size": sizes[codes]}
        )


def _verify_blocks(
    settings: MinHashSettings, among_residents: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, block_batches in group_sorted_batches(batches, "block"):
        groups = group_sorted_batches(block_batches, "visitor")
        block = _CandidateBlock(pa.Table.from_batches(next(groups)[1]), settings)
        if among_residents:
            block.link_residents()
        for _, visitor_batches in groups:
            yield from map(block.link_visitors, visitor_batches)
        yield block.classes()


def _verify_candidates(
    assignments: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    among_residents: bool,
) -> DataFrame:
    """Return ``(id, root)`` edges. Each resident gets one with its block-local ``class_size``; visitors are streamed."""
    assigned_texts = assignments.join(texts, "id").select(
        "block", "visitor", "id", "root", "buckets", "text"
    )
    blocks = assigned_texts.repartition(
        shuffle_partitions(assignments.sparkSession), "block"
    )
    return blocks.sortWithinPartitions("block", "visitor", "id").mapInArrow(
        partial(_verify_blocks, settings, among_residents),
        "id long, root long, class_size long",
    )


def _assign_candidate_blocks(
    unique_sketches: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Assign a ``block`` to each text that shares a bucket. ``followed`` lists the ``buckets`` it does not lead."""
    members = unique_sketches.select("id", "bytes", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = workspace.store(buckets.filter("size > 1").drop("size"))
    candidates = (
        members.join(shared_buckets, "bucket")
        .groupBy("id")
        .agg(
            expr(f"CAST(max(bytes) AS BIGINT) + {_ROW_BYTES} AS bytes"),
            expr("collect_list(bucket) AS buckets"),
            expr("collect_list(IF(id != leader, bucket, NULL)) AS followed"),
            expr("collect_set(leader) AS leaders"),
            expr("min(leader) AS home"),
        )
    )
    ordered = with_window_columns(
        workspace.store(candidates), ["home", "id"], sums={"end": "bytes"}
    )
    block = expr(f"(end - bytes) DIV {settings.block_bytes} AS block")
    return workspace.store(
        ordered.select("id", "buckets", "followed", "leaders", block)
    )


def _replicate_leaders_to_blocks(candidate_blocks: DataFrame) -> DataFrame:
    """Assign each candidate to its own block and replicate each leader to its followers' blocks."""
    residents = candidate_blocks.selectExpr("id", "block", "false AS visitor")
    replicas = candidate_blocks.selectExpr(
        "explode(leaders) AS id", "block", "true AS visitor"
    )
    assignments = (
        residents.union(replicas)
        .groupBy("id", "block")
        .agg(F.min("visitor").alias("visitor"))
    )
    return assignments.withColumn("root", col("id"))


def _find_unresolved_members(
    candidate_blocks: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return followers in buckets spanning multiple classes and blocks. ``stray`` flags those outside the largest class."""
    classes = candidate_blocks.join(links.filter("class_size IS NOT NULL"), "id")
    members = classes.selectExpr(
        "explode(followed) AS bucket", "id", "block", "root", "class_size"
    )
    buckets = members.groupBy("bucket").agg(
        expr("max_by(root, class_size) AS largest"),
        expr("min(root) != max(root) AND min(block) != max(block) AS unsettled"),
        expr(f"approx_count_distinct(block, 0.2) > {CROWDED_BLOCKS} AS crowded"),
    )
    unresolved = members.join(workspace.store(buckets.filter("unsettled")), "bucket")
    return workspace.store(
        unresolved.selectExpr(
            "bucket", "id", "block", "root", "root != largest AS stray", "crowded"
        )
    )


def _shingle_shares(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        bags = shingle(batch["text"].to_pylist(), width)
        row_indices = np.repeat(np.arange(len(bags)), np.diff(bags.offsets))
        shares = (
            bags.weights / np.add.reduceat(bags.weights, bags.offsets[:-1])[row_indices]
        )
        id_columns = {name: batch[name].take(row_indices) for name in ("id", "root")}
        yield pa.record_batch(
            id_columns | {"key": bags.keys.view(np.int64), "share": shares}
        )


def _prune_unmatchable_members(
    members: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    workspace: Workspace,
) -> DataFrame:
    """Drop members of skewed (``crowded``) buckets that provably cannot match another class in the bucket.

    A text's ``reach`` is the fraction of its weight on shingles that also occur in another class. Two texts with
    ``reach`` values a and b have a similarity of at most 1 / (1 / a + 1 / b - 1).
    """
    skewed_members = members.filter("crowded")
    if skewed_members.isEmpty():
        return members
    member_texts = (
        skewed_members.select("id", "root").distinct().join(texts.drop("buckets"), "id")
    )
    compute_shares = partial(_shingle_shares, settings.shingle_words)
    shingles = workspace.store(
        member_texts.mapInArrow(
            compute_shares, "id long, root long, key long, share double"
        )
    )
    shared_shingles = (
        shingles.groupBy("key")
        .agg(expr("min(root) != max(root) AS common"))
        .filter("common")
    )
    overlaps = (
        shingles.join(workspace.store(shared_shingles), "key")
        .groupBy("id")
        .agg(F.sum("share").alias("reach"))
    )
    scored = workspace.store(skewed_members.join(overlaps, "id"))
    max_overlaps = scored.groupBy("bucket").agg(
        expr("max(reach) AS of_all"), expr("max(IF(stray, reach, 0)) AS of_strays")
    )
    other_overlap = "IF(stray, of_all, of_strays)"
    upper_bound = expr(
        f"reach * {other_overlap} / (reach + {other_overlap} - reach * {other_overlap})"
    )
    matchable = scored.join(workspace.store(max_overlaps), "bucket").filter(
        upper_bound >= settings.threshold - math.sqrt(_ROUNDING_TOLERANCE)
    )
    return members.filter("NOT crowded").union(
        workspace.store(matchable.select(*members.columns))
    )


def _stray_seats(members: DataFrame) -> DataFrame:
    """Assign unresolved members to their own blocks and replicate ``stray`` rows to the blocks left to compare."""
    target_blocks = members.groupBy("bucket", col("block").alias("host")).agg(
        F.min("stray").alias("only_strays")
    )
    replicas = (
        members.filter("stray")
        .join(target_blocks, "bucket")
        .filter("host < block OR host > block AND NOT only_strays")
    )
    residents = members.selectExpr("id", "root", "block", "false AS visitor")
    return residents.union(replicas.selectExpr("id", "root", "host", "true")).distinct()


def _find_duplicate_edges(
    unique_sketches: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return edges with the same connected components as the graph of verified candidate pairs."""
    candidate_blocks = _assign_candidate_blocks(unique_sketches, settings, workspace)
    candidates = workspace.store(
        candidate_blocks.select("id", "buckets").join(texts, "id")
    )
    links = workspace.store(
        _verify_candidates(
            _replicate_leaders_to_blocks(candidate_blocks),
            candidates,
            settings,
            among_residents=True,
        )
    )
    unresolved = _prune_unmatchable_members(
        _find_unresolved_members(candidate_blocks, links, workspace),
        candidates,
        settings,
        workspace,
    )
    if not unresolved.isEmpty():
        links = links.union(
            _verify_candidates(
                _stray_seats(unresolved), candidates, settings, among_residents=False
            )
        )
    return links.select("id", "root")


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Return one row per input row with its integer id, ``class_id`` (the smallest id in its class) and ``kept``.

    Two texts are linked if the probability Jaccard similarity of their shingle counts meets the threshold,
    and each class is a connected component of those links. Case and the amount of whitespace are ignored.

    Null, empty and blank texts are duplicates of each other. A text shorter than a shingle only matches texts with
    the same words. Long texts are not truncated. Duplicate rows get the same result, and if an id has multiple
    texts, links from any of them may apply to it. Rows with a null id are not compared: they have no class and are
    kept. Other columns are ignored, and empty input returns no rows.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        as_column(id_col).cast("long").alias("id"),
        readable_text(text_col).alias("text"),
    )
    sketched = texts.withColumn("bytes", octet_length("text")).mapInArrow(
        partial(_sketch_batches, settings),
        "id long, bytes int, content binary, buckets array<long>",
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(sketched)
        by_content = sketches.filter("id IS NOT NULL").groupBy("content")
        unique_sketches = workspace.store(
            by_content.agg(
                *[F.min(name).alias(name) for name in ("id", "bytes", "buckets")]
            )
        )
        components = connected_components(
            _find_duplicate_edges(unique_sketches, texts, settings, workspace),
            workspace,
        )
        classes = unique_sketches.join(components, "id", "left").selectExpr(
            "content", "coalesce(component, id) AS class"
        )
        result = sketches.join(classes, "content", "left").select(
            col("id").alias(id_col),
            expr("IF(id IS NULL, NULL, class) AS class_id"),
            expr("id IS NULL OR id = class AS kept"),
        )
        return checkpoint_as_table(result)


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each class from ``near_duplicate_classes``.

    All columns are preserved. Rows that share an id are reduced to one, and all rows with a null id are kept.
    """
    doc_id = as_column(id_col)
    canonical_ids = (
        near_duplicate_classes(docs, id_col, text_col, settings)
        .filter("kept")
        .select(doc_id.alias("id"))
    )
    rows = docs.select(doc_id.cast("long").alias("id"), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(xxhash64(col("row")[text_col]))
    )
    deduplicated = (
        rows.filter("id IS NOT NULL").withColumn("copy", row_number).filter("copy = 1")
    )
    return (
        deduplicated.join(canonical_ids, "id", "left_semi")
        .select("row.*")
        .union(docs.filter(doc_id.isNull()))
    )
