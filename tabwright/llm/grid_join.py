"""Near-duplicate embedding detection by epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with a cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and orthogonal
projection never increases that distance. Vectors are sorted by their cell in a grid of width epsilon over the
leading principal axes. Two intervals of the sorted sequence are joined by splitting them recursively, pruning
pairs whose bounding boxes are more than epsilon apart. Spark runs the recursion down to blocks of rows, and tasks
continue it within the blocks. Blocks that provably lie entirely within epsilon of each other, as in a large
cluster of near-duplicates, are linked at the block level without comparing their vectors.

The join is exact. The amount of pruning depends on the data: the join is nearly linear if the leading axes spread
the vectors over many cells, and approaches a blocked all-pairs comparison of the group if they are isotropic noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    size,
)

from tabwright.functions.expressions import as_column
from tabwright.llm.batches import limit_batch_bytes, group_sorted_batches
from tabwright.llm.components import connected_components
from tabwright.operators.ordering import with_rank
from tabwright.runtime import from_list_array, to_list_array, shuffle_partitions
from tabwright.sources.storage import Workspace, checkpoint_as_table

# Intervals of at most this many rows are compared with a single matrix multiplication.
LEAF_ROWS = 128
# Each recursion level above the blocks costs two joins, so use a high fan-out to keep the recursion shallow.
FAN_OUT = 16
# Widens epsilon by more than the rounding error of single-precision coordinates.
_EPSILON_TOLERANCE = 1e-5


def _cosine_to_epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold) + _EPSILON_TOLERANCE


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = from_list_array(vectors).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _partial_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    products = np.zeros((width + 1, width + 1))
    for batch in filter(len, batches):
        rows = np.column_stack(
            [_normalize_vectors(batch["vector"]), np.ones(len(batch))]
        )
        products += rows.T @ rows
    yield pa.record_batch(
        {"cell": np.arange(products.size), "product": products.ravel()}
    )


def _principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading principal axes, as columns, of the normalized vectors with the most common dimension."""
    most_common = (
        vectors.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if most_common is None:
        return np.ones((1, 1))
    width = most_common.width
    partial_sums = vectors.filter(size("vector") == width).mapInArrow(
        partial(_partial_moments, width), "cell long, product double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")["product"]
        .to_numpy()
    )
    means = sums.reshape(width + 1, width + 1) / sums[-1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :num_axes].copy()


def _project_onto_axes(axes: np.ndarray) -> Column:
    """Project ``vector`` onto the axes, truncating or zero-padding it to fit, which never increases a distance."""

    @arrow_udf("array<float>")
    def project(vectors: pa.Array) -> pa.Array:
        widths = pc.list_value_length(vectors).to_numpy()
        projected = np.zeros((len(vectors), axes.shape[1]), np.float32)
        for width in np.unique(widths):
            projected[widths == width] = (
                _normalize_vectors(vectors.filter(widths == width))[:, : len(axes)]
                @ axes[:width]
            )
        return to_list_array(projected)

    return project("vector")


def _merge_bounding_boxes(
    boxes: DataFrame, blocks_per_node: int, dims: int
) -> DataFrame:
    """Return the bounding box of each interval of ``blocks_per_node`` consecutive blocks."""
    return boxes.groupBy("scope", expr(f"node DIV {blocks_per_node} AS node")).agg(
        array(*[F.min(col("low")[dim]) for dim in range(dims)]).alias("low"),
        array(*[F.max(col("high")[dim]) for dim in range(dims)]).alias("high"),
    )


def find_candidate_block_pairs(
    boxes: DataFrame, dims: int, epsilon: float
) -> DataFrame:
    """Return block pairs ``host <= guest`` whose boxes ``(scope, node, low, high)`` are at most ``epsilon`` apart."""
    last_block = boxes.agg(F.max("node")).first()[0] or 0
    span = 1
    while span <= last_block:
        span *= FAN_OUT
    gaps = map(
        "greatest(0, host_low[{0}] - guest_high[{0}], guest_low[{0}] - host_high[{0}])".format,
        range(dims),
    )
    is_within_epsilon = expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2
    pairs = boxes.filter("node = 0").selectExpr(
        "scope", "node AS host", "node AS guest"
    )
    while span := span // FAN_OUT:
        level_boxes = _merge_bounding_boxes(boxes, span, dims)
        for side in ("host", "guest"):
            children = explode(
                F.sequence(col(side) * FAN_OUT, (col(side) + 1) * FAN_OUT - 1)
            )
            side_boxes = level_boxes.toDF("scope", side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, children).join(side_boxes, ["scope", side])
        pairs = (
            pairs.filter("host <= guest")
            .filter(is_within_epsilon)
            .select("scope", "host", "guest")
        )
    return pairs


class _Interval:
    """A row range of a block with its bounding box, recursively split in half down to ``LEAF_ROWS``."""

    def __init__(self, coordinates: np.ndarray, start: int, stop: int) -> None:
        self.rows = slice(start, stop)
        self.size = stop - start
        self.low, self.high = coordinates[self.rows].min(axis=0), coordinates[
            self.rows
        ].max(axis=0)
        middle = (start + stop) // 2
        bounds = [(start, middle), (middle, stop)] if self.size > LEAF_ROWS else []
        self.halves = [_Interval(coordinates, *half) for half in bounds]


def _find_candidate_leaf_pairs(
    left: _Interval, right: _Interval, epsilon: float
) -> Iterator[tuple[_Interval, _Interval]]:
    gaps = np.maximum(left.low - right.high, right.low - left.high).clip(0)
    if gaps @ gaps > epsilon**2:
        return
    if not left.halves and not right.halves:
        yield left, right
        return
    if left is right:
        first, second = left.halves
        child_pairs = [(first, first), (first, second), (second, second)]
    elif left.size >= right.size:
        child_pairs = [(half, right) for half in left.halves]
    else:
        child_pairs = [(left, half) for half in right.halves]
    for pair in child_pairs:
        yield from _find_candidate_leaf_pairs(*pair, epsilon)


class _Block:
    """The rows of one block in grid order."""

    def __init__(self, batches: Iterable[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(batches)
        self.ids = rows["id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.units = _normalize_vectors(rows["vector"])
        self.whole = _Interval(from_list_array(rows["coordinates"]), 0, len(rows))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair of indices in the union-find array ``roots``, in place and with full path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _join_blocks(host: _Block, guest: _Block, threshold: float) -> pa.RecordBatch:
    """Return the link count and smallest reachable id of each vector with a link between the two blocks."""
    ids, inverse = np.unique(np.concatenate([host.ids, guest.ids]), return_inverse=True)
    host_idx, guest_idx = np.split(inverse, [len(host.ids)])
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for left, right in _find_candidate_leaf_pairs(
        host.whole, guest.whole, _cosine_to_epsilon(threshold)
    ):
        is_linked = host.units[left.rows] @ guest.units[right.rows].T >= threshold
        if left is right:
            is_linked = np.triu(is_linked, 1)
        if is_linked.any():
            left_idx = host_idx[left.rows]
            right_idx = guest_idx[right.rows]
            np.add.at(link_counts, left_idx, is_linked @ guest.copies[right.rows])
            np.add.at(link_counts, right_idx, host.copies[left.rows] @ is_linked)
            rows, columns = is_linked.nonzero()
            _union_roots(roots, left_idx[rows], right_idx[columns])
    return pa.record_batch(
        {"id": ids, "root": ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _join_block_groups(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, group_batches in group_sorted_batches(batches, "scope", "host"):
        blocks = (
            _Block(block_batches)
            for _, block_batches in group_sorted_batches(group_batches, "guest")
        )
        host = next(blocks)
        yield _join_blocks(host, host, threshold)
        for guest in blocks:
            yield _join_blocks(host, guest, threshold)


def _bounding_ball(rows: pa.Table) -> pa.Table:
    """Return the bounding ball of a block's unit vectors, with their smallest id and count including duplicates."""
    unit_vectors = _normalize_vectors(rows["vector"])
    centre = unit_vectors.mean(axis=0, keepdims=True)
    ball = {
        "centre": to_list_array(centre),
        "radius": [np.linalg.norm(unit_vectors - centre, axis=1).max()],
    }
    block_stats = {
        "root": [pc.min(rows["id"]).as_py()],
        "copies": [pc.sum(rows["copies"]).as_py()],
    }
    return pa.table(
        {"scope": rows["scope"][:1], "guest": rows["guest"][:1]} | ball | block_stats
    )


def _find_fully_linked_block_pairs(
    sequence: DataFrame, pairs: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return the ``pairs`` of distinct blocks where every vector in one provably links to every vector in the other."""
    schema = "scope string, guest long, centre array<double>, radius double, root long, copies long"
    balls = workspace.store(
        sequence.groupBy("scope", "guest").applyInArrow(_bounding_ball, schema)
    )
    for side in ("host", "guest"):
        side_balls = balls.toDF(
            "scope", side, *[f"{side}_{name}" for name in balls.columns[2:]]
        )
        pairs = pairs.join(side_balls, ["scope", side])
    squared_diffs = "zip_with(host_centre, guest_centre, (a, b) -> pow(a - b, 2))"
    max_distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) + host_radius + guest_radius"
    )
    fully_linked = pairs.filter("host < guest").filter(
        max_distance <= _cosine_to_epsilon(threshold) - 2 * _EPSILON_TOLERANCE
    )
    return workspace.store(fully_linked.drop("host_centre", "guest_centre"))


def _links_of_fused(sequence: DataFrame, fused: DataFrame) -> DataFrame:
    """Return per-vector link counts for the fully linked block pairs in ``fused``, plus one edge per pair."""
    host_links = fused.selectExpr(
        "scope", "host AS guest", "host_root AS root", "guest_copies AS links"
    )
    pair_links = host_links.union(
        fused.select("scope", "guest", "guest_root", "host_copies")
    )
    block_links = pair_links.groupBy("scope", "guest", "root").agg(
        F.sum("links").alias("links")
    )
    vector_links = sequence.join(block_links, ["scope", "guest"]).select(
        "id", "root", "links"
    )
    return vector_links.union(fused.selectExpr("guest_root", "host_root", "0L"))


def _grid_join(
    points: DataFrame,
    dims: int,
    threshold: float,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(id, root, links)`` edges connecting linked points; ``links`` sums to each point's link count."""
    epsilon = _cosine_to_epsilon(threshold)
    cells = array(
        *[floor(col("coordinates")[dim] / epsilon).cast("int") for dim in range(dims)]
    )
    ranked = with_rank(points, [cells, "id"], by="scope").withColumn(
        "guest", expr(f"(rank - 1) DIV {block_rows}")
    )
    sequence = workspace.store(ranked)
    point_boxes = sequence.selectExpr(
        "scope", "guest AS node", "coordinates AS low", "coordinates AS high"
    )
    boxes = workspace.store(_merge_bounding_boxes(point_boxes, 1, dims))
    pairs = workspace.store(find_candidate_block_pairs(boxes, dims, epsilon))
    edge_dfs = []
    dense_boxes = boxes.filter(
        expr("array_max(zip_with(high, low, (a, b) -> a - b))") <= epsilon
    )
    if dense_boxes.count() > 1:
        dense_points = sequence.join(
            dense_boxes.selectExpr("scope", "node AS guest"), ["scope", "guest"]
        )
        fully_linked = _find_fully_linked_block_pairs(
            dense_points, pairs, threshold, workspace
        )
        edge_dfs.append(_links_of_fused(sequence, fully_linked))
        pairs = workspace.store(pairs.join(fully_linked, pairs.columns, "left_anti"))
    num_partitions = shuffle_partitions(points.sparkSession)
    partitioned = sequence.join(pairs, ["scope", "guest"]).repartition(
        num_partitions, "scope", "host"
    )
    ordered = partitioned.sortWithinPartitions("scope", "host", "rank")
    edge_dfs.append(
        ordered.mapInArrow(
            partial(_join_block_groups, threshold), "id long, root long, links long"
        )
    )
    return workspace.store(reduce(DataFrame.union, edge_dfs))


def _with_scope_and_content_hash(
    vectors: DataFrame, id_col: str, vector_col: str, within: str | None
) -> DataFrame:
    """Return the rows with a ``scope`` blocking key, a ``usable`` flag and a ``content`` hash for deduplication."""
    vector = as_column(vector_col)
    label = as_column(within).cast("string") if within else lit("")
    scope = concat(size(vector).cast("string"), lit(":"), label)
    rows = vectors.select(
        as_column(id_col).cast("long").alias("id"),
        scope.alias("scope"),
        vector.alias("vector"),
    )
    # Spark orders NaN above all other values, so this detects NaN as well as infinities.
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    has_no_nulls = "size(array_compact(vector)) = size(vector)"
    is_usable = f"id IS NOT NULL AND scope IS NOT NULL AND {has_no_nulls} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    content_hash = (
        "struct(xxhash64(scope, vector) AS high, xxhash64(1, vector, scope) AS low)"
    )
    return rows.selectExpr(
        "*", f"coalesce({is_usable}, false) AS usable", f"{content_hash} AS content"
    )


def embedding_classes(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    grid_dims: int = 12,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates, returning each input row's integer id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and they have the
    same dimension and ``within`` column value. ``n_links`` counts a row's direct links, ``component_id`` is the
    smallest id in its connected component, and ``kept`` marks the row with that id. Exact duplicates are collapsed
    before the join, and links are counted without being materialized. Each task holds two blocks of ``block_rows``
    rows. Neither ``block_rows`` nor ``grid_dims`` affects the result.

    A row has no links and is kept if its id or ``within`` value is null, or its vector is null, empty, all zeros,
    or contains a null or non-finite element. Duplicate rows link to each other. Each id should identify one
    vector; different vectors with the same id have their links combined. Other columns are ignored, and an empty
    input returns no rows.
    """
    limit_batch_bytes(vectors.sparkSession)
    rows = _with_scope_and_content_hash(vectors, id_col, vector_col, within)
    axes = _principal_axes(rows.filter("usable").select("vector"), grid_dims)
    deduplicated = (
        rows.filter("usable")
        .groupBy("content", "scope", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    with Workspace(vectors.sparkSession) as workspace:
        points = workspace.store(
            deduplicated.withColumn("coordinates", _project_onto_axes(axes))
        )
        edges = _grid_join(
            points.drop("content"), axes.shape[1], threshold, block_rows, workspace
        )
        link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
        joined = points.join(link_counts, "id", "left").join(
            connected_components(edges.drop("links"), workspace), "id", "left"
        )
        components_by_content = joined.selectExpr(
            "content",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, id) AS root",
        )
        result = (
            rows.select("id", "content", "usable")
            .join(components_by_content, "content", "left")
            .select(
                col("id").alias(id_col),
                expr("IF(usable, links, 0) AS n_links"),
                expr("IF(usable, root, id) AS component_id"),
                expr("NOT usable OR id = root AS kept"),
            )
        )
        return checkpoint_as_table(result)
