"""Nearest neighbours by Euclidean distance, without comparing all pairs.

Reference rows are shuffled into the cells of a spatial partition. A query first probes its home cell (the
one containing it) to get a radius guaranteed to cover its neighbours, then probes only the cells within
that radius. Their candidates are sent to the home cell, so the neighbours in that cell, usually the
majority, are never shuffled. Query vectors are deduplicated, and among duplicate reference vectors only
those with the lowest keys can be neighbours, so a heavily repeated vector does not skew the search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    xxhash64,
)

from tabwright.functions.expressions import as_column, double_array, quoted
from tabwright.models.space_partition import SpacePartition
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import with_rank
from tabwright.operators.reshape import drop_null_rows
from tabwright.runtime import from_list_array, to_list_array, shuffle_partitions
from tabwright.sources.storage import checkpoint

# Larger cells need fewer probes. Half a block leaves headroom for cells that exceed their sampled size estimate.
CELL_ROWS = 4096
# With a fixed number of probes, smaller cells give better recall for the same cost.
PROBED_CELL_ROWS = 256
SAMPLES_PER_CELL = 16
LEVELS_PER_PASS = 10

# A cell with more reference rows than this is split into blocks, and a query probes all of them.
BLOCK_ROWS = 8192

# Maximum number of blocks whose candidates are merged for a query before they are pruned again.
GATHER_FAN_IN = 256

_QUERIES_PER_BATCH = 256
# Large blocks use smaller query batches, which limits the distance matrix to about this many entries.
_PAIRS_PER_BATCH = 2**18

# A conservative bound on the relative rounding error of a squared distance computed from dot products.
_ROUNDING_TOLERANCE = 1e-12

_CANDIDATES_TYPE = "array<struct<distance:double,id:bigint,label:bigint,fold:bigint>>"
_PROBE_SCHEMA = "block bigint, home bigint, vector array<double>, radius double"
_BLOCK_RESULT_SCHEMA = (
    f"block bigint, home bigint, vector array<double>, found {_CANDIDATES_TYPE}"
)
_QUERY_RESULT_SCHEMA = (
    f"vector array<double>, found_away {_CANDIDATES_TYPE}, found {_CANDIDATES_TYPE}"
)


def _block_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Yield ``(reference rows, query batch)`` pairs. Each block's reference rows must precede its queries."""
    current_block, reference_batches = None, []
    for batch in batches:
        run_keys = 2 * batch["block"].to_numpy() + batch["id"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(run_keys)) + 1, len(run_keys)]
        ):
            block, is_query = divmod(run_keys[start], 2)
            if block != current_block:
                current_block, reference_batches = block, []
            if not is_query:
                reference_batches.append(batch[start:stop])
                continue
            references = pa.Table.from_batches(reference_batches).combine_chunks()
            batch_size = min(
                _QUERIES_PER_BATCH, math.ceil(_PAIRS_PER_BATCH / len(references))
            )
            for offset in range(start, stop, batch_size):
                yield references, batch[offset : min(offset + batch_size, stop)]


def _squared_distance_bound(
    queries: np.ndarray, known: np.ndarray, sign: int
) -> np.ndarray:
    """Compute upper (``sign=1``) or lower (``sign=-1``) bounds on all squared distances with one matrix product."""
    queries, known = queries - known[0], known - known[0]
    query_sq_norms, ref_sq_norms = (
        np.einsum("ij,ij->i", x, x) * (1 + sign * _ROUNDING_TOLERANCE)
        for x in (queries, known)
    )
    bound = -2 * queries @ known.T
    bound += query_sq_norms[:, None]
    bound += ref_sq_norms
    bound[~np.isfinite(bound)] = sign * np.inf
    return bound


@dataclass(frozen=True)
class _NeighbourSearch:
    """Executor-side search logic. Model m uses the rows outside fold m, and each model needs its own ``k`` neighbours.

    ``lanes`` is the replication factor: each replica holds all reference rows and handles a share of the queries.
    """

    k: int
    n_models: int
    probes: int | None
    partition: SpacePartition
    blocks_per_cell: np.ndarray
    lanes: int

    def _block(
        self, cell: np.ndarray, part: np.ndarray, replica: np.ndarray | int
    ) -> np.ndarray:
        return (
            (np.cumsum(self.blocks_per_cell) - self.blocks_per_cell)[cell] + part
        ) * self.lanes + replica

    def home_block(
        self, vector: pa.Array, salt: pa.Array, replica: pa.Array
    ) -> pa.Array:
        """Assign each row to one of the blocks of its cell, selected by ``salt``."""
        cell = self.partition.cell_of(from_list_array(vector))
        return pa.array(
            self._block(
                cell, salt.to_numpy() % self.blocks_per_cell[cell], replica.to_numpy()
            )
        )

    def plan_visits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each query's squared radius from its home block and emit a probe for every other block in range."""
        for references, queries in _block_batches(batches):
            points = from_list_array(queries["vector"])
            home = queries["block"][0].as_py()
            radii = self._radii(references, points)
            with np.errstate(over="ignore", invalid="ignore"):
                query, cell = self.partition.cells_near(points, radii, self.probes)
            block_counts = self.blocks_per_cell[cell]
            part = np.arange(block_counts.sum()) - np.repeat(
                np.cumsum(block_counts) - block_counts, block_counts
            )
            query = np.repeat(query, block_counts)
            block = self._block(np.repeat(cell, block_counts), part, home % self.lanes)
            query = query[block != home]
            block = block[block != home]
            probe_cols = {
                "block": block,
                "home": np.full(len(block), home),
                "vector": to_list_array(points[query]),
            }
            yield pa.record_batch(probe_cols | {"radius": radii[query]})

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each probe with the candidates within its radius, dropping probes that have none."""
        for references, queries in _block_batches(batches):
            candidates = self._candidates(
                references,
                from_list_array(queries["vector"]),
                queries["radius"].to_numpy(),
            )
            results = queries.select(["block", "home", "vector"]).append_column(
                "found", candidates
            )
            yield results.filter(candidates.value_lengths().to_numpy() > 0)

    def find_at_home(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query with the candidates from its home block (``found``) and other blocks (``found_away``)."""
        for references, queries in _block_batches(batches):
            points = from_list_array(queries["vector"])
            candidates = self._candidates(
                references, points, self._radii(references, points)
            )
            yield queries.select(["vector", "found_away"]).append_column(
                "found", candidates
            )

    def _radii(self, known: pa.Table, points: np.ndarray) -> np.ndarray:
        """Return a squared radius per point that covers ``k`` of the reference rows for every model."""
        ref_vectors = from_list_array(known["vector"])
        folds = known["fold"].to_numpy()
        fold_bounds = {
            fold: self._lowest(points, ref_vectors[folds == fold])
            for fold in np.unique(folds)
        }
        radii = np.zeros(len(points))
        padding = np.full((len(points), self.k), np.inf)
        for model in range(self.n_models):
            model_bounds = np.hstack(
                [
                    padding,
                    *(bounds for fold, bounds in fold_bounds.items() if fold != model),
                ]
            )
            radii = np.maximum(
                radii, np.partition(model_bounds, self.k - 1, axis=1)[:, self.k - 1]
            )
        return radii

    def _lowest(self, points: np.ndarray, ref_vectors: np.ndarray) -> np.ndarray:
        """Return upper bounds on each point's ``k`` smallest squared distances, or on all if there are fewer."""
        with np.errstate(over="ignore", invalid="ignore"):
            bounds = _squared_distance_bound(points, ref_vectors, 1)
        bounds.partition(min(self.k, len(ref_vectors)) - 1, axis=1)
        return bounds[:, : self.k].copy()

    def _candidates(
        self, known: pa.Table, points: np.ndarray, radii: np.ndarray
    ) -> pa.ListArray:
        """Return the rows within each point's radius that are among the block's ``k`` nearest for at least one model."""
        ref_vectors = from_list_array(known["vector"])
        ids, labels, folds = (
            known[name].to_numpy() for name in ("id", "label", "fold")
        )
        with np.errstate(over="ignore", invalid="ignore"):
            within_radius = (
                _squared_distance_bound(points, ref_vectors, -1) <= radii[:, None]
            )
            query, row = np.divmod(np.flatnonzero(within_radius), len(ref_vectors))
            distance = np.sqrt(
                sum((x[query] - y[row]) ** 2 for x, y in zip(points.T, ref_vectors.T))
            )
        order = np.lexsort((labels[row], ids[row], distance, query))
        query, row, distance = query[order], row[order], distance[order]
        in_top_k = np.zeros(len(query), bool)
        for model in range(self.n_models):
            eligible = np.flatnonzero(folds[row] != model)
            in_top_k[
                eligible[
                    np.arange(len(eligible))
                    - np.searchsorted(query[eligible], query[eligible])
                    < self.k
                ]
            ] = True
        query, row = query[in_top_k], row[in_top_k]
        fields = {
            "distance": distance[in_top_k],
            "id": ids[row],
            "label": labels[row],
            "fold": folds[row],
        }
        entries = pa.StructArray.from_arrays(
            list(map(pa.array, fields.values())), list(fields)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query, np.arange(len(points) + 1)).astype(np.int32), entries
        )


def _cell(partition: SpacePartition) -> Column:
    def cell_of(vector: pa.Array) -> pa.Array:
        return pa.array(partition.cell_of(from_list_array(vector)))

    return (
        arrow_udf(cell_of, "bigint")("vector")
        if partition.depth
        else lit(0).cast("bigint")
    )


def _subdivide(
    partition: SpacePartition, depth: int, known: DataFrame, n_references: int
) -> SpacePartition:
    """Split every cell ``depth`` more levels, fitting each subtree in a task on a sample sized for that depth."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        subtree = SpacePartition.fit(from_list_array(sample["vector"]), depth)
        return pa.table(
            {"cell": sample["cell"][:1], "axes": [subtree.axes], "cuts": [subtree.cuts]}
        )

    sample_interval = max(
        1, n_references // (SAMPLES_PER_CELL * 2 ** (partition.depth + depth))
    )
    sample = known.filter(f"xxhash64(id, 1) % {sample_interval} = 0").select(
        _cell(partition).alias("cell"), "vector"
    )
    fitted = (
        sample.groupBy("cell")
        .applyInArrow(
            fit_subtree, "cell bigint, axes array<bigint>, cuts array<double>"
        )
        .toArrow()
    )
    cells, axes, cuts = (column.to_numpy() for column in fitted.columns)
    return partition.subdivided(
        depth,
        {
            cell: SpacePartition(depth, *splits)
            for cell, *splits in zip(cells, axes, cuts)
        },
    )


def _partition_space(
    known: DataFrame, n_references: int, cell_rows: int
) -> tuple[SpacePartition, np.ndarray]:
    """Return a partition with about ``cell_rows`` reference rows per cell, and the number of blocks in each cell."""
    depth = max(1, math.ceil(math.log2(n_references / cell_rows)))
    partition = SpacePartition(0, np.zeros(0, int), np.zeros(0))
    while partition.depth < depth:
        partition = _subdivide(
            partition,
            min(LEVELS_PER_PASS, depth - partition.depth),
            known,
            n_references,
        )
    cells, row_counts = (
        column.to_numpy()
        for column in known.groupBy(_cell(partition)).count().toArrow().columns
    )
    blocks_per_cell = np.zeros(2**depth, int)
    blocks_per_cell[cells] = -(-row_counts // BLOCK_ROWS)
    return partition, blocks_per_cell


def _gather_candidates(
    per_block: DataFrame, n_blocks: int, k: int, n_models: int
) -> DataFrame:
    """Route candidates to their query's home block. An outlier may probe every block, so merge in stages if needed."""
    merged = expr("sort_array(flatten(collect_list(found))) AS found")
    top_k_per_fold = f"transform(sequence(0, {n_models}), fold -> slice(filter(found, row -> row.fold = fold), 1, {k}))"
    while n_blocks > GATHER_FAN_IN:
        stage = per_block.groupBy(
            expr(f"block DIV {GATHER_FAN_IN} AS block"), "home", "vector"
        ).agg(merged)
        per_block = stage.withColumn("found", flatten(expr(top_k_per_fold)))
        n_blocks = -(-n_blocks // GATHER_FAN_IN)
    return per_block.selectExpr("home AS block", "vector", "found")


def _search_neighbours(
    queries: DataFrame,
    known: DataFrame,
    k: int,
    n_models: int,
    probes: int | None = None,
) -> DataFrame:
    """Return sorted candidates (``found``) per distinct query ``vector``, including every model's ``k`` nearest.

    ``known`` holds the reference rows as ``vector, id, label, fold``, with folds from 0 to ``n_models``.
    """
    known = checkpoint(with_rank(known, "id", ["vector", "fold"], limit=k))
    queries = checkpoint(queries.select("vector").distinct())
    n_references = known.count()
    if n_references == 0:
        return queries.sparkSession.createDataFrame([], _QUERY_RESULT_SCHEMA).drop(
            "found_away"
        )
    n_replicas = max(1, queries.count() // (4 * n_references))
    cell_layout = _partition_space(
        known, n_references, PROBED_CELL_ROWS if probes else CELL_ROWS
    )
    search = _NeighbourSearch(k, n_models, probes, *cell_layout, n_replicas)
    home_block = arrow_udf(search.home_block, "bigint")
    references = known.withColumn(
        "lane", expr(f"explode(sequence(0L, {n_replicas - 1}L))")
    )
    references = references.withColumn(
        "block", home_block("vector", xxhash64("id"), "lane")
    ).drop("lane")
    home_queries = queries.withColumn(
        "lane", expr(f"pmod(xxhash64(vector, 1), {n_replicas})")
    )
    home_queries = home_queries.withColumn(
        "block", home_block("vector", xxhash64("vector"), "lane")
    ).drop("lane")
    n_blocks = int(search.blocks_per_cell.sum()) * n_replicas
    n_partitions = min(n_blocks, shuffle_partitions(known.sparkSession))

    def colocate_with_references(query_df: DataFrame) -> DataFrame:
        return references.unionByName(query_df, allowMissingColumns=True).repartition(
            n_partitions, "block"
        )

    def map_blocks(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            df.drop("rank")
            .sortWithinPartitions("block", isnull("id"))
            .mapInArrow(func, schema)
        )

    remote_probes = map_blocks(
        colocate_with_references(home_queries), search.plan_visits, _PROBE_SCHEMA
    )
    remote_candidates = _gather_candidates(
        map_blocks(
            colocate_with_references(remote_probes), search.find, _BLOCK_RESULT_SCHEMA
        ),
        n_blocks,
        k,
        n_models,
    )
    combined = colocate_with_references(
        home_queries.unionByName(remote_candidates, allowMissingColumns=True)
    )
    # Aggregate to one row per query without another shuffle. The rank keeps duplicate reference rows separate.
    combined = combined.groupBy(*references.columns).agg(
        flatten(collect_list("found")).alias("found_away")
    )
    results = map_blocks(combined, search.find_at_home, _QUERY_RESULT_SCHEMA)
    return results.selectExpr(
        "vector", "sort_array(concat(found, found_away)) AS found"
    )


def _reference_rows(
    df: DataFrame, features: Sequence[str], key: str, label: Column, fold: Column
) -> DataFrame:
    columns = {"id": as_column(key), "label": label, "fold": fold}
    rows = drop_null_rows(df, features).select(
        double_array(features).alias("vector"),
        *[value.cast("bigint").alias(name) for name, value in columns.items()],
    )
    return rows.dropna()


def _query_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return drop_null_rows(df, features).select(double_array(features).alias("vector"))


def _join_on_vector(
    df: DataFrame, features: Sequence[str], key: str, per_vector: DataFrame
) -> DataFrame:
    keyed = df.withColumn("_vector", double_array(features))
    return left_join(
        keyed, per_vector.withColumnRenamed("vector", "_vector"), "_vector", key
    ).drop("_vector")


def nearest_neighbours(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    k: int = 10,
    probes: int | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours, excluding itself, as ``key, rank, neighbour_id, distance``.

    Rows with missing features are skipped, and ties go to the lower integer key. The search is exact unless
    ``probes`` limits each row to that many of the nearest cells. This approximate search misses a few true
    neighbours but keeps the cost per row constant as the data grows. Reported distances are always exact.
    """
    references = _reference_rows(df, features, key, label=lit(0), fold=lit(1))
    candidates = _search_neighbours(
        _query_vectors(df, features), references, k + 1, 1, probes
    )
    joined = _join_on_vector(
        df.select(key, *features),
        features,
        key,
        candidates.withColumn("found", F.slice("found", 1, k + 1)),
    )
    neighbours = F.slice(
        F.filter("found", lambda candidate: candidate.id != as_column(key)), 1, k
    )
    return joined.select(
        key, posexplode(neighbours).alias("place", "other")
    ).selectExpr(
        quoted(key),
        "place + 1 AS rank",
        "other.id AS neighbour_id",
        "other.distance AS distance",
    )


@dataclass(frozen=True)
class NeighbourVote:
    """A classifier that predicts the most frequent integer ``label`` among the ``k`` nearest reference rows.

    Distance ties go to the lower integer ``key`` and vote ties to the lower label. Rows with missing
    features are not used as neighbours and get no prediction.
    """

    features: Sequence[str]
    label: str
    key: str
    k: int = 10

    def _vote(
        self, df: DataFrame, train: DataFrame, fold: Column, n_models: int
    ) -> DataFrame:
        references = _reference_rows(
            train, self.features, self.key, as_column(self.label), fold
        )
        labels_expr = (
            f"slice(filter(found, row -> row.fold != model), 1, {self.k}).label"
        )
        mode_expr = "array_min(transform(votes, v -> struct(size(array_remove(votes, v)) AS against, v AS label))).label"
        label_type = train.schema[self.label].dataType.simpleString()
        predictions = (
            _search_neighbours(
                _query_vectors(df, self.features), references, self.k, n_models
            )
            .selectExpr(
                "vector",
                f"transform(sequence(0, {n_models - 1}), model -> {labels_expr}) AS ballots",
            )
            .selectExpr(
                "vector",
                f"transform(ballots, votes -> CAST({mode_expr} AS {label_type})) AS predictions",
            )
        )
        return _join_on_vector(df, self.features, self.key, predictions)

    def predict(self, df: DataFrame, train: DataFrame) -> DataFrame:
        """Add ``prediction`` to ``df``, using ``train`` as the reference rows."""
        predicted = self._vote(df, train, lit(1), n_models=1)
        return predicted.withColumn("prediction", get("predictions", 0)).drop(
            "predictions"
        )

    def predict_by_fold(self, df: DataFrame, k: int) -> DataFrame:
        """Add ``predictions``, with one entry per fold model, using a single neighbour search."""
        return self._vote(df, df, col("fold"), n_models=k)


def knn_classify(
    features: Sequence[str], label: str, key: str, k: int = 10
) -> NeighbourVote:
    """Create a k-nearest-neighbours classifier with unweighted voting on unscaled features."""
    return NeighbourVote(features, label, key, k)
