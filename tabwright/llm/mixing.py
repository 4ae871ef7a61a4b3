"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, reshuffled for every repeat. A document's virtual
finish time is the size of its queue up to and including it, divided by the source's target. Serving all documents
by finish time, until the budget is spent, keeps every stretch of the mix close to the target proportions.

Only ids and sizes are shuffled. Both running totals are taken over ranges of the sort order, so neither a hot
source nor the global order passes through one task, and the sources stay a table, however many there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from tabwright.functions.expressions import ColumnOrName, as_column, literal
from tabwright.operators.joins import left_join
from tabwright.operators.ordering import with_window_columns, with_rank
from tabwright.sources.storage import Workspace, checkpoint_as_table

Weights = Mapping[str | None, float] | Sequence[float]

# A queue's key is its source behind the first mark, or the second mark for the null source, which so sorts last.
_NAMED, _UNNAMED = "+", "~"


def word_count(text: ColumnOrName) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return coalesce(
        regexp_count(as_column(text), lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("long")


def _source_queue_key(source: ColumnOrName) -> Column:
    return coalesce(
        concat(lit(_NAMED), as_column(source).cast("string")), lit(_UNNAMED)
    ).alias("queue")


_SOURCE_FROM_QUEUE_SQL = (
    f"IF(queue = '{_UNNAMED}', NULL, substring(queue, 2)) AS source"
)


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Its tables are stored, so they can be used any number of times."""

    id_col: str
    source_col: str
    _documents: DataFrame
    _sources: DataFrame
    _served: DataFrame

    def targets(self) -> DataFrame:
        """``source``, ``source_size``, ``weight`` and ``target``."""
        return self._sources.selectExpr(
            _SOURCE_FROM_QUEUE_SQL, "source_size", "weight", "target"
        )

    def schedule(self) -> DataFrame:
        """One row per serving: ``position`` from 0, the id, ``source``, ``size``, ``epoch`` and ``finish`` time."""
        doc_id = col("id").alias(self.id_col)
        return self._served.select(
            "position", doc_id, expr(_SOURCE_FROM_QUEUE_SQL), "size", "epoch", "finish"
        )

    def usage(self) -> DataFrame:
        """One row per document: its id, ``size``, ``source_size``, ``target``, size ``taken``, and ``source``."""
        unserved = self._documents.selectExpr("id", "queue", "size", "0L AS taken")
        servings = unserved.union(self._served.select("id", "queue", "size", "size"))
        taken = servings.groupBy("id", "queue", "size").agg(
            F.sum("taken").alias("taken")
        )
        described = left_join(
            taken, self._sources, "queue", row_key="id", keys_like=self._documents
        )
        doc_id = col("id").alias(self.id_col)
        return described.select(
            doc_id,
            "size",
            "source_size",
            "target",
            "taken",
            expr(_SOURCE_FROM_QUEUE_SQL),
        )

    def _served_rows(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            as_column(self.id_col).alias("doc"),
            _source_queue_key(self.source_col),
            struct("*").alias("row"),
        )
        servings = self._served.selectExpr("id", "queue AS served_queue", "position")
        return rows.join(servings, expr("doc <=> id AND queue = served_queue")).select(
            "row", "position"
        )

    def apply(self, docs: DataFrame, name: str = "position") -> DataFrame:
        """The rows of ``docs``, each as often as it is served, with its place in the mix in column ``name``."""
        kept = [col("row")[column].alias(column) for column in docs.drop(name).columns]
        return self._served_rows(docs).select(*kept, col("position").alias(name))

    def in_order(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs``, unchanged, as often as they are served and range-sorted into that order."""
        return self._served_rows(docs).orderBy("position").select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and not negative")
    if isinstance(weights, Mapping):
        by_queue = {
            _UNNAMED if source is None else _NAMED + source: weight
            for source, weight in weights.items()
        }
        weight = try_element_at(literal(by_queue, "map<string, double>"), "queue")
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    turn = ((col("rank") - 1) % len(values)).cast("int")
    return (
        with_rank(sources, "queue")
        .withColumn("weight", get(literal(values, "array<double>"), turn))
        .drop("rank")
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Share the budget by weight, and share again whatever exceeds a source's ceiling.

    In the end each target is the lesser of its ceiling and one level times its weight. Sources reach their ceilings
    in the order of ceiling over weight; the level is the highest that results from capping a prefix of that order.
    """
    ceiling = col("source_size") * float(max_repeats)
    ordered = with_window_columns(
        sources.filter("weight > 0"),
        [ceiling / col("weight"), "queue"],
        sums={"ceilings": ceiling, "weights": "weight"},
        totals={"all_weights": "weight"},
    )
    uncapped_weight = greatest(col("all_weights") - col("weights"), lit(0)) + col(
        "weight"
    )
    level = (
        ordered.agg(
            F.max((budget - col("ceilings") + ceiling) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(ceiling, level * col("weight")))


def _finish_times(
    documents: DataFrame,
    sources: DataFrame,
    max_repeats: int,
    seed: int,
    work: Workspace,
) -> DataFrame:
    """Queue each source, over as many epochs as that takes, up to the document that reaches its target."""
    waiting = left_join(
        documents.filter("size > 0"), sources, "queue", row_key="id"
    ).filter("target > 0")
    last_epoch = least(
        floor(col("target") / col("source_size")), lit(max_repeats - 1)
    ).cast("int")
    epochs = explode(sequence(lit(0), last_epoch)).alias("epoch")
    queued = work.store(waiting.select("id", "queue", "size", "target", epochs))
    lot = xxhash64(lit(seed), "epoch", "id")
    timed = with_window_columns(
        queued, ["epoch", lot, "id"], by="queue", sums={"queued": "size"}
    )
    needed = timed.filter("queued - size < target")
    return work.store(
        needed.selectExpr("id", "queue", "size", "epoch", "queued / target AS finish")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: ColumnOrName | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is at most ``budget_share`` of the corpus.

    ``weights`` maps sources to weights (others get 0), or is a sequence that is dealt to the sources in name order,
    over and over. A target is a source's share of the budget, but at most ``max_repeats`` times its size, and no
    document is served more often than that. Every source ends within one of its documents of its target. ``size``
    defaults to the ``word_count`` of column ``text``.

    Null is a source of its own and comes last by name. Documents of size 0 or null are never served, and long ones
    are never cut. Rows that agree in id and source, nulls included, are one document of their summed size. Equal
    finish times go by source name. The plan depends on the rows and ``seed`` alone. Other columns are ignored, and
    an empty table gives an empty mix.
    """
    size = (
        word_count("text")
        if size is None
        else greatest(as_column(size).cast("long"), lit(0))
    )
    sized = docs.select(
        as_column(id_col).alias("id"), _source_queue_key(source_col), size.alias("size")
    )
    documents = checkpoint_as_table(
        sized.groupBy("id", "queue").agg(F.sum("size").alias("size"))
    )
    with Workspace(docs.sparkSession) as work:
        sources = work.store(
            documents.groupBy("queue").agg(F.sum("size").alias("source_size"))
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = checkpoint_as_table(
            _with_targets(
                work.store(_with_weights(sources, weights)), budget, max_repeats
            )
        )
        timed = _finish_times(documents, sources, max_repeats, seed, work)
        ordered = with_window_columns(
            timed,
            ["finish", "queue", "epoch", "id"],
            rank="rank",
            sums={"spent": "size"},
        )
        served = ordered.filter(col("spent") <= budget).withColumn(
            "position", col("rank") - 1
        )
        return MixPlan(
            id_col,
            source_col,
            documents,
            sources,
            checkpoint_as_table(served.drop("rank", "spent")),
        )
