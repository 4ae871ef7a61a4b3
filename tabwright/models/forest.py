"""Random forests (Breiman 2001) and extremely randomised trees (Geurts, Ernst and Wehenkel 2006).

Rows with identical features are first aggregated into class counts. With encoded features, this is the only
step whose cost scales with table size. The trees for all folds are then trained together.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    expr,
    lit,
    zip_with,
)

from tabwright.functions.expressions import as_column, quoted
from tabwright.models.trees.binning import fit_binning
from tabwright.models.trees.blocks import Block, pack_blocks
from tabwright.models.trees.growth import grow_trees, refine_trees
from tabwright.models.trees.splits import GrowthRule
from tabwright.models.trees.tree import Tree, TreeEnsemble
from tabwright.operators.reshape import drop_null_rows
from tabwright.operators.sampling import seeded_hash
from tabwright.runtime import TooLargeError, collect_bounded
from tabwright.sources.storage import (
    Workspace,
    checkpoint,
    checkpoint_as_table,
    materialize,
)

MAX_CLASSES = 100
MAX_FOREST_NODES = 50_000_000


def _majority_vote(classes: Sequence[Any], votes: Column) -> Column:
    return element_at(
        lit(list(classes)), array_position(votes, array_max(votes)).cast("int")
    )


@dataclass(frozen=True)
class Forest:
    """A fitted forest whose leaves store a probability for each of the sorted ``classes``."""

    classes: Sequence[Any]
    ensemble: TreeEnsemble

    def probability(self, class_label: Any) -> Column:
        """Return the predicted probability of ``class_label``, averaged over the trees."""
        if class_label not in self.classes:
            return lit(0.0)
        return self.ensemble.total()[self.classes.index(class_label)] / len(
            self.ensemble.trees
        )

    def prediction(self) -> Column:
        """Return the most probable class, breaking ties by the lowest label."""
        return _majority_vote(self.classes, self.ensemble.total())


@dataclass(frozen=True)
class StoredForest:
    """A forest too large for one process, sharded into node tables that each fit in memory."""

    classes: Sequence[Any]
    features: Sequence[str]
    parts: Sequence[DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``votes`` (summed class probabilities) and ``prediction`` columns, using one pass per shard."""
        votes_df = df.withColumn("votes", array_repeat(lit(0.0), len(self.classes)))
        with Workspace(df.sparkSession) as workspace:
            for shard_df in self.parts:
                votes = TreeEnsemble.from_table(self.features, shard_df).total()
                votes_df = workspace.store(
                    votes_df.withColumn(
                        "votes", zip_with("votes", votes, lambda x, y: x + y)
                    )
                )
            return checkpoint_as_table(
                votes_df.withColumn(
                    "prediction", _majority_vote(self.classes, col("votes"))
                )
            )


def _normalize_class_counts(tree: Tree) -> Tree:
    return tree._replace(
        values=tree.values[:, :-1] / np.maximum(tree.values[:, -1:], 1e-12)
    )


@dataclass(frozen=True)
class ForestLearner:
    """A forest classifier for numeric features that splits on Gini impurity.

    Trees are unpruned unless ``depth`` is set. Each split samples ``max_features`` candidate features,
    defaulting to the square root of the feature count. ``weight`` names a column of frequency weights.

    Split thresholds are bin boundaries, with at most ``max_bins`` bins per feature computed from all rows. An impure
    leaf whose rows fall in the same bins is rebinned, so an unpruned tree can separate any two distinct rows.
    """

    features: Sequence[str]
    label: str
    trees: int = 100
    depth: int | None = None
    max_features: int | None = None
    bootstrap: bool = True
    random_thresholds: bool = False
    weight: str | None = None
    max_bins: int = 256
    seed: int = 0

    def fit(self, df: DataFrame) -> Forest:
        """Fit a forest on all labelled rows."""
        return self._fit_folds(df.withColumn("fold", lit(0)), np.ones((1, 1)))[0]

    def fit_in_parts(self, df: DataFrame, path: str) -> StoredForest:
        """Train any number of trees in shards that fit in memory, and store the shards under ``path``.

        Existing shards are reused.
        """
        counts_df, classes, _ = self._collapse(df.withColumn("fold", lit(0)), 1)
        shard_size = max(
            1, MAX_FOREST_NODES // self._most_nodes_per_tree(counts_df.count())
        )

        def load_or_fit(start: int) -> DataFrame:
            learner = replace(
                self,
                trees=min(shard_size, self.trees - start),
                seed=self.seed * self.trees + start,
            )
            spark = df.sparkSession
            shard_path = posixpath.join(path, f"trees-from-{start}")
            return materialize(
                spark, lambda: learner.fit(df).ensemble.to_table(spark), shard_path
            )

        return StoredForest(
            classes,
            self.features,
            list(map(load_or_fit, range(0, self.trees, shard_size))),
        )

    def _most_nodes_per_tree(self, n_groups: int) -> int:
        return 2 * max(1, min(n_groups, 2 ** (self.depth or 64)))

    def predict_by_fold(self, df: DataFrame, k: int) -> DataFrame:
        """Add a ``predictions`` array with one prediction from each fold's forest."""
        forests = self._fit_folds(df, 1 - np.eye(k))
        return df.withColumn(
            "predictions", array(*[forest.prediction() for forest in forests])
        )

    def _collapse(
        self, df: DataFrame, n_folds: int
    ) -> tuple[DataFrame, list, list[str]]:
        """Group by features and count rows per fold and class. Return the counts, classes and count column names."""
        labelled_df = drop_null_rows(df, ["fold", self.label])
        label = as_column(self.label)
        class_rows = collect_bounded(
            labelled_df.select(label).distinct(), MAX_CLASSES, "classes"
        )
        classes = sorted(value for (value,) in class_rows) or [0]
        count_index = (
            col("fold") * len(classes) + array_position(lit(classes), label) - 1
        )
        weight = quoted(self.weight) if self.weight else "1"
        count_cols = [f"_count{i}" for i in range(n_folds * len(classes))]
        count_exprs = [
            expr(f"sum(IF(_slot = {i}, {weight}, 0D)) AS {name}")
            for i, name in enumerate(count_cols)
        ]
        counts_df = (
            labelled_df.withColumn("_slot", count_index)
            .groupBy(*map(quoted, self.features))
            .agg(*count_exprs)
        )
        return (
            checkpoint(counts_df.withColumn("_cell", seeded_hash(self.features, 0))),
            classes,
            count_cols,
        )

    def _fit_folds(self, df: DataFrame, fold_mask: np.ndarray) -> list[Forest]:
        """Fit one forest per row of ``fold_mask``, in which 1 marks a training fold."""
        counts_df, classes, count_cols = self._collapse(df, fold_mask.shape[1])
        n_groups = counts_df.count()
        n_trees = len(fold_mask) * self.trees
        if self._most_nodes_per_tree(n_groups) * n_trees > MAX_FOREST_NODES:
            raise TooLargeError(
                f"{n_trees} trees on {n_groups} different rows: use fit_in_parts or limit the depth"
            )
        binning = fit_binning(counts_df, n_groups, self.features, self.max_bins)
        extra_cols = ["_cell", *count_cols]
        blocks = pack_blocks(
            counts_df,
            n_groups,
            self.features,
            binning,
            extra_cols,
            col("_cell"),
            ["_cell"],
            binning.merges_values,
        ).checkpointed()
        trees_per_forest = self.trees
        bootstrap = self.bootstrap
        seed = self.seed

        def get_class_counts(block: Block, tree: int) -> tuple[np.ndarray, np.ndarray]:
            fold_counts = np.array([block[name] for name in count_cols]).reshape(
                fold_mask.shape[1], -1
            )
            counts = (fold_mask[tree // trees_per_forest] @ fold_counts).reshape(
                len(classes), -1
            )
            if bootstrap:
                # Poisson bootstrap: each row has a Poisson(1) weight, so n identical rows sum to Poisson(n).
                counts = (
                    np.random.default_rng([seed, tree, block["number"]])
                    .poisson(counts)
                    .astype(float)
                )
            row_indices = np.flatnonzero(counts.any(axis=0))
            return row_indices, np.vstack([counts, counts.sum(axis=0)]).take(
                row_indices, axis=1
            )

        rules = dict(enumerate(self._rules(n_trees)))
        initial_trees = grow_trees(blocks, rules, get_class_counts, len(classes) + 1)
        trees = list(
            map(
                _normalize_class_counts,
                refine_trees(blocks, initial_trees, rules, get_class_counts).values(),
            )
        )
        return [
            Forest(
                classes, TreeEnsemble(self.features, trees[start : start + self.trees])
            )
            for start in range(0, n_trees, self.trees)
        ]

    def _rules(self, n_trees: int) -> list[GrowthRule]:
        feature_indices = tuple(range(len(self.features)))
        n_candidates = self.max_features or math.isqrt(len(feature_indices))
        split_options = {
            "node_features": n_candidates,
            "random_thresholds": self.random_thresholds,
        }
        seeds = np.random.default_rng(self.seed).integers(2**63, size=n_trees).tolist()
        return [
            GrowthRule(feature_indices, seed, self.depth, **split_options)
            for seed in seeds
        ]


def random_forest(
    features: Sequence[str], label: str, trees: int = 100, **settings: Any
) -> ForestLearner:
    """Create a random forest learner, which bootstraps rows and picks the best threshold per candidate feature."""
    return ForestLearner(features, label, trees, **settings)


def extra_trees(
    features: Sequence[str], label: str, trees: int = 100, **settings: Any
) -> ForestLearner:
    """Create an extra-trees learner, which uses all rows and tries one random threshold per candidate feature."""
    return ForestLearner(
        features, label, trees, bootstrap=False, random_thresholds=True, **settings
    )
