"""A k-d tree partition of feature space (Bentley 1975), used to colocate nearby rows in Spark."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


def _choose_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis with the widest trimmed range and the most balanced threshold between two of its values."""
    if not len(points) or (points == points[0]).all():
        return 0, np.inf
    ordered = np.sort(points, axis=0)
    n_trim = len(points) // 8
    axis = np.lexsort(
        (ordered[-1] > ordered[0], ordered[-1 - n_trim] / 2 - ordered[n_trim] / 2)
    )[-1]
    values = ordered[:, axis]
    boundaries = np.flatnonzero(values[1:] > values[:-1])
    split_index = boundaries[np.abs(boundaries + 1 - len(values) / 2).argmin()]
    midpoint = values[split_index] / 2 + values[split_index + 1] / 2
    return axis, midpoint if midpoint < values[split_index + 1] else values[split_index]


@dataclass(frozen=True)
class SpacePartition:
    """A complete binary tree of splits stored in heap order, with ``2 ** depth`` leaf cells."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, depth: int) -> SpacePartition:
        """Fit splits that distribute the sampled points roughly evenly across the cells."""
        node_points, axes, cuts = [sample], [], []
        for node in range(2**depth - 1):
            points, node_points[node] = node_points[node], None
            axis, threshold = _choose_split(points)
            node_points += [
                points[points[:, axis] <= threshold],
                points[points[:, axis] > threshold],
            ]
            axes.append(axis)
            cuts.append(threshold)
        return SpacePartition(depth, np.array(axes, int), np.array(cuts))

    def subdivided(
        self, depth: int, subtrees: Mapping[int, SpacePartition]
    ) -> SpacePartition:
        """Return a partition extended by ``depth`` levels from per-cell subtrees. Cells without one are not split."""
        axes = np.zeros((2**self.depth, 2**depth - 1), int)
        cuts = np.full((2**self.depth, 2**depth - 1), np.inf)
        for cell, subtree in subtrees.items():
            axes[cell], cuts[cell] = subtree.axes, subtree.cuts
        levels = [slice(2**level - 1, 2 ** (level + 1) - 1) for level in range(depth)]
        return SpacePartition(
            self.depth + depth,
            np.concatenate([self.axes, *(axes[:, level].ravel() for level in levels)]),
            np.concatenate([self.cuts, *(cuts[:, level].ravel() for level in levels)]),
        )

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            node = (
                2 * node
                + 1
                + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
            )
        return node - len(self.cuts)

    def cells_near(
        self, points: np.ndarray, squared_radii: np.ndarray, probes: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(point, cell)`` indices for cells that overlap each point's radius, or just the nearest ``probes``."""
        point = np.arange(len(points))
        node = np.zeros(len(points), int)
        sq_dists = np.zeros(points.shape)
        for _ in range(self.depth):
            signed_dist = points[point, self.axes[node]] - self.cuts[node]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(point)), self.axes[node]] = signed_dist**2
            within_radius = far_sq_dists.sum(axis=1) <= squared_radii[point]
            node = np.append(
                2 * node + 1 + (signed_dist > 0),
                (2 * node + 2 - (signed_dist > 0))[within_radius],
            )
            point = np.append(point, point[within_radius])
            sq_dists = np.vstack([sq_dists, far_sq_dists[within_radius]])
            if probes:
                order = np.lexsort((sq_dists.sum(axis=1), point))
                nearest = order[
                    np.arange(len(order)) - np.searchsorted(point[order], point[order])
                    < probes
                ]
                point = point[nearest]
                node = node[nearest]
                sq_dists = sq_dists[nearest]
        return point, node - len(self.cuts)
