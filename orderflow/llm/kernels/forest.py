"""A forest of random-projection spill trees (Liu et al., 2004; Dasgupta and Sinha, 2013).

Each node splits its vectors at the median along a random direction, and vectors near the split go to both children.
All nodes on a level share a direction, so routing a batch through a tree takes one matrix multiplication.
"""

import math
from dataclasses import dataclass

import numpy as np

# A leaf ID stores its tree index above this many low bits.
TREE_SHIFT = 48
# Nodes that are deeper or have fewer samples than these limits split at their nearest fitted ancestor's median.
_FITTED_LEVELS = 7
_MIN_FIT_SAMPLES = 16
# Maximum spills on a root-to-leaf path, which bounds a vector's replication regardless of the data distribution.
_MAX_FORKS = 4
_NUM_PROBES = 1024


@dataclass(frozen=True)
class Tree:
    """A spill tree with one projection direction per level and one split value per node."""

    directions: np.ndarray
    cuts: list[np.ndarray]
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, margin: float, rng: np.random.Generator
    ) -> "Tree":
        """Fit a tree by recursively splitting a sample of unit vectors at the median projection."""
        directions = l2_normalize(rng.standard_normal((depth, sample.shape[1])))
        split_values = [
            np.zeros(1 << min(level, _FITTED_LEVELS)) for level in range(depth)
        ]

        def split_node(projections: np.ndarray, level: int, node: int) -> None:
            if len(projections) < _MIN_FIT_SAMPLES or level > min(
                depth - 1, _FITTED_LEVELS
            ):
                return
            medians = np.median(projections, axis=0)
            for target_level in range(level, depth):
                shift = min(target_level, _FITTED_LEVELS) - level
                split_values[target_level][node << shift : node + 1 << shift] = medians[
                    target_level
                ]
            right_mask = projections[:, level] > medians[level]
            split_node(projections[~right_mask], level + 1, 2 * node)
            split_node(projections[right_mask], level + 1, 2 * node + 1)

        split_node(sample @ directions.T, 0, 0)
        return cls(directions, split_values, margin)

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route ``vectors`` to their leaves and return parallel arrays of row indices and leaf IDs."""
        projections = vectors @ self.directions.T
        rows = np.arange(len(vectors))
        nodes = np.zeros_like(rows)
        fork_counts = np.zeros_like(rows)
        for level, split_values in enumerate(self.cuts):
            distance = (
                projections[rows, level]
                - split_values[nodes >> max(0, level - _FITTED_LEVELS)]
            )
            spill_mask = (np.abs(distance) < self.margin) & (fork_counts < _MAX_FORKS)
            nodes = 2 * nodes + (distance > 0)
            fork_counts = fork_counts + spill_mask
            rows = np.r_[rows, rows[spill_mask]]
            nodes = np.r_[nodes, nodes[spill_mask] ^ 1]
            fork_counts = np.r_[fork_counts, fork_counts[spill_mask]]
        return rows, nodes


def fit_forest(
    sample: np.ndarray,
    depth: int,
    threshold: float,
    spill: float,
    recall: float,
    min_trees: int,
    seed: int,
) -> list[Tree]:
    """Add trees until the target ``recall`` is reached on synthetic pairs with cosine similarity ``threshold``.

    The spill margin is ``spill`` times the typical projected distance between the vectors of such a pair.
    """
    rng = np.random.default_rng(seed)
    dimension = sample.shape[1]
    probes = sample[rng.integers(len(sample), size=_NUM_PROBES)]
    orthogonal = rng.standard_normal(probes.shape)
    orthogonal = l2_normalize(
        orthogonal - probes * (orthogonal * probes).sum(axis=1, keepdims=True)
    )
    neighbours = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal
    trees = []
    shares_leaf = np.zeros(_NUM_PROBES, bool)
    while len(trees) < min_trees or shares_leaf.mean() < recall:
        trees.append(
            Tree.fit(
                sample, depth, spill * math.sqrt(2 * (1 - threshold) / dimension), rng
            )
        )
        leaf_probe_keys = [
            leaves * _NUM_PROBES + rows
            for rows, leaves in map(trees[-1].route, (probes, neighbours))
        ]
        shares_leaf[np.intersect1d(*leaf_probe_keys) % _NUM_PROBES] = True
    return trees


def assign_leaves(
    trees: list[Tree], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and leaf IDs, sorted by row. Leaf IDs are unique across trees."""
    rows, leaves = zip(*(tree.route(vectors) for tree in trees))
    leaves = np.concatenate(
        [
            tree_id << TREE_SHIFT | tree_leaves
            for tree_id, tree_leaves in enumerate(leaves)
        ]
    )
    rows = np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return rows[order], leaves[order]


def assign_leaders(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Cluster unit vectors greedily, assigning each to the first leader with similarity of at least ``threshold``."""
    leaders = np.full(len(sample), -1)
    adjacency = np.vstack(
        [block @ sample.T >= threshold for block in np.array_split(sample, 8)]
    )
    for row, neighbours in enumerate(adjacency):
        if leaders[row] < 0:
            leaders[(leaders < 0) & neighbours] = leaders[row] = row
    return leaders


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm without overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors.astype(np.float64) / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
