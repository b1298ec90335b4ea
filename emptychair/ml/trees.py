"""Decision trees over binned sparse vectors: traversal and histogram-based split selection.

Samples are stored as a bin matrix with one column per sample. A split is a contiguous range of one slot's bins. Samples
with an entry in that range go to the right child; all others, including those with a 0 in the slot, go to the left.
The cost per sample therefore scales with its number of nonzero entries rather than the vector width.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from emptychair.ml.cuts import Cuts

_CELLS_PER_STEP = 1 << 16
_STEPS_PER_SWEEP = 5


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele et al. 2014)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return bits


def _child_node_ids(parent_ids: np.ndarray) -> np.ndarray:
    return splitmix64(parent_ids[:, None] - np.uint64([1, 2]))


class Nodes(NamedTuple):
    """Tree nodes stored as parallel arrays.

    Attributes:
        firsts: The first bin of each node's split range.
        spans: The number of bins in that range.
        children: The index of the left child, which the right child follows. A leaf points to itself.
    """

    firsts: np.ndarray
    spans: np.ndarray
    children: np.ndarray

    @classmethod
    def leaves(cls, start: int, count: int, cuts: Cuts) -> Nodes:
        """Create ``count`` leaves, numbered from ``start``."""
        return cls(
            *np.zeros((2, count), cuts.bin_type), np.arange(start, start + count)
        )

    def step(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the next node for each sample, given its current node."""
        return self.children.take(nodes) + (
            (bins - self.firsts.take(nodes)).min(axis=0) < self.spans.take(nodes)
        )

    def walk(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the leaf that each sample reaches from its current node."""
        leaves = nodes.copy()
        active = np.arange(len(nodes))
        while len(active):
            for _ in range(_STEPS_PER_SWEEP):
                nodes = self.step(nodes, bins)
            leaves[active], non_leaf = nodes, np.flatnonzero(self.spans.take(nodes) > 0)
            active = active[non_leaf]
            nodes = nodes[non_leaf]
            bins = bins.take(non_leaf, axis=1)
        return leaves


class TreeParams(NamedTuple):
    """Tree hyperparameters. Each split minimises Gini impurity over a random feature subset of size ``features``."""

    depth: int
    features: int
    leaf_size: int
    class_weights: Sequence[float]


class TreeGrower:
    """Grows trees level by level, starting from roots at ``depth`` with the given class ``counts``.

    Feature sampling is seeded by the node's ID, a hash of its path, so a node gets the same split wherever it is grown.

    Attributes:
        names: The ID of each node.
        open: The sorted indices of the nodes in the last level that can still be split.
        roots: The index of each node's root.
    """

    def __init__(
        self,
        params: TreeParams,
        cuts: Cuts,
        node_ids: np.ndarray,
        counts: np.ndarray,
        depth: int,
    ):
        self.rule = params
        self.cuts = cuts
        self.names = node_ids
        self.counts = counts
        self.depth = depth
        self.nodes = Nodes.leaves(0, len(node_ids), cuts)
        self.roots = np.arange(len(node_ids))
        self._open(self.roots)

    def _open(self, nodes: np.ndarray) -> None:
        counts = self.counts[:, nodes]
        is_splittable = counts.all(axis=0) & (
            counts.sum(axis=0) >= 2 * self.rule.leaf_size
        )
        self.open = nodes[is_splittable & (self.depth < self.rule.depth)]

    def _weight(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts[0] * self.rule.class_weights[0]
            + counts[1] * self.rule.class_weights[1]
        )

    def shares(self) -> np.ndarray:
        """Return each node's weighted no-show rate, or 0.5 for a tree with no samples."""
        no_show_weight = self.counts[1] * self.rule.class_weights[1]
        total = self._weight(self.counts)
        return np.divide(
            no_show_weight, total, out=np.full(len(total), 0.5), where=total > 0
        )

    def features(self, depth_offset: int = 0) -> np.ndarray:
        """Return the sorted candidate slots of each open node, or of its leftmost descendant at ``depth_offset``."""
        slots = np.arange(self.cuts.slots[-1] + 1)
        n_features = self.rule.features
        if n_features >= len(slots):
            return np.broadcast_to(slots, (len(self.open), len(slots)))
        node_ids = self.names[self.open]
        for _ in range(depth_offset):
            node_ids = _child_node_ids(node_ids)[:, 0]
        batches = np.array_split(
            node_ids, 1 + len(node_ids) * len(slots) // _CELLS_PER_STEP
        )
        hash_batches = (
            splitmix64(batch[:, None] + slots.astype(np.uint64)) for batch in batches
        )
        return np.concatenate(
            [
                np.sort(np.argpartition(hashes, n_features)[:, :n_features])
                for hashes in hash_batches
            ]
        )

    def lineage_features(self) -> list[np.ndarray]:
        """Return :meth:`features` for each remaining level, or for just one level if features are not subsampled."""
        n_levels = (
            self.rule.depth - self.depth
            if self.rule.features <= self.cuts.slots[-1]
            else 1
        )
        return list(map(self.features, range(n_levels)))

    def split(self, cells: np.ndarray, counts: np.ndarray) -> None:
        """Split open nodes with positive gain, given the class ``counts`` of the sorted, non-empty histogram ``cells``.

        A cell is ``position * cuts.stride + bin``, for the open node at ``position`` and a bin of a candidate feature.
        """
        positions, bins = np.divmod(cells, self.cuts.stride)
        slots = self.cuts.slots[bins]
        is_positive = self.cuts.values[bins] > 0
        new_group = np.diff(positions * self.cuts.stride + slots, prepend=-1) != 0
        bounds = np.append(np.flatnonzero(new_group), len(cells))
        group = np.cumsum(new_group)
        idx = np.arange(len(cells))
        cumulative_counts = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
        starts = np.where(is_positive, idx, bounds[group - 1])
        stops = np.where(is_positive, bounds[group], idx + 1)
        right_counts = cumulative_counts.take(stops, axis=1) - cumulative_counts.take(
            starts, axis=1
        )
        left_counts = self.counts.take(self.open[positions], axis=1) - right_counts

        # The impurity decrease, up to a per-node factor. It is exactly 0 if both children have the same class ratio.
        gains = np.square(
            (
                right_counts[0] * left_counts[1] - right_counts[1] * left_counts[0]
            ).astype(float)
        )
        gains *= (
            np.minimum(right_counts.sum(axis=0), left_counts.sum(axis=0))
            >= self.rule.leaf_size
        )
        np.divide(
            gains,
            self._weight(right_counts) * self._weight(left_counts),
            out=gains,
            where=gains > 0,
        )
        max_gains = np.zeros(len(self.open))
        np.maximum.at(max_gains, positions, gains)
        best = np.flatnonzero((gains > 0) & (gains == max_gains[positions]))
        best = best[np.diff(positions[best], prepend=-1) != 0]

        parents = self.open[positions[best]]
        slots = slots[best]
        bins = bins[best]
        is_positive = is_positive[best]
        first_bins = np.where(
            is_positive, bins, np.searchsorted(self.cuts.slots, slots)
        )
        spans = (
            np.where(
                is_positive, np.searchsorted(self.cuts.slots, slots, "right"), bins + 1
            )
            - first_bins
        )
        new_leaves = Nodes.leaves(len(self.names), 2 * len(best), self.cuts)
        for field, updates in zip(
            self.nodes, (first_bins, spans, new_leaves.children[::2])
        ):
            field[parents] = updates
        self.nodes = Nodes(*map(np.concatenate, zip(self.nodes, new_leaves)))
        self.names = np.append(self.names, _child_node_ids(self.names[parents]))
        self.counts = np.hstack(
            [
                self.counts,
                np.stack([left_counts[:, best], right_counts[:, best]], axis=2).reshape(
                    2, -1
                ),
            ]
        )
        self.roots = np.append(self.roots, np.repeat(self.roots[parents], 2))
        self.depth += 1
        self._open(new_leaves.children)

    def places(self) -> np.ndarray:
        """Return each node's position in ``open``, or ``len(open)`` for nodes that are not open."""
        positions = np.full(len(self.names), len(self.open))
        positions[self.open] = np.arange(len(self.open))
        return positions

    def finish(
        self, sample_nodes: np.ndarray, bins: np.ndarray, labels: np.ndarray
    ) -> None:
        """Grow the trees to completion from all of their samples. ``sample_nodes`` holds each sample's root."""
        stride = self.cuts.stride
        while len(self.open):
            positions = self.places()[sample_nodes]
            active = np.flatnonzero(positions < len(self.open))
            sample_nodes = sample_nodes[active]
            bins = bins.take(active, axis=1)
            labels = labels[active]
            key_dtype = np.promote_types(
                np.min_scalar_type(2 * stride * len(self.open)), np.uint32
            )
            keys = (2 * stride * positions[active] + labels).astype(
                key_dtype
            ) + 2 * bins.astype(key_dtype)
            unique_keys, key_counts = np.unique(keys, return_counts=True)
            cells = unique_keys.astype(int) >> 1
            is_new_cell = np.diff(cells, prepend=-1) != 0
            cells = cells[is_new_cell]
            counts = np.zeros((2, is_new_cell.sum()), int)
            counts[unique_keys & 1, np.cumsum(is_new_cell) - 1] = key_counts
            candidates = np.flatnonzero(cells % stride < stride - 1)
            if self.rule.features <= self.cuts.slots[-1]:
                allowed = np.arange(len(self.open))[:, None] * stride + self.features()
                node_positions, cell_bins = np.divmod(cells[candidates], stride)
                candidates = candidates[
                    np.isin(
                        node_positions * stride + self.cuts.slots[cell_bins], allowed
                    )
                ]
            self.split(cells[candidates], counts.take(candidates, axis=1))
            sample_nodes = self.nodes.step(sample_nodes, bins)
