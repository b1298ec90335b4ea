"""Jaccard similarity join using a prefix tree built over one tile of weighted sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emptychair.llm.arrays import (
    lengths_to_offsets,
    column_to_numpy,
    offsets_to_segment_ids,
)

_MAX_EDGE_LENGTH = 64
_CELLS_PER_WALK = 1 << 22


@dataclass(frozen=True)
class TokenSets:
    """Token sets in global order: by rarity, then by value. Each token represents ``weight`` elements.

    A set's size also includes the elements unique to that set, which need no token.
    """

    sizes: np.ndarray
    bounds: np.ndarray
    rarities: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> TokenSets:
        """Build from a table with ``size`` and ``tokens``, a list of (``rarity``, ``token``, ``weight``) structs."""
        column = table["tokens"].combine_chunks()
        arrays = [
            column.flatten().field(name).to_numpy()
            for name in ("rarity", "token", "weight")
        ]
        return cls(
            column_to_numpy(table, "size"),
            lengths_to_offsets(pc.list_value_length(column).to_numpy()),
            *arrays,
        )

    def remaining(self) -> np.ndarray:
        """Return the inclusive suffix sums of token weights within each set."""
        prefix_sums = lengths_to_offsets(self.weights)
        return (
            prefix_sums[self.bounds[1:]][offsets_to_segment_ids(self.bounds)]
            - prefix_sums[:-1]
        )


@dataclass
class _Node:
    edge: np.ndarray
    ending: list[int]
    least_size: int
    most_remaining: int
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A trie that stores each set as a path of ordered tokens, so common prefixes are processed only once."""

    def __init__(self, members: pa.Table) -> None:
        sets = TokenSets.of(members)
        self._sizes = sets.sizes
        self._tokens, first_idx, inverse = np.unique(
            sets.tokens, return_index=True, return_inverse=True
        )
        self._ranks = np.argsort(np.argsort(sets.rarities[first_idx], kind="stable"))
        ranks = self._ranks[inverse].tolist()
        weight_after = (sets.remaining() - sets.weights).tolist()
        self._roots: list[_Node] = []
        self._grow(
            *(
                [values[start:stop] for start, stop in pairwise(sets.bounds)]
                for values in (ranks, weight_after)
            )
        )

    def _grow(self, paths: list[list[int]], weight_after: list[list[int]]) -> None:
        stack = [(self._roots, sorted(range(len(paths)), key=paths.__getitem__), 0)]
        while stack:
            siblings, members, depth = stack.pop()
            next_token = {member: paths[member][depth] for member in members}
            for _, group in groupby(members, next_token.get):
                branch = list(group)
                first, last = (
                    paths[member][depth : depth + _MAX_EDGE_LENGTH]
                    for member in (branch[0], branch[-1])
                )
                prefix_len = next(
                    (i for i, (a, b) in enumerate(zip(first, last)) if a != b),
                    len(first),
                )
                node_depth = depth + prefix_len
                terminals = [
                    member for member in branch if len(paths[member]) == node_depth
                ]
                max_remaining = max(
                    weight_after[member][node_depth - 1] for member in branch
                )
                siblings.append(
                    _Node(
                        np.array(first[:prefix_len]),
                        terminals,
                        self._sizes[branch].min(),
                        max_remaining,
                    )
                )
                stack.append(
                    (siblings[-1].children, branch[len(terminals) :], node_depth)
                )

    def join(self, probes: pa.Table, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and member row indices of pairs with Jaccard similarity of at least ``min_percent``."""
        batch_size = max(1, _CELLS_PER_WALK // len(self._tokens))
        pairs = [np.empty((2, 0), np.int64)]
        for start in range(0, len(probes), batch_size):
            for matches, member in self._walk(
                TokenSets.of(probes.slice(start, batch_size)), min_percent
            ):
                pairs.append(np.stack([start + matches, np.full(len(matches), member)]))
        return tuple(np.concatenate(pairs, axis=1))

    def _walk(
        self, probes: TokenSets, min_percent: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Traverse the tree with all probes at once, pruning those whose overlap cannot reach the threshold."""
        token_idx = np.minimum(
            np.searchsorted(self._tokens, probes.tokens), len(self._tokens) - 1
        )
        in_tree = self._tokens[token_idx] == probes.tokens
        weights = np.zeros((len(self._tokens) + 1, len(probes.sizes)), np.int32)
        weights[
            self._ranks[token_idx[in_tree]],
            offsets_to_segment_ids(probes.bounds)[in_tree],
        ] = probes.weights[in_tree]
        suffix_weights = weights[::-1].cumsum(axis=0, dtype=np.int32)[::-1]

        def meets_threshold(
            overlap: np.ndarray, probe_idx: np.ndarray, size: np.ndarray | int
        ) -> np.ndarray:
            return (100 + min_percent) * overlap >= min_percent * (
                probes.sizes[probe_idx] + size
            )

        all_probes = np.arange(len(probes.sizes))
        stack = [(node, all_probes, 0) for node in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + weights[node.edge[:, None], active].sum(axis=0)
            for member in node.ending:
                yield active[
                    meets_threshold(overlap, active, self._sizes[member])
                ], member
            if node.children:
                max_overlap = overlap + np.minimum(
                    suffix_weights[node.edge[-1] + 1, active], node.most_remaining
                )
                can_match = meets_threshold(
                    max_overlap, active, np.maximum(max_overlap, node.least_size)
                )
                if can_match.any():
                    child_state = active[can_match], overlap[can_match]
                    stack += [(child, *child_state) for child in node.children]
