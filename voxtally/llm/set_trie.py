"""A trie of ordered sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once. A subtree is
pruned for a probe as soon as the remaining elements cannot bring its similarity up to the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Limits the size of the element-by-probe membership matrix.
_CELLS_PER_SEARCH = 2**22


class OrderedSet(NamedTuple):
    """A set's full ``size`` and, in ascending order, the ``elements`` it may share with other sets."""

    elements: np.ndarray
    size: int


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming edge label and the minimum set size and maximum stored length in its subtree."""

    edge: np.ndarray
    smallest: int
    longest: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


class SetTrie:
    """A path-compressed trie (radix tree) of non-empty sets of small non-negative integers."""

    def __init__(self, sets: Sequence[OrderedSet]):
        self._sets = sets
        self._roots: dict[int, _Node] = {}
        for set_index, (elements, size) in enumerate(sets):
            self._insert(elements, size).ending.append(set_index)

    def _insert(self, elements: np.ndarray, size: int) -> _Node:
        siblings, suffix = self._roots, elements
        while len(suffix):
            node = siblings.setdefault(suffix[0], _Node(suffix, size, len(elements)))
            mismatches = np.flatnonzero(
                node.edge[: len(suffix)] != suffix[: len(node.edge)]
            )
            prefix_len = (
                mismatches[0] if len(mismatches) else min(len(suffix), len(node.edge))
            )
            if prefix_len < len(node.edge):
                child, node.edge = node, node.edge[prefix_len:]
                node = siblings[suffix[0]] = _Node(
                    suffix[:prefix_len],
                    child.smallest,
                    child.longest,
                    {child.edge[0]: child},
                )
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, len(elements)
            )
            siblings = node.children
            suffix = suffix[prefix_len:]
        return node

    def search(
        self, probes: Sequence[OrderedSet], percent: int, owned_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for matches with a Jaccard similarity of at least ``percent`` percent.

        A pair is emitted only if ``owned_mask`` is true for its first common element.
        """
        batch_size = max(1, _CELLS_PER_SEARCH // len(owned_mask))
        for offset in range(0, len(probes), batch_size):
            for set_index, matches in self._traverse(
                probes[offset : offset + batch_size], percent, owned_mask
            ):
                yield set_index, matches + offset

    def _traverse(
        self, probes: Sequence[OrderedSet], percent: int, owned_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        membership = np.zeros((len(owned_mask), len(probes)), bool)
        for index, probe in enumerate(probes):
            membership[probe.elements, index] = True
        prefix_counts = np.cumsum(membership, axis=0, dtype=np.int32)
        probe_sizes = np.array([probe.size for probe in probes])

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return overlap * (100 + percent) >= percent * (probe_sizes[active] + size)

        stack = [
            (root, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots.values()
        ]
        while stack:
            node, depth, active, parent_overlap = stack.pop()
            hits = membership[node.edge].take(active, axis=1)
            overlap, depth = parent_overlap + hits.sum(
                axis=0, dtype=np.int32
            ), depth + len(node.edge)
            remaining = np.minimum(
                (prefix_counts[-1] - prefix_counts[node.edge[-1]])[active],
                node.longest - depth,
            )
            is_candidate = meets_threshold(overlap + remaining, active, node.smallest)
            is_first_overlap = is_candidate & (parent_overlap == 0) & (overlap > 0)
            is_candidate[is_first_overlap] = owned_mask[
                node.edge[hits[:, is_first_overlap].argmax(axis=0)]
            ]
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                stack.extend(
                    (child, depth, active, overlap) for child in node.children.values()
                )
                for index in node.ending:
                    if len(
                        matches := active[
                            meets_threshold(overlap, active, self._sets[index].size)
                        ]
                    ):
                        yield index, matches
