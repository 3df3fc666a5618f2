"""Join sets by Jaccard similarity using a prefix tree.

Each set is a token sequence in a global order, most frequent first, so similar sets share a long
prefix. A token's weight is the number of elements it represents. Probe sets traverse the tree as a
batch: the overlap with an edge is computed once for all sets below it, and a subtree is pruned for
a probe as soon as the remaining weight of either the probe or the subtree is too small to reach the
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from os.path import commonprefix

import numpy as np

from lossledger.llm.words import offsets


@dataclass(frozen=True)
class TokenSets:
    """Sets stored as ascending ``tokens`` arrays. ``sizes`` also counts elements unique to a set."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


@dataclass
class _Node:
    """A trie node with its incoming ``edge`` tokens and pruning bounds for all sets in its subtree."""

    edge: np.ndarray
    least_size: int
    most_remaining: int
    ending: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of sets, whose tokens are indexes into ``weights``."""

    def __init__(self, sets: TokenSets, weights: np.ndarray) -> None:
        self._sizes = sets.sizes
        self._weights = weights
        self._roots = []
        paths = [tokens.tolist() for tokens in sets.tokens]
        total_weights = np.array([weights[tokens].sum() for tokens in sets.tokens])
        stack = [(self._roots, sorted(range(len(paths)), key=paths.__getitem__), 0, 0)]
        while stack:
            siblings, subtree_set_ids, depth, parent_weight = stack.pop()
            for _, group in groupby(
                subtree_set_ids, lambda set_id: paths[set_id][depth]
            ):
                set_ids = list(group)
                end = len(commonprefix([paths[set_ids[0]], paths[set_ids[-1]]]))
                edge = sets.tokens[set_ids[0]][depth:end]
                prefix_weight = parent_weight + weights[edge].sum()
                node = _Node(
                    edge,
                    sets.sizes[set_ids].min(),
                    total_weights[set_ids].max() - prefix_weight,
                )
                node.ending = [
                    set_id for set_id in set_ids if len(paths[set_id]) == end
                ]
                siblings.append(node)
                stack.append(
                    (node.children, set_ids[len(node.ending) :], end, prefix_weight)
                )

    def links(self, probes: TokenSets, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of probes (rows) by stored sets, true where similarity >= ``threshold``."""
        n_probes = len(probes.sizes)
        n_tokens = len(self._weights)
        tokens = np.concatenate(probes.tokens)
        probe_ids = np.repeat(
            np.arange(n_probes), [len(probe_tokens) for probe_tokens in probes.tokens]
        )
        weight_matrix = np.zeros(
            (n_tokens, n_probes), np.min_scalar_type(self._weights.max())
        )
        weight_matrix[tokens, probe_ids] = self._weights[tokens]
        keys = probe_ids * n_tokens + tokens
        prefix_sums = offsets(self._weights[tokens])
        end_sums = prefix_sums[np.searchsorted(probe_ids, np.arange(n_probes), "right")]

        matches = np.zeros((n_probes, len(self._sizes)), bool)
        stack = [(root, np.arange(n_probes), 0) for root in self._roots]
        while stack:
            node, active_ids, overlaps = stack.pop()
            overlaps = overlaps + weight_matrix[node.edge].sum(axis=0, dtype=np.uint32)[
                active_ids
            ].astype(int)
            positions = np.searchsorted(
                keys, active_ids * n_tokens + node.edge[-1], "right"
            )
            max_overlaps = overlaps + np.minimum(
                end_sums[active_ids] - prefix_sums[positions], node.most_remaining
            )
            is_candidate = is_similar(
                max_overlaps, probes.sizes[active_ids] + node.least_size, threshold
            )
            active_ids, overlaps = active_ids[is_candidate], overlaps[is_candidate]
            if len(active_ids):
                for set_id in node.ending:
                    size_sums = probes.sizes[active_ids] + self._sizes[set_id]
                    matches[active_ids, set_id] = is_similar(
                        overlaps, size_sums, threshold
                    )
                stack.extend((child, active_ids, overlaps) for child in node.children)
        return matches


def is_similar(overlap, size_sum, threshold: Fraction):
    """Check overlap / union >= ``threshold`` using integer arithmetic, on arrays or columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
