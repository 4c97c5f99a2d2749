"""Trie used by each Jaccard join task to compare two blocks of sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np

# Probes traverse the trie in batches, sized so the token-by-probe table fits in this many bytes.
_MAX_TABLE_CELLS = 2**25


@dataclass(slots=True)
class _Node:
    """A non-branching run of tokens, with size bounds for the sets in its subtree."""

    edge: np.ndarray
    most_tokens: int
    smallest_size: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie indexing the ``stored`` subset of ``sets`` for the others to probe.

    Each set is a sorted array of tokens from 0 to ``len(is_owned_token)`` - 1. Its true size in
    ``sizes`` may be larger, as that includes tokens unique to the set. A pair is reported only if
    ``is_owned_token`` marks its first common token, so pairs can be partitioned across tries.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        stored: np.ndarray,
        is_owned_token: np.ndarray,
    ):
        self._sets = sets
        self._sizes = sizes
        self._may_lead = is_owned_token
        self._roots: dict[int, _Node] = {}
        for index in stored.tolist():
            self._insert(index)

    def _insert(self, index: int) -> None:
        suffix = self._sets[index]
        size = int(self._sizes[index])
        n_tokens, siblings = len(suffix), self._roots
        while len(suffix):
            node = siblings.setdefault(suffix[0], _Node(suffix, n_tokens, size))
            mismatches = np.flatnonzero(
                node.edge[: len(suffix)] != suffix[: len(node.edge)]
            )
            prefix_len = (
                mismatches[0] if len(mismatches) else min(len(node.edge), len(suffix))
            )
            if prefix_len < len(node.edge):
                tail = replace(node, edge=node.edge[prefix_len:])
                node.edge, node.children, node.ending = (
                    node.edge[:prefix_len],
                    {tail.edge[0]: tail},
                    [],
                )
            node.most_tokens = max(node.most_tokens, n_tokens)
            node.smallest_size = min(node.smallest_size, size)
            suffix = suffix[prefix_len:]
            siblings = node.children
            if not len(suffix):
                node.ending.append(index)

    def matches(
        self, probes: np.ndarray, min_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices, each with the probes at least ``min_percent`` Jaccard-similar."""
        batch_size = max(1, _MAX_TABLE_CELLS // len(self._may_lead))
        for start in range(0, len(probes), batch_size):
            yield from self._descend(probes[start : start + batch_size], min_percent)

    def _descend(
        self, probes: np.ndarray, min_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie once for all ``probes``.

        A probe's overlap with a path is computed once for all sets below it. A probe is pruned from
        a subtree as soon as the remaining tokens, in either the probe or the subtree, are too few
        to reach the overlap required by even the subtree's smallest set.
        """
        n_tokens = len(self._may_lead)
        sizes = self._sizes[probes]
        lengths = [len(self._sets[probe]) for probe in probes]
        tokens = np.concatenate([self._sets[probe] for probe in probes])
        probe_indices = np.repeat(np.arange(len(probes)), lengths)
        has_token = np.zeros((n_tokens, len(probes)), bool)
        has_token[tokens, probe_indices] = True
        sorted_keys = probe_indices * n_tokens + tokens
        end_offsets = np.cumsum(lengths)

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return 100 * overlap >= min_percent * (size_sum - overlap)

        all_probes = np.arange(len(probes))
        zero_overlap = np.zeros(len(probes), np.int64)
        stack = [(root, 0, all_probes, zero_overlap) for root in self._roots.values()]
        while stack:
            node, depth, active, parent_overlap = stack.pop()
            hits, depth = has_token[node.edge], depth + len(node.edge)
            overlap = parent_overlap + hits.sum(axis=0, dtype=np.int32)[active]
            suffix_starts = np.searchsorted(
                sorted_keys, active * n_tokens + node.edge[-1], "right"
            )
            remaining = np.minimum(
                end_offsets[active] - suffix_starts, node.most_tokens - depth
            )
            keep_mask = meets_threshold(
                overlap + remaining, sizes[active] + node.smallest_size
            )
            is_first_hit = keep_mask & (parent_overlap == 0) & (overlap > 0)
            keep_mask[is_first_hit] = self._may_lead[
                node.edge[hits[:, active[is_first_hit]].argmax(axis=0)]
            ]
            active, overlap = active[keep_mask], overlap[keep_mask]
            if not len(active):
                continue
            for index in node.ending:
                yield index, probes[
                    active[meets_threshold(overlap, sizes[active] + self._sizes[index])]
                ]
            stack += [
                (child, depth, active, overlap) for child in node.children.values()
            ]
