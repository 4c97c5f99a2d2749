"""Vectorized byte-pair encoding using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if every adjacent pair is compatible: encoding
the pair's bytes in isolation yields the same two tokens (Berglund and van der Merwe, 2023). Greedy
longest matches can therefore be verified, and only words that fail need iterative merging.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from patronscope.llm.batches import filter_list_items

_NO_TOKEN = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeRules:
    """A vocabulary of byte strings and its ranked merges.

    The tokenization methods take the concatenated bytes of all words, plus word offsets or each
    byte's word index. ``speculate`` and ``merge_exactly`` store each token at the position of its
    first byte, and -1 elsewhere.
    """

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        rules = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        self._left, self._right, self._made = rules.T.copy()
        self._n_ids = max(ids.values()) + 1
        self._pairs = pd.Index(self._left.astype(np.int64) * self._n_ids + self._right)
        self._byte_tokens = np.array(
            [ids[bytes([byte])] for byte in range(256)], np.int32
        )
        self._born = np.full(self._n_ids, _NO_TOKEN, np.int32)
        self._born[self._made] = ranks = np.arange(len(rules))
        if (self._born[self._made] != ranks).any() or (
            self._born[rules[:, :2].T] >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, ranked after those of its parts"
            )
        reachable = self._reachable_tokens()
        self._build_trie(
            {token_bytes: id_ for token_bytes, id_ in ids.items() if reachable[id_]}
        )

    def _reachable_tokens(self) -> np.ndarray:
        """Return a mask of the tokens that encode to themselves; only these occur in encodings."""
        reachable = np.zeros(self._n_ids, bool)
        reachable[self._byte_tokens] = True
        reachable[self._made] = self.compatible(
            self._left, self._right, self._born[self._made]
        )
        while True:
            newly_unreachable = reachable[self._made] & ~(
                reachable[self._left] & reachable[self._right]
            )
            if not newly_unreachable.any():
                return reachable
            reachable[self._made[newly_unreachable]] = False

    def _build_trie(self, ids: Mapping[bytes, int]) -> None:
        """Build the token trie. ``_edges[n]`` is the edge into node n: ``parent * 256 + byte``."""
        prefixes = sorted(
            {token[:n] for token in ids for n in range(1, len(token) + 1)}
        )
        nodes = {b"": _NO_TOKEN} | {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self._first_nodes = np.array([nodes[bytes([byte])] for byte in range(256)])
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        longest_match = {b"": (_NO_TOKEN, 0)}
        for prefix in prefixes:
            longest_match[prefix] = (
                (ids[prefix], len(prefix))
                if prefix in ids
                else longest_match[prefix[:-1]]
            )
        self._best_token, self._best_length = np.array(
            [longest_match[p] for p in prefixes], np.int32
        ).T

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``; return the tokens and per-word offsets."""
        word_index = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        tokens = self.speculate(data, offsets)
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        same_word = word_index[positions[:-1]] == word_index[positions[1:]]
        left_pos = positions[:-1][same_word]
        right_pos = positions[1:][same_word]
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_index[left_pos[~self.compatible(tokens[left_pos], tokens[right_pos])]]
        ] = True
        fallback_mask = failed[word_index]
        tokens[fallback_mask] = self.merge_exactly(
            data[fallback_mask], word_index[fallback_mask]
        )
        return filter_list_items(tokens, offsets, tokens != _NO_TOKEN)

    def speculate(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word from left to right by greedy longest match."""
        positions = np.arange(len(data))
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - positions
        nodes = self._first_nodes[data]
        active = positions[remaining_bytes > 1]
        depth = 1
        while len(active):
            children = self._edges.get_indexer(
                nodes[active] * 256 + data[active + depth]
            )
            active = active[children != _NO_TOKEN]
            depth = depth + 1
            nodes[active] = children[children != _NO_TOKEN]
            active = active[remaining_bytes[active] > depth]

        # Pointer doubling keeps the iteration count low, even for a very long word.
        lengths = self._best_length[nodes]
        jumps = np.append(
            np.where(lengths < remaining_bytes, positions + lengths, len(data)),
            len(data),
        )
        token_starts = offsets[:-1][np.diff(offsets) > 0]
        while len(next_starts := jumps[token_starts][jumps[token_starts] < len(data)]):
            token_starts = np.concatenate([token_starts, next_starts])
            jumps = jumps[jumps]
        tokens = np.full(len(data), _NO_TOKEN, np.int32)
        tokens[token_starts] = self._best_token[nodes[token_starts]]
        return tokens

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check for each pair that no merge ranked below ``rank_limit`` crosses the token boundary.

        Undoes the two tokens' merges in reverse order, checking whether the sub-tokens adjacent to
        the boundary would have merged earlier. Rank ties go to the leftmost merge.
        """
        result = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            crosses_boundary = self._rank(left, right) < rank_limit
            result[active_pairs[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            unresolved = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) != _NO_TOKEN)
            )
            active_pairs = active_pairs[unresolved]
            left_rank = left_rank[unresolved]
            right_rank = right_rank[unresolved]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left[unresolved])
            right = np.where(undo_left, right[unresolved], self._left[right_rank])
        return result

    def merge_exactly(self, data: np.ndarray, word_index: np.ndarray) -> np.ndarray:
        """Run standard BPE, applying each word's lowest-rank remaining merge in every iteration."""
        result = np.full(len(data), _NO_TOKEN, np.int32)
        positions = np.arange(len(data), dtype=np.int32)
        tokens = self._byte_tokens[data]
        ranks = np.full(len(data), _NO_TOKEN, np.int32)
        while len(positions):
            ends = np.append(
                np.flatnonzero(word_index[1:] != word_index[:-1]) + 1, len(word_index)
            )
            lengths = np.diff(ends, prepend=0)
            ranks[ends - 1] = _NO_MERGE_RANK
            unranked = np.flatnonzero(ranks == _NO_TOKEN)
            ranks[unranked] = self._rank(tokens[unranked], tokens[unranked + 1])

            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks != _NO_MERGE_RANK
            result[positions[~is_active]] = tokens[~is_active]
            merge_indices = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[merge_indices] = self._made[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = _NO_TOKEN
            is_active[merge_indices + 1] = False
            active = np.flatnonzero(is_active)
            positions = positions[active]
            word_index = word_index[active]
            tokens = tokens[active]
            ranks = ranks[active]
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._n_ids + right)
        return np.where(ranks == _NO_TOKEN, _NO_MERGE_RANK, ranks)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    index = np.arange(len(positions))
    run_starts = np.maximum.accumulate(index * (np.diff(positions, prepend=-2) > 1))
    return positions[(index - run_starts) & 1 == 0]
