"""Vectorised byte-pair encoding (BPE) using speculation and verification.

Greedy longest match proposes each word's tokens. The proposal equals the result of merging by rank
if and only if every adjacent pair is *compatible*: encoding the pair's symbols yields the same
pair. All pairs are checked in one batch, and only words that fail fall back to iterative merging.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from candlemill.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)

NO_MERGE_RANK = np.iinfo(np.int32).max
# Sentinel for a position covered by a token that starts earlier.
COVERED = -1
# Vectorised merging takes one pass per merge, so words longer than this use a heap instead.
_LONG_WORD = 48


class _PairHashTable:
    """A hash table from pairs of small integers to integers, with vectorised lookup."""

    def __init__(
        self, first: np.ndarray, second: np.ndarray, values: np.ndarray, default: int
    ):
        self._index = pd.Index(first.astype(np.int64) << 32 | second)
        self._values = np.append(values, default).astype(np.int32)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[
            self._index.get_indexer(first.astype(np.int64) << 32 | second)
        ]


class MergeTable:
    """A vocabulary's BPE merge rules. Words are passed as a flat array of unmerged symbols."""

    def __init__(self, merges: np.ndarray, size: int):
        """Build the table from (left, right, merged) id rows in rank order, for ``size`` tokens.

        Raises:
            ValueError: If a token is produced by more than one merge, or before its parts exist.
        """
        left, right, self._merged = merges.astype(np.int32).T
        ranks = np.arange(len(merges))
        self._rank_of_pair = _PairHashTable(left, right, ranks, NO_MERGE_RANK)
        self._made_at, self._left, self._right = np.full((3, size), -1, np.int32)
        self._made_at[self._merged] = ranks
        self._left[self._merged], self._right[self._merged] = left, right
        max_part_ranks = np.maximum(self._made_at[left], self._made_at[right])
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError("Each token must be made by one merge, after its parts.")
        self._build_trie()

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens of all words as a flat array, and the token count per word."""
        tokens = self.propose(symbols, lengths)
        is_start = tokens != COVERED
        proposed = tokens[is_start]
        word_ids = parent_indices(lengths)[is_start]
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(lengths), bool)
        failed[
            word_ids[
                pair_starts[
                    ~self.compatible(proposed[pair_starts], proposed[pair_starts + 1])
                ]
            ]
        ] = True
        fallback_mask = np.repeat(failed, lengths)
        tokens[fallback_mask] = self.merge(symbols[fallback_mask], lengths[failed])
        is_start = tokens != COVERED
        return tokens[is_start], list_sums(is_start, lengths)

    def propose(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokenise each word by greedy longest match, storing each token at its start position."""
        offsets = lengths_to_offsets(lengths)
        n_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(symbols))
        longest_match = symbols.copy()
        match_len = np.ones(len(symbols), np.int32)
        positions = np.flatnonzero(n_remaining > 1)
        depth = 1
        nodes = symbols[positions]
        while len(positions):
            nodes = self._child(nodes, symbols[positions + depth])
            depth += 1
            node_tokens = self._token_at[nodes]
            matched = np.flatnonzero(node_tokens >= 0)
            longest_match[positions[matched]], match_len[positions[matched]] = (
                node_tokens[matched],
                depth,
            )
            active = np.flatnonzero((nodes >= 0) & (n_remaining[positions] > depth))
            positions = positions[active]
            nodes = nodes[active]

        tokens = np.full(len(symbols), COVERED, np.int32)
        positions = offsets[:-1][lengths > 0]
        while len(positions):
            tokens[positions] = longest_match[positions]
            positions = (positions + match_len[positions])[
                match_len[positions] < n_remaining[positions]
            ]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs for which no merge crosses the token boundary.

        The merges of both tokens are undone in reverse rank order. At each step, the parts adjacent
        to the boundary must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE_RANK)
        while len(pair_ids):
            crosses_boundary = self._rank_of_pair(left, right) < rank_limit
            is_compatible[pair_ids[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            # Equal ranks merge leftmost first, so a boundary merge wins a tie with the right token.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            pair_ids = pair_ids[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each word by rank, leftmost first, storing each token at its start position."""
        tokens = symbols.copy()
        offsets = lengths_to_offsets(lengths)
        for word_id in np.flatnonzero(lengths > _LONG_WORD):
            span = slice(offsets[word_id], offsets[word_id + 1])
            tokens[span] = self._merge_long_word(symbols[span])

        positions = np.flatnonzero(np.repeat(lengths <= _LONG_WORD, lengths))
        word_ids = parent_indices(lengths)[positions]
        while len(positions):
            current = tokens[positions]
            starts, counts = find_runs(word_ids)
            ranks = self._rank_of_pair(current, np.roll(current, -1)).astype(np.int64)
            ranks[starts + counts - 1] = NO_MERGE_RANK
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            has_merge = best >> 32 != NO_MERGE_RANK
            merge_indices = best[has_merge] & 0xFFFFFFFF
            tokens[positions[merge_indices]] = self._merged[ranks[merge_indices]]
            tokens[positions[merge_indices + 1]] = COVERED
            active = np.repeat(has_merge, counts)
            active[merge_indices + 1] = False
            positions = positions[active]
            word_ids = word_ids[active]
        return tokens

    def _merge_long_word(self, symbols: np.ndarray) -> np.ndarray:
        tokens = np.append(symbols, COVERED)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        pair_ranks = np.append(
            self._rank_of_pair(symbols[:-1], symbols[1:]), NO_MERGE_RANK
        )
        heap = [
            (rank, pos)
            for pos, rank in enumerate(pair_ranks.tolist())
            if rank != NO_MERGE_RANK
        ]
        heapq.heapify(heap)
        while heap:
            rank, changed = heap[0][0], set()
            # A merge only enables later merges, so apply all of this rank before refreshing ranks.
            while heap and heap[0][0] == rank:
                pos = heapq.heappop(heap)[1]
                if pair_ranks[pos] == rank:
                    right_pos = next_pos[pos]
                    tokens[pos], tokens[right_pos] = self._merged[rank], COVERED
                    pair_ranks[pos] = pair_ranks[right_pos] = NO_MERGE_RANK
                    next_pos[pos], prev_pos[next_pos[right_pos]] = (
                        next_pos[right_pos],
                        pos,
                    )
                    changed.update((prev_pos[pos], pos))
            positions = [
                pos for pos in changed if pos >= 0 and next_pos[pos] < len(symbols)
            ]
            if positions:
                right_positions = [next_pos[pos] for pos in positions]
                pair_ranks[positions] = self._rank_of_pair(
                    tokens[positions], tokens[right_positions]
                )
                for entry in zip(pair_ranks[positions].tolist(), positions):
                    if entry[0] != NO_MERGE_RANK:
                        heapq.heappush(heap, entry)
        return tokens[:-1]

    def _build_trie(self) -> None:
        """Build a trie of reachable tokens: those whose symbols merge back into the same token.

        No other token can appear in an encoding. A single symbol's node id is the symbol's id.
        """
        vocab_size = len(self._made_at)
        token_symbols = [(token,) for token in range(vocab_size)]
        for token in self._merged.tolist():
            token_symbols[token] = (
                token_symbols[self._left[token]] + token_symbols[self._right[token]]
            )
        lengths = np.array([len(symbols) for symbols in token_symbols])
        flat = np.array(
            [symbol for symbols in token_symbols for symbol in symbols], np.int32
        )
        reachable = self.merge(flat, lengths)[
            lengths_to_offsets(lengths)[:-1]
        ] == np.arange(vocab_size)

        edges, terminals = {}, {}
        for token in np.flatnonzero(reachable).tolist():
            node, *rest = token_symbols[token]
            for symbol in rest:
                node = edges.setdefault((node, symbol), vocab_size + len(edges))
            terminals[node] = token
        parents, symbols = np.array(list(edges), np.int64).reshape(-1, 2).T
        self._child = _PairHashTable(
            parents, symbols, vocab_size + np.arange(len(edges)), -1
        )
        self._token_at = np.full(vocab_size + len(edges) + 1, -1, np.int32)
        self._token_at[list(terminals)] = list(terminals.values())
