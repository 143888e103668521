"""Byte-pair encoding (BPE) merges of adjacent symbols, ordered by vocabulary score.

A segment's merge candidates are the adjacent pairs that form a vocabulary piece. The top-scoring
pair is merged (leftmost on ties), and the pairs it forms with its neighbours become candidates.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from driftwork.llm.arrays import lengths_to_offsets

# Segments up to this length are merged in vectorized batches, one per row. Longer ones use a heap.
MAX_ROW_WIDTH = 64

# Tombstone for a symbol that was merged into its left neighbour.
REMOVED_SYMBOL = -1


class MergeTable:
    """Lookup table from symbol pairs to the id and score of the piece they form.

    A symbol is a piece id, or `size` plus the code point of an out-of-vocabulary character.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], size: int):
        self.size = size
        self.character_symbols = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, (piece_id, _) in pieces.items():
            if len(piece) == 1:
                self.character_symbols[ord(piece)] = piece_id

        def get_symbol(part: str) -> int | None:
            if len(part) == 1:
                return int(self.character_symbols[ord(part)])
            return pieces[part][0] if part in pieces else None

        self._pairs = {
            left << 32 | right: entry
            for piece, entry in pieces.items()
            for split_pos in range(1, len(piece))
            if (left := get_symbol(piece[:split_pos])) is not None
            and (right := get_symbol(piece[split_pos:])) is not None
        }
        self._index = pd.Index(list(self._pairs), dtype=np.int64)
        ids, scores = zip(*self._pairs.values(), (REMOVED_SYMBOL, -np.inf), strict=True)
        self._ids = np.array(ids, np.int32)
        self._scores = np.array(scores, np.float32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges in place within consecutive segments of the given lengths."""
        starts = lengths_to_offsets(lengths)[:-1]
        for width in np.unique(lengths[lengths > 1]).tolist():
            indices = starts[lengths == width, None] + np.arange(width)
            if width <= MAX_ROW_WIDTH:
                symbols[indices] = self._merge_rows(symbols[indices])
            else:
                for row in indices:
                    symbols[row] = self._merge_one(symbols[row].tolist())

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge the top-scoring pair of every row at once, repeating until no candidates remain."""
        width = rows.shape[1]
        symbols = rows.ravel()
        indices = np.arange(len(symbols))
        prev_idx = np.where(indices % width > 0, indices - 1, REMOVED_SYMBOL)
        next_idx = np.where(indices % width < width - 1, indices + 1, REMOVED_SYMBOL)
        scores = np.full(len(symbols), -np.inf, np.float32)
        merged_ids = np.empty_like(symbols)

        def update_candidates(left: np.ndarray) -> None:
            pairs = symbols[left].astype(np.int64) << 32 | symbols[next_idx[left]]
            pair_idx = self._index.get_indexer(pairs)
            scores[left], merged_ids[left] = self._scores[pair_idx], self._ids[pair_idx]

        update_candidates(indices[next_idx != REMOVED_SYMBOL])
        active_rows = np.arange(len(rows))
        while len(active_rows):
            left = active_rows * width + scores.reshape(rows.shape)[active_rows].argmax(
                axis=1
            )
            can_merge = scores[left] > -np.inf
            active_rows, left = active_rows[can_merge], left[can_merge]
            right = next_idx[left]
            symbols[left], symbols[right] = merged_ids[left], REMOVED_SYMBOL
            scores[left] = scores[right] = -np.inf
            next_idx[left] = next_idx[right]
            non_tail = left[next_idx[left] != REMOVED_SYMBOL]
            previous = prev_idx[left]
            prev_idx[next_idx[non_tail]] = non_tail
            update_candidates(
                np.concatenate([non_tail, previous[previous != REMOVED_SYMBOL]])
            )
        return symbols.reshape(rows.shape)

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one segment in O(n log n) time using a heap, skipping stale entries."""
        prev_idx = [REMOVED_SYMBOL, *range(len(symbols) - 1)]
        next_idx = [*range(1, len(symbols)), REMOVED_SYMBOL]
        heap = []

        def get_pair_key(left: int) -> int | None:
            if REMOVED_SYMBOL in (left, next_idx[left], symbols[left]):
                return None
            return symbols[left] << 32 | symbols[next_idx[left]]

        def push_candidate(left: int) -> None:
            if (pair := get_pair_key(left)) in self._pairs:
                heapq.heappush(heap, (-self._pairs[pair][1], left, pair))

        for idx in range(len(symbols)):
            push_candidate(idx)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if pair == get_pair_key(left):
                right = next_idx[left]
                symbols[left], symbols[right] = self._pairs[pair][0], REMOVED_SYMBOL
                next_idx[left] = next_idx[right]
                if next_idx[left] != REMOVED_SYMBOL:
                    prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols
