"""Subword segmentation lattices and forward-backward sums over their paths.

A node is a byte boundary in a word, and an edge is a vocabulary piece that matches the bytes
between two nodes. Computation is vectorised across all words in a batch, one byte offset at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from driftwork.llm import arrays


class PieceTrie:
    """Byte trie of vocabulary pieces. The transition from node n on byte b has key n * 256 + b."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions, terminals = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals[node] = piece_id
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, indices into `starts`, piece ids) for matches within `max_lengths`."""
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while len(active):
            nodes = (
                self._steps.get_indexer(nodes << 8 | data[starts[active] + length]) + 1
            )
            length += 1
            piece_ids = self._piece_at[nodes]
            yield length, active[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = (nodes > 0) & (max_lengths[active] > length)
            active = active[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """Segmentation lattices for a batch of non-empty words. Every single byte must be a piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        lengths = arrays.byte_lengths(words)
        self._lengths = lengths
        self._firsts = arrays.lengths_to_offsets(lengths + 1)[:-1]
        offsets = arrays.positions_in_runs(lengths)
        downcast_offsets = offsets.astype(np.min_scalar_type(lengths.max(initial=0)))
        starts = np.argsort(downcast_offsets, kind="stable")
        offsets = offsets[starts]
        word_ids = arrays.parent_indices(lengths)[starts]
        nodes = starts + word_ids
        max_lengths = lengths[word_ids] - offsets

        sources = [np.empty(0, int)]
        pieces = [np.empty(0, np.int32)]
        layers = []
        n_edges = 0
        for length, matched, piece_ids in trie.matches(
            arrays.text_bytes(words), starts, max_lengths
        ):
            bounds = np.flatnonzero(np.diff(offsets[matched], prepend=-1, append=-1))
            layer_offsets = offsets[matched[bounds[:-1]]]
            layers.append(
                [
                    layer_offsets,
                    np.full_like(layer_offsets, length),
                    n_edges + bounds[:-1],
                    n_edges + bounds[1:],
                ]
            )
            sources.append(nodes[matched])
            pieces.append(piece_ids)
            n_edges += len(matched)
        self._sources = np.concatenate(sources)
        self._pieces = np.concatenate(pieces)
        layer_table = np.concatenate([np.empty((4, 0), int), *layers], axis=1)
        self._layers = layer_table[1:, np.argsort(layer_table[0], kind="stable")].T

    def _edges(
        self, direction: int = 1
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (sources, targets, piece ids) per (offset, length) edge group, in offset order."""
        for length, start, end in self._layers[::direction]:
            sources = self._sources[start:end]
            yield sources, sources + length, self._pieces[start:end]

    def _only(self, nodes: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        log_sums = np.full(self._lengths.sum() + len(self._lengths), -np.inf)
        log_sums[nodes] = values
        return log_sums

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        log_alpha = self._only(self._firsts, 0.0)
        for src, dst, piece_ids in self._edges():
            log_alpha[dst] = np.logaddexp(
                log_alpha[dst], log_alpha[src] + log_weights[piece_ids]
            )
        return log_alpha

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all segmentations of each word."""
        return self._forward(log_weights)[self._firsts + self._lengths]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `word_counts`."""
        end_nodes = self._firsts + self._lengths
        log_alpha = self._forward(log_weights)
        log_beta = self._only(end_nodes, np.log(word_counts) - log_alpha[end_nodes])
        counts = np.zeros(len(log_weights))
        for src, dst, piece_ids in self._edges(-1):
            edge_log_beta = log_weights[piece_ids] + log_beta[dst]
            log_beta[src] = np.logaddexp(log_beta[src], edge_log_beta)
            np.add.at(counts, piece_ids, np.exp(log_alpha[src] + edge_log_beta))
        return counts
