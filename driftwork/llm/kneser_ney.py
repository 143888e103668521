"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

An n-gram hash packs the 16-bit hashes of its characters, with the last character in the lowest
bits. The context can be extracted with a shift and the suffixes with a mask, so a model only needs
the highest-order n-gram counts. Each order is stored as sorted arrays of hashes.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftwork.llm import arrays

ORDER = 4
SYMBOL_BITS = 16

# Letters and combining marks hash to 1 and up. Any other character is a word boundary, hashed to 0.
SYMBOLS = 65_521


def word_ngrams(words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Return the n-gram hashes and the letter count of each word.

    One n-gram ends at each letter and at each word end. Words are lowercased, and contexts never
    cross a word boundary.
    """
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(words).cast(pa.string()), "", " "
    )
    text = arrays.text_bytes(padded).tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    categories = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        categories[code_point] = ord(unicodedata.category(chr(code_point))[0])
    categories = categories[code_points]
    in_word = (categories == ord("L")) | (categories == ord("M"))
    symbols = (code_points % (SYMBOLS - 1) + 1).astype(np.uint64) * in_word

    hashes = symbols
    follows_letter = np.roll(in_word, 1)
    for _ in range(ORDER - 1):
        hashes = (np.roll(hashes, 1) << SYMBOL_BITS) * follows_letter | symbols
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    ngrams = arrays.filter_list_elements(
        arrays.to_list_array(offsets, hashes), in_word | follows_letter
    )
    return ngrams, np.diff(arrays.lengths_to_offsets(categories == ord("L"))[offsets])


def _suffix_hashes(hashes: np.ndarray, order: int) -> np.ndarray:
    return hashes & np.uint64((1 << SYMBOL_BITS * order) - 1)


@dataclass(frozen=True)
class _SortedHashes:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, keys) % len(self.hashes)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel:
    """Character n-gram model for one language. Requires at least one n-gram count.

    Each order stores the discounted probabilities of its n-grams and the backoff weights of its
    contexts. Lower orders use continuation counts: how many distinct characters precede an n-gram.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(hashes)
        hashes = hashes[sort_indices]
        counts = counts[sort_indices]
        self._orders = []
        for lower_order in reversed(range(ORDER)):
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids = np.unique(
                hashes >> SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted = _SortedHashes(
                hashes, (counts - discount) / totals[context_ids]
            )
            backoff = _SortedHashes(
                contexts, discount * np.bincount(context_ids) / totals
            )
            self._orders.insert(0, (discounted, backoff))
            hashes, counts = np.unique(
                _suffix_hashes(hashes, lower_order), return_counts=True
            )

    def probabilities(self, hashes: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probs = np.full(len(hashes), 1 / SYMBOLS)
        for order, (discounted, backoff) in enumerate(self._orders, start=1):
            suffixes = _suffix_hashes(hashes, order)
            probs = (
                discounted.get(suffixes, 0)
                + backoff.get(suffixes >> SYMBOL_BITS, 1) * probs
            )
        return probs
