"""Helpers for processing Arrow text batches within a task, in slices of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Target bytes of text per slice. A longer document is processed whole rather than split.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's run, given consecutive run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run delimited by `offsets`, returning zero for empty runs."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(column: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or zero for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def list_values(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def filter_list_elements(column: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter each list's elements using a boolean mask over the flattened values."""
    offsets = lengths_to_offsets(mask)[lengths_to_offsets(list_lengths(column))]
    return to_list_array(offsets, column.flatten().filter(mask))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy()


def text_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate the UTF-8 bytes of all texts."""
    joined = pc.binary_join(
        to_list_array(np.array([0, len(texts)]), texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each run delimited by `offsets`."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def iter_slices(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes add up to about `target_size`.

    Unused memory is released to the OS after the last slice. Workers are reused across jobs, and
    the Arrow and NumPy allocators would otherwise each retain their peak allocation.
    """
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    yield from (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to slices of whole, sanitized texts in an Arrow UDF of type `return_type`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(byte_lengths(texts))]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


@dataclass(frozen=True)
class Words:
    """Texts as dictionary-encoded words, so that expensive work runs once per distinct word.

    Text i consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, words: pa.ListArray) -> "Words":
        """Dictionary-encode an array holding one list of words per text."""
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(list_lengths(words)),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        return cls.of_lists(
            filter_list_elements(tokens, byte_lengths(tokens.flatten()) > 0)
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return run_sums(word_values[self.codes], self.bounds)

    def chain(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word lists for each text, in word order."""
        gathered = word_lists.take(self.codes)
        return to_list_array(
            lengths_to_offsets(list_lengths(gathered))[self.bounds], gathered.flatten()
        )
