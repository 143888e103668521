"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model.

Pieces do not cross word boundaries, so each batch is split into segments at word starts and the
`agenda` module applies merges once per distinct segment. The sentencepiece library loads the model,
normalises and decodes text, and verifies the token IDs of every distinct segment in every batch.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from driftwork.llm import arrays
from driftwork.llm.agenda import REMOVED_SYMBOL, MergeTable
from driftwork.llm.arrays import Words

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Approximate number of token IDs per decoding slice and of characters per verification line.
DECODED_IDS = 250_000
CHECKED_CHARACTERS = 256


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model that is shipped to executors as serialised bytes.

    If `verify` is set, a task fails when its token IDs differ from the sentencepiece library's.
    This happens for non-BPE models and for models with user-defined symbols.
    """

    proto: bytes
    verify: bool = True

    @classmethod
    def load(cls, path: str, *, verify: bool = True) -> "PieceModel":
        """Load a `.model` file. The file only needs to exist on the driver."""
        return cls(Path(path).read_bytes(), verify)

    def encode(self, text_col: Column | str) -> Column:
        """Encode the full text as token IDs, without BOS or EOS. Null or empty text yields none."""
        return arrays.map_text_batches(_Codec(self).encode, text_col, "array<int>")

    def decode(self, ids_col: Column | str) -> Column:
        """Decode token IDs to text. Nulls yield no text; out-of-range IDs decode as unknown."""
        codec = _Codec(self)

        def decode(batch: pa.Array) -> pa.Array:
            return codec.decode(batch)

        return arrow_udf(decode, "string")(array_compact(ids_col))

    def round_trip(self, text_col: Column | str) -> Column:
        """Encode and decode text in one worker, returning a struct of `ids` and `decoded`."""
        codec = _Codec(self)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return arrays.to_struct_array(ids=ids, decoded=codec.decode(ids))

        return arrays.map_text_batches(
            encode_and_decode, text_col, "ids array<int>, decoded string"
        )


class _Codec:
    """Executor-side encoder and decoder. Lookup tables are built lazily within the task."""

    def __init__(self, model: PieceModel):
        self.model = model

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.proto)

    @cached_property
    def pieces(self) -> dict[str, tuple[int, float]]:
        processor = self.library
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        return {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }

    @cached_property
    def merges(self) -> MergeTable:
        return MergeTable(self.pieces, len(self.library))

    @cached_property
    def crosses_words(self) -> bool:
        return any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
            for piece in self.pieces
        )

    @cached_property
    def byte_ids(self) -> np.ndarray | None:
        ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return np.array(ids, np.int32) if all(map(self.library.is_byte, ids)) else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = self._segments(
            [self.library.normalize(text) for text in texts.to_pylist()]
        )
        code_points = arrays.text_bytes(segments.distinct).view(np.uint32)
        lengths = arrays.byte_lengths(segments.distinct) // code_points.itemsize
        symbols = self.merges.character_symbols[code_points]
        self.merges.apply(symbols, lengths)
        merged = arrays.to_list_array(arrays.lengths_to_offsets(lengths), symbols)
        merged = arrays.filter_list_elements(merged, symbols != REMOVED_SYMBOL)
        if self.model.verify:
            self._verify(code_points, lengths, merged)
        return self._spell_unknown(segments.chain(merged))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = arrays.list_lengths(ids)
        texts = []
        for row_slice in arrays.iter_slices(lengths, DECODED_IDS):
            flat_ids = arrays.list_values(ids[row_slice])
            flat_ids = np.where(
                (flat_ids >= 0) & (flat_ids < len(self.library)),
                flat_ids,
                self.library.unk_id(),
            )
            offsets = arrays.lengths_to_offsets(lengths[row_slice])
            rows = (flat_ids[start:stop].tolist() for start, stop in pairwise(offsets))
            texts.append(
                pa.array(
                    [self.library.decode(row) if row else "" for row in rows], "str"
                )
            )
        return pa.concat_arrays(texts)

    def _segments(self, texts: list[str]) -> Words:
        """Split normalised texts before each run of spaces. Segments are UTF-32 bytes."""
        code_points = _code_points("".join(texts))
        text_offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(code_points) + 1, bool)
        if not self.crosses_words:
            is_space = code_points == ord(SPACE_MARKER)
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = arrays.to_binary_array(code_points, offsets)
        return Words.of_lists(
            arrays.to_list_array(np.searchsorted(offsets, text_offsets), segments)
        )

    def _spell_unknown(self, merged: pa.ListArray) -> pa.ListArray:
        """Encode unknown characters with byte fallback if available, else as one UNK ID per run."""
        symbols = arrays.list_values(merged)
        lengths = arrays.list_lengths(merged)
        is_unknown = symbols >= self.merges.size
        if not is_unknown.any():
            return merged
        offsets = arrays.lengths_to_offsets(lengths)
        if self.byte_ids is None:
            is_repeat = (
                is_unknown
                & np.roll(is_unknown, 1)
                & (arrays.positions_in_runs(lengths) > 0)
            )
            ids = np.where(is_unknown, self.library.unk_id(), symbols)
            return arrays.filter_list_elements(
                arrays.to_list_array(offsets, ids), ~is_repeat
            )
        code_points = (symbols[is_unknown] - self.merges.size).astype(np.uint32)
        ids_per_symbol = np.ones(len(symbols), np.int8)
        ids_per_symbol[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, ids_per_symbol)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self.merges.size] = self.byte_ids[utf8_bytes]
        return arrays.to_list_array(
            arrays.lengths_to_offsets(ids_per_symbol)[offsets], ids
        )

    def _verify(
        self, code_points: np.ndarray, lengths: np.ndarray, merged: pa.ListArray
    ) -> None:
        """Verify the token IDs of the distinct segments against the sentencepiece library.

        Segments are concatenated into short lines. A line ends wherever adjacent segments could
        merge: after a trailing space, or before a segment with no leading space.
        """
        if not len(lengths):
            return
        offsets = arrays.lengths_to_offsets(lengths)
        is_space = code_points == ord(SPACE_MARKER)
        inner_offsets = offsets[1:-1]
        is_line_break = (
            is_space[inner_offsets - 1] | ~is_space[inner_offsets] | self.crosses_words
        )
        is_line_break |= np.diff(offsets[:-1] // CHECKED_CHARACTERS) > 0
        line_offsets = np.flatnonzero(np.concatenate([[True], is_line_break, [True]]))
        actual = self._spell_unknown(
            Words(merged, np.arange(len(lengths)), line_offsets).chain(merged)
        )

        text = code_points.tobytes().decode("utf-32-le").replace(SPACE_MARKER, " ")
        prefix_length = len(self.library.normalize("a")) - 1
        lines = [
            text[start + prefix_length : stop]
            for start, stop in pairwise(offsets[line_offsets].tolist())
        ]
        # Skip lone spaces: they have nothing to merge and would reach the library as empty strings.
        actual = actual.filter(list(map(bool, lines)))
        lines = list(filter(None, lines))
        expected = self.library.encode(lines, num_threads=1)
        flat_expected = np.fromiter(chain.from_iterable(expected), np.int32)
        if not np.array_equal(arrays.list_values(actual), flat_expected):
            comparisons = zip(lines, actual.to_pylist(), expected, strict=True)
            line = next(
                line
                for line, actual_ids, expected_ids in comparisons
                if actual_ids != expected_ids
            )
            raise ValueError(
                f"the library encodes {line[:200]!r} otherwise; is the model BPE?"
            )
