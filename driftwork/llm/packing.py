"""Pack documents into training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of n tokens costs about
n + quadratic * n^2. Pieces are assigned longest first to the lowest-cost sequence with enough free
capacity. The corpus is hash-partitioned into shards of bounded size, which are packed in parallel.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    octet_length,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from driftwork.llm import arrays
from driftwork.llm.frames import select_texts_by_id
from driftwork.llm.tokens import TOKEN_ID_DTYPE, token_ids

PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, sequence_cost double, ids binary"""

# Low bits of a sequence ID that hold its index within the shard. The high bits hold the shard ID.
SEQUENCE_BITS = 32

# Per-document overhead in bytes, added to the text size when sizing shards.
ROW_BYTES = 128


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    `quadratic` defaults to 1 / (12 d), the cost of causal attention relative to the dense layers,
    for a model with hidden size d = 1024. A piece that fits in no existing sequence is split to
    fill a gap of at least `min_fragment` tokens; if there is no such gap, it starts a new sequence.
    Each shard holds about `shard_bytes` of text.
    """

    capacity: int = 2048
    quadratic: float = 1 / 12_288
    min_fragment: int = 16
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        if (
            min(self.capacity, self.min_fragment, self.shard_bytes) < 1
            or self.quadratic < 0
        ):
            raise ValueError(
                "sizes must be positive, and the quadratic cost not negative"
            )

    def cost(self, length: int) -> float:
        """Estimate the training cost of a piece with `length` tokens."""
        return length + self.quadratic * length**2


class _OpenSequences:
    """Open sequences, indexed by cost and fill level for placing pieces longest first."""

    def __init__(self, count: int, packing: PackingConfig):
        self.packing = packing
        self.used, self.costs = [], []
        self._by_cost, self._by_fill = [], []
        for _ in range(count):
            heapq.heappush(self._by_fill, (0, self._open()))

    def _open(self) -> int:
        self.used.append(0)
        self.costs.append(0.0)
        return len(self.used) - 1

    def _has_gap(self, length: int) -> bool:
        return (
            bool(self._by_fill)
            and self._by_fill[0][0] + length <= self.packing.capacity
        )

    def place(self, length: int) -> tuple[int, int, int]:
        """Place up to `length` tokens and return (sequence index, offset, tokens placed)."""
        while self._has_gap(length):
            _, seq_idx = heapq.heappop(self._by_fill)
            heapq.heappush(self._by_cost, (self.costs[seq_idx], seq_idx))
        if self._by_cost:
            _, seq_idx = heapq.heappop(self._by_cost)
        elif self._has_gap(self.packing.min_fragment):
            _, seq_idx = heapq.heappop(self._by_fill)
        else:
            seq_idx = self._open()
        offset = self.used[seq_idx]
        num_placed = min(length, self.packing.capacity - offset)
        self.used[seq_idx] += num_placed
        self.costs[seq_idx] += self.packing.cost(num_placed)
        heapq.heappush(self._by_fill, (self.used[seq_idx], seq_idx))
        return seq_idx, offset, num_placed


def pack_balanced(
    lengths: Sequence[int], packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces into as few sequences as possible and return the placements and sequence costs.

    Each placement is a row of (piece index, offset in piece, sequence index, offset in sequence,
    token count).
    """
    sequences = _OpenSequences(math.ceil(sum(lengths) / packing.capacity), packing)
    pending = sorted(
        (-length, piece_idx, 0) for piece_idx, length in enumerate(lengths)
    )
    placements = []
    while pending:
        neg_length, piece_idx, piece_offset = heapq.heappop(pending)
        seq_idx, offset, num_placed = sequences.place(-neg_length)
        placements.append((piece_idx, piece_offset, seq_idx, offset, num_placed))
        if num_placed < -neg_length:
            heapq.heappush(
                pending, (neg_length + num_placed, piece_idx, piece_offset + num_placed)
            )
    return np.array(placements, np.int64).reshape(-1, 5), np.array(sequences.costs)


def _pack_shard(pieces: pa.Table, packing: PackingConfig) -> pa.Table:
    pieces = pieces.sort_by(
        [("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")]
    )
    ids = pieces["ids"].combine_chunks()
    placements, costs = pack_balanced(
        (arrays.byte_lengths(ids) // TOKEN_ID_DTYPE.itemsize).tolist(), packing
    )
    piece_idx, piece_offset, seq_idx, offset, length = placements[
        np.lexsort(placements.T[1::-1])
    ].T
    metadata = pieces.drop_columns("ids").take(piece_idx)
    return pa.table(
        {
            "doc_id": metadata["doc_id"],
            "start": metadata["start"].to_numpy() + piece_offset,
            "length": length,
            "doc_tokens": metadata["doc_tokens"],
            "sequence_id": metadata["shard"].to_numpy() << SEQUENCE_BITS | seq_idx,
            "offset": offset,
            "sequence_cost": costs[seq_idx],
            "ids": arrays.to_binary_array(
                arrays.text_bytes(ids).view(TOKEN_ID_DTYPE),
                arrays.lengths_to_offsets(length),
            ),
        }
    )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    *,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and pack all tokens into `PIECE_SCHEMA` rows.

    Documents are split into sequence-length chunks that are sharded independently, so a very long
    document does not cause skew. Null or empty text yields only `end_id`. Documents are
    deduplicated with `deduplicate_by_key`, length ties are broken by ID, and all other columns are
    ignored.
    """
    docs_df = select_texts_by_id(docs_df, key_col, text_col)
    total_bytes = docs_df.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / packing.shard_bytes)

    end_token = lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())
    ids = concat(token_ids(docs_df.sparkSession, "text", tokenizer_path), end_token)
    chunk_starts = sequence(lit(0), col("doc_tokens") - 1, lit(packing.capacity))
    chunk = substring(
        "ids",
        col("start") * TOKEN_ID_DTYPE.itemsize + 1,
        packing.capacity * TOKEN_ID_DTYPE.itemsize,
    )
    chunks_df = (
        docs_df.select("doc_id", ids.alias("ids"))
        .withColumn(
            "doc_tokens", (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
        )
        .withColumn("start", explode(chunk_starts))
        .withColumn("ids", chunk)
        .withColumn("shard", pmod(xxhash64("doc_id", "start"), lit(num_shards)))
    )

    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_shard(pieces, packing)

    return chunks_df.groupBy("shard").applyInArrow(pack, PIECE_SCHEMA)


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum column for verifying copies of each piece's token IDs."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ("sequence_id", "offset", "sequence_cost", "ids")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols
    )


def assemble(
    pieces_df: DataFrame, *, pad_id: int, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, binary `ids` and piece `offsets`.

    Each sequence is padded to capacity unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(
        bit_count("n_tokens") > 1, packing.capacity - col("n_tokens")
    ).otherwise(0)
    padding = unhex(
        repeat(
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        concat(concatenated_ids, padding).alias("ids"),
        col("pieces.offset").alias("offsets"),
    )
