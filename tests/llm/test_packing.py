"""Tests for token ID parity with the tokenizers library and lossless sequence packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftwork.llm.jobs import PACKING_TOKENIZER
from driftwork.llm.packing import (
    PackingConfig,
    assemble,
    pack_balanced,
    pack_documents,
    with_checksums,
)
from driftwork.llm.tables import resolve_tokenizer_path
from driftwork.llm.tokens import TOKEN_ID_DTYPE, token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SMALL_PACKING_CONFIG = PackingConfig(capacity=256, quadratic=0.01, shard_bytes=100_000)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack(ids):
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


def pack(docs):
    return pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=1,
        packing=SMALL_PACKING_CONFIG,
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    words = generate_words(13, 900, "aeiostnrÉß'.,1 ")
    return EDGE_CASE_TEXTS + [
        " ".join(rng.choices(words, k=rng.randrange(150))) for _ in range(300)
    ]


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 50))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(
    lengths, min_fragment
):
    config = PackingConfig(capacity=40, quadratic=0.5, min_fragment=min_fragment)
    placements, final_costs = pack_balanced(lengths, config)
    used, costs = ([0] * -(-sum(lengths) // 40) for _ in range(2))
    remaining, requested_lengths = list(lengths), []
    for piece, start, sequence, offset, placed_length in placements:
        requested_lengths.append(remaining[piece])
        candidate_costs = [
            cost
            for cost, n_tokens in zip(costs, used, strict=True)
            if n_tokens + remaining[piece] <= 40
        ]
        if sequence == len(used):
            assert not candidate_costs and 40 - min(used) < min_fragment
            used, costs = [*used, 0], [*costs, 0]
        if candidate_costs:
            assert (costs[sequence], placed_length) == (
                min(candidate_costs),
                remaining[piece],
            )
        assert (offset, start) == (used[sequence], lengths[piece] - remaining[piece])
        remaining[piece] -= placed_length
        used[sequence] += placed_length
        costs[sequence] += config.cost(placed_length)
    assert requested_lengths == sorted(requested_lengths, reverse=True)
    assert (
        not any(remaining)
        and all(n_tokens <= 40 for n_tokens in used)
        and costs == list(final_costs)
    )


@pytest.mark.parametrize("lengths", [[1025] * 500, list(range(1, 2049)), [700] * 999])
def test_padding_stays_under_one_percent(lengths):
    _, costs = pack_balanced(lengths, PackingConfig())
    assert sum(lengths) > 0.99 * 2048 * len(costs)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, texts, name):
    actual = evaluate_column(
        spark, texts, token_ids(spark, "text", resolve_tokenizer_path(name))
    )
    assert list(map(unpack, actual)) == reference_token_ids(name, texts)


def test_pieces_reconstruct_documents_and_fill_sequences(spark, texts):
    pieces = pack(create_documents_df(spark, texts))
    rows = with_checksums(pieces).collect()
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.ids_crc32) == (
            len(tokens_by_doc[row.doc_id]),
            zlib.crc32(row.ids),
        )
        tokens_by_doc[row.doc_id] += unpack(row.ids)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.length) == (
            len(tokens_by_sequence[row.sequence_id]),
            len(unpack(row.ids)),
        )
        assert row.doc_tokens == len(tokens_by_doc[row.doc_id])
        tokens_by_sequence[row.sequence_id] += unpack(row.ids)
    assert tokens_by_doc == dict(
        enumerate([*ids, 1] for ids in reference_token_ids(PACKING_TOKENIZER, texts))
    )
    assert sum(map(len, tokens_by_sequence.values())) > 0.98 * 256 * len(
        tokens_by_sequence
    )

    for row in assemble(pieces, pad_id=7, packing=SMALL_PACKING_CONFIG).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert (
            unpack(row.ids) == tokens_by_sequence.pop(row.sequence_id) + [7] * padding
        )
    assert not tokens_by_sequence


def test_packing_ignores_duplicates_null_ids_partitioning_and_extra_columns(
    spark, texts
):
    docs = create_documents_df(spark, texts)
    null_id_df = spark.createDataFrame([(None, "text")], docs.schema)
    noisy_df = with_conflicting_columns(
        docs.union(docs).union(null_id_df), "ids", "start", "shard"
    )
    assert collect_sorted_rows(pack(noisy_df.repartition(5))) == collect_sorted_rows(
        pack(docs)
    )


def test_handles_empty_input_and_null_text(spark):
    assert pack(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        pack(create_documents_df(spark, [None])), "doc_id", "length", "offset"
    ) == [(0, 1, 0)]
