"""Tests comparing BPE merges to a naive implementation and encoding to SentencePiece."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from driftwork.llm.agenda import REMOVED_SYMBOL, MergeTable
from driftwork.llm.jobs import PIECE_MODEL
from driftwork.llm.pieces import PieceModel
from driftwork.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    create_documents_df,
    build_sentencepiece_model,
)

# Piece scores, including ties. "c" appears within a piece but is not in the vocabulary itself.
SCORES = {
    "a": 0,
    "b": 0,
    "aa": -1,
    "ab": -1,
    "ba": -2,
    "aaa": -1,
    "aab": -3,
    "ca": -2,
    "abab": 0,
}
PIECES = {
    piece: (piece_id, score) for piece_id, (piece, score) in enumerate(SCORES.items())
}
MERGES = MergeTable(PIECES, len(PIECES))

# Appending these bytes to a serialized model overrides its type with "unigram".
UNIGRAM_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def merge_slowly(text):
    parts = list(text)
    while candidates := [
        (-SCORES[pair], index)
        for index in range(len(parts) - 1)
        if (pair := parts[index] + parts[index + 1]) in SCORES
    ]:
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [
        PIECES[part][0] if part in PIECES else len(PIECES) + ord(part) for part in parts
    ]


@hypothesis_settings(deadline=None)
@given(
    st.lists(
        st.text("abc", min_size=1) | st.text("abc", min_size=65, max_size=99),
        min_size=1,
    )
)
def test_merges_highest_scoring_pair_with_leftmost_tie_break(segments):
    symbols = MERGES.character_symbols[
        [ord(character) for character in "".join(segments)]
    ]
    MERGES.apply(symbols, np.array([len(segment) for segment in segments]))
    assert symbols[symbols != REMOVED_SYMBOL].tolist() == sum(
        map(merge_slowly, segments), []
    )


def test_encode_and_decode_match_sentencepiece(spark, model, library):
    rng = random.Random(3)
    alphabet = "the quick brown fox     \n\t▁.,0éßЖ語𝒳🦜\x00"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *EDGE_CASE_TEXTS]
    expected = [library.encode(text or "") for text in texts]
    results = evaluate_column(spark, texts, model.round_trip("text"))
    assert [row.ids for row in results] == expected
    assert [row.decoded for row in results] == [
        library.decode(ids) or "" for ids in expected
    ]


@pytest.mark.parametrize("more", [{"▁": 0, "▁a": -1}, {"▁": 0, "a▁": -1, "a▁b": 0}, {}])
def test_vocabularies_without_byte_fallback_or_with_cross_word_pieces(spark, more):
    proto = build_sentencepiece_model(SCORES | more, model_type=2)
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaabbcx  ", k=rng.randrange(90))) for _ in range(300)]
    expected = SentencePieceProcessor(model_proto=proto).encode(texts)
    assert evaluate_column(spark, texts, PieceModel(proto).encode("text")) == expected


def test_encodes_texts_differing_only_in_trailing_whitespace(spark, model, library):
    texts = ["a  ", "a ", "a", " "]
    encoded = (
        create_documents_df(spark, texts)
        .coalesce(1)
        .select(model.encode("text"))
        .collect()
    )
    assert [ids for (ids,) in encoded] == library.encode(texts)


def test_decoding_restores_original_text(spark, model):
    texts = [text for text in EDGE_CASE_TEXTS if "▁" not in (text or "")]
    decoded = evaluate_column(spark, texts, model.decode(model.encode("text")))
    assert decoded == [text or "" for text in texts]


def test_decode_handles_null_special_and_out_of_range_ids(spark, model, library):
    hello_ids = library.encode("hello")
    rows = [(None,), ([],), ([1, *hello_ids, None, 2],), ([-5],), ([10**6],)]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(model.decode("ids"))
        .collect()
    )
    unk_text = library.decode([library.unk_id()])
    assert [text for (text,) in decoded] == ["", "", "hello", unk_text, unk_text]


def test_handles_batch_of_empty_texts_and_empty_input(spark, model):
    assert evaluate_column(spark, [None, ""], model.encode("text")) == [[], []]
    assert (
        create_documents_df(spark, []).select(model.round_trip("text")).collect() == []
    )


def test_non_bpe_model_is_rejected(spark, model):
    unigram_model = PieceModel(model.proto + UNIGRAM_TYPE_BYTES)
    with pytest.raises(PythonException, match="is the model BPE"):
        evaluate_column(
            spark, ["internationalisation of tokenizers"], unigram_model.encode("text")
        )
