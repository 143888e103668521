"""Tests comparing lattice sums to brute-force segmentation and corpus scores to direct counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from driftwork.llm.jobs import PIECE_MODEL
from driftwork.llm.lattice import Lattice, PieceTrie
from driftwork.llm.likelihood import SubwordModel, count_words, word_scores
from driftwork.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    create_documents_df,
    generate_words,
    build_sentencepiece_model,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

WEIGHTS = {"a": 0.3, "b": 0.2, "ab": 0.15, "ba": 0.1, "aba": 0.2, "bbbb": 0.05}


@pytest.fixture(scope="module")
def model():
    return SubwordModel.from_vocabulary(resolve_tokenizer_path(PIECE_MODEL))


def iter_segmentations(word):
    if not word:
        yield []
    for piece in filter(word.startswith, WEIGHTS):
        yield from ([piece, *rest] for rest in iter_segmentations(word[len(piece) :]))


def generate_corpus(seed, num_docs):
    rng = random.Random(seed)
    vocabulary = generate_words(10, 300, "aeiknst")
    return [
        " ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(num_docs)
    ]


@hypothesis_settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=10), max_size=6))
def test_marginals_and_expected_counts_match_brute_force(words):
    marginals, piece_counts = [], Counter()
    for count, word in enumerate(words, start=1):
        paths = [
            (path, math.prod(map(WEIGHTS.get, path)))
            for path in iter_segmentations(word)
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece in path:
                piece_counts[piece] += count * weight / marginals[-1]

    lattice = Lattice(
        pa.array(words, pa.string()),
        PieceTrie([subword.encode() for subword in WEIGHTS]),
    )
    log_weights = np.log(list(WEIGHTS.values()))
    assert np.exp(lattice.log_marginals(log_weights)) == pytest.approx(marginals)
    lattice_counts = lattice.expected_counts(log_weights, np.arange(1, len(words) + 1))
    assert lattice_counts == pytest.approx([piece_counts[piece] for piece in WEIGHTS])


def test_text_score_matches_byte_level_forward_algorithm(spark, model):
    log_probs = dict(zip(model.spellings, np.log(model.probabilities), strict=False))
    max_piece_length = max(map(len, log_probs))

    def reference_score(text):
        data = "".join(f" {word}" for word in split_words(text)).encode()
        forward = [0.0]
        for end in range(1, len(data) + 1):
            starts = (
                i
                for i in range(max(0, end - max_piece_length), end)
                if data[i:end] in log_probs
            )
            forward.append(
                np.logaddexp.reduce(
                    [forward[i] + log_probs[data[i:end]] for i in starts]
                )
            )
        return forward[-1] / math.log(10) + math.log10(model.probabilities[-1])

    assert model.probabilities.sum() == pytest.approx(1)
    scores = evaluate_column(spark, EDGE_CASE_TEXTS, model.log10_probability("text"))
    assert scores == pytest.approx(list(map(reference_score, EDGE_CASE_TEXTS)))


def test_unigram_vocabulary_uses_stored_probabilities(spark, tmp_path):
    probs = {"▁": 0.5, "a": 0.25, "▁a": 0.125, "aa": 0.125, "z": 1e-12}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_sentencepiece_model({piece: math.log(probs[piece]) for piece in probs}, 1)
    )
    model = SubwordModel.from_vocabulary(str(path), end_probability=1e-9)
    marginal_prob = 0.5 * 0.25 * 0.25 + 0.125 * 0.25 + 0.5 * 0.125
    [score] = evaluate_column(spark, ["aA"], model.log10_probability("text"))
    assert score == pytest.approx(math.log10(marginal_prob) - 9)


def test_more_adaptation_passes_improve_held_out_likelihood(spark, model):
    counts = count_words(create_documents_df(spark, generate_corpus(1, 200)))
    models = [model.adapted(counts, passes=passes, prior=100) for passes in (0, 1, 3)]
    held_out = generate_corpus(2, 30)
    scores = [
        sum(evaluate_column(spark, held_out, adapted.log10_probability("text")))
        for adapted in models
    ]
    assert scores[0] < scores[1] < scores[2] < 0
    assert models[2].probabilities.sum() == pytest.approx(1)


@pytest.mark.parametrize("common_words", [0, 50, 10_000])
def test_word_scores_are_independent_of_common_words_limit(spark, common_words):
    train_texts = generate_corpus(1, 30) + EDGE_CASE_TEXTS[:8] * 2
    test_texts = generate_corpus(2, 30) + EDGE_CASE_TEXTS
    train_counts = Counter(
        token for text in train_texts for token in (*split_words(text), None)
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    expected = []
    for doc_id, text in enumerate(test_texts):
        counts = [train_counts[token] for token in (*split_words(text), None)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        expected.append(
            (doc_id, len(counts), sum(count > 0 for count in counts), score)
        )

    docs = with_conflicting_columns(
        create_documents_df(spark, test_texts), "word", "count", "n_tokens"
    )
    counts = count_words(
        with_conflicting_columns(
            create_documents_df(spark, train_texts), "word", "count"
        )
    )
    assert_rows(
        word_scores(docs.union(docs), counts, common_words=common_words), expected
    )


def test_adaptation_and_scoring_handle_empty_corpus(spark, model):
    counts = count_words(create_documents_df(spark, []))
    assert model.adapted(counts).probabilities == pytest.approx(model.probabilities)
    assert_rows(
        word_scores(create_documents_df(spark, ["a b"]), counts), [(0, 3, 0, 0.0)]
    )
    assert word_scores(create_documents_df(spark, []), counts).isEmpty()
