"""Tests for Kneser-Ney character models and language identification on synthetic languages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from driftwork.llm.arrays import list_values
from driftwork.llm.kneser_ney import SYMBOL_BITS, SYMBOLS, CharacterModel, word_ngrams
from driftwork.llm.language import drop_unidentified, fit_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    create_documents_df,
    with_conflicting_columns,
)

SYLLABLES = {
    "ka": "ka ki ku na ni to mo ra shi".split(),
    "or": "or an th er ing st ra to ed".split(),
    "zh": "жа ни ко ст ов пр ый".split(),
    "unseen": "ul gh wy dd ff ch ae bo".split(),
}
TRAINED_LANGUAGES = ("ka", "or", "zh")
SCHEMA = "text string, lang string"


def generate_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def hash_ngrams(words):
    return list_values(word_ngrams(pa.array(words))[0])


def extract_char_ngrams(words):
    return [f"   {word} "[i : i + 4] for word in words for i in range(len(word) + 1)]


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / SYMBOLS
    lower_order_prob = reference_probability(
        ngram[1:], Counter(gram[1:] for gram in counts)
    )
    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(lang, seed), lang)
        for lang in TRAINED_LANGUAGES
        for seed in range(150)
    ]
    rows += [
        (None, "ka"),
        ("", "or"),
        ("1234", "digits"),
        (generate_text("unseen", 0), None),
        rows[0],
    ]
    return fit_languages(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "aside", "count")
    )


def test_probabilities_match_reference_and_sum_to_one():
    train_words = generate_text("or", 1, 300).split()
    test_words = [*generate_text("or", 2, 8).split(), "qžq"]
    model = CharacterModel(*np.unique(hash_ngrams(train_words), return_counts=True))
    counts = Counter(extract_char_ngrams(train_words))
    expected = [
        reference_probability(ngram, counts)
        for ngram in extract_char_ngrams(test_words)
    ]
    assert model.probabilities(hash_ngrams(test_words)) == pytest.approx(expected)

    for context in hash_ngrams(test_words[-2:]) >> SYMBOL_BITS << SYMBOL_BITS:
        continuations = context | np.arange(SYMBOLS, dtype=np.uint64)
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_held_out_texts_are_identified_and_accepted(spark, identifier):
    langs = TRAINED_LANGUAGES * 40
    texts = [
        generate_text(lang, 1000 + seed).title() + ", 42!"
        for seed, lang in enumerate(langs)
    ]
    predictions = evaluate_column(spark, texts, identifier.identify("text"))
    assert tuple(identifier.models) == TRAINED_LANGUAGES
    assert tuple(row.lang for row in predictions) == langs
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_identification_uses_full_text(spark, identifier):
    text = f"{generate_text('ka', 1, 2_000)} {generate_text('or', 1, 20_000)}"
    assert evaluate_column(spark, [text], identifier.identify("text"))[0].lang == "or"


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    predictions = evaluate_column(spark, EDGE_CASE_TEXTS, identifier.identify("text"))
    for text, row in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang in TRAINED_LANGUAGES and 0 <= row.score <= 1
        else:
            assert row == ("und", None, 0)


def test_unknown_language_is_rejected(spark, identifier):
    texts = [
        generate_text("ka", -1),
        None,
        "",
        "12",
        *(generate_text("unseen", seed) for seed in range(30)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts), "lang", "score")
    identified_df = drop_unidentified(docs.union(docs), identifier)
    assert identified_df.collect() == [docs.first()] * 2
    assert drop_unidentified(create_documents_df(spark, []), identifier).isEmpty()


def test_tiny_training_sets_and_ties(spark):
    def fit_and_predict(rows):
        identifier = fit_languages(spark.createDataFrame(rows, SCHEMA))
        return [
            row.lang
            for row in evaluate_column(
                spark, ["kaki", None], identifier.identify("text")
            )
        ]

    assert fit_and_predict([]) == ["und", "und"]
    assert fit_and_predict([("kaki", "b"), ("kaki", "a")]) == ["a", "und"]
    assert fit_and_predict(
        [(generate_text("ka", seed), "ka") for seed in range(40)]
    ) == ["ka", "und"]
