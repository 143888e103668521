"""Tests for I-Match lexicons and signatures."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, sort_array, transform, xxhash64

from driftwork.llm import fingerprints
from driftwork.llm.fingerprints import (
    format_signatures,
    compute_fingerprints,
    fit_lexicon,
    signature_similarity,
)
from driftwork.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    index_by_id,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

VOCABULARY = generate_words(1, 3000)
TEXTS = [
    " ".join(["the", *random.Random(seed).sample(VOCABULARY, 120)])
    for seed in range(200)
]
IDF_RANGE = {"min_idf": 2.0, "max_idf": 4.0}


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(create_documents_df(spark, TEXTS), **IDF_RANGE)


def sign(spark, lexicon, texts):
    rows_by_id = index_by_id(
        compute_fingerprints(create_documents_df(spark, texts), lexicon)
    )
    return [rows_by_id[doc_id].signatures for doc_id in range(len(texts))]


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(
        list(pairs), "one array<bigint>, other array<bigint>"
    )
    return [
        value
        for (value,) in pairs_df.select(signature_similarity("one", "other")).collect()
    ]


def test_first_signature_hashes_sorted_terms_in_idf_range(spark, lexicon):
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    terms_in_range = {
        word
        for word, count in doc_frequencies.items()
        if 2 <= math.log(200 / count) <= 4
    }
    assert lexicon.size == len(terms_in_range) and "the" not in terms_in_range

    term_rows = [
        (sorted(terms_in_range.intersection(text.split())),) for text in TEXTS[:5]
    ]
    hash_expr = xxhash64(sort_array(transform("terms", lambda term: xxhash64(term))))
    expected = (
        spark.createDataFrame(term_rows, "terms array<string>")
        .select(hash_expr)
        .collect()
    )
    assert [
        (signatures[0],) for signatures in sign(spark, lexicon, TEXTS[:5])
    ] == expected


def test_signatures_ignore_order_case_and_terms_outside_idf_range(spark, lexicon):
    noisy_text = (
        ", ".join(reversed(TEXTS[0].upper().split() * 2)) + " the the qqqqqqqqqqqq"
    )
    original, altered = sign(spark, lexicon, [TEXTS[0], noisy_text])
    assert original == altered


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def replace_words(num_words):
        text_pairs = zip(TEXTS[:50], TEXTS[50:], strict=False)
        return [
            " ".join(original.split()[num_words:] + other.split()[:num_words])
            for original, other in text_pairs
        ]

    signatures = sign(
        spark,
        lexicon,
        [text for num_words in (0, 3, 30, 121) for text in replace_words(num_words)],
    )
    pair_groups = (
        zip(signatures[:50], signatures[start:], strict=False)
        for start in (0, 50, 100, 150)
    )
    identical, small_edit, large_edit, unrelated = (
        sum(compute_similarities(spark, pairs)) / 50 for pairs in pair_groups
    )
    assert identical == 1 > small_edit > 0.4 > large_edit > 0.1 > 0.02 > unrelated


def test_similarity_ignores_signatures_null_in_both_texts(spark):
    pairs = [([1, 2, None, None], [1, 3, 4, None]), ([None], [None])]
    assert compute_similarities(spark, pairs) == [1 / 3, 1.0]
    signatures = array(lit(255), lit(None), lit(-1)).cast("array<bigint>")
    assert (
        spark.range(1).select(format_signatures(signatures)).first()[0]
        == "ff::ffffffffffffffff"
    )


def test_out_of_vocabulary_texts_match_only_on_identical_terms(spark, lexicon):
    null, empty, blank, *others = map(tuple, sign(spark, lexicon, EDGE_CASE_TEXTS))
    assert null == empty == blank
    assert len({null, *others}) == 1 + len(others)


def test_lexicon_too_large_to_broadcast_gives_same_signatures(
    spark, lexicon, monkeypatch, settings
):
    expected = sign(spark, lexicon, [*TEXTS[:20], None])
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert sign(spark, lexicon, [*TEXTS[:20], None]) == expected


def test_small_lexicon_lookup_avoids_explode_and_join(spark, lexicon):
    plan = get_executed_plan(
        compute_fingerprints(create_documents_df(spark, TEXTS[:5]), lexicon)
    )
    assert not re.search("Generate|Join|collect_list", plan)
    # The lexicon is parsed during query planning, not once per term.
    assert "from_json" not in plan


@pytest.mark.parametrize("size", [0, 1000])
def test_lookup_and_join_paths_match_on_edge_cases(spark, lexicon, monkeypatch, size):
    lexicon_subset = materialize(lexicon.terms.limit(size))
    lexicon_subset = fingerprints.Lexicon(lexicon_subset, lexicon_subset.count())
    rows = [(1, TEXTS[0]), (1, TEXTS[0].upper()), (1, TEXTS[1]), (2, None), (2, "")]
    rows += [
        (None, TEXTS[2]),
        (None, TEXTS[2]),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    lookup_rows = compute_fingerprints(docs_df, lexicon_subset).collect()
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", -1)
    assert sorted(lookup_rows, key=repr) == sorted(
        compute_fingerprints(docs_df, lexicon_subset).collect(), key=repr
    )
    assert len(lookup_rows) == len(rows) - 3


def test_handles_duplicates_null_ids_and_conflicting_columns(spark, lexicon):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[0])]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs_df = with_conflicting_columns(docs_df, "term", "signatures", "count", "_whole")
    fingerprints_df = compute_fingerprints(docs_df, lexicon, carry=["term"])
    assert_no_python_udfs(fingerprints_df)
    rows_by_id = index_by_id(fingerprints_df)
    assert rows_by_id.keys() == {1, None} and rows_by_id[1][1:] == rows_by_id[None][1:]
    assert rows_by_id[1].term == "clash"


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert compute_fingerprints(docs_df, fit_lexicon(docs_df)).isEmpty()
