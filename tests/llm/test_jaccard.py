"""Tests for the Jaccard shingle join and its prefix signatures against a brute-force reference."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from driftwork.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from driftwork.llm.prefixes import PrefixScheme
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

# Low class and block limits make a small corpus exercise token triples, many tiles and multiple passes.
SMALL_LIMITS_CONFIG = JaccardConfig(
    class_limits=(3, 20), block_tokens=2_000, first_partners=2
)


def shingle_set(text):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(shingles_by_id):
    pairs = combinations(shingles_by_id.items(), 2)
    return {
        (i, j) for (i, x), (j, y) in pairs if x and 100 * len(x & y) >= 80 * len(x | y)
    }


@pytest.fixture(scope="module")
def texts():
    """Build a shuffled corpus for near-duplicate detection.

    It contains clusters of texts above and below the similarity threshold, a chain of overlapping
    texts, exact duplicates and edge cases.
    """
    rng = random.Random(5)
    vocabulary = generate_words(5, 4000)

    def sample_words(count):
        return rng.choices(vocabulary, k=count)

    def replace_words(words, num_edits):
        words = list(words)
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = rng.choice(vocabulary[:3])
        return words

    base_words = sample_words(120)
    shared_suffix = sample_words(80)
    chain_words = sample_words(400)
    word_lists = [replace_words(base_words, rng.randint(1, 4)) for _ in range(120)]
    word_lists += [
        sample_words(rng.randrange(5, 30)) + shared_suffix for _ in range(60)
    ]
    word_lists += [chain_words[start : start + 60] for start in range(0, 200, 5)]
    word_lists += [chain_words[300 : 300 + length] for length in range(1, 25)]
    word_lists += [sample_words(50) for _ in range(30)] + [base_words] * 40
    texts = [
        *map(" ".join, word_lists),
        "\n".join(base_words).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (30, 50, 80, 95, 100)]
)
def test_similar_sets_share_signature_that_bounds_overlap(threshold):
    rng = random.Random(6)
    bases = [rng.sample(range(400), rng.choice([2, 9, 17, 40, 130])) for _ in range(12)]
    token_sets = [
        {hash((token,)) for token in base if rng.random() < keep_prob}
        | {hash((base[0],))}
        for base in bases
        for keep_prob in rng.choices([0.5, 0.8, 0.95, 1], k=rng.randrange(2, 14))
    ]
    token_counts = Counter(token for tokens in token_sets for token in tokens)
    scheme = PrefixScheme(threshold, (4, 10))

    def compute_signatures(tokens):
        shared_tokens = sorted(
            (token_counts[token], token) for token in tokens if token_counts[token] > 1
        )
        return scheme.signatures(
            len(tokens), [t for _, t in shared_tokens], [n for n, _ in shared_tokens]
        )

    for (x, x_sigs), (y, y_sigs) in combinations(
        [(tokens, compute_signatures(tokens)) for tokens in token_sets], 2
    ):
        min_overlap = math.ceil(threshold / (1 + threshold) * (len(x) + len(y)))
        if len(x & y) >= min_overlap:
            overlap_bounds = (
                min(len(x) - x_sigs[sig], len(y) - y_sigs[sig])
                for sig in x_sigs.keys() & y_sigs
            )
            assert max(overlap_bounds) >= min_overlap


@pytest.mark.parametrize("similarity", [JaccardConfig(), SMALL_LIMITS_CONFIG])
def test_similar_groups_match_brute_force(spark, texts, similarity):
    shingles_by_id = dict(enumerate(map(shingle_set, texts)))
    components = find_connected_components(
        shingles_by_id, brute_force_similar_pairs(shingles_by_id)
    )
    expected = [
        (doc_id, len(shingles_by_id[doc_id]), components[doc_id])
        for doc_id in shingles_by_id
    ]
    groups_df = find_similar_groups(
        create_documents_df(spark, texts), similarity=similarity
    )
    assert sorted(collect_sorted_rows(groups_df)) == expected


def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(
    spark, texts, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    first_id_by_shingles = {}
    for doc_id, text in enumerate(texts):
        first_id_by_shingles.setdefault(shingle_set(text), doc_id)
    sets = {doc_id: shingles for shingles, doc_id in first_id_by_shingles.items()}
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in brute_force_similar_pairs(sets)
    ]
    assert any(jaccard == 0.8 for *_, jaccard in expected)

    pairs_df, members_df = find_similar_pairs(
        create_documents_df(spark, texts), similarity=SMALL_LIMITS_CONFIG
    )
    assert sorted(collect_sorted_rows(pairs_df)) == sorted(expected)
    for doc_id, size, representative_id in members_df.collect():
        assert representative_id == (
            first_id_by_shingles[shingle_set(texts[doc_id])] if size else doc_id
        )


def test_drop_near_duplicates_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (None, "c"),
        (4, None),
        (5, None),
        (6, "a b c"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "component_id", "size", "owner")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "component_id",
        "size",
        "owner",
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (4,), (5,), (6,)]


@pytest.mark.parametrize("only", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, only):
    expected = [(doc_id, 0, doc_id) for doc_id in range(len(only))]
    assert (
        collect_sorted_rows(find_similar_groups(create_documents_df(spark, only)))
        == expected
    )
