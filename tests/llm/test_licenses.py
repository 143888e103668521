"""Tests for license detection on wordings not seen in training. Copyright holders are fictional."""

import random

import pytest

from driftwork.llm.licenses import (
    LicenseModel,
    find_notices,
    fit_licenses,
    summarise_notices,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    index_by_id,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LICENSE_NOTICES = {
    "Our code comes under the MIT license, so enjoy.": "mit",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY OF IT": "mit",
    'Licensed to you under the Apache License, Version 2.0 (the "License")': "apache",
    "See the GNU General Public License, version 3, for more details.": "gpl",
    "This library is covered by the GNU Lesser General Public License.": "lgpl",
    "# SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    "Photo by Jo Example, CC BY-NC 2.0": "cc-by-nc",
    "Text is offered as CC BY-SA 3.0.": "cc-by-sa",
    "Shared as CC BY 4.0": "cc-by",
    "(c) 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "Redistribution and use in source and binary forms, with or without changes": "bsd",
}
NON_LICENSE_TEXTS = [
    "The pilot's license was renewed by the general office.",
    "MIT researchers released a study of public parks.",
    "Released under the Frobnicate License.",
    "All tables are reserved, and the rights of guests are respected.",
]


def prose(seed):
    rng = random.Random(seed)
    words = [*generate_words(11, 200), *["the", "of", "is", "by"] * 20]
    return "\n".join(
        " ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        *map(prose, range(400)),
        *EDGE_CASE_TEXTS,
        *["Released under the MIT License."] * 200,
    ]
    return fit_licenses(
        with_conflicting_columns(create_documents_df(spark, corpus), "words", "family")
    )


def test_locates_notices_and_ignores_non_license_text(spark, model):
    lines = [*LICENSE_NOTICES, *NON_LICENSE_TEXTS]
    docs = create_documents_df(
        spark, [f"{prose(-1)}\n{line}\n{prose(-2)}" for line in lines]
    )
    notices = find_notices(docs, model)
    assert_no_python_udfs(notices)
    expected = [
        (doc_id, 3, family) for doc_id, family in enumerate(LICENSE_NOTICES.values())
    ]
    assert (
        sorted(
            collect_sorted_rows(
                notices.filter("confirmed"), "doc_id", "paragraph_no", "family"
            )
        )
        == expected
    )


def test_cue_word_prefilter_does_not_change_results(spark, model, monkeypatch):
    rng = random.Random(12)
    unigrams = [ngram for ngram in model.ngrams if " " not in ngram]
    docs = create_documents_df(
        spark, [" ".join(rng.sample(model.ngrams, 4)) for _ in range(400)]
    )
    assert "the" not in model.cue_words(0.5)
    prefiltered_rows = collect_sorted_rows(
        find_notices(docs, model), "doc_id", "family"
    )
    monkeypatch.setattr(LicenseModel, "cue_words", lambda *_: unigrams)
    assert (
        prefiltered_rows
        == collect_sorted_rows(find_notices(docs, model), "doc_id", "family")
        != []
    )


def test_returns_one_summary_per_document(spark, model):
    two_notice_text = (
        f"Released under the MIT License.\n{EDGE_CASE_TEXTS[-1]} All rights reserved."
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [two_notice_text, *EDGE_CASE_TEXTS]),
        "family",
        "license",
        "paragraph",
    )
    docs = docs.union(docs)
    summaries = index_by_id(summarise_notices(docs, find_notices(docs, model)))
    first = summaries.pop(0)
    assert first.families == ["mit", "proprietary"] and len(first.notices) == 2
    assert [row[1:] for row in summaries.values()] == [("unknown", [], [])] * len(
        EDGE_CASE_TEXTS
    )


def test_empty_corpus_produces_usable_model(spark):
    model = fit_licenses(create_documents_df(spark, []))
    assert find_notices(create_documents_df(spark, []), model).isEmpty()
    notices = find_notices(
        create_documents_df(spark, ["Licensed under the Mozilla Public License"]), model
    )
    assert collect_sorted_rows(notices, "family", "confirmed") == [("mpl", True)]
