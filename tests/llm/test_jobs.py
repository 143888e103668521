"""Tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from driftwork.llm import jobs, jobs_sql, toxicity
from driftwork.llm.tables import SCHEMAS, read_table, resolve_tokenizer_path
from driftwork.sources.folders import materialize
from tests.llm.support import index_by_id
from tests.support import assert_rows, get_executed_plan, read_rows, run_sql


def assert_matches(df, sample, sql):
    columns, rows = run_sql(sample, sql, SCHEMAS)
    assert_rows(df.select(columns), rows)


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_near_duplicate_groups(spark, sample):
    groups = jobs.group_near_duplicates(spark, sample)
    assert_matches(groups, sample, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_url_rule_matches(spark, sample):
    assert_matches(jobs.filter_urls(spark, sample), sample, jobs_sql.URL_RULE_MATCHES)


def test_round_trip_digests(spark, sample):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    expected = []
    for doc in read_rows(sample, "documents"):
        ids = processor.encode(doc["text"] or "")
        texts = (",".join(map(str, ids)), processor.decode(ids))
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows(jobs.tokenizer_round_trip(spark, sample), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    predictions = index_by_id(jobs.identify_languages(spark, sample))
    held_out = [
        doc
        for doc in read_rows(sample, "documents")
        if assign_fold(doc["doc_id"], 5) == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id in predictions if predictions[doc_id].held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions.values()]) < 0.02


def test_toxicity_error_rates_on_held_out_documents(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.filter("doc_id % 4 > 0"), toxic_grades=3)
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    flagged = (model.assess("text")["toxicity"] > 0.5).cast("int")
    flag_rates = dict(
        held_out_df.withColumn("flag", flagged).groupBy("toxic").avg("flag").collect()
    )
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.8


def test_subword_held_out_likelihood_is_close_to_training_likelihood(spark, sample):
    scores = jobs.score_likelihood(spark, sample)
    score_per_token = F.sum("score") / F.sum("n_tokens")
    means = dict(scores.groupBy("held_out").agg(score_per_token).collect())
    assert 1.05 * means[False] < means[True] < 0


@pytest.mark.parametrize(
    ("job", "visits"),
    [
        (jobs.tokenizer_round_trip, 1),
        (jobs.grade_toxicity, 1),
        (jobs.score_likelihood, 2),
        (jobs.identify_languages, 1),
        (jobs.pack_sequences, 1),
        (jobs.fingerprint_documents, 0),
    ],
)
def test_plan_has_expected_number_of_arrow_udf_nodes(spark, sample, job, visits):
    assert get_executed_plan(job(spark, sample)).count("ArrowEvalPython") == visits


def test_each_stage_consumes_previous_stage_output(spark, sample):
    tables = [read_table(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], sample)))
    all_ids, non_toxic_ids, identified_ids, deduplicated_ids, packed_ids = (
        {row.doc_id for row in table.select("doc_id").collect()} for table in tables
    )
    assert all(table.columns == tables[0].columns for table in tables[:-1])
    assert all_ids > non_toxic_ids >= identified_ids > deduplicated_ids == packed_ids
    assert len(packed_ids) > 0.7 * len(all_ids)
    labels = read_rows(sample, "labels")
    assert (
        np.mean([(row["doc_id"] in non_toxic_ids) != row["toxic"] for row in labels])
        > 0.99
    )


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample):
    text = max((doc["text"] for doc in read_rows(sample, "documents")[:3]), key=len)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, "1 " * 10**5),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn(
        "score", lit(1)
    )
    expected_counts = {"toxicity": 7, "language_id": 4, "ngram_jaccard_join": 4}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample)
        assert (result.columns, result.count()) == (docs.columns, expected_counts[name])
    assert (
        corpus_pipeline.pack(spark, docs, sample).select("doc_id").distinct().count()
        == 5
    )
    assert all(
        stage(spark, docs.limit(0), sample).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
