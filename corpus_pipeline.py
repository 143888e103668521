"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Every stage
except the last returns documents with all their columns. Null texts have no language and are
dropped in the second stage. Duplicate ids and null ids are dropped in the third.
"""

from pyspark.sql import DataFrame, SparkSession

from driftwork.llm import jaccard, jobs, language, packing, toxicity
from driftwork.llm.tables import (
    limit_arrow_batch_size,
    read_table,
    resolve_tokenizer_path,
)
from driftwork.sources.folders import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the stored labels."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in the stored corpus."""
    identifier = jobs.train_language_identifier(read_table(spark, sf_dir, "documents"))
    return language.drop_unidentified(docs, identifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into sequences and return each segment's token ids and checksum."""
    limit_arrow_batch_size(spark)
    tokenizer_path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    return packing.with_checksums(
        packing.pack_documents(docs, tokenizer_path, end_id=jobs.END_ID)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
