"""Jobs that apply the corpus operators to the stored tables.

Tokenizers are specified by path, or by file name within $TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from driftwork.llm import (
    embeddings,
    fingerprints,
    jaccard,
    language,
    licenses,
    likelihood,
    packing,
    toxicity,
    urls,
)
from driftwork.llm.frames import literal_table, deduplicate_by_key
from driftwork.llm.pieces import PieceModel
from driftwork.llm.tables import read_table, resolve_tokenizer_path
from driftwork.sources.tables import open_table

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Default crawl rules as (domain, path prefix, action).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Number of toxicity severity levels: mild, strong and severe.
TOXIC_GRADES = 3


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return deduplicate_by_key(read_table(spark, tables, "documents"), "doc_id", "text")


def _in_fold(folds: int, fold_idx: int) -> Column:
    """Test fold membership by the CRC32 of `doc_id`, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % folds == fold_idx


def fingerprint_documents(
    spark: SparkSession, tables: str, *, min_idf: float = 3.0, max_idf: float = 9.0
) -> DataFrame:
    """Compute each document's I-Match signatures using a lexicon fitted on the whole corpus."""
    docs = _read_documents(spark, tables)
    lexicon = fingerprints.fit_lexicon(docs, min_idf=min_idf, max_idf=max_idf)
    return fingerprints.compute_fingerprints(docs, lexicon)


def deduplicate_embeddings(
    spark: SparkSession, tables: str, *, threshold: float = 0.9, recall: float = 0.999
) -> DataFrame:
    """Cluster embeddings by cosine similarity and mark each cluster's smallest id as `kept`."""
    vectors = open_table(spark, tables, "embeddings")
    return embeddings.find_near_duplicates(
        vectors, search=embeddings.CosineSearchConfig(threshold, recall)
    )


def tokenizer_round_trip(
    spark: SparkSession, tables: str, *, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for auditing tokenized copies."""
    ids_csv = array_join(col("trip.ids").cast("array<string>"), ",")
    round_trip = PieceModel.load(resolve_tokenizer_path(model)).round_trip("text")
    return (
        _read_documents(spark, tables)
        .select("doc_id", round_trip.alias("trip"))
        .select(
            "doc_id",
            size("trip.ids").cast("bigint").alias("n_tokens"),
            sha2(ids_csv, 256).alias("ids_sha256"),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def filter_urls(
    spark: SparkSession, tables: str, *, rules: str | None = None
) -> DataFrame:
    """Classify pages as allowed or blocked by host and URL rules, read from Parquet if given."""
    if rules is None:
        rules_df = literal_table(spark, URL_RULES, urls.RULE_SCHEMA)
    else:
        rules_df = spark.read.schema(urls.RULE_SCHEMA).parquet(rules)
    return urls.classify_urls(read_table(spark, tables, "pages"), rules_df).drop(
        "url", "html"
    )


def group_near_duplicates(
    spark: SparkSession, tables: str, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingles."""
    similarity = jaccard.JaccardConfig(width, threshold)
    return jaccard.find_similar_groups(
        read_table(spark, tables, "documents"), similarity=similarity
    )


def train_toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """Train the toxicity severity model on the labelled documents."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    return toxicity.fit_toxicity(docs, labels, toxic_grades=TOXIC_GRADES)


def grade_toxicity(
    spark: SparkSession, tables: str, *, max_toxicity: float = 0.5
) -> DataFrame:
    """Predict each document's expected severity, from 0 to 3, and flag toxic documents."""
    prediction = train_toxicity_model(spark, tables).assess("text").alias("assessed")
    scored = (
        _read_documents(spark, tables)
        .select("doc_id", prediction)
        .select("doc_id", "assessed.*")
    )
    return scored.withColumn("toxic", col("toxicity") > max_toxicity)


def score_likelihood(
    spark: SparkSession, tables: str, *, model: str = PIECE_MODEL
) -> DataFrame:
    """Score each document with word and subword models trained on six of seven folds."""
    docs = _read_documents(spark, tables).withColumn("held_out", _in_fold(7, 2))
    word_counts = likelihood.count_words(docs.filter(~col("held_out")))
    subword_model = likelihood.SubwordModel.from_vocabulary(
        resolve_tokenizer_path(model)
    ).adapted(word_counts)
    scores = docs.select(
        "doc_id", "held_out", subword_model.log10_probability("text").alias("score")
    )
    return scores.join(likelihood.word_scores(docs, word_counts), "doc_id").select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(word_counts.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score"),
    )


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each document's license and the paragraphs that contain license notices."""
    docs = read_table(spark, tables, "documents")
    notices = licenses.find_notices(docs, licenses.fit_licenses(docs))
    return licenses.summarise_notices(docs, notices)


def train_language_identifier(docs: DataFrame) -> language.LanguageIdentifier:
    """Train the language identifier on four of five folds."""
    return language.fit_languages(docs.filter(~_in_fold(5, 0)))


def identify_languages(
    spark: SparkSession, tables: str, *, min_score: float = 0.5
) -> DataFrame:
    """Predict each document's language, flagging scores below `min_score` as rejected."""
    docs = _read_documents(spark, tables)
    prediction = train_language_identifier(docs).identify("text").alias("found")
    return docs.select("doc_id", prediction).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        *("found.score", "found.cross_entropy"),
        (col("found.score") < min_score).alias("rejected"),
    )


def pack_sequences(
    spark: SparkSession,
    tables: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = END_ID,
    capacity: int = 2048,
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    docs = read_table(spark, tables, "documents")
    tokenizer_path = resolve_tokenizer_path(tokenizer)
    chunks = packing.pack_documents(
        docs, tokenizer_path, end_id=end_id, packing=packing.PackingConfig(capacity)
    )
    return packing.with_checksums(chunks).drop("ids")
