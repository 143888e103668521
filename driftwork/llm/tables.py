"""Define corpus table schemas, read corpus tables and resolve tokenizer paths.

The `embeddings` table (`vec_id`, `embedding`) is read as stored, in single or double precision.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from driftwork.sources.tables import read_with_schema

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Spark's default Arrow batches (up to 10,000 rows or 64 MB) are too large for full documents.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table from a directory or `catalog:<database>`.

    Also applies `limit_arrow_batch_size` to the session.
    """
    limit_arrow_batch_size(spark)
    return read_with_schema(spark, location, name, SCHEMAS[name])


def resolve_tokenizer_path(name: str) -> str:
    """Return `name` if it is an absolute path, otherwise resolve it against $TOKENIZER_DIR."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
