"""Load the corpus tables and resolve tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from boxsift.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``vec_id`` and ``embedding``, preserving the stored precision (single or double)."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
