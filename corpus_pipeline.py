"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and depends only on ``docs``, so it can also run standalone. All stages
except the last preserve the input columns. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from boxsift.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from boxsift.llm.queries import (
    CURRICULUM,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    is_held_out,
)
from boxsift.llm.tables import load_documents, resolve_tokenizer_path
from boxsift.sources.scratch import new_scratch_folder, write_and_reload


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's labeled languages."""
    return language_id.drop_rejected(
        docs, language_id.fit_languages(docs.where(~is_held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID. Null text counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no words or a null ID are retained."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the curriculum and sort them in training order.

    Documents with no words are dropped.
    """
    plan = mixing.plan_mix(docs, mixing.assign_schedules_round_robin(docs, CURRICULUM))
    return mixing.sort_in_training_order(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents in file order, including duplicates, and split them into segments of packed sequences."""
    segments = packing.pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_LENGTH,
        in_file_order=True,
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_documents(spark, sf_dir)
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
