"""Predefined corpus jobs over a directory of Parquet tables. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from boxsift.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    packing,
    pii,
    sharding,
    token_counts,
)
from boxsift.llm.columns import text_or_empty
from boxsift.llm.pii_patterns import PATTERN_KINDS
from boxsift.llm.tables import load_documents, load_embeddings, resolve_tokenizer_path

N_SHARDS = 8
SEQUENCE_LENGTH = 1024
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# Source weights at the start, middle and end of training, averaging 5, 2 and 1. Weight shifts from bulk to rare sources.
CURRICULUM = ((6.0, 5.0, 4.0), (1.5, 2.5, 1.5), (0.5, 0.75, 2.0))


def is_held_out() -> Column:
    """Flag the 20% of documents held out from language model training to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and report which lines were removed."""
    return line_dedup.drop_duplicate_lines(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with the size and checksum of the shuffled text."""
    sharded = sharding.shard_documents(
        load_documents(spark, data_dir).select("doc_id", "text"), N_SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a 32,000-piece unigram vocabulary."""
    vocabulary = token_counts.read_vocabulary(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return token_counts.count_tokens(
        load_documents(spark, data_dir), vocabulary
    ).select("doc_id", "n_tokens")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the labelled documents that are not held out."""
    docs = load_documents(spark, data_dir)
    models = language_id.fit_languages(docs.where(~is_held_out()))
    return language_id.identify_languages(docs, models).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_char",
        "rejected",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    docs = load_documents(spark, data_dir)
    return packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(load_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a hash of the matches, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = load_documents(spark, data_dir)
    matches = F.filter("spans", lambda span: span["by_pattern"])
    return pii.detect_pii(docs, pii.fit_tagger_on_corpus(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = load_embeddings(spark, data_dir)
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0)
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words the curriculum samples from each document and their training positions, ordered by first use."""
    docs = load_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_schedules_round_robin(docs, CURRICULUM))
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with at least 80% Jaccard similarity on 5-word shingles."""
    return jaccard_join.near_duplicate_groups(load_documents(spark, data_dir))
