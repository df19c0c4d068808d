"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries and represented by its signature: the ordered list of its chunk ids.
Chunks are shuffled once, after map-side deduplication, to detect hash collisions. Whole documents are never shuffled,
regardless of their length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from boxsift.llm.columns import ascii_lower, wrap_row, text_or_empty, unwrap_row
from boxsift.operators.skew import broadcast_if_small, join_null_safe, join_summary
from boxsift.sources.scratch import materialize

# A sentence ends at a full stop or newline, or after 256 characters.
SENTENCE_PATTERN = r"(?s)[^.\n]{0,255}."
SENTENCES_PER_CHUNK = 16
_MAX_CHUNK_SIZE_FACTOR = 8

_ROW_KEY = ("doc_id", "text_hash")


def find_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after ASCII lower-casing; null text is treated as empty. Each group
    keeps its largest ``doc_id``, with null ids ranked lowest. Repeated rows each count toward ``group_size`` and get
    the same result. Other columns are ignored, and empty input returns no rows. The result does not depend on the
    chunk size or on ``hash_bits``, because hash collisions are resolved by comparing chunk text.
    """
    groups = _assign_duplicate_groups(docs, sentences_per_chunk, hash_bits)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all columns. Repeated rows are returned once."""
    duplicates = _assign_duplicate_groups(docs, sentences_per_chunk, hash_bits).where(
        col("group_size") > 1
    )
    dedup_keys = materialize(
        duplicates.groupBy(*_ROW_KEY, "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    keyed_docs = wrap_row(docs, "doc_id", xxhash64("text").alias("text_hash"))
    deduplicated = join_null_safe(
        keyed_docs, broadcast_if_small(dedup_keys), _ROW_KEY, "left_anti"
    )
    repeated_keys = dedup_keys.where("kept")
    if not repeated_keys.isEmpty():
        repeated_rows = join_null_safe(
            keyed_docs, broadcast_if_small(repeated_keys), _ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(list(_ROW_KEY))
        )
    return unwrap_row(deduplicated)


def with_chunks(
    df: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK
) -> DataFrame:
    """Add a ``chunks`` column that splits ``text`` into consecutive content-defined chunks.

    A chunk ends after a sentence whose hash is a multiple of ``sentences_per_chunk``, so an edit affects only the
    surrounding chunk. Chunks are capped at eight times that many sentences.
    """
    sentences = col("sentences")
    ends = col("ends")
    max_sentences = _MAX_CHUNK_SIZE_FACTOR * sentences_per_chunk

    def content_defined_end(sentence: Column, index: Column) -> Column:
        return when(
            (F.hash(sentence) % sentences_per_chunk == 0)
            | (index + 1 == size(sentences)),
            index + 1,
        )

    def chunk_start(index: Column) -> Column:
        return coalesce(get(ends, index - 1), lit(0))

    def split_oversized_chunk(end: Column, index: Column) -> Column:
        return reverse(sequence(end, chunk_start(index) + 1, lit(-max_sentences)))

    def build_chunk(end: Column, index: Column) -> Column:
        # ``slice`` would copy the whole sentence array for each chunk, which is quadratic in the text length.
        return concat_ws(
            "", transform(sequence(chunk_start(index), end - 1), lambda i: sentences[i])
        )

    return (
        df.withColumn("sentences", regexp_extract_all("text", lit(SENTENCE_PATTERN), 0))
        .withColumn("ends", array_compact(transform(sentences, content_defined_end)))
        .withColumn("ends", flatten(transform(ends, split_oversized_chunk)))
        .withColumn("chunks", transform(ends, build_chunk))
        .drop("sentences", "ends")
    )


def _assign_duplicate_groups(
    docs: DataFrame, sentences_per_chunk: int, hash_bits: int
) -> DataFrame:
    signatures = materialize(
        _build_chunk_signatures(docs, sentences_per_chunk, hash_bits)
    )
    groups = signatures.groupBy("hashes", "variants").agg(
        F.max("doc_id").alias("largest_id"), count("*").alias("n_rows")
    )
    return (
        join_summary(
            signatures, groups.where(col("n_rows") > 1), ["hashes", "variants"], "left"
        )
        .withColumns(
            {
                "keep_id": coalesce("largest_id", "doc_id"),
                "group_size": coalesce("n_rows", lit(1)),
            }
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
    )


def _build_chunk_signatures(
    docs: DataFrame, sentences_per_chunk: int, hash_bits: int
) -> DataFrame:
    """Compute each document's chunk ids. An id is a hash plus a variant number that disambiguates hash collisions.

    The variant is almost always 0, so ``variants`` stores only the positions where it is nonzero.
    """

    def chunk_hash(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - hash_bits)

    normalised = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        ascii_lower(text_or_empty()).alias("text"),
    )
    chunked = with_chunks(normalised, sentences_per_chunk)
    signatures = chunked.select(
        *_ROW_KEY,
        sha2("text", 256).alias("text_sha256"),
        transform("chunks", chunk_hash).alias("hashes")
    )
    # Use the outer explode so Spark does not chunk every text a second time to filter out empty arrays.
    chunks = chunked.select(
        *_ROW_KEY, posexplode_outer("chunks").alias("place", "chunk")
    )
    distinct_chunks = chunks.select("chunk").where(col("chunk").isNotNull()).distinct()
    collisions = materialize(
        distinct_chunks.groupBy(chunk_hash(col("chunk")).alias("hash"))
        .count()
        .where(col("count") > 1)
    )
    empty_variants = array().cast("array<struct<place: int, variant: int>>")
    if collisions.isEmpty():
        return signatures.withColumn("variants", empty_variants)

    colliding_chunks = materialize(
        chunks.where(col("chunk").isNotNull())
        .withColumn("hash", chunk_hash(col("chunk")))
        .join(broadcast_if_small(collisions), "hash", "left_semi")
    )
    variant = row_number().over(Window.partitionBy("hash").orderBy("chunk")) - 1
    variant_lookup = (
        colliding_chunks.select("hash", "chunk")
        .distinct()
        .select("chunk", variant.alias("variant"))
    )
    variants = materialize(
        join_summary(
            colliding_chunks, variant_lookup.where(col("variant") > 0), "chunk"
        )
        .groupBy(*_ROW_KEY)
        .agg(sort_array(collect_set(struct("place", "variant"))).alias("variants"))
    )
    with_variants = join_null_safe(
        signatures, broadcast_if_small(variants), _ROW_KEY, "left"
    )
    return with_variants.withColumn("variants", coalesce("variants", empty_variants))
