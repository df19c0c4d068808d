"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
)

from boxsift.operators.skew import broadcast_if_small, join_null_safe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
_ROW_NUMBER_BITS = 33


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which matches ``translate`` there and is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_NUMBER_BITS) - 1)


def wrap_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct next to ``columns``, avoiding name clashes with temporary columns."""
    return df.select(struct("*").alias("row"), *columns)


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the struct from ``wrap_row`` and append ``result_cols``, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    expanded_df = wrap_row(df, struct_col.alias("record")).select("row", "record.*")
    return unwrap_row(expanded_df, *expanded_df.columns[1:])


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], duplicate_keys_df: DataFrame
) -> DataFrame:
    """Keep one row per key, aggregating only the rows whose key is in the materialized ``duplicate_keys_df``."""
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    unique_df, duplicates_df = (
        join_null_safe(df, duplicate_keys_df, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(list(keys)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from a JVM literal, so that reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )
