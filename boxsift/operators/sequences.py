"""Row indexing, limits, zips, Cartesian products and ranges on DataFrames, without a single-partition stage."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    sequence,
    shiftright,
    split,
)

from boxsift.operators.skew import broadcast_if_small, join_null_safe
from boxsift.session import get_shuffle_partitions
from boxsift.sources.scratch import materialize

# Use Spark's top-k instead of a full sort up to this many rows. Top-k merges this many rows from each partition.
TOP_K_ROWS = 1_000

# Number of low bits in which ``monotonically_increasing_id`` stores the row number within a partition.
_ROW_NUMBER_BITS = 33


class OrderedTable(NamedTuple):
    """A DataFrame and its sort columns, which must uniquely identify each row."""

    rows: DataFrame
    order: Sequence[str]


class CountedTable(NamedTuple):
    rows: DataFrame
    length: int


def enumerate_rows(
    df: DataFrame, order: Sequence[str], start: int = 0, name: str = "pos"
) -> DataFrame:
    """Add a consecutive row index beginning at ``start``."""
    return _add_row_index(df, order, start, name).rows


def take_first(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ``order``."""
    if n <= TOP_K_ROWS:
        return df.orderBy(*order).limit(n)
    return enumerate_rows(df, order, name="_pos").where(col("_pos") < n).drop("_pos")


def drop_last(df: DataFrame, k: int, order: Sequence[str]) -> DataFrame:
    """Drop the last ``k`` rows by ``order``."""
    if k <= TOP_K_ROWS:
        df = materialize(df)
        tail_df = df.select(*order).orderBy(*(desc(name) for name in order)).limit(k)
        return join_null_safe(df, broadcast(tail_df), order, "left_anti")
    indexed_df, n_rows = _add_row_index(df, order, name="_pos")
    return indexed_df.where(col("_pos") < n_rows - k).drop("_pos")


def enumerate_slice(
    df: DataFrame, order: Sequence[str], limit: int | None
) -> DataFrame:
    """Return ``rows[:limit]`` with a zero-based ``pos``. None keeps all rows and ``-k`` drops the last ``k``."""
    if limit is not None and 0 <= limit <= TOP_K_ROWS:
        df = take_first(df, limit, order)
    indexed_df, n_rows = _add_row_index(df, order)
    return indexed_df.where(col("pos") < len(range(n_rows)[:limit]))


def zip_by_position(*inputs: OrderedTable) -> DataFrame:
    """Join the inputs on their row index ``pos``, truncating to the shortest input."""
    _require_distinct_columns(inputs)
    indexed = [_add_row_index(*table) for table in inputs]
    min_length = min(length for _, length in indexed)
    truncated_dfs = (df.where(col("pos") < min_length) for df, _ in indexed)
    return reduce(lambda left, right: left.join(right, "pos"), truncated_dfs)


def cross_product(*inputs: OrderedTable) -> DataFrame:
    """Return the Cartesian product of the inputs, indexed by ``pos`` with the last input varying fastest.

    The longest input is repartitioned evenly and streamed. Inputs with a small materialised size are broadcast
    to avoid shuffling the product; larger ones are joined on their row index.
    """
    _require_distinct_columns(inputs)
    indexed = [_add_row_index(*table, name="_index") for table in inputs]
    lengths = [length for _, length in indexed]
    offsets = [col("_index") * math.prod(lengths[i + 1 :]) for i in range(len(inputs))]
    longest, *others = sorted(range(len(inputs)), key=lambda i: -lengths[i])
    product_df = indexed[longest].rows.repartition(
        get_shuffle_partitions(inputs[0].rows.sparkSession), "_index"
    )
    product_df = product_df.withColumn("pos", offsets[longest])
    for i in others:
        indexes = explode(sequence(lit(0).cast("bigint"), lit(max(lengths[i] - 1, 0))))
        product_df = product_df.withColumn("_index", indexes).join(
            broadcast_if_small(indexed[i].rows), "_index"
        )
        product_df = product_df.withColumn("pos", col("pos") + offsets[i])
    return product_df.select(
        "pos", *(name for table in inputs for name in table.rows.columns)
    )


def scan_range(
    spark: SparkSession, start: int, stop: int, step: int = 1
) -> CountedTable:
    """Return ``range(start, stop, step)`` as a DataFrame of ``pos`` and ``value``, along with its row count."""
    length = len(range(start, stop, step))
    df = spark.range(length).select(
        col("id").alias("pos"), (start + col("id") * step).alias("value")
    )
    return CountedTable(df, length)


def split_into_ranges(df: DataFrame, column: str, n_ranges: int) -> list[DataFrame]:
    """Split ``df`` into up to ``n_ranges`` consecutive ranges of similar size on a non-null numeric or time column."""
    [quantiles] = df.agg(
        percentile_approx(column, [(i + 1) / n_ranges for i in range(n_ranges)], 100)
    ).first()
    ranges = []
    for upper_bound in sorted(set(quantiles or []))[:-1]:
        ranges.append(df.where(col(column) <= upper_bound))
        df = df.where(col(column) > upper_bound)
    return [*ranges, df]


def enumerate_cells(
    df: DataFrame, column: str, index_names: Sequence[str], name: str = "cell"
) -> DataFrame:
    """Explode a nested array into one row per element, with one index column per nesting level."""
    exploded_df = df.withColumnRenamed(column, name)
    for index_name in index_names:
        other_columns = [
            col_name for col_name in exploded_df.columns if col_name != name
        ]
        exploded_df = exploded_df.select(
            *other_columns, posexplode(name).alias(index_name, name)
        )
    return exploded_df


def _add_row_index(
    df: DataFrame, order: Sequence[str], start: int = 0, name: str = "pos"
) -> CountedTable:
    """Range-partition and sort, number the rows within each partition, then offset by the preceding partition sizes."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    # Use a single string literal, because a list literal costs one JVM call per partition.
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    row_index = offset + col("_id").bitwiseAND((1 << _ROW_NUMBER_BITS) - 1)
    return CountedTable(
        numbered_df.withColumn(name, row_index).drop("_id"),
        sum(partition_sizes.values()),
    )


def _require_distinct_columns(inputs: Sequence[OrderedTable]) -> None:
    if not inputs:
        raise ValueError("At least one input is needed.")
    names = ["pos", *(name for table in inputs for name in table.rows.columns)]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Rename the columns that would occur twice: {duplicates}")
