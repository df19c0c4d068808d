"""Skew-aware joins and splits for data where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from boxsift.session import get_shuffle_partitions
from boxsift.sources.scratch import materialize, eager_checkpoint

HOT_ROWS_CONF_KEY = "spark.boxsift.minHotGroupRows"
DEFAULT_HOT_ROWS = 200_000

# Assumed minimum row size. Skew detection is skipped for tables too small to hold one hot group of such rows.
_BYTES_PER_NARROW_ROW = 10

BROADCAST_CONF_KEY = "spark.boxsift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its source files are small enough; otherwise leave it to be shuffled."""
    return broadcast(df) if is_small(df) else df


def shuffle_hash_if_small(df: DataFrame) -> DataFrame:
    """Hint ``df`` as the build side of a shuffle hash join, so that the probe side does not need sorting.

    The hash table cannot spill, so ``df`` must have few rows per key. The hint is only added if the estimated size
    per shuffle partition is within the broadcast threshold.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.hint("shuffle_hash")
        if estimate_size_bytes(df)
        <= max_bytes * get_shuffle_partitions(df.sparkSession)
        else df
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a ``summary_df`` that was aggregated on the join key.

    A summary of a large table is materialized first. If it turns out to be small, it is broadcast and ``df`` is not
    shuffled. Otherwise adaptive query execution (AQE) splits the skewed partitions. AQE only does so when both sides
    read directly from a shuffle, which is not the case for a side that retains its aggregation's partitioning.
    """
    right_df = summary_df if is_small(summary_df) else materialize(summary_df)
    return df.join(
        broadcast_if_small(right_df), [on] if isinstance(on, str) else list(on), how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of regular groups and the rows of hot groups (None if there are no hot groups).

    A group is hot if it exceeds both the average shuffle partition size and ``spark.boxsift.minHotGroupRows``,
    below which a single task is faster than splitting. There are therefore fewer hot keys than partitions at any
    data size, which bounds the size of the broadcast.
    """
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(HOT_ROWS_CONF_KEY, str(DEFAULT_HOT_ROWS)))
    if estimate_size_bytes(df) < min_hot_rows * _BYTES_PER_NARROW_ROW:
        return df, None
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    total_rows, max_group_size = group_sizes.agg(F.sum("_size"), F.max("_size")).first()
    threshold = max(min_hot_rows, (total_rows or 0) // get_shuffle_partitions(spark))
    if (max_group_size or 0) <= threshold:
        return df, None
    hot_keys = broadcast(
        eager_checkpoint(group_sizes.where(col("_size") > threshold).select(*keys))
    )
    return join_null_safe(df, hot_keys, keys, "left_anti"), join_null_safe(
        df, hot_keys, keys, "left_semi"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    tile_side: int = 2048,
) -> DataFrame:
    """Run a salted inner or left equi-join for keys that may be skewed on either or both sides.

    AQE detects skew from input bytes and cannot split the right side of a left join. This join instead salts the
    rows of each hot key, using a hash of all columns, into buckets of ``tile_side`` rows per side, capped at one
    bucket per shuffle partition. Each pair of buckets (a tile) is joined independently.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A tiled join is 'inner' or 'left', not {how!r}.")
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def count_buckets(side_filter: Column) -> Column:
        return least(ceil(count_if(side_filter) / tile_side), lit(n_partitions))

    tagged_keys = left.select(key, lit(True).alias("_left")).union(
        right.select(key, lit(False))
    )
    hot_keys = materialize(
        tagged_keys.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count_buckets(col("_left")).alias("_left_bands"),
            count_buckets(~col("_left")).alias("_right_bands"),
        )
        .where(col("_left_bands") * col("_right_bands") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, key, how)
    hot_keys = broadcast_if_small(hot_keys)

    def salt_and_replicate(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        """Salt each row, replicate it per bucket of the other side, and partition each key's tiles round-robin."""
        return (
            df.join(hot_keys, key)
            .withColumn(
                f"{prefix}_band", pmod(xxhash64(*df.columns), col(f"{prefix}_bands"))
            )
            .withColumn(
                f"{other_prefix}_band",
                explode(sequence(lit(0), col(f"{other_prefix}_bands") - 1)),
            )
            .select(
                *df.columns,
                (col("_left_band") * col("_right_bands") + col("_right_band")).alias(
                    "_tile"
                ),
            )
            .withColumn(
                "_task", pmod(F.hash(key) + col("_tile"), lit(n_partitions)).cast("int")
            )
            .repartitionById(n_partitions, "_task")
        )

    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might otherwise broadcast a side.
    salted_right = salt_and_replicate(right, "_right", "_left").hint("merge")
    hot_df = salt_and_replicate(left, "_left", "_right").join(
        salted_right, [key, "_tile", "_task"]
    )
    regular_df = left.join(hot_keys, key, "left_anti").join(
        right.join(hot_keys, key, "left_anti"), key, how
    )
    return regular_df.unionByName(hot_df.drop("_tile", "_task"))


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters and aggregations."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
