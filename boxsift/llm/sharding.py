"""Uniform random shuffle into shards of exact sizes, with one exchange and no global sort.

Under a uniform permutation, the row counts that each input partition sends to each shard follow a multivariate
hypergeometric distribution, so this allocation matrix can be sampled up front. Each partition then permutes its own
rows and assigns them to shards by its row of the matrix, and each shard permutes the rows it receives (Gustedt,
"Randomized permutations in a coarse grained parallel environment", 2003).

A shard is too large for one task, so its rows are randomly split into parts, which are permuted independently and
concatenated. The result is still uniform (Rao, 1961; Sandelius, 1962), and the matrix size is independent of the
number of parts.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from boxsift.llm.columns import (
    wrap_row,
    create_literal_df,
    row_index_in_partition,
    unwrap_row,
)
from boxsift.session import get_num_cores, get_shuffle_partitions
from boxsift.sources.scratch import eager_checkpoint

# The allocation matrix is sampled on the driver and broadcast. Partitions are coalesced to keep it within this limit.
MAX_MATRIX_ENTRIES = 1 << 22

_LARGEST_NUMPY_URN = 10**9 - 1
_RANKS_AT_ONCE = 1 << 16


def shard_documents(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly at random, adding a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, with the extra rows in the first shards. Column values are never inspected,
    so nulls, duplicate rows and skew have no effect. Empty input returns no rows. The result is deterministic for a
    given partitioning and seed. A shard is produced by several tasks, each returning a sorted range of its slots.
    """
    if not 1 <= n_shards <= MAX_MATRIX_ENTRIES:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_MATRIX_ENTRIES}."
        )
    spark = docs.sparkSession
    parts_per_shard = math.ceil(get_shuffle_partitions(spark) / n_shards)

    # Checkpoint so that a retried task sees the same rows in the same order; otherwise the counts would be invalid.
    rows = eager_checkpoint(wrap_row(docs).coalesce(MAX_MATRIX_ENTRIES // n_shards))
    rows = rows.select(
        "row",
        spark_partition_id().alias("origin"),
        monotonically_increasing_id().alias("ticket"),
    )
    partition_sizes = dict(sorted(rows.groupBy("origin").count().collect()))
    shard_sizes = np.array(_even_split(sum(partition_sizes.values()), n_shards))
    matrix = sample_allocation_matrix(
        list(partition_sizes.values()), shard_sizes, np.random.default_rng(seed)
    )
    routing_rows = [
        {"origin": partition_id, "ends": ends}
        for partition_id, ends in zip(partition_sizes, matrix.cumsum(axis=1).tolist())
    ]
    routing_df = create_literal_df(
        spark, routing_rows, "origin: int, ends: array<bigint>"
    )

    def with_part(ranked_df: DataFrame) -> DataFrame:
        part_in_shard = pmod(
            xxhash64(lit(seed), "origin", "rank"), lit(parts_per_shard)
        )
        return _with_shard(ranked_df, n_shards).withColumn(
            "part", (col("shard") * parts_per_shard + part_in_shard).cast("int")
        )

    # A row's part depends only on its source partition and rank, so parts can be counted without reading documents.
    part_sizes = np.zeros((n_shards, parts_per_shard), np.int64)
    for part, n_rows in (
        with_part(_explode_ranks(routing_df)).groupBy("part").count().collect()
    ):
        part_sizes.flat[part] = n_rows
    slot_offsets = split(
        lit(",".join(map(str, (part_sizes.cumsum(axis=1) - part_sizes).ravel()))), ","
    ).cast("array<bigint>")

    assigned_df = with_part(
        _shuffle_within_partitions(rows, seed, "before").join(
            broadcast(routing_df), "origin"
        )
    )
    repartitioned_df = assigned_df.select(
        "row", "ticket", "shard", "part"
    ).repartitionById(part_sizes.size, "part")
    sharded_df = _shuffle_within_partitions(repartitioned_df, seed, "after").withColumn(
        "slot", slot_offsets[col("part")] + col("rank")
    )
    return unwrap_row(sharded_df, "shard", "slot")


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, seed: int = 0
) -> None:
    """Write the shuffled rows to ``output_dir/shard=<n>/`` as Parquet, with file names and rows in slot order."""
    sharded_df = shard_documents(docs, n_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def sample_allocation_matrix(
    partition_sizes: list[int], shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard, drawing from the shards' remaining capacity."""
    capacity = np.array(shard_sizes, np.int64)
    matrix = np.zeros((len(partition_sizes), len(capacity)), np.int64)
    for partition, n_rows in enumerate(partition_sizes):
        matrix[partition] = _sample_multivariate_hypergeometric(capacity, n_rows, rng)
        capacity -= matrix[partition]
    return matrix


def _sample_multivariate_hypergeometric(
    capacity: np.ndarray, n_rows: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw one multivariate hypergeometric sample, recursively splitting populations that are too large for NumPy."""
    if len(capacity) == 1:
        return np.array([n_rows])
    if capacity.sum() <= _LARGEST_NUMPY_URN:
        return rng.multivariate_hypergeometric(capacity, n_rows)
    left, right = np.array_split(capacity, 2)
    n_left = sample_hypergeometric(int(left.sum()), int(right.sum()), n_rows, rng)
    return np.concatenate(
        [
            _sample_multivariate_hypergeometric(left, n_left, rng),
            _sample_multivariate_hypergeometric(right, n_rows - n_left, rng),
        ]
    )


def sample_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``n_draws`` draws without replacement, for a population of any size.

    The tails are truncated; by Hoeffding's bound, their total probability is below 1e-21.
    """
    mean = n_draws * n_good // (n_good + n_bad)
    half_width = 5 * math.isqrt(n_draws) + 6
    counts = np.arange(
        max(0, n_draws - n_bad, mean - half_width),
        min(n_draws, n_good, mean + half_width) + 1,
    )
    k = counts[:-1].astype(float)
    log_ratios = np.log(
        (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(counts, p=weights / weights.sum()))


def _even_split(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (part < total % n_parts) for part in range(n_parts)]


def _shuffle_within_partitions(rows: DataFrame, seed: int, salt: str) -> DataFrame:
    """Randomly permute the rows of each partition and add their position as ``rank``."""
    sort_key = xxhash64(lit(seed), lit(salt), "ticket")
    return rows.sortWithinPartitions(sort_key, "ticket").withColumn(
        "rank", row_index_in_partition()
    )


def _explode_ranks(routing_df: DataFrame) -> DataFrame:
    """Explode each routing row into one row per ``rank`` in its source partition, in chunks to bound array sizes."""
    last_rank = element_at("ends", -1) - 1
    chunks_df = routing_df.withColumn(
        "first", explode(sequence(lit(0), last_rank, lit(_RANKS_AT_ONCE)))
    )
    ranks = sequence("first", least(col("first") + _RANKS_AT_ONCE - 1, last_rank))
    return chunks_df.repartition(get_num_cores(routing_df.sparkSession)).withColumn(
        "rank", explode(ranks)
    )


def _with_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard``, the number of cumulative ``ends`` at or below the row's ``rank``, using binary search."""
    rows = rows.withColumn("shard", lit(0))
    for bit in reversed(range(n_shards.bit_length())):
        candidate = col("shard") + (1 << bit)
        should_advance = get("ends", candidate - 1) <= col("rank")
        rows = rows.withColumn(
            "shard", when(should_advance, candidate).otherwise(col("shard"))
        )
    return rows
