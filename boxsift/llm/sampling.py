"""Small, deterministic samples for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def bounded_sample(df: DataFrame, n: int) -> DataFrame:
    """Sample up to ``n`` distinct rows, regardless of partitioning. A scan-side prefilter keeps about ``2 * n``."""
    row_hash = hash_to_unit_interval(*df.columns)
    return (
        df.where(row_hash <= (2 * n + 32) / max(df.count(), 1))
        .distinct()
        .orderBy(row_hash)
        .limit(n)
    )
