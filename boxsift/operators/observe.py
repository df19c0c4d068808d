"""Collect metrics during an action, without a second pass over the data. Spark counts retried tasks only once."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit, octet_length

from boxsift.functions.nulls import all_not_null, sum_or_zero


def observe_metrics(
    df: DataFrame, observation: Observation | str | None, **metrics: Column
) -> DataFrame:
    """Attach ``metrics`` (default: ``n_rows``) to ``df``. Read them from ``observation.get`` after an action.

    The rows are unchanged. For a streaming DataFrame, pass a name as ``observation``: the metrics are then
    reported under that name in each micro-batch's progress.
    """
    if observation is None:
        return df
    metrics = metrics or {"n_rows": count("*")}
    return df.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )


def copy_and_count(df: DataFrame, folder: str, payload_column: str) -> DataFrame:
    """Write ``df`` to a new table in one pass, and return one row with ``n_rows``, ``n_bytes`` and ``n_empty``."""
    size = octet_length(payload_column)
    observation = Observation()
    observed_df = observe_metrics(
        df,
        observation,
        n_rows=count("*"),
        n_bytes=sum_or_zero(size),
        n_empty=count_if(size == 0),
    )
    observed_df.write.parquet(folder)
    metrics = (
        lit(value).cast("bigint").alias(name) for name, value in observation.get.items()
    )
    return df.sparkSession.range(1, numPartitions=1).select(*metrics)


def count_work_units(
    df: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the calls (``n_units``) needed to apply a function per row, column, cell or group of each grouping.

    Rows with a null key are excluded from the group counts.
    """
    n_columns = lit(len(df.columns)).cast("bigint")
    shape_df = df.agg(count("*").alias("rows")).select(
        "rows", n_columns.alias("columns"), (col("rows") * n_columns).alias("cells")
    )
    counts = [shape_df.unpivot([], None, "unit_kind", "n_units")]
    for name, keys in groupings.items():
        groups = df.where(all_not_null(keys)).select(*keys).distinct()
        counts.append(
            groups.agg(lit(name).alias("unit_kind"), count("*").alias("n_units"))
        )
    return reduce(DataFrame.unionByName, counts)
