"""Rolling, expanding and exponentially weighted windows, with or without partition keys.

Set ``drop_copies`` to deduplicate rows that match on all columns, for logs with at-least-once delivery.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from boxsift.functions.nulls import all_not_null
from boxsift.functions.numbers import integer_divide
from boxsift.functions.python import (
    ArrowFunction,
    TypeLike,
    resolve_arrow_type,
    group_key_hash,
    to_spark_type,
    align_batches_to_groups,
)
from boxsift.operators.observe import observe_metrics
from boxsift.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    running_first,
    running_last,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from boxsift.operators.recurrence import MovingAverage
from boxsift.operators.sequences import enumerate_rows
from boxsift.operators.skew import join_summary
from boxsift.sources.scratch import materialize

DEFAULT_SMOOTHING = 0.3

_MAX_CELLS_PER_BATCH = 1 << 20


class ExpandingStats(NamedTuple):
    """Running aggregates over the non-null values up to the current row. Unused fields are not computed."""

    n: Column
    sum: Column
    sum_of_squares: Column
    min: Column
    max: Column
    first: Column
    last: Column


def rolling_apply(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    window_size: int,
    fn: Callable[[list], Any] | ArrowFunction,
    result_type: TypeLike,
    keys: Sequence[str] = (),
    name: str = "result",
    block_rows: int = 4096,
) -> DataFrame:
    """Add column ``name`` by applying ``fn`` to the last ``window_size`` values, oldest first.

    The result is null if the window is incomplete or contains a null. Each series is split into blocks that overlap
    by ``window_size - 1`` rows, so a long series is spread across tasks. Each block is sent to Python once. If ``fn``
    is an ``ArrowFunction``, it receives a 2D NumPy array with one window per row.
    """
    if window_size < 1:
        raise ValueError("A window holds at least one row.")
    if keys:
        indexed_df = (
            OrderedGroups.of(df, keys, order_by).running(_pos=running_count()).to_df()
        )
    else:
        indexed_df = enumerate_rows(df, order_by, name="_pos")
    block_rows = max(block_rows, window_size)
    primary_block = integer_divide(col("_pos"), block_rows)
    last_block = integer_divide(col("_pos") + (window_size - 1), block_rows)
    arrow_type = resolve_arrow_type(result_type)
    is_vectorized = isinstance(fn, ArrowFunction)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "_run"):
            group_ids = batch["_run"].to_numpy()
            is_valid = batch[column].is_valid().to_numpy(zero_copy_only=False)
            n_valid = np.append(0, np.cumsum(is_valid))
            ends = np.arange(window_size - 1, len(batch))
            is_complete = (group_ids[ends] == group_ids[ends + 1 - window_size]) & (
                n_valid[window_size:] - n_valid[:-window_size] == window_size
            )
            ends = ends[is_complete]
            values = batch[column].drop_null().to_numpy(zero_copy_only=False)
            results = []
            for chunk_ends in filter(
                len,
                np.array_split(
                    ends, len(ends) * window_size // _MAX_CELLS_PER_BATCH + 1
                ),
            ):
                windows = sliding_window_view(values, window_size)[
                    n_valid[chunk_ends + 1] - window_size
                ]
                results.append(
                    pa.array(
                        (
                            fn.fn(windows)
                            if is_vectorized
                            else list(map(fn, windows.tolist()))
                        ),
                        arrow_type,
                    )
                )
            result_idx = np.full(len(batch), -1)
            result_idx[ends] = np.arange(len(ends))
            row_results = (
                pa.chunked_array(results, arrow_type)
                .combine_chunks()
                .take(pa.array(result_idx, mask=result_idx < 0))
            )
            yield batch.drop_columns("_run").append_column(name, row_results)

    blocks = (
        indexed_df.withColumn("_block", explode(sequence(primary_block, last_block)))
        .repartition(*keys, "_block")
        .sortWithinPartitions(*keys, "_block", "_pos")
        .select(
            *df.columns,
            (col("_block") == primary_block).alias("_own"),
            group_key_hash(*keys, "_block").alias("_run"),
        )
    )
    schema = StructType(
        [*blocks.drop("_run").schema, StructField(name, to_spark_type(result_type))]
    )
    return blocks.mapInArrow(apply_to_batches, schema).where("_own").drop("_own")


def expanding_apply(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    fn: Callable[..., Column],
    keys: Sequence[str] = (),
    min_values: int = 1,
    name: str = "result",
    drop_copies: bool = False,
    own_figures: Mapping[str, RunningAggregate] = {},
) -> DataFrame:
    """Add the running non-null count ``n_values``, and ``name = fn(stats)`` once it reaches ``min_values``.

    ``fn`` builds its result from ``ExpandingStats``, which keeps the cost linear and allows hot keys to be split.
    Additional mergeable aggregates can be supplied in ``own_figures`` and are passed to ``fn`` as keyword arguments.
    If the function needs the raw values, use ``expanding_apply_to_values``.
    """
    value = col(column)
    numeric_value = col(column).try_cast("double")
    builtin_aggs = ExpandingStats(
        running_count(value.isNotNull()),
        running_sum(numeric_value),
        running_sum(numeric_value * numeric_value),
        running_min(value),
        running_max(value),
        running_first(value),
        running_last(value),
    )
    running_aggs = {
        f"_{field}": agg
        for field, agg in {**builtin_aggs._asdict(), **own_figures}.items()
    }
    stats = ExpandingStats(*(col(f"_{field}") for field in ExpandingStats._fields))
    result = fn(stats, **{field: col(f"_{field}") for field in own_figures})
    stats_df = (
        OrderedGroups.of(df, keys, order_by, drop_copies)
        .running(**running_aggs)
        .to_df()
    )
    return stats_df.withColumns(
        {"n_values": stats.n, name: when(stats.n >= min_values, result)}
    ).drop(*running_aggs)


def expanding_apply_to_values(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    fn: Callable[[np.ndarray], Any],
    keys: Sequence[str] = (),
    min_values: int = 1,
    name: str = "result",
    result_type: TypeLike = "double",
    drop_copies: bool = False,
    block_rows: int = 2048,
    observation: Observation | None = None,
) -> DataFrame:
    """Add the running non-null count ``n_values``, and ``name = fn(values)`` once it reaches ``min_values``.

    ``fn`` receives the non-null values up to the current row, oldest first. Rows with a null key are not part of any
    series. The cost is quadratic in the series length, so each series is split into blocks that run in parallel.
    Each block holds its own rows, plus only the ``column`` values from the start of the series to the end of the
    block. Reports the ``n_windows`` metric to ``observation``.
    """
    series_keys = [*keys, "_all"]
    arrow_type = resolve_arrow_type(result_type)
    count_aggs = {
        "_pos": running_count(),
        "n_values": running_count(col(column).isNotNull()),
    }
    indexed_df = (
        OrderedGroups.of(df.where(all_not_null(keys)), keys, order_by, drop_copies)
        .running(**count_aggs)
        .to_df()
    )
    blocks = materialize(
        indexed_df.withColumns(
            {"_all": lit(0), "_block": integer_divide(col("_pos"), block_rows)}
        )
    )

    indexed_value = when(
        col(column).isNotNull(), struct("_pos", col(column).alias("value"))
    )
    chunks = blocks.groupBy(*series_keys, col("_block").alias("_chunk")).agg(
        sort_array(collect_list(indexed_value))["value"].alias("_values")
    )
    last_blocks = blocks.groupBy(series_keys).agg(F.max("_block").alias("_last"))
    history_df = join_summary(chunks, last_blocks, series_keys).withColumn(
        "_block", explode(sequence("_chunk", "_last"))
    )

    def apply_to_block(block: pa.Table, history: pa.Table) -> pa.Table:
        values = (
            history.sort_by("_chunk")["_values"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
        )
        window_sizes, result_idx = np.unique(block["n_values"], return_inverse=True)
        results = [
            fn(values[:n].copy()) if n >= min_values else None for n in window_sizes
        ]
        return block.append_column(name, pa.array(results, arrow_type).take(result_idx))

    schema = StructType([*blocks.schema, StructField(name, to_spark_type(result_type))])
    # toDF gives the right side new attribute IDs, which Spark needs to disambiguate the two sides of the cogroup.
    cogrouped = blocks.groupBy(*series_keys, "_block").cogroup(
        history_df.toDF(*history_df.columns).groupBy(*series_keys, "_block")
    )
    result_df = cogrouped.applyInArrow(apply_to_block, schema).drop(
        "_all", "_block", "_pos"
    )
    result_df = observe_metrics(
        result_df, observation, n_windows=count_if(col("n_values") >= min_values)
    )
    null_key_df = df.where(~all_not_null(keys))
    return result_df.unionByName(
        null_key_df.distinct() if drop_copies else null_key_df, allowMissingColumns=True
    )


def update_ema(
    average: float | None, value: float | None, smoothing: float
) -> float | None:
    """Update an exponential moving average. The first value initializes it, and None leaves it unchanged."""
    if value is None or average is None:
        return average if value is None else value
    return smoothing * value + (1 - smoothing) * average


def ema(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    smoothing: float = DEFAULT_SMOOTHING,
    name: str = "ema",
    drop_copies: bool = False,
) -> DataFrame:
    """Add the exponential moving average of ``column`` at each row. Nulls carry the previous average forward."""
    groups = OrderedGroups.of(df, keys, order_by, drop_copies)
    return groups.scan(name, MovingAverage(column, smoothing)).to_df()
