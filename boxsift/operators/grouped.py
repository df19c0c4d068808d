"""Apply pandas functions to the groups of a DataFrame, including groups too large for a single task.

By default the function receives each group in full, so a group must fit in one worker's memory. For groups of any
size, first add the group-level values the function needs (``with_group_aggregates``, ``with_order_statistics``)
and enable chunked mode (``in_pieces``): the function then receives a few thousand rows of one group at a time,
within the existing partitions and without a shuffle.

Rows with a null key belong to no group. An ``Observation`` receives the ``n_groups`` metric. Counting groups in
chunked mode takes an extra scan; pass the observation to the ``with_`` function instead to avoid it.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log2,
    rint,
    signum,
    struct,
)
from pyspark.sql.types import StructField, StructType

from boxsift.functions.nulls import all_not_null, sum_or_zero
from boxsift.functions.numbers import integer_divide
from boxsift.functions.python import (
    TypeLike,
    resolve_arrow_type,
    group_key_hash,
    iter_key_runs,
    to_spark_type,
    align_batches_to_groups,
)
from boxsift.operators.observe import observe_metrics
from boxsift.operators.ordered import OrderedGroups, running_sum
from boxsift.operators.skew import broadcast_if_small, join_summary
from boxsift.sources.scratch import materialize, eager_checkpoint

Group = pd.DataFrame | dict[str, np.ndarray]

# Doubles span about 2,100 powers of two on either side of zero, so a histogram has under 70,000 bins.
_BINS_PER_DOUBLING = 16
_MIN_EXPONENT = -1075


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    observation: Observation | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` per group and join them back to every row."""
    agg_df = df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    agg_df = observe_metrics(agg_df, observation, n_groups=count_if(all_not_null(keys)))
    return df.join(broadcast_if_small(materialize(agg_df)), list(keys), "left")


def with_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    observation: Observation | None = None,
    **ranks: Callable[[Column], Column],
) -> DataFrame:
    """Add each group's non-null count, ``n_values``, and its exact values at ``ranks`` to every row.

    Each rank is a zero-based position given as a function of that count. Spark's ``percentile`` would hold all of
    a group's values in one task. Instead, a histogram locates the bin containing each rank, and only the values in
    those bins are sorted. ``observation`` counts the groups with at least one non-null value.
    """
    keys = list(keys)
    rank = col("_rank")
    row_count = col("count")
    cumulative_count = col("_passed")
    values_df = df.where(all_not_null([*keys, column])).select(
        *keys, col(column).alias("_value"), _bin(col(column))
    )
    window = Window.partitionBy(*keys)
    target_ranks = F.array(
        *(
            struct(
                lit(name).alias("_name"),
                rank_fn(col("n_values")).cast("bigint").alias("_rank"),
            )
            for name, rank_fn in ranks.items()
        )
    )
    contains_rank = rank.between(cumulative_count - row_count, cumulative_count - 1)
    target_bins = (
        values_df.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "n_values": F.sum(row_count).over(window),
                "_passed": F.sum(row_count).over(window.orderBy("_bin")),
            }
        )
        .select("*", inline(target_ranks))
        .where(contains_rank)
        .select(
            *keys,
            "_bin",
            "n_values",
            "_name",
            (rank - (cumulative_count - row_count)).alias("_rank"),
        )
    )
    value_counts = (
        join_summary(values_df, target_bins, [*keys, "_bin"])
        .groupBy(*keys, "n_values", "_name", "_rank", "_value")
        .count()
    )
    ranked_df = (
        OrderedGroups.of(eager_checkpoint(value_counts), [*keys, "_name"], ["_value"])
        .running(_passed=running_sum(row_count))
        .to_df()
    )
    stats_df = (
        ranked_df.where(contains_rank)
        .groupBy(*keys, "n_values")
        .pivot("_name", list(ranks))
        .max("_value")
    )
    stats_df = observe_metrics(stats_df, observation, n_groups=count("*"))
    return df.join(broadcast_if_small(materialize(stats_df)), keys, "left").fillna(
        {"n_values": 0}
    )


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    observation: Observation | None = None,
) -> DataFrame:
    """Add the exact per-group median of ``column`` to every row, ignoring nulls."""
    bounds_df = with_order_statistics(
        df,
        keys,
        column,
        observation,
        _low=lambda n: integer_divide(n - 1, 2),
        _high=lambda n: integer_divide(n, 2),
    )
    return bounds_df.withColumn(name, (col("_low") + col("_high")) / 2).drop(
        "_low", "_high", "n_values"
    )


def group_apply(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[Group], pd.DataFrame | pd.Series | Mapping | None],
    schema: TypeLike,
    *,
    with_keys: bool = False,
    in_pieces: bool = False,
    as_arrays: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Map each group, or each chunk of a group, to zero or more rows of ``schema``.

    ``fn`` returns a pandas DataFrame, a single record as a Series or mapping, or None for no rows. ``with_keys``
    prepends the grouping keys to the output columns.

    With ``as_arrays``, ``fn`` receives the same values as a dict of NumPy arrays keyed by column name. This is much
    faster for small groups, where the overhead of building a DataFrame and accessing its columns dominates.
    """
    result_schema = pa.schema(resolve_arrow_type(schema))
    output_keys = list(keys) if with_keys else []

    def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
        return pa.table(
            [pa.array(pdf[field.name], field.type) for field in result_schema],
            schema=result_schema,
        )

    def process_groups(rows: pa.Table, groups: dict[int, Group]) -> pa.Table:
        results = [(start, fn(group)) for start, group in groups.items()]
        tables, key_indices = [result_schema.empty_table()], []
        non_empty_results = (
            (start, value)
            for start, value in results
            if value is not None and len(value)
        )
        for is_dataframe, run in groupby(
            non_empty_results, lambda pair: isinstance(pair[1], pd.DataFrame)
        ):
            starts, values = zip(*run)
            pdf = (
                pd.concat(values)
                if is_dataframe
                else pd.DataFrame(map(dict, values), dtype=object)
            )
            tables.append(to_arrow_table(pdf))
            key_indices += [
                start
                for start, value in zip(starts, values)
                for _ in range(len(value) if is_dataframe else 1)
            ]
        key_columns = [
            rows[key].take(pa.array(key_indices, pa.int64())) for key in output_keys
        ]
        return pa.table(
            [*key_columns, *pa.concat_tables(tables).columns],
            [*output_keys, *result_schema.names],
        )

    output_schema = StructType([*df.select(output_keys).schema, *to_spark_type(schema)])
    return _map_groups(
        df, keys, process_groups, output_schema, in_pieces, observation, as_arrays
    )


def group_transform(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.Series],
    result_type: TypeLike,
    name: str = "result",
    *,
    in_pieces: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Add column ``name`` from ``fn``, which returns one value per row or a scalar. Rows with a null key get null."""
    arrow_type = resolve_arrow_type(result_type)

    def process_groups(rows: pa.Table, groups: dict[int, pd.DataFrame]) -> pa.Table:
        values = [
            pa.array(pd.Series(fn(pdf), index=pdf.index), arrow_type)
            for pdf in groups.values()
        ]
        return rows.append_column(name, pa.concat_arrays(values))

    schema = StructType([*df.schema, StructField(name, to_spark_type(result_type))])
    transformed_df = _map_groups(
        df, keys, process_groups, schema, in_pieces, observation
    )
    return transformed_df.unionByName(
        df.where(~all_not_null(keys)), allowMissingColumns=True
    )


def group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], Any],
    result_type: TypeLike,
    name: str = "result",
    *,
    combine: Callable[[Column], Column] | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Aggregate each group to a single value in column ``name``.

    With ``combine``, ``fn`` computes a partial aggregate per chunk, and ``combine`` is the Spark aggregate that
    merges the partial results.
    """
    keys, arrow_type = list(keys), resolve_arrow_type(result_type)

    def process_groups(rows: pa.Table, groups: dict[int, pd.DataFrame]) -> pa.Table:
        values = pa.array(list(map(fn, groups.values())), arrow_type, from_pandas=True)
        return rows.select(keys).take(list(groups)).append_column(name, values)

    schema = StructType(
        [*df.select(keys).schema, StructField(name, to_spark_type(result_type))]
    )
    agg_df = _map_groups(df, keys, process_groups, schema, combine is not None, None)
    if combine is not None:
        agg_df = agg_df.groupBy(keys).agg(combine(col(name)).alias(name))
    return observe_metrics(agg_df, observation, n_groups=count("*"))


def _map_groups(
    df: DataFrame,
    keys: Sequence[str],
    process_groups: Callable[[pa.Table, dict[int, Group]], pa.Table],
    schema: StructType,
    in_pieces: bool,
    observation: Observation | None,
    as_arrays: bool = False,
) -> DataFrame:
    """Call ``process_groups`` with each batch of sorted rows and its groups, keyed by their start offset.

    Each batch is converted to pandas once, however many groups it contains. A sentinel row carrying the group
    count is appended to each batch's output and filtered out afterwards.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batches if in_pieces else align_batches_to_groups(batches, "_group")
        ):
            rows = pa.table(batch).drop_columns("_group")
            pdf = rows.to_pandas(use_threads=False, integer_object_nulls=True)
            spans = (
                slice(start, start + length)
                for _, start, length in iter_key_runs(batch, ["_group"])
            )
            if as_arrays:
                arrays = [(name, column.to_numpy()) for name, column in pdf.items()]
                groups = {
                    span.start: {name: array[span] for name, array in arrays}
                    for span in spans
                }
            else:
                groups = {span.start: pdf[span].copy() for span in spans}
            results = process_groups(rows, groups)
            count_row = pa.table({"_n_groups": [len(groups)]})
            yield from pa.concat_tables(
                [results, count_row], promote_options="default"
            ).combine_chunks().to_batches()

    keyed_df = df.where(all_not_null(keys))
    if in_pieces and observation is not None:
        observe_metrics(
            keyed_df.select(*keys).distinct(), observation, n_groups=count("*")
        ).count()
    sorted_df = (
        keyed_df if in_pieces else keyed_df.repartition(*keys)
    ).sortWithinPartitions(*keys)
    output_schema = schema.toNullable().add("_n_groups", "long")
    result_df = sorted_df.withColumn("_group", group_key_hash(*keys)).mapInArrow(
        process_batches, output_schema
    )
    observed_df = observe_metrics(
        result_df, None if in_pieces else observation, n_groups=sum_or_zero("_n_groups")
    )
    return observed_df.where(col("_n_groups").isNull()).drop("_n_groups")


def _bin(value: Column) -> Column:
    """Return a logarithmic bin index that is monotonically non-decreasing in ``value``."""
    magnitude = rint(
        (log2(F.abs(value.cast("double"))) - _MIN_EXPONENT) * _BINS_PER_DOUBLING
    )
    return coalesce(signum(value) * magnitude, lit(0.0)).alias("_bin")
