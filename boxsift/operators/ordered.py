"""Skew-tolerant running aggregates and recurrences over ordered groups of any size.

A plain window sends a whole group to one task. ``OrderedGroups`` does that only for non-skewed groups. Hot
groups are range-partitioned into slices; each slice is processed independently and combined with the state
carried over from the preceding slices. That state is a few values per shuffle partition, regardless of data size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from boxsift.operators.recurrence import (
    MovingAverage,
    Recurrence,
    compute_initial_states,
    apply_recurrence,
)
from boxsift.operators.skew import join_null_safe, split_hot_groups
from boxsift.session import get_shuffle_partitions
from boxsift.sources.scratch import eager_checkpoint

_SLICE = "_slice"
_SERIES = "_series"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate, defined by the three functions needed to compute it across slices."""

    value: Column
    accumulate: Callable[[Column], Column]
    """The window aggregate function, applied to ordered values."""
    summarise: Callable[[Column, Column], Column]
    """The equivalent aggregate over unordered values, given each value's sort key."""
    merge: Callable[[Column, Column], Column]
    """Combines the partial aggregates of an earlier and a later row range; either may be null."""
    last_row: int = Window.currentRow


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return a running count of all rows, or of those matching ``condition``."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, lambda v, _: F.min(v), least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), greatest)


def running_first(value: Column) -> RunningAggregate:
    """Return an aggregate for the first non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        partial(first, ignorenulls=True),
        lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def running_last(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        partial(last, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda a, b: coalesce(b, a),
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return replace(running_last(value), last_row=-1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Create with ``of``; transformations return a new instance."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None
    windowed: bool = False
    """Whether a window has been applied to the slices since their last checkpoint."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drop_copies: bool = False,
    ) -> "OrderedGroups":
        """Group and order ``df``. If ``keys`` is empty, the whole DataFrame is treated as one group.

        ``order`` must be unique within each group. ``drop_copies`` removes exact duplicate rows.
        """
        if keys:
            regular_df, hot_df = split_hot_groups(df, keys)
            regular_df = (
                regular_df.repartition(*keys).distinct() if drop_copies else regular_df
            )
        else:
            regular_df = None
            hot_df = df.withColumn(_SERIES, lit(0))
            keys = [_SERIES]
        if hot_df is not None:
            partitioned_df = (
                hot_df.distinct() if drop_copies else hot_df
            ).repartitionByRange(*keys, *order)
            # Range boundaries are sampled, so checkpoint to fix them before anything depends on them.
            hot_df = eager_checkpoint(
                partitioned_df.withColumn(_SLICE, spark_partition_id())
            )
        return cls(tuple(keys), tuple(order), regular_df, hot_df)

    def to_df(self) -> DataFrame:
        dfs = (
            df.drop(_SLICE, _SERIES)
            for df in (self.whole, self.sliced)
            if df is not None
        )
        return reduce(DataFrame.unionByName, dfs)

    def where(self, condition: Column) -> "OrderedGroups":
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        return self._each(lambda df: df.withColumns(columns))

    def keep(self, *columns: str) -> "OrderedGroups":
        """Select only the grouping keys, the sort columns and ``columns``."""
        selected_columns = {*self.keys, *self.order, *columns, _SLICE}
        return self._each(
            lambda df: df.select(
                [name for name in df.columns if name in selected_columns]
            )
        )

    def overall(self, **aggregates: Column) -> "OrderedGroups":
        """Add ``aggregates``, computed over the entire group, to every row."""
        window = Window.partitionBy(*self.keys)

        def transform_sliced(df: DataFrame) -> DataFrame:
            hot_aggs_df = df.groupBy(*self.keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return join_null_safe(df, broadcast(hot_aggs_df), self.keys, "left")

        return self._each(
            lambda df: df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            ),
            transform_sliced,
        )

    def running(self, *reset_by: str, **figures: RunningAggregate) -> "OrderedGroups":
        """Add running aggregates that reset when a ``reset_by`` column changes. Those columns must never decrease."""
        keys = [*self.keys, *reset_by]

        def build_window_columns(*partition_columns: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_columns).orderBy(*self.order)
            return {
                name: agg.accumulate(agg.value).over(
                    window.rowsBetween(Window.unboundedPreceding, agg.last_row)
                )
                for name, agg in figures.items()
            }

        def transform_sliced(df: DataFrame) -> DataFrame:
            carry_df = broadcast(self._carried(df, keys, figures))
            local_df = (df if self.windowed else _repartition_by_slice(df)).withColumns(
                build_window_columns(_SLICE, *keys)
            )
            merged = {
                name: agg.merge(col("_carried")[name], col(name))
                for name, agg in figures.items()
            }
            return (
                join_null_safe(local_df, carry_df, [_SLICE, *keys], "left")
                .withColumns(merged)
                .drop("_carried")
            )

        result = self._each(
            lambda df: df.withColumns(build_window_columns(*keys)), transform_sliced
        )
        return replace(result, windowed=True)

    def scan(
        self, name: str, recurrence: Recurrence | MovingAverage
    ) -> "OrderedGroups":
        """Add the column ``name`` with the state of ``recurrence`` at every row."""

        def transform_whole(df: DataFrame) -> DataFrame:
            df = df.repartition(*self.keys).sortWithinPartitions(
                *self.keys, *self.order
            )
            return apply_recurrence(df, self.keys, recurrence, name)

        def transform_sliced(df: DataFrame) -> DataFrame:
            segment_keys = [_SLICE, *self.keys]
            df = eager_checkpoint(
                (
                    _repartition_by_slice(df) if self.windowed else df
                ).sortWithinPartitions(*segment_keys, *self.order)
            )
            return apply_recurrence(
                df,
                segment_keys,
                recurrence,
                name,
                compute_initial_states(df, segment_keys, recurrence),
            )

        return replace(self._each(transform_whole, transform_sliced), windowed=False)

    def _each(
        self,
        whole_fn: Callable[[DataFrame], DataFrame],
        sliced_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "OrderedGroups":
        return replace(
            self,
            whole=None if self.whole is None else whole_fn(self.whole),
            sliced=(
                None if self.sliced is None else (sliced_fn or whole_fn)(self.sliced)
            ),
        )

    def _carried(
        self, df: DataFrame, keys: list[str], figures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the preceding slices for each slice's first and last group (at most two rows per slice)."""
        sort_key = struct(*self.order)
        group = struct(*keys)
        by_slice = Window.partitionBy(_SLICE)
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = (
            agg.accumulate(col(name)).over(preceding).alias(name)
            for name, agg in figures.items()
        )
        return eager_checkpoint(
            df.groupBy(_SLICE, *keys)
            .agg(
                *(
                    agg.summarise(agg.value, sort_key).alias(name)
                    for name, agg in figures.items()
                )
            )
            .withColumn(
                "_at_edge",
                (group == F.min(group).over(by_slice))
                | (group == F.max(group).over(by_slice)),
            )
            .where("_at_edge")
            .select(_SLICE, *keys, struct(*carry_columns).alias("_carried"))
        )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Put each slice in its own partition; hash partitioning would cause collisions and empty partitions."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
