"""Apply a user-defined function to every value, cell, row or column group of a DataFrame.

Value and row functions are plain Python: nulls are passed as None and rows as dicts. Wrap a function in
``ArrowFunction`` or ``ColumnFunction`` to call it once per batch or once per query instead. Pass an ``Observation``
to collect processing counts, which are available once the result has been computed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, struct

from boxsift.functions.python import TypeLike, UserFunction, make_udf
from boxsift.operators.observe import observe_metrics
from boxsift.operators.sequences import OrderedTable, zip_by_position


def map_values(
    df: DataFrame,
    column: str,
    fn: UserFunction,
    result_type: TypeLike,
    name: str = "result",
    observation: Observation | None = None,
) -> DataFrame:
    """Add ``name = fn(value)`` for every value of a column. Reports the ``n_values`` metric."""
    mapped = df.withColumn(name, make_udf(fn, result_type)(column))
    return observe_metrics(mapped, observation, n_values=count("*"))


def map_cells(
    df: DataFrame,
    columns: Sequence[str],
    fn: UserFunction,
    result_type: TypeLike,
    observation: Observation | None = None,
) -> DataFrame:
    """Replace every cell of ``columns`` with ``fn(cell)``. Reports the ``n_cells`` metric."""
    cell_udf = make_udf(fn, result_type)
    mapped = df.withColumns({column: cell_udf(column) for column in columns})
    return observe_metrics(mapped, observation, n_cells=count("*") * len(columns))


def apply_rows(
    df: DataFrame,
    fn: UserFunction,
    result_type: TypeLike,
    columns: Sequence[str] | None = None,
    name: str = "result",
    observation: Observation | None = None,
) -> DataFrame:
    """Add ``name = fn(row)``, where the row contains ``columns`` (all by default). Reports the ``n_rows`` metric."""
    row = struct(*(columns or df.columns))
    return observe_metrics(
        df.withColumn(name, make_udf(fn, result_type)(row)), observation
    )


def apply_column_groups(
    df: DataFrame,
    groups: Sequence[str | Sequence[str]],
    fn: Callable[..., Column],
    figures: Mapping[str, Callable[[list[Column]], Column]],
) -> DataFrame:
    """Replace each column of each group with ``fn(column, **group_aggregates)``. A group may be a single column.

    Columns are never collected onto one node. ``figures`` maps the name of each aggregate that ``fn`` needs to a
    function that builds it from a group's columns. All aggregates are computed in a single pass.
    """
    groups = [[group] if isinstance(group, str) else list(group) for group in groups]
    group_aggregates = [
        struct(
            *(
                agg_fn([col(name) for name in group]).alias(key)
                for key, agg_fn in figures.items()
            )
        ).alias(f"group_{i}")
        for i, group in enumerate(groups)
    ]
    replacements = {
        name: fn(
            col(name), **{key: col("_figures")[f"group_{i}"][key] for key in figures}
        )
        for i, group in enumerate(groups)
        for name in group
    }
    return (
        df.withColumn("_figures", df.agg(struct(*group_aggregates)).scalar())
        .withColumns(replacements)
        .drop("_figures")
    )


def map_zipped(
    inputs: Sequence[OrderedTable],
    arguments: Sequence[str],
    fn: UserFunction,
    result_type: TypeLike,
    name: str = "result",
) -> DataFrame:
    """Zip ``inputs`` by position and add ``name = fn(*arguments)``."""
    return zip_by_position(*inputs).withColumn(
        name, make_udf(fn, result_type)(*arguments)
    )
