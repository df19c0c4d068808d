"""Helpers for running plain Python functions as Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

TypeLike = DataType | str


class ArrowFunction(NamedTuple):
    """Marks a vectorized function that takes and returns Arrow arrays, for use in place of a scalar function."""

    fn: Callable[..., Any]


class ColumnFunction(NamedTuple):
    """Marks a function that builds a native Spark expression from columns, so evaluation stays in the JVM."""

    fn: Callable[..., Column]


UserFunction = Callable[..., Any] | ArrowFunction | ColumnFunction


def to_spark_type(data_type: TypeLike) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def resolve_arrow_type(data_type: TypeLike) -> pa.DataType:
    return to_arrow_type(to_spark_type(data_type))


def to_values(array: pa.Array) -> list:
    """Equivalent to ``array.to_pylist()``, but several times faster for numbers, strings and structs of them."""
    dtype = array.type
    if (
        pa.types.is_string(dtype)
        or pa.types.is_binary(dtype)
        or pa.types.is_boolean(dtype)
    ):
        return array.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(dtype) or pa.types.is_floating(dtype):
        values = array.fill_null(0).to_numpy().tolist()
    elif pa.types.is_struct(dtype) and dtype.num_fields:
        names = [field.name for field in dtype]
        values = [
            dict(zip(names, row)) for row in zip(*map(to_values, array.flatten()))
        ]
    else:
        return array.to_pylist()
    for index in array.is_null().to_numpy(zero_copy_only=False).nonzero()[0]:
        values[index] = None
    return values


def iter_key_runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, int, int]]:
    """Iterate over ``(key, start, length)`` for each run of rows with equal ``keys``. Nested keys are unsupported."""
    ends = reduce(
        np.union1d,
        (pc.run_end_encode(batch[name]).run_ends.to_numpy() for name in keys),
    )
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    return zip(
        zip(*(to_values(batch[name].take(starts)) for name in keys)),
        starts.tolist(),
        lengths.tolist(),
    )


def group_key_hash(*keys: str) -> Column:
    """Hash ``keys`` to detect group boundaries in sorted rows. Unlike the keys, the hash is never NaN or nested."""
    return xxhash64(*keys, *(col(key).isNull() for key in keys))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that a run of equal ``key`` values is never split across batches."""
    pending, pending_key = [], None
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        last_run_start = runs.run_ends[-2].as_py() if len(runs.values) > 1 else 0
        if last_run_start or (pending and runs.values[-1] != pending_key):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
        pending_key = runs.values[-1]
    if pending:
        yield pa.concat_batches(pending)


def make_udf(
    fn: UserFunction, result_type: TypeLike, deterministic: bool = True
) -> Callable[..., Column]:
    """Wrap ``fn`` as a column function. Scalar functions receive nulls as None and structs as dicts."""
    if isinstance(fn, ColumnFunction):
        return lambda *columns: fn.fn(
            *(col(c) if isinstance(c, str) else c for c in columns)
        ).cast(result_type)
    arrow_type = resolve_arrow_type(result_type)
    is_vectorized = isinstance(fn, ArrowFunction)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            fn.fn(*arrays) if is_vectorized else list(map(fn, *map(to_values, arrays))),
            arrow_type,
        )

    udf = arrow_udf(process_batch, to_spark_type(result_type))
    return udf if deterministic else udf.asNondeterministic()


def make_safe_udf(
    fn: Callable[[Any], Any], result_type: TypeLike
) -> Callable[[Column | str], Column]:
    """Like ``make_udf``, but capture errors per row and return ``struct<result, error_text>``.

    If ``fn`` raises or returns a value that does not match ``result_type``, that row gets an error and the other
    rows are unaffected. ``fn`` may return a pandas Series for a struct, or a pandas DataFrame for an array of structs.
    """
    output_schema = (
        StructType()
        .add("result", to_spark_type(result_type))
        .add("error_text", "string")
    )
    arrow_type = resolve_arrow_type(output_schema)

    def try_call(value: Any) -> tuple:
        try:
            return fn(value), None
        except Exception as error:
            return None, format_error(error)

    def coerce_result(result: Any, error_text: str | None) -> tuple:
        if isinstance(result, pd.DataFrame):
            result = result.to_dict("records")
        elif isinstance(result, pd.Series) and pa.types.is_struct(
            arrow_type["result"].type
        ):
            result = result.to_dict()
        try:
            pa.scalar((result, error_text), arrow_type)
        except Exception as error:
            return None, format_error(error)
        return result, error_text

    def process_batch(values: pa.Array) -> pa.Array:
        outcomes = list(map(try_call, to_values(values)))
        try:
            return pa.array(outcomes, arrow_type)
        except Exception:
            # Arrow propagates any exception a result raises during conversion, so the except clause must be broad.
            return pa.array(
                [coerce_result(*outcome) for outcome in outcomes], arrow_type
            )

    return arrow_udf(process_batch, output_schema).asNondeterministic()


def foreach_row(df: DataFrame, fn: Callable[[dict], Any]) -> int:
    """Call ``fn`` on each row on the executors for its side effects, and return the number of truthy results."""
    done = make_udf(lambda row: bool(fn(row)), "boolean", deterministic=False)(
        struct(*df.columns)
    )
    return df.select(done.alias("done")).where("done").count()


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
