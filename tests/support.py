"""Test helpers for comparing results and running DuckDB queries over a directory of tables."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxsift.functions.python import resolve_arrow_type
from boxsift.operators.skew import HOT_ROWS_CONF_KEY
from boxsift.sources.tables import SCHEMAS, table_path

# Force small inputs through the large-data code paths: skewed groups are split, and Arrow batches end mid-group.
LARGE_DATA_CONF = {
    HOT_ROWS_CONF_KEY: 0,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in an in-memory DuckDB with a view for each input table."""
    # Import locally: a global reference would outlive the session in Spark's callback threads and report leaks at exit.
    import duckdb

    with duckdb.connect() as db:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return db.sql(statement).to_arrow_table()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame whose data is stored in the JVM, so scanning it does not start a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), resolve_arrow_type(schema))),
        schema,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert rows match in any order, within float tolerance. Also check column names if ``expected`` is a table."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = table_to_tuples(expected)
    actual = _sort_rows(table_to_tuples(actual))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        return (
            (0,)
            if value is None
            else (1, repr(value) if isinstance(value, (list, dict, tuple)) else value)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
