import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxsift.operators.resumable import (
    ColumnsFailedError,
    ResumableColumnJob,
    ResumableJob,
    RowsFailedError,
)
from boxsift.operators.waves import WaveScheduler
from boxsift.sources.stores import BatchTable
from tests.support import assert_same_rows, collect_sorted_rows, create_df


@pytest.fixture
def open_job(spark, tmp_path):
    return lambda name="job", **options: ResumableJob(
        spark, str(tmp_path / name), "id", **options
    )


def test_rerun_recomputes_only_failed_rows(spark, open_job):
    df = spark.range(100).withColumn("value", (col("id") + 1) % 40)
    with pytest.raises(RowsFailedError, match="id = 39: ZeroDivisionError") as exc_info:
        open_job().map(df, "value", lambda value: 120 // value, "int")
    assert exc_info.value.report[:3] == (100, 2, 39)
    assert open_job().partial_results().count() == 98
    assert collect_sorted_rows(open_job().failed_rows(), "id", "attempt") == [
        (39, 1),
        (79, 1),
    ]

    assert open_job().map(df, "value", lambda value: -1, "int").n_tried == 2
    expected = [
        (n, -1, None, 2) if n in (39, 79) else (n, 120 // ((n + 1) % 40), None, 1)
        for n in range(100)
    ]
    assert collect_sorted_rows(open_job().outcomes()) == expected
    assert open_job().failed_rows().isEmpty()
    assert open_job().map(df, "value", lambda value: 1 // 0, "int").n_tried == 0


def test_none_result_is_stored_and_not_recomputed(spark, open_job):
    open_job().map(spark.range(2), "id", lambda _: None, "int")
    open_job().map(spark.range(3), "id", lambda _: 7, "int")
    assert collect_sorted_rows(open_job().partial_results()) == [
        (0, None),
        (1, None),
        (2, 7),
    ]


def test_result_type_mismatch_fails_only_affected_row(spark, open_job):
    with pytest.raises(
        RowsFailedError, match="1 of 3 rows failed, the first at id = 1"
    ):
        open_job().map(
            spark.range(3, numPartitions=1),
            "id",
            lambda n: "one" if n == 1 else n,
            "int",
        )
    assert collect_sorted_rows(open_job().partial_results()) == [(0, 0), (2, 2)]


@pytest.mark.parametrize(
    "result_type, result",
    [
        ("array<int>", [1, 2]),
        ("a int, b string", {"a": 1, "b": "x"}),
        ("array<struct<a: int>>", [{"a": 1}, {"a": 2}]),
    ],
)
def test_map_supports_array_struct_and_array_of_struct_results(
    spark, open_job, result_type, result
):
    open_job().map(spark.range(1), "id", lambda _: result, result_type)
    assert_same_rows(open_job().partial_results(), [(0, result)])


def test_map_supports_pandas_series_and_dataframe_results(spark, open_job):
    open_job("record").map(
        spark.range(1), "id", lambda n: pd.Series({"b": "x", "a": n}), "a int, b string"
    )
    open_job("table").map(
        spark.range(1),
        "id",
        lambda n: pd.DataFrame({"a": [n, 5]}),
        "array<struct<a: int>>",
    )
    assert_same_rows(open_job("record").partial_results(), [(0, {"a": 0, "b": "x"})])
    assert_same_rows(open_job("table").partial_results(), [(0, [{"a": 0}, {"a": 5}])])


def test_apply_rows_forwards_keyword_arguments(spark, open_job):
    df = create_df(spark, [(1, 3), (2, 4)], "id int, b int")
    open_job().apply_rows(
        df,
        lambda row, column, fn: row["id"] + row[column] + fn,
        "int",
        column="b",
        fn=5,
    )
    assert collect_sorted_rows(open_job().partial_results()) == [(1, 9), (2, 11)]


def test_restart_clears_state_without_affecting_other_jobs(spark, open_job):
    for name in ("job", "other"):
        open_job(name).map(spark.range(3), "id", lambda n: n, "int")
    open_job().restart()
    open_job().map(spark.range(2), "id", str, "string")
    assert collect_sorted_rows(open_job().outcomes(), "result", "attempt") == [
        ("0", 1),
        ("1", 1),
    ]
    assert open_job("other").partial_results().count() == 3


def test_completed_waves_persist_after_interruption(spark, open_job, monkeypatch):
    original_append = BatchTable.append

    def fail_on_third_append(table, df):
        if table.n_batches() == 2:
            raise InterruptedError
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "append", fail_on_third_append)
        open_job(waves=WaveScheduler(rows=25)).map(
            spark.range(100), "id", lambda n: n, "int"
        )
    n_finished = open_job().partial_results().count()
    assert 0 < n_finished < 100
    assert (
        open_job().map(spark.range(100), "id", lambda n: n, "int").n_tried
        == 100 - n_finished
    )
    assert collect_sorted_rows(open_job().partial_results()) == [
        (n, n) for n in range(100)
    ]


def test_column_job_resumes_from_failed_column(spark, tmp_path):
    def sum_column(column, plus):
        return F.sum(column.cast("int")) + plus

    df = create_df(
        spark, [("1", "x", "5"), ("2", "4", "6")], "a string, b string, c string"
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        ResumableColumnJob(spark, str(tmp_path)).apply(
            df, df.columns, sum_column, plus=0
        )
    job = ResumableColumnJob(spark, str(tmp_path))
    job.apply(df.replace("x", "3"), df.columns, sum_column, plus=100)
    assert collect_sorted_rows(job.results()) == [
        ("a", 3, 1),
        ("b", 107, 2),
        ("c", 111, 2),
    ]
    job.restart()
    job.apply(df, ["a"], sum_column, plus=1)
    assert collect_sorted_rows(job.results()) == [("a", 4, 1)]


def test_transformed_columns_persist_after_failure_and_are_not_recomputed(
    spark, tmp_path
):
    def cast_and_add(column_df, plus):
        return column_df.withColumn("value", col("value").cast("int") + plus)

    df = create_df(spark, [(1, "x", "5"), (2, "4", "6")], "id int, a string, b string")
    job = str(tmp_path)
    with pytest.raises(ColumnsFailedError, match="the first being a"):
        ResumableColumnJob(spark, job).transform(
            df, "id", ["a", "b"], cast_and_add, plus=0
        )
    job = ResumableColumnJob(spark, job)
    assert job.transform(
        df.replace("x", "3"), "id", ["a", "b"], cast_and_add, plus=100
    ) == ["a"]
    assert collect_sorted_rows(job.transformed("id", ["a", "b"])) == [
        (1, 103, 5),
        (2, 104, 6),
    ]
    job.restart()
    assert job.transform(df, "id", ["b"], cast_and_add, plus=1) == ["b"]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_rejects_null_or_duplicate_keys(spark, tmp_path, open_job, keys):
    df = create_df(spark, [(key,) for key in keys], "id int")
    with pytest.raises(ValueError, match="The key id"):
        open_job().map(df, "id", str, "string")
    with pytest.raises(ValueError, match="The key id"):
        ResumableColumnJob(spark, str(tmp_path)).transform(
            df, "id", ["id"], lambda column_df: column_df
        )
