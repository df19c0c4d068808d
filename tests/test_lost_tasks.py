"""Tests that a task retried after a mid-run crash produces complete results without double counting."""

import os

from pyspark import TaskContext
from pyspark.sql.functions import col

from boxsift.functions.python import make_udf
from boxsift.operators.export import download_manifest
from boxsift.operators.fetch import Fetcher, VirtualClock
from boxsift.operators.observe import copy_and_count
from boxsift.operators.resumable import ResumableJob
from boxsift.sources.transports import function_transport
from tests.support import collect_sorted_rows


def crash_on_first_attempt(fn, crash_value, marker_path):
    """Wrap ``fn`` to kill the worker process when a task's first attempt reaches ``crash_value``."""

    def wrapper(value):
        if value == crash_value and TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            os._exit(1)
        return fn(value)

    return wrapper


def test_copy_does_not_double_count_after_task_retry(spark, tmp_path, as_if_large):
    body_udf = make_udf(
        crash_on_first_attempt(lambda _: b"abc", 90, tmp_path / "died"), "binary"
    )
    df = spark.range(100, numPartitions=2).select(body_udf("id").alias("body"))
    assert collect_sorted_rows(copy_and_count(df, str(tmp_path / "copy"), "body")) == [
        (100, 300, 0)
    ]
    assert (tmp_path / "died").exists() and spark.read.parquet(
        str(tmp_path / "copy")
    ).count() == 100


def test_resumable_job_writes_each_row_once_after_task_retry(
    spark, tmp_path, as_if_large
):
    job = ResumableJob(spark, str(tmp_path / "job"), "id")
    job.map(
        spark.range(100, numPartitions=2),
        "id",
        crash_on_first_attempt(lambda n: 2 * n, 90, tmp_path / "died"),
        "int",
    )
    assert (tmp_path / "died").exists() and collect_sorted_rows(
        job.partial_results()
    ) == [(n, 2 * n) for n in range(100)]


def test_download_has_one_outcome_and_one_complete_file_per_url_after_task_retry(
    spark, tmp_path, as_if_large
):
    manifest = spark.range(60).select(
        col("id").alias("pos"), col("id").cast("string").alias("original_url")
    )
    transport = function_transport(
        crash_on_first_attempt(lambda url: (200, url.encode()), "55", tmp_path / "died")
    )
    outcomes = download_manifest(
        manifest, str(tmp_path), Fetcher(transport, clock=VirtualClock, lanes=2)
    )
    assert (tmp_path / "died").exists() and collect_sorted_rows(
        outcomes, "pos", "outcome"
    ) == [(n, "saved") for n in range(60)]
    assert {file.name: file.read_text() for file in tmp_path.glob("images/*")} == {
        str(n): str(n) for n in range(60)
    }
