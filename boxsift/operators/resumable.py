"""Resumable jobs that persist user function results across failures, cancellations and application crashes.

Results are stored in a table on shared storage and looked up by key. The folder identifies the job: any
process that opens the same folder resumes it.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from boxsift.functions.python import TypeLike, make_safe_udf
from boxsift.operators.concurrency import side_by_side
from boxsift.operators.waves import WaveScheduler
from boxsift.sources.scratch import materialize, temporary_tables
from boxsift.sources.storage import Storage
from boxsift.sources.stores import BatchTable

log = logging.getLogger(__name__)

COLUMN_BATCH_SIZE = 8


class RunReport(NamedTuple):
    n_tried: int
    n_failed: int
    first_failed_key: Any
    first_error: str | None


class RowsFailedError(RuntimeError):
    """Raised when the function fails on some rows. The results of all other rows have been stored."""

    def __init__(self, key: str, report: RunReport) -> None:
        super().__init__(
            f"{report.n_failed} of {report.n_tried} rows failed, "
            f"the first at {key} = {report.first_failed_key}: {report.first_error}"
        )
        self.report = report


class ColumnsFailedError(RuntimeError):
    """Raised when the function fails on the columns ``names``. The results of all other columns have been stored."""

    def __init__(self, names: Sequence[str]) -> None:
        super().__init__(
            f"{len(names)} of the columns failed, the first being {names[0]}."
        )
        self.names = list(names)


def validate_and_count_keys(df: DataFrame, key: str) -> int:
    """Return the row count. Raise if ``key`` has nulls or duplicates, because results are looked up by it."""
    n_rows, n_non_null, n_distinct = df.agg(
        count("*"), count(key), count_distinct(key)
    ).first()
    if n_distinct < n_rows:
        raise ValueError(
            f"The key {key} has {n_rows - n_non_null} nulls and {n_non_null - n_distinct} repeats."
        )
    return n_rows


class ResumableJob:
    """A resumable job that applies a function to each row. ``key`` must name a unique, non-null input column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        waves: WaveScheduler = WaveScheduler(),
    ) -> None:
        self.key = key
        self._waves = waves
        self._table = BatchTable(spark, folder)

    @temporary_tables()
    def map(
        self,
        df: DataFrame,
        column: Column | str,
        fn: Callable[..., Any],
        result_type: TypeLike,
        /,
        **kwargs: Any,
    ) -> RunReport:
        """Compute and store ``fn(value, **kwargs)`` for every row that has no result yet.

        An exception in ``fn`` is recorded as that row's error and does not abort the job. ``RowsFailedError`` is
        raised at the end with the lowest failed key; fix the input or the function and call again to retry.
        """
        outcome = make_safe_udf(partial(fn, **kwargs), result_type)("_value").alias(
            "_outcome"
        )
        n_rows = validate_and_count_keys(df, self.key)
        pending_df = self.pending_rows(
            df.select(self.key, column).toDF(self.key, "_value")
        )
        batches = [
            self._table.append(
                wave.select(self.key, outcome, "attempt").select(
                    self.key, "_outcome.*", "attempt"
                )
            )
            for wave in self._waves.split(
                pending_df,
                [self.key],
                pending_df.count() if self._table.n_batches() else n_rows,
            )
        ]
        failed_key = when(col("error_text").isNotNull(), col(self.key))
        metrics = (
            count("*"),
            count("error_text"),
            F.min(failed_key),
            min_by("error_text", failed_key),
        )
        report = RunReport(*self._table.read_batches(*batches).agg(*metrics).first())
        log.info("Tried %d rows, of which %d failed.", report.n_tried, report.n_failed)
        if report.n_failed:
            raise RowsFailedError(self.key, report)
        return report

    def apply_rows(
        self,
        df: DataFrame,
        fn: Callable[..., Any],
        result_type: TypeLike,
        /,
        **kwargs: Any,
    ) -> RunReport:
        """Like ``map``, but pass each entire row to ``fn`` as a dict."""
        return self.map(df, struct(*df.columns), fn, result_type, **kwargs)

    def restart(self) -> None:
        """Clear the stored results so that the next call recomputes every row."""
        self._table.clear()

    def pending_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have no result, with their next ``attempt`` number."""
        if not self._table.n_batches():
            return df.withColumn("attempt", lit(1))
        status_df = (
            self._table.read()
            .groupBy(self.key)
            .agg(
                F.max("attempt").alias("attempt"),
                bool_or(col("error_text").isNull()).alias("_finished"),
            )
        )
        pending_df = df.join(status_df, self.key, "left").where(
            ~col("_finished").eqNullSafe(True)
        )
        return materialize(
            pending_df.withColumn("attempt", coalesce(col("attempt") + 1, lit(1))).drop(
                "_finished"
            )
        )

    def outcomes(self) -> DataFrame:
        """Return the latest attempt for each key: ``result``, ``error_text`` and ``attempt``."""
        attempts_df = self._table.read()
        # Rows that succeeded on the first attempt have no retries, so most rows skip the shuffle.
        succeeded_first_try = (col("attempt") == 1) & col("error_text").isNull()
        latest_attempt = max_by(
            struct("result", "error_text", "attempt"), "attempt"
        ).alias("_last")
        return attempts_df.where(succeeded_first_try).unionByName(
            attempts_df.where(~succeeded_first_try)
            .groupBy(self.key)
            .agg(latest_attempt)
            .select(self.key, "_last.*")
        )

    def partial_results(self) -> DataFrame:
        """Return the key and ``result`` of every successful row."""
        return (
            self._table.read()
            .where(col("error_text").isNull())
            .select(self.key, "result")
        )

    def failed_rows(self) -> DataFrame:
        """Return the key, ``error_text`` and ``attempt`` of every row whose latest attempt failed."""
        return self.outcomes().where(col("error_text").isNotNull()).drop("result")


class ResumableColumnJob:
    """A resumable job that aggregates or transforms each column separately. Results are keyed by column name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = BatchTable(spark, folder)

    def apply(
        self,
        df: DataFrame,
        columns: Sequence[str],
        fn: Callable[..., Column],
        /,
        **kwargs: Any,
    ) -> None:
        """Store the aggregate ``fn(column, **kwargs)`` for each column without a result. All must share one type."""
        completed = (
            dict(self.results().select("column_name", "run_no").collect())
            if self._table.n_batches()
            else {}
        )
        run_no = lit(max(completed.values(), default=0) + 1).alias("run_no")
        for name in dict.fromkeys(columns):
            if name not in completed:
                result = fn(col(name), **kwargs).alias("result")
                self._table.append(
                    df.agg(lit(name).alias("column_name"), result, run_no)
                )

    @temporary_tables()
    def transform(
        self,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        fn: Callable[..., DataFrame],
        /,
        **kwargs: Any,
    ) -> list[str]:
        """Transform and store each of ``columns`` that has no result yet, and return the names processed.

        ``fn`` takes and returns a DataFrame with ``key`` and ``value`` columns. If it fails on some
        columns, the others are stored before ``ColumnsFailedError`` is raised.
        """
        validate_and_count_keys(df, key)
        pending = [
            name
            for name in dict.fromkeys(columns)
            if not self._column(name).n_batches()
        ]

        def try_transform(name: str) -> Exception | None:
            try:
                column_df = df.select(col(key).alias("key"), col(name).alias("value"))
                self._column(name).replace(
                    fn(column_df, **kwargs).select("key", "value")
                )
            except Exception as error:
                return error
            return None

        errors = {}
        for names in batched(pending, COLUMN_BATCH_SIZE):
            errors.update(
                zip(
                    names,
                    side_by_side(
                        df.sparkSession,
                        *(partial(try_transform, name) for name in names),
                    ),
                )
            )
        if failed := [name for name in pending if errors[name]]:
            raise ColumnsFailedError(failed) from errors[failed[0]]
        return pending

    def transformed(self, key: str, columns: Sequence[str]) -> DataFrame:
        """Return the transformed ``columns`` joined on ``key``, under their original names."""
        column_dfs = (self._column(name).read().toDF(key, name) for name in columns)
        return reduce(lambda left, right: left.join(right, key), column_dfs)

    def restart(self) -> None:
        """Clear the stored results so that the next call recomputes every column."""
        self._table.clear()
        for column_dir in Storage().children(f"{self._table.folder}/columns"):
            BatchTable(
                self._table.spark,
                f"{self._table.folder}/columns/{column_dir.base_name}",
            ).clear()

    def results(self) -> DataFrame:
        """Return each ``column_name`` with its ``result`` and the ``run_no`` of the call that computed it."""
        return self._table.read()

    def _column(self, name: str) -> BatchTable:
        folder = hashlib.sha256(name.encode()).hexdigest()[:32]
        return BatchTable(self._table.spark, f"{self._table.folder}/columns/{folder}")
