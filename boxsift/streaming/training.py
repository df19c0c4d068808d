"""Streaming progress tracking for training runs."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from boxsift.operators.training import BATCH_END, EPOCH_END, batch_sample_count
from boxsift.sources.stores import KeyedTable
from boxsift.streaming.job import StreamJob

_SUMMARY_SCHEMA = "has_plan boolean, at_us bigint, log_id bigint, planned int, n_ends bigint, epoch int, n_samples double"
_RUN_SCHEMA = "run_id bigint, epochs_done bigint, epochs_planned int, current_epoch int, n_samples double, finished boolean"


class _RunSummary(NamedTuple):
    """Partial aggregate of a run's logs: latest planned epochs, epoch-end count, highest epoch and its sample count.

    The plan fields come first so that ``max()`` over several summaries selects the one with the latest plan.
    """

    has_plan: bool
    at_us: int
    log_id: int
    planned: int
    n_ends: int
    epoch: int
    n_samples: float


class TrainingStream(StreamJob):
    """Maintains one row per run with its completed and planned epochs and the samples seen in the current epoch.

    Each run has one summary in Spark's state store, so a micro-batch looks up only the runs it contains. Logs may
    arrive out of order and arbitrarily late, at the cost of retaining every ``log_id`` in the deduplication state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._runs = KeyedTable(spark, f"{self.folder}/runs", ["run_id"], _RUN_SCHEMA)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        planned_epochs = col("params.epochs")
        logs = stream.select(
            "run_id",
            planned_epochs.isNotNull().alias("has_plan"),
            unix_micros("ts").alias("at_us"),
            "log_id",
            coalesce(planned_epochs, lit(0)).alias("planned"),
            (col("hook") == EPOCH_END).cast("bigint").alias("n_ends"),
            "epoch",
            when(col("hook") == BATCH_END, batch_sample_count())
            .otherwise(0.0)
            .alias("n_samples"),
        )
        deduplicated_logs = logs.mapInArrow(
            _deduplicate_locally, logs.schema
        ).dropDuplicates(["log_id"])
        summaries = deduplicated_logs.mapInPandas(
            _summarise_runs, f"run_id bigint, {_SUMMARY_SCHEMA}"
        )
        runs = summaries.groupBy("run_id").applyInPandasWithState(
            _update_run_state,
            f"row struct<run_id bigint, {_SUMMARY_SCHEMA}>",
            _SUMMARY_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return [
            runs.select("row.*")
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        ]

    def result(self) -> DataFrame:
        return self._runs.read()

    def _store(self, runs: DataFrame, batch_id: int) -> None:
        # Rows hold totals rather than increments, so replaying a batch is idempotent.
        self._runs.upsert(
            runs.withColumnsRenamed({"n_ends": "epochs_done", "epoch": "current_epoch"})
            .withColumn("epochs_planned", when(col("has_plan"), col("planned")))
            .withColumn(
                "finished", col("has_plan") & (col("epochs_done") >= col("planned"))
            )
        )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``log_id`` before the shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so all copies of a heavily duplicated log would go to one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["log_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _summarise_runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate each batch to one row per run, so a hot run shuffles few rows to the task holding its state."""
    aggregations = dict.fromkeys(_RunSummary._fields, "last") | {
        "n_ends": "sum",
        "epoch": "max",
        "n_samples": "sum",
    }
    for logs in batches:
        is_current_epoch = logs["epoch"] == logs.groupby("run_id")["epoch"].transform(
            "max"
        )
        logs = logs.assign(n_samples=logs["n_samples"].where(is_current_epoch, 0.0))
        yield logs.sort_values(["has_plan", "at_us", "log_id"]).groupby(
            "run_id", as_index=False
        ).agg(aggregations)


def _update_run_state(
    key: tuple, summaries: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    partials = [_RunSummary(*state.get)] if state.exists else []
    partials += [
        _RunSummary(*row[1:])
        for batch in summaries
        for row in batch.itertuples(False, None)
    ]
    epoch = max(summary.epoch for summary in partials)
    n_samples = sum(summary.n_samples for summary in partials if summary.epoch == epoch)
    merged = max(partials)._replace(
        n_ends=sum(summary.n_ends for summary in partials),
        epoch=epoch,
        n_samples=n_samples,
    )
    state.update(tuple(merged))
    yield pd.DataFrame({"row": [{"run_id": key[0], **merged._asdict()}]})
