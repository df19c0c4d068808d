"""Base class for streaming jobs, and a helper that replays a stored table as a stream."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boxsift.operators.sequences import split_into_ranges
from boxsift.session import default_settings, get_num_cores
from boxsift.sources.scratch import new_scratch_folder
from boxsift.sources.storage import escape_glob, qualify_path

# State grows with the number of images or logs, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate, every partition preallocates tens of megabytes of disk regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge events into sessions before the shuffle to reduce skew from tasks with many events.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables in ``folder``.

    Output is committed by micro-batch id, so reprocessing a batch after a restart is idempotent.
    To resume a job, create a new instance with the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    @abstractmethod
    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the job's writers, without checkpoint location or trigger. A query may read an earlier one's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output table."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job with the given ``DataStreamWriter.trigger`` options. By default it runs until stopped."""
        trigger = trigger or {"processingTime": "10 seconds"}
        return [
            self._start(query_index, writer, trigger)
            for query_index, writer in enumerate(self.writers(stream))
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, running the queries sequentially, then stop."""
        for query_index, writer in enumerate(self.writers(stream)):
            query = self._start(query_index, writer, {"availableNow": True})
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def finish(self) -> None:
        """Mark the next micro-batch as the last, so that it flushes any buffered output."""

    def _start(
        self, query_index: int, writer: DataStreamWriter, trigger: dict
    ) -> StreamingQuery:
        # Use one partition per core: every state partition commits in every batch, and AQE cannot coalesce them.
        shuffle_conf = {"spark.sql.shuffle.partitions": str(get_num_cores(self.spark))}
        with default_settings(self.spark, STATE_STORE_CONF | shuffle_conf):
            return (
                writer.option(
                    "checkpointLocation", f"{self.folder}/queries/{query_index}"
                )
                .trigger(**trigger)
                .start()
            )


def replay_as_stream(
    job: StreamJob, table: DataFrame, order_by: str, n_batches: int = 3
) -> DataFrame:
    """Backfill ``job`` by replaying ``table`` as a file stream in ``order_by`` order, and return the job's result.

    The job is stopped after each batch and resumed from its checkpoint for the next.
    """
    input_folder = new_scratch_folder(job.spark, "inbox")
    batches = split_into_ranges(table, order_by, n_batches)
    for batch in batches:
        batch.write.mode("append").parquet(input_folder)
        if batch is batches[-1]:
            job.finish()
        job.catch_up(
            job.spark.readStream.schema(table.schema).parquet(escape_glob(input_folder))
        )
    return job.result()
