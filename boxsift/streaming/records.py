"""Pass-through streaming job that counts the files, records and bytes in a stream of text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from boxsift.sources.records import transfer_totals
from boxsift.sources.stores import BatchTable
from boxsift.streaming.job import StreamJob


class RecordCountStream(StreamJob):
    """Writes rows with ``kind`` and ``file_text`` unchanged to ``<folder>/output`` and maintains counts per kind."""

    def __init__(
        self, spark: SparkSession, folder: str, delimiter: Column | str = "\n"
    ) -> None:
        super().__init__(spark, folder)
        self.output = f"{self.folder}/output"
        self._delimiter = delimiter
        self._counts = BatchTable(
            spark,
            f"{self.folder}/counts",
            "kind string, n_files bigint, n_records bigint, n_bytes bigint",
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        counts_writer = transfer_totals(
            stream, ["kind"], self._delimiter
        ).writeStream.outputMode("complete")
        return [
            stream.writeStream.format("parquet").option("path", self.output),
            counts_writer.foreachBatch(self._publish),
        ]

    def result(self) -> DataFrame:
        """Return ``n_files``, ``n_records`` and ``n_bytes`` per ``kind`` as of the latest batch."""
        return self._counts.read()

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        # Overwriting the totals is idempotent, so no batch name is needed to detect replays.
        self._counts.replace(counts)
