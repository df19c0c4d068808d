"""Streaming subset jobs: build a manifest incrementally from annotations, and download images as URLs arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, current_timestamp, lit, when
from pyspark.sql.streaming import DataStreamWriter

from boxsift.operators.download import download_images
from boxsift.operators.fetch import Fetcher
from boxsift.operators.receipts import Receipts
from boxsift.operators.selection import (
    INTERSECTION,
    Categories,
    Selection,
    drop_null_urls,
    build_manifest,
)
from boxsift.sources.scratch import materialize, temporary_tables
from boxsift.sources.stores import BatchTable, KeyedTable
from boxsift.streaming.job import StreamJob


class IntersectionStream(StreamJob):
    """Appends an image's URLs to a manifest once it has bounding boxes for all ``categories``.

    Annotations must arrive in ``line_no`` order. The state holds one line number per category for each image
    seen. It has no TTL, because an image's boxes may arrive arbitrarily far apart.
    """

    def __init__(
        self,
        folder: str,
        classes: DataFrame,
        catalog: DataFrame,
        categories: Sequence[str],
    ) -> None:
        super().__init__(catalog.sparkSession, folder)
        self._categories = Categories(
            classes, Selection(categories, INTERSECTION).categories
        )
        self._catalog = catalog
        self._manifest = BatchTable(
            self.spark,
            f"{self.folder}/manifest",
            "original_url string, image_id string, completed_line_no bigint",
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._categories.images_with_all(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._add)
        ]

    def result(self) -> DataFrame:
        """Return one row per ``original_url``, with the ``image_id`` and ``completed_line_no`` of its first match."""
        return self._manifest.read()

    @temporary_tables()
    def _add(self, images: DataFrame, batch_id: int) -> None:
        matched_images = materialize(
            images.select("image_id", array_max("first_lines").alias("first_line_no"))
        )
        new_entries = build_manifest(matched_images, self._catalog).join(
            self._manifest.read(), "original_url", "left_anti"
        )
        self._manifest.append(
            new_entries.select(
                "original_url",
                "image_id",
                col("first_line_no").alias("completed_line_no"),
            ),
            f"batch-{batch_id}",
        )


class DownloadStream(StreamJob):
    """Downloads each distinct URL in a stream of catalog rows to ``<folder>/images`` and records the outcomes.

    Rows must arrive in ``line_no`` order. As in a batch export, the last URL wins when file names collide.
    URLs are deduplicated using Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str, fetcher: Fetcher) -> None:
        super().__init__(spark, folder)
        self._fetcher = fetcher
        schema = "original_url string, first_line_no bigint, file_name string, outcome string, body_md5 string"
        self._receipts = KeyedTable(
            spark, f"{self.folder}/receipts/outcomes", ["original_url"], schema
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        # In a stream, current_timestamp() is the micro-batch time, so a URL is new if it has only one batch time.
        rows = drop_null_urls(stream).withColumn("batch_time", current_timestamp())
        is_new = F.min("batch_time") == F.max("batch_time")
        urls = rows.groupBy("original_url").agg(
            F.min("line_no").alias("pos"), is_new.alias("is_new")
        )
        return [
            urls.where("is_new")
            .drop("is_new")
            .writeStream.outputMode("update")
            .foreachBatch(self._download)
        ]

    def result(self) -> DataFrame:
        """Return each URL with its ``first_line_no``, ``file_name``, ``outcome`` and, if saved, ``body_md5``."""
        return self._receipts.read()

    @temporary_tables()
    def _download(self, new_urls: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        targets = materialize(new_urls).withColumn("savepath", lit(self.folder))
        if self._receipts.batches.has(batch_name):
            return
        batch_receipts = Receipts(
            self.spark, f"{self.folder}/receipts/batches/{batch_name}"
        )
        outcomes = materialize(download_images(targets, batch_receipts, self._fetcher))

        is_saved = col("outcome") == "saved"
        overwritten = self._receipts.lookup(
            outcomes.where(is_saved).select("file_name")
        ).where(is_saved)
        changes = overwritten.withColumn("outcome", lit("overwritten")).unionByName(
            outcomes.withColumnRenamed("pos", "first_line_no").select(
                self._receipts.columns
            )
        )
        self._receipts.upsert(
            changes.withColumn("body_md5", when(is_saved, col("body_md5"))), batch_name
        )
