"""Distributed file operations: list or move a directory tree, and compute file sizes and checksums.

Spark's ``binaryFile`` source is not used because it skips empty files and names that start with
``.`` or ``_``, both of which can occur among downloaded files.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from boxsift.functions.python import foreach_row, make_udf, to_values
from boxsift.session import get_num_cores
from boxsift.sources.scratch import eager_checkpoint
from boxsift.sources.storage import PARTIAL_FOLDER, Storage, qualify_path

_ENTRY_SCHEMA = pa.schema(
    [("path", pa.string()), ("is_file", pa.bool_()), ("n_bytes", pa.int64())]
)
_ENTRIES_PER_BATCH = 10_000


def move_tree(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder. If the storage does not support folder renames, move its files on the executors."""
    storage = Storage()

    def move_file(file: dict) -> None:
        if storage.exists(file["uri"]):
            storage.move(file["uri"], f"{target}/{file['path']}")

    if storage.renames_folders(source):
        storage.move(source, target)
    else:
        foreach_row(
            scan_files(spark, source).repartition(get_num_cores(spark)), move_file
        )


def make_folders(df: DataFrame) -> None:
    """Create a folder at each row's ``uri``."""
    foreach_row(df, lambda row: Storage().make_folder(row["uri"]))


def with_file_digest(df: DataFrame, uri: Column | str) -> DataFrame:
    """Add a ``file`` struct with the ``n_bytes`` and ``md5`` of the file at ``uri``, or null if it is missing.

    Repartitions across all cores first, because row size does not reflect the size of the files to read.
    """
    storage = Storage()
    digest_udf = make_udf(
        lambda path: path and storage.digest(path),
        "n_bytes bigint, md5 string",
        deterministic=False,
    )
    return df.repartition(get_num_cores(df.sparkSession)).withColumn(
        "file", digest_udf(uri)
    )


def with_file_size(df: DataFrame, uri: Column | str) -> DataFrame:
    """Like ``with_file_digest``, but ``file`` contains only ``n_bytes``, so no files are opened."""
    storage = Storage()
    size_udf = make_udf(
        lambda path: path and (storage.size(path),),
        "n_bytes bigint",
        deterministic=False,
    )
    return df.repartition(get_num_cores(df.sparkSession)).withColumn(
        "file", size_udf(uri)
    )


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, returning each one's relative ``path``, ``uri`` and ``n_bytes``.

    The tree is traversed breadth-first, listing the folders of each level in parallel across the cluster.
    """
    root = qualify_path(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for batch in batches:
            for folder in to_values(batch["path"]):
                prefix = f"{folder}/" if folder else ""
                entries = (
                    {
                        "path": prefix + child.base_name,
                        "is_file": child.is_file,
                        "n_bytes": child.size,
                    }
                    for child in storage.children(f"{root}/{folder}")
                    if prefix + child.base_name != PARTIAL_FOLDER
                )
                for chunk in batched(entries, _ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)

    files_by_level = []
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    n_folders = 1
    while n_folders:
        repartitioned = folders.repartition(
            min(n_folders, get_num_cores(spark)), "path"
        )
        entries = eager_checkpoint(
            repartitioned.mapInArrow(
                list_folders, "path string, is_file boolean, n_bytes bigint"
            )
        )
        files_by_level.append(entries.where("is_file"))
        folders = entries.where(~col("is_file")).select("path")
        n_folders = folders.count()
    files = reduce(DataFrame.unionByName, files_by_level)
    return files.select("path", concat(lit(f"{root}/"), "path").alias("uri"), "n_bytes")
