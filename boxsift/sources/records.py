"""Split text into delimited records, count them, and write them back unchanged.

Every delimiter terminates a record, so empty records are counted. Text after the last delimiter is also a record.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substring_index,
    url_decode,
    when,
)

from boxsift.functions.nulls import sum_or_zero
from boxsift.functions.numbers import integer_divide
from boxsift.functions.python import iter_key_runs, to_values
from boxsift.operators.skew import broadcast_if_small
from boxsift.sources.files import scan_files
from boxsift.sources.scratch import materialize, new_scratch_folder
from boxsift.sources.staging import stage_files
from boxsift.sources.storage import Storage, escape_glob, expand_glob, qualify_path

# Marker, checksum and temporary files from Spark, Hadoop and boxsift, matched relative to the job's output folder.
_JOB_MARKER_PATTERN = r"(^|/)((_SUCCESS|_(started|committed)_[^/]*|\.[^/]*\.crc)$|(_temporary|_spark_metadata|\.partial)/)"
# Paths that Spark's file readers skip as hidden.
_HIDDEN_FILE_PATTERN = r"(^|/)(\.|_(?![^/]*=|(common_)?metadata))|\._COPYING_$"


def delimiter_for_kind() -> Column:
    """Return the record delimiter for ``kind``: NUL for path lists, since paths may contain newlines, else LF."""
    return when(col("kind") == "paths", "\0").otherwise("\n")


def list_input_files(spark: SparkSession, location: str) -> DataFrame:
    """List the files at a path or glob, excluding job markers, as ``file_id`` (the URI) and a ``hidden`` flag."""
    matches = expand_glob(spark, location)
    file_uris = pa.array(
        [uri for uri, is_folder in matches.items() if not is_folder], pa.string()
    )
    files = spark.createDataFrame(pa.table({"uri": file_uris})).withColumn(
        "path", substring_index("uri", "/", -1)
    )
    listings = (
        scan_files(spark, uri).select("uri", "path")
        for uri, is_folder in matches.items()
        if is_folder
    )
    files = reduce(DataFrame.union, listings, files).where(
        ~col("path").rlike(_JOB_MARKER_PATTERN)
    )
    return materialize(
        files.select(
            col("uri").alias("file_id"),
            col("path").rlike(_HIDDEN_FILE_PATTERN).alias("hidden"),
        )
    )


def scan_records(
    spark: SparkSession,
    location: str,
    delimiter: str = "\n",
    files: DataFrame | None = None,
) -> DataFrame:
    """Read the files at ``location`` into rows of ``file_id``, 1-based ``record_no`` and ``record``.

    A leading byte order mark is dropped. Records are numbered within each input split, without a shuffle. They are
    materialized first, because a second scan might split the files differently. Hidden files are read from staged
    copies with non-hidden names. Pass ``files`` to reuse an existing ``list_input_files`` result.
    """
    staging_folder = new_scratch_folder(spark, "hidden-inputs")
    storage = Storage()
    staged_name = concat(
        sha2("file_id", 256), regexp_extract("file_id", r"\.[A-Za-z0-9]+$", 0)
    )
    hidden_files = (
        (files or list_input_files(spark, location))
        .where("hidden")
        .withColumn("staged_path", staged_name)
    )
    locations = [location]
    if not hidden_files.isEmpty():
        stage_files(
            hidden_files, staging_folder, lambda row: storage.chunks(row["file_id"])
        )
        locations.append(escape_glob(staging_folder))
    records = materialize(
        spark.read.text(locations, lineSep=delimiter, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("read_from"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("record"),
        )
    )
    offset = F.sum("n_records").over(
        Window.partitionBy("read_from").orderBy("block")
    ) - col("last_row")
    uri = regexp_replace(
        url_decode(regexp_replace("read_from", r"\+", "%2B")), r"^([^:/]+):///", "$1:/"
    )
    block_offsets = materialize(
        records.groupBy("read_from", "block")
        .agg(count("*").alias("n_records"), F.max("row").alias("last_row"))
        .join(
            broadcast_if_small(hidden_files),
            substring_index("read_from", "/", -1) == col("staged_path"),
            "left",
        )
        .select(
            "read_from",
            "block",
            coalesce("file_id", uri).alias("file_id"),
            offset.alias("shift"),
        )
    )
    with_offsets = records.join(
        broadcast_if_small(block_offsets), ["read_from", "block"]
    )
    return with_offsets.select(
        "file_id", (col("row") + col("shift")).alias("record_no"), "record"
    )


def split_records(
    files: DataFrame, delimiter: Column | str, keep_empty_files: bool = False
) -> DataFrame:
    """Split whole files (``file_id``, ``file_text``) into one row per record.

    Returns a 1-based ``record_no``, ``record_text``, ``ending`` (the delimiter or "") and their combined ``n_bytes``.
    With ``keep_empty_files``, an empty file produces one zero-byte row so that it is still written out.
    """
    pattern = regexp_replace("delimiter", r"\W", r"\\$0")
    is_last = col("record_no") == col("n_pieces")
    return (
        files.select("file_id", "file_text", lit(delimiter).alias("delimiter"))
        .select("file_id", "delimiter", split("file_text", pattern).alias("pieces"))
        .withColumn("n_pieces", size("pieces"))
        .select(
            "file_id",
            "delimiter",
            "n_pieces",
            posexplode_outer("pieces").alias("index", "record_text"),
        )
        .withColumn("record_no", col("index").cast("bigint") + 1)
        .select(
            "file_id",
            "record_no",
            "record_text",
            when(is_last, "").otherwise(col("delimiter")).alias("ending"),
        )
        .withColumn(
            "n_bytes",
            octet_length("record_text").cast("bigint") + octet_length("ending"),
        )
        .where((col("n_bytes") > 0) | ((col("record_no") == 1) & lit(keep_empty_files)))
    )


def write_records(records: DataFrame, folder: str, as_cut: bool = False) -> DataFrame:
    """Write the output of ``split_records`` to one file per ``file_id`` and return the materialized records.

    Writes are streamed, so files can be any size. Set ``as_cut`` if the records have not been shuffled since they
    were split, to skip repartitioning and sorting them by file.
    """
    root = qualify_path(records.sparkSession, folder)
    storage = Storage()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            (key, batch, start, n)
            for batch in batches
            for key, start, n in iter_key_runs(batch, ["file_id"])
        )
        for [file_id], file_runs in groupby(runs, lambda run: run[0]):
            with storage.creating(root, str(file_id)) as stream:
                for _, batch, start, n_records in file_runs:
                    stream.write(
                        b"".join(to_values(batch["content"][start : start + n_records]))
                    )
                    if start + n_records == len(batch):
                        yield batch.drop_columns("content")

    ordered = (
        records
        if as_cut
        else records.repartition("file_id").sortWithinPartitions("file_id", "record_no")
    )
    content = concat("record_text", "ending").cast("binary")
    return materialize(
        ordered.withColumn("content", content).mapInArrow(
            write_partition, records.schema
        )
    )


def count_records(text: Column, delimiter: Column) -> Column:
    """Count the records in ``text`` without splitting it."""
    delimiter_bytes = octet_length(text) - octet_length(
        replace(text, delimiter, lit(""))
    )
    is_unterminated = (text != "") & ~text.endswith(delimiter)
    return integer_divide(
        delimiter_bytes, octet_length(delimiter)
    ) + is_unterminated.cast("int")


def transfer_totals(
    files: DataFrame, keys: list[str], delimiter: Column | str
) -> DataFrame:
    """Aggregate ``file_text`` into ``n_files``, ``n_records`` and ``n_bytes`` per key, in batch or streaming mode."""
    text = col("file_text")
    return files.groupBy(keys).agg(
        count("*").alias("n_files"),
        sum_or_zero(count_records(text, lit(delimiter))).alias("n_records"),
        sum_or_zero(octet_length(text)).alias("n_bytes"),
    )
