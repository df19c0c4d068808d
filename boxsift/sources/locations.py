"""Read a dataset's three inputs from Parquet tables, CSV files on storage, or URLs."""

import hashlib
import posixpath
import re
from collections.abc import Collection, Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from boxsift.operators.concurrency import side_by_side
from boxsift.sources.csv_files import CsvLayout, StoredFiles
from boxsift.sources.csv_inputs import ANNOTATIONS, CATALOG, CLASSES, Input, csv_input
from boxsift.sources.dataset import Dataset
from boxsift.sources.staging import stage_files
from boxsift.sources.storage import escape_glob

# Prefix of the Spark config keys for default input locations. Append "classes", "annotations" or "catalog".
INPUT_CONF_PREFIX = "spark.boxsift.input."


def assemble_dataset(
    classes: Input,
    annotations: Input,
    catalog: Input,
    allowed_duplicates: Collection[str] = (),
) -> Dataset:
    """Combine three inputs into a dataset, rejecting headers that appear in both the annotations and the catalog.

    Headers in ``allowed_duplicates`` may appear in both and are exported with the suffixes ``_x`` and ``_y``.
    """
    shared_headers = (
        set(allowed_duplicates)
        & set(annotations.headings.values())
        & set(catalog.headings.values())
    )
    headers = {
        name: header + suffix if header in shared_headers else header
        for source, suffix in ((annotations, "_x"), (catalog, "_y"))
        for name, header in source.headings.items()
    }
    return Dataset(classes.rows, annotations.rows, catalog.rows, headers)


def read_input(
    spark: SparkSession,
    location: str,
    layout: CsvLayout,
    folder: str,
    role: str,
    column_mapping: Mapping[str, str] = {},
) -> Input:
    """Read a path ending in ``.parquet`` as a table, and anything else as CSV. A URL is staged first."""
    if re.match(r"https?://", location):
        location = escape_glob(_stage_url(spark, location, f"{folder}/staged"))
    if location.rstrip("/").endswith(".parquet"):
        return input_from_table(
            spark.read.parquet(location), layout, role, column_mapping
        )
    return csv_input(
        StoredFiles(spark, location), layout.headed(column_mapping), folder, role
    )


def input_from_table(
    df: DataFrame, layout: CsvLayout, role: str, column_mapping: Mapping[str, str] = {}
) -> Input:
    """Convert a stored table to an ``Input``, keeping its original column names as export headers.

    ``column_mapping`` maps the canonical names ``image_id``, ``label_name``, ``category``, ``original_url`` and
    ``line_no`` to the table's column names. Unmapped columns are resolved by canonical name, then by CSV header.
    If there is no ``line_no`` column, rows are ordered by file path and row index within the file.
    """
    canonical_names = {}
    for header, name in {**layout.required, "line_no": "line_no"}.items():
        candidates = (
            [column_mapping[name]] if name in column_mapping else [name, header]
        )
        if matches := [
            candidate for candidate in candidates if candidate in df.columns
        ]:
            canonical_names[matches[0]] = name
    headers = {
        canonical_names.get(source_name, f"{role}_{i}"): source_name
        for i, source_name in enumerate(df.columns)
    }
    if "line_no" not in headers:
        df = df.select("*", struct("_metadata.file_path", "_metadata.row_index"))
    renamed_df = df.toDF(*dict.fromkeys([*headers, "line_no"]))
    return Input(
        renamed_df,
        {name: header for name, header in headers.items() if name != "line_no"},
    )


def read_dataset(
    spark: SparkSession,
    classes: str | None,
    annotations: str | None,
    catalog: str | None,
    folder: str,
    allowed_duplicates: Collection[str] = (),
    column_mapping: Mapping[str, str] = {},
) -> Dataset:
    """Read a dataset from three input locations, which default to those in the Spark config.

    Staged files, parsed tables and quarantined records are stored in ``folder``. See ``input_from_table``
    for ``column_mapping``.
    """

    def read(location: str | None, layout: CsvLayout, role: str) -> Input:
        if not (location := location or spark.conf.get(INPUT_CONF_PREFIX + role, None)):
            raise ValueError(
                f"Give the location of the {role}, or set {INPUT_CONF_PREFIX}{role}."
            )
        return read_input(spark, location, layout, folder, role, column_mapping)

    inputs = side_by_side(
        spark,
        lambda: read(classes, CLASSES, "classes"),
        lambda: read(annotations, ANNOTATIONS, "annotations"),
        lambda: read(catalog, CATALOG, "catalog"),
    )
    return assemble_dataset(*inputs, allowed_duplicates)


def _stage_url(spark: SparkSession, url: str, folder: str) -> str:
    # Keep the file extension because Spark infers the compression codec from it.
    file_name = (
        hashlib.sha256(url.encode()).hexdigest()[:32]
        + posixpath.splitext(urlsplit(url).path)[1]
    )
    stage_files(
        spark.range(1, numPartitions=1).select(
            lit(url).alias("url"), lit(file_name).alias("staged_path")
        ),
        folder,
    )
    return f"{folder}/{file_name}"
