"""Resumable cleaning jobs that record failures on invalid data and reprocess only what failed after a fix."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from boxsift.functions.nulls import sum_or_zero
from boxsift.operators.ordered import OrderedGroups, running_sum
from boxsift.operators.resumable import (
    ColumnsFailedError,
    ResumableColumnJob,
    ResumableJob,
    RowsFailedError,
)
from boxsift.operators.skew import join_summary
from boxsift.sources.scratch import new_scratch_folder
from boxsift.sources.tables import BOX_EDGE_COLUMNS, load_table

log = logging.getLogger(__name__)

FLAGS = ("is_occluded", "is_truncated", "is_group_of")

_WHOLE_NUMBER = re.compile("[0-9]{1,18}")


def parse_size(text: str | None) -> int:
    if text is None or not _WHOLE_NUMBER.fullmatch(text):
        raise ValueError(f"{text!r} is not a whole number of up to 18 digits")
    return int(text)


def split_url(url: str | None) -> dict:
    if url is None or "://" not in url:
        raise ValueError(f"{url!r} has no scheme")
    scheme, rest = url.split("://", 1)
    return {"scheme": scheme, "pieces": rest.split("/")}


def measure_box(box: dict, side: int) -> dict:
    """Return a box's width, height and area in pixels on a ``side`` by ``side`` image."""
    x_min, x_max, y_min, y_max = edges = [box[edge] for edge in BOX_EDGE_COLUMNS]
    if None in edges or x_max < x_min or y_max < y_min:
        raise ValueError(f"the edges {edges} are missing or swapped")
    width = (x_max - x_min) * side
    height = (y_max - y_min) * side
    return {"width": width, "height": height, "area": width * height}


def summarise_column(column: Column) -> Column:
    value = column.cast("double")
    return struct(
        count(value).alias("n_values"),
        sum_or_zero(value).alias("value_sum"),
        F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
    )


def share_at_or_below(column: DataFrame) -> DataFrame:
    """Replace each value with its cumulative distribution over the non-null values. Raise if any is negative."""
    n_values, min_value = column.agg(count("value"), F.min("value")).first()
    if (min_value or 0) < 0:
        raise ValueError(f"the column holds {min_value}")
    counts = column.where(col("value").isNotNull()).groupBy("value").count()
    ranks = (
        OrderedGroups.of(counts, [], ["value"])
        .running(rank=running_sum(col("count")))
        .to_df()
    )
    ranked = join_summary(column, ranks.select("value", "rank"), "value", "left")
    return ranked.select("key", try_divide("rank", lit(n_values)).alias("value"))


def resumable_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog's sizes, then strip non-digit characters and retry only the failed rows."""
    job = _run_parse_sizes_job(spark, data_dir)
    return job.outcomes().select(
        "line_no",
        col("result").alias("size_bytes"),
        "attempt",
        _failed_flag(),
        "error_text",
    )


def list_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows whose size still fails to parse after the retry, for manual correction."""
    sizes = load_table(spark, data_dir, "image_catalog").select(
        "line_no", "image_id", "original_size"
    )
    return sizes.join(_run_parse_sizes_job(spark, data_dir).failed_rows(), "line_no")


def read_partial_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each URL into its scheme and segments, then reopen the job and read the successful results."""
    folder = new_scratch_folder(spark, "url-pieces")
    with _log_and_suppress_failures():
        catalog = load_table(spark, data_dir, "image_catalog")
        ResumableJob(spark, folder, "line_no").map(
            catalog, "original_url", split_url, "scheme string, pieces array<string>"
        )
    return (
        ResumableJob(spark, folder, "line_no")
        .partial_results()
        .select("line_no", "result.*")
    )


def resumable_apply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each box's size in pixels, then swap inverted edges and retry only the failed rows."""
    boxes = load_table(spark, data_dir, "box_annotations").select(
        "line_no", *BOX_EDGE_COLUMNS
    )
    job = ResumableJob(spark, new_scratch_folder(spark, "box-sizes"), "line_no")
    for input_df in (
        boxes,
        boxes.withColumns(
            _swap_inverted_edges("x_min", "x_max")
            | _swap_inverted_edges("y_min", "y_max")
        ),
    ):
        with _log_and_suppress_failures():
            job.apply_rows(
                input_df,
                measure_box,
                "width double, height double, area double",
                side=1024,
            )
    return job.outcomes().select("line_no", "result.*", "attempt", _failed_flag())


def resumable_apply_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the box columns in two runs. The second run receives all columns and skips the completed ones."""
    boxes = load_table(spark, data_dir, "box_annotations")
    columns = [*BOX_EDGE_COLUMNS, *FLAGS]
    job = ResumableColumnJob(spark, new_scratch_folder(spark, "column-summaries"))
    job.apply(boxes, columns[:3], summarise_column)
    job.apply(boxes, columns, summarise_column)
    return job.results().select("column_name", "result.*", "run_no")


def resumable_transform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-transform five box columns, then set negative values to null and retry only the failed columns."""
    boxes = load_table(spark, data_dir, "box_annotations")
    columns = ["is_occluded", *BOX_EDGE_COLUMNS]
    folder = new_scratch_folder(spark, "column-ranks")
    with _log_and_suppress_failures():
        ResumableColumnJob(spark, folder).transform(
            boxes, "line_no", columns, share_at_or_below
        )
    cleaned_boxes = boxes.withColumns(
        {name: when(col(name) >= 0, col(name)) for name in columns}
    )
    job = ResumableColumnJob(spark, folder)
    retried_columns = job.transform(
        cleaned_boxes, "line_no", columns, share_at_or_below
    )
    return job.transformed("line_no", columns).withColumn(
        "redone", lit(",".join(retried_columns))
    )


def restart_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title lengths in characters, then restart the job and recompute in bytes, leaving no stale results."""
    catalog = load_table(spark, data_dir, "image_catalog")
    job = ResumableJob(spark, new_scratch_folder(spark, "title-lengths"), "line_no")
    job.map(catalog, "title", lambda title: len(title or ""), "bigint")
    job.restart()
    with _log_and_suppress_failures():
        job.map(catalog, "title", lambda title: len(title.encode()), "bigint")
    return job.outcomes().select(
        "line_no", col("result").alias("title_length"), _failed_flag(), "attempt"
    )


def _run_parse_sizes_job(spark: SparkSession, data_dir: str) -> ResumableJob:
    catalog = load_table(spark, data_dir, "image_catalog")
    job = ResumableJob(spark, new_scratch_folder(spark, "sizes"), "line_no")
    for size_col in (
        col("original_size"),
        regexp_replace("original_size", "[^0-9]", ""),
    ):
        with _log_and_suppress_failures():
            job.map(catalog, size_col, parse_size, "bigint")
    return job


@contextmanager
def _log_and_suppress_failures() -> Iterator[None]:
    try:
        yield
    except (RowsFailedError, ColumnsFailedError) as exc:
        log.warning("%s", exc)


def _failed_flag() -> Column:
    return col("error_text").isNotNull().alias("failed")


def _swap_inverted_edges(low: str, high: str) -> dict[str, Column]:
    is_inverted = col(high) < col(low)
    return {
        low: when(is_inverted, col(high)).otherwise(col(low)),
        high: when(is_inverted, col(low)).otherwise(col(high)),
    }
