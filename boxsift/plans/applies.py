"""Jobs that apply user-defined functions to values, rows, groups, windows and sequences.

The value, cell, row and group jobs materialize their result and log the number of items processed.
"""

import logging
import math
import os
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    floor,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from boxsift.functions.numbers import integer_divide
from boxsift.functions.python import ArrowFunction, ColumnFunction
from boxsift.operators import apply, grouped, observe, sequences, windows
from boxsift.operators.journal import distinct_calls
from boxsift.operators.sequences import OrderedTable
from boxsift.sources.scratch import materialize, new_scratch_folder
from boxsift.sources.tables import BOX_EDGE_COLUMNS, load_table

log = logging.getLogger(__name__)

IMAGE_SIDE = 1024
BATCH_ROWS = 64
CALL_ORDER = ("called_at", "call_id")

_SPACES = re.compile("[ \t\r\n\N{NO-BREAK SPACE}]+")


def tidy_title(title: str | None) -> str | None:
    return title and _SPACES.sub(" ", unicodedata.normalize("NFC", title)).strip(" ")


def to_pixels(edge: Column) -> Column:
    return floor(when(edge < 0, 0.0).when(edge > 1, 1.0).otherwise(edge) * IMAGE_SIDE)


def credit(image: dict) -> dict:
    defaults = {"title": "Untitled", "author": "unknown", "license": "no license"}
    title, author, license_name = (
        default if image[name] is None else image[name]
        for name, default in defaults.items()
    )
    is_sideways = None if image["rotation"] is None else image["rotation"] in (90, 270)
    return {
        "credit_line": f"{title} by {author} ({license_name})",
        "sideways": is_sideways,
    }


def shared_prefix(first: str | None, second: str | None) -> int | None:
    return (
        None
        if first is None or second is None
        else len(os.path.commonprefix([first, second]))
    )


def unusually_large(boxes: pd.DataFrame) -> pd.DataFrame:
    return boxes[boxes["area"] > 8 * boxes["median_area"]]


def enclosing_rectangle(boxes: dict[str, np.ndarray]) -> dict | None:
    """Return the bounding rectangle of the non-occluded boxes with positive area, or None if there are none."""
    x_min = boxes["x_min"]
    x_max = boxes["x_max"]
    y_min = boxes["y_min"]
    y_max = boxes["y_max"]
    is_visible = (boxes["is_occluded"] == 0) & (x_min < x_max) & (y_min < y_max)
    n_visible = np.count_nonzero(is_visible)
    if not n_visible:
        return None
    return {
        "n_boxes": len(is_visible),
        "n_clear": n_visible,
        "x_min": x_min[is_visible].min(),
        "x_max": x_max[is_visible].max(),
        "y_min": y_min[is_visible].min(),
        "y_max": y_max[is_visible].max(),
    }


def median_absolute_deviation(values: np.ndarray) -> float:
    return np.median(np.abs(values - np.median(values)))


def relative_area(boxes: pd.DataFrame) -> pd.Series:
    return boxes["area"] / (boxes["mean_area"].iat[0] or math.nan)


def share_of_trimmed_mean(boxes: pd.DataFrame) -> dict:
    """Compute the partial aggregate that a subset of a label's boxes contributes to its 10% trimmed mean area.

    Winsorizing to the ``lowest`` and ``highest`` retained areas gives both tails a known sum, regardless of ties.
    An equal share of those sums is then subtracted for each box.
    """
    n_areas, lower_bound, upper_bound = (
        boxes[name].iat[0] for name in ("n_values", "lowest", "highest")
    )
    if n_areas == 0:
        return {"n_areas": 0, "share": None}
    areas = boxes["area"].dropna().to_numpy()
    n_trimmed = n_areas // 10
    trimmed_sum = areas.clip(lower_bound, upper_bound).sum() - len(
        areas
    ) / n_areas * n_trimmed * (lower_bound + upper_bound)
    return {"n_areas": n_areas, "share": trimmed_sum / (n_areas - 2 * n_trimmed)}


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each title to Unicode NFC, and collapse and trim its whitespace."""
    titles = load_table(spark, data_dir, "image_catalog").select("line_no", "title")
    observation = Observation()
    return _store(
        apply.map_values(
            titles, "title", tidy_title, "string", "tidy_title", observation
        ).drop("title"),
        observation,
    )


def map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four normalized edges of each box to integer pixel coordinates."""
    boxes = _load_boxes(spark, data_dir).select(
        "line_no", "image_id", *BOX_EDGE_COLUMNS
    )
    observation = Observation()
    return _store(
        apply.map_cells(
            boxes, BOX_EDGE_COLUMNS, ColumnFunction(to_pixels), "int", observation
        ),
        observation,
    )


def apply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a credit line for each catalog row and flag images rotated by 90 or 270 degrees."""
    columns = ["title", "author", "license", "rotation"]
    images = load_table(spark, data_dir, "image_catalog").select("line_no", *columns)
    observation = Observation()
    credits_df = apply.apply_rows(
        images,
        credit,
        "credit_line string, sideways boolean",
        columns,
        observation=observation,
    )
    return _store(credits_df.select("line_no", "result.*"), observation)


def apply_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the box edges on each axis, using the range of all boxes on that axis."""
    return apply.apply_column_groups(
        _load_boxes(spark, data_dir).select("line_no", *BOX_EDGE_COLUMNS),
        groups=[("x_min", "x_max"), ("y_min", "y_max")],
        fn=lambda edge, low, high: try_divide(edge - low, high - low),
        figures={
            "low": lambda edges: F.min(array_min(array(edges))),
            "high": lambda edges: F.max(array_max(array(edges))),
        },
    )


def group_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boxes whose area is more than eight times the exact median for their label."""
    areas = _load_box_areas(spark, data_dir, "line_no", "image_id")
    observation = Observation()
    boxes = grouped.with_median(
        areas, ["label_name"], "area", "median_area", observation
    )
    schema = "line_no bigint, label_name string, image_id string, area double, median_area double"
    return _store(
        grouped.group_apply(
            boxes, ["label_name"], unusually_large, schema, in_pieces=True
        ),
        observation,
    )


def group_apply_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding rectangle of each image's non-occluded objects, omitting images that have none."""
    boxes = _load_boxes(spark, data_dir).select(
        "image_id", "is_occluded", *BOX_EDGE_COLUMNS
    )
    observation = Observation()
    schema = "n_boxes bigint, n_clear bigint, x_min double, x_max double, y_min double, y_max double"
    images = grouped.group_apply(
        boxes,
        ["image_id"],
        enclosing_rectangle,
        schema,
        with_keys=True,
        as_arrays=True,
        observation=observation,
    )
    return _store(images, observation)


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's exact trimmed mean box area, excluding the smallest and largest 10%."""

    def merge_partials(partial: Column) -> Column:
        return struct(
            F.max(partial["n_areas"]).alias("n_areas"),
            F.sum(partial["share"]).alias("trimmed_mean"),
        )

    cutoff_ranks = {
        "lowest": lambda n: integer_divide(n, 10),
        "highest": lambda n: n - 1 - integer_divide(n, 10),
    }
    boxes = grouped.with_order_statistics(
        _load_box_areas(spark, data_dir), ["label_name"], "area", **cutoff_ranks
    )
    result_type = "n_areas bigint, share double"
    observation = Observation()
    labels = grouped.group_aggregate(
        boxes,
        ["label_name"],
        share_of_trimmed_mean,
        result_type,
        combine=merge_partials,
        observation=observation,
    )
    return _store(labels.select("label_name", "result.*"), observation)


def group_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each box's area to the mean area for its label."""
    areas = _load_box_areas(spark, data_dir, "line_no")
    observation = Observation()
    boxes = grouped.with_group_aggregates(
        areas, ["label_name"], observation, mean_area=avg("area")
    )
    result_df = grouped.group_transform(
        boxes, ["label_name"], relative_area, "double", "relative_area", in_pieces=True
    )
    return _store(
        result_df.select("line_no", "label_name", "relative_area"), observation
    )


def rolling_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling median duration over a ten-call window, treating all runs as one series."""
    calls = distinct_calls(
        load_table(spark, data_dir, "fetch_journal"), "called_at", "elapsed_ms"
    )
    median_fn = ArrowFunction(lambda durations: np.median(durations, axis=1))
    medians = windows.rolling_apply(
        calls, CALL_ORDER, "elapsed_ms", 10, median_fn, "double", name="rolling_median"
    )
    return medians.select("call_id", "rolling_median")


def expanding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding mean and range of call durations per run, requiring at least ten values."""

    def compute_mean_and_range(stats: windows.ExpandingStats) -> Column:
        return struct(
            (stats.sum / stats.n).alias("mean_ms"),
            (stats.max - stats.min).alias("spread_ms"),
        )

    calls = load_table(spark, data_dir, "fetch_journal").select(
        "run_id", *CALL_ORDER, "elapsed_ms"
    )
    result_df = windows.expanding_apply(
        calls,
        CALL_ORDER,
        "elapsed_ms",
        compute_mean_and_range,
        ["run_id"],
        min_values=10,
        drop_copies=True,
    )
    return result_df.select("call_id", "run_id", "n_values", "result.*")


def expanding_apply_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding median absolute deviation of call durations per run, requiring at least ten values."""
    calls = load_table(spark, data_dir, "fetch_journal")
    observation = Observation()
    result_df = windows.expanding_apply_to_values(
        calls.select("run_id", *CALL_ORDER, "elapsed_ms"),
        CALL_ORDER,
        "elapsed_ms",
        median_absolute_deviation,
        ["run_id"],
        min_values=10,
        name="deviation_ms",
        drop_copies=True,
        observation=observation,
    )
    return _store(
        result_df.select("call_id", "run_id", "n_values", "deviation_ms"), observation
    )


def map_zipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the catalog and the journal by row position, and compute the common prefix length of each URL pair."""
    images = OrderedTable(
        load_table(spark, data_dir, "image_catalog").select("line_no", "original_url"),
        ["line_no"],
    )
    calls = OrderedTable(
        distinct_calls(
            load_table(spark, data_dir, "fetch_journal"), "called_at", "url"
        ),
        CALL_ORDER,
    )
    pairs = apply.map_zipped(
        [images, calls], ["original_url", "url"], shared_prefix, "int", "shared_prefix"
    )
    return pairs.select("pos", "line_no", "call_id", "shared_prefix")


def enumerate_rows(spark: SparkSession, data_dir: str, start: int = 42) -> DataFrame:
    """Assign consecutive row numbers to all boxes in file order."""
    boxes = _load_boxes(spark, data_dir).select("line_no", "image_id")
    return sequences.enumerate_rows(boxes, ["line_no"], start).select(
        "line_no", "pos", "image_id"
    )


def enumerate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each confusion matrix into cells with their row and column indices."""
    matrices = (
        load_table(spark, data_dir, "training_logs")
        .where(size("confusion") > 0)
        .select("log_id", "confusion")
    )
    return sequences.enumerate_cells(
        matrices.distinct(), "confusion", ["row_index", "col_index"]
    )


def cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the stored requests with the catalog rows to build a numbered work list."""
    requests = OrderedTable(
        load_table(spark, data_dir, "subset_requests").select("request_id"),
        ["request_id"],
    )
    images = OrderedTable(
        load_table(spark, data_dir, "image_catalog").select("line_no"), ["line_no"]
    )
    return sequences.cross_product(requests, images)


def scan_range_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets and sizes of the 64-row batches that cover the annotation table."""
    n_boxes = _load_boxes(spark, data_dir).count()
    offsets, n_batches = sequences.scan_range(spark, 0, n_boxes, BATCH_ROWS)
    log.info("%d boxes make %d batches.", n_boxes, n_batches)
    n_rows = least(lit(BATCH_ROWS), n_boxes - col("value"))
    return offsets.select(
        col("value").alias("batch_offset"),
        col("pos").alias("batch_no"),
        n_rows.alias("n_rows"),
    )


def observe_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the recorded responses to a table, counting rows, bytes and empty bodies during the write."""
    return observe.copy_and_count(
        load_table(spark, data_dir, "web_responses"),
        folder or new_scratch_folder(spark, "copy"),
        "body",
    )


def work_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the function calls needed to process the boxes by row, column, cell, image, label or image-label pair."""
    groupings = {
        "image_groups": ["image_id"],
        "label_groups": ["label_name"],
        "image_label_groups": ["image_id", "label_name"],
    }
    return observe.count_work_units(_load_boxes(spark, data_dir), groupings)


def _store(df: DataFrame, observation: Observation) -> DataFrame:
    """Materialize ``df`` and log the observed metrics."""
    materialized_df = materialize(df)
    log.info("Processed %s.", observation.get)
    return materialized_df


def _load_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "box_annotations")


def _load_box_areas(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    area = F.abs((col("x_max") - col("x_min")) * (col("y_max") - col("y_min")))
    return _load_boxes(spark, data_dir).select(
        *columns, "label_name", area.alias("area")
    )
