"""Jobs that select subsets and compute their sizes without downloading any images."""

from pyspark.sql import DataFrame, SparkSession

from boxsift.operators import requests, selection, sizing
from boxsift.operators.sequences import drop_last, take_first
from boxsift.sources.dataset import load_dataset
from boxsift.sources.tables import BOX_EDGE_COLUMNS, load_table

_MANIFEST_COLUMNS = ["original_url", "image_id", "first_line_no"]


def select_match_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed manifest of images containing both a football and a person."""
    intersection = selection.Selection(["Football", "Person"], selection.INTERSECTION)
    return selection.Subset(load_dataset(spark, data_dir), intersection).manifest()


def select_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs of images containing a dog, bicycle or helmet, each with its first matching box."""
    return selection.select_any(
        load_dataset(spark, data_dir), ["Dog", "Bicycle", "Helmet"]
    ).select(_MANIFEST_COLUMNS)


def select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs of images containing a shoe, football and person, each with its first shoe box."""
    return selection.select_all(
        load_dataset(spark, data_dir), ["Shoe", "Football", "Person"]
    ).select(_MANIFEST_COLUMNS)


def manifest_take_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 URLs across all classes, for a trial download."""
    urls = selection.select_any(load_dataset(spark, data_dir))
    return take_first(urls, 100, selection.MANIFEST_ORDER).select(_MANIFEST_COLUMNS)


def manifest_drop_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all but the last 100 URLs across all classes, equivalent to a limit of -100."""
    urls = selection.select_any(load_dataset(spark, data_dir))
    return drop_last(urls, 100, selection.MANIFEST_ORDER).select(_MANIFEST_COLUMNS)


def select_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build indexed manifests for all valid stored requests, with limits applied, in one scan of the annotations."""
    dataset = load_dataset(spark, data_dir)
    return requests.RequestedSubsets(
        load_table(spark, data_dir, "subset_requests"), dataset.classes
    ).manifests(dataset)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored request with defaults applied, its unknown categories and its validation status."""
    validated_requests = requests.validate_requests(
        load_table(spark, data_dir, "subset_requests"),
        load_table(spark, data_dir, "class_descriptions"),
    )
    return validated_requests.select(
        "request_id", "set_mode", "savepath", "n_names", "unknown_names", "verdict"
    )


def name_box_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each box with a known label to its category, using the last one listed if the label has several."""
    dataset = load_dataset(spark, data_dir)
    return selection.join_categories(dataset.annotations, dataset.classes).select(
        "line_no", "image_id", "label_name", "category"
    )


def union_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and index the dog, bicycle and pushbike boxes in that order. A box appears once per matching category."""
    dataset = load_dataset(spark, data_dir)
    boxes = dataset.annotations.select("line_no", "image_id", "label_name")
    return selection.union_boxes(
        boxes, dataset.classes, ["Dog", "Bicycle", "Pushbike"]
    ).select("pos", "category", *boxes.columns)


def cooccurring_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each football box to every person box in the same image."""
    dataset = load_dataset(spark, data_dir)
    boxes = dataset.annotations.select(
        "line_no", "image_id", "label_name", *BOX_EDGE_COLUMNS
    )
    pairs = selection.cooccurring_boxes(boxes, dataset.classes, "Football", "Person")
    return pairs.select(
        "line_no_x",
        "line_no_y",
        "image_id",
        *(edge + suffix for suffix in ("_x", "_y") for edge in BOX_EDGE_COLUMNS)
    )


def category_subset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes, images, URLs, boxes without a URL and export rows for each category."""
    return sizing.category_subset_sizes(load_dataset(spark, data_dir))


def category_pair_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images in the intersection and the union of each pair of co-occurring categories."""
    dataset = load_dataset(spark, data_dir)
    return sizing.category_pair_sizes(dataset.annotations, dataset.classes)


def approx_subset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct image counts for each category and for each stored request's categories."""
    dataset = load_dataset(spark, data_dir)
    return sizing.approx_subset_sizes(
        dataset.annotations,
        dataset.classes,
        load_table(spark, data_dir, "subset_requests"),
    )


def audit_input_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight integrity checks for input rows that an export would silently drop or duplicate.

    Each check reports the number of affected rows and the first affected line number.
    """
    return sizing.audit_input_links(load_dataset(spark, data_dir))
