"""Operators on a storage listing: an adjacency list like ``dir_entries``, where each entry references its parent."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from boxsift.functions.nulls import all_not_null
from boxsift.functions.urls import file_name, is_valid_file_name
from boxsift.operators.download import IMAGES_FOLDER
from boxsift.operators.selection import dedup_catalog_urls
from boxsift.operators.skew import (
    broadcast_if_small,
    shuffle_hash_if_small,
    join_summary,
)
from boxsift.sources.scratch import materialize, eager_checkpoint

# The join duplicates each box per file name of its image. Above this many names, pre-aggregate to limit fan-out.
_FEW_NAMES = 8


def walk_folder_tree(entries: DataFrame) -> DataFrame:
    """Return every file reachable from a root, with its ``root_id``, full ``file_path`` and ``depth``.

    Uses pointer jumping: each folder holds its path from some ancestor, and each iteration prepends that ancestor's
    path. The resolved length doubles every time, so depth d takes about log2(d) joins, over folders only.
    """
    paths = entries.select(
        "entry_id",
        col("parent_id").alias("above_id"),
        col("entry_id").alias("top_id"),
        col("entry_name").alias("path"),
        lit(0).alias("depth"),
        "is_dir",
        "n_bytes",
    )
    is_resolved = col("above_id").isNull()
    folders = paths.where("is_dir")
    resolved_dfs = [folders.where(is_resolved)]
    unresolved_df = folders.where(~is_resolved)
    while True:
        extended_df = eager_checkpoint(
            _prepend_parent_path(
                unresolved_df,
                reduce(DataFrame.unionByName, resolved_dfs, unresolved_df),
            )
        )
        n_resolved, n_unresolved = extended_df.agg(
            count_if(is_resolved), count("above_id")
        ).first()
        resolved_dfs.append(extended_df.where(is_resolved))
        unresolved_df = extended_df.where(~is_resolved)
        # Each iteration resolves at least one folder while any can still reach a root. The rest lead into cycles.
        if not (n_resolved and n_unresolved):
            break
    files = paths.where(~col("is_dir"))
    resolved_folders = broadcast_if_small(
        materialize(reduce(DataFrame.unionByName, resolved_dfs))
    )
    reachable_files = _prepend_parent_path(files, resolved_folders).unionByName(
        files.where(is_resolved)
    )
    return reachable_files.select(
        "entry_id",
        col("top_id").alias("root_id"),
        col("path").alias("file_path"),
        "depth",
        "n_bytes",
    )


def list_saved_images(entries: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``file_name`` and ``n_bytes`` for files directly under a folder named ``images``."""
    folders = entries.where(col("is_dir") & (col("entry_name") == IMAGES_FOLDER))
    parent_ids = folders.select(col("entry_id").alias("parent_id"))
    files = join_summary(
        entries.where(~col("is_dir")), parent_ids, "parent_id", "left_semi"
    )
    return files.select("entry_id", col("entry_name").alias("file_name"), "n_bytes")


def match_files(
    entries: DataFrame, catalog: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Match saved files to catalog images by URL file name, and count the matching images, boxes and labels.

    ``image_id`` is null unless ``n_images`` is 1.
    """
    files = list_saved_images(entries)
    catalog_names = catalog.where(all_not_null(["image_id", "original_url"])).select(
        _url_file_name(), "image_id"
    )
    images = materialize(
        join_summary(
            catalog_names.distinct(),
            files.select("file_name").distinct(),
            "file_name",
            "left_semi",
        )
    )
    n_images = count("*")
    image_stats = images.groupBy("file_name").agg(
        n_images.alias("n_images"),
        when(n_images == 1, F.max("image_id")).alias("image_id"),
    )
    box_stats = (
        _join_box_labels(images, annotations)
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("n_boxes"),
            count_distinct("label_name").alias("n_labels"),
        )
    )
    matched_df = join_summary(
        files, image_stats.join(box_stats, "file_name", "left"), "file_name", "left"
    )
    return matched_df.select(
        "entry_id", "file_name", "n_images", "image_id", "n_boxes", "n_labels"
    ).fillna(0)


def reconcile_saved_images(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give each catalog or saved file name a ``state``: ``stray``, ``missing``, ``empty`` or ``present``."""
    catalog_names = (
        dedup_catalog_urls(catalog)
        .select(_url_file_name())
        .where(is_valid_file_name(col("file_name")))
    )
    saved_counts = (
        list_saved_images(entries)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_files"), count_if(col("n_bytes") == 0).alias("n_empty")
        )
    )
    state = (
        when(col("n_urls") == 0, "stray")
        .when(col("n_files") == 0, "missing")
        .when(col("n_empty") == col("n_files"), "empty")
        .otherwise("present")
    )
    counts_df = (
        catalog_names.groupBy("file_name")
        .agg(count("*").alias("n_urls"))
        .join(saved_counts, "file_name", "full")
        .fillna(0)
    )
    return counts_df.select("file_name", "n_urls", "n_files", state.alias("state"))


def _url_file_name() -> Column:
    return file_name("original_url").alias("file_name")


def _join_box_labels(images: DataFrame, annotations: DataFrame) -> DataFrame:
    """Join the materialized ``images`` to their box labels. Each output row represents ``count`` boxes.

    Boxes are normally shuffled once, on ``image_id``. Pre-aggregating by label costs a second shuffle, which is
    only worthwhile for images with many file names.
    """
    boxes = annotations.select("image_id", "label_name")
    skewed_ids = materialize(
        images.groupBy("image_id")
        .count()
        .where(col("count") > _FEW_NAMES)
        .drop("count")
    )
    regular_images, skewed_images = (
        join_summary(images, skewed_ids, "image_id", how)
        for how in ("left_anti", "left_semi")
    )
    regular_boxes = boxes.join(
        shuffle_hash_if_small(regular_images), "image_id"
    ).withColumn("count", lit(1))
    skewed_counts = (
        join_summary(boxes, skewed_ids, "image_id", "left_semi")
        .groupBy("image_id", "label_name")
        .count()
    )
    return regular_boxes.unionByName(skewed_counts.join(skewed_images, "image_id"))


def _prepend_parent_path(entries: DataFrame, folders: DataFrame) -> DataFrame:
    """Prefix each entry's path with that of its ``above_id`` folder. Entries with no matching folder are dropped."""
    child_df = entries.alias("below")
    parent_df = folders.alias("above")
    return child_df.join(
        parent_df, col("below.above_id") == col("above.entry_id")
    ).select(
        "below.entry_id",
        "above.above_id",
        "above.top_id",
        concat("above.path", lit("/"), "below.path").alias("path"),
        (col("above.depth") + col("below.depth") + 1).alias("depth"),
        "below.is_dir",
        "below.n_bytes",
    )
