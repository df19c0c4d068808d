"""Select images by category and build the manifest of URLs to download.

A box belongs to a category if any row of the class list maps its label to that category. Strings are matched
exactly and nulls never match. A manifest is deduplicated by URL and ordered by each URL's first matching box.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    get,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from boxsift.functions.nulls import all_not_null
from boxsift.operators.sequences import enumerate_rows, enumerate_slice
from boxsift.operators.skew import (
    broadcast_if_small,
    is_small,
    join_summary,
    tiled_join,
)
from boxsift.sources.dataset import Dataset
from boxsift.sources.scratch import materialize

INTERSECTION = "inter"
UNION = "sum"

MANIFEST_ORDER = ("first_line_no", "catalog_line_no")

# Up to this many labels are inlined as literals for predicate pushdown; larger sets use a join.
MAX_INLINE_LABELS = 256


class UnknownCategoriesError(ValueError):
    def __init__(self, names: Sequence[str | None]) -> None:
        super().__init__(
            f"The class list has no category {', '.join(map(repr, names))}."
        )
        self.names = list(names)


@dataclass(frozen=True)
class Selection:
    """Criteria for selecting images.

    ``subset_type`` ``"inter"`` selects images that contain all ``categories``. Any other type selects images
    that contain at least one, or any known class if none is given. ``ndata`` limits the URLs: n keeps the
    first n, -k drops the last k, and None keeps all.
    """

    categories: Sequence[str] = ()
    subset_type: str | None = UNION
    ndata: int | None = None

    def __post_init__(self) -> None:
        names = (
            [self.categories]
            if isinstance(self.categories, str)
            else self.categories or ()
        )
        object.__setattr__(self, "categories", tuple(dict.fromkeys(names)))
        if self.is_intersection and not self.categories:
            raise ValueError("An intersection needs at least one category.")

    @property
    def is_intersection(self) -> bool:
        return self.subset_type == INTERSECTION


class Categories:
    """Category names validated against a class list and resolved to labels. Empty ``names`` matches all classes."""

    def __init__(self, classes: DataFrame, names: Sequence[str]) -> None:
        self.names = list(dict.fromkeys(names))
        self._inline_labels: list[list[str]] | None = None
        if not self.names:
            self.class_rows = classes.withColumn("category_no", lit(0))
            return
        category_no = (
            array_position(lit(self.names).cast("array<string>"), col("category")) - 1
        ).cast("int")
        self.class_rows = classes.withColumn("category_no", category_no).where(
            col("category_no") >= 0
        )
        matched_rows = (
            self.class_rows.select("category_no", "label_name")
            .distinct()
            .take(MAX_INLINE_LABELS + 1)
        )
        if len(matched_rows) <= MAX_INLINE_LABELS:
            self._inline_labels = [
                [label for idx, label in matched_rows if idx == i and label is not None]
                for i in range(len(self.names))
            ]
        else:
            matched_rows = self.class_rows.select("category_no").distinct().collect()
        matched_indices = {row.category_no for row in matched_rows}
        if unknown := [
            name for i, name in enumerate(self.names) if i not in matched_indices
        ]:
            raise UnknownCategoriesError(unknown)

    def boxes_of_any(self, annotations: DataFrame) -> DataFrame:
        """Return the boxes that match at least one category, without duplicating those that match several."""
        if self._inline_labels is None:
            labels = broadcast_if_small(self.class_rows.select("label_name"))
            return annotations.join(labels, "label_name", "left_semi").select(
                annotations.columns
            )
        return annotations.where(col("label_name").isin(sum(self._inline_labels, [])))

    def boxes_by_category(self, annotations: DataFrame) -> DataFrame:
        """Return one row per box and matching category, with the category's index in ``names`` as ``category_no``."""
        if self._inline_labels is None:
            labels = broadcast_if_small(
                self.class_rows.select("label_name", "category_no").distinct()
            )
            return annotations.join(labels, "label_name").select(
                *annotations.columns, "category_no"
            )
        matches = (
            when(col("label_name").isin(labels), i)
            for i, labels in enumerate(self._inline_labels)
        )
        exploded_df = self.boxes_of_any(annotations).withColumn(
            "category_no", explode(array(*matches))
        )
        return exploded_df.where(col("category_no").isNotNull())

    def images_with_any(self, annotations: DataFrame) -> DataFrame:
        """Return each ``image_id`` that contains any category, with the ``first_line_no`` of its matching boxes."""
        return (
            self.boxes_of_any(annotations)
            .groupBy("image_id")
            .agg(F.min("line_no").alias("first_line_no"))
        )

    def images_with_all(self, annotations: DataFrame) -> DataFrame:
        """Return each ``image_id`` that contains all categories, with each one's first line number in ``first_lines``.

        A single aggregation replaces one join per category, which avoids join fan-out between boxes.
        """
        first_line_aggs = {
            f"_first_{i}": F.min(when(col("category_no") == i, col("line_no")))
            for i in range(len(self.names))
        }
        images = (
            self.boxes_by_category(annotations)
            .groupBy("image_id")
            .agg(*(expr.alias(name) for name, expr in first_line_aggs.items()))
        )
        return images.where(all_not_null(list(first_line_aggs))).select(
            "image_id", array(*first_line_aggs).alias("first_lines")
        )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order``. Partial aggregation drops duplicates before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, struct(*order)).alias("_first"))
        .select(*keys, "_first.*")
    )


def drop_null_urls(df: DataFrame) -> DataFrame:
    return df.where(col("original_url").isNotNull())


def dedup_catalog_urls(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return the catalogue's distinct non-null URLs, with ``columns`` from each URL's first row."""
    urls_df = drop_null_urls(catalog)
    if not columns:
        return urls_df.select("original_url").distinct()
    urls_df = urls_df.select(*dict.fromkeys(["original_url", "line_no", *columns]))
    return dedup_keep_first(urls_df, ["original_url"], ["line_no"]).select(
        "original_url", *columns
    )


def build_manifest(
    images: DataFrame, catalog: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct URLs of ``images`` (``image_id``, ``first_line_no``) per ``keys``, with ``MANIFEST_ORDER``."""
    urls_df = drop_null_urls(catalog).select(
        "image_id", "original_url", col("line_no").alias("catalog_line_no")
    )
    return dedup_keep_first(
        join_summary(urls_df, images, "image_id"),
        [*keys, "original_url"],
        MANIFEST_ORDER,
    )


def join_image_catalog(boxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join boxes to the catalogue, putting ``image_id`` first and dropping line numbers.

    Unmatched boxes are kept, and duplicate catalogue rows for an image duplicate its boxes.
    """
    if not is_small(catalog):
        # Prefilter the wide catalogue at the scan if there are few images. With many, this would only add a shuffle.
        images = materialize(boxes.select("image_id").distinct())
        catalog = (
            catalog.join(broadcast(images), "image_id", "left_semi")
            if is_small(images)
            else catalog
        )
    joined_df = tiled_join(
        boxes,
        catalog.withColumnRenamed("line_no", "_catalog_line_no"),
        "image_id",
        "left",
    )
    return joined_df.drop("line_no", "_catalog_line_no")


class Subset:
    """A selection applied to a dataset. Fails fast on unknown categories at construction."""

    def __init__(self, dataset: Dataset, selection: Selection) -> None:
        self.dataset = dataset
        self.selection = selection
        self.categories = Categories(dataset.classes, selection.categories)

    def urls(self) -> DataFrame:
        """Return all selected URLs, ignoring the limit, with ``image_id`` and the ``MANIFEST_ORDER`` columns.

        An intersection is ordered by the boxes of its first category.
        """
        if self.selection.is_intersection:
            images = self.categories.images_with_all(self.dataset.annotations)
            images = images.select(
                "image_id", col("first_lines")[0].alias("first_line_no")
            )
        else:
            images = self.categories.images_with_any(self.dataset.annotations)
        return build_manifest(images, self.dataset.catalog)

    def manifest(self) -> DataFrame:
        """Return the URLs within the limit as ``original_url``, zero-based ``pos`` and ``image_id``."""
        indexed_df = enumerate_slice(self.urls(), MANIFEST_ORDER, self.selection.ndata)
        return indexed_df.select("original_url", "pos", "image_id")

    def boxes(self) -> DataFrame:
        """Return all boxes in the categories with their catalogue columns, including those of unselected images.

        An intersection returns one row per box and category, so a box in two categories appears twice.
        """
        if self.selection.is_intersection:
            boxes = self.categories.boxes_by_category(self.dataset.annotations).drop(
                "category_no"
            )
        else:
            boxes = self.categories.boxes_of_any(self.dataset.annotations)
        return join_image_catalog(boxes, self.dataset.catalog)


def select_any(dataset: Dataset, categories: Sequence[str] = ()) -> DataFrame:
    """Return the URLs of images that contain at least one of ``categories``, or any known class if none is given."""
    return Subset(dataset, Selection(categories)).urls()


def select_all(dataset: Dataset, categories: Sequence[str]) -> DataFrame:
    """Return the URLs of images that contain all ``categories``."""
    return Subset(dataset, Selection(categories, INTERSECTION)).urls()


def dedup_labels(classes: DataFrame) -> DataFrame:
    """Deduplicate the class list by label, keeping the last listed category."""
    return classes.groupBy("label_name").agg(
        max_by("category", "line_no").alias("category")
    )


def join_categories(annotations: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``category`` to each box, dropping boxes whose label is not in the class list."""
    return join_summary(annotations, dedup_labels(classes), "label_name")


def union_boxes(
    annotations: DataFrame, classes: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Union the boxes of each category in ``names`` order, adding ``category`` and a zero-based ``pos``."""
    categories = Categories(classes, names)
    indexed_df = enumerate_rows(
        categories.boxes_by_category(annotations), ["category_no", "line_no"]
    )
    return indexed_df.withColumn(
        "category", get(lit(categories.names), "category_no")
    ).drop("category_no")


def cooccurring_boxes(
    annotations: DataFrame, classes: DataFrame, first: str, second: str
) -> DataFrame:
    """Pair each box of ``first`` (columns ``*_x``) with each box of ``second`` (``*_y``) in the same image."""
    categories = Categories(classes, [first, second])
    boxes = categories.boxes_by_category(annotations)

    def select_boxes(category: str, suffix: str) -> DataFrame:
        suffixed = [
            col(name).alias(name + suffix)
            for name in annotations.columns
            if name != "image_id"
        ]
        return boxes.where(
            col("category_no") == categories.names.index(category)
        ).select("image_id", *suffixed)

    return tiled_join(select_boxes(first, "_x"), select_boxes(second, "_y"), "image_id")
