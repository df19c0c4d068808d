import pytest
from pyspark.sql.functions import lit

from boxsift.operators import selection
from boxsift.operators.selection import Selection, Subset, UnknownCategoriesError
from boxsift.plans import subsets
from boxsift.sources.dataset import Dataset, AmbiguousColumnsError
from tests.small_collection import build_small_dataset
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture(params=["labels in the plan", "labels joined"])
def dataset(request, spark, monkeypatch):
    if request.param == "labels joined":
        monkeypatch.setattr(selection, "MAX_INLINE_LABELS", 0)
    return build_small_dataset(spark)


@pytest.mark.parametrize(
    "choice, images, n_boxes",
    [
        (Selection(["Football", "Person"]), ["a1", "b2", "e5"], 10),
        (Selection(["Football", "Person"], ndata=-1), ["a1", "b2"], 10),
        (Selection(["Football", "Person"], "anything", ndata=0), [], 10),
        (Selection(["Football", "Person", "Football"], "inter"), ["a1", "e5"], 10),
        (Selection(["Football", "Person"], "inter", 1), ["a1"], 10),
        (Selection(["Dog", "Person"], "inter"), [], 8),
        (Selection("Dog", "inter"), ["f6"], 2),
        (Selection(), ["a1", "b2", "e5", "f6"], 12),
    ],
)
def test_limit_and_intersection_filter_manifest_but_not_boxes(
    dataset, choice, images, n_boxes
):
    subset = Subset(dataset, choice)
    assert collect_sorted_rows(subset.manifest(), "pos", "image_id") == list(
        enumerate(images)
    )
    assert subset.boxes().count() == n_boxes


def test_error_lists_all_unknown_categories(dataset):
    with pytest.raises(UnknownCategoriesError) as exc_info:
        Subset(dataset, Selection(["person", "Dog", None, "Person "]))
    assert exc_info.value.names == ["person", None, "Person "]


def test_intersection_requires_at_least_one_category():
    with pytest.raises(ValueError, match="at least one category"):
        Selection([], "inter")


def test_dataset_rejects_ambiguous_columns(spark):
    dataset = build_small_dataset(spark)
    with pytest.raises(AmbiguousColumnsError, match="note"):
        Dataset(
            dataset.classes,
            *(
                df.withColumn("note", lit(1))
                for df in (dataset.annotations, dataset.catalog)
            )
        )


def test_selection_uses_single_pruned_scan_with_pushdown_and_no_python_udfs(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(subsets.select_all(spark, data_dir))
    [scan] = [line for line in plan.splitlines() if "box_annotations" in line]
    assert (
        "In(label_name" in scan
        and "ReadSchema: struct<line_no:bigint,image_id:string,label_name:string>"
        in scan
    )
    assert not any(
        node in plan for node in ("Python", "Arrow", "Window", "SinglePartition")
    )
