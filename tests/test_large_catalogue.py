"""Tests for exports from a catalog that is too large to broadcast."""

import pytest

from boxsift.operators.selection import Selection, Subset
from boxsift.operators.skew import BROADCAST_CONF_KEY, estimate_size_bytes
from boxsift.sources.dataset import load_dataset
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def tables(tmp_path):
    write_edge_case_tables(str(tmp_path))
    return str(tmp_path)


def test_small_selection_prefilters_catalog_with_semi_join_and_keeps_all_boxes(
    spark, tables, configure
):
    subset = Subset(load_dataset(spark, tables), Selection(["Football", "Person"]))
    expected = collect_sorted_rows(subset.boxes())
    configure({BROADCAST_CONF_KEY: estimate_size_bytes(subset.dataset.catalog) - 1})
    boxes = subset.boxes()
    assert expected and "LeftSemi" in get_executed_plan(boxes)
    assert_same_rows(boxes, expected)
