import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from boxsift.operators import sequences
from boxsift.operators.sequences import OrderedTable
from tests.support import get_executed_plan, collect_sorted_rows, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_sequence(spark, name, values):
    rows = [(3 * index, value) for index, value in enumerate(values)][::-1]
    return OrderedTable(
        create_df(spark, rows, f"{name}_place int, {name} int"), [f"{name}_place"]
    )


@pytest.mark.parametrize("start", [0, 42, -5])
def test_enumerate_rows_assigns_consecutive_positions(spark, start):
    indexed_df = sequences.enumerate_rows(
        *create_sequence(spark, "a", range(100, 0, -1)), start
    )
    assert collect_sorted_rows(indexed_df, "pos", "a") == list(
        enumerate(range(100, 0, -1), start)
    )
    assert indexed_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    "limit", [None, 0, 1, 7, 20, 21, -1, -20, -21, 5_000_000_000, -5_000_000_000]
)
def test_limit_follows_python_slice_semantics(spark, limit):
    sliced_df = sequences.enumerate_slice(
        *create_sequence(spark, "a", range(20)), limit
    )
    assert (
        collect_sorted_rows(sliced_df, "pos", "a") == list(enumerate(range(20)))[:limit]
    )


@pytest.mark.parametrize("n", [0, 3, sequences.TOP_K_ROWS + 5, 5000])
def test_take_first_and_drop_last_handle_small_and_large_limits(spark, n):
    rows = [(number,) for number in range(1500)]
    assert (
        collect_sorted_rows(sequences.take_first(spark.range(1500), n, ["id"]))
        == rows[:n]
    )
    assert (
        collect_sorted_rows(sequences.drop_last(spark.range(1500), n, ["id"]))
        == rows[: max(0, 1500 - n)]
    )


def test_zip_truncates_to_shortest_input(spark):
    lists = {"a": range(30), "b": range(40, 15, -1), "c": [None, 1] * 20}
    zipped_df = sequences.zip_by_position(
        *(create_sequence(spark, name, values) for name, values in lists.items())
    )
    assert collect_sorted_rows(zipped_df, "pos", *lists) == [
        (pos, *row) for pos, row in enumerate(zip(*lists.values()))
    ]


@pytest.mark.parametrize(
    "lists",
    [
        {"a": range(9), "b": range(8, -1, -1), "c": [5, 5]},
        {"a": [2, 1]},
        {"a": [1], "b": []},
    ],
)
def test_cross_product_matches_itertools_order(spark, lists):
    product_df = sequences.cross_product(
        *(create_sequence(spark, name, values) for name, values in lists.items())
    )
    assert collect_sorted_rows(product_df, "pos", *lists) == [
        (pos, *row) for pos, row in enumerate(itertools.product(*lists.values()))
    ]
    assert not any(
        join in get_executed_plan(product_df) for join in ("Cartesian", "NestedLoop")
    )


def test_cross_product_output_is_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(
        sequences.cross_product(
            create_sequence(spark, "a", [1, 2]), create_sequence(spark, "b", [3, 4, 5])
        )
    )
    assert "hashpartitioning" not in plan[: plan.index("Generate")]


def test_zip_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="a_place"):
        sequences.zip_by_position(
            create_sequence(spark, "a", [1]), create_sequence(spark, "a", [2])
        )


@pytest.mark.parametrize("bounds", [(0, 130, 64), (10, -3, -4), (5, 5, 1), (5, 0, 1)])
def test_scan_range_returns_rows_and_length(spark, bounds):
    df, length = sequences.scan_range(spark, *bounds)
    assert (collect_sorted_rows(df), length) == (
        list(enumerate(range(*bounds))),
        len(range(*bounds)),
    )


def test_ranges_are_consecutive_and_keep_ties_together(spark):
    df = spark.range(90).select(floor(col("id") / 7).alias("n"))
    ranges = [
        [n for (n,) in collect_sorted_rows(range_df)]
        for range_df in sequences.split_into_ranges(df, "n", 4)
    ]
    assert len(ranges) == 4 and sum(ranges, []) == [n // 7 for n in range(90)]
    assert all(
        previous[-1] < current[0] for previous, current in itertools.pairwise(ranges)
    )


def test_enumerate_cells_explodes_3d_array(spark):
    array = np.arange(24).reshape(2, 3, 4)
    cells_df = sequences.enumerate_cells(
        create_df(spark, [(array.tolist(),)], "m array<array<array<int>>>"),
        "m",
        ["i", "j", "k"],
    )
    assert collect_sorted_rows(cells_df) == [
        (*index, value) for index, value in np.ndenumerate(array)
    ]
