"""Tests that UDF operators match plain Python or pandas results and report processing metrics."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from boxsift.functions.python import ArrowFunction, ColumnFunction, to_values
from boxsift.operators import apply, grouped, windows
from boxsift.operators.observe import copy_and_count
from boxsift.operators.ordered import running_count
from boxsift.operators.sequences import OrderedTable
from boxsift.plans import applies
from boxsift.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    create_df,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def frame():
    rng = random.Random(2)
    keys = ["hot"] * 8 + [None, *"abcdefghijkl"]
    values = [None, *(float(n) for n in range(-10, 30))]
    return pd.DataFrame(
        [(n, rng.choice(keys), rng.choice(values)) for n in range(240)],
        columns=["place", "key", "value"],
    )


@pytest.fixture
def df(spark, frame):
    return spark.createDataFrame(
        pa.Table.from_pandas(frame.sample(frac=1, random_state=0), preserve_index=False)
    )


def columns_to_tuples(*columns):
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in pd.concat(columns, axis=1).itertuples(index=False)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [2**62 + 1, None, 3],
        [1.5, None, math.inf],
        ["", None, "é"],
        [b"\0", None, b""],
        [True, None, False],
        [{"a": 1, "b": None}, None, {"a": None, "b": [1]}],
    ],
)
def test_arrow_to_python_conversion_is_lossless(values):
    assert to_values(pa.array(values)) == values
    assert to_values(pa.array(values).slice(1)) == values[1:]


def test_maps_values_cells_and_rows_and_reports_counts(spark):
    df = create_df(spark, [(2**60, 3), (None, 4)], "a bigint, b bigint")
    values_obs = Observation()
    cells_obs = Observation()
    rows_obs = Observation()

    def increment(n):
        return -1 if n is None else n + 1

    assert collect_sorted_rows(
        apply.map_values(df, "a", increment, "bigint", observation=values_obs), "result"
    ) == [(-1,), (2**60 + 1,)]
    assert collect_sorted_rows(
        apply.map_cells(df, ["a", "b"], increment, "bigint", cells_obs)
    ) == [(-1, 5), (2**60 + 1, 4)]
    assert (
        collect_sorted_rows(
            apply.apply_rows(df, list, "array<string>", observation=rows_obs), "result"
        )
        == [(["a", "b"],)] * 2
    )
    assert (values_obs.get, cells_obs.get, rows_obs.get) == (
        {"n_values": 2},
        {"n_cells": 4},
        {"n_rows": 2},
    )


def test_apply_column_groups_accepts_single_column_group(spark):
    df = create_df(spark, [(1, 10, 100), (3, 30, 300)], "a int, b int, c int")
    result = apply.apply_column_groups(
        df,
        ["a", ("b", "c")],
        lambda value, total: total - value,
        {"total": lambda columns: F.sum(sum(columns))},
    )
    assert collect_sorted_rows(result) == [(1, 410, 140), (3, 430, 340)]


def test_map_zipped_with_three_inputs(spark):
    inputs = [
        OrderedTable(spark.range(start, 12).toDF(name), [name])
        for start, name in enumerate("abc")
    ]
    sums_df = apply.map_zipped(
        inputs, ["a", "b", "c"], lambda *values: sum(values), "int"
    )
    assert collect_sorted_rows(sums_df, "pos", "result") == [
        (n, 3 * n + 3) for n in range(10)
    ]


def test_copy_and_count_preserves_rows_and_reports_counts(spark, tmp_path):
    df = create_df(spark, [(b"abc",), (b"",), (b"d",)], "body binary")
    assert collect_sorted_rows(copy_and_count(df, str(tmp_path / "copy"), "body")) == [
        (3, 4, 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "copy"))
    ) == collect_sorted_rows(df)


def test_group_apply_matches_pandas(df, frame):
    def get_top_two(group):
        return group.sort_values(["value", "place"]).dropna().tail(2)

    observation = Observation()
    result = grouped.group_apply(
        df, ["key"], get_top_two, df.schema, observation=observation
    )
    assert_same_rows(
        result,
        columns_to_tuples(
            pd.concat(get_top_two(group) for _, group in frame.groupby("key"))
        ),
    )
    assert observation.get == {"n_groups": frame["key"].nunique()}


def test_group_aggregate_does_not_split_large_groups(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000})
    skewed_df = spark.range(2_000_003).select(least("id", lit(2)).alias("key"))
    assert collect_sorted_rows(
        grouped.group_aggregate(skewed_df, ["key"], len, "int")
    ) == [(0, 1), (1, 1), (2, 2_000_001)]


def test_group_udf_can_return_none_record_or_dataframe(spark):
    outputs_by_key = {
        "a": None,
        "b": pd.Series({"n": 1, "text": "series"}),
        "c": {"n": 2**60 + 1, "text": None},
        "d": pd.DataFrame({"n": [3, 4], "text": "table"}),
        "e": pd.DataFrame(),
    }
    df = create_df(spark, [(key,) for key in [*outputs_by_key, None] * 9], "key string")
    observation = Observation()
    schema = "n bigint, text string"
    result = grouped.group_apply(
        df,
        ["key"],
        lambda group: outputs_by_key[group.iat[0, 0]],
        schema,
        with_keys=True,
        observation=observation,
    )
    assert collect_sorted_rows(result) == [
        ("b", 1, "series"),
        ("c", 2**60 + 1, None),
        ("d", 3, "table"),
        ("d", 4, "table"),
    ]
    assert observation.get == {"n_groups": 5}
    assert (
        collect_sorted_rows(grouped.group_apply(df, ["key"], lambda _: None, "n int"))
        == []
    )


def test_group_apply_array_mode_matches_dataframe_mode(spark):
    def serialize_and_mutate(group):
        text = repr([group[name].tolist() for name in group])
        np.asarray(group["x"])[:] = 0
        return {"text": text}

    rows = [
        ("a", 2**60 + 1, 0.5, "é"),
        ("A", None, None, None),
        ("", 1, math.inf, ""),
        (None, 2, 1.0, "no key"),
    ]
    df = create_df(
        spark, rows * 9, "key string, n bigint, x double, word string"
    ).coalesce(1)
    observation = Observation()
    pandas_result = grouped.group_apply(
        df, ["key"], serialize_and_mutate, "text string", with_keys=True
    )
    array_result = grouped.group_apply(
        df,
        ["key"],
        serialize_and_mutate,
        "text string",
        with_keys=True,
        as_arrays=True,
        observation=observation,
    )
    assert collect_sorted_rows(array_result) == collect_sorted_rows(pandas_result)
    assert observation.get == {"n_groups": 3}
    assert (
        collect_sorted_rows(
            grouped.group_apply(df, ["key"], lambda _: None, "n int", as_arrays=True)
        )
        == []
    )


def test_enclosing_rectangle_handles_edge_case_boxes_in_array_mode(
    spark, tmp_path, monkeypatch
):
    def apply_if_numpy(boxes, fn=applies.enclosing_rectangle):
        return fn(boxes) if isinstance(boxes["x_min"], np.ndarray) else None

    boxes = [
        *[("a", 0, 0.25, 0.5, 0.25, 0.5)] * 9,
        ("a", 0, -1.0, 0.3, 0.4, 2.0),
        ("a", None, -9.0, 9.0, -9.0, 9.0),
        ("a", -1, -9.0, 9.0, -9.0, 9.0),
        ("a", 0, None, 9.0, -9.0, 9.0),
        ("a", 0, -9.0, math.nan, -9.0, 9.0),
        ("a ", 0, 0.0, 1.0, 0.0, 1.0),
        ("flat", 0, 0.1, 0.2, 0.5, 0.5),
        ("unknown", None, None, None, None, None),
        (None, 0, 0.0, 1.0, 0.0, 1.0),
    ]
    schema = "image_id string, is_occluded int, x_min double, x_max double, y_min double, y_max double"
    create_df(spark, boxes, schema).write.parquet(
        table_path(tmp_path, "box_annotations")
    )
    monkeypatch.setattr(applies, "enclosing_rectangle", apply_if_numpy)
    assert collect_sorted_rows(applies.group_apply_record(spark, str(tmp_path))) == [
        ("a", 14, 10, -1.0, 0.5, 0.25, 2.0),
        ("a ", 1, 1, 0.0, 1.0, 0.0, 1.0),
    ]


def test_arrow_and_column_functions_are_vectorized(spark):
    df = create_df(spark, [(1, None), (2, 3)], "a bigint, b bigint")
    arrow_result = apply.map_cells(
        df, ["a", "b"], ArrowFunction(lambda values: pc.negate(values)), "int"
    )
    column_result = apply.map_cells(
        df, ["a", "b"], ColumnFunction(lambda column: -column), "int"
    )
    assert (
        collect_sorted_rows(arrow_result)
        == collect_sorted_rows(column_result)
        == [(-2, -3), (-1, None)]
    )
    assert "Python" not in get_executed_plan(column_result)


def test_expanding_apply_with_custom_running_aggregate(df, frame):
    custom_aggregates = {"n_positive": running_count(col("value") > 0)}
    result = windows.expanding_apply(
        df,
        ["place"],
        "value",
        lambda stats, n_positive: n_positive,
        min_values=0,
        own_figures=custom_aggregates,
    )
    assert_same_rows(
        result.drop("n_values"), columns_to_tuples(frame, (frame["value"] > 0).cumsum())
    )


def test_expanding_window_preserves_order_across_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000})
    series_df = spark.range(100_050)
    observation = Observation()
    result = windows.expanding_apply_to_values(
        series_df,
        ["id"],
        "id",
        lambda values: values.tolist() == list(range(len(values))),
        min_values=100_001,
        result_type="boolean",
        block_rows=20_000,
        observation=observation,
    )
    assert result.toArrow()["result"].drop_null().to_pylist() == [
        True
    ] * 50 and observation.get == {"n_windows": 50}


def test_group_chunks_respect_batch_size_and_contain_one_key(df, frame):
    def summarize_chunk(chunk):
        return pd.DataFrame(
            {"n_rows": [len(chunk)], "n_keys": [chunk["key"].nunique()]}
        )

    chunk_stats = collect_sorted_rows(
        grouped.group_apply(
            df, ["key"], summarize_chunk, "n_rows int, n_keys int", in_pieces=True
        )
    )
    assert sum(n_rows for n_rows, _ in chunk_stats) == frame["key"].count()
    assert all(n_rows <= 7 and n_keys == 1 for n_rows, n_keys in chunk_stats)


@pytest.mark.parametrize("combine", [None, F.sum])
def test_group_aggregate_with_and_without_partial_aggregation(df, frame, combine):
    observation = Observation()
    sums_df = grouped.group_aggregate(
        df,
        ["key"],
        lambda group: group["value"].sum(),
        "double",
        combine=combine,
        observation=observation,
    )
    assert_same_rows(sums_df, frame.groupby("key")["value"].sum().items())
    assert observation.get == {"n_groups": frame["key"].nunique()}


def test_group_transform_broadcasts_scalar_and_preserves_rows(df, frame):
    result = grouped.group_transform(
        df, ["key"], lambda group: group["value"].max(), "double"
    )
    assert_same_rows(
        result, columns_to_tuples(frame, frame.groupby("key")["value"].transform("max"))
    )


def test_medians_are_exact_for_ties_and_extreme_values(spark):
    rng = random.Random(3)
    groups = {
        "close": [1 + rng.random() * 1e-9 for _ in range(300)],
        "ties": [0.0] * 50 + [2.0] * 50,
        "wide": [
            -math.inf,
            -1e300,
            -1e-300,
            -0.0,
            5e-324,
            1e-300,
            3.0,
            1e300,
            math.inf,
        ],
        "negative": [-rng.random() for _ in range(41)],
        "one": [7.0],
        "none": [],
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in [None, *values]],
        "key string, value double",
    )
    medians_df = (
        grouped.with_median(df, ["key"], "value", "median")
        .select("key", "median")
        .distinct()
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) if values else None
        for key, values in groups.items()
    }


@pytest.mark.parametrize("length", [1, 4, 10])
def test_rolling_windows_span_block_boundaries(df, frame, length):
    def weighted_sum(values):
        return sum(weight * value for weight, value in enumerate(values, 1))

    result = windows.rolling_apply(
        df, ["place"], "value", length, weighted_sum, "double", block_rows=6
    )
    assert_same_rows(
        result,
        columns_to_tuples(frame, frame["value"].rolling(length).apply(weighted_sum)),
    )


def test_rolling_windows_are_partitioned_by_key(df, frame):
    result = windows.rolling_apply(
        df, ["place"], "value", 3, sum, "double", keys=["key"], block_rows=5
    )
    expected = frame.groupby("key", dropna=False)["value"].transform(
        lambda values: values.rolling(3).sum()
    )
    assert_same_rows(result, columns_to_tuples(frame, expected))


def test_expanding_variance_matches_pandas(df, frame):
    def variance(stats):
        return (stats.sum_of_squares - stats.sum**2 / stats.n) / (stats.n - 1)

    result = windows.expanding_apply(
        df, ["place"], "value", variance, ["key"], min_values=3
    ).drop("n_values")
    expected = frame.groupby("key", dropna=False)["value"].transform(
        lambda values: values.expanding(3).var()
    )
    assert_same_rows(result, columns_to_tuples(frame, expected))


def test_expanding_apply_to_values_matches_pandas(df, frame):
    result = windows.expanding_apply_to_values(
        df, ["place"], "value", statistics.median, ["key"], 2, block_rows=9
    )
    result = result.drop("n_values")
    expected = frame.groupby("key")["value"].transform(
        lambda values: values.expanding(2).median()
    )
    assert_same_rows(result, columns_to_tuples(frame, expected))


@pytest.mark.parametrize("smoothing", [0.01, 0.3, 1.0])
def test_exponential_moving_average_skips_nulls(df, frame, smoothing):
    expected = frame.groupby("key", dropna=False)["value"].transform(
        lambda values: values.ewm(alpha=smoothing, adjust=False, ignore_na=True).mean()
    )
    assert_same_rows(
        windows.ema(df, ["key"], ["place"], "value", smoothing),
        columns_to_tuples(frame, expected),
    )
