"""Tests that groups split into slices produce exactly the same results as a sequential loop over each group."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from boxsift.operators import recurrence
from boxsift.operators.ordered import (
    OrderedGroups,
    running_first,
    running_last,
    previous_non_null,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from boxsift.operators.recurrence import MovingAverage, Recurrence
from boxsift.operators.throttle import Throttle, throttle_events
from tests.support import assert_same_rows, collect_sorted_rows, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, place int, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one of them null) and a long run of null values in the middle."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 15 + [f"k{n}" for n in range(40)]
    return [
        (
            rng.choice(keys),
            position,
            None if 90 < position < 260 else rng.choice([None, *range(-4, 9)]),
        )
        for position in range(400)
    ]


def group_rows_by_key(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: (row[0] or "", row[1])), lambda row: row[0]
        )
    ]


def test_hot_key_is_spread_across_partitions(spark, rows):
    groups = OrderedGroups.of(create_df(spark, rows, SCHEMA), ["key"], ["place"])
    assert collect_sorted_rows(groups.sliced.select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    counted_df = (
        groups.running(n=running_count())
        .to_df()
        .withColumn("task", spark_partition_id())
    )
    rows_per_partition = Counter(
        row.task for row in counted_df.collect() if row.key == "hot"
    )
    assert max(rows_per_partition.values()) < sum(rows_per_partition.values()) / 3


def test_running_aggregates(spark, rows):
    value = col("value")
    result = OrderedGroups.of(
        create_df(spark, rows, SCHEMA), ["key"], ["place"]
    ).running(
        n=running_count(),
        total=running_sum(value),
        low=running_min(value),
        high=running_max(value),
        first=running_first(value),
        last=running_last(value),
        before=previous_non_null(value),
    )
    expected = []
    for group in group_rows_by_key(rows):
        seen = []
        for n, row in enumerate(group, 1):
            previous = seen[-1] if seen else None
            seen += [] if row[2] is None else [row[2]]
            aggregates = (
                (sum(seen), min(seen), max(seen), seen[0], seen[-1])
                if seen
                else (None,) * 5
            )
            expected.append((*row, n, *aggregates, previous))
    assert_same_rows(result.to_df(), expected)


def test_running_aggregates_reset_per_segment_and_span_slices_emptied_by_filter(
    spark, rows
):
    result = (
        OrderedGroups.of(create_df(spark, rows, SCHEMA), ["key"], ["place"])
        .where(col("value").isNotNull())
        .running(stretch=running_count(col("value") == 0))
        .running("stretch", total=running_sum(col("value")))
        .overall(size=count("*"))
    )
    expected = []
    for group in group_rows_by_key(row for row in rows if row[2] is not None):
        totals = accumulate(
            (row[2] for row in group),
            lambda total, value: total + value if value else 0,
        )
        expected += [(*row, total, len(group)) for row, total in zip(group, totals)]
    assert_same_rows(result.to_df().drop("stretch"), expected)


def test_removes_exact_duplicates(spark, rows):
    duplicated_df = create_df(spark, rows + rows[::3] + rows[:1] * 300, SCHEMA)
    assert_same_rows(
        OrderedGroups.of(duplicated_df, ["key"], ["place"], drop_copies=True).to_df(),
        rows,
    )


def test_table_without_keys_is_a_single_group(spark, rows):
    result = OrderedGroups.of(create_df(spark, rows, SCHEMA), [], ["place"]).running(
        n=running_count()
    )
    assert_same_rows(result.to_df(), [(*row, row[1] + 1) for row in rows])


@pytest.mark.parametrize("before", [False, True])
def test_recurrence_that_depends_on_full_history_is_exact(spark, rows, before):
    def step(state, row):
        return ((state or 1) * 31 + (row[0] or 0)) % 1_000_003

    groups = OrderedGroups.of(create_df(spark, rows, SCHEMA), ["key"], ["place"])
    expected = []
    for group in group_rows_by_key(rows):
        states = list(accumulate([None, *(row[2:] for row in group)], step))
        expected += [
            (*row, state) for row, state in zip(group, states if before else states[1:])
        ]
    assert_same_rows(
        groups.scan(
            "state", Recurrence(step, ["value"], "bigint", before=before)
        ).to_df(),
        expected,
    )


def spy_on_passes(monkeypatch):
    """Patch ``_exit_states`` and return a list that records the entry states of each pass over the slices."""
    passes = []
    original_exit_states = recurrence._exit_states

    def spy(df, slice_col, rule, entry_states):
        passes.append(entry_states)
        return original_exit_states(df, slice_col, rule, entry_states)

    monkeypatch.setattr(recurrence, "_exit_states", spy)
    return passes


def test_recurrence_that_resets_its_state_converges_in_two_passes(spark, monkeypatch):
    passes = spy_on_passes(monkeypatch)
    resetting_counter = Recurrence(
        lambda state, row: (state or 0) + 1 if row[0] % 10 else 0, ["id"], "int"
    )
    result = (
        OrderedGroups.of(spark.range(500), [], ["id"])
        .scan("since", resetting_counter)
        .to_df()
    )
    assert collect_sorted_rows(result) == [(n, n % 10) for n in range(500)]
    assert len(passes) == 2


def test_slice_is_not_recomputed_for_same_entry_state(spark, monkeypatch):
    passes = spy_on_passes(monkeypatch)
    mod3_counter = Recurrence(lambda state, _: ((state or 0) + 1) % 3, ["id"], "int")
    result = (
        OrderedGroups.of(spark.range(500), [], ["id"])
        .scan("phase", mod3_counter)
        .to_df()
    )
    assert collect_sorted_rows(result) == [(n, (n + 1) % 3) for n in range(500)]
    runs = [run for entry_states in passes for run in entry_states.items()]
    assert len(runs) == len(set(runs))


def test_group_state_is_seeded_from_first_row(spark):
    df = spark.range(100).select(
        least("id", lit(1)).alias("key"), "id", (col("id") + 1000).alias("seed")
    )
    counter = Recurrence(lambda state, _: state + 1, ["id"], "bigint", seed="seed")
    result = OrderedGroups.of(df, ["key"], ["id"]).scan("n", counter).to_df()
    assert collect_sorted_rows(result, "id", "n") == [(n, 1001 + n) for n in range(100)]


def test_moving_average_takes_one_pass_and_propagates_infinity(spark, monkeypatch):
    passes = spy_on_passes(monkeypatch)
    values = [math.inf if n == 300 else float(n) for n in range(500)]
    series = OrderedGroups.of(
        create_df(spark, enumerate(values), "id int, value double"), [], ["id"]
    )
    result = series.scan("average", MovingAverage("value", 0.01)).to_df().drop("value")
    assert_same_rows(
        result,
        enumerate(
            accumulate(values, lambda average, value: 0.01 * value + 0.99 * average)
        ),
    )
    assert len(passes) == 1


@pytest.mark.parametrize(("min_advance", "most_passes"), [(5.0, 5), (None, 16)])
def test_throttling_dense_events_is_exact_and_takes_few_passes_with_fixed_threshold(
    spark, monkeypatch, configure, min_advance, most_passes
):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        }
    )
    passes = spy_on_passes(monkeypatch)
    throttle = Throttle(min_advance)
    events = spark.range(4001).selectExpr(
        "id AS event_id",
        "1L AS task_id",
        "timestamp_micros(id * 2711) AS ts",
        "'update' AS kind",
        "0.3D AS delta",
    )
    states = accumulate(
        [None, *(("update", n * 2711, 0.3) for n in range(4001))], throttle.step
    )
    expected = [
        (n, 1, *state[3:], state[2])
        for n, state in enumerate(states, -1)
        if state and state[3] is not None
    ]
    assert (
        collect_sorted_rows(
            throttle_events(events.withColumn("total", lit(0.0)), throttle)
        )
        == expected
    )
    assert len(passes) <= most_passes
