import random
from collections import Counter

import numpy as np
import pytest

from boxsift.llm.mixing import (
    sort_in_training_order,
    plan_mix,
    assign_schedules_round_robin,
)
from boxsift.llm.queries import CURRICULUM
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, create_df

RNG = random.Random(0)
SOURCES = ["B"] * 8 + ["a"] * 1500 + ["b"] * 300 + ["é"] * 500 + [None] * 400
ROWS = [
    (i, "w " * RNG.randint(1, 40), None, source) for i, source in enumerate(SOURCES)
]
ROWS += [
    (-1, "w " * 30_000, None, "a"),
    (None, "no id", None, "b"),
    ROWS[0],
    ROWS[0],
    (-2, None, None, "ü"),
]
ROWS += [(-10 - i, text, None, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, ROWS))


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM)).checkpoint()


def reference_allocation(sizes, weights):
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sampled_size_per_source_is_close_to_capped_target(plan):
    rows = plan.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len((text or "").encode().split())
    targets = reference_allocation(
        source_sizes, {"B": 5, "a": 2, "b": 1, "é": 5, "ü": 2, None: 1}
    )
    assert len(rows) == len(ROWS) and targets["B"] == 3 * source_sizes["B"]
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )


def test_plan_is_independent_of_partitioning(spark, docs, plan, configure):
    configure({"spark.sql.shuffle.partitions": 3, "spark.boxsift.maxBroadcastBytes": 0})
    recomputed_plan = plan_mix(
        documents(spark, reversed(ROWS)), assign_schedules_round_robin(docs, CURRICULUM)
    )
    assert collect_sorted_rows(recomputed_plan) == collect_sorted_rows(plan)


def test_documents_are_sorted_by_planned_position(docs, plan):
    expected_order = sorted(
        (position, row.doc_id or 0)
        for row in plan.collect()
        for position in row.positions
    )
    mixed_df = sort_in_training_order(docs, plan)
    assert [row.doc_id or 0 for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]
    assert mixed_df.columns == docs.columns and are_conflicting_columns_preserved(
        mixed_df
    )


def test_distinct_documents_are_shuffled_only_for_the_sort(spark):
    docs = spark.range(200).selectExpr(
        "id as doc_id", "'some words' as text", "string(id % 3) as source"
    )
    physical_plan = get_executed_plan(
        sort_in_training_order(
            docs, plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM))
        )
    )
    assert (
        physical_plan.count("ShuffleQueryStage") == 1
        and "rangepartitioning" in physical_plan
    )


def test_cumulative_word_count_follows_integral_of_each_schedule(spark):
    schedules = {"rising": [0.0, 4.0], "pausing": [3.0, 0.0, 0.0, 3.0], "flat": [1.0]}
    docs = documents(
        spark,
        [
            (i, "w w", None, source)
            for i, source in enumerate([*schedules, "unlisted"] * 400)
        ],
    )
    rows = plan_mix(
        docs,
        create_df(spark, schedules.items(), "source string, schedule array<double>"),
    ).collect()
    progress = (np.arange(6000) + 0.5) / 6000
    for source, schedule in (schedules | {"unlisted": [0.0]}).items():
        expected_words = (
            np.cumsum(np.interp(progress, np.linspace(0, 1, len(schedule)), schedule))
            / 6000
            * 3200
            / 4
        )
        positions = sorted(
            position
            for row in rows
            if row.source == source
            for position in row.positions
        )
        assert (
            np.abs(2 * np.searchsorted(positions, progress) - expected_words).max() < 2
        )


def test_negative_weight_raises(docs):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, assign_schedules_round_robin(docs, [[1, -1, 3]]))
