from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from boxsift.llm import sharding
from boxsift.llm.sharding import (
    sample_allocation_matrix,
    sample_hypergeometric,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (50, "long " * 100_000),
    *[(60, "repeated")] * 40,
]


@pytest.mark.parametrize("n_shards", [1, 3, 60])
def test_assigns_unique_contiguous_slots_in_balanced_shards(spark, n_shards):
    docs = documents(spark, ROWS)
    sharded_df = shard_documents(docs, n_shards)
    assert collect_sorted_rows(sharded_df, *docs.columns) == collect_sorted_rows(docs)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == sorted(
        (i % n_shards, i // n_shards) for i in range(len(ROWS))
    )


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    docs = spark.range(4000, numPartitions=5)
    baseline, same_seed, other_seed = (
        collect_sorted_rows(shard_documents(docs, 4, seed), "id", "shard", "slot")
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    ids, shards, slots = np.array(baseline).T
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.06
    assert abs(np.mean(shards[1:] == shards[:-1]) - 0.25) < 0.03


def test_matrix_size_does_not_limit_output_partitions(spark, configure, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_MATRIX_ENTRIES", 16)
    monkeypatch.setattr(sharding, "_RANKS_AT_ONCE", 100)
    configure({"spark.sql.shuffle.partitions": 30})
    sharded_df = shard_documents(spark.range(4001, numPartitions=5), 3).withColumn(
        "task", spark_partition_id()
    )
    ids, shards, slots, partition_ids = np.array(collect_sorted_rows(sharded_df)).T
    assert sorted(zip(shards, slots)) == sorted((i % 3, i // 3) for i in range(4001))
    assert np.bincount(partition_ids) == pytest.approx([4001 / 30] * 30, rel=0.35)
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.06


def test_allocation_matrix_matches_marginals_and_permutation_distribution():
    rng = np.random.default_rng(0)
    top_left_counts = Counter(
        int(sample_allocation_matrix([2, 2], np.array([2, 2]), rng)[0, 0])
        for _ in range(3000)
    )
    assert [top_left_counts[n] / 3000 for n in range(3)] == pytest.approx(
        [1 / 6, 4 / 6, 1 / 6], abs=0.03
    )
    large_allocation = sample_allocation_matrix(
        [4 * 10**9, 5 * 10**9], np.full(3, 3 * 10**9), rng
    )
    assert large_allocation.sum(axis=1).tolist() == [4 * 10**9, 5 * 10**9] and set(
        large_allocation.sum(axis=0)
    ) == {3 * 10**9}


def test_hypergeometric_mean_and_variance_for_large_population():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(10**10, 3 * 10**10, 1600, rng) for _ in range(2000)
    ]
    assert (np.mean(samples), np.var(samples)) == (
        pytest.approx(400, abs=2),
        pytest.approx(300, rel=0.15),
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(shard_documents(documents(spark, ROWS), 3))
    assert (
        plan.count("ShuffleQueryStage") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_preserves_extra_columns_handles_empty_input_and_writes_shards(spark, tmp_path):
    assert are_conflicting_columns_preserved(
        shard_documents(with_conflicting_columns(documents(spark, ROWS)), 2)
    )
    assert shard_documents(documents(spark, []), 8).count() == 0
    write_shards(documents(spark, ROWS), str(tmp_path / "out"), 2)
    assert spark.read.parquet(str(tmp_path / "out/shard=1")).count() == len(ROWS) // 2
