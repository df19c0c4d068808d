from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from boxsift.operators.skew import (
    BROADCAST_CONF_KEY,
    shuffle_hash_if_small,
    join_summary,
    split_hot_groups,
    tiled_join,
)
from tests.support import get_executed_plan, collect_sorted_rows, create_df


def create_skewed_df(spark, n_rows):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(n_rows, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )


def test_aqe_splits_skewed_partitions_in_summary_join(spark, configure):
    configure(
        {
            BROADCAST_CONF_KEY: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = create_skewed_df(spark, 60_000)
    assert "skew=true" in get_executed_plan(
        join_summary(df, df.groupBy("key").count(), "key", "left")
    )


def test_summary_is_broadcast_when_small_at_runtime(spark, configure):
    configure({BROADCAST_CONF_KEY: 50_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = create_skewed_df(spark, 60_000)
    plan = get_executed_plan(
        join_summary(df, df.groupBy("key").count().where("count > 1"), "key", "left")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "n_partitions, join", [(2, "SortMergeJoin"), (8, "ShuffledHashJoin")]
)
def test_shuffle_hash_join_requires_small_build_side_partitions(
    spark, configure, n_partitions, join
):
    configure({BROADCAST_CONF_KEY: 2000, "spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.shuffle.partitions": n_partitions})
    assert join in get_executed_plan(
        spark.range(5000).join(shuffle_hash_if_small(spark.range(1000)), "id")
    )


@pytest.mark.parametrize(
    "n_rows, n_hot", [(300, None), (450_000, None), (900_000, 300_000)]
)
def test_group_is_hot_only_above_absolute_size_threshold(spark, n_rows, n_hot):
    regular_df, hot_df = split_hot_groups(create_skewed_df(spark, n_rows), ["key"])
    assert (regular_df.count(), hot_df and hot_df.count()) == (
        n_rows - (n_hot or 0),
        n_hot,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_regular_join(spark, how):
    row_counts_by_key = {
        "both": (20, 15),
        "left": (30, 1),
        "right": (1, 30),
        "only left": (25, 0),
        "only right": (0, 25),
        None: (9, 9),
        "rare": (2, 2),
    }
    left, right = (
        create_df(
            spark,
            [
                (key, n // 2)
                for key, counts in row_counts_by_key.items()
                for n in range(counts[i])
            ],
            f"key string, {name} int",
        )
        for i, name in enumerate("ab")
    )
    assert collect_sorted_rows(
        tiled_join(left, right, "key", how, tile_side=4)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_tiled_join_distributes_hot_key_across_all_partitions(spark):
    left, right = (
        spark.range(200, numPartitions=1).select(
            lit(1).alias("key"), col("id").alias(name)
        )
        for name in "ab"
    )
    joined_df = tiled_join(left, right, "key", tile_side=10).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in joined_df.collect())
    assert sum(rows_per_task.values()) == 200 * 200
    assert len(rows_per_task) == 8 and max(rows_per_task.values()) < 200 * 200 / 4
