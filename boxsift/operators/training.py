"""Summarize the progress of training runs from callback logs in the ``training_logs`` schema.

Duplicate rows are counted once, and each run's logs are ordered by ``ts`` and ``log_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    max_by,
    size,
    struct,
    try_element_at,
    when,
)

from boxsift.functions.formats import metrics_text
from boxsift.functions.numbers import finite_or_null, integer_divide

BATCH_END, EPOCH_END = "batch_end", "epoch_end"

# Keys in a batch log that hold batch metadata rather than metrics.
BATCH_LOG_KEYS = ("batch", "size")


def get_metric(name: str) -> Column:
    """Return the value of ``name`` in the ``logs`` map, or null if it is missing or not finite."""
    return finite_or_null(try_element_at("logs", lit(name)))


def batch_sample_count() -> Column:
    """Return the number of samples in a batch: its ``size``, defaulting to 1."""
    return coalesce(get_metric("size"), lit(1.0))


def log_sort_key() -> Column:
    return struct("ts", "log_id")


def epoch_rollup(logs: DataFrame) -> DataFrame:
    """Aggregate batch and sample counts, the expected batch count and the latest metrics per run and epoch."""
    data_size = col("params.data_size")
    batch_size = col("params.batch_size")
    metric_names = array_sort(array_except(map_keys("logs"), lit(list(BATCH_LOG_KEYS))))
    metrics = struct(
        metric_names.alias("names"),
        get_metric("loss").alias("loss"),
        get_metric("acc").alias("acc"),
    )
    batches = logs.where(col("hook") == BATCH_END).select(
        "run_id",
        "epoch",
        log_sort_key().alias("place"),
        batch_sample_count().alias("n_samples"),
        when(
            (data_size > 0) & (batch_size > 0),
            integer_divide(data_size - 1, batch_size) + 1,
        ).alias("expected"),
        when(size("logs") > 0, metrics).alias("metrics"),
    )
    latest_metrics = max_by("metrics", when(col("metrics").isNotNull(), col("place")))
    by_epoch = batches.distinct().groupBy("run_id", "epoch")
    return by_epoch.agg(
        count("*").alias("n_batches"),
        F.sum("n_samples").alias("n_samples"),
        max_by("expected", "place").alias("expected_batches"),
        coalesce(latest_metrics["names"], array().cast("array<string>")).alias(
            "metric_names"
        ),
        latest_metrics["loss"].alias("loss"),
        latest_metrics["acc"].alias("acc"),
    )


def metrics_report(logs: DataFrame) -> DataFrame:
    """Return each run's latest ``epoch`` that reported metrics, with those metrics formatted as ``metrics_text``."""
    epoch_logs = logs.where((col("hook") == EPOCH_END) & (size("logs") > 0))
    latest_df = epoch_logs.groupBy("run_id").agg(
        max_by(struct("epoch", "logs"), log_sort_key()).alias("last")
    )
    return latest_df.select(
        "run_id", "last.epoch", metrics_text(col("last.logs")).alias("metrics_text")
    )
