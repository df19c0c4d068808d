"""Compute byte counts and transfer rates from the download hooks' block counts in the ``transfer_reports`` schema.

Duplicate rows are counted once, each transfer's reports are ordered by ``ts`` and ``report_id``, and a null block
count or block size defaults to 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from boxsift.functions.formats import clock_text, rate_text, si_text
from boxsift.functions.numbers import to_seconds
from boxsift.operators.ordered import (
    OrderedGroups,
    running_last,
    previous_non_null,
    running_sum,
)

UNKNOWN_SIZE = -1


def cumulative_to_delta(reports: DataFrame) -> DataFrame:
    """Return each report's byte delta (negative if the count decreased), cumulative bytes and total size."""
    return (
        OrderedGroups.of(
            _fill_defaults(reports),
            ["transfer_id"],
            ["ts", "report_id"],
            drop_copies=True,
        )
        .running(
            blocks_before=previous_non_null(col("blocks")),
            total_bytes=running_last(_reported_total_size()),
        )
        .with_columns(
            delta_bytes=(col("blocks") - coalesce("blocks_before", lit(0)))
            * col("block_size")
        )
        .running(done_bytes=running_sum(col("delta_bytes")))
        .to_df()
        .select("report_id", "transfer_id", "delta_bytes", "done_bytes", "total_bytes")
    )


def transfer_report(reports: DataFrame) -> DataFrame:
    """Format each transfer's current size, total size (``?`` if unknown or exceeded), elapsed time and rate."""
    sort_key = struct("ts", "report_id")
    ts_us = unix_micros("ts")
    transfers = (
        _fill_defaults(reports)
        .groupBy("transfer_id")
        .agg(
            max_by(col("blocks").cast("double") * col("block_size"), sort_key).alias(
                "n"
            ),
            max_by(
                "total_size", when(_reported_total_size().isNotNull(), sort_key)
            ).alias("total"),
            to_seconds(F.max(ts_us) - F.min(ts_us)).alias("seconds"),
        )
    )
    n_bytes, total_bytes = col("n"), col("total")
    return transfers.withColumn("rate", try_divide(n_bytes, "seconds")).select(
        "transfer_id",
        si_text(n_bytes, 1024).alias("size_text"),
        when((total_bytes != 0) & (total_bytes >= n_bytes), si_text(total_bytes, 1024))
        .otherwise("?")
        .alias("total_text"),
        clock_text(col("seconds")).alias("elapsed_text"),
        rate_text(col("rate"), "B").alias("rate_text"),
    )


def _fill_defaults(reports: DataFrame) -> DataFrame:
    return reports.fillna({"blocks": 1, "block_size": 1})


def _reported_total_size() -> Column:
    return when(col("total_size") != UNKNOWN_SIZE, col("total_size"))
