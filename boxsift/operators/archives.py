"""Parse and validate archiver output from listing and extracting archived subsets, as stored in ``archive_lines``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    get,
    greatest,
    length,
    lit,
    max_by,
    regexp_extract,
    split,
    substr,
    when,
)

from boxsift.functions.nulls import sum_or_zero
from boxsift.operators.ordered import OrderedGroups, running_sum
from boxsift.operators.skew import join_summary
from boxsift.sources.scratch import materialize, eager_checkpoint

# Matches a listing entry (size, packed size, name), starting at the first two numbers separated only by whitespace.
ENTRY_PATTERN = r"(?s)(?<![0-9])([0-9]++)\s++([0-9]++)\s++(.*)"
MAX_SIZE_DIGITS = 15

EXTRACTING_PREFIX = "Extracting"
ASCII_WHITESPACE = " \t\n\r\f\v"


def parse_listing_entries(lines: DataFrame) -> DataFrame:
    """Parse each listing line into ``size``, ``packed`` and ``name``, which are null for non-entry lines."""
    entry_text = regexp_extract("line_text", ENTRY_PATTERN, 0)
    listing_lines = lines.where(col("phase") == "list").select(
        "archive_name", "line_id", split(entry_text, r"\s+", 3).alias("parts")
    )
    size, packed, name = (get("parts", i) for i in range(3))
    is_entry = greatest(length(size), length(packed)).between(1, MAX_SIZE_DIGITS)
    fields = {
        "size": size.try_cast("bigint"),
        "packed": packed.try_cast("bigint"),
        "name": name,
    }
    return listing_lines.withColumns(
        {column: when(is_entry, value) for column, value in fields.items()}
    ).drop("parts")


def audit_listings(lines: DataFrame) -> DataFrame:
    """Check that each archive's member sizes sum to its last entry, the totals line.

    The ``verdict`` is ``ok``, ``mismatch``, or ``unreadable`` for a listing without entries.
    """
    entry_line_id = when(col("size").isNotNull(), col("line_id"))
    size_total = max_by("size", entry_line_id)
    packed_total = max_by("packed", entry_line_id)
    sums = (
        parse_listing_entries(lines)
        .groupBy("archive_name")
        .agg(
            greatest(count("size") - 1, lit(0)).alias("n_members"),
            coalesce(F.sum("size") - size_total, lit(0)).alias("size_sum"),
            coalesce(F.sum("packed") - packed_total, lit(0)).alias("packed_sum"),
            size_total.alias("size_total"),
            packed_total.alias("packed_total"),
        )
    )
    totals_match = (col("size_sum") == col("size_total")) & (
        col("packed_sum") == col("packed_total")
    )
    return sums.withColumn(
        "verdict",
        when(totals_match, "ok")
        .when(~totals_match, "mismatch")
        .otherwise("unreadable"),
    )


def compute_extraction_progress(lines: DataFrame, packed: bool = False) -> DataFrame:
    """Return each extracted member's ``step_bytes``, cumulative bytes per archive and overall, and archive total.

    Sizes come from the listings and are uncompressed unless ``packed`` is set. Unlisted members count as 0 bytes.
    """
    entries = materialize(parse_listing_entries(lines)).where(col("size").isNotNull())
    totals_lines = entries.groupBy("archive_name").agg(
        F.max("line_id").alias("line_id")
    )
    members = (
        entries.join(totals_lines, "line_id", "left_anti")
        .groupBy("archive_name", "name")
        .agg(max_by("packed" if packed else "size", "line_id").alias("step_bytes"))
    )
    totals = members.groupBy("archive_name").agg(
        sum_or_zero("step_bytes").alias("archive_total")
    )

    text = btrim("line_text", lit(ASCII_WHITESPACE))
    name = btrim(substr(text, lit(len(EXTRACTING_PREFIX) + 1)), lit(ASCII_WHITESPACE))
    extracted = lines.where(
        (col("phase") == "extract") & text.startswith(EXTRACTING_PREFIX)
    ).select("line_id", "archive_name", name.alias("name"))
    steps = (
        join_summary(extracted, members, ["archive_name", "name"], "left")
        .drop("name")
        .fillna(0)
    )

    cumulative_bytes = running_sum(col("step_bytes"))
    overall = (
        OrderedGroups.of(eager_checkpoint(steps), [], ["line_id"])
        .running(all_done=cumulative_bytes)
        .to_df()
    )
    per_archive = (
        OrderedGroups.of(overall, ["archive_name"], ["line_id"])
        .running(archive_done=cumulative_bytes)
        .to_df()
    )
    progress = join_summary(per_archive, totals, "archive_name", "left").fillna(0)
    return progress.select(
        "line_id",
        "archive_name",
        "step_bytes",
        "archive_done",
        "all_done",
        "archive_total",
    )
