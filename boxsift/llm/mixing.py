"""Mix data sources using weights that change over training.

A schedule gives a source's weight at evenly spaced points from the start to the end of training, with linear
interpolation between them. Its integral determines the source's share of the word budget, and its cumulative integral
(CDF) determines how many of those words are consumed by each point. A source's documents are put in random order and
repeated for each epoch. Inverting the CDF at a document's offset in that order gives its training position, and a
range sort by position interleaves all sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    shiftleft,
    shiftright,
    size,
    sqrt,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from boxsift.llm.columns import (
    wrap_row,
    deduplicate_by_key,
    text_or_empty,
    unwrap_row,
    word_count,
)
from boxsift.operators.sequences import enumerate_rows
from boxsift.operators.skew import broadcast_if_small, join_null_safe
from boxsift.session import get_shuffle_partitions
from boxsift.sources.scratch import materialize, stored_alone

_ROW_KEY = ("doc_id", "row_hash")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, with sources in code point order and null last."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    schedule_array = array(
        *(array(*(lit(float(weight)) for weight in schedule)) for schedule in schedules)
    )
    indexed_sources = enumerate_rows(sources, ["unnamed", "source"])
    return indexed_sources.select(
        "source",
        schedule_array[(col("pos") % len(schedules)).cast("int")].alias("schedule"),
    )


@stored_alone
def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per input row, with its ``size`` in words, total words ``taken`` and training ``positions``.

    ``schedules`` has one row per ``source``, with a ``schedule`` of non-negative weights. Sources without a schedule
    are not sampled. The total budget is ``budget`` times the corpus word count. Each source's ``target`` is capped at
    ``max_epochs`` times its ``source_size``, and the excess is redistributed by weight. Documents are sampled whole,
    at most ``max_epochs`` times. Positions range from 0 at the start of training to 1 at the end.

    A null source is treated like any other source. Texts that are null or have no words are never sampled. Duplicate
    rows count as separate documents, ids may be null, other columns are ignored, and empty input returns no rows. The
    result depends only on the rows and the seed, not on row order or partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id", _row_hash(), "source", word_count(text_or_empty()).alias("size")
        )
    )
    rows = _join_on_source(
        doc_sizes, _allocate_word_budget(doc_sizes, schedules, budget, max_epochs)
    ).withColumns(
        {
            "chance": xxhash64(lit(seed), *_ROW_KEY),
            "epochs": coalesce(floor(try_divide("target", "source_size")), lit(0)),
        }
    )
    rows = _fill_last_epoch(
        rows.withColumn("rest", col("target") - col("epochs") * col("source_size"))
    )

    def compute_position(_: Column, epoch: Column) -> Column:
        offset = when(epoch < col("epochs"), col("offset")).otherwise(
            col("last_offset")
        )
        quantile = (epoch * col("source_size") + offset + col("size") / 2) / col(
            "target"
        )
        return inverse_schedule_cdf(col("schedule"), col("integral"), quantile)

    n_copies = when(
        col("size") > 0, col("epochs") + col("last_offset").isNotNull().cast("int")
    ).otherwise(0)
    return rows.select(
        *_ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        (n_copies * col("size")).alias("taken"),
        transform(array_repeat(lit(0), n_copies.cast("int")), compute_position).alias(
            "positions"
        ),
    )


def sort_in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents unchanged, repeated as planned by ``plan_mix`` and range-sorted by position.

    Rows with the same id, source and text are interchangeable. These duplicates are identified from the plan, which
    avoids shuffling text to find them.
    """
    duplicate_keys = materialize(
        plan.groupBy(*_ROW_KEY).count().where(col("count") > 1)
    )
    unique_docs = deduplicate_by_key(
        wrap_row(docs, "doc_id", _row_hash()), _ROW_KEY, duplicate_keys
    )
    positions = materialize(
        plan.select(*_ROW_KEY, explode("positions").alias("position"))
    )
    positioned_docs = join_null_safe(
        unique_docs, broadcast_if_small(positions), _ROW_KEY, "inner"
    )
    return unwrap_row(positioned_docs.orderBy("position", *_ROW_KEY))


def cumulative_integral(schedule: Column) -> Column:
    """Return the cumulative trapezoidal integral at each point of a schedule, assuming unit spacing."""

    def integrate_up_to(weight: Column, index: Column) -> Column:
        return aggregate(
            F.slice(schedule, 1, index + 1),
            -(schedule[0] + weight) / 2,
            lambda acc, x: acc + x,
        )

    return transform(schedule, integrate_up_to)


def inverse_schedule_cdf(
    schedule: Column, integral: Column, quantile: Column
) -> Column:
    """Return the position, from 0 to 1, at which the CDF of ``schedule`` reaches ``quantile``, which must be positive."""
    target_area = least(quantile, lit(1.0)) * element_at(integral, -1)
    segment = size(F.filter(integral, lambda area: area < target_area)) - 1
    residual = target_area - integral[segment]
    weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    # Solve weight * x + slope * x^2 / 2 = residual, using the form of the quadratic formula that allows a zero slope.
    x = (
        2
        * residual
        / (weight + sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0))))
    )
    return (segment + least(x, lit(1.0))) / (size(schedule) - 1)


def _allocate_word_budget(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until it is met, capping each source."""
    raw_schedule = col("schedule").cast("array<double>")
    padded_schedule = when(
        size(raw_schedule) == 1, concat(raw_schedule, raw_schedule)
    ).otherwise(raw_schedule)
    source_weights = (
        schedules.select("source", padded_schedule.alias("schedule"))
        .withColumn("integral", cumulative_integral(col("schedule")))
        .withColumn(
            "weight", try_element_at("integral", lit(-1)) / (size("schedule") - 1)
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    word_cap = (col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight, min_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap)),
            # Decimal sums are order-independent, which keeps reruns bit-for-bit reproducible.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
            F.min(array_min("schedule")),
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("A schedule has a negative weight.")
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, word_cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _fill_last_epoch(rows: DataFrame) -> DataFrame:
    """Add each document's ``offset`` in a full epoch, and ``last_offset`` if it is in the final, partial epoch.

    The partial epoch takes the longest prefix of the random order that fits in ``rest``. The remaining gap, less than
    one document, is filled with the shortest unselected documents while each brings the source closer to its target.
    """
    bucket_bits = (4 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    bucket = shiftright("chance", 64 - bucket_bits)
    with_offsets = materialize(_with_cumulative_words(rows, bucket, "offset"))
    fits_budget = col("offset") + col("size") <= col("rest")
    prefix_sizes = materialize(
        with_offsets.groupBy("source").agg(
            F.sum(when(fits_budget, col("size")).otherwise(0)).alias("filled")
        )
    )

    size_bucket = shiftleft(floor(4 * log1p("size")), bucket_bits) + bucket
    remaining = _join_on_source(
        _with_cumulative_words(
            with_offsets.where(~fits_budget), size_bucket, "last_offset"
        ),
        prefix_sizes,
    )
    offset = col("filled") + col("last_offset")
    remaining = remaining.withColumn(
        "last_offset", when(offset + col("size") / 2 < col("rest"), offset)
    )
    return (
        with_offsets.where(fits_budget)
        .withColumn("last_offset", col("offset"))
        .unionByName(remaining.drop("filled"))
    )


def _with_cumulative_words(
    rows: DataFrame, bucket: Column, output_col: str
) -> DataFrame:
    """Add the number of words preceding each row within its source, ordered by ``bucket`` and then by ``chance``.

    Prefix sums run within buckets and over the bucket totals, so a skewed source is still spread across all tasks.
    """

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("size")

    rows = rows.withColumn("lot", bucket)
    buckets = rows.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    buckets = materialize(
        buckets.select(
            "source",
            "lot",
            exclusive_prefix_sum(Window.partitionBy("source").orderBy("lot")).alias(
                output_col
            ),
        )
    )
    offset_in_bucket = exclusive_prefix_sum(
        Window.partitionBy("source", "lot").orderBy("chance", *_ROW_KEY)
    )
    joined = join_null_safe(
        rows, broadcast_if_small(buckets), ["source", "lot"], "inner"
    )
    return joined.withColumn(output_col, col(output_col) + offset_in_bucket).drop("lot")


def _join_on_source(rows: DataFrame, source_stats: DataFrame) -> DataFrame:
    return join_null_safe(rows, broadcast_if_small(source_stats), ["source"], "inner")


def _row_hash() -> Column:
    return xxhash64(col("source").isNull(), "source", "text").alias("row_hash")
