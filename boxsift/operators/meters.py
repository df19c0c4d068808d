"""Reconstruct progress meters from their event logs: counts, rates, remaining time, outcomes and stalls.

Events follow the ``progress_events`` schema. They are deduplicated and applied per task in ``ts`` and ``event_id``
order, up to and including the first ``close``:

- ``start`` sets the count ``n`` to ``delta`` (0 if null) and ``reset`` sets it to 0. Both reset the elapsed time.
- ``update`` adds ``delta`` (1 if null), which may be negative or fractional.
- ``unpause`` excludes the time since the previous event from the elapsed time.
- An event of any kind may set a new ``total``.

Events may be heavily skewed towards a single task; see ``OrderedGroups``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from boxsift.functions.formats import clock_text, rate_text, si_text
from boxsift.functions.nulls import sum_or_zero
from boxsift.functions.numbers import finite_or_null, to_micros, to_seconds
from boxsift.operators.ordered import (
    OrderedGroups,
    running_first,
    running_last,
    previous_non_null,
    running_count,
    running_sum,
)
from boxsift.operators.recurrence import MovingAverage
from boxsift.operators.windows import DEFAULT_SMOOTHING

START = "start"
UPDATE = "update"
RESET = "reset"
UNPAUSE = "unpause"
CLOSE = "close"

EVENT_COLUMNS = ("event_id", "task_id", "ts", "kind", "delta", "total")

STALL_SECONDS = 10.0
TRAILING_SECONDS = 66.0


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def increment() -> Column:
    """Return the amount an update adds to the count, or null for other events."""
    return when(is_kind(UPDATE), coalesce("delta", lit(1.0)))


def seconds_per_item() -> Column:
    """Return an update's seconds per item, or null unless both time and count advanced."""
    return when(
        (increment() > 0) & (col("gap_us") > 0), to_seconds(col("gap_us")) / increment()
    )


def credible_total(n: Column, total: Column) -> Column:
    """Return ``total``, or null if it is 0, non-finite, or at least 0.5 below ``n`` and therefore invalid."""
    return when((total != 0) & (total > n - 0.5), finite_or_null(total))


def build_task_timelines(events: DataFrame, *extra_columns: str) -> OrderedGroups:
    """Deduplicate and order each task's events, including those after its close.

    Adds the ``applied`` flag, the event time ``at_us``, the ``gap_us`` since the previous event (``previous_id``),
    the forward-filled ``stated_total``, and the segment number ``stretch_no``, which increments on every start or
    reset after the first event.
    """
    event_time = col("at_us")
    is_restart = is_kind(START, RESET)
    events = events.select(*EVENT_COLUMNS, *extra_columns)
    return (
        OrderedGroups.of(events, ["task_id"], ["ts", "event_id"], drop_copies=True)
        .with_columns(at_us=unix_micros("ts"))
        .running(
            n_closes=running_count(is_kind(CLOSE)),
            n_restarts=running_count(is_restart),
            began_with_restart=running_first(is_restart),
            stated_total=running_last(col("total")),
            previous_us=previous_non_null(event_time),
            previous_id=previous_non_null(col("event_id")),
        )
        .with_columns(
            applied=col("n_closes") == is_kind(CLOSE).cast("int"),
            gap_us=event_time - col("previous_us"),
            stretch_no=(col("n_restarts") - col("began_with_restart").cast("int")).cast(
                "int"
            ),
        )
    )


def filter_applied_events(events: DataFrame, *extra_columns: str) -> OrderedGroups:
    """Return the output of ``build_task_timelines`` up to and including each task's first close."""
    return build_task_timelines(events, *extra_columns).where(col("applied"))


def with_meter_readings(timelines: OrderedGroups) -> OrderedGroups:
    """Add the meter state after each event: the running count ``n``, and ``elapsed_us`` excluding pauses."""
    count_delta = coalesce(increment(), when(is_kind(START), col("delta")), lit(0.0))
    active_us = coalesce(when(~is_kind(START, RESET, UNPAUSE), col("gap_us")), lit(0))
    return timelines.running(
        "stretch_no", n=running_sum(count_delta), elapsed_us=running_sum(active_us)
    )


def last_event_struct(*columns: str | Column) -> Column:
    """Return an aggregate expression for the struct of ``columns`` at the last applied event."""
    return max_by(struct(*columns), when(col("applied"), struct("ts", "event_id")))


def running_progress(events: DataFrame) -> DataFrame:
    """Return the count ``n`` and the expected ``total`` after each event."""
    readings = with_meter_readings(filter_applied_events(events)).to_df()
    return readings.select(
        "event_id", "task_id", "n", finite_or_null(col("stated_total")).alias("total")
    )


def smoothed_rate(events: DataFrame, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """Return the moving average of ``seconds_per_item`` and its inverse ``rate`` per event, carried across resets."""
    samples = (
        filter_applied_events(events)
        .with_columns(sample=seconds_per_item())
        .keep("sample")
    )
    averages = samples.scan(
        "seconds_per_item", MovingAverage("sample", smoothing)
    ).to_df()
    rate = try_divide(lit(1), "seconds_per_item")
    return averages.select(
        "event_id", "task_id", "seconds_per_item", rate.alias("rate")
    )


def active_elapsed(events: DataFrame) -> DataFrame:
    """Return the event count, final count, and active and paused seconds per task and segment between restarts."""
    segments = (
        with_meter_readings(filter_applied_events(events))
        .to_df()
        .groupBy("task_id", "stretch_no")
    )
    return segments.agg(
        count("*").alias("n_events"),
        last_event_struct("n")["n"].alias("n"),
        to_seconds(F.max("elapsed_us")).alias("active_s"),
        to_seconds(sum_or_zero(when(is_kind(UNPAUSE), col("gap_us")))).alias(
            "paused_s"
        ),
    )


def rate_series(
    events: DataFrame, trailing_seconds: float = TRAILING_SECONDS
) -> DataFrame:
    """Return instantaneous and overall rates per update. Tasks without a total keep only the trailing window."""
    last_event = last_event_struct("at_us", "stated_total")
    readings = (
        with_meter_readings(filter_applied_events(events))
        .overall(last=last_event)
        .to_df()
    )
    is_recent = col("last.at_us") - col("at_us") <= to_micros(trailing_seconds)
    has_total = finite_or_null(col("last.stated_total")) != 0
    return readings.where(is_kind(UPDATE) & (has_total | is_recent)).select(
        "event_id",
        "task_id",
        try_divide(increment(), to_seconds(col("gap_us"))).alias("instant_rate"),
        try_divide("n", to_seconds(col("elapsed_us"))).alias("overall_rate"),
    )


def progress_stats(events: DataFrame, unit_factor: float = 1.0) -> DataFrame:
    """Return each task's count, total, percent complete, overall rate, remaining time and projected duration.

    ``unit_factor`` scales counts, totals and rates, for example from batches to samples.
    """
    latest_df = (
        with_meter_readings(filter_applied_events(events))
        .to_df()
        .groupBy("task_id")
        .agg(last_event_struct("n", "stated_total", "elapsed_us").alias("last"))
    )
    tasks = latest_df.select(
        "task_id",
        (col("last.n") * unit_factor).alias("n"),
        (credible_total(col("last.n"), col("last.stated_total")) * unit_factor).alias(
            "total"
        ),
        to_seconds(col("last.elapsed_us")).alias("elapsed_s"),
    )
    rate = try_divide("n", "elapsed_s")
    seconds_left = try_divide(col("total") - col("n"), rate)
    return tasks.withColumns(
        {
            "percent_done": try_divide(100 * col("n"), "total"),
            "rate": rate,
            "seconds_per_item": try_divide(lit(1), rate),
            "seconds_left": seconds_left,
            "projected_s": col("elapsed_s") + seconds_left,
        }
    )


def progress_report(
    events: DataFrame, unit: str = "it", divisor: int = 1000
) -> DataFrame:
    """Format ``progress_stats`` with SI prefixes and clock-style durations, using ``?`` for unknown values."""
    formatted_columns = {
        "count_text": si_text(col("n"), divisor),
        "total_text": si_text(col("total"), divisor),
        "elapsed_text": clock_text(col("elapsed_s")),
        "left_text": clock_text(col("seconds_left")),
        "rate_text": rate_text(col("rate"), unit),
    }
    return progress_stats(events).select(
        "task_id",
        *(
            coalesce(text, lit("?")).alias(name)
            for name, text in formatted_columns.items()
        )
    )


def task_outcomes(events: DataFrame) -> DataFrame:
    """Classify each task as ``running``, ``failed`` (closed before reaching its total) or ``succeeded``.

    ``n_ignored`` counts the events after the task's first close.
    """
    tasks = with_meter_readings(build_task_timelines(events)).to_df().groupBy("task_id")
    tasks = tasks.agg(
        last_event_struct("n", "stated_total", "kind").alias("last"),
        count_if(~col("applied")).alias("n_ignored"),
    )
    n = col("last.n")
    total = finite_or_null(col("last.stated_total"))
    is_incomplete = (total != 0) & (n < total)
    outcome = (
        when(col("last.kind") != CLOSE, "running")
        .when(is_incomplete, "failed")
        .otherwise("succeeded")
    )
    return tasks.select(
        "task_id", n, total.alias("total"), outcome.alias("outcome"), "n_ignored"
    )


def task_stalls(events: DataFrame, stall_seconds: float = STALL_SECONDS) -> DataFrame:
    """Summarize gaps of at least ``stall_seconds`` per task: count, duration, and the event before the longest."""
    gap = col("gap_us")
    stalls = (
        filter_applied_events(events).to_df().where(gap >= to_micros(stall_seconds))
    )
    return stalls.groupBy("task_id").agg(
        count("*").alias("n_stalls"),
        count_if(is_kind(UNPAUSE)).alias("n_pauses"),
        to_seconds(F.sum(gap)).alias("stalled_s"),
        to_seconds(F.max(gap)).alias("longest_s"),
        min_by("previous_id", struct(-gap, "previous_us")).alias("longest_after_event"),
    )


def score_smoothing_factors(
    events: DataFrame, factors: Sequence[float], stall_seconds: float = STALL_SECONDS
) -> DataFrame:
    """Score each ``smoothing`` factor by how well its moving average predicts the next update's duration.

    Predictions are out-of-sample, using only earlier updates, and stalls are excluded. Returns ``n_predictions``,
    ``mean_error`` (mean absolute error in seconds) and ``is_best`` for all factors in a single pass.
    """
    samples = (
        filter_applied_events(events)
        .with_columns(sample=seconds_per_item(), items=increment())
        .where(col("sample").isNotNull() & (col("gap_us") < to_micros(stall_seconds)))
        .keep("sample", "items", "gap_us")
        .scan("averages", MovingAverage("sample", list(factors), before=True))
    )
    scores = (
        struct(
            lit(float(factor)).alias("smoothing"),
            count("averages").alias("n_predictions"),
            avg(
                F.abs(to_seconds(col("gap_us")) - col("items") * col("averages")[i])
            ).alias("mean_error"),
        )
        for i, factor in enumerate(factors)
    )
    best_factor = array_min(
        transform(
            "scores", lambda score: array(score["mean_error"], score["smoothing"])
        )
    )[1]
    scores_df = (
        samples.to_df()
        .agg(array(*scores).alias("scores"))
        .select(best_factor.alias("best"), inline("scores"))
    )
    is_best = (col("n_predictions") > 0) & (col("smoothing") == col("best"))
    return scores_df.withColumn("is_best", is_best).drop("best")
