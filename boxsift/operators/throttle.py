"""Throttle progress updates and render the status lines that a meter displays for the emitted ones."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    try_divide,
    when,
)

from boxsift.functions.formats import (
    clock_text,
    count_text,
    format_decimal,
    pad_left,
    rate_text,
)
from boxsift.functions.numbers import MICROS_PER_SECOND, to_micros, to_seconds
from boxsift.operators.meters import (
    CLOSE,
    RESET,
    STALL_SECONDS,
    START,
    UNPAUSE,
    UPDATE,
    filter_applied_events,
    credible_total,
    increment,
    is_kind,
    with_meter_readings,
)
from boxsift.operators.recurrence import Recurrence
from boxsift.operators.windows import DEFAULT_SMOOTHING, update_ema

# ``advance`` and ``gap_s`` hold the values with which an update passed the throttle, and are null for other events.
THROTTLE_STATE_SCHEMA = (
    "mark_us bigint, unreported double, threshold double, advance double, gap_s double"
)

_INPUT_COLUMNS = ("kind", "at_us", "gain")

# Rows a forecast retains from each end of a slice. A forecast that needs more is incorrect and gets discarded.
_FORECAST_ROWS = 2048


@dataclass(frozen=True)
class Throttle:
    """Emits an update once the count has increased by a threshold and ``min_interval`` seconds have elapsed.

    Both are measured from the last *emitted* update, so this cannot be expressed as a time window. The threshold is
    ``min_advance``. If that is None, it starts at 0 and adapts to the task's progress per ``min_interval``:
    gradually according to ``smoothing``, or immediately after a gap of at least ``max_interval`` seconds.
    """

    min_advance: float | None = None
    min_interval: float = 0.1
    max_interval: float = STALL_SECONDS
    smoothing: float = DEFAULT_SMOOTHING

    def step(self, state: tuple | None, event: tuple) -> tuple:
        kind, at_us, gain = event
        mark_us, unreported, threshold = (
            state[:3] if state else (at_us, 0.0, float(self.min_advance or 0))
        )
        if kind == UPDATE:
            unreported += gain
            gap_s = (at_us - mark_us) / MICROS_PER_SECOND
            if unreported >= threshold and gap_s >= self.min_interval:
                return (
                    at_us,
                    0.0,
                    self._next_threshold(threshold, unreported, gap_s),
                    unreported,
                    gap_s,
                )
        elif kind == UNPAUSE:
            mark_us = at_us
        elif kind in (START, RESET):
            mark_us, unreported = at_us, 0.0
        return mark_us, unreported, threshold, None, None

    def forecast(
        self, kind: pa.Array, at_us: pa.Array, gain: pa.Array
    ) -> Callable[[tuple | None], tuple | None]:
        """Return a function that maps a slice's initial state to its final state. Requires a fixed threshold.

        The state after an emitted update is independent of earlier events. Each update therefore points to the one
        that would be emitted next, and pointer jumping finds the last emitted update for any choice of the first.
        """
        is_update = pc.equal(kind, UPDATE)
        times_us = at_us.filter(is_update).to_numpy()
        gains = gain.filter(is_update).to_numpy()
        cum_gains = np.cumsum(gains)
        indices = np.arange(len(times_us))
        interval_us = to_micros(self.min_interval)
        next_idx = np.maximum.reduce(
            [
                np.searchsorted(cum_gains, cum_gains + self.min_advance),
                np.searchsorted(times_us, times_us + interval_us),
                indices + 1,
            ]
        )
        last_idx = np.where(next_idx < len(times_us), next_idx, indices)
        for _ in range(len(times_us).bit_length()):
            last_idx = last_idx[last_idx]
        head, tail = (
            [
                (UPDATE, *event)
                for event in zip(times_us[part].tolist(), gains[part].tolist())
            ]
            for part in (slice(_FORECAST_ROWS), slice(-_FORECAST_ROWS, None))
        )
        tail_lengths = (len(times_us) - last_idx[:_FORECAST_ROWS]).tolist()

        def predict_final_state(state: tuple | None) -> tuple | None:
            for event, tail_length in zip(head, tail_lengths):
                state = self.step(state, event)
                if state[3] is not None:
                    (_, mark_us, _), *trailing_events = tail[-tail_length:]
                    return reduce(self.step, trailing_events, (mark_us, 0.0, state[2]))[
                        :3
                    ]
            return state and state[:3]

        return predict_final_state

    def _next_threshold(self, threshold: float, advance: float, gap_s: float) -> float:
        if self.min_advance is not None:
            return threshold
        if 0 < self.max_interval <= gap_s:
            return advance * (self.min_interval or self.max_interval) / gap_s
        if self.smoothing == 0:
            return max(threshold, advance)
        interval_ratio = self.min_interval / gap_s if self.min_interval > 0 else 1.0
        return (
            self.smoothing * advance * interval_ratio + (1 - self.smoothing) * threshold
        )


def throttle_events(events: DataFrame, throttle: Throttle = Throttle()) -> DataFrame:
    """Return the emitted updates, with ``advance`` and ``gap_s`` since the previous one and the new ``threshold``."""
    forecast = None if throttle.min_advance is None else throttle.forecast
    recurrence = Recurrence(
        throttle.step,
        _INPUT_COLUMNS,
        THROTTLE_STATE_SCHEMA,
        forecast=forecast,
        handed_on=lambda state: state[:3],
    )
    states = (
        filter_applied_events(events)
        .with_columns(gain=_non_negative_increment())
        .keep(*_INPUT_COLUMNS)
        .scan("state", recurrence)
        .to_df()
    )
    return states.where(_is_kept()).select(
        "event_id", "task_id", "state.advance", "state.gap_s", "state.threshold"
    )


def with_status_line(readings: DataFrame, unit: str = "it") -> DataFrame:
    """Add ``seconds_left`` and ``status_line``, derived from ``n``, ``total``, ``elapsed_s`` and ``rate``.

    An implausible total is set to null, and a null rate falls back to the overall rate. The line is formatted as
    `` 23% 231/1000 [06:32<21:44,  1.70s/it]``, or ``10it [00:13,  1.30s/it]`` without a total.
    """
    n = col("n")
    total = col("total")
    rate = col("rate")
    percent = concat(pad_left(format_decimal(n / total * 100, "0"), 3), lit("% "))
    counts = concat(
        count_text(n), coalesce(concat(lit("/"), count_text(total)), lit(unit))
    )
    remaining = when(
        total.isNotNull(), coalesce(clock_text(col("seconds_left")), lit("?"))
    )
    times = concat_ws("<", clock_text(col("elapsed_s")), remaining)
    parts = percent, counts, " [", times, ", ", rate_text(rate, unit, si=False), "]"
    overall_rate = try_divide(n, "elapsed_s")
    return (
        readings.withColumns(
            {"total": credible_total(n, total), "rate": coalesce(rate, overall_rate)}
        )
        .withColumn("seconds_left", try_divide(total - n, rate))
        .withColumn("status_line", concat_ws("", *map(lit, parts)))
    )


def replay_meter_lines(
    events: DataFrame, throttle: Throttle = Throttle(), unit: str = "it"
) -> DataFrame:
    """Return every ``status_line`` that a meter displays: on start, reset and close, and for each emitted update.

    The rate is smoothed over the emitted updates, except on the closing line, which shows the overall rate.
    """

    def step(state: tuple | None, event: tuple) -> tuple:
        *_, advance, gap_s = throttle_state = throttle.step(state, event)
        seconds_per_item = (
            gap_s / advance if advance and gap_s and throttle.smoothing else None
        )
        return *throttle_state, update_ema(
            state and state[-1], seconds_per_item, throttle.smoothing
        )

    states = (
        with_meter_readings(filter_applied_events(events))
        .with_columns(
            gain=_non_negative_increment(),
            opens=col("gap_us").isNull() | is_kind(START, RESET),
        )
        .keep(*_INPUT_COLUMNS, "opens", "n", "stated_total", "elapsed_us")
        .scan(
            "state",
            Recurrence(
                step,
                _INPUT_COLUMNS,
                f"{THROTTLE_STATE_SCHEMA}, seconds_per_item double",
            ),
        )
    )
    displayed_df = states.to_df().where(col("opens") | _is_kept() | is_kind(CLOSE))
    smoothed_rate = when(~is_kind(CLOSE), try_divide(lit(1), "state.seconds_per_item"))
    readings = displayed_df.select(
        "event_id",
        "task_id",
        "ts",
        "kind",
        "n",
        col("stated_total").alias("total"),
        to_seconds(col("elapsed_us")).alias("elapsed_s"),
        smoothed_rate.alias("rate"),
    )
    return with_status_line(readings, unit)


def _non_negative_increment() -> Column:
    """Clamp the increment at zero: a negative one lowers the count but must not delay the next emitted update."""
    return greatest(increment(), lit(0.0))


def _is_kept() -> Column:
    return col("state.advance").isNotNull()
