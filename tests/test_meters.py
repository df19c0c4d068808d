"""Tests for progress meters, using short event sequences with hand-computed expected values."""

import math
from datetime import timedelta
from itertools import accumulate, groupby

import pytest

from boxsift.operators import meters
from boxsift.operators.throttle import (
    Throttle,
    replay_meter_lines,
    throttle_events,
    with_status_line,
)
from boxsift.sources.tables import SCHEMAS, load_table
from tests.awkward_tables import BASE_TIME, write_edge_case_tables
from tests.support import assert_same_rows, collect_sorted_rows, create_df


def create_task_events(spark, *events):
    """Create a DataFrame of one task's progress events from ``(seconds, kind, delta, total)`` tuples."""
    timestamps = [BASE_TIME + timedelta(seconds=event[0]) for event in events]
    return create_df(
        spark,
        [
            (event_id, 1, ts, *event[1:], ts)
            for event_id, (ts, event) in enumerate(zip(timestamps, events))
        ],
        SCHEMAS["progress_events"],
    )


def test_running_progress_handles_negative_delta_and_changed_total(spark):
    events = create_task_events(
        spark,
        (0, "start", None, 2.0),
        (1, "update", 2.0, None),
        (2, "update", -1.0, 4.0),
        (3, "update", 2.0, None),
    )
    assert collect_sorted_rows(
        meters.running_progress(events), "event_id", "n", "total"
    ) == [(0, 0, 2), (1, 2, 2), (2, 1, 4), (3, 3, 4)]


def test_reset_keeps_total_unless_new_total_is_given(spark):
    events = create_task_events(
        spark,
        (0, "start", 5.0, 10.0),
        (1, "reset", None, None),
        (2, "update", None, None),
        (3, "reset", None, 12.0),
        (4, "update", 10.0, None),
        (5, "close", None, None),
        (6, "update", 2.0, 99.0),
    )
    assert collect_sorted_rows(
        meters.running_progress(events), "event_id", "n", "total"
    )[2::2] == [(2, 1, 10), (4, 10, 12)]
    assert collect_sorted_rows(meters.task_outcomes(events)) == [
        (1, 10, 12, "failed", 1)
    ]


def test_rate_excludes_paused_time(spark):
    events = create_task_events(
        spark,
        (0, "start", None, None),
        (0.5, "update", None, None),
        (60, "unpause", None, None),
        (60.5, "update", None, None),
    )
    assert_same_rows(
        meters.smoothed_rate(events).select("event_id", "rate"),
        [(0, None), (1, 2), (2, 2), (3, 2)],
    )
    assert collect_sorted_rows(
        meters.active_elapsed(events), "active_s", "paused_s"
    ) == [(1, 59.5)]


def test_unit_factor_scales_counts_and_rates_but_not_durations(spark):
    events = create_task_events(
        spark, (0, "start", None, 9.0), (2, "update", 3.0, None)
    )
    assert_same_rows(
        meters.progress_stats(events, unit_factor=9),
        [(1, 27, 81, 2, 100 / 3, 13.5, 1 / 13.5, 4, 6)],
    )


@pytest.mark.parametrize(
    "throttle, thresholds",
    [
        (Throttle(min_advance=8), [8, 8, 8]),
        (Throttle(min_interval=1, smoothing=0.5), [2, 3.5, 0.5]),
        (Throttle(min_interval=0, smoothing=0.5), [4, 7, 5]),
        (Throttle(min_interval=1, smoothing=0), [8, 10, 0.5]),
        (Throttle(min_interval=1, max_interval=0, smoothing=1), [4, 5, 0.5]),
    ],
)
def test_throttle_threshold_adapts_to_rate(throttle, thresholds):
    events = [
        ("start", 0, 0.0),
        ("update", 2_000_000, 8.0),
        ("update", 4_000_000, 10.0),
        ("update", 24_000_000, 10.0),
    ]
    assert [
        state[2] for state in list(accumulate([None, *events], throttle.step))[2:]
    ] == thresholds


def test_status_line_formatting(spark):
    cases = {
        (0.0, 1000.0, 13.0, None): "  0% 0/1000 [00:13<?, ?it/s]",
        (231.0, 1000.0, 392.0, None): " 23% 231/1000 [06:32<21:44,  1.70s/it]",
        (10000.0, 1000.0, 13.0, None): "10000it [00:13, 769.23it/s]",
        (100.0, 1000.0, 12.0, 7.33): " 10% 100/1000 [00:12<02:02,  7.33it/s]",
        (2.25, None, 0.0, None): "2.25it [00:00, ?it/s]",
    }
    schema = "n double, total double, elapsed_s double, rate double, wanted string"
    readings = create_df(
        spark, [(*values, line) for values, line in cases.items()], schema
    )
    assert collect_sorted_rows(
        with_status_line(readings), "wanted", "status_line"
    ) == sorted(zip(cases.values(), cases.values()))


def test_meter_shows_smoothed_rate_on_update_and_overall_rate_on_close(spark):
    events = create_task_events(
        spark,
        (0, "start", None, 10.0),
        (0.05, "update", 1.0, None),
        (1, "update", 3.0, None),
        (5, "update", 2.0, None),
        (8, "close", None, None),
    )
    assert collect_sorted_rows(
        replay_meter_lines(events), "event_id", "status_line"
    ) == [
        (0, "  0% 0/10 [00:00<?, ?it/s]"),
        (2, " 40% 4/10 [00:01<00:01,  4.00it/s]"),
        (3, " 60% 6/10 [00:05<00:03,  1.29it/s]"),
        (4, " 60% 6/10 [00:08<00:05,  1.33s/it]"),
    ]


def compute_reference_readings(events):
    """Yield ``(event_id, n, total, elapsed_s, rate)`` for each status line of one task, computed in pure Python."""
    n = pending_delta = threshold = elapsed_us = 0
    total = avg_unit_s = None
    interval_start = prev_ts = events[0].ts
    for event in events:
        should_emit = event is events[0] or event.kind in ("start", "reset", "close")
        total = total if event.total is None else event.total
        if event.kind in ("start", "reset"):
            n = (event.delta or 0) * (event.kind == "start")
            pending_delta = 0
            elapsed_us = 0
            interval_start = event.ts
        elif event.kind == "unpause":
            interval_start = event.ts
        else:
            elapsed_us += (event.ts - prev_ts) // timedelta(microseconds=1)
        if event.kind == "update":
            delta = 1 if event.delta is None else event.delta
            gap = (event.ts - interval_start).total_seconds()
            n = n + delta
            pending_delta = pending_delta + max(delta, 0)
            if pending_delta >= threshold and gap >= 0.1:
                if pending_delta:
                    avg_unit_s = (
                        gap / pending_delta
                        if avg_unit_s is None
                        else 0.3 * gap / pending_delta + 0.7 * avg_unit_s
                    )
                threshold = (
                    pending_delta * 0.1 / gap
                    if gap >= 10
                    else 0.3 * pending_delta * (0.1 / gap) + 0.7 * threshold
                )
                should_emit = True
                pending_delta = 0
                interval_start = event.ts
        if should_emit:
            overall_rate = n / (elapsed_us / 1e6) if elapsed_us else None
            rate = (
                overall_rate
                if event.kind == "close" or avg_unit_s is None
                else 1 / avg_unit_s
            )
            yield event.event_id, n, (
                total if total and n - 0.5 < total < math.inf else None
            ), elapsed_us / 1e6, rate
        if event.kind == "close":
            return
        prev_ts = event.ts


def test_meter_lines_match_reference_implementation_on_edge_cases(
    spark, tmp_path, as_if_large
):
    write_edge_case_tables(str(tmp_path))
    events = load_table(spark, str(tmp_path), "progress_events")
    sorted_events = events.distinct().orderBy("task_id", "ts", "event_id").collect()
    expected = [
        line
        for _, group in groupby(sorted_events, lambda event: event.task_id)
        for line in compute_reference_readings(list(group))
    ]
    assert_same_rows(
        replay_meter_lines(events).select(
            "event_id", "n", "total", "elapsed_s", "rate"
        ),
        expected,
    )


def test_meter_lines_include_all_emitted_updates_and_are_independent_of_slicing(
    spark, data_dir, request
):
    events = load_table(spark, data_dir, "progress_events")
    lines = collect_sorted_rows(replay_meter_lines(events))
    assert {row.event_id for row in throttle_events(events).collect()} <= {
        line[0] for line in lines
    }
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(replay_meter_lines(events)) == lines
