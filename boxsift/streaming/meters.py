"""Streaming progress metrics: current progress, throttled updates and stall alerts.

Events must arrive in ``received_at`` order. Events received more than ``max_delay`` seconds after their ``ts`` are
dropped as late, so the watermark is the latest arrival time minus ``max_delay``. Results lag by ``max_delay`` and
are independent of micro-batch boundaries.

All state lives in Spark's state store. Stalls are detected with session windows. Progress and throttling use two
queries. The first buffers events by task and time bucket, which spreads a hot task across state values and
partitions, and emits each bucket sorted once the watermark passes it. The second maintains a small per-task state
across buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    session_window,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_millis,
    transform,
    try_divide,
    unix_micros,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from boxsift.functions.numbers import MICROS_PER_SECOND, to_micros, to_seconds
from boxsift.operators.meters import (
    CLOSE,
    RESET,
    STALL_SECONDS,
    START,
    UNPAUSE,
    credible_total,
    increment,
    is_kind,
)
from boxsift.operators.throttle import Throttle
from boxsift.operators.windows import DEFAULT_SMOOTHING, update_ema
from boxsift.sources.storage import Storage, escape_glob
from boxsift.sources.stores import KeyedTable
from boxsift.streaming.job import StreamJob

MAX_DELAY_SECONDS = 600.0
BUCKET_SECONDS = 30.0
CLOSED_STATE_TTL_SECONDS = 365 * 86_400.0

# Watermarks have millisecond precision, but gaps must be exact, so event time is scaled to represent each
# microsecond as a millisecond. The supported range is 1970 to 2200; the end-of-stream marker uses the upper bound.
_MAX_TIMESTAMP_US = 7_258_118_400_000_000

_METER_STATE_SCHEMA = "last_us bigint, n double, elapsed_us bigint, total double, average double, closed boolean"
_KEPT_UPDATE_SCHEMA = (
    "event_id bigint, task_id bigint, advance double, gap_s double, threshold double"
)


class _MeterState(NamedTuple):
    last_us: int | None = None
    n: float = 0.0
    elapsed_us: int = 0
    total: float | None = None
    average: float | None = None
    closed: bool = False


class _MeterStream(StreamJob):
    def __init__(self, spark: SparkSession, folder: str, max_delay: float) -> None:
        super().__init__(spark, folder)
        self._delay_us = to_micros(max_delay)

    def finish(self) -> None:
        if not Storage().exists(f"{self.folder}/end/time"):
            Storage().write(self.folder, "end/time", [str(_MAX_TIMESTAMP_US).encode()])

    def _on_time(self, events: DataFrame) -> DataFrame:
        return events.where(
            unix_micros("received_at") - unix_micros("ts") <= self._delay_us
        )

    def _watermarked(self, stream: DataFrame, end_passes_events: bool) -> DataFrame:
        """Drop late events and add a watermarked ``clock`` column holding the scaled event time.

        Spark uses the minimum of the arrival-time and event-time watermarks. The arrival-time watermark is normally
        lower, which prevents a sender with a fast clock from making other events late. The end-of-stream marker
        advances it, and also advances the event-time watermark if ``end_passes_events`` is set.
        """
        events = self._on_time(stream)
        clock = col("clock")
        Storage().make_folder(f"{self.folder}/end")
        end_marker = self.spark.readStream.text(escape_glob(f"{self.folder}/end"))
        end_marker = end_marker.select(
            timestamp_millis(col("value").cast("bigint")).alias("clock")
        )
        arrivals = events.select(
            _to_scaled_timestamp("received_at").alias("clock")
        ).union(end_marker)
        events = events.withColumn("clock", _to_scaled_timestamp("ts"))
        if end_passes_events:
            events = events.unionByName(end_marker, allowMissingColumns=True)
        events = events.withWatermark("clock", "0 seconds").where(
            unix_millis(clock) < _MAX_TIMESTAMP_US
        )
        watermark_only = arrivals.withWatermark(
            "clock", _to_scaled_duration(self._delay_us)
        ).where(unix_millis(clock) > _MAX_TIMESTAMP_US)
        return events.unionByName(watermark_only, allowMissingColumns=True)

    def _relayed(self, buckets: DataFrame) -> tuple[DataStreamWriter, DataFrame]:
        """Return a writer that stages ``buckets`` as Parquet and a stream that reads them back.

        Spark does not support arbitrary stateful operations after a window aggregation in the same query.
        """
        folder = f"{self.folder}/buckets"
        Storage().make_folder(folder)
        staged_buckets = self.spark.readStream.schema(buckets.schema).parquet(
            escape_glob(folder)
        )
        return (
            buckets.writeStream.format("parquet").option("path", folder),
            staged_buckets,
        )


class ProgressStream(_MeterStream):
    """Tracks each task's count, rate and remaining time. Each bucket is pre-aggregated to one row in its partition."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        smoothing: float = DEFAULT_SMOOTHING,
        max_delay: float = MAX_DELAY_SECONDS,
        bucket_seconds: float = BUCKET_SECONDS,
    ) -> None:
        super().__init__(spark, folder, max_delay)
        self._smoothing = smoothing
        self._bucket_seconds = bucket_seconds
        self._tasks = KeyedTable(
            spark,
            f"{self.folder}/tasks",
            ["task_id"],
            f"task_id bigint, {_METER_STATE_SCHEMA}",
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        smoothing = self._smoothing

        def update_state(
            key: tuple, summaries: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            reading = _apply_summaries(
                _MeterState(*state.get if state.exists else ()), summaries, smoothing
            )
            state.update(tuple(reading))
            yield pd.DataFrame({"row": [{"task_id": key[0], **reading._asdict()}]})

        staging_writer, summaries = self._relayed(
            self._summaries(self._watermarked(stream, end_passes_events=True))
        )
        readings = summaries.groupBy("task_id").applyInPandasWithState(
            update_state,
            f"row struct<task_id bigint, {_METER_STATE_SCHEMA}>",
            _METER_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        # Rows hold absolute values rather than increments, so replaying a batch is idempotent.
        return [
            staging_writer,
            readings.writeStream.outputMode("update").foreachBatch(self._store),
        ]

    def result(self) -> DataFrame:
        """Return ``n``, ``closed``, ``rate`` and ``seconds_left`` for each task.

        The rate is smoothed while a task is open and is the overall average once it closes.
        """
        return _format_readings(self._tasks.read())

    def provisional_result(self, recent_events: DataFrame) -> DataFrame:
        """Return ``result`` with ``recent_events`` applied. The output is current, but late events may change it.

        ``recent_events`` must contain all events received since the watermark and may include older ones.
        """
        tasks = self._tasks.read()
        smoothing = self._smoothing
        events = self._on_time(recent_events).join(
            tasks.select("task_id", "last_us"), "task_id", "left"
        )
        new_events = events.where(
            col("last_us").isNull() | (unix_micros("ts") > col("last_us"))
        )

        def merge_state(
            key: tuple, stored_state: pd.DataFrame, summaries: pd.DataFrame
        ) -> pd.DataFrame:
            fields = [
                None if pd.isna(value) else value
                for row in stored_state.itertuples(False)
                for value in row[1:]
            ]
            return pd.DataFrame(
                [
                    (
                        *key,
                        *_apply_summaries(_MeterState(*fields), [summaries], smoothing),
                    )
                ],
                columns=stored_state.columns,
            )

        summaries = self._summaries(
            new_events.withColumn("clock", _to_scaled_timestamp("ts"))
        ).groupBy("task_id")
        return _format_readings(
            self._tasks.read()
            .groupBy("task_id")
            .cogroup(summaries)
            .applyInPandas(merge_state, tasks.schema)
        )

    def _summaries(self, events: DataFrame) -> DataFrame:
        return _summarise_buckets(
            _bucket_events(events, self._bucket_seconds), self._smoothing
        )

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        self._tasks.upsert(readings.select("row.*"))


class ThrottleStream(_MeterStream):
    """Appends each update that passes a ``Throttle`` to a table exactly once.

    Each decision depends on all earlier updates, so one worker processes a task's buckets sequentially in each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        throttle: Throttle = Throttle(),
        max_delay: float = MAX_DELAY_SECONDS,
        bucket_seconds: float = BUCKET_SECONDS,
    ) -> None:
        super().__init__(spark, folder, max_delay)
        self._throttle, self._bucket_seconds, self._kept = (
            throttle,
            bucket_seconds,
            f"{self.folder}/kept",
        )
        Storage().make_folder(self._kept)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        throttle_step = self._throttle.step

        def apply_throttle(
            key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            closed, *throttle_state = state.get if state.exists else [False]
            buckets = sorted(
                list(map(_to_list, row.values()))
                for batch in batches
                for row in batch["bucket"]
            )
            output_rows = []
            for at_us, event_id, kind, gain in (
                event for columns in buckets for event in zip(*columns)
            ):
                if closed:
                    break
                *throttle_state, advance, gap_s = throttle_step(
                    throttle_state, (kind, at_us, gain)
                )
                closed = kind == CLOSE
                if advance is not None:
                    output_rows.append(
                        (event_id, *key, advance, gap_s, throttle_state[-1])
                    )
            state.update((closed, *throttle_state))
            if output_rows:
                yield pd.DataFrame(
                    output_rows,
                    columns=["event_id", "task_id", "advance", "gap_s", "threshold"],
                )

        gains = transform(
            "events", lambda event: greatest(event["increment"], lit(0.0))
        ).alias("gain")
        buckets = _bucket_events(
            self._watermarked(stream, end_passes_events=True), self._bucket_seconds
        )
        bucket = struct(
            *(
                col("events")[name].alias(name)
                for name in ("at_us", "event_id", "kind")
            ),
            gains,
        )
        staging_writer, staged_buckets = self._relayed(
            buckets.select("task_id", bucket.alias("bucket"))
        )
        state_schema = (
            "closed boolean, mark_us bigint, unreported double, threshold double"
        )
        updates = staged_buckets.groupBy("task_id").applyInPandasWithState(
            apply_throttle,
            _KEPT_UPDATE_SCHEMA,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return [
            staging_writer,
            updates.writeStream.format("parquet").option("path", self._kept),
        ]

    def result(self) -> DataFrame:
        return self.spark.read.schema(_KEPT_UPDATE_SCHEMA).parquet(
            escape_glob(self._kept)
        )


class StallStream(_MeterStream):
    """Appends one alert each time an open task is inactive for ``stall_seconds``, whether or not it resumes.

    A stall is the end of a session window. A close event extends its session by ``closed_ttl_seconds``, so the
    task's later events join that session and trigger no alerts. After that, the task's state is evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stall_seconds: float = STALL_SECONDS,
        max_delay: float = MAX_DELAY_SECONDS,
        closed_ttl_seconds: float = CLOSED_STATE_TTL_SECONDS,
    ) -> None:
        super().__init__(spark, folder, max_delay)
        self._stall_us = to_micros(stall_seconds)
        self._closed_us = to_micros(closed_ttl_seconds)
        self._alerts = f"{self.folder}/alerts"
        Storage().make_folder(self._alerts)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        # Spark merges an event at a session's exact end into it, but a gap of exactly the threshold must be a stall.
        gap = when(is_kind(CLOSE), _to_scaled_duration(self._closed_us)).otherwise(
            f"{1000 * self._stall_us - 1} microseconds"
        )
        sessions = (
            self._watermarked(stream, end_passes_events=False)
            .groupBy("task_id", session_window("clock", gap))
            .agg(
                F.max(struct("ts", "event_id")).alias("last"),
                bool_or(is_kind(CLOSE)).alias("closed"),
            )
        )
        alert_at = timestamp_micros(unix_micros("last.ts") + self._stall_us).alias(
            "alert_at"
        )
        alerts = sessions.where(~col("closed")).select(
            "last.event_id", "task_id", alert_at
        )
        return [alerts.writeStream.format("parquet").option("path", self._alerts)]

    def result(self) -> DataFrame:
        """Return the ``event_id`` and ``task_id`` of the last event before each stall, with its ``alert_at`` time."""
        schema = "event_id bigint, task_id bigint, alert_at timestamp"
        return self.spark.read.schema(schema).parquet(escape_glob(self._alerts))


def _to_scaled_timestamp(timestamp_col: str) -> Column:
    return timestamp_millis(unix_micros(timestamp_col))


def _to_scaled_duration(micros: int) -> str:
    return f"{micros} milliseconds"


def _to_list(values: Any) -> list:
    return values if isinstance(values, list) else values.tolist()


def _bucket_events(events: DataFrame, bucket_seconds: float) -> DataFrame:
    """Collect ``events`` into a sorted, deduplicated array per task and tumbling window."""
    event = struct(
        unix_micros("ts").alias("at_us"),
        "event_id",
        "kind",
        increment().alias("increment"),
        "delta",
        "total",
    )
    buckets = events.groupBy(
        "task_id", window("clock", _to_scaled_duration(to_micros(bucket_seconds)))
    )
    return buckets.agg(sort_array(collect_set(event)).alias("events")).drop("window")


def _summarise_buckets(buckets: DataFrame, smoothing: float) -> DataFrame:
    """Reduce each bucket, up to its first close event, to a summary that can be merged into the meter state.

    Only the gap before the bucket's first event is left to compute at merge time. The moving average is updated to
    ``decay * average + offset``, and is seeded with ``first_sample`` if there is no previous average.
    """

    def merge_event(acc: Column, event: Column) -> Column:
        gap_us = event["at_us"] - acc["last_us"]
        is_restart = event["kind"].isin(START, RESET)
        sample = when(
            (event["increment"] > 0) & (gap_us > 0),
            to_seconds(gap_us) / event["increment"],
        )
        initial_count = coalesce(when(event["kind"] == START, event["delta"]), lit(0.0))
        active_us = when(event["kind"] == UNPAUSE, 0).otherwise(gap_us)
        updated = _literal_struct(
            last_us=event["at_us"],
            restarted=acc["restarted"] | is_restart,
            n=when(is_restart, initial_count).otherwise(
                acc["n"] + coalesce(event["increment"], lit(0.0))
            ),
            elapsed_us=when(is_restart, 0).otherwise(acc["elapsed_us"] + active_us),
            total=coalesce(event["total"], acc["total"]),
            first_sample=coalesce(acc["first_sample"], sample),
            decay=when(sample.isNull(), acc["decay"]).otherwise(
                (1 - smoothing) * acc["decay"]
            ),
            offset=coalesce(
                smoothing * sample + (1 - smoothing) * acc["offset"], acc["offset"]
            ),
            closed=event["kind"] == CLOSE,
        )
        return when(acc["closed"], acc).otherwise(updated)

    first_event = col("events")[0]
    null_double = lit(None).cast("double")
    initial_acc = _literal_struct(
        last_us=first_event["at_us"],
        restarted=False,
        n=0.0,
        elapsed_us=lit(0).cast("bigint"),
        total=null_double,
        first_sample=null_double,
        decay=1.0,
        offset=0.0,
        closed=False,
    )
    first_event_fields = _literal_struct(
        first_us=first_event["at_us"],
        first_increment=first_event["increment"],
        unpauses=first_event["kind"] == UNPAUSE,
    )
    aggregated = buckets.select(
        "task_id",
        first_event_fields.alias("opening"),
        aggregate("events", initial_acc, merge_event).alias("rest"),
    )
    # Stateful functions incur per-column overhead for each task_id group, so pack the fields into one struct.
    return aggregated.select("task_id", struct("opening.*", "rest.*").alias("summary"))


def _literal_struct(**fields: Any) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _apply_summaries(
    reading: _MeterState, summaries: Iterable[pd.DataFrame], smoothing: float
) -> _MeterState:
    buckets = (bucket for pdf in summaries for bucket in pdf["summary"])
    return reduce(
        partial(_merge_bucket, smoothing),
        sorted(buckets, key=lambda bucket: bucket["first_us"]),
        reading,
    )


def _merge_bucket(smoothing: float, reading: _MeterState, bucket: dict) -> _MeterState:
    """Merge one bucket summary into the meter state."""
    if reading.closed:
        return reading
    gap_us = 0 if reading.last_us is None else bucket["first_us"] - reading.last_us
    average = reading.average
    if gap_us > 0 and (bucket["first_increment"] or 0) > 0:
        average = update_ema(
            average, gap_us / MICROS_PER_SECOND / bucket["first_increment"], smoothing
        )
    if bucket["first_sample"] is not None:
        average = (
            bucket["decay"] * (bucket["first_sample"] if average is None else average)
            + bucket["offset"]
        )
    n, elapsed_us = bucket["n"], bucket["elapsed_us"]
    if not bucket["restarted"]:
        n = reading.n + n
        elapsed_us = (
            reading.elapsed_us + (0 if bucket["unpauses"] else gap_us) + elapsed_us
        )
    total = reading.total if bucket["total"] is None else bucket["total"]
    return _MeterState(
        bucket["last_us"], n, elapsed_us, total, average, bucket["closed"]
    )


def _format_readings(readings: DataFrame) -> DataFrame:
    n = col("n")
    overall_rate = try_divide(n, to_seconds(col("elapsed_us")))
    smoothed_rate = try_divide(lit(1), "average")
    rate = when(col("closed") | col("average").isNull(), overall_rate).otherwise(
        smoothed_rate
    )
    seconds_left = try_divide(credible_total(n, col("total")) - n, rate)
    return readings.select(
        "task_id", "n", "closed", rate.alias("rate"), seconds_left.alias("seconds_left")
    )
