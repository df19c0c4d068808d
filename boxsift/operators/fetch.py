"""Distributed URL fetching with bounded retries and a job-wide rate limit.

URLs are spread across lanes (partitions fetched in parallel) and processed in waves (batches persisted in sequence).
"""

import hashlib
import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, pmod, size, xxhash64
from pyspark.sql.types import StructType

from boxsift.functions.nulls import sum_or_zero
from boxsift.functions.python import (
    resolve_arrow_type,
    format_error,
    to_spark_type,
    to_values,
)
from boxsift.functions.urls import is_http_success
from boxsift.operators.sequences import enumerate_rows
from boxsift.operators.waves import WaveScheduler
from boxsift.session import get_num_cores
from boxsift.sources.scratch import materialize, new_scratch_folder, temporary_tables
from boxsift.sources.storage import Storage, escape_glob, qualify_path
from boxsift.sources.stores import BatchTable
from boxsift.sources.transports import (
    Connection,
    Transport,
    http_transport,
    recorded_transport,
)

# Flush buffered response bodies to Spark at this size, regardless of the row count.
BYTES_PER_BATCH = 32 << 20

# Larger bodies are streamed to a separate file instead of being stored inline.
MAX_INLINE_BYTES = 32 << 20

# Default wave duration: roughly the work lost on an interruption, and the interval between progress updates.
SECONDS_PER_WAVE = 120

# Assumed request latency, used to derive the default number of lanes needed to reach the rate limit.
SECONDS_PER_CALL = 8


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``calls`` evenly spaced requests per ``period`` seconds, including retries."""

    calls: float = 5
    period: float = 5.0

    def __post_init__(self) -> None:
        if self.calls <= 0 or self.period <= 0:
            raise ValueError(
                "A rate limit needs a positive number of calls and a positive period."
            )

    @property
    def interval(self) -> float:
        return self.period / self.calls


class Clock:
    """Wall-clock time, assumed to be synchronized across the cluster."""

    def now(self) -> float:
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        time.sleep(max(0.0, timestamp - self.now()))


class VirtualClock(Clock):
    """A clock that starts at 0 and advances without sleeping, for replaying responses and simulating schedules."""

    def __init__(self) -> None:
        self._now = 0.0

    def now(self) -> float:
        return self._now

    def wait_until(self, timestamp: float) -> None:
        self._now = max(self._now, timestamp)


class RateLimiter:
    """Enforces one lane's share of the global rate limit.

    Time is divided into slots one interval apart, and lane ``i`` of ``n`` may only use slots ``i``, ``i + n``,
    ``i + 2n`` and so on. No two requests share a slot, without any coordination between lanes, even if a task
    starts late, runs slowly or is retried after executor loss.
    """

    def __init__(self, clock: Clock, interval: float, lane: int, n_lanes: int) -> None:
        self.clock = clock
        self._interval = interval
        self._n_lanes = n_lanes
        self._next_slot = lane

    def wait(self) -> float:
        """Block until this lane's next slot and return the current time."""
        slots_behind = self.clock.now() / self._interval - self._next_slot
        slot = (
            self._next_slot
            + max(0, math.ceil(slots_behind / self._n_lanes)) * self._n_lanes
        )
        self._next_slot = slot + self._n_lanes
        self.clock.wait_until(slot * self._interval)
        return self.clock.now()


class _Response(NamedTuple):
    calls: list[tuple[float, int, str | None]]
    error_text: str | None = None
    http_status: int | None = None
    n_bytes: int | None = None
    body_md5: str | None = None
    body: bytes | None = None
    body_uri: str | None = None


RESPONSE_FIELDS = (
    "calls array<struct<start_s: double, elapsed_ms: bigint, error_text: string>>, error_text string, "
    "http_status int, n_bytes bigint, body_md5 string, body binary, body_uri string"
)

_CALL_COLUMNS = ["obstacle", "route", "lane"]


@dataclass(frozen=True)
class Fetcher:
    """Fetches URLs, making up to ``max_calls`` attempts on transport errors. HTTP responses are never retried."""

    transport: Transport = field(default_factory=http_transport)
    rate: RateLimit = RateLimit()
    max_calls: int = 3
    clock: Callable[[], Clock] = Clock
    lanes: int | None = None
    """Number of concurrent fetch tasks. Defaults to enough to reach the rate limit, capped at one per core."""
    waves: WaveScheduler | None = None
    """How often a download persists its receipts. Defaults to every two minutes' worth of requests."""
    earlier_calls: int = 0
    """Number of previous attempts per URL, used to offset the attempt numbers passed to the transport."""
    storage: Storage = field(default_factory=Storage)
    """Storage backend used to write downloaded images."""
    verify_files: bool = False
    """Whether a resumed download verifies existing images by checksum. By default only file sizes are checked."""

    @classmethod
    def recorded(cls, responses: DataFrame, **options: Any) -> "Fetcher":
        """Create a fetcher that replays ``responses``. It never sleeps, so it can use large waves and all cores."""
        n_lanes = get_num_cores(responses.sparkSession)
        fetcher = cls(
            recorded_transport(responses),
            clock=VirtualClock,
            lanes=n_lanes,
            waves=WaveScheduler(),
        )
        return replace(fetcher, **options)

    def fetch(
        self,
        df: DataFrame,
        lane_by: Column | None = None,
        not_before: float = 0.0,
        bodies_folder: str | None = None,
    ) -> DataFrame:
        """Fetch each row's ``original_url``. Every action repeats the requests, so materialize the result once.

        Adds the attempts (``calls``), their count (``n_calls``), the first attempt's ``start_s``, and either the
        response's ``http_status``, ``n_bytes``, ``body_md5`` and ``body``, or ``error_text``. A body too large to
        store inline is written to ``body_uri`` under ``bodies_folder``. Rows are partitioned into lanes by the
        integer expression ``lane_by``, and no request starts before the clock time ``not_before``.
        """
        n_lanes = self.lanes or min(
            get_num_cores(df.sparkSession),
            math.ceil(SECONDS_PER_CALL / self.rate.interval),
        )
        lane = pmod(
            xxhash64("original_url") if lane_by is None else lane_by, lit(n_lanes)
        ).cast("int")
        if "obstacle" not in df.columns:
            df = _add(df, "obstacle", self.transport.add_obstacle)
        partitioned_df = (
            _add(df, "route", self.transport.add_route)
            .withColumn("lane", lane)
            .repartitionById(n_lanes, "lane")
        )
        clock, interval = self.clock, self.rate.interval

        def create_rate_limiter(lane: int) -> RateLimiter:
            limiter = RateLimiter(clock(), interval, lane, n_lanes)
            limiter.clock.wait_until(not_before)
            return limiter

        folder = bodies_folder or new_scratch_folder(df.sparkSession, "bodies")
        response_type = resolve_arrow_type(RESPONSE_FIELDS)
        worker = _FetchWorker(
            self.transport.connect,
            create_rate_limiter,
            self.max_calls,
            self.earlier_calls,
            folder,
            response_type,
        )
        schema = StructType(
            [
                *partitioned_df.drop(*_CALL_COLUMNS).schema,
                *to_spark_type(RESPONSE_FIELDS),
            ]
        )
        responses = partitioned_df.mapInArrow(worker.call_batches, schema)
        return responses.withColumns(
            {"n_calls": size("calls"), "start_s": get("calls", 0)["start_s"]}
        )

    def in_waves(self, df: DataFrame, n_urls: int) -> Iterator[DataFrame]:
        """Split ``df`` into batches to be fetched and persisted sequentially."""
        scheduler = self.waves or WaveScheduler(
            rows=math.ceil(SECONDS_PER_WAVE / self.rate.interval)
        )
        if self.transport.add_obstacle and n_urls > scheduler.rows:
            # Unfetchable URLs need no requests, so they all go into a single wave.
            validated_df = self.transport.add_obstacle(df)
            yield validated_df.where(col("obstacle").isNotNull())
            df = validated_df.where(col("obstacle").isNull())
            n_urls = df.count()
        if n_urls:
            yield from scheduler.split(df, ["original_url"], n_urls)


def _add(
    df: DataFrame, column: str, add_column: Callable[[DataFrame], DataFrame] | None
) -> DataFrame:
    return (
        add_column(df)
        if add_column
        else df.withColumn(column, lit(None).cast("string"))
    )


@dataclass(frozen=True)
class _FetchWorker:
    """The executor-side logic of a ``Fetcher``."""

    connect: Callable[[], Connection]
    pacer_of: Callable[[int], RateLimiter]
    max_calls: int
    earlier_calls: int
    bodies_folder: str
    response_type: pa.StructType

    def call_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        limiter = None
        with closing(self.connect()) as connection:
            for batch in batches:
                limiter = limiter or self.pacer_of(batch["lane"][0].as_py())
                pending_rows, responses, n_bytes = (
                    batch.drop_columns(_CALL_COLUMNS),
                    [],
                    0,
                )
                columns = (
                    to_values(batch[name])
                    for name in ("original_url", "obstacle", "route")
                )
                for url, skip_reason, route in zip(*columns):
                    response = (
                        _Response([], skip_reason)
                        if skip_reason
                        else self._call(connection, limiter, url, route)
                    )
                    responses.append(response)
                    n_bytes += len(response.body or b"")
                    if (
                        n_bytes >= BYTES_PER_BATCH
                        or len(responses) == pending_rows.num_rows
                    ):
                        yield _append_response_columns(
                            pending_rows[: len(responses)],
                            pa.array(responses, self.response_type),
                        )
                        pending_rows, responses, n_bytes = (
                            pending_rows[len(responses) :],
                            [],
                            0,
                        )

    def _call(
        self, connection: Connection, limiter: RateLimiter, url: str, route: Any
    ) -> _Response:
        attempts = []
        for attempt_no in range(1, self.max_calls + 1):
            start_s = limiter.wait()
            response_fields = ()
            error_text = None
            try:
                status, body = connection.get(
                    url, self.earlier_calls + attempt_no, route
                )
                response_fields = status, *self._receive(
                    [body] if isinstance(body, (bytes, bytearray)) else body
                )
            except Exception as error:
                error_text = format_error(error)
            attempts.append(
                (
                    start_s,
                    max(0, round(1000 * (limiter.clock.now() - start_s))),
                    error_text,
                )
            )
            if response_fields:
                break
        return _Response(attempts, error_text, *response_fields)

    def _receive(
        self, body: Iterable[bytes]
    ) -> tuple[int, str, bytes | None, str | None]:
        """Read the body and return its size, its MD5, and either its bytes or the URI it was spilled to."""
        md5, buffered_chunks, n_bytes = hashlib.md5(usedforsecurity=False), [], 0

        def hash_and_count_chunks() -> Iterator[bytes]:
            nonlocal n_bytes
            for chunk in body:
                md5.update(chunk)
                n_bytes += len(chunk)
                yield chunk

        chunks = hash_and_count_chunks()
        for chunk in chunks:
            buffered_chunks.append(chunk)
            if n_bytes > MAX_INLINE_BYTES:
                name = uuid.uuid4().hex
                Storage().write(
                    self.bodies_folder, name, chain(buffered_chunks, chunks)
                )
                return n_bytes, md5.hexdigest(), None, f"{self.bodies_folder}/{name}"
        return n_bytes, md5.hexdigest(), b"".join(buffered_chunks), None


def _append_response_columns(
    rows: pa.RecordBatch, responses: pa.StructArray
) -> pa.RecordBatch:
    return pa.record_batch(
        rows.columns + responses.flatten(),
        names=rows.column_names + responses.type.names,
    )


def fetch_to_table(urls: DataFrame, fetcher: Fetcher, folder: str) -> DataFrame:
    """Fetch the URLs with no HTTP response in ``folder`` yet, and return the latest result for each of ``urls``.

    Results are appended after each wave, tagged with ``run_no`` and partitioned by ``accepted``.
    """
    spark = urls.sparkSession
    root = qualify_path(urls.sparkSession, folder)
    has_response = col("http_status").isNotNull()
    schema = f"{urls.schema.toDDL()}, {RESPONSE_FIELDS}, n_calls int, start_s double, run_no int, accepted boolean"

    def read_responses() -> DataFrame:
        return spark.read.schema(schema).parquet(escape_glob(root))

    is_resumed = bool(Storage().children(root))
    pending_df = urls
    run_no = 1
    if is_resumed:
        pending_df = urls.join(
            read_responses().where(has_response), "original_url", "left_anti"
        )
        run_no += read_responses().agg(F.max("run_no")).first()[0] or 0
    Storage().make_folder(root)
    with temporary_tables():
        pending_df = materialize(pending_df)
        for wave in fetcher.in_waves(pending_df, pending_df.count()):
            responses = fetcher.fetch(wave, bodies_folder=f"{root}/_bodies")
            responses = responses.withColumns(
                {"run_no": lit(run_no), "accepted": is_http_success(col("http_status"))}
            )
            responses.write.mode("append").partitionBy("accepted").parquet(root)
    latest_df = read_responses().where(has_response | (col("run_no") == run_no))
    return (
        latest_df.join(urls, "original_url", "left_semi") if is_resumed else latest_df
    )


def fetch_round_robin(urls: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Like ``Fetcher.fetch``, but assign URLs to lanes round-robin to avoid stragglers."""
    return fetcher.fetch(
        enumerate_rows(urls, ["original_url"], name="_turn"), lane_by=col("_turn")
    ).drop("_turn")


def fetch_until_done(urls: DataFrame, fetcher: Fetcher, folder: str) -> DataFrame:
    """Attempt each pending URL once per round, until all have a response or a round makes no progress.

    Responses are appended to ``<folder>/responses`` after each wave, and URLs still without a response are written
    to ``<folder>/unanswered``. A rerun fetches new and pending URLs, continuing from the last round number. Returns
    metrics for every round so far.
    """
    spark = urls.sparkSession
    responses = BatchTable(
        spark,
        f"{folder}/responses",
        f"original_url string, {RESPONSE_FIELDS}, round_no int",
    )
    completed_df = responses.read().where(col("http_status").isNotNull())
    pending_df = urls.select("original_url").join(
        completed_df, "original_url", "left_anti"
    )
    round_no = (
        responses.n_batches()
        and responses.read().agg(F.max("round_no")).first()[0]
        or 0
    )
    failed_df = responses.read_batches()
    n_pending = pending_df.count()
    prev_n_pending = math.inf
    while 0 < n_pending < prev_n_pending:
        round_fetcher = replace(fetcher, max_calls=1, earlier_calls=round_no)
        batches = []
        with temporary_tables():
            for wave in round_fetcher.in_waves(pending_df, n_pending):
                fetched_df = round_fetcher.fetch(
                    wave, bodies_folder=f"{responses.folder}/bodies"
                )
                batches.append(
                    responses.append(
                        fetched_df.withColumn("round_no", lit(round_no + 1))
                    )
                )
        failed_df = responses.read_batches(*batches).where(col("http_status").isNull())
        pending_df = failed_df.select("original_url")
        round_no = round_no + 1
        n_pending, prev_n_pending = pending_df.count(), n_pending
    BatchTable(spark, f"{folder}/unanswered").replace(
        failed_df.select("original_url", "error_text")
    )
    return (
        responses.read()
        .groupBy("round_no")
        .agg(
            count("*").alias("n_called"),
            count("http_status").alias("n_answered"),
            count_if(col("http_status").isNull()).alias("n_left"),
            sum_or_zero("n_bytes").alias("n_bytes"),
        )
    )
