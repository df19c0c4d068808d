"""Tests for rate limiting, retries and the HTTP transport. No test accesses the network."""

import io
import random
import socket
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import pytest
import requests

from boxsift.operators import fetch
from boxsift.operators.fetch import (
    Fetcher,
    RateLimiter,
    RateLimit,
    VirtualClock,
    fetch_to_table,
    fetch_until_done,
)
from boxsift.operators.waves import WaveScheduler
from boxsift.plans.downloads import download_from_live_hosts
from boxsift.sources import transports
from boxsift.sources.stores import BatchTable
from boxsift.sources.tables import SCHEMAS
from boxsift.sources.transports import (
    HttpConnection,
    Transport,
    add_web_obstacle,
    function_transport,
    lookup_failure,
)
from tests.small_collection import RecordingNetwork
from tests.support import collect_sorted_rows, create_df


def urls(spark, *values):
    return create_df(spark, [(url,) for url in values], "original_url string")


def mock_http_sessions(**limits):
    """Return a factory for HTTP connections whose mock adapter echoes the URL, with status 404 for ``.png`` URLs."""

    class EchoAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout=None, **_):
            assert timeout
            response = requests.Response()
            response.url, response.raw = request.url, io.BytesIO(request.url.encode())
            response.status_code = 404 if request.url.endswith(".png") else 200
            return response

        def close(self):
            pass

    def connect():
        connection = HttpConnection(**limits)
        for scheme in ("http://", "https://"):
            connection.session.mount(scheme, EchoAdapter())
        return connection

    return connect


def test_late_or_slow_workers_never_share_a_rate_limit_slot():
    rng, start_times = random.Random(4), []
    for worker_id in range(5):
        clock = VirtualClock()
        limiter = RateLimiter(clock, 0.5, worker_id, 5)
        for _ in range(50):
            clock.wait_until(clock.now() + rng.choice([0, 0, rng.random() * 9]))
            start_times.append(limiter.wait())
    assert (
        min(later - earlier for earlier, later in pairwise(sorted(start_times))) == 0.5
    )


def test_rate_limit_is_enforced_with_wall_clock(spark):
    fetcher = Fetcher(
        function_transport(lambda url: (200, b"")),
        RateLimit(calls=10, period=1),
        lanes=3,
    )
    start_times = sorted(
        row.start_s for row in fetcher.fetch(urls(spark, *"abcdefghijkl")).collect()
    )
    assert start_times[-1] - start_times[0] >= 1.0


def test_only_transport_errors_are_retried_and_retries_are_rate_limited(spark):
    responses = [("a", 2, 200, b"x"), ("b", 3, 200, b"x"), ("c", 0, 503, b"")]
    fetcher = Fetcher.recorded(
        create_df(spark, responses, SCHEMAS["web_responses"]), lanes=1
    )
    calls = sorted(
        fetcher.fetch(urls(spark, *"abcd")).collect(), key=lambda row: row.start_s
    )
    assert {
        row.original_url: (
            row.n_calls,
            row.http_status,
            row.n_bytes,
            bool(row.error_text),
        )
        for row in calls
    } == {
        "a": (3, 200, 1, False),
        "b": (3, None, None, True),
        "c": (1, 503, 0, False),
        "d": (3, None, None, True),
    }
    assert all(
        later.start_s - earlier.start_s == earlier.n_calls
        for earlier, later in pairwise(calls)
    )


def test_bodies_stay_aligned_with_urls_when_batches_flush_early(spark, monkeypatch):
    monkeypatch.setattr(fetch, "BYTES_PER_BATCH", 25)
    fetcher = Fetcher(
        function_transport(lambda url: (200, url.encode() * 10)),
        clock=VirtualClock,
        lanes=1,
    )
    assert collect_sorted_rows(
        fetcher.fetch(urls(spark, *"abcdefgh")), "original_url", "body"
    ) == [(url, url.encode() * 10) for url in "abcdefgh"]


def test_accepted_and_rejected_responses_are_written_to_separate_partitions(
    spark, tmp_path
):
    fetcher = RecordingNetwork(tmp_path).fetcher({"b": 599, "c": 600, "d": None})
    fetch_to_table(urls(spark, *"abcd"), fetcher, str(tmp_path / "out"))
    accepted, rejected = (
        spark.read.parquet(str(tmp_path / "out" / f"accepted={flag}"))
        for flag in ("true", "false")
    )
    assert collect_sorted_rows(accepted, "original_url", "body") == [
        ("a", b"a"),
        ("c", b"c"),
    ]
    assert collect_sorted_rows(
        rejected, "original_url", "http_status", "error_text"
    ) == [("b", 599, None), ("d", None, "ConnectionError: unplugged")]


def test_fetch_until_done_rerun_requests_only_new_and_unanswered_urls(spark, tmp_path):
    network = RecordingNetwork(tmp_path)
    job_dir = str(tmp_path / "job")
    passes = fetch_until_done(
        urls(spark, "a", "b"), network.fetcher({"b": None}), job_dir
    )
    assert collect_sorted_rows(passes) == [
        (1, 2, 1, 1, 1),
        (2, 1, 0, 1, 0),
    ] and network.take_calls() == ["a", "b", "b"]
    assert collect_sorted_rows(
        BatchTable(spark, f"{job_dir}/unanswered").read(), "original_url"
    ) == [("b",)]
    for expected_calls in (["b", "c"], []):
        passes = fetch_until_done(urls(spark, *"abc"), network.fetcher(), job_dir)
        assert (
            collect_sorted_rows(passes)[2:] == [(3, 2, 2, 0, 2)]
            and network.take_calls() == expected_calls
        )
    assert BatchTable(spark, f"{job_dir}/unanswered").read().isEmpty()


def test_fetch_to_table_resumes_from_output_written_in_waves(spark, tmp_path):
    network = RecordingNetwork(tmp_path)
    output_dir = str(tmp_path / "out")
    fetch_to_table(
        urls(spark, *"abcx"),
        network.fetcher({"b": None, "c": 404}, waves=WaveScheduler(rows=2)),
        output_dir,
    )
    network.take_calls()
    responses = fetch_to_table(urls(spark, *"abcd"), network.fetcher(), output_dir)
    assert network.take_calls() == ["b", "d"]
    assert collect_sorted_rows(responses, "original_url", "http_status") == [
        ("a", 200),
        ("b", 200),
        ("c", 404),
        ("d", 200),
    ]


def test_wave_size_stays_bounded_with_many_waves(spark):
    waves = list(WaveScheduler(rows=20).split(spark.range(2000), ["id"], 2000))
    assert len(waves) == 100 and waves[0].count() < 50


@pytest.mark.parametrize("limit", [{"calls": 0}, {"period": -1}])
def test_rate_limit_must_be_positive(limit):
    with pytest.raises(ValueError):
        RateLimit(**limit)


def test_only_http_urls_with_resolvable_hosts_are_fetchable(spark):
    valid_urls = [
        "HTTP://UP.example:8080?a",
        "https://[::1]/a",
        "https://up.example/a@b",
        "https://who@up.example",
    ]
    invalid_urls = [
        "https://down.example/up.example",
        "file:///etc/hosts",
        "ftp://up.example/a",
        "a.jpg",
        "http:///a",
    ]
    checked_df = add_web_obstacle(
        urls(spark, *valid_urls, *invalid_urls),
        lambda host: None if host in ("up.example", "[::1]") else "no",
    )
    assert collect_sorted_rows(
        checked_df.where("obstacle IS NULL"), "original_url"
    ) == [(url,) for url in valid_urls]


def test_dns_lookup_is_skipped_only_when_proxy_is_configured(monkeypatch):
    def failing_getaddrinfo(*_):
        raise socket.gaierror("unknown")

    monkeypatch.setattr(
        transports, "socket", SimpleNamespace(getaddrinfo=failing_getaddrinfo)
    )
    monkeypatch.setattr(transports, "getproxies", dict)
    assert lookup_failure("down.example") == "host not found: unknown"
    monkeypatch.setattr(
        transports, "getproxies", lambda: {"https": "http://proxy.example"}
    )
    assert lookup_failure("down.example") is None


def test_transient_dns_failure_is_retried(monkeypatch):
    failures = [socket.gaierror("try again")]

    def flaky_getaddrinfo(*_):
        if failures:
            raise failures.pop()

    monkeypatch.setattr(
        transports, "socket", SimpleNamespace(getaddrinfo=flaky_getaddrinfo)
    )
    monkeypatch.setattr(transports, "getproxies", dict)
    assert lookup_failure("up.example") is None


def test_http_request_enforces_deadline():
    url = "https://x.example/a.jpg"
    status, chunks = mock_http_sessions()().get(url, 1, None)
    assert (status, b"".join(chunks)) == (200, url.encode())
    with pytest.raises(TimeoutError):
        list(mock_http_sessions(deadline=-1)().get(url, 1, None).body)
    with pytest.raises(requests.HTTPError):
        list(mock_http_sessions()().stream("https://x.example/missing.png"))


def test_download_from_live_hosts_over_http_sessions(spark, data_root, tmp_path):
    only_first_host = partial(
        add_web_obstacle,
        check_host=lambda host: None if host.startswith("s1.") else "not found",
    )
    transport = Transport(mock_http_sessions(), add_obstacle=only_first_host)
    fetcher = Fetcher(
        transport, clock=VirtualClock, lanes=2, waves=WaveScheduler(rows=100)
    )
    outcomes = download_from_live_hosts(
        spark, str(data_root / "sf0.001"), str(tmp_path), fetcher
    ).collect()
    assert {"saved", "unreachable", "http_error"} <= {row.outcome for row in outcomes}
    assert all(
        row.n_calls
        == row.original_url.lower().startswith(("http://s1.", "https://s1."))
        for row in outcomes
    )
    saved_sizes = {
        row.file_name: row.n_bytes for row in outcomes if row.outcome == "saved"
    }
    assert {
        file.name: file.stat().st_size for file in tmp_path.glob("images/*")
    } == saved_sizes
