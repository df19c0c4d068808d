"""Transports for fetching URLs: live HTTP, a table of recorded responses, or a user-supplied function."""

import socket
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple
from urllib.request import getproxies

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, regexp_extract, struct, when

from boxsift.functions.python import make_udf
from boxsift.operators.skew import broadcast_if_small
from boxsift.session import get_num_cores
from boxsift.sources.scratch import materialize
from boxsift.sources.storage import CHUNK_BYTES

# Captures the host of an HTTP(S) URL after any userinfo: a hostname, IPv4 address or bracketed IPv6 address.
_WEB_HOST = r"(?i)\Ahttps?://(?:[^/?#]*@)?(\[[^\]]+\]|[^/?#:]+)"

# Backoff in seconds before each DNS lookup attempt.
LOOKUP_PAUSES = (0.0, 0.1, 0.4)


class FetchResponse(NamedTuple):
    status: int
    body: bytes | Iterable[bytes]
    """The full response body, or a stream of chunks."""


class Connection:
    """A per-task client for fetching URLs. Any exception from ``get`` is treated as a transport error."""

    def get(self, url: str, attempt: int, route: Any) -> FetchResponse:
        """Fetch ``url``. ``attempt`` is the 1-based attempt number for that URL in this job."""
        raise NotImplementedError

    def close(self) -> None:
        """Release the connection's resources."""


@dataclass(frozen=True)
class Transport:
    connect: Callable[[], Connection]
    """Opens a connection inside a task."""
    add_route: Callable[[DataFrame], DataFrame] | None = None
    """Adds a ``route`` column, whose value is passed to the connection with each request."""
    add_obstacle: Callable[[DataFrame], DataFrame] | None = None
    """Adds an ``obstacle`` column: the reason a request cannot be sent, or null. URLs with a non-null value
    are skipped and do not count against the rate limit."""


class HttpConnection(Connection):
    """A pooled HTTP session."""

    def __init__(self, timeout: float = 10.0, deadline: float = 120.0) -> None:
        try:
            import requests
        except ImportError as error:
            raise ImportError(
                "Calling live hosts needs the 'requests' package on every executor."
            ) from error
        self.session = requests.Session()
        self._timeout, self._deadline = timeout, deadline

    def get(self, url: str, attempt: int, route: Any) -> FetchResponse:
        response = self.session.get(url, timeout=self._timeout, stream=True)
        return FetchResponse(response.status_code, self._pieces(response))

    def stream(self, url: str) -> Iterator[bytes]:
        """Stream a large response body in chunks, raising on an HTTP error status."""
        with self.session.get(url, timeout=self._timeout, stream=True) as response:
            response.raise_for_status()
            yield from response.iter_content(CHUNK_BYTES)

    def close(self) -> None:
        self.session.close()

    def _pieces(self, response: Any) -> Iterator[bytes]:
        start_time, n_bytes = time.monotonic(), 0
        with response:
            for chunk in response.iter_content(1 << 16):
                n_bytes += len(chunk)
                if time.monotonic() - start_time > self._deadline * (
                    1 + n_bytes // CHUNK_BYTES
                ):
                    raise TimeoutError(
                        f"the body took longer than {self._deadline} s per MiB"
                    )
                yield chunk


class _RecordedConnection(Connection):
    def get(self, url: str, attempt: int, route: dict | None) -> FetchResponse:
        if route is None:
            raise ConnectionError("nothing answers at this URL")
        if attempt <= route["dropped_calls"]:
            raise ConnectionError("the connection was dropped")
        return FetchResponse(route["http_status"], route["body"])


class _FunctionConnection(Connection):
    def __init__(self, fetch: Callable[[str], tuple[int, bytes]]) -> None:
        self._call = fetch

    def get(self, url: str, attempt: int, route: Any) -> FetchResponse:
        return FetchResponse(*self._call(url))


def lookup_failure(host: str) -> str | None:
    """Return the DNS error for ``host`` after three attempts, or None. Skipped behind a proxy, which resolves names."""
    failure = None
    for delay in (
        LOOKUP_PAUSES if {"http", "https", "all"}.isdisjoint(getproxies()) else ()
    ):
        time.sleep(delay)
        try:
            socket.getaddrinfo(host.strip("[]"), None)
            return None
        except (OSError, ValueError) as error:
            failure = f"host not found: {error}"
    return failure


def add_web_obstacle(
    work: DataFrame, check_host: Callable[[str], str | None] = lookup_failure
) -> DataFrame:
    """Flag non-HTTP(S) URLs and unresolvable hosts, since manifests are untrusted. Each host is checked once."""
    with_host = work.withColumn(
        "_host", lower(regexp_extract("original_url", _WEB_HOST, 1))
    )
    hosts = (
        with_host.select("_host")
        .where(col("_host") != "")
        .distinct()
        .repartition(get_num_cores(work.sparkSession), "_host")
    )
    host_checks = hosts.withColumn(
        "obstacle", make_udf(check_host, "string", deterministic=False)("_host")
    )
    skip_reason = when(col("_host") == "", "not an http or https URL").otherwise(
        col("obstacle")
    )
    with_checks = with_host.join(
        broadcast_if_small(materialize(host_checks)), "_host", "left"
    )
    return with_checks.withColumn("obstacle", skip_reason).drop("_host")


def http_transport(timeout: float = 10.0, deadline: float = 120.0) -> Transport:
    """Create a live HTTP transport. Requests fail after ``timeout`` idle seconds or ``deadline`` seconds per MiB."""
    return Transport(
        partial(HttpConnection, timeout, deadline), add_obstacle=add_web_obstacle
    )


def recorded_transport(responses: DataFrame) -> Transport:
    """Create a transport that replays responses from a table such as ``web_responses``.

    The table is joined to the URLs, so it can be any size. The first ``dropped_calls`` requests to a URL fail,
    as does every request to a URL that is not in the table.
    """
    route = struct("dropped_calls", "http_status", "body").alias("route")

    def add_route(work: DataFrame) -> DataFrame:
        # The semi join lets a small URL list filter the responses before their bodies are shuffled.
        matched = responses.withColumnRenamed("url", "original_url").join(
            work, "original_url", "left_semi"
        )
        return work.join(matched.select("original_url", route), "original_url", "left")

    return Transport(_RecordedConnection, add_route)


def function_transport(fetch: Callable[[str], tuple[int, bytes]]) -> Transport:
    """Create a transport from a function that maps a URL to its status and body, such as an object store client."""
    return Transport(partial(_FunctionConnection, fetch))
