"""HTTP clients that fetch from publishers' servers or replay recorded responses.

Failed requests never raise, so one feed cannot stop the others. Instead, each row gets a ``status``
(null if there was no response) and an ``error`` (null unless the request failed).
"""

import hashlib
import itertools
import socket
import time
import urllib.error
import urllib.request
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from http.client import HTTPException
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    current_timestamp,
    equal_null,
    format_string,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from seriesmill.cluster import get_parallelism
from seriesmill.functions.urls import strip_fragment
from seriesmill.operators.joins import prevent_broadcast
from seriesmill.operators.responses import is_success, get_latest_responses
from seriesmill.operators.snapshots import with_fingerprint
from seriesmill.sources.filesystems import connect
from seriesmill.sources.tasks import flat_map_rows

# Retryable HTTP status codes.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)

_CHUNK_SIZE_BYTES = 1 << 20
_HOST_PATTERN = r"//(?:[^/?#]*@)?([^/?#]*)"

# Reserved URL characters, plus the percent sign to avoid double encoding.
_URL_SAFE_CHARS = "%:/?[]@!$&'()*+,;="

_REQUEST_ERRORS = (OSError, HTTPException, ValueError)


@dataclass(frozen=True)
class RequestPolicy:
    """HTTP request settings. Publishers block clients whose ``user_agent`` lacks contact details.

    If ``max_concurrent_requests`` is unset, every core may have a request in flight.
    """

    user_agent: str
    max_concurrent_requests: int | None = None
    max_requests_per_host: int = 8
    timeout_seconds: float = 60.0
    attempts: int = 3
    first_pause_seconds: float = 1.0

    def __post_init__(self):
        if not self.user_agent.strip():
            raise ValueError("user_agent must identify the caller")
        limits = self.max_concurrent_requests, self.max_requests_per_host, self.attempts
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("the limits on requests and attempts must be at least 1")


class _StagingDirectory:
    """A directory where a task streams each response body to a new file."""

    def __init__(self, folder: str):
        self.folder = folder

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        file_system, path = connect(self.folder)
        file_system.create_dir(path)
        return file_system, path

    def add(
        self, chunks: Iterable[bytes], known_sha256: str | None
    ) -> tuple[int, str, str | None]:
        """Stage a body and return its size, checksum and path; discard if partial or unchanged."""
        (file_system, path), name = self._connection, uuid.uuid4().hex
        digest = hashlib.sha256()
        size = 0
        should_keep = False
        file = file_system.open_output_stream(f"{path}/{name}")
        try:
            with file:
                for chunk in chunks:
                    digest.update(chunk)
                    size += file.write(chunk)
            should_keep = digest.hexdigest() != known_sha256
        finally:
            if not should_keep:
                file_system.delete_file(f"{path}/{name}")
        return (
            size,
            digest.hexdigest(),
            f"{self.folder}/{name}" if should_keep else None,
        )


class WebClient(ABC):
    """Executes DataFrames of requests. Results are lazy: materialize them to avoid refetching."""

    def __init__(self, policy: RequestPolicy):
        self.policy = policy

    def pages(self, requests: DataFrame) -> DataFrame:
        """Fetch each ``url``, adding ``status``, ``error`` and, on success, ``html``."""
        return _with_error(self._answer_pages(self._prepared(requests, "text/html")))

    def files(self, requests: DataFrame, staging_dir: str) -> DataFrame:
        """Download each ``url`` to ``staging_dir``, adding ``status`` and ``error``.

        A successful request also gets ``size_bytes``, ``sha256`` and, if the checksum differs from
        ``stored_sha256``, the ``staged_path`` of the response body.
        """
        if "stored_sha256" not in requests.columns:
            requests = requests.withColumn("stored_sha256", lit(None).cast("string"))
        return _with_error(
            self._answer_files(
                self._prepared(requests, "*/*"), _StagingDirectory(staging_dir)
            )
        )

    @abstractmethod
    def population(self, feeds: DataFrame) -> DataFrame:
        """Return each feed's API response as an ``api_responses`` row.

        A feed with no response has either no row or one with ``error`` instead of status and body.
        """

    @abstractmethod
    def _answer_pages(self, requests: DataFrame) -> DataFrame:
        """Add ``status``, ``html`` and ``error``, excluding HTTP status errors."""

    @abstractmethod
    def _answer_files(
        self, requests: DataFrame, staging: _StagingDirectory
    ) -> DataFrame:
        """Add the columns described in ``files``; ``error`` excludes HTTP status errors."""

    def _prepared(self, requests: DataFrame, accept: str) -> DataFrame:
        """Add request headers and repartition to limit concurrency.

        Tasks send one request at a time; each host spans at most ``max_requests_per_host`` tasks.
        """
        policy = self.policy
        num_partitions = policy.max_concurrent_requests or get_parallelism(
            requests.sparkSession
        )
        host = translate(
            regexp_extract("url", _HOST_PATTERN, 1), ascii_uppercase, ascii_lowercase
        )
        salt = pmod(xxhash64("url"), lit(policy.max_requests_per_host))
        headers = create_map(
            *map(lit, ("User-Agent", policy.user_agent, "Accept", accept))
        )
        return requests.repartition(num_partitions, host, salt).withColumn(
            "headers", headers
        )


def _with_error(responses: DataFrame) -> DataFrame:
    status_error = when(
        ~is_success(col("status")), format_string("status %d", "status")
    )
    return responses.withColumn("error", coalesce("error", status_error))


class ReplayWebClient(WebClient):
    """Serves recorded responses from DataFrames, for offline replays and dry runs."""

    def __init__(
        self,
        policy: RequestPolicy,
        index_pages: DataFrame,
        remote_files: DataFrame,
        api_responses: DataFrame,
    ):
        super().__init__(policy)
        self.index_pages = index_pages
        self.remote_files = remote_files
        self.api_responses = api_responses

    def population(self, feeds: DataFrame) -> DataFrame:
        """Return the latest recorded response for each feed."""
        latest_responses = get_latest_responses(self.api_responses)
        return latest_responses.join(feeds, "feed_id", "left_semi")

    def _answer_pages(self, requests: DataFrame) -> DataFrame:
        return self._look_up(requests, self.index_pages, "html")

    def _answer_files(
        self, requests: DataFrame, staging: _StagingDirectory
    ) -> DataFrame:
        def stage_body(row: dict) -> Iterator[tuple]:
            yield (
                (None,)
                if row["content"] is None
                else staging.add([row["content"]], None)[2:]
            )

        responses = with_fingerprint(
            self._look_up(requests, self.remote_files, "content")
        )
        changed_content = when(~equal_null("sha256", "stored_sha256"), col("content"))
        responses = responses.withColumn("content", changed_content)
        return flat_map_rows(
            responses, "staged_path string", stage_body, consumed=["content"]
        )

    @staticmethod
    def _look_up(
        requests: DataFrame, recorded_df: DataFrame, body_column: str
    ) -> DataFrame:
        success_body = when(is_success(col("status")), col(body_column)).alias(
            body_column
        )
        responses = recorded_df.select(
            col("url").alias("address"), "status", success_body
        )
        return (
            requests.withColumn("address", strip_fragment(col("url")))
            .join(prevent_broadcast(responses), "address", "left")
            .drop("address")
            .withColumn("error", when(col("status").isNull(), "no answer"))
        )


class Response(NamedTuple):
    """An HTTP response whose body is streamed lazily as chunks from ``pieces``."""

    status: int
    pieces: Iterable[bytes]
    charset: str | None = None


# Sends one request, given its URL, its headers and a timeout in seconds.
Transport = Callable[[str, Mapping[str, str], float], Response]

# Consumes the response to a request and returns the output column values.
_ResponseReader = Callable[[Response, dict], tuple]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send one GET request, following redirects. Reading a truncated body raises an error."""
    request = urllib.request.Request(
        quote(url, safe=_URL_SAFE_CHARS), headers=dict(headers)
    )
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error

    def iter_chunks() -> Iterator[bytes]:
        with response:
            size = 0
            while chunk := response.read(_CHUNK_SIZE_BYTES):
                size += len(chunk)
                yield chunk
        if size < int(response.headers.get("Content-Length", 0)):
            raise ConnectionError(f"the answer broke off after {size} bytes")

    return Response(
        response.status, iter_chunks(), response.headers.get_content_charset()
    )


class LiveWebClient(WebClient):
    """Sends HTTP requests from executors, retrying transient failures with exponential backoff."""

    def __init__(self, policy: RequestPolicy, transport: Transport = http_get):
        super().__init__(policy)
        self.transport = transport

    def population(self, feeds: DataFrame) -> DataFrame:
        """Fetch each feed's ``api_url``; ``response_id`` hashes the feed ID and fetch time."""
        requests = feeds.select("feed_id", col("api_url").alias("url"))
        responses = self._send(
            self._prepared(requests, "application/json"), ["body string"], _text
        )
        now = current_timestamp()
        metadata_columns = {"response_id": xxhash64("feed_id", now), "fetched_at": now}
        return responses.select("feed_id", "status", "body", "error").withColumns(
            metadata_columns
        )

    def _answer_pages(self, requests: DataFrame) -> DataFrame:
        success_html = when(is_success(col("status")), col("html"))
        return self._send(requests, ["html string"], _text).withColumn(
            "html", success_html
        )

    def _answer_files(
        self, requests: DataFrame, staging: _StagingDirectory
    ) -> DataFrame:
        def stage_body(answer: Response, request: dict) -> tuple:
            if not is_success(answer.status):
                return None, None, None
            return staging.add(answer.pieces, request["stored_sha256"])

        columns = ["size_bytes bigint", "sha256 string", "staged_path string"]
        return self._send(requests, columns, stage_body)

    def _send(
        self, requests: DataFrame, columns: list[str], reader: _ResponseReader
    ) -> DataFrame:
        policy, transport = self.policy, self.transport

        def send_request(request: dict) -> Iterator[tuple]:
            try:
                yield None, *_get_with_retries(request, policy, transport, reader)
            except _REQUEST_ERRORS as exc:
                yield f"{type(exc).__name__}: {exc}", None, *[None] * len(columns)

        return flat_map_rows(
            requests, ", ".join(["error string", "status int", *columns]), send_request
        )


def _get_with_retries(
    request: dict, policy: RequestPolicy, transport: Transport, reader: _ResponseReader
) -> tuple:
    """Send a request with retries and return its status followed by the values from ``reader``."""
    url = (request["url"] or "").partition("#")[0]
    # Allow only HTTP(S), so a link on a page cannot make an executor read local files.
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not an HTTP URL")
    for attempt in itertools.count(1):
        is_last_attempt = attempt == policy.attempts
        try:
            response = transport(url, dict(request["headers"]), policy.timeout_seconds)
            if is_last_attempt or response.status not in TRANSIENT_STATUSES:
                return response.status, *reader(response, request)
        except (OSError, HTTPException) as exc:
            # Fail fast on DNS errors, since the resolver has already waited and retried.
            if is_last_attempt or isinstance(
                getattr(exc, "reason", exc), socket.gaierror
            ):
                raise
        time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))


def _text(answer: Response, request: dict) -> tuple[str]:
    content = b"".join(answer.pieces)
    try:
        return (content.decode(answer.charset or "utf-8", errors="replace"),)
    except LookupError:
        return (content.decode(errors="replace"),)
