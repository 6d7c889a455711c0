"""Live and recorded DataFrame sources for the transit API.

Both return an *attempt log* with the `api_responses` schema: one row per request attempt,
including failures. Jobs read only that log, so a recording can replace the live API.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from http import HTTPStatus
from itertools import chain, groupby
from operator import itemgetter
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.session import materialize
from buslake.sources.client import (
    ENDPOINTS,
    LOGIN,
    ApiClient,
    Endpoint,
    LoginError,
    HttpResponse,
    Transport,
)
from buslake.sources.row_tasks import map_rows
from buslake.sources.tables import SCHEMAS

_RESPONSES_PER_BATCH = 64
_KEYS_PER_BATCH = 10_000


class Service(Protocol):
    """Interface through which jobs query the transit API."""

    def ask(self, endpoint: Endpoint, lines: DataFrame | None = None) -> DataFrame:
        """Return the attempt log for one request per `cl` in `lines`, or else per search term."""


def _distinct_line_codes(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("cl").alias("codigo_linha")).dropna().distinct()


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class LiveService:
    """Call the live API from the executors, using at most `connections` concurrent sessions.

    `connect` is a per-task transport factory, such as `partial(HttpTransport, base_url)`. The
    token is serialized with the tasks and never persisted. Attempt logs are written under
    `log_folder`, where `RecordedService` can replay them, or to the shared folder if it is unset.
    """

    spark: SparkSession
    connect: Callable[[], Transport]
    token: str | None = field(default=None, repr=False)
    log_folder: str | None = None
    connections: int = 8
    pause_s: float = 5
    clock: Callable[[], datetime] = _now
    records_refusals: bool = False

    def for_one_poll(self) -> "LiveService":
        """Return a copy with a frozen clock that records login failures instead of raising.

        Requests blocked by a failed login are logged as HTTP 401, so only that poll is lost.
        """
        now = self.clock()
        return replace(self, clock=lambda: now, records_refusals=True)

    def ask(self, endpoint: Endpoint, lines: DataFrame | None = None) -> DataFrame:
        """Send the requests and materialize the responses so later actions do not resend them."""
        connect = self.connect
        token = self.token
        pause_s = self.pause_s
        run_at = self.clock()
        record_login_failures = self.records_refusals

        def send_requests(requests: Iterator[dict]) -> Iterator[dict]:
            client = ApiClient(connect(), token, pause_s)
            try:
                for request in requests:
                    attempt_numbers = range(1, endpoint.attempts + 1)
                    yield from client.ask(
                        {**request, "attempt": n} for n in attempt_numbers
                    )
            except LoginError:
                if not record_login_failures:
                    raise
                login_failure = {
                    "attempt": 1,
                    "http_status": HTTPStatus.UNAUTHORIZED.value,
                }
                yield from (
                    pending | login_failure for pending in chain([request], requests)
                )

        requests_df = self._requests(endpoint, lines, run_at).repartition(
            self.connections
        )
        responses_df = map_rows(
            requests_df, send_requests, SCHEMAS["api_responses"], _RESPONSES_PER_BATCH
        )
        log_name = f"{endpoint.path}/{run_at:%Y/%m/%d/%H%M%S}-{uuid.uuid4().hex[:8]}"
        return materialize(
            responses_df, self.log_folder and f"{self.log_folder}/{log_name}"
        )

    def _requests(
        self, endpoint: Endpoint, lines: DataFrame | None, run_at: datetime
    ) -> DataFrame:
        null_line_df = self.spark.sql("SELECT CAST(NULL AS BIGINT) AS codigo_linha")
        search_terms = F.lit(list(endpoint.search_terms)).cast("array<string>")
        requests_df = (
            null_line_df if lines is None else _distinct_line_codes(lines)
        ).select(
            F.lit(run_at).alias("run_at"),
            F.lit(endpoint.path).alias("endpoint"),
            F.explode_outer(search_terms).alias("search_term"),
            "codigo_linha",
        )
        return requests_df.withColumn("request_id", F.xxhash64(*requests_df.columns))


def _is_within_retry_limit() -> Column:
    max_attempts = F.lit(1)
    for endpoint in ENDPOINTS.values():
        if endpoint.attempts > 1:
            max_attempts = F.when(
                F.col("endpoint") == endpoint.path, endpoint.attempts
            ).otherwise(max_attempts)
    return F.col("attempt").between(1, max_attempts)


@dataclass(frozen=True)
class RecordedService:
    """Replay a recorded attempt log in full, including every sweep and poll it contains.

    Attempts beyond an endpoint's retry limit are dropped, as the live client would not make them.
    Replay is a filtered scan, so it can backfill years of polls without leaving the JVM.
    """

    responses: DataFrame

    def ask(self, endpoint: Endpoint, lines: DataFrame | None = None) -> DataFrame:
        """Return the endpoint's recorded attempts, filtered to `lines` if given."""
        responses_df = self.responses.filter(
            (F.col("endpoint") == endpoint.path)
            & F.col("attempt").between(1, endpoint.attempts)
        )
        if lines is None:
            return responses_df
        return responses_df.join(
            _distinct_line_codes(lines), "codigo_linha", "left_semi"
        )


class _ReplayTransport:
    """Stub transport that accepts any login and otherwise returns queued responses in order."""

    def __init__(self) -> None:
        self.replies: list[HttpResponse] = []

    def send(self, method: str, path: str, query: Mapping[str, object]) -> HttpResponse:
        return HttpResponse(200, b"true") if method == "POST" else self.replies.pop(0)


def replay_requests(responses_df: DataFrame, token: str | None = None) -> DataFrame:
    """Replay every recorded request through the live client and materialize the attempts it makes.

    The client receives only status codes and login response bodies. All other bodies stay in the
    JVM. First attempts are always made, so their bodies are not shuffled either.
    """

    def replay_partition(recorded_attempts: Iterator[dict]) -> Iterator[dict]:
        transport = _ReplayTransport()
        client = ApiClient(transport, token, pause_s=0)
        for _, rows in groupby(recorded_attempts, itemgetter("request_id")):
            attempts = list(rows)
            transport.replies = [
                HttpResponse(row["http_status"], row["body"]) for row in attempts
            ]
            yield from client.ask(attempts)

    allowed_df = responses_df.filter(_is_within_retry_limit())
    login_body = F.when(F.col("endpoint") == LOGIN.path, F.col("body").cast("binary"))
    requests_df = allowed_df.withColumn("body", login_body).repartition("request_id")
    sorted_df = requests_df.sortWithinPartitions("request_id", "attempt")
    replayed_df = map_rows(
        sorted_df, replay_partition, "request_id bigint, attempt int", _KEYS_PER_BATCH
    )
    retries_df = allowed_df.filter("attempt > 1").join(
        materialize(replayed_df), replayed_df.columns, "left_semi"
    )
    return materialize(allowed_df.filter("attempt = 1").unionByName(retries_df))
