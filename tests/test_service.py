"""Tests for the live API client, using an in-process fake service that opens no port."""

import io
import json
from dataclasses import replace
from email.message import Message
from functools import partial
from itertools import count
from urllib.error import URLError
from urllib.parse import parse_qs, urlsplit
from urllib.request import BaseHandler
from urllib.response import addinfourl

import pytest
from pyspark.errors import PythonException

from buslake.operators.predictions import summarize_entries
from buslake.plans.ridership import fetch_workbooks
from buslake.plans.snapshots import POSITIONS, PREDICTIONS
from buslake.sources import client
from buslake.sources.client import ApiClient, HttpTransport, LoginError
from buslake.sources.service import LiveService, RecordedService, replay_requests
from buslake.streaming.ingest import capture_feeds
from tests.samples import make_api_response, make_stop
from tests.support import after_noon, make_df, collect_rows

# Dummy values for tests only.
TOKEN = "not-a-real-token"
BASE_URL = "https://transit.example/v1"


class FakeService(BaseHandler):
    """Fake API that sets a session cookie on login and returns scripted statuses per query string."""

    def __init__(
        self, statuses: dict[str, list[int | None]] | None = None, body: str = ""
    ):
        self.statuses = statuses or {}
        self.body = body
        self.calls = []

    def default_open(self, request):
        url = urlsplit(request.full_url)
        headers = Message()
        self.calls.append(f"{request.get_method()} {url.path.removeprefix('/v1/')}")
        status = 200
        body = self.body or url.query or url.path
        if url.path.endswith(client.LOGIN.path):
            headers["Set-Cookie"] = "session=open; Path=/"
            body = str(parse_qs(url.query).get("token") == [TOKEN]).lower()
        elif url.path.startswith("/files"):
            status = 200 if "03-Mar%C3%A7o" in url.path else 404
        elif request.get_header("Cookie") != "session=open":
            status = 401
        elif self.statuses.get(url.query):
            status = self.statuses[url.query].pop(0)
        if status is None:
            raise URLError(f"no route to {request.full_url}")
        response = addinfourl(
            io.BytesIO(body.encode()), headers, request.full_url, status
        )
        response.msg = "scripted"
        return response


def ask(fake_service: FakeService, endpoint, token=TOKEN) -> list:
    request = {"endpoint": endpoint.path, "search_term": None, "codigo_linha": 7}
    api_client = ApiClient(HttpTransport(BASE_URL, 1, fake_service), token, pause_s=0)
    return [
        attempt["http_status"]
        for attempt in api_client.ask([request] * endpoint.attempts)
    ]


def test_client_reauthenticates_on_each_retry_and_stops_on_success():
    fake_service = FakeService({"codigoLinha=7": [None, 200, 500]})
    assert ask(fake_service, client.PREDICTIONS) == [None, 200]
    assert fake_service.calls == ["POST Login/Autenticar", "GET Previsao/Linha"] * 2


def test_only_predictions_are_retried():
    assert (
        ask(FakeService({"codigoLinha=7": [500] * 4}), client.PREDICTIONS) == [500] * 3
    )
    assert ask(FakeService({"codigoLinha=7": [500] * 4}), client.STOPS_OF_LINE) == [500]


def test_failed_login_raises_without_leaking_token():
    with pytest.raises(LoginError) as exc_info:
        ask(FakeService(), client.POSITIONS, token="also-made-up")
    assert "made-up" not in str(exc_info.value)


def make_live_service(
    spark, fake_service: FakeService, token: str = TOKEN, seconds: int = 0
) -> LiveService:
    transport_factory = partial(HttpTransport, BASE_URL, 1, fake_service)
    return LiveService(
        spark,
        transport_factory,
        token,
        connections=2,
        pause_s=0,
        clock=lambda: after_noon(seconds),
    )


def test_live_service_requests_each_distinct_line_and_logs_every_attempt(spark):
    live_service = make_live_service(spark, FakeService({"codigoLinha=8": [503, None]}))
    lines_df = make_df(spark, "cl bigint", [(7,), (7,), (8,), (None,)])
    log_df = live_service.ask(client.PREDICTIONS, lines_df)
    assert collect_rows(
        log_df, "codigo_linha", "attempt", "http_status", "body", "run_at"
    ) == [
        (7, 1, 200, "codigoLinha=7", after_noon(0)),
        (8, 1, 503, "codigoLinha=8", after_noon(0)),
        (8, 2, None, None, after_noon(0)),
        (8, 3, 200, "codigoLinha=8", after_noon(0)),
    ]
    assert TOKEN not in f"{collect_rows(log_df)} {live_service}"


def test_live_service_requests_every_search_term_and_records_responses(spark, tmp_path):
    replace(make_live_service(spark, FakeService()), log_folder=str(tmp_path)).ask(
        client.LINE_SEARCH
    )
    recorded_service = RecordedService(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    )
    log_df = recorded_service.ask(client.LINE_SEARCH)
    assert collect_rows(log_df, "search_term", "body") == [
        (n, f"termosBusca={n}") for n in "0123456789"
    ]


def test_failed_login_fails_the_job(spark):
    with pytest.raises(PythonException, match="login failed"):
        make_live_service(spark, FakeService(), token="also-made-up").ask(
            client.POSITIONS
        )


def test_capture_polls_at_current_time_and_does_not_backfill_an_outage(
    spark, lake, tmp_path
):
    fake_service = FakeService(
        {"codigoLinha=8": [500] * 3}, json.dumps({"ps": [make_stop()]})
    )
    lines_df = make_df(spark, "row_no bigint, cl bigint", [(1, 7), (2, 8), (3, None)])
    for seconds in (0, 3600):
        live_service = make_live_service(spark, fake_service, seconds=seconds)
        capture_feeds(
            live_service, lake, f"{tmp_path}/checkpoint", lines_df, drain=True
        ).awaitTermination()
    assert collect_rows(POSITIONS.raw(lake).read(), "captured_at") == [
        (after_noon(0),),
        (after_noon(3600),),
    ]
    entries_df = summarize_entries(PREDICTIONS.raw(lake).read())
    assert collect_rows(entries_df, "entry_no", "codigo_linha") == [(1, 7), (1, 7)]


def test_failed_login_quarantines_one_poll_and_feeds_share_trigger_timestamp(
    spark, lake, tmp_path
):
    fake_service = FakeService(body=json.dumps({"ps": [make_stop()]}))
    clock_offsets = count(0, 60)
    lines_df = make_df(spark, "row_no bigint, cl bigint", [(1, 7)])
    for token in ("also-made-up", TOKEN):
        live_service = replace(
            make_live_service(spark, fake_service, token),
            clock=lambda: after_noon(next(clock_offsets)),
        )
        capture_feeds(
            live_service, lake, f"{tmp_path}/checkpoint", lines_df, drain=True
        ).awaitTermination()
    for feed in (POSITIONS, PREDICTIONS):
        assert collect_rows(feed.raw(lake).read(), "captured_at") == [(after_noon(60),)]
        rejected_rows = collect_rows(
            lake.quarantine(feed.dataset, "raw").read(), "source", "reason"
        )
        assert rejected_rows == [
            (f"{feed.file_prefix}_20241028_1200.json", "http_error")
        ]


def test_replay_makes_only_attempts_allowed_by_retry_policy(spark):
    recorded_responses = [
        make_api_response(request_id, endpoint, body, status, attempt=attempt)
        for request_id, endpoint, body, statuses in [
            (1, client.PREDICTIONS, "{}", [500, 200, 200]),
            (2, client.PREDICTIONS, "{}", [500, None, 500, 200]),
            (3, client.POSITIONS, "{}", [500, 200]),
            (4, client.LOGIN, "false", [200, 200]),
        ]
        for attempt, status in enumerate(statuses, 1)
    ]
    attempts_df = replay_requests(
        make_df(spark, "api_responses", reversed(recorded_responses))
    )
    expected = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (4, 1)]
    assert collect_rows(attempts_df, "request_id", "attempt") == expected
    assert collect_rows(attempts_df.select("body").distinct()) == [("false",), ("{}",)]


def test_workbook_download_skips_unpublished_months(spark):
    folders_df = make_df(spark, "folder string", [("zona sul",)])
    transport_factory = partial(HttpTransport, "", 1, FakeService())
    files_df = fetch_workbooks(
        folders_df, [2024], "https://transit.example/files", transport_factory
    )
    url_path = b"/files/zona%20sul/Consolidado%2003-Mar%C3%A7o-2024.xls"
    assert collect_rows(files_df, "file_name", "file_bytes") == [
        ("Consolidado 03-Março-2024.xls", url_path)
    ]
