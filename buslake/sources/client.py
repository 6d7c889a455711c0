"""Per-task client for the transit API, handling authentication, requests and retries."""

import time
from collections.abc import Iterable, Iterator, Mapping
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import BaseHandler, HTTPCookieProcessor, build_opener


class Endpoint(NamedTuple):
    """An API path with its search terms, maximum attempts and login requirement."""

    path: str
    search_terms: str = ""
    attempts: int = 1
    needs_login: bool = True


# API paths and query parameter names. Lines and stops can only be listed through the search endpoints.
LOGIN = Endpoint("Login/Autenticar", needs_login=False)
LINE_SEARCH = Endpoint("Linha/Buscar", search_terms="0123456789")
STOP_SEARCH = Endpoint("Parada/Buscar", search_terms="abcdefghijklmnopqrstuvwxyz")
STOPS_OF_LINE = Endpoint("Parada/BuscarParadasPorLinha")
POSITIONS = Endpoint("Posicao")
PREDICTIONS = Endpoint("Previsao/Linha", attempts=3)
TODOS = Endpoint("todos", needs_login=False)
ENDPOINTS = {
    endpoint.path: endpoint
    for endpoint in (
        LOGIN,
        LINE_SEARCH,
        STOP_SEARCH,
        STOPS_OF_LINE,
        POSITIONS,
        PREDICTIONS,
        TODOS,
    )
}
QUERY_PARAM_NAMES = {"search_term": "termosBusca", "codigo_linha": "codigoLinha"}


class HttpResponse(NamedTuple):
    """An HTTP response. `status` is None if the connection failed."""

    status: int | None
    content: bytes | None


class LoginError(RuntimeError):
    """Raised when authentication with the API token fails."""


class Transport(Protocol):
    """Interface for sending the requests of a single task."""

    def send(self, method: str, path: str, query: Mapping[str, object]) -> HttpResponse:
        """Send one request. Failures are returned as responses, never raised."""


class HttpTransport:
    """HTTP transport that uses a cookie jar to keep the login session across requests."""

    def __init__(
        self, base_url: str = "", timeout_s: float = 60, *handlers: BaseHandler
    ):
        self._prefix = f"{base_url.rstrip('/')}/" if base_url else ""
        self._timeout_s = timeout_s
        self._opener = build_opener(HTTPCookieProcessor(), *handlers)

    def send(self, method: str, path: str, query: Mapping[str, object]) -> HttpResponse:
        """Send one request. Exception messages are discarded because they may contain the token."""
        url = quote(self._prefix + path, safe="%/:") + (
            f"?{urlencode(query)}" if query else ""
        )
        payload = b"" if method == "POST" else None
        try:
            try:
                response = self._opener.open(url, payload, self._timeout_s)
            except HTTPError as http_error:
                response = http_error
            with response:
                return HttpResponse(response.status, response.read())
        except (OSError, HTTPException):
            return HttpResponse(None, None)


def is_successful(path: str, response: HttpResponse) -> bool:
    """Return whether the response has status 200 and, for a login, a body of `true`."""
    return response.status == 200 and (
        path != LOGIN.path or response.content == b"true"
    )


class ApiClient:
    """API client that manages the login session of a single task."""

    def __init__(self, transport: Transport, token: str | None, pause_s: float = 5):
        self._transport = transport
        self._token = token
        self._pause_s = pause_s
        self._logged_in = False

    def _log_in(self) -> None:
        response = self._transport.send(
            "POST", LOGIN.path, {"token": self._token or ""}
        )
        if not is_successful(LOGIN.path, response):
            raise LoginError(f"login failed with HTTP status {response.status}")
        self._logged_in = True

    def ask(self, attempts: Iterable[dict]) -> Iterator[dict]:
        """Send a request until it succeeds or attempts run out, yielding each attempt with its response.

        Every retry re-authenticates, because an expired session is the usual cause of a failure.
        """
        response = None
        for attempt in attempts:
            path = attempt["endpoint"]
            if response and response.status is None:
                time.sleep(self._pause_s)
            if ENDPOINTS.get(path, Endpoint(path)).needs_login and (
                response or not self._logged_in
            ):
                self._log_in()
            query = {
                name: attempt[key]
                for key, name in QUERY_PARAM_NAMES.items()
                if attempt[key] is not None
            }
            response = self._transport.send("GET", path, query)
            body = (
                None
                if response.content is None
                else response.content.decode(errors="replace")
            )
            yield {**attempt, "http_status": response.status, "body": body}
            if is_successful(path, response):
                return
