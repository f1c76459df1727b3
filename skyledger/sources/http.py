"""HTTP transport that enforces an end-to-end deadline on each call.

A socket timeout resets with every packet, so a slowly streamed response would never trigger it.
Instead, every connect and read, including headers and redirects, uses the remaining time as its
timeout.
"""

import io
import time
from collections.abc import Mapping
from functools import cached_property
from http.client import HTTPResponse
from socket import socket
from typing import Any
from urllib import request
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode, urlsplit


class _Deadline:
    def __init__(self, seconds: float):
        self._end = time.monotonic() + seconds

    def left(self) -> float:
        if (remaining := self._end - time.monotonic()) <= 0:
            raise TimeoutError("no whole answer in time")
        return remaining


class _TimedReader(io.RawIOBase):
    """Deadline-aware socket wrapper for ``HTTPResponse``, which only calls ``makefile`` on it."""

    def __init__(self, sock: socket, deadline: _Deadline):
        self._socket = sock
        self._file = sock.makefile("rb", 0)
        self._deadline = deadline

    def makefile(self, _mode: str) -> io.BufferedReader:
        return io.BufferedReader(self)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._socket.settimeout(self._deadline.left())
        return self._file.readinto(buffer)

    def close(self) -> None:
        self._file.close()
        super().close()


class _DeadlineHandler(request.HTTPSHandler, request.HTTPHandler):
    """Handler that takes a ``_Deadline`` as the timeout, which urllib propagates to redirects."""

    def do_open(self, http_class, req, **kwargs):
        def create_connection(host: str, timeout: _Deadline, **connection_kwargs):
            def create_response(sock: socket, **response_kwargs) -> HTTPResponse:
                return HTTPResponse(_TimedReader(sock, timeout), **response_kwargs)

            connection = http_class(host, timeout=timeout.left(), **connection_kwargs)
            connection.response_class = create_response
            return connection

        return super().do_open(create_connection, req, **kwargs)


class HttpTransport:
    """Fetches one city-hour from the provider. HTTP error statuses are returned, not raised."""

    @cached_property
    def _opener(self) -> request.OpenerDirector:
        return request.build_opener(_DeadlineHandler)

    def __reduce__(self):
        return type(self), ()

    def __call__(self, call: Mapping[str, Any], timeout: float) -> tuple[int, str]:
        if urlsplit(call["url"]).scheme not in ("http", "https"):
            raise ValueError("the provider's address must be an http or https URL")
        query = urlencode(
            {name: call[name] for name in ("q", "dt", "hour", "aqi", "key")}
        )
        try:
            response = self._opener.open(
                f"{call['url']}?{query}", timeout=_Deadline(timeout)
            )
        except HTTPError as exc:
            response = exc
        except URLError as exc:
            raise exc.reason if isinstance(exc.reason, OSError) else exc from None
        with response:
            return response.status, response.read().decode(errors="replace")
