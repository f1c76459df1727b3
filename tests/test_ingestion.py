"""Tests for fetching and landing data. The provider, responses and API keys are fake."""

import io
import socket
import time
from functools import partial
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest

from skyledger.plans.ingestion import backfill, fetching
from skyledger.sources import http, provider
from skyledger.sources.tables import Table
from tests.builders import (
    timestamp_at,
    config,
    make_object_key,
    make_request,
    make_response,
    table,
)
from tests.compare import values


def make_provider(transport):
    return partial(provider.call_provider, transport=transport)


class TestFetch:

    def test_replayed_response_past_deadline_is_a_timeout(self, spark, folder):
        late = {"elapsed_ms": 30_001, "received_at": timestamp_at(seconds=1)}
        responses = [
            make_response(elapsed_ms=30_000),
            make_response(**late),
            make_response("Slow", **late),
        ]
        result_df = fetching.run_fetch(
            table(spark, "collector_configs", [config(cities="Alby,Slow,Mute,Alby")]),
            table(spark, "ingest_requests", [make_request()]),
            fetching.create_replay_provider(table(spark, "api_responses", responses)),
            f"{folder}/log",
        )
        assert values(
            result_df, "city_position", "outcome", "http_status", "elapsed_ms"
        ) == [
            (0, "ok", 200, 30_000),
            (1, "timeout", None, 30_001),
            (2, "no_answer", None, None),
            (3, "ok", 200, 30_000),
        ]


class FakeSocket(io.RawIOBase):
    """Socket stub that delivers (delay in seconds, data) packets using a simulated clock."""

    def __init__(self, packets: list[tuple[float, bytes]]):
        self.packets = packets
        self.now = 0.0
        self.timeout = None
        self.sent = b""

    def settimeout(self, seconds: float) -> None:
        self.timeout = seconds

    def sendall(self, data: bytes) -> None:
        self.sent += data

    def readinto(self, buffer) -> int:
        delay, data = self.packets.pop(0) if self.packets else (0, b"")
        self.now += min(delay, self.timeout)
        if delay > self.timeout:
            raise TimeoutError
        buffer[: len(data)] = data
        return len(data)

    def makefile(self, *_):
        return self

    def setsockopt(self, *_) -> None:
        pass


class TestHttpTransport:
    CALL = {
        "q": "São & Co",
        "dt": "2024-05-01",
        "hour": "7",
        "aqi": "yes",
        "key": "made-up-key",
    }
    OK = b"HTTP/1.0 200 OK\r\n"

    @pytest.fixture
    def line(self, monkeypatch) -> FakeSocket:
        fake_socket = FakeSocket([])
        monkeypatch.setattr(socket, "create_connection", lambda *_: fake_socket)
        monkeypatch.setattr(
            http, "time", SimpleNamespace(monotonic=lambda: fake_socket.now)
        )
        return fake_socket

    def get(self, url="http://provider.example/history.json"):
        return http.HttpTransport()({**self.CALL, "url": url}, 30)

    def test_query_parameters_are_url_encoded(self, line):
        line.packets += [(1, self.OK + b"\r\n"), (28, "é".encode())]
        assert self.get() == (200, "é")
        assert (
            dict(parse_qsl(urlsplit(line.sent.split()[1].decode()).query)) == self.CALL
        )

    def test_error_status_is_returned_as_a_response(self, line):
        line.packets.append((0, b"HTTP/1.0 429 Too Many Requests\r\n\r\nslow down"))
        assert self.get() == (429, "slow down")

    @pytest.mark.parametrize(
        "packets",
        [
            [(29, OK + b"\r\n{"), (29, b"}")],
            [(0, OK + b"\r\n"), *[(7, b" ")] * 9],
            [(0, OK), *[(7, b"Slow: header\r\n")] * 9],
            [
                (
                    20,
                    b"HTTP/1.0 302 Found\r\nLocation: /b\r\nContent-Length: 0\r\n\r\n",
                ),
                (20, OK),
            ],
        ],
        ids=["stall", "trickle", "headers", "redirect"],
    )
    def test_slow_request_times_out_at_deadline(self, line, packets):
        line.packets += packets
        with pytest.raises(TimeoutError):
            self.get()
        assert line.now == 30

    def test_rejects_file_urls(self):
        with pytest.raises(ValueError, match="http"):
            self.get("file:///made/up")
