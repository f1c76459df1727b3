"""Weather provider API calls, made from the executors."""

import math
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.times import now_micros
from skyledger.schemas import API_RESPONSES, CALL, STRING, struct_of
from skyledger.sources.http import HttpTransport

TIMEOUT_SECONDS = 30.0
DEFAULT_THREADS = 8
# Target calls per task and maximum task count, used when no task count is specified.
CALLS_PER_TASK = 1_000
MAX_TASKS = 256

# Response log schema. ``error`` holds the exception type when a call gets no response.
LOGGED_RESPONSE = struct_of(*API_RESPONSES, error=STRING)

# Executes one planned call within a timeout and returns the HTTP status and body.
Transport = Callable[[Mapping[str, Any], float], tuple[int, str]]

# Maps distinct planned calls to one ``LOGGED_RESPONSE`` row each.
Provider = Callable[[DataFrame], DataFrame]


def _execute_call(
    transport: Transport, timeout: float, min_seconds: float, call: Mapping[str, Any]
) -> dict[str, Any]:
    """Execute one call and return a response record, even if the request fails.

    For rate limiting, sleeps until at least ``min_seconds`` have passed since the call started.
    """
    start_time = time.monotonic()
    try:
        status, body = transport(call, timeout)
        # Redact the API key, since an error page may echo the request.
        body = body.replace(call["key"], "<key>") if status >= 400 else body
        result = {"http_status": status, "body": body}
    except (OSError, HTTPException, ValueError) as exc:
        # Record only the exception type: the message may include the URL and leak the API key.
        result = {"error": type(exc).__name__}
    elapsed = time.monotonic() - start_time
    received_at = now_micros()
    if elapsed < min_seconds:
        time.sleep(min_seconds - elapsed)
    return {
        **call,
        **result,
        "elapsed_ms": int(elapsed * 1_000),
        "received_at": received_at,
    }


def call_provider(
    calls: DataFrame,
    transport: Transport = HttpTransport(),
    timeout: float = TIMEOUT_SECONDS,
    tasks: int | None = None,
    threads: int = DEFAULT_THREADS,
    calls_per_second: float = math.inf,
) -> DataFrame:
    """Return one response row per planned call, including failed calls.

    At most ``tasks * threads`` calls run concurrently. ``calls_per_second`` is a cluster-wide rate
    limit, split evenly across threads. Every evaluation of the DataFrame repeats the calls, so
    write the result before using it.
    """
    if calls_per_second <= 0:
        raise ValueError(f"calls_per_second must be above 0, not {calls_per_second}")
    tasks = tasks or min(calls.count() // CALLS_PER_TASK + 1, MAX_TASKS)
    schema = to_arrow_schema(LOGGED_RESPONSE)
    execute = partial(
        _execute_call, transport, timeout, tasks * threads / calls_per_second
    )

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(execute, batch.to_pylist())), schema
                )

    return (
        calls.repartition(tasks, *CALL)
        .mapInArrow(fetch_responses, LOGGED_RESPONSE)
        .withColumn("response_id", xxhash64(*CALL, "received_at"))
    )
