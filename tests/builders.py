"""Builders for test rows. All locations, readings and keys are synthetic."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import TABLES

START = datetime(2024, 5, 1, tzinfo=UTC)

_ids = count(1)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def make_hour_entry(temp_c=20.0, **fields) -> dict:
    return {
        "time_epoch": 1714557600,
        "time": "2024-05-01 10:00",
        "temp_c": temp_c,
        **fields,
    }


def make_document(temp_c=20.0, name="Alby", **fields) -> str:
    day = {"date": "2024-05-01", "hour": [make_hour_entry(temp_c, **fields)]}
    return json.dumps({"location": {"name": name}, "forecast": {"forecastday": [day]}})


def make_object_key(city="alby", date="2024-05-01", hour="10") -> str:
    return f"historical/dt={date}/{city}_{hour}.json"


def make_put(object_key=None, body=None, **fields) -> dict:
    return {
        "put_id": next(_ids),
        "object_key": make_object_key() if object_key is None else object_key,
        "last_modified": START,
        "body": make_document() if body is None else body,
        **fields,
    }


def observation(city_id="alby", hours=10, **fields) -> dict:
    """Build an observation row ``hours`` after ``START``, using UTC as the city's local time."""
    observed_at = timestamp_at(hours=hours)
    return {
        "city_id": city_id,
        "city_name": city_id and city_id.title(),
        "timestamp_epoch": int(observed_at.timestamp()),
        "observation_time": f"{observed_at:%Y-%m-%d %H:%M}",
        "source_date": f"{observed_at:%Y-%m-%d}",
        "hour": observed_at.hour,
        "temperature_c": 20.0,
        "processing_time": observed_at + timedelta(days=1),
        **fields,
    }


def config(config_id=1, cities="Alby", **fields) -> dict:
    return {
        "config_id": config_id,
        "api_key": "made-up-key",
        "raw_bucket": "raw",
        "cities": cities,
        **fields,
    }


def make_request(
    request_id=1, payload='{"date": "2024-05-01", "hour": 10}', **fields
) -> dict:
    return {
        "request_id": request_id,
        "config_id": 1,
        "invoked_at": START,
        "payload": payload,
        **fields,
    }


def make_response(q="Alby", **fields) -> dict:
    return {
        "response_id": next(_ids),
        "request_id": 1,
        "q": q,
        "dt": "2024-05-01",
        "hour": 10,
        "received_at": START,
        "http_status": 200,
        "elapsed_ms": 100,
        "body": make_document(),
        **fields,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of table ``name``. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def append_parquet_file(directory: str, name: str, rows: list[dict]) -> None:
    """Append the rows to a directory as a new Parquet file."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), f"{directory}/{next(_ids):06d}.parquet"
    )


def write_document(root: str, object_key: str, body: str) -> None:
    """Write ``body`` to the path ``object_key`` under ``root``."""
    path = Path(root, object_key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body, encoding="utf-8")


def list_data_files(directory: str) -> set[str]:
    """Return relative Parquet file paths, skipping hidden (``.`` or ``_``) files and directories."""
    files = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {
        str(path) for path in files if not any(part[0] in "._" for part in path.parts)
    }


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1):
    """Inject a failure on the given call (1-based) of a method and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
