"""Tests for streaming jobs with interrupted runs, late data and duplicate rows.

The malformed documents are synthetic test data.
"""

import os
from pathlib import Path

import pytest

from skyledger.plans.transform.store import ProcessedStore
from skyledger.sources.datasets import stream_table
from skyledger.sources.journal import Journal
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.tables import Table
from skyledger.streaming.base import deduplicate_stream
from skyledger.streaming.monitoring import FetchHealth, Outages, RequestCompletion
from skyledger.streaming.transform import StreamingTransform
from skyledger.streaming.weather import LatestConditions, TemperatureTrends
from tests.builders import (
    timestamp_at,
    list_data_files,
    make_document,
    write_document,
    append_parquet_file,
    make_object_key,
    observation,
    make_put,
    make_request,
    make_response,
    stopped_at,
)
from tests.compare import values

OLD_TIMESTAMP = timestamp_at().timestamp()


@pytest.fixture
def arrive(spark, folder):
    """Provide a helper that appends rows to a table's input directory and returns its stream."""

    def append_and_stream(table_name: str, *rows: dict):
        append_parquet_file(f"{folder}/inbox/{table_name}", table_name, list(rows))
        return stream_table(spark, f"{folder}/inbox/{table_name}", table_name)

    return append_and_stream


def test_slot_is_written_once_from_first_valid_put(spark, folder, arrive):
    store = ProcessedStore(spark, f"{folder}/store")
    job = StreamingTransform(store)
    with stopped_at(Table, "append", call=2):
        job.run(
            arrive(
                "landing_objects",
                make_put(make_object_key("a"), make_document(1.0)),
                make_put(make_object_key("b"), "{"),
            )
        )
    puts_stream = arrive(
        "landing_objects",
        make_put(make_object_key("a"), make_document(2.0)),
        make_put(make_object_key("b"), make_document(3.0)),
    )
    job.run(puts_stream)
    assert values(store.observations(), "city_id", "temperature_c") == [
        ("a", 1.0),
        ("b", 3.0),
    ]
    assert values(store.quarantine.read(), "object_key") == [make_object_key("b")]

    files_before = list_data_files(store.location)
    job.run(puts_stream)
    assert list_data_files(store.location) == files_before


def test_backfill_does_not_overwrite_newer_conditions(spark, folder, arrive):
    job = LatestConditions(spark, folder)
    with stopped_at(Journal, "finish"):
        job.run(
            arrive(
                "api_responses", make_response(body=make_document(1.0, time_epoch=200))
            )
        )
    backfill = make_response(
        "ALBY",
        body=make_document(2.0, time_epoch=100),
        received_at=timestamp_at(days=1),
    )
    error_response = make_response(
        body=make_document(3.0, time_epoch=300), http_status=400
    )
    restarted_job = LatestConditions(spark, folder, buckets=1_001)
    restarted_job.run(
        arrive("api_responses", backfill, error_response, make_response("New Town"))
    )
    assert values(job.read(), "city_id", "temperature_c") == [
        ("alby", 1.0),
        ("new_town", 20.0),
    ]


def test_night_only_date_evicts_oldest_date_from_trends(spark, folder, arrive):
    job = TemperatureTrends(spark, folder)
    with stopped_at(Journal, "finish"):
        job.run(
            arrive(
                "observations", *(observation(hours=24 * day + 10) for day in range(7))
            )
        )
    job.run(
        arrive(
            "observations",
            observation(hours=24 * 7),
            observation(),
            observation(hours=35),
        )
    )
    expected = [("2024-05-02", 2), *((f"2024-05-0{day}", 1) for day in range(3, 8))]
    assert values(job.read(), "source_date", "readings_count") == expected


@pytest.mark.parametrize("stop", [(Journal, "begin"), (Journal, "finish")])
def test_response_is_counted_once_per_sliding_window(spark, folder, arrive, stop):
    job = FetchHealth(spark, folder)
    ok_response = make_response()
    with stopped_at(*stop):
        job.run(arrive("api_responses", ok_response))
    job.run(arrive("api_responses", ok_response, make_response(http_status=None)))
    expected = [(timestamp_at(minutes=start), 2, 1) for start in (-45, -30, -15, 0)]
    assert values(job.read(), "window_start", "calls", "timeouts") == expected


def test_duplicates_are_dropped_before_state_store(spark, folder, arrive):
    responses_stream = arrive(
        "api_responses", *[make_response()] * 1_000, make_response()
    )
    writer = deduplicate_stream(
        responses_stream, "response_id", "received_at", None
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        format="noop", checkpointLocation=f"{folder}/c"
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_drops_rows_older_than_watermark(spark, folder, arrive):
    job = FetchHealth(spark, folder)
    job.run(arrive("api_responses", make_response()), "1 day")
    late_responses = (
        make_response(received_at=timestamp_at(hours=hours)) for hours in (-12, -48)
    )
    job.run(arrive("api_responses", *late_responses), "1 day")
    hourly_window_starts = [
        start for start in values(job.read(), "window_start") if start.minute == 0
    ]
    assert hourly_window_starts == [timestamp_at(hours=-12), timestamp_at()]


def test_late_failure_merges_incidents_across_midnight(spark, folder, arrive):
    def make_failure(minutes: int) -> dict:
        return make_response(received_at=timestamp_at(minutes=minutes), http_status=503)

    job = Outages(spark, folder)
    initial_failures = [*map(make_failure, (-9_000, -60, 120, 211))]
    job.run(arrive("api_responses", *initial_failures))
    files_before = list_data_files(job.table.path)
    with stopped_at(Table, "replace_partitions"):
        job.run(arrive("api_responses", make_failure(30), *initial_failures))
    job.run(arrive("api_responses", make_failure(40)))

    assert values(job.read(), "started_at", "ended_at", "failures") == [
        (timestamp_at(minutes=-9_000), timestamp_at(minutes=-9_000), 1),
        (timestamp_at(minutes=-60), timestamp_at(minutes=120), 4),
        (timestamp_at(minutes=211), timestamp_at(minutes=211), 1),
    ]
    unchanged_files = files_before & list_data_files(job.table.path)
    assert [name.partition("/")[0] for name in unchanged_files] == ["day=2024-04-24"]


@pytest.mark.parametrize("stop", [(Journal, "begin"), (Journal, "finish")])
def test_matches_response_arriving_before_its_request(spark, folder, arrive, stop):
    job = RequestCompletion(spark, folder)
    responses = [
        make_response(received_at=timestamp_at(seconds=seconds))
        for seconds in (-1, 0, 120, 121)
    ]
    with stopped_at(*stop):
        job.run(
            arrive("ingest_requests", make_request(2)),
            arrive("api_responses", *responses),
        )
    requests_stream = arrive(
        "ingest_requests", make_request(1), make_request(1), make_request(2)
    )
    job.run(requests_stream, arrive("api_responses", *responses))
    outcomes = values(job.read(), "request_id", "calls", "last_received_at")
    assert outcomes == [(1, 2, timestamp_at(seconds=120)), (2, 0, None)]


def test_joins_requests_to_responses_across_midnight_without_state_store(
    spark, folder, arrive
):
    job = RequestCompletion(spark, folder)
    first_request, second_request = (
        make_request(n, invoked_at=timestamp_at(days=5 * n, seconds=-1)) for n in (1, 2)
    )
    responses = [
        make_response(request_id=n, received_at=timestamp_at(days=5 * n, seconds=1))
        for n in (1, 2)
    ]
    job.run(
        arrive("ingest_requests", first_request), arrive("api_responses", responses[1])
    )
    job.run(
        arrive("ingest_requests", second_request), arrive("api_responses", responses[0])
    )
    assert values(job.read(), "request_id", "calls") == [(1, 1), (2, 1)]
    assert not Path(job.checkpoint, "state").exists()


def test_reads_old_files_and_uses_rocksdb_state_store(spark, folder, arrive):
    job = FetchHealth(spark, folder)
    job.run(arrive("api_responses", make_response()))
    existing_files = set(Path(folder, "inbox").rglob("*.parquet"))
    responses_stream = arrive("api_responses", make_response())
    for file in set(Path(folder, "inbox").rglob("*.parquet")) - existing_files:
        os.utime(file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    job.run(responses_stream)
    assert set(values(job.read(), "calls")) == {2}
    assert "RocksDB" in Path(job.checkpoint, "offsets", "0").read_text()


def test_raw_folder_streams_files_of_any_name_and_age(spark, folder):
    job = StreamingTransform(ProcessedStore(spark, folder))
    raw = RawFolder(spark, folder)
    for city in ("_x", "iata:dxb"):
        write_document(folder, make_object_key(city), make_document())
    write_document(folder, make_object_key("mended"), "")
    job.run(raw.stream(f"{folder}/manifest"))
    for city in ("mended", "restored"):
        write_document(folder, make_object_key(city), make_document())
    os.utime(Path(folder, make_object_key("restored")), (OLD_TIMESTAMP, OLD_TIMESTAMP))
    job.run(raw.stream(f"{folder}/manifest"))
    assert values(job.store.observations(), "city_id") == [
        "_x",
        "iata:dxb",
        "mended",
        "restored",
    ]
    assert values(job.store.quarantine.read(), "city_id", "body") == [("mended", "")]
