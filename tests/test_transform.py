"""Tests for transform job output, crash recovery and idempotency.

The malformed documents are synthetic test data.
"""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from skyledger.plans.reports import recent
from skyledger.plans.transform import discovery, queries
from skyledger.plans.transform.corrections import apply_corrections
from skyledger.plans.transform.flattening import validate_objects
from skyledger.plans.transform.job import TransformJob, run_transform
from skyledger.plans.transform.refresh import RefreshPipeline
from skyledger.plans.transform.store import ProcessedStore
from skyledger.sources import filesystem
from skyledger.sources.journal import Journal
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.raw_store import land
from skyledger.sources.tables import PARTITION_BY_DATE, PARTITION_BY_SLOT, Table
from tests.builders import (
    timestamp_at,
    list_data_files,
    make_document,
    write_document,
    append_parquet_file,
    make_object_key,
    observation,
    make_put,
    make_response,
    stopped_at,
    table,
)
from tests.compare import assert_tables_equal, to_records, values

MALFORMED_JSON = '{"location":'


@pytest.fixture
def store(spark, folder) -> ProcessedStore:
    return ProcessedStore(spark, f"{folder}/store")


def make_transform(
    store: ProcessedStore, puts: list[dict], max_days: int = 7
) -> TransformJob:
    return TransformJob(table(store.spark, "landing_objects", puts), store, max_days)


def get_report_counts(report) -> tuple[int, int]:
    return report.written, report.failed


def test_processed_dates_do_not_count_toward_max_days(spark, store):
    store.table.append(table(spark, "observations", [observation(hours=10 + 24 * 9)]))
    dates = [
        "2024-05-01",
        "2024-5-2",
        "2024-05-09",
        "2024-5-9",
        "2024-05-10",
        "2024-05-11",
    ]
    transform = make_transform(
        store,
        [make_put(make_object_key(date=source_date)) for source_date in dates],
        max_days=2,
    )
    written_df = store.written_by(transform.run())
    assert values(written_df, "source_date") == ["2024-05-09", "2024-05-11", "2024-5-9"]
    assert values(store.written_by(transform.run()), "source_date") == [
        "2024-05-01",
        "2024-5-2",
    ]


def test_writes_nothing_when_no_slots_are_pending(spark, folder):
    history_df = table(spark, "observations", [observation()])
    store = ProcessedStore(spark, f"{folder}/store", history=history_df)
    assert get_report_counts(
        make_transform(store, [make_put(), make_put("stray.json")]).run()
    ) == (0, 0)
    assert not Path(store.location).exists()


def test_quarantined_document_is_retried_only_after_update(store):
    puts = [
        make_put(),
        make_put(body=MALFORMED_JSON, last_modified=timestamp_at(hours=1)),
    ]
    assert get_report_counts(make_transform(store, puts).run()) == (0, 1)
    assert values(store.quarantine.read(), "object_key", "last_modified", "body") == [
        (make_object_key(), timestamp_at(hours=1), MALFORMED_JSON)
    ]
    assert make_transform(store, puts).next_dates() == []
    assert get_report_counts(
        make_transform(
            store, [*puts, make_put(last_modified=timestamp_at(hours=2))]
        ).run()
    ) == (1, 0)


def test_interrupted_run_fails_and_rerun_completes_remaining_work(store):
    transform = make_transform(
        store, [make_put(), make_put(make_object_key("cut"), MALFORMED_JSON)]
    )
    with stopped_at(Table, "append", call=2):
        transform.run()
    assert get_report_counts(transform.run()) == (0, 1)
    assert values(store.observations(), "city_id") == ["alby"]


def test_raises_on_corrupt_table(store):
    write_document(
        store.table.path, "source_date=2024-05-01/part-0.parquet", "not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        make_transform(store, [make_put()]).run()


def test_raises_on_missing_processed_files_listing(spark, folder):
    append_parquet_file(
        f"{folder}/landing_objects.parquet", "landing_objects", [make_put()]
    )
    with pytest.raises(AnalysisException, match="processed_files"):
        queries.pending_slots(spark, folder)


@pytest.mark.parametrize("layout", [PARTITION_BY_DATE, PARTITION_BY_SLOT])
def test_raw_files_are_processed_once(spark, folder, layout):
    cities = sorted(
        ["007", "val_d'or", "são brás", "x+y", "a%b", "iata:dxb", "_x", ".y"]
    )
    for city in cities:
        write_document(
            f"{folder}/raw", make_object_key(city), make_document().replace(", ", ",\n")
        )
    write_document(f"{folder}/raw", make_object_key("cut"), MALFORMED_JSON)
    write_document(f"{folder}/raw", make_object_key("empty"), "")
    assert get_report_counts(
        run_transform(spark, f"{folder}/raw", folder, layout=layout)
    ) == (8, 2)
    assert get_report_counts(
        run_transform(spark, f"{folder}/raw", folder, layout=layout)
    ) == (0, 0)
    observations_df = ProcessedStore(spark, folder).observations()
    assert values(observations_df, "city_id", "temperature_c") == [
        (city, 20.0) for city in cities
    ]


def test_unusual_city_ids_round_trip_through_file_landing_and_transform(spark, folder):
    cities = sorted(["iata:dxb", "_x", ".y", "long" * 100])
    puts_df = table(
        spark, "landing_objects", [make_put(make_object_key(city)) for city in cities]
    )
    land(puts_df, f"{folder}/raw", as_files=True)
    assert get_report_counts(run_transform(spark, f"{folder}/raw", folder)) == (4, 0)
    assert values(ProcessedStore(spark, folder).observations(), "city_id") == cities


def test_discovery_prunes_older_date_partitions(
    spark, folder, store, monkeypatch, caplog
):
    for day in (
        "2024-05-01",
        "2024-05-02",
        "2024-5-2",
        "2024-05-03",
        "2024-05-04",
        "never",
    ):
        write_document(folder, make_object_key(date=day), make_document())
    write_document(folder, "historical/dt=2024-05-04/notes.json", "")
    processed_key = (
        "processed/source_date=2024-05-03/city_id=alby/hour=10/part-0.parquet"
    )
    scanned_dates = []
    original_puts_on = RawFolder.puts_on
    monkeypatch.setattr(
        RawFolder,
        "puts_on",
        lambda raw, dates: scanned_dates.extend(dates) or original_puts_on(raw, dates),
    )
    listing_df = table(spark, "processed_files", [{"object_key": processed_key}])
    pending_df = discovery.find_pending_files(
        RawFolder(spark, folder), listing_df, max_days=2
    )

    expected_ranks = [("2024-05-02", 2), ("2024-05-04", 1), ("2024-5-2", 2)]
    assert values(pending_df, "source_date", "date_rank") == expected_ranks
    assert scanned_dates == ["2024-05-04", "2024-05-03", "2024-05-02", "2024-5-2"]
    assert "dt=never" in caplog.text and "notes.json" in caplog.text
    assert get_report_counts(TransformJob(pending_df, store).run()) == (3, 0)


def test_catch_up_reads_each_pending_document_once(spark, folder, store, monkeypatch):
    store.table.append(table(spark, "observations", [observation()]))
    pending_keys = [
        make_object_key("new"),
        make_object_key(date="2024-05-02"),
        make_object_key(date="2024-05-03"),
    ]
    for object_key in [make_object_key(), *pending_keys]:
        write_document(folder, object_key, make_document())
    read_keys = []
    original_with_bodies = RawFolder.with_bodies

    def spy_with_bodies(raw, selected_df, dates):
        read_keys.extend(values(selected_df, "object_key"))
        return original_with_bodies(raw, selected_df, dates)

    monkeypatch.setattr(RawFolder, "with_bodies", spy_with_bodies)
    assert (
        len(TransformJob(RawFolder(spark, folder), store, max_days=2).catch_up()) == 2
    )
    assert sorted(read_keys) == pending_keys


@pytest.mark.parametrize("stop", [(Table, "append", 2), (Journal, "finish", 1)])
def test_resumed_catch_up_produces_same_summary(store, stop):
    puts = [make_put(make_object_key(date=f"2024-05-0{day}")) for day in (1, 2, 3)]
    transform = make_transform(
        store,
        [*puts, make_put(make_object_key("cut", "2024-05-03"), MALFORMED_JSON)],
        max_days=2,
    )
    with stopped_at(*stop):
        transform.catch_up()
    transform.catch_up()
    files_before = list_data_files(store.location)
    assert transform.catch_up() == []
    assert list_data_files(store.location) == files_before
    assert to_records(transform.catch_up_summary()) == [
        (date(2024, 5, 1), 2, 1, 0),
        (date(2024, 5, 2), 1, 1, 0),
        (date(2024, 5, 3), 1, 1, 1),
    ]


def test_rebuild_overwrites_only_affected_partitions(spark, store):
    existing_rows = [
        observation(hours=hours, temperature_c=1.0) for hours in (10, 10, 34)
    ]
    store.table.append(table(spark, "observations", existing_rows))
    for _ in range(2):
        make_transform(store, [make_put(body=make_document(2.0))]).rebuild()
    rows = values(store.observations(), "source_date", "temperature_c")
    assert rows == [("2024-05-01", 2.0), ("2024-05-02", 1.0)]


@pytest.mark.parametrize("layout", [PARTITION_BY_DATE, PARTITION_BY_SLOT])
@pytest.mark.parametrize(
    "stop", [(Table, "replace_partitions"), (filesystem, "partition_folder")]
)
def test_rebuild_keeps_expired_slots_and_drops_malformed_slots(
    spark, folder, layout, stop
):
    store = ProcessedStore(spark, folder, layout)
    existing_rows = [
        *map(observation, ["alby", "expired", "val_d'or", None]),
        observation("cut", 34),
    ]
    store.table.append(table(spark, "observations", existing_rows))
    malformed_puts = [
        make_put(make_object_key("val_d'or"), MALFORMED_JSON),
        make_put(make_object_key("cut", "2024-05-02"), MALFORMED_JSON),
    ]
    transform = make_transform(
        store, [make_put(body=make_document(2.0)), *malformed_puts]
    )
    expected = [(None, 20.0), ("alby", 2.0), ("expired", 20.0)]
    with stopped_at(*stop):
        transform.rebuild()
    assert values(store.observations(), "city_id", "temperature_c") == expected
    transform.rebuild()
    assert (
        values(spark.read.parquet(store.table.path), "city_id", "temperature_c")
        == expected
    )


@pytest.mark.parametrize("layout", [PARTITION_BY_DATE, PARTITION_BY_SLOT])
def test_corrections_are_crash_safe_and_idempotent(spark, folder, layout):
    processed_table = ProcessedStore(spark, folder, layout).table
    existing_rows = [
        observation(),
        observation(),
        observation("kept"),
        observation(None),
    ]
    processed_table.append(
        table(spark, "observations", [*existing_rows, observation("later", 34)])
    )
    unaffected_files = {
        name for name in list_data_files(processed_table.path) if "2024-05-02" in name
    }
    newer_put = make_put(body=make_document(5.0), last_modified=timestamp_at(days=9))
    puts_df = table(
        spark,
        "landing_objects",
        [newer_put, make_put(make_object_key("kept"), make_document(6.0))],
    )
    expected = [(None, 20.0), ("alby", 5.0), ("kept", 20.0), ("later", 20.0)]

    with stopped_at(Table, "replace_partitions"):
        apply_corrections(puts_df, processed_table)
    assert values(processed_table.read(), "city_id", "temperature_c") == expected
    assert apply_corrections(puts_df, processed_table).written == 0
    assert values(processed_table.read(), "city_id", "temperature_c") == expected
    assert unaffected_files < list_data_files(processed_table.path)


@pytest.mark.parametrize("bodies", [[], [MALFORMED_JSON, "", "[]"]])
def test_validation_succeeds_with_no_valid_objects(spark, folder, bodies):
    puts = [
        make_put(make_object_key(hour=hour), body) for hour, body in enumerate(bodies)
    ]
    result = validate_objects(table(spark, "landing_objects", puts), folder)
    assert (result.accepted_count, result.rejected_count) == (0, len(bodies))
    assert (result.accepted.count(), values(result.rejected, "body")) == (
        0,
        sorted(bodies),
    )


def test_refresh_resumes_with_same_dates_and_skips_completed_stages(spark, folder):
    responses = [
        make_response(dt="2024-05-02"),
        make_response("List", dt="2024-05-02", body="[]"),
        make_response(),
    ]
    responses_df = table(spark, "api_responses", responses)
    refresh = RefreshPipeline(spark, folder, max_days=1)
    with stopped_at(Table, "append", call=2):
        refresh.run("monday", responses_df)
    landed_files = list_data_files(f"{folder}/raw")
    with stopped_at(recent, "publish_reports"):
        refresh.run("monday", responses_df)
    refresh.run("monday", responses_df)

    assert list_data_files(f"{folder}/raw") == landed_files
    observations_df = refresh.store.observations()
    assert values(observations_df, "source_date") == ["2024-05-02"]
    assert values(refresh.store.quarantine.read(), "city_id") == ["list"]
    assert_tables_equal(
        refresh.report("temperature_trends"),
        recent.build_temperature_report(observations_df),
    )
    assert_tables_equal(
        refresh.report("peak_hour"), recent.build_hourly_report(observations_df)
    )
    assert_tables_equal(
        refresh.report("precip_visibility"),
        recent.build_precipitation_report(observations_df),
    )
