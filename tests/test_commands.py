"""End-to-end CLI tests, from ingestion to reports, using a stub provider and a fake API key."""

import json
from functools import partial

import pytest

from skyledger.cli import main
from skyledger.commands import ingestion
from skyledger.sources.provider import call_provider
from skyledger.sources.raw_store import read_puts
from skyledger.sources.tables import open_processed_table
from tests.builders import (
    config,
    make_document,
    write_document,
    append_parquet_file,
    make_object_key,
    observation,
    make_put,
    make_request,
    make_response,
    table,
)
from tests.compare import values


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a CLI runner that asserts success. The stub provider rejects only the city Nowhere."""
    body = make_document()

    def fake_transport(params, _timeout):
        return (
            (400, f"unknown to {params['key']}")
            if params["q"] == "Nowhere"
            else (200, body)
        )

    monkeypatch.setattr(
        ingestion, "call_provider", partial(call_provider, transport=fake_transport)
    )
    monkeypatch.setenv("WEATHER_API_KEY", "made-up-key")

    def run_command(name: str, /, **options) -> str:
        argv = [name]
        for option, value in options.items():
            argv.append(
                f"--{option.replace('_', '-')}" + ("" if value is True else f"={value}")
            )
        assert main(argv) == 0
        return capsys.readouterr().out

    return run_command


def test_single_collector_workflow_with_raw_files(spark, folder, run, monkeypatch):
    monkeypatch.setenv("RAW_DATA_BUCKET", f"{folder}/raw")
    monkeypatch.setenv("CITIES", "Alby, New Town, Nowhere")
    result = json.loads(
        run("collect", event='{"date": "2024-05-01", "hour": 10}', as_files=True)
    )
    assert (result["status_code"], result["attempted"], result["succeeded"]) == (
        200,
        3,
        2,
    )
    failures = [
        (failure["q"], failure["http_status"], failure["message"])
        for failure in result["failures"]
    ]
    assert failures == [("Nowhere", 400, "unknown to <key>")]

    transform_output = run(
        "transform", raw=f"{folder}/raw", processed=folder, layout="slot"
    )
    assert json.loads(transform_output)["written"] == 2
    run("report", processed=folder, output=f"{folder}/reports")
    assert values(
        spark.read.parquet(f"{folder}/reports/peak_hour"), "readings_count"
    ) == [2]
    assert "new_town" in run(
        "sql", processed=folder, statement="SELECT city_id FROM processed"
    )
    write_document(f"{folder}/raw", make_object_key("late"), make_document())
    run("query", name="pending_slots", data=folder, output=f"{folder}/pending")
    assert values(spark.read.parquet(f"{folder}/pending"), "city_id") == ["late"]

    partitions = run(
        "sql",
        processed=folder,
        table="collected",
        statement="SHOW PARTITIONS collected",
    )
    assert "city_id=new_town/hour=10" in partitions
    run("register", processed=folder, table="collected", analyze=True)
    column_stats = dict(
        spark.sql("DESCRIBE EXTENDED collected temperature_c").collect()
    )
    spark.sql("DROP TABLE collected")
    assert column_stats["max"] == "20.0"


def test_fleet_workflow_with_tables_and_backfill(spark, folder, run):
    table_paths = {
        name: f"{folder}/{name}" for name in ("configs", "requests", "responses")
    }
    store_paths = {"raw": f"{folder}/raw", "processed": folder}
    later_request = make_request(2, '{"date": "2024-05-01", "hour": 13}')
    append_parquet_file(table_paths["configs"], "collector_configs", [config()])
    append_parquet_file(
        table_paths["requests"], "ingest_requests", [make_request(), later_request]
    )
    run("fetch", **table_paths, calls_per_second=1_000.5)
    run("ingest", **table_paths, raw=store_paths["raw"], strict=True)
    run("catch-up", **store_paths)
    run("query", name="coverage_gaps", data=folder, output=f"{folder}/gaps")
    assert values(spark.read.parquet(f"{folder}/gaps"), "missing_hours") == [2]
    run("backfill", **store_paths, responses=table_paths["responses"])
    refresh_output = run(
        "refresh", responses=table_paths["responses"], location=folder, run_id="first"
    )
    assert json.loads(refresh_output)["written"] == 2
    assert values(spark.read.parquet(f"{folder}/processed"), "hour") == [10, 11, 12, 13]


def test_saved_backfill_plan_can_be_fetched_and_ingested(
    spark, folder, run, monkeypatch
):
    store_paths = {"raw": f"{folder}/raw", "processed": folder}
    monkeypatch.setenv("RAW_DATA_BUCKET", store_paths["raw"])
    for hour in ("10", "12"):
        write_document(
            store_paths["raw"], make_object_key("new_town", hour=hour), make_document()
        )
    run("transform", **store_paths)
    run("find-holes", **store_paths, output=folder)
    table_paths = {
        name: f"{folder}/{name}" for name in ("configs", "requests", "responses")
    }
    assert values(spark.read.parquet(table_paths["configs"]), "api_key") == [None]
    run("fetch", **table_paths, own_account=True)
    run("ingest", **table_paths, raw=store_paths["raw"], own_account=True, strict=True)
    assert json.loads(run("transform", **store_paths))["written"] == 1


def test_sql_and_reports_use_partition_projection(spark, folder, run, capsys):
    excluded_rows = [
        observation(source_date="2024-5-1"),
        observation(hour=24),
        observation("other"),
    ]
    rows = [observation(), observation("new_town"), *excluded_rows]
    open_processed_table(spark, f"{folder}/processed").append(
        table(spark, "observations", rows)
    )
    append_parquet_file(
        f"{folder}/configs", "collector_configs", [config(cities="New Town")]
    )
    count_options = {
        "processed": folder,
        "statement": "SELECT count(*) || ' rows' FROM processed",
    }
    assert "1 rows" in run("city-sql", **count_options, cities=" ALBY ,")
    assert "2 rows" in run(
        "city-sql", **count_options, cities="Alby", configs=f"{folder}/configs"
    )
    assert main(["city-sql", "--processed", folder, "--statement", "SELECT 1"]) == 1
    assert "at least one city" in capsys.readouterr().err
    run(
        "collector-reports",
        processed=folder,
        configs=f"{folder}/configs",
        output=folder,
    )
    reports_df = spark.read.parquet(f"{folder}/collector_reports")
    assert values(reports_df, "city_name") == ["New_Town"] * 3


def test_maintenance_commands_on_migrated_table(spark, folder, run):
    append_parquet_file(
        f"{folder}/legacy", "observations", [observation(), observation()]
    )
    write_document(f"{folder}/files", make_object_key(), make_document(5.0))
    store_paths = {"raw": f"{folder}/raw", "processed": f"{folder}/compact"}
    run("migrate", legacy=f"{folder}/legacy", processed=folder)
    run("compact", processed=folder, output=store_paths["processed"])
    run("pack", raw=f"{folder}/files", output=store_paths["raw"])
    run("register", processed=store_paths["processed"], table="compacted")
    spark.sql("DROP TABLE compacted")
    run("summarize", processed=store_paths["processed"], summary=f"{folder}/summary")
    assert json.loads(run("correct", **store_paths))["written"] == 1
    run("summarize", processed=store_paths["processed"], summary=f"{folder}/summary")
    assert values(
        spark.read.parquet(f"{folder}/summary"), "readings_count", "max_temp"
    ) == [(1, 5)]
    assert json.loads(run("widen", **store_paths, output=f"{folder}/wide")) == {
        "backfilled": 1
    }
    assert "no_slot" in run("screen", processed=store_paths["processed"], output=folder)
    run("screen-raw", raw=store_paths["raw"], output=folder)
    for partition in ("rows/verdict=passed", "objects/verdict=accepted"):
        assert spark.read.parquet(f"{folder}/{partition}").count() == 1
    run("archive", processed=store_paths["processed"], output=folder)
    run("expire", **store_paths, output=folder)
    assert values(read_puts(spark, f"{folder}/remaining"), "object_key") == [
        make_object_key()
    ]

    new_store_paths = {"raw": f"{folder}/remaining", "processed": f"{folder}/next"}
    assert (
        json.loads(run("transform", **new_store_paths, history=f"{folder}/tiers"))[
            "written"
        ]
        == 0
    )
    run("rebuild", **new_store_paths)
    assert values(spark.read.parquet(f"{folder}/next/processed"), "temperature_c") == [
        5.0
    ]


@pytest.mark.parametrize(
    "drop",
    [
        lambda raw_dir, city: write_document(
            raw_dir, make_object_key(city), make_document()
        ),
        lambda raw_dir, city: append_parquet_file(
            raw_dir, "landing_objects", [make_put(make_object_key(city))]
        ),
    ],
    ids=["json", "parquet"],
)
def test_streams_from_raw_folder_to_trends_report(spark, folder, run, drop):
    cities = ["são brás", "x+y%20z"]
    for city in cities:
        drop(f"{folder}/raw", city)
        run("stream-transform", raw=f"{folder}/raw", processed=folder)
    assert values(spark.read.parquet(f"{folder}/processed"), "city_id") == cities
    run("stream-trends", processed=folder, location=f"{folder}/trends")
    trends_df = spark.read.parquet(f"{folder}/trends/table")
    assert values(trends_df, "source_date", "daytime_count") == [("2024-05-01", 2)]


@pytest.mark.parametrize(
    ("job_name", "column", "expected"),
    [
        ("conditions", "temperature_c", {20.0}),
        ("health", "failure_rate", {0.5}),
        ("outages", "failures", {1}),
        ("completion", "answered", {1}),
    ],
)
def test_streaming_job_writes_output_table(
    spark, folder, run, job_name, column, expected
):
    append_parquet_file(f"{folder}/requests", "ingest_requests", [make_request()])
    append_parquet_file(
        f"{folder}/responses",
        "api_responses",
        [make_response(), make_response(http_status=500)],
    )
    extra_options = (
        {"requests": f"{folder}/requests"} if job_name == "completion" else {}
    )
    run(
        f"stream-{job_name}",
        responses=f"{folder}/responses",
        location=folder,
        **extra_options,
    )
    assert set(values(spark.read.parquet(f"{folder}/table"), column)) == expected


def test_runs_named_query(small_dir, run):
    assert "avg_daily_temp" in run("query", name="temperature_trends", data=small_dir)


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (
            "query --name nothing --data {0}",
            "choose from added_fields_backfill, approx_busiest",
        ),
        ("report --processed {0} --output {0}", "there is no processed table"),
        (
            "transform --raw {0} --processed {0} --max-days 0",
            "max_days must be at least 1",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(spark, folder, capsys, words, message):
    assert main(words.format(folder).split()) == 1
    assert message in capsys.readouterr().err
