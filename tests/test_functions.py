"""Tests for column expressions, using Python's parsing of the same input as the reference."""

import json
import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, struct, transform, when

from skyledger.functions import keys, text, times
from skyledger.functions.geo import great_circle_m
from skyledger.functions.json_values import is_json, is_json_object, json_skeleton
from skyledger.operators.documents import flatten
from tests import awkward
from tests.builders import timestamp_at, make_document, make_object_key


def evaluate(spark, column: Column, inputs: list) -> list:
    """Evaluate an expression over column ``x`` and return one result per input."""
    df = spark.createDataFrame(pa.table({"x": inputs}))
    return df.select(column).toArrow().column(0).to_pylist()


def assert_maps(spark, column: Column, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column, list(cases)))) == cases


CITY_IDS = st.text(
    st.characters(codec="utf-8", exclude_characters="/"), min_size=1, max_size=12
)
SLOTS = st.fixed_dictionaries(
    {
        "source_date": st.dates().map(str),
        "city_id": CITY_IDS,
        "hour": st.integers(0, 23),
    }
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(slots=st.lists(SLOTS, min_size=30, max_size=60))
def test_slot_key_round_trips(spark, slots):
    slot_keys = evaluate(
        spark, keys.slot_key("x.source_date", "x.city_id", "x.hour"), slots
    )
    parsed_slot = struct(
        *(part.alias(name) for name, part in keys.parse_slot_key("x").items())
    )
    assert evaluate(spark, when(keys.is_slot_key("x"), parsed_slot), slot_keys) == slots


def test_key_status_returns_first_failed_check(spark):
    cases = {
        make_object_key("new_town", "2024-1-5", "007"): "ok",
        make_object_key("a_1.json"): "ok",
        "other/" + make_object_key(): "outside",
        make_object_key("a/b", "junk"): "outside",
        make_object_key(date="2023-02-29", hour="x"): "bad_date",
        make_object_key(hour="x") + ".tmp": "not_json",
        make_object_key(hour="24"): "bad_name",
        make_object_key(""): "bad_name",
    }
    assert_maps(spark, keys.key_status("x"), cases)


def test_city_lists_are_parsed_into_ids(spark):
    cases = {
        " A,, b c ,": ["a", "b_c"],
        " São  Brás\t,007\n": ["são__brás", "007"],
        "ÅLBY,ålby": ["ålby", "ålby"],
        " , ": [],
        None: [],
    }
    assert_maps(spark, transform(text.city_names("x"), text.city_id), cases)


def test_parse_unsigned_int_rejects_non_digits_and_overflow(spark):
    invalid_cases = dict.fromkeys(
        ["", "-1", "+1", "1.0", "1 ", "1\n", "٣", "2147483648", None]
    )
    assert_maps(
        spark,
        text.parse_unsigned_int("x"),
        {"007": 7, "2147483647": 2**31 - 1, **invalid_cases},
    )


def test_percent_escapes_are_decoded_once(spark):
    cases = {
        "d%27or": "d'or",
        "a+b%3a": "a+b:",
        "%2520": "%20",
        "50%": "50%",
        "a+é": "a+é",
    }
    assert_maps(spark, text.percent_decode("x"), cases)


def test_calendar_date_parses_only_valid_dates(spark):
    valid_cases = {"2024-5-1": date(2024, 5, 1), "2024-02-29": date(2024, 2, 29)}
    invalid_inputs = [
        "2023-02-29",
        "2024-05",
        "2024-05-01T",
        " 2024-05-01",
        "0000-01-01",
        None,
    ]
    assert_maps(
        spark, times.calendar_date("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_wall_time_ignores_daylight_saving(spark):
    cases = {"2024-03-10 02:30": datetime(2024, 3, 10, 2, 30), "2024-03-10 24:00": None}
    assert_maps(spark, times.wall_time("x"), cases)


@pytest.mark.parametrize("zone", ["Asia/Kathmandu", "America/Chicago"])
def test_local_time_converts_to_time_zone(spark, zone):
    instants = [timestamp_at(days=-53) + timedelta(hours=n) for n in range(48)]
    expected = [
        instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for instant in instants
    ]
    assert evaluate(spark, times.local_time("x", zone), instants) == expected


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    def make_point_pair(*degrees: float) -> dict:
        origin, destination = (
            dict(zip(("latitude", "longitude"), degrees[n:])) for n in (0, 2)
        )
        return {"here": origin, "there": destination}

    point_pairs = [
        make_point_pair(0.0, 179.5, 0.0, -179.5),
        make_point_pair(10.0, 20.0, -10.0, -160.0),
    ]
    distances = evaluate(
        spark, great_circle_m(col("x.here"), col("x.there")), point_pairs
    )
    assert distances == pytest.approx([111_195, 20_015_087], abs=1)


def _python_json_type(body: str) -> type | None:
    try:
        return type(json.loads(body, parse_constant=int))
    except ValueError:
        return None


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    """Return synthetic JSON payloads: edge cases and randomly corrupted documents."""
    rng = random.Random(1)
    valid_body = make_document(1.5, extra={"list": [-1e3, None, 'a"b'], "on": True})
    payloads = [
        *awkward.BODIES,
        "NaN",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "1 2",
        "[1]]",
    ]
    for _ in range(3_000):
        offset = rng.randrange(len(valid_body))
        inserted = rng.choice(["", *"{}[]\",:\\ \t0e-.'x"])
        payloads.append(
            valid_body[:offset]
            + inserted
            + valid_body[offset + rng.choice([0, 1, 1, 9]) :]
        )
    return payloads


def test_is_json_matches_python_parser(spark, bodies):
    assert_maps(
        spark,
        is_json("x"),
        {body: _python_json_type(body) is not None for body in bodies},
    )
    assert evaluate(spark, is_json("x") | is_json_object("x"), [None, ""]) == [
        False,
        False,
    ]


def test_json_object_detection_is_consistent_across_parsers(spark, bodies):
    flattened_df = flatten(spark.createDataFrame(pa.table({"body": bodies})))
    checks_df = flattened_df.withColumn("shape", json_skeleton("body")).select(
        "body", "readable", is_json_object("body"), is_json_object("shape")
    )
    for body, *actual in checks_df.collect():
        assert actual == [_python_json_type(body) is dict] * 3, body


def test_json_skeleton_preserves_keys_and_types(spark):
    body = r'{"a1": "x\": 2", "b" : [1.5e3, true, null, "7"]}'
    assert_maps(
        spark, json_skeleton("x"), {body: '{"a1": "0", "b" : [0, true, null, "0"]}'}
    )


def test_duplicate_json_keys_keep_last_value(spark):
    hours = '[{"temp_c": 1, "temp_c": 2, "humidity": 7.0, "cloud": 3, "time": null}]'
    bodies = [
        '{"location": {"name": "001", "country": "C", "lat": 1.5}, "x": 1, "x": 2}',
        '{"location": {"name": "A"}, "location": {"name": 5, "name": "B", "country": 5}}',
        '{"location": 5, "forecast": {"forecastday": [{"hour": %s}]}}' % hours,
    ]
    flattened_df = flatten(spark.createDataFrame(pa.table({"body": bodies})))
    columns = [
        "city_name",
        "country",
        "latitude",
        "temperature_c",
        "humidity",
        "cloud_cover",
    ]
    assert [
        tuple(row) for row in flattened_df.filter("readable").select(columns).collect()
    ] == [
        ("001", "C", 1.5, None, None, None),
        ("B", None, None, None, None, None),
        (None, None, None, 2.0, None, 3),
    ]


def test_rejects_injected_end_sentinels(spark):
    # These synthetic payloads mimic the sentinels appended to a body before parsing.
    forged_bodies = [
        '{"location":{"name":"X"}},{"_end":true}] junk',
        '{"a":1}],"whole":true} junk',
    ]
    flattened_df = flatten(
        spark.createDataFrame(pa.table({"body": [*forged_bodies, '1,"_end"] junk']}))
    )
    results = flattened_df.select(
        "readable", is_json_object("body"), is_json("body")
    ).collect()
    assert {is_valid for row in results for is_valid in row} == {False}
