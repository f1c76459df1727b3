"""A small dataset of mostly edge cases: ties, nulls, boundary values, unusual keys, malformed JSON.

All data is synthetic, including the corrupted text and the API keys.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests import builders
from tests.builders import (
    timestamp_at,
    config,
    make_document,
    make_hour_entry,
    make_object_key,
    observation,
    make_put,
    make_request,
    make_response,
)

# City ID -> (name, country, latitude, longitude, time zone).
PLACES = {
    "alby": ("Alby", "Norland", 10.5, 20.5, "UTC"),
    "007": ("Alby", "Norland", 11.0, 21.0, "Europe/Berlin"),
    "alby_south": ("Alby", "Sudland", 10.5, 20.5, "Nowhere/Land"),
    "val_d'or": ("Val d'Or", "Norland", 12.9, 24.9, "+01:00"),
    "são_brás": ("São Brás", None, -0.5, 179.5, "America/Chicago"),
    "x+y%20z": ("alby", "Norland", -0.2, -180.0, None),
    "edge": (None, "Sudland", 0.4, 180.0, "UTC"),
    "pole": ("Pole", "", 90.0, 0.0, "UTC"),
}

EDGE_CASE_DATES = [
    "2024-5-1",
    "2024-02-30",
    "2024",
    "",
    "2024-05-01 x",
    "2023-12-31",
    "0000-01-01",
    "a/b=c",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "n/a",
    "2024-05-01 24:00",
    "2024-05-01 6:00",
    "2024-03-10 02:30",
    "2024-05-01",
]


def _make_forecast_json(*days) -> str:
    return json.dumps({"forecast": {"forecastday": list(days)}})


BODIES = [
    make_document(3),
    make_document(
        "3.5", humidity=41.0, cloud=3_000_000_000, uv=True, vis_km=[1], wind_kph=1e-3
    ),
    make_document(name=12, time=False),
    make_document(name={"nested": "x"}),
    make_document(name="12.5", time="true"),
    make_document(name='Quote " and é \U0001f327', time_epoch="1714557600"),
    make_document(
        "NaN",
        time_epoch=1714557600.0,
        extra={"a.b": [[1, None], {"": False}], "none": {}},
    ),
    json.dumps(json.loads(make_document(7.25, humidity=-4)), indent=2) + "\n",
    _make_forecast_json(),
    _make_forecast_json(
        {"date": "2024-05-01", "hour": []},
        {"date": "2024-05-02", "hour": [make_hour_entry(1.0)]},
    ),
    _make_forecast_json(
        {
            "date": 20240501,
            "hour": [
                make_hour_entry(2.0),
                5,
                None,
                make_hour_entry(4.0),
                make_hour_entry(5.0, time_epoch=7),
            ],
        }
    ),
    _make_forecast_json(
        "day",
        {"hour": {"time_epoch": 8}},
        {"hour": [[], make_hour_entry(6.0, time_epoch=9)]},
    ),
    '{"location": "Alby", "forecast": []}',
    "{}",
    make_document()[:-1],
    make_document() + " and more",
    make_document() + make_document(),
    make_document() + "," + make_document(),
    make_document() + "]}",
    f"[{make_document()}]",
    "{'location': {}}",
    "[]",
    "null",
    '"text"',
    "17",
    " ",
    "",
    "<html>busy</html>",
]

EDGE_CASE_KEYS = [
    *(make_object_key(date=date) for date in EDGE_CASE_DATES),
    *(
        make_object_key(hour=hour)
        for hour in ["24", "", "x", "-1", "1.5", "٣", "99999999999", "0010"]
    ),
    make_object_key(city=""),
    make_object_key(city="_"),
    make_object_key(city="a/b"),
    make_object_key(city="stn:a"),
    make_object_key(city="two words"),
    make_object_key(city="line\nbreak"),
    make_object_key() + "\n",
    make_object_key().upper(),
    make_object_key().replace(".json", ".JSON"),
    "backup/" + make_object_key(),
    "historical/dt=2024-05-01/",
    "historical/dt=2024-05-01/alby.json",
    "",
]

PAYLOADS = [
    None,
    "null",
    " {\n} ",
    "",
    "[]",
    "7",
    '{"jobs": []}',
    '{"jobs": "x"}',
    '{"jobs": null, "date": "someday", "hour": "07"}',
    '{"Date": "2024-05-01", "hour": 1}',
    '{"date": "2024-05-01", "hour": 10} trailing',
    '{"date": "2024-05-01", "hour"',
    '{"date": 20240501, "hour": 10}',
    '{"date": null, "hour": 10}',
    '{"jobs": [{"date": "2024-05-01", "hour": 10}, {"hour": 1}, [], null, "{}"]}',
    '{"date": "x", "hour": 1, "jobs": [{"date": "2024-05-01", "hour": 10}]}',
    json.dumps(
        {"jobs": [{"date": "2024-05-01", "hour": hour % 12} for hour in range(30)]}
    ),
    *(
        json.dumps({"date": "2024-05-01", "hour": hour})
        for hour in [
            10,
            "10",
            "\u00a010\t",
            0,
            23,
            24,
            -1,
            10.0,
            10.7,
            True,
            None,
            "",
            "+5",
            2**40,
        ]
    ),
]


def _generate_observations(rng: random.Random) -> list[dict]:
    def make_reading(city_id: str, hours: float, **overrides) -> dict:
        name, country, latitude, longitude, timezone = PLACES[city_id]
        celsius = round(rng.gauss(15, 8), 1)
        values = {
            "city_name": name,
            "region": "Coast",
            "country": country,
            "latitude": latitude,
            "longitude": longitude,
            "timezone": timezone,
            "temperature_c": celsius,
            "temperature_f": round(celsius * 1.8 + 32 + rng.choice([0, 0, 0, 1]), 1),
            "humidity": rng.randint(-1, 101),
            "pressure_mb": rng.choice([849.9, 850.0, 1013.0, 1100.0]),
            "wind_speed_kph": rng.choice([0.0, -0.0, 5.0, 30.0]),
            "precipitation_mm": rng.choice([0.0, 0.0, 0.5, 1.0, 4.25, -1.0]),
            "cloud_cover": rng.randint(0, 100),
            "visibility_km": rng.choice([0.0, 2.5, 10.0]),
            "uv_index": rng.choice([0.0, 3.0]),
            "processing_time": timestamp_at(days=hours // 24 + 1),
        }
        return observation(city_id, hours) | values | overrides

    rows = [
        make_reading(city_id, h)
        for city_id in PLACES
        for h in range(-240, 48)
        if rng.random() < 0.9
    ]
    rows += [
        make_reading("alby", d * 24, temperature_c=40.0 + d // 6 % 2)
        for d in range(-130, -11)
    ]
    # A run of constant temperature and rain that crosses a time bucket boundary.
    rows += [
        make_reading("007", h, temperature_c=5.0, precipitation_mm=2.0)
        for h in range(-110, -80)
    ]
    rows += [make_reading("007", h / 2) for h in range(100, 120)]
    for original in rng.sample(rows, 500):
        nullable_columns = [
            name for name in original if name not in ("source_date", "processing_time")
        ]
        null_column = rng.choice(nullable_columns)
        mutations = [
            {},
            {null_column: None},
            {
                null_column: None,
                "processing_time": timestamp_at(days=5, microseconds=1),
            },
            {"temperature_c": rng.choice([-99.9, -90.0, 60.0, 1.0])},
            {
                "region": rng.choice(["", "Inland"]),
                "processing_time": timestamp_at(days=5),
            },
            {"source_date": rng.choice(EDGE_CASE_DATES)},
            {"observation_time": rng.choice(EDGE_CASE_TIMES)},
            {"hour": rng.choice([None, -1, 24])},
            {"latitude": 91.0, "timestamp_epoch": original["timestamp_epoch"] + 59},
        ]
        rows.append(original | rng.choice(mutations))
    rows += [observation("night", day * 24 + 2) for day in range(3)] + [
        observation("night", -14)
    ]
    rows += [
        observation("past", 0, timestamp_epoch=epoch)
        for epoch in range(-14400, 14400, 3600)
    ]
    rows.append(
        {
            "source_date": "2024-05-02",
            "processing_time": timestamp_at(days=-85, microseconds=1),
        }
    )
    return rows


def _generate_puts(rng: random.Random) -> list[dict]:
    rows = [
        make_put(make_object_key(city=f"body{n}"), body)
        for n, body in enumerate(BODIES)
    ]
    rows += [
        make_put(key, last_modified=timestamp_at(days=rng.choice([0, -40])))
        for key in EDGE_CASE_KEYS
    ]
    dates = [
        "2024-04-19",
        "2024-04-28",
        "2024-5-1",
        *(f"2024-05-{n:02d}" for n in range(1, 13)),
    ]
    for _ in range(400):
        object_key = make_object_key(
            rng.choice(list(PLACES)), rng.choice(dates), rng.choice(["5", "05", "23"])
        )
        body = rng.choice([*BODIES, *[make_document(rng.randint(0, 30))] * 30])
        last_modified = timestamp_at(days=rng.choice([-21, -20, 1, 2, 10]))
        rows.append(
            make_put(
                object_key,
                body,
                last_modified=last_modified,
                put_id=-rng.getrandbits(60),
            )
        )
    return rows


def _generate_files() -> list[dict]:
    invalid_names = [".part-0.parquet", "_x.parquet", "x.crc", "a/b.parquet"]
    file_names = ["part-0.parquet", "part-1.parquet", *invalid_names]
    cities = [
        "alby",
        "%61lby",
        "val_d%27or",
        "x+y%2520z",
        "",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    keys = [
        f"processed/source_date={date}/city_id={city}/hour={hour}/{name}"
        for date in ["2024-05-01", "2024%2D05-02", "__HIVE_DEFAULT_PARTITION__"]
        for city in cities
        for hour in ["5", "05", "24", "x", "-1", "99999999999"]
        for name in file_names
    ]
    keys += [
        "processed/_SUCCESS",
        "processed/_temporary/0/" + keys[0].removeprefix("processed/"),
    ]
    return [
        {
            "object_key": key,
            "size_bytes": n**3,
            "last_modified": timestamp_at(seconds=n),
        }
        for n, key in enumerate(keys)
    ]


def _generate_configs() -> list[dict]:
    unnormalized_cities = " Alby,,ALBY\u00a0,\tSão Brás\n, two  spaces ,007,Alby"
    return [
        config(1, unnormalized_cities, base_url="/http://x.example//"),
        config(2, "Val d'Or, Edge\u3000", max_backfill_events=" 2\u00a0", base_url=""),
        config(3, max_backfill_events="0", api_key=" "),
        config(4, " , ", api_key="", raw_bucket=None, max_backfill_events="2.5"),
        config(5, None, max_backfill_events=""),
        config(6, "Pole", max_backfill_events="-1"),
        config(7, max_backfill_events="2147483647"),
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    pairs = [
        (payload, config_id)
        for config_id in (1, 2, 3, 4, 7, 99)
        for payload in PAYLOADS
    ]
    rows = [
        make_request(
            n,
            payload,
            config_id=config_id,
            invoked_at=timestamp_at(minutes=rng.choice([0, 270, 1110])),
        )
        for n, (payload, config_id) in enumerate(pairs)
    ]
    rows += [
        make_request(1000 + h, "{}", invoked_at=timestamp_at(hours=h))
        for h in range(200)
        if h % 70 > 3
    ]
    return rows + rng.sample(rows, 30)


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = [
        make_response(
            rng.choice(
                ["Alby", "ALBY", "São Brás", "007", "Val d'Or", "Edge", "a/b", "Rare"]
            ),
            request_id=rng.randrange(2 * len(PAYLOADS)),
            dt=rng.choice(["2024-05-01", "2024-05-01", "2024-05-11", "someday"]),
            hour=rng.choice([5, 10, 10, 7]),
            received_at=timestamp_at(
                minutes=rng.choice([0, 2, 92, 272, 2880]),
                microseconds=rng.randint(-1, 1),
            ),
            http_status=rng.choice([200, 200, 200, 399, 400, 503, None]),
            elapsed_ms=rng.randrange(30_000),
            body=rng.choice([None, *BODIES]),
        )
        for _ in range(600)
    ]
    return rows + rng.sample(rows, 60)


def write(data_dir: Path) -> str:
    """Write the six tables to ``data_dir`` as Parquet and return its path."""
    rng = random.Random(7)
    tables = {
        "observations": _generate_observations(rng),
        "landing_objects": _generate_puts(rng),
        "processed_files": _generate_files(),
        "collector_configs": _generate_configs(),
        "ingest_requests": _generate_requests(rng),
        "api_responses": _generate_responses(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            builders.make_arrow_table(name, rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
