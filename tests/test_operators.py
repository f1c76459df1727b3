"""Check the shared operators against brute-force implementations on synthetic data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.geo import EARTH_RADIUS_M
from skyledger.functions.times import DAY
from skyledger.operators.components import connected_components
from skyledger.operators.documents import current_documents, flatten
from skyledger.operators.hours import hour_gaps, hour_bitmasks
from skyledger.operators.joins import salted_join, lookup_join
from skyledger.operators.neighbors import nearest_neighbors
from skyledger.operators.regression import least_squares
from skyledger.operators.runs import runs
from skyledger.operators.series import (
    BLOCK_SECONDS,
    block_window,
    with_lookback_columns,
)
from skyledger.operators.slicing import time_slice_bounds
from tests.builders import timestamp_at, make_document, make_object_key, make_put, table
from tests.compare import to_records, values


def make_df(spark, column_names: str, rows: list[tuple]):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def test_type_mismatch_nulls_only_the_affected_field(spark):
    bodies = [
        make_document(3, humidity=40),
        make_document("3", humidity=41),
        make_document(3.5, name=7, humidity=42),
        make_document(4.5, humidity=43.0),
    ]
    flattened_df = flatten(
        table(spark, "landing_objects", [make_put(body=body) for body in bodies])
    )
    assert to_records(
        flattened_df.select("city_name", "temperature_c", "humidity"), ordered=True
    ) == [
        ("Alby", 3.0, 40),
        ("Alby", None, 41),
        (None, 3.5, 42),
        ("Alby", 4.5, None),
    ]


def test_keeps_latest_put_per_slot_regardless_of_hour_padding(spark):
    puts = [
        make_put(make_object_key(hour="05"), put_id=9),
        make_put(
            make_object_key(hour="5"), put_id=2, last_modified=timestamp_at(seconds=1)
        ),
        make_put(
            make_object_key(hour="05"), put_id=1, last_modified=timestamp_at(seconds=1)
        ),
    ]
    assert values(
        current_documents(table(spark, "landing_objects", puts)), "put_id"
    ) == [2]


def test_connected_components_of_chains_hubs_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1_000, spoke) for spoke in range(1_001, 1_200)),
        *(
            (rng.randrange(2_000, 2_300), rng.randrange(2_300, 2_600))
            for _ in range(250)
        ),
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    labels_df = connected_components(
        make_df(spark, "src dst", [*edges, (7, 7)]), edges_per_chunk=64
    )
    for node, component in to_records(labels_df):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert (
        to_records(connected_components(make_df(spark, "src dst", [("a", "a")]))) == []
    )


def _great_circle_metres(origin: tuple, destination: tuple) -> int:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return round(
        2
        * EARTH_RADIUS_M
        * math.asin(
            math.dist(to_unit_vector(*origin), to_unit_vector(*destination)) / 2
        )
    )


@pytest.mark.parametrize("count", [3, 400])
def test_nearest_neighbors_in_dense_clusters_at_poles_and_across_antimeridian(
    spark, count
):
    rng = random.Random(count)
    samplers = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (48.0 + rng.random() / 1e3, 11.0 + rng.random() / 1e3),
        lambda: (5.0, 5.0),
        lambda: (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
        lambda: (rng.random(), rng.choice([-1, 1]) * rng.uniform(179.9, 180)),
    ]
    places = {f"p{n}": samplers[n % len(samplers)]() for n in range(count)}
    expected = []
    for name, coords in places.items():
        neighbors = sorted(
            (_great_circle_metres(coords, places[other]), other)
            for other in places
            if other != name
        )
        expected += [
            (name, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbors[:4], start=1)
        ]

    places_df = make_df(
        spark,
        "id latitude longitude",
        [(name, *coords) for name, coords in places.items()],
    )
    assert to_records(nearest_neighbors(places_df, "id", 4)) == sorted(expected)


@pytest.fixture
def daily_series() -> list[tuple]:
    """Return daily readings over ten time blocks, with gaps and a constant run three blocks long."""
    rng = random.Random(3)
    block_days = BLOCK_SECONDS // DAY
    constant_days = range(block_days // 2, 7 * block_days // 2)
    days = [
        day
        for day in range(-5 * block_days, 5 * block_days)
        if day in constant_days or rng.random() < 0.9
    ]
    return [
        ("alby", day * DAY, 1 if day in constant_days else rng.choice([1, 1, None]))
        for day in days
    ]


def test_runs_span_block_boundaries(spark, daily_series):
    indexed_rows = enumerate(daily_series)
    expected = []
    for (_, state), run in groupby(
        indexed_rows, lambda item: (item[1][1] // DAY - item[0], item[1][2])
    ):
        epochs = [epoch for _, (_, epoch, _) in run]
        expected.append((epochs[0], epochs[-1], len(epochs), state))

    runs_df = runs(
        make_df(spark, "city_id timestamp_epoch x", daily_series),
        col("x"),
        max_step=DAY,
    )
    assert values(runs_df, "start_epoch", "end_epoch", "readings", "state") == expected


def test_lookback_window_spans_block_boundaries(spark, daily_series):
    epochs = [epoch for _, epoch, _ in daily_series]
    lookback = 100 * DAY
    expected = [
        (end, sum(end - lookback <= epoch <= end for epoch in epochs)) for end in epochs
    ]
    row_count = F.count("*").over(block_window().rangeBetween(-lookback, 0))
    result_df = with_lookback_columns(
        make_df(spark, "city_id timestamp_epoch x", daily_series),
        lookback,
        seen=row_count,
    )
    assert values(result_df, "timestamp_epoch", "seen") == expected


def test_gaps_between_overlapping_sets_of_hours(spark):
    rng = random.Random(4)
    hours = [*rng.choices(range(-200, 200), k=500), *range(240, 312), 9_000]
    rows = [
        ("a", rng.random() < 0.5, date(1970, 1, 1) + timedelta(n // 24), n % 24)
        for n in hours
    ]
    bitmasks_df = hour_bitmasks(
        make_df(spark, "id spelling date hour", rows), "id", "spelling", "date"
    )
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(hours)) if b - a > 1
    ]
    gaps_df = hour_gaps(bitmasks_df, "id")
    assert values(gaps_df, "first_missing", "last_missing", "missing_hours") == expected


@pytest.mark.parametrize("limit_bytes", [0, 1_000_000])
def test_lookup_join_result_is_independent_of_broadcast_threshold(spark, limit_bytes):
    rows = [(name, day) for name in ("a", "", None) for day in (*range(300), None)] * 2
    lookup_rows = [(*keys, n) for n, keys in enumerate(rows[: len(rows) // 2 : 2])]
    joined_df = lookup_join(
        make_df(spark, "id day", rows),
        make_df(spark, "id day n", lookup_rows),
        ["id", "day"],
        limit_bytes,
    )
    assert Counter(to_records(joined_df)) == Counter(lookup_rows * 2)


def test_salted_join_matches_plain_join(spark):
    left_df = make_df(
        spark, "id x", [("hub", 1), ("hub", 2), ("lone", 3), ("unwanted", 4)]
    )
    right_df = make_df(
        spark, "id y", [*(("hub", n // 2) for n in range(50)), ("lone", 0), ("no", 0)]
    )
    assert to_records(salted_join(left_df, right_df, "id", per_salt=4)) == to_records(
        left_df.join(right_df, "id")
    )


def test_least_squares_fits_exactly_or_returns_null_when_singular(spark):
    grid = [(a / 10, b / 10) for a in range(5) for b in range(5)]
    rows = [
        *(("exact", a, b, 1 + 2 * a - 3 * b) for a, b in grid),
        *(("constant", 0.1, b, a) for a, b in grid),
        *(("dependent", a, 3 * a + 1, b) for a, b in grid),
    ]
    features = {"on_a": col("a"), "on_b": col("b")}
    fits_df = least_squares(make_df(spark, "id a b y", rows), ["id"], "y", features)
    fits_by_id = {
        name: fit
        for name, *fit in values(fits_df, "id", "intercept", *features, "rmse")
    }
    assert fits_by_id["exact"] == pytest.approx([1, 2, -3, 0], abs=1e-9)
    assert fits_by_id["constant"] == fits_by_id["dependent"] == [None] * 4


def test_time_slice_bounds_stay_distinct_with_skewed_timestamps(spark):
    timestamps = [
        timestamp_at(seconds=0),
        *[timestamp_at(seconds=1)] * 100,
        timestamp_at(seconds=2),
    ]
    df = make_df(spark, "t", [(ts,) for ts in timestamps])
    assert time_slice_bounds(df, "t", 3) == sorted(
        {int(ts.timestamp() * 1e6) for ts in timestamps}
    )
    assert time_slice_bounds(df.filter("t IS NULL"), "t", 3) == []
