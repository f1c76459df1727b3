"""Brute-force DuckDB reference implementations of the place queries, used by the tests."""

from skyledger.plans.sql import first_by

_ATTRIBUTES = "city_name, region, country, latitude, longitude, timezone"
_DEDUP_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["processing_time", *_ATTRIBUTES.split(",")]
)
_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
_LATEST_POSITION_ORDER = "timestamp_epoch DESC NULLS LAST, processing_time DESC, latitude DESC, longitude DESC"

CITY_HISTORY = f"""
WITH kept AS (
    SELECT city_id, timestamp_epoch, {_ATTRIBUTES} FROM observations
    WHERE city_id IS NOT NULL AND city_name IS NOT NULL AND timestamp_epoch IS NOT NULL
    {first_by("city_id, timestamp_epoch", _DEDUP_ORDER)}
), marked AS (
    SELECT *, row({_ATTRIBUTES}) IS DISTINCT FROM
              lag(row({_ATTRIBUTES})) OVER (PARTITION BY city_id ORDER BY timestamp_epoch) AS opens
    FROM kept
)
SELECT city_id, version, {_ATTRIBUTES}, min(timestamp_epoch) AS valid_from,
       lead(min(timestamp_epoch)) OVER (PARTITION BY city_id ORDER BY version) AS valid_to,
       count(*) AS readings
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY city_id ORDER BY timestamp_epoch)::INT AS version
      FROM marked)
GROUP BY city_id, version, {_ATTRIBUTES}
"""

CITY_ALIAS_GROUPS = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT city_id, latitude, longitude, city_name, country
    FROM observations WHERE city_id IS NOT NULL
), links AS (
    SELECT a.city_id AS one, b.city_id AS other FROM seen a JOIN seen b USING (latitude, longitude)
    UNION SELECT a.city_id, b.city_id FROM seen a JOIN seen b USING (city_name, country)
), reached AS (
    SELECT city_id, city_id AS one FROM seen
    UNION SELECT city_id, other FROM reached JOIN links USING (one)
)
SELECT city_id, min(one) AS group_id, count(DISTINCT one) AS group_size
FROM reached GROUP BY city_id
"""

NEAREST_CITIES = f"""
WITH places AS (
    SELECT city_id, radians(latitude) AS north, radians(longitude) AS east
    FROM observations WHERE city_id IS NOT NULL AND {_VALID_COORDINATES} {first_by("city_id", _LATEST_POSITION_ORDER)}
), distances AS (
    SELECT a.city_id, b.city_id AS neighbor_id,
           round(12742000 * asin(least(1, sqrt(pow(sin((a.north - b.north) / 2), 2)
               + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))))::BIGINT
               AS distance_m
    FROM places a JOIN places b ON a.city_id <> b.city_id
)
SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY distance_m, neighbor_id)::INT AS position,
       neighbor_id, distance_m
FROM distances QUALIFY position <= 5
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE wet AS (
    SELECT *, dense_rank() OVER (ORDER BY h, y, x) AS cell
    FROM (SELECT floor(timestamp_epoch / 3600)::BIGINT AS h, floor(latitude)::INT AS y,
                 (floor(longitude)::INT + 180) % 360 - 180 AS x, city_id, precipitation_mm
          FROM observations
          WHERE precipitation_mm >= 1 AND timestamp_epoch IS NOT NULL AND {_VALID_COORDINATES})
), cells AS (
    SELECT DISTINCT cell, h, y, x FROM wet
), touches AS (
    SELECT a.cell, b.cell AS other
    FROM (SELECT *, h + unnest([-1, 0, 1]) AS near_h FROM cells) a JOIN cells b ON b.h = near_h
    WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 359)
), reached AS (
    SELECT cell, cell AS origin FROM touches GROUP BY cell HAVING min(other) = cell
    UNION SELECT other, origin FROM reached JOIN touches USING (cell)
)
SELECT arg_min(h, cell) AS start_hour, arg_min(y, cell) AS start_lat, arg_min(x, cell) AS start_lon,
       max(h) AS end_hour, count(DISTINCT cell) AS cells, count(DISTINCT city_id) AS cities,
       max(precipitation_mm) AS peak_mm
FROM wet JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY origin
"""
