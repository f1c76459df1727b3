"""DuckDB reference queries for the models' training and evaluation data, used by the tests."""

from skyledger.plans.sql import first_by

DIURNAL_SAMPLES = """
SELECT city_id, list([temperature_c, cos(hour * pi() / 12), sin(hour * pi() / 12)]) AS samples
FROM observations
WHERE city_id IS NOT NULL AND hour BETWEEN 0 AND 23 AND temperature_c BETWEEN -90 AND 60
GROUP BY city_id HAVING count(DISTINCT hour) >= 12
"""

VISIBILITY_SAMPLES = """
SELECT country, list([visibility_km, precipitation_mm, humidity, cloud_cover]) AS samples
FROM observations
WHERE visibility_km >= 0 AND precipitation_mm >= 0
  AND humidity BETWEEN 0 AND 100 AND cloud_cover BETWEEN 0 AND 100
GROUP BY country HAVING count(*) >= 100
"""

CLIMATE_PROFILES = """
SELECT city_id, avg(temperature_c) AS avg_temp, avg(humidity) AS avg_humidity,
       avg(precipitation_mm) AS avg_precipitation, avg(wind_speed_kph) AS avg_wind
FROM observations WHERE city_id IS NOT NULL GROUP BY city_id
HAVING avg_temp + avg_humidity + avg_precipitation + avg_wind IS NOT NULL
"""

_HOLD_OUT_FROM = "epoch(TIMESTAMP '2024-05-01')"

TEMPERATURE_TARGETS = f"""
WITH series AS (
    SELECT city_id, timestamp_epoch, temperature_c FROM observations
    WHERE temperature_c BETWEEN -90 AND 60
    {first_by("city_id, timestamp_epoch", "processing_time DESC, temperature_c DESC")}
)
SELECT target.*, a.temperature_c AS six_hours_ago, b.temperature_c AS a_day_ago
FROM series target
JOIN series a ON a.city_id = target.city_id AND a.timestamp_epoch = target.timestamp_epoch - 21600
JOIN series b ON b.city_id = target.city_id AND b.timestamp_epoch = target.timestamp_epoch - 86400
WHERE target.timestamp_epoch >= {_HOLD_OUT_FROM}
"""

RAIN_TARGETS = f"""
WITH series AS (
    SELECT city_id, timestamp_epoch, precipitation_mm > 0 AS rained FROM observations
    WHERE city_id IS NOT NULL AND precipitation_mm >= 0
    {first_by("city_id, timestamp_epoch", "processing_time DESC, precipitation_mm DESC")}
)
SELECT target.*,
       (SELECT avg(rained::INT) FROM series WHERE timestamp_epoch < {_HOLD_OUT_FROM}) AS usual_share
FROM series target
JOIN series a ON a.city_id = target.city_id AND a.timestamp_epoch = target.timestamp_epoch - 3600
WHERE target.timestamp_epoch >= {_HOLD_OUT_FROM}
"""
