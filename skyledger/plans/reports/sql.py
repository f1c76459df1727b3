"""DuckDB reference queries used to test the reports."""

from skyledger.plans.sql import (
    CITY_ENTRIES,
    DAY_NUM,
    IN_DOMAIN,
    IS_DAYTIME,
    RECENT_ROWS,
    first_by,
    readings,
    parse_date,
)

TEMPERATURE_TRENDS = f"""
SELECT source_date, city_name, avg(temperature_c) AS avg_daily_temp,
       min(temperature_c) AS min_daily_temp, max(temperature_c) AS max_daily_temp
FROM {RECENT_ROWS} WHERE {IS_DAYTIME}
GROUP BY ALL ORDER BY source_date DESC, city_name NULLS LAST
"""

PEAK_HOUR = f"""
SELECT city_name, hour, avg(temperature_c) AS avg_temp, avg(humidity) AS avg_humidity,
       count(*) AS readings_count
FROM {RECENT_ROWS} GROUP BY ALL ORDER BY city_name NULLS LAST, hour NULLS LAST
"""

PRECIP_VISIBILITY = f"""
SELECT source_date, city_name, sum(precipitation_mm) AS total_daily_precipitation,
       avg(visibility_km) AS avg_daily_visibility
FROM {RECENT_ROWS} GROUP BY ALL ORDER BY city_name NULLS LAST, source_date
"""

RECENT_DAYS = f"SELECT * FROM {RECENT_ROWS}"

WEEK_OVER_WEEK = f"""
SELECT city_name, (count(DISTINCT source_date) FILTER (day_num <= 7))::INT AS recent_dates,
       (count(DISTINCT source_date) FILTER (day_num > 7))::INT AS prior_dates,
       avg(temperature_c) FILTER (day_num <= 7) AS recent_temp,
       avg(temperature_c) FILTER (day_num > 7) AS prior_temp,
       recent_temp - prior_temp AS temp_change,
       avg(precipitation_mm) FILTER (day_num <= 7) AS recent_precipitation,
       avg(precipitation_mm) FILTER (day_num > 7) AS prior_precipitation
FROM (SELECT *, {DAY_NUM} AS day_num FROM observations) WHERE day_num <= 14 GROUP BY city_name
"""

HOTTEST_HOUR = f"""
SELECT city_name, hour, count(*) AS peak_days,
       count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share,
       avg(temperature_c) AS avg_peak_temp
FROM (SELECT * FROM observations WHERE temperature_c IS NOT NULL AND hour BETWEEN 0 AND 23
      {first_by("city_name, source_date", "temperature_c DESC, hour")})
GROUP BY city_name, hour
"""

_MONTHLY = f"""(
    SELECT * FROM (SELECT *, strftime({parse_date("source_date")}, '%Y-%m') AS month
                   FROM observations)
    WHERE month IS NOT NULL)"""

_AGGREGATIONS = """count(*) AS readings_count, count(DISTINCT city_id) AS cities,
       avg(temperature_c) AS avg_temp, min(temperature_c) AS min_temp,
       max(temperature_c) AS max_temp, avg(precipitation_mm) AS avg_precipitation"""

REGION_MONTH_ROLLUP = f"""
WITH dated AS {_MONTHLY}
SELECT month, 'city' AS level, country, region, city_name, {_AGGREGATIONS} FROM dated GROUP BY ALL
UNION ALL SELECT month, 'region', country, region, NULL, {_AGGREGATIONS} FROM dated GROUP BY ALL
UNION ALL SELECT month, 'country', country, NULL, NULL, {_AGGREGATIONS} FROM dated GROUP BY ALL
UNION ALL SELECT month, 'world', NULL, NULL, NULL, {_AGGREGATIONS} FROM dated GROUP BY ALL
"""

SORTED_TEMPERATURES = f"""
SELECT country, month, list(temperature_c ORDER BY temperature_c) AS temperatures
FROM {_MONTHLY} WHERE temperature_c IS NOT NULL GROUP BY country, month
"""

DAILY_EXTREME_CITIES = """
WITH contenders AS (
    SELECT source_date, city_id, 'hottest' AS category, max(temperature_c) AS value
    FROM observations GROUP BY ALL
    UNION ALL SELECT source_date, city_id, 'coldest', min(temperature_c)
    FROM observations GROUP BY ALL
    UNION ALL SELECT source_date, city_id, 'wettest', max(precipitation_mm)
    FROM observations GROUP BY ALL
    UNION ALL SELECT source_date, city_id, 'windiest', max(wind_speed_kph)
    FROM observations GROUP BY ALL
)
SELECT source_date, category,
       row_number() OVER (PARTITION BY source_date, category
                          ORDER BY if(category = 'coldest', value, -value), city_id
                         )::INT AS position,
       city_id, value
FROM contenders WHERE city_id IS NOT NULL AND value IS NOT NULL QUALIFY position <= 10
"""

PRECIP_VISIBILITY_CORRELATION = """
SELECT city_name, count(*) AS readings, count(*) FILTER (precipitation_mm > 0) AS wet_readings,
       avg(visibility_km) FILTER (precipitation_mm > 0) AS wet_visibility,
       avg(visibility_km) FILTER (precipitation_mm = 0) AS dry_visibility,
       if(count(DISTINCT precipitation_mm) > 1 AND count(DISTINCT visibility_km) > 1,
          corr(precipitation_mm, visibility_km), NULL) AS correlation
FROM observations WHERE precipitation_mm >= 0 AND visibility_km >= 0 GROUP BY city_name
"""

ROLLING_DAY = f"""
WITH series AS {readings("temperature_c")}, pairs AS (
    SELECT own.*, other.temperature_c AS other_c, own.timestamp_epoch - other.timestamp_epoch AS age
    FROM series own JOIN series other ON own.city_id = other.city_id
     AND other.timestamp_epoch BETWEEN own.timestamp_epoch - 86400 AND own.timestamp_epoch
)
SELECT city_id, timestamp_epoch, temperature_c, count(*) FILTER (age < 86400) AS readings_24h,
       avg(other_c) FILTER (age < 86400) AS avg_24h, min(other_c) FILTER (age < 86400) AS min_24h,
       max(other_c) FILTER (age < 86400) AS max_24h,
       temperature_c - max(other_c) FILTER (age = 86400) AS change_24h
FROM pairs GROUP BY city_id, timestamp_epoch, temperature_c
"""

GAP_INTERPOLATION = f"""
WITH series AS {readings("temperature_c")}, gaps AS (
    SELECT *, lead(timestamp_epoch) OVER city - timestamp_epoch AS gap,
           lead(temperature_c) OVER city - temperature_c AS rise
    FROM series WINDOW city AS (PARTITION BY city_id ORDER BY timestamp_epoch) QUALIFY gap <= 21600
)
SELECT *, false AS filled FROM series
UNION ALL
SELECT city_id, timestamp_epoch + step, temperature_c + rise * step / gap, true
FROM (SELECT *, unnest(range(3600, gap, 3600)) AS step FROM gaps)
"""

RAIN_SPELLS = f"""
WITH marked AS (
    SELECT *, if(lag(precipitation_mm) OVER city > 0
                 AND timestamp_epoch - lag(timestamp_epoch) OVER city <= 3600, 0, 1) AS opens
    FROM {readings("precipitation_mm")}
    WINDOW city AS (PARTITION BY city_id ORDER BY timestamp_epoch)
)
SELECT city_id, min(timestamp_epoch) AS start_epoch, max(timestamp_epoch) AS end_epoch,
       count(*) AS readings, sum(precipitation_mm) AS total_mm, max(precipitation_mm) AS peak_mm
FROM (SELECT *, sum(opens) OVER (PARTITION BY city_id ORDER BY timestamp_epoch) AS spell
      FROM marked WHERE precipitation_mm > 0)
GROUP BY city_id, spell
"""

WARM_SPELLS = f"""
WITH highs AS (
    SELECT city_id, {parse_date("source_date")} AS on_date, max(temperature_c) AS high
    FROM observations
    WHERE city_id IS NOT NULL AND temperature_c IS NOT NULL AND on_date IS NOT NULL GROUP BY ALL
), thresholds AS (
    SELECT city_id, list(high ORDER BY high)[(4 * count(*) + 4) // 5] AS threshold
    FROM highs GROUP BY city_id
)
SELECT city_id, min(on_date) AS start_date, max(on_date) AS end_date, count(*)::INT AS days,
       threshold, max(high) AS peak_temp
FROM (SELECT *, on_date - row_number() OVER (PARTITION BY city_id ORDER BY on_date)::INT AS spell
      FROM highs JOIN thresholds USING (city_id) WHERE high >= threshold)
GROUP BY city_id, spell, threshold HAVING count(*) >= 3
"""

COLLECTOR_REPORTS = f"""
WITH seen AS (
    SELECT * FROM observations
    JOIN (SELECT DISTINCT config_id, city_id FROM {CITY_ENTRIES}) USING (city_id)
    WHERE {IN_DOMAIN}
    QUALIFY dense_rank() OVER (PARTITION BY config_id, city_name ORDER BY source_date DESC) <= 7
)
SELECT config_id, 'temperature_trends' AS report, city_name, source_date, NULL::INT AS hour,
       avg(temperature_c) AS avg_daily_temp, min(temperature_c) AS min_daily_temp,
       max(temperature_c) AS max_daily_temp
FROM seen WHERE {IS_DAYTIME} GROUP BY config_id, city_name, source_date
UNION ALL BY NAME
SELECT config_id, 'peak_hour' AS report, city_name, hour, avg(temperature_c) AS avg_temp,
       avg(humidity) AS avg_humidity, count(*) AS readings_count
FROM seen GROUP BY config_id, city_name, hour
UNION ALL BY NAME
SELECT config_id, 'precip_visibility' AS report, city_name, source_date,
       sum(precipitation_mm) AS total_daily_precipitation,
       avg(visibility_km) AS avg_daily_visibility
FROM seen GROUP BY config_id, city_name, source_date
"""
