"""DuckDB reference queries used to test the audits."""

from skyledger.plans.sql import (
    CITY_ENTRIES,
    CURRENT_DOCUMENTS,
    DOCUMENT_NAMES,
    DOCUMENT_VALUES,
    IS_OBJECT,
    SLOT,
    SLOT_PUTS,
    SLOT_TIME,
    WALL_TIME,
    readings,
)

QUALITY_RULES = """
SELECT source_date, rule, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT source_date,
             city_id IS NULL OR hour IS NULL OR hour < 0 OR hour > 23 AS no_slot,
             timestamp_epoch IS NULL AS no_reading,
             temperature_c < -90 OR temperature_c > 60 AS temperature_range,
             humidity < 0 OR humidity > 100
                 OR cloud_cover < 0 OR cloud_cover > 100 AS percent_range,
             pressure_mb < 850 OR pressure_mb > 1100 AS pressure_range,
             wind_speed_kph < 0 OR precipitation_mm < 0 OR visibility_km < 0 OR uv_index < 0
                 AS negative_amount,
             abs(temperature_f - (1.8::DOUBLE * temperature_c + 32)) > 0.25 AS unit_mismatch
      FROM observations)
UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE source_date)))
GROUP BY source_date, rule
"""

SLOT_TIME_AUDIT = f"""
SELECT city_id, count(*) AS row_count, count(*) - count(stated) AS bad_time,
       count(stated) FILTER (date_trunc('hour', stated) IS DISTINCT FROM {SLOT_TIME})
           AS slot_mismatch,
       count(stated) FILTER (
           date_trunc('minute', timezone(name, to_timestamp(timestamp_epoch))) <> stated)
           AS zone_mismatch
FROM (SELECT *, {WALL_TIME} AS stated FROM observations)
LEFT JOIN (SELECT name FROM pg_timezone_names()) ON name = timezone
GROUP BY city_id
"""

RECONCILIATION = f"""
WITH expected AS (
    SELECT {SLOT}, put_id, readable, row({DOCUMENT_NAMES}) AS wanted
    FROM (SELECT {SLOT}, put_id, {IS_OBJECT} AS readable, {DOCUMENT_VALUES}
          FROM {CURRENT_DOCUMENTS})
), stored AS (
    SELECT {SLOT}, processing_time, row({DOCUMENT_NAMES}) AS found FROM observations
)
SELECT {SLOT}, put_id, count(processing_time) AS table_rows,
       count(processing_time) FILTER (readable AND found IS NOT DISTINCT FROM wanted)
           AS matching_rows,
       CASE WHEN NOT readable THEN 'unreadable' WHEN table_rows = 0 THEN 'pending'
            WHEN matching_rows = table_rows THEN 'match' WHEN matching_rows > 0 THEN 'mixed'
            ELSE 'differs' END AS status
FROM expected LEFT JOIN stored USING ({SLOT}) GROUP BY {SLOT}, put_id, readable
"""

SCHEMA_DRIFT = f"""
WITH RECURSIVE nodes AS (
    SELECT put_id, last_modified, NULL::VARCHAR AS path, if({IS_OBJECT}, body, NULL)::JSON AS node,
           'OBJECT' AS kind
    FROM landing_objects
    UNION ALL
    SELECT put_id, last_modified,
           if(kind = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
           child.value, child.type
    FROM nodes, json_each(node) child WHERE kind IN ('OBJECT', 'ARRAY')
)
SELECT path, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT put_id) AS documents,
       min(last_modified) AS first_seen, max(last_modified) AS last_seen
FROM nodes WHERE kind NOT IN ('OBJECT', 'ARRAY') GROUP BY 1, 2
"""

COVERAGE_GAPS = f"""
SELECT city_id, opens::DATE AS start_date, hour(opens)::INT AS start_hour, closes::DATE AS end_date,
       hour(closes)::INT AS end_hour, date_diff('hour', opens, closes) + 1 AS missing_hours
FROM (SELECT city_id, moment + INTERVAL 1 HOUR AS opens,
             lead(moment) OVER (PARTITION BY city_id ORDER BY moment) - INTERVAL 1 HOUR AS closes
      FROM (SELECT DISTINCT city_id, {SLOT_TIME} AS moment FROM observations
            WHERE city_id IS NOT NULL AND temperature_c IS NOT NULL))
WHERE opens <= closes
"""

CITY_FRESHNESS = f"""
WITH configured AS (
    SELECT city_id, count(DISTINCT config_id) AS collectors FROM {CITY_ENTRIES} GROUP BY city_id
), in_raw AS (
    SELECT city_id, max({SLOT_TIME}) AS landed FROM {SLOT_PUTS} GROUP BY city_id
), in_table AS (
    SELECT city_id, max({SLOT_TIME}) AS processed FROM observations WHERE city_id IS NOT NULL
    GROUP BY city_id HAVING processed IS NOT NULL
)
SELECT city_id, coalesce(collectors, 0) AS collectors,
       strftime(landed, '%Y-%m-%d %H:00') AS last_landed,
       strftime(processed, '%Y-%m-%d %H:00') AS last_processed,
       date_diff('hour', processed, landed) AS hours_behind
FROM configured FULL JOIN in_raw USING (city_id) FULL JOIN in_table USING (city_id)
"""

STUCK_READINGS = f"""
WITH marked AS (
    SELECT *, if(lag(temperature_c) OVER city = temperature_c
                 AND lag(timestamp_epoch) OVER city = timestamp_epoch - 3600, 0, 1) AS opens
    FROM {readings("temperature_c")} WINDOW city AS (PARTITION BY city_id ORDER BY timestamp_epoch)
)
SELECT city_id, min(timestamp_epoch) AS start_epoch, max(timestamp_epoch) AS end_epoch,
       count(*) AS readings, temperature_c
FROM (SELECT *, sum(opens) OVER (PARTITION BY city_id ORDER BY timestamp_epoch) AS run FROM marked)
GROUP BY city_id, run, temperature_c HAVING count(*) >= 6
"""

TEMPERATURE_ANOMALIES = f"""
WITH series AS {readings("temperature_c")}, baselines AS (
    SELECT city_id, timestamp_epoch + 86400 * unnest(range(1, 15)) AS timestamp_epoch,
           temperature_c AS earlier_c
    FROM series
)
SELECT city_id, timestamp_epoch, temperature_c, count(*)::INT AS baseline_count,
       avg(earlier_c) AS baseline_mean, stddev_samp(earlier_c) AS baseline_stddev,
       (temperature_c - baseline_mean) / baseline_stddev AS z_score
FROM series JOIN baselines USING (city_id, timestamp_epoch)
GROUP BY city_id, timestamp_epoch, temperature_c
HAVING count(*) >= 5 AND min(earlier_c) < max(earlier_c) AND abs(z_score) > 3 + 1e-9
"""

NEIGHBOR_CHECK = f"""
SELECT *, round(temperature_c - area_median, 2) AS deviation
FROM (SELECT city_id, timestamp_epoch, temperature_c, count(*) OVER area AS peers,
             median(temperature_c) OVER area AS area_median
      FROM {readings("temperature_c", "latitude", "longitude")}
      WINDOW area AS (
          PARTITION BY floor(latitude / 5), floor(longitude / 5), floor(timestamp_epoch / 3600)))
WHERE peers >= 3 AND abs(deviation) > 10
"""
