"""DuckDB batch queries that compute the expected final tables of the streaming jobs for tests."""

from skyledger.plans.sql import (
    CALL_CITY_ID,
    DOCUMENT_VALUES,
    IS_DAYTIME,
    IS_SUCCESS,
    IS_OBJECT,
    MEASURE_NAMES,
    RECENT_ROWS,
    RESPONSES,
    SLOT,
    SLOT_PUTS,
    first_by,
)

FIRST_READABLE_ROWS = f"""
SELECT {DOCUMENT_VALUES}, {SLOT}
FROM {SLOT_PUTS} WHERE {IS_OBJECT} {first_by(SLOT, "last_modified, put_id")}
"""

LATEST_CONDITIONS = f"""
SELECT city_id, response_id, city_name, timestamp_epoch, observation_time, {MEASURE_NAMES}
FROM (SELECT {CALL_CITY_ID} AS city_id, response_id, received_at, {DOCUMENT_VALUES}
      FROM api_responses WHERE http_status < 400)
WHERE timestamp_epoch IS NOT NULL
{first_by("city_id", "timestamp_epoch DESC, received_at DESC, response_id DESC")}
"""

COUNTED_TEMPERATURE_TRENDS = f"""
SELECT source_date, city_name, count(*) AS readings_count, avg(temperature_c) AS avg_daily_temp,
       min(temperature_c) AS min_daily_temp, max(temperature_c) AS max_daily_temp
FROM {RECENT_ROWS} WHERE {IS_DAYTIME} GROUP BY ALL
"""

FETCH_HEALTH = f"""
SELECT to_timestamp(quarter_number * 900) AS window_start, count(*) AS calls,
       count(*) FILTER (NOT {IS_SUCCESS}) AS failed_calls,
       count(*) FILTER (http_status IS NULL) AS timeouts, failed_calls / calls AS failure_rate,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT *, floor(epoch(received_at) / 900) - unnest(range(4)) AS quarter_number
      FROM {RESPONSES})
GROUP BY quarter_number
"""

OUTAGE_SESSIONS = f"""
WITH marked AS (
    SELECT *, if(received_at - lag(received_at) OVER (PARTITION BY city_id ORDER BY received_at)
                 <= INTERVAL 90 MINUTE, 0, 1) AS opens
    FROM (SELECT *, {CALL_CITY_ID} AS city_id FROM {RESPONSES})
    WHERE http_status IS NULL OR http_status >= 400
)
SELECT city_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM (SELECT *, sum(opens) OVER (PARTITION BY city_id ORDER BY received_at) AS incident FROM marked)
GROUP BY city_id, incident
"""

REQUEST_COMPLETION = f"""
SELECT i.request_id, config_id, invoked_at, count(response_id) AS calls,
       count(*) FILTER (http_status < 400) AS answered, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM ingest_requests) i
LEFT JOIN {RESPONSES} r ON r.request_id = i.request_id
 AND received_at BETWEEN invoked_at AND invoked_at + INTERVAL 120 SECOND
GROUP BY ALL
"""
