"""DuckDB reference SQL for the ingestion queries, used to compute expected results in tests."""

from skyledger.plans.sql import (
    CITY_ENTRIES,
    CITY_NAMES,
    CALL_CITY_ID,
    IS_SUCCESS,
    LANDING_KEY,
    RESPONSES,
    SLOT,
    SLOT_PUTS,
    SLOT_TIME,
    parse_digits,
    first_by,
    json_value,
    trim_whitespace,
)

_SETTINGS = f"""(
    SELECT *, list_filter([
               if(coalesce(api_key, '') = '', 'api_key', NULL),
               if(coalesce(raw_bucket, '') = '', 'raw_bucket', NULL),
               if(len(names) = 0, 'cities', NULL),
               if(max_jobs IS NULL, 'max_backfill_events', NULL)
           ], lambda name: name IS NOT NULL) AS errors
    FROM (SELECT config_id, api_key, raw_bucket, {CITY_NAMES} AS names,
                 trim(coalesce(base_url, 'http://api.weather.example/v1'), '/') AS base_url,
                 if(max_backfill_events IS NULL, 24,
                    {parse_digits(trim_whitespace("max_backfill_events"))}) AS max_jobs
          FROM collector_configs))"""

CONFIG_VALIDATION = f"""
SELECT config_id, len(errors) = 0 AS valid, errors, base_url,
       len(names)::INT AS city_count, max_jobs
FROM {_SETTINGS}
"""

CITY_LIST = f"""
SELECT *, row_number() OVER (PARTITION BY config_id, city_id ORDER BY position) > 1 AS repeated
FROM {CITY_ENTRIES}
"""

_EVENTS = """(
    SELECT *, CASE WHEN payload IS NULL OR json_type(event) = 'NULL'
                        OR (json_type(event) = 'OBJECT' AND len(json_keys(event)) = 0)
                        THEN 'scheduled'
                   WHEN json_type(event, '$.jobs') = 'ARRAY' THEN 'list'
                   WHEN list_has_all(json_keys(event), ['date', 'hour']) THEN 'single'
                   ELSE 'invalid' END AS shape
    FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL)::JSON AS event,
                 make_timestamp(epoch_us(invoked_at)) + INTERVAL 330 MINUTE AS clock
          FROM ingest_requests))"""

_JOBS = f"""(
    WITH listed AS (
        SELECT *, CASE shape
            WHEN 'scheduled'
                THEN [json_object('date', strftime(clock, '%Y-%m-%d'), 'hour', hour(clock))]
            WHEN 'list' THEN json_extract(event, '$.jobs[*]')
            ELSE [event] END AS jobs
        FROM {_EVENTS}
    ), typed AS (
        SELECT *, {json_value("job", "$.date", "VARCHAR")} AS dt,
               coalesce({json_value("job", "$.hour", "INT")},
                        {parse_digits(trim_whitespace(json_value("job", "$.hour", "VARCHAR")))}) AS hour
        FROM (SELECT request_id, config_id, shape, unnest(jobs) AS job,
                     (generate_subscripts(jobs, 1) - 1)::INT AS position FROM listed)
    )
    SELECT *, CASE WHEN shape = 'invalid' THEN 'invalid_event'
                   WHEN dt IS NULL OR NOT list_contains(json_keys(job), 'hour') THEN 'invalid_job'
                   WHEN hour BETWEEN 0 AND 23 THEN 'ok'
                   ELSE 'invalid_hour' END AS status
    FROM typed)"""

REQUEST_VALIDATION = f"""
SELECT request_id, position, shape, if(status = 'ok', dt, NULL) AS source_date,
       if(status = 'ok', hour, NULL) AS hour, status,
       bool_and(status = 'ok') OVER (PARTITION BY request_id) AS request_ok
FROM {_JOBS}
"""

_ACCEPTED = f"""(
    SELECT DISTINCT request_id, base_url, names, max_jobs
    FROM ingest_requests JOIN {_SETTINGS} USING (config_id)
    WHERE len(errors) = 0
      AND request_id NOT IN (SELECT request_id FROM {_JOBS} WHERE status <> 'ok'))"""

REQUEST_GRID = f"""
SELECT *, {LANDING_KEY} AS object_key
FROM (SELECT request_id, position AS job_position,
             (generate_subscripts(names, 1) - 1)::INT AS city_position,
             base_url || '/history.json' AS url, unnest(names) AS q, dt, hour, 'yes' AS aqi
      FROM {_JOBS} JOIN {_ACCEPTED} USING (request_id) WHERE position < max_jobs)
"""

INGEST_RUN = f"""
WITH answered AS (
    SELECT DISTINCT request_id, q, dt, hour, true AS good FROM api_responses WHERE {IS_SUCCESS}
), counted AS (
    SELECT request_id, count(DISTINCT job_position) AS jobs, count(*) AS attempted,
           count(good) AS succeeded
    FROM ({REQUEST_GRID}) LEFT JOIN answered USING (request_id, q, dt, hour) GROUP BY request_id
)
SELECT request_id, if(request_id IN (SELECT request_id FROM {_ACCEPTED}), 200, 500) AS status_code,
       coalesce(jobs, 0)::INT AS jobs, coalesce(attempted, 0) AS attempted,
       coalesce(succeeded, 0) AS succeeded
FROM (SELECT DISTINCT request_id FROM ingest_requests) LEFT JOIN counted USING (request_id)
"""

LANDING_UPSERT = f"""
SELECT *, object_key NOT IN (SELECT object_key FROM landing_objects) AS is_new
FROM (SELECT object_key, 'stored' AS origin, put_id AS write_id, last_modified AS written_at, body
      FROM landing_objects
      UNION ALL
      SELECT {LANDING_KEY}, 'fetched', response_id, received_at, body
      FROM api_responses WHERE {IS_SUCCESS})
{first_by("object_key", "written_at DESC, origin = 'fetched' DESC, write_id DESC")}
"""

INGEST_ACCOUNTING = f"""
SELECT dt, hour, count(*) AS calls, count(*) FILTER (NOT {IS_SUCCESS}) AS failed_calls,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(DISTINCT {CALL_CITY_ID}) AS cities,
       count(DISTINCT {CALL_CITY_ID}) FILTER ({IS_SUCCESS}) AS cities_ok,
       cities_ok / cities AS success_rate
FROM {RESPONSES} GROUP BY dt, hour
"""

RETRY_QUEUE = f"""
SELECT object_key, q, dt, hour, count(*) OVER same_key AS attempts,
       min(received_at) OVER same_key AS first_failed_at, received_at AS last_failed_at,
       http_status AS last_status
FROM (SELECT *, {LANDING_KEY} AS object_key FROM {RESPONSES})
WHERE object_key NOT IN (SELECT object_key FROM landing_objects)
  AND object_key NOT IN (SELECT {LANDING_KEY} FROM api_responses WHERE {IS_SUCCESS})
WINDOW same_key AS (PARTITION BY object_key)
{first_by("object_key", "received_at DESC, response_id DESC")}
"""

BUSIEST_CITIES = f"""
SELECT {CALL_CITY_ID} AS city_id, count(*) AS calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM {RESPONSES} GROUP BY city_id QUALIFY calls * 100 >= total_calls
"""

MISSED_SCHEDULE_RUNS = f"""
SELECT config_id, to_timestamp((clock_hour + 1) * 3600) AS gap_start,
       lead(clock_hour) OVER (PARTITION BY config_id ORDER BY clock_hour) - clock_hour - 1
           AS missed_hours
FROM (SELECT DISTINCT config_id, floor(epoch(invoked_at) / 3600)::BIGINT AS clock_hour
      FROM {_EVENTS} WHERE shape = 'scheduled')
QUALIFY missed_hours > 0
"""

BACKFILL_PLAN = f"""
WITH known AS (
    SELECT city_id, {SLOT_TIME} AS moment
    FROM (SELECT {SLOT} FROM observations UNION SELECT {SLOT} FROM {SLOT_PUTS})
    WHERE city_id IS NOT NULL
), missing AS (
    SELECT city_id, unnest(generate_series(min(moment), max(moment), INTERVAL 1 HOUR)) AS moment
    FROM known GROUP BY city_id
    EXCEPT SELECT * FROM known
)
SELECT city_id, batch, count(*)::INT AS job_count,
       '{{"jobs":[' || string_agg(strftime(moment, '{{"date":"%Y-%m-%d","hour":%-H}}'), ','
                                  ORDER BY moment) || ']}}' AS payload
FROM (SELECT *,
             ((row_number() OVER (PARTITION BY city_id ORDER BY moment) + 23) // 24)::INT AS batch
      FROM missing)
GROUP BY city_id, batch
"""

_REASON = f"""CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error'
                   WHEN NOT {IS_SUCCESS} THEN 'bad_json' END"""

FETCHED_CALLS = f"""
WITH heard AS (
    SELECT * REPLACE (if(elapsed_ms <= 30000, http_status, NULL) AS http_status,
                      if(elapsed_ms <= 30000 AND http_status IS NOT NULL, body, NULL) AS body)
    FROM api_responses
), answers AS (
    SELECT *, coalesce({_REASON}, 'ok') AS outcome FROM heard
    {first_by("request_id, q, dt, hour", "outcome = 'ok' DESC, received_at DESC, response_id DESC")}
)
SELECT planned.*, coalesce(outcome, 'no_answer') AS outcome, received_at, elapsed_ms, http_status,
       body
FROM ({REQUEST_GRID}) AS planned LEFT JOIN answers USING (request_id, q, dt, hour)
"""

FAILURE_REASONS = f"""
WITH calls AS (
    SELECT *, {CALL_CITY_ID} AS city_id, {_REASON} AS reason
    FROM {RESPONSES}
    LEFT JOIN (SELECT DISTINCT request_id, config_id FROM ingest_requests) USING (request_id)
), failed AS (
    SELECT config_id, city_id, reason, http_status, count(*) AS failures,
           min(received_at) AS first_failed_at, max(received_at) AS last_failed_at,
           last(if(reason = 'http_error', body, NULL) ORDER BY received_at, response_id) AS message
    FROM calls WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (
    FROM calls WHERE calls.reason IS NULL AND calls.received_at > failed.last_failed_at
     AND calls.city_id = failed.city_id AND calls.config_id IS NOT DISTINCT FROM failed.config_id
) AS recovered
FROM failed
"""
