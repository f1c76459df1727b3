"""DuckDB reference SQL that computes the expected results of the transform queries in tests.

``processing_time`` is omitted wherever a job sets it to the run timestamp.
"""

from skyledger.plans.sql import (
    BODY,
    CALL_CITY_ID,
    CURRENT_DOCUMENTS,
    DAY_NUM,
    DOCUMENT_NAMES,
    DOCUMENT_VALUES,
    IS_DAYTIME,
    IS_SUCCESS,
    IS_OBJECT,
    KEYED_PUTS,
    MEASURE_NAMES,
    SLOT,
    SLOT_PUTS,
    parse_digits,
    entry_values,
    first_by,
    json_value,
    parse_date,
)

LANDING_INVENTORY = f"""
SELECT object_key, count(*) OVER (PARTITION BY object_key) AS puts, put_id, last_modified,
       strlen(body) AS size_bytes, status, if(status = 'ok', source_date, NULL) AS source_date,
       if(status = 'ok', city_id, NULL) AS city_id, if(status = 'ok', hour, NULL) AS hour
FROM {KEYED_PUTS} {first_by("object_key", "last_modified DESC, put_id DESC")}
"""

PARSED_KEYS = f"""
SELECT DISTINCT object_key, split_part(object_key, '/', 3) AS file_name, {SLOT},
       printf('historical/dt=%s/%s_%02d.json', {parse_date("source_date")}::VARCHAR, city_id, hour)
           AS standard_key,
       object_key = standard_key AS is_standard
FROM {SLOT_PUTS}
"""

LANDING_LATEST = (
    f"SELECT {SLOT}, object_key, put_id, last_modified, body FROM {CURRENT_DOCUMENTS}"
)

PROCESSED_PARTITIONS = f"""
SELECT url_decode(d) AS source_date, url_decode(c) AS city_id, {parse_digits("h")} AS hour,
       count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       max(last_modified) AS last_modified
FROM (SELECT *, string_split(object_key, '/') AS piece,
             piece[2][13:] AS d, piece[3][9:] AS c, piece[4][6:] AS h
      FROM processed_files)
WHERE len(piece) = 5 AND piece[1] = 'processed' AND starts_with(piece[2], 'source_date=')
  AND starts_with(piece[3], 'city_id=') AND starts_with(piece[4], 'hour=')
  AND ends_with(piece[5], '.parquet') AND piece[5][1] NOT IN ('.', '_')
  AND d NOT IN ('', '__HIVE_DEFAULT_PARTITION__') AND c NOT IN ('', '__HIVE_DEFAULT_PARTITION__')
  AND {parse_digits("h")} IS NOT NULL
GROUP BY 1, 2, 3
"""

PENDING_SLOTS = f"""
SELECT {SLOT}, object_key, put_id, last_modified
FROM {CURRENT_DOCUMENTS} ANTI JOIN ({PROCESSED_PARTITIONS}) USING ({SLOT})
"""


def _pending(documents: str) -> str:
    return f"""(
    SELECT *, dense_rank() OVER (ORDER BY calendar_date DESC)::INT AS date_rank
    FROM (SELECT *, {parse_date("source_date")} AS calendar_date
          FROM {documents} ANTI JOIN observations USING ({SLOT})))"""


PENDING_BY_DATE = f"""
SELECT calendar_date, date_rank, count(*) AS pending_slots, count(DISTINCT city_id) AS cities,
       (sum(count(*)) OVER ())::BIGINT AS total_pending
FROM {_pending(CURRENT_DOCUMENTS)} WHERE date_rank <= 7 GROUP BY calendar_date, date_rank
"""

FLATTENED_SLOTS = (
    f"SELECT {DOCUMENT_VALUES}, {SLOT} FROM {CURRENT_DOCUMENTS} WHERE {IS_OBJECT}"
)

ADDED_ROWS = f"""
SELECT {DOCUMENT_VALUES}, {SLOT}
FROM {_pending(CURRENT_DOCUMENTS)} WHERE date_rank <= 7 AND {IS_OBJECT}
"""

CATCH_UP_RUNS = f"""
SELECT calendar_date, ((date_rank + 6) // 7)::INT AS run_number,
       count(*) FILTER ({IS_OBJECT}) AS written, count(*) FILTER (NOT {IS_OBJECT}) AS quarantined
FROM {_pending(CURRENT_DOCUMENTS)} GROUP BY 1, 2
"""

HOURLY_ENTRIES = f"""
WITH documents AS (
    SELECT city_id, put_id, last_modified,
           {json_value(BODY, "$.location.name", "VARCHAR")} AS city_name,
           json_extract({BODY}, '$.forecast.forecastday[*]') AS listed_days
    FROM {CURRENT_DOCUMENTS}
), by_day AS (
    SELECT *, unnest(listed_days) AS one_day, generate_subscripts(listed_days, 1) AS day_number
    FROM documents
), by_entry AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_number
    FROM (SELECT *, json_extract(one_day, '$.hour[*]') AS entries FROM by_day)
)
SELECT city_id, timestamp_epoch, put_id, city_name, forecast_date, observation_time, {MEASURE_NAMES}
FROM (SELECT *, {json_value("one_day", "$.date", "VARCHAR")} AS forecast_date,
             {entry_values("entry", "$")}
      FROM by_entry)
WHERE timestamp_epoch IS NOT NULL
{first_by("city_id, timestamp_epoch", "last_modified DESC, put_id DESC, day_number, entry_number")}
"""

REJECTED_OBJECTS = f"""
SELECT object_key, put_id, last_modified,
       CASE WHEN status <> 'ok' THEN 'bad_key' WHEN body = '' THEN 'empty_body'
            WHEN NOT {IS_OBJECT} THEN 'not_json_object' END AS reason, body
FROM (SELECT * FROM {KEYED_PUTS} {first_by("object_key", "last_modified DESC, put_id DESC")})
WHERE reason IS NOT NULL
"""

CORRECTED_TABLE = f"""
WITH corrections AS (
    SELECT {DOCUMENT_VALUES}, {SLOT}
    FROM {CURRENT_DOCUMENTS}
    JOIN (SELECT {SLOT}, max(processing_time) AS processed_at FROM observations GROUP BY ALL)
        USING ({SLOT})
    WHERE last_modified > processed_at AND {IS_OBJECT}
)
SELECT *, true AS corrected FROM corrections
UNION ALL
SELECT {DOCUMENT_NAMES}, {SLOT}, false FROM observations ANTI JOIN corrections USING ({SLOT})
"""

REFRESHED_OVERVIEW = f"""
WITH fetched AS (
    SELECT dt AS source_date, {CALL_CITY_ID} AS city_id, hour, body
    FROM api_responses
    WHERE {IS_SUCCESS} AND {parse_date("dt")} IS NOT NULL AND hour BETWEEN 0 AND 23
      AND q <> '' AND NOT contains(q, '/')
    {first_by(SLOT, "received_at DESC, response_id DESC")}
), landed AS (
    SELECT * FROM fetched
    UNION ALL SELECT {SLOT}, body FROM {CURRENT_DOCUMENTS} ANTI JOIN fetched USING ({SLOT})
), refreshed AS (
    SELECT {DOCUMENT_NAMES}, {SLOT} FROM observations
    UNION ALL
    SELECT {DOCUMENT_VALUES}, {SLOT} FROM {_pending("landed")} WHERE date_rank <= 7 AND {IS_OBJECT}
)
SELECT source_date, city_name, count(*) AS readings_count,
       avg(temperature_c) FILTER ({IS_DAYTIME}) AS avg_daily_temp,
       min(temperature_c) FILTER ({IS_DAYTIME}) AS min_daily_temp,
       max(temperature_c) FILTER ({IS_DAYTIME}) AS max_daily_temp,
       sum(precipitation_mm) AS total_daily_precipitation,
       avg(visibility_km) AS avg_daily_visibility
FROM (SELECT * FROM refreshed QUALIFY {DAY_NUM} <= 7) GROUP BY source_date, city_name
"""
