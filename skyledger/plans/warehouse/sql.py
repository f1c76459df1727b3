"""DuckDB reference SQL that computes the expected results of the maintenance queries in tests."""

from pyspark.sql.types import NumericType, StringType

from skyledger.plans.sql import (
    BODY,
    CITY_ENTRIES,
    CURRENT_DOCUMENTS,
    DOCUMENT_NAMES,
    IN_DOMAIN,
    IS_OBJECT,
    SLOT,
    first_by,
    json_value,
)
from skyledger.plans.transform.sql import LANDING_INVENTORY
from skyledger.schemas import OBSERVATIONS

PARTITION_DOMAIN = f"""
SELECT {SLOT}, count(*) AS row_count, avg(temperature_c) AS avg_temp
FROM observations
WHERE city_id IN (SELECT city_id FROM {CITY_ENTRIES}) AND {IN_DOMAIN}
GROUP BY ALL
"""

CONTROL_TOTALS = """
SELECT source_date, count(*) AS row_count, count(temperature_c) AS temperature_count,
       sum(temperature_c) AS temperature_sum, sum(humidity)::BIGINT AS humidity_sum,
       sum(cloud_cover)::BIGINT AS cloud_cover_sum
FROM observations GROUP BY source_date
"""

SMALL_FILE_AUDIT = r"""
SELECT split_part(folder, '/', 2)[13:] AS source_date, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes, count(DISTINCT folder) AS folders,
       count(DISTINCT folder) FILTER (in_folder > 1) AS crowded_folders,
       avg(size_bytes) AS avg_bytes,
       greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_files
FROM (SELECT *, count(*) OVER (PARTITION BY folder) AS in_folder
      FROM (SELECT *, regexp_replace(object_key, '/[^/]*$', '') AS folder FROM processed_files)
      WHERE regexp_full_match(folder, 'processed/source_date=[^/]+/city_id=[^/]+/hour=[^/]+')
        AND regexp_matches(object_key, '/[^/._][^/]*\.parquet$'))
GROUP BY 1
"""

_DEDUP_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ["processing_time", *DOCUMENT_NAMES.split(",")]
)

COMPACTED_TABLE = f"""
SELECT *, count(*) OVER (PARTITION BY {SLOT}) AS copies
FROM observations WHERE city_id IS NOT NULL AND hour IS NOT NULL
{first_by(SLOT, _DEDUP_ORDER)}
"""

DAILY_SUMMARY = """
SELECT source_date, city_name, count(*) AS readings_count, avg(temperature_c) AS avg_temp,
       min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       sum(precipitation_mm) AS total_precipitation, avg(visibility_km) AS avg_visibility,
       max(processing_time) AS last_processing_time
FROM observations GROUP BY ALL
"""

EXPIRED_OBJECTS = f"""
SELECT object_key, last_modified, size_bytes, (age // 86400000000)::INT AS age_days,
       status = 'ok' AND NOT EXISTS (
           SELECT 1 FROM observations o
           WHERE o.source_date = k.source_date AND o.city_id = k.city_id AND o.hour = k.hour
       ) AS unprocessed
FROM (SELECT *, max(epoch_us(last_modified)) OVER () - epoch_us(last_modified) AS age
      FROM ({LANDING_INVENTORY})) k
WHERE age > 30 * 86400000000
"""

TIER_SUMMARY = """
SELECT if(age > 90 * 86400000000, 'archive', 'live') AS tier, source_date, count(*) AS row_count,
       count(DISTINCT city_id) AS cities, min(processing_time) AS first_processing_time,
       max(processing_time) AS last_processing_time
FROM (SELECT *, max(epoch_us(processing_time)) OVER () - epoch_us(processing_time) AS age
      FROM observations)
GROUP BY 1, 2
"""

COLUMN_STATISTICS = " UNION ALL ".join(f"""
SELECT '{field.name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, min(n) AS min_value, max(n) AS max_value,
       max(length(t))::INT AS max_length
FROM (SELECT {field.name} AS v,
             {"v" if isinstance(field.dataType, NumericType) else "NULL"}::DOUBLE AS n,
             {"v" if isinstance(field.dataType, StringType) else "NULL"}::VARCHAR AS t
      FROM observations)""" for field in OBSERVATIONS)

_PROCESSING_DATE = "make_timestamp(epoch_us(processing_time))::DATE AS processing_date"

SORTED_LAGS = f"""
SELECT processing_date, list(seconds ORDER BY seconds) AS lags
FROM (SELECT {_PROCESSING_DATE}, floor(epoch(processing_time))::BIGINT - timestamp_epoch AS seconds
      FROM observations WHERE timestamp_epoch IS NOT NULL)
GROUP BY processing_date
"""

EXACT_COVERAGE = f"""
WITH slotted AS (
    SELECT {_PROCESSING_DATE}, {SLOT} FROM observations
    WHERE city_id IS NOT NULL AND hour IS NOT NULL
)
SELECT up_to.processing_date, count(*) AS rows_so_far, count(DISTINCT city_id) AS cities_so_far,
       count(DISTINCT ({SLOT})) AS slots_so_far
FROM (SELECT DISTINCT processing_date FROM slotted) up_to
JOIN slotted ON slotted.processing_date <= up_to.processing_date
GROUP BY up_to.processing_date
"""


def _entry_value(field: str, sql_type: str) -> str:
    return json_value(BODY, f"$.forecast.forecastday[0].hour[0].{field}", sql_type)


WIDENED_TABLE = f"""
SELECT * REPLACE (backfilled IS TRUE AS backfilled)
FROM observations LEFT JOIN (
    SELECT {SLOT}, {_entry_value("time_epoch", "BIGINT")} AS timestamp_epoch,
           {_entry_value("air_quality.pm2_5", "DOUBLE")} AS pm2_5,
           {_entry_value("air_quality.o3", "DOUBLE")} AS o3,
           {_entry_value("condition.text", "VARCHAR")} AS condition_text,
           {_entry_value("condition.code", "INT")} AS condition_code,
           {_entry_value("is_day", "INT")} AS is_day,
           {_entry_value("snow_cm", "DOUBLE")} AS snow_cm, true AS backfilled
    FROM {CURRENT_DOCUMENTS} WHERE {IS_OBJECT}
) USING ({SLOT}, timestamp_epoch)
"""
