"""SQL fragments shared by the DuckDB reference queries that the tests compare Spark results with.

The reference queries favor simplicity over scalability. They share no logic with the Spark code,
so a bug goes undetected only if it occurs in both implementations.
"""

IS_OBJECT = (
    "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
)
IS_SUCCESS = "coalesce(http_status < 400 AND json_valid(body), false)"
CALL_CITY_ID = "replace(lower(q), ' ', '_')"
LANDING_KEY = f"printf('historical/dt=%s/%s_%02d.json', dt, {CALL_CITY_ID}, hour)"
SLOT = "source_date, city_id, hour"


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\p{Z}\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parse_digits(expr: str) -> str:
    """Return SQL that parses a string of digits as an int, yielding null if invalid."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS INT) END)"


def parse_date(expr: str) -> str:
    """Return SQL that parses a yyyy-M-d date, yielding null if invalid."""
    matches_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d?') AND {expr} NOT LIKE '0000%'"
    )
    return (
        f"(CASE WHEN {matches_format} THEN try_strptime({expr}, '%Y-%m-%d')::DATE END)"
    )


def first_by(partition_by: str, order_by: str) -> str:
    """Return a QUALIFY clause that keeps the first row of each group."""
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def readings(*columns: str) -> str:
    """Return a subquery of rows with non-null ``columns``, deduplicated by city and timestamp."""
    required_columns = ("city_id", "timestamp_epoch", *columns)
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    order_by = ", ".join(f"{name} DESC" for name in ("processing_time", *columns))
    return f"""(
        SELECT city_id, timestamp_epoch, {", ".join(columns)} FROM observations WHERE {not_null_filter}
        {first_by("city_id, timestamp_epoch", order_by)})"""


def json_value(json: str, path: str, sql_type: str) -> str:
    """Return SQL for the value at ``path``, null unless its JSON type matches ``sql_type``."""
    integer_types = "'BIGINT', 'UBIGINT'"
    allowed_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": f"'DOUBLE', {integer_types}",
    }.get(sql_type, integer_types)
    value = f"try_cast(json_extract_string({json}, '{path}') AS {sql_type})"
    return (
        f"CASE WHEN json_type({json}, '{path}') IN ({allowed_types}) THEN {value} END"
    )


def entry_values(json: str, path: str) -> str:
    """Return the SELECT expressions for the hourly entry at ``path``."""
    return f"""
    {json_value(json, f"{path}.time_epoch", "BIGINT")} AS timestamp_epoch,
    {json_value(json, f"{path}.time", "VARCHAR")} AS observation_time,
    {json_value(json, f"{path}.temp_c", "DOUBLE")} AS temperature_c,
    {json_value(json, f"{path}.temp_f", "DOUBLE")} AS temperature_f,
    {json_value(json, f"{path}.humidity", "INT")} AS humidity,
    {json_value(json, f"{path}.pressure_mb", "DOUBLE")} AS pressure_mb,
    {json_value(json, f"{path}.wind_kph", "DOUBLE")} AS wind_speed_kph,
    {json_value(json, f"{path}.precip_mm", "DOUBLE")} AS precipitation_mm,
    {json_value(json, f"{path}.cloud", "INT")} AS cloud_cover,
    {json_value(json, f"{path}.vis_km", "DOUBLE")} AS visibility_km,
    {json_value(json, f"{path}.uv", "DOUBLE")} AS uv_index"""


BODY = "if(json_valid(body), body, NULL)"

DOCUMENT_VALUES = f"""
    {json_value(BODY, "$.location.name", "VARCHAR")} AS city_name,
    {json_value(BODY, "$.location.region", "VARCHAR")} AS region,
    {json_value(BODY, "$.location.country", "VARCHAR")} AS country,
    {json_value(BODY, "$.location.lat", "DOUBLE")} AS latitude,
    {json_value(BODY, "$.location.lon", "DOUBLE")} AS longitude,
    {json_value(BODY, "$.location.tz_id", "VARCHAR")} AS timezone,
    {json_value(BODY, "$.forecast.forecastday[0].date", "VARCHAR")} AS forecast_date,
    {entry_values(BODY, "$.forecast.forecastday[0].hour[0]")}"""

MEASURE_NAMES = """temperature_c, temperature_f, humidity, pressure_mb, wind_speed_kph,
    precipitation_mm, cloud_cover, visibility_km, uv_index"""

DOCUMENT_NAMES = f"""city_name, region, country, latitude, longitude, timezone, forecast_date,
    timestamp_epoch, observation_time, {MEASURE_NAMES}"""

KEYED_PUTS = rf"""(
    SELECT put_id, object_key, last_modified, body, source_date, city_id, hour,
           CASE WHEN NOT regexp_full_match(object_key, 'historical/dt=[^/]*/[^/]*') THEN 'outside'
                WHEN {parse_date("source_date")} IS NULL THEN 'bad_date'
                WHEN NOT ends_with(object_key, '.json') THEN 'not_json'
                WHEN city_id <> '' AND hour <= 23 THEN 'ok'
                ELSE 'bad_name' END AS status
    FROM (
        SELECT *, split_part(object_key, '/', 2)[4:] AS source_date,
               split_part(object_key, '/', 3) AS file_name,
               regexp_extract(file_name, '(?s)^(.+)_\d+\.json$', 1) AS city_id,
               try_cast(regexp_extract(file_name, '_(\d+)\.json$', 1) AS INT) AS hour
        FROM landing_objects))"""

SLOT_PUTS = f"(SELECT * EXCLUDE (status) FROM {KEYED_PUTS} WHERE status = 'ok')"

CURRENT_DOCUMENTS = f"""(
    SELECT * FROM {SLOT_PUTS} {first_by(SLOT, "last_modified DESC, put_id DESC")})"""

CITY_NAMES = f"""list_filter(
    list_transform(string_split(coalesce(cities, ''), ','), lambda entry: {trim_whitespace("entry")}),
    lambda entry: entry <> '')"""

CITY_ENTRIES = f"""(
    SELECT *, replace(lower(city_name), ' ', '_') AS city_id
    FROM (SELECT config_id, (generate_subscripts(names, 1) - 1)::INT AS position,
                 unnest(names) AS city_name
          FROM (SELECT config_id, {CITY_NAMES} AS names FROM collector_configs)))"""

RESPONSES = "(SELECT DISTINCT * FROM api_responses)"

WALL_TIME = r"""(CASE
    WHEN regexp_full_match(observation_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d')
         AND observation_time NOT LIKE '0000%'
    THEN try_strptime(observation_time, '%Y-%m-%d %H:%M') END)"""

IS_DAYTIME = f"hour({WALL_TIME}) BETWEEN 6 AND 20"

SLOT_TIME = (
    f"if(hour BETWEEN 0 AND 23, {parse_date('source_date')} + to_hours(hour), NULL)"
)

DAY_NUM = "dense_rank() OVER (PARTITION BY city_name ORDER BY source_date DESC)"

RECENT_ROWS = (
    f"(SELECT *, ({DAY_NUM})::INT AS day_num FROM observations QUALIFY day_num <= 7)"
)

IN_DOMAIN = f"""hour BETWEEN 0 AND 23
  AND strftime({parse_date("source_date")}, '%Y-%m-%d') = source_date
  AND {parse_date("source_date")} BETWEEN DATE '2024-01-01' AND current_date"""
