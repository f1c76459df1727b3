"""Explicit schemas for the provider's document and all input tables.

Schemas are never inferred: a batch of whole-number temperatures would be inferred as ``bigint``,
producing Parquet files that are incompatible with the rest of the table.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()


def struct_of(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a ``StructType`` from ``base_fields`` followed by the keyword ``fields``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


# Processed table column -> (field in the document's ``location``, data type).
LOCATION_FIELDS = {
    "city_name": ("name", STRING),
    "region": ("region", STRING),
    "country": ("country", STRING),
    "latitude": ("lat", DOUBLE),
    "longitude": ("lon", DOUBLE),
    "timezone": ("tz_id", STRING),
}

# Processed table column -> (field in the document's hourly entry, data type).
ENTRY_FIELDS = {
    "timestamp_epoch": ("time_epoch", BIGINT),
    "observation_time": ("time", STRING),
    "temperature_c": ("temp_c", DOUBLE),
    "temperature_f": ("temp_f", DOUBLE),
    "humidity": ("humidity", INT),
    "pressure_mb": ("pressure_mb", DOUBLE),
    "wind_speed_kph": ("wind_kph", DOUBLE),
    "precipitation_mm": ("precip_mm", DOUBLE),
    "cloud_cover": ("cloud", INT),
    "visibility_km": ("vis_km", DOUBLE),
    "uv_index": ("uv", DOUBLE),
}

DOCUMENT_COLUMNS = [*LOCATION_FIELDS, "forecast_date", *ENTRY_FIELDS]
MEASURES = [
    name for name in ENTRY_FIELDS if name not in ("timestamp_epoch", "observation_time")
]

# Key columns of a slot (one city at one local hour), the unit of ingestion and processing.
SLOT = ["source_date", "city_id", "hour"]

# Join keys between a provider call and its response.
CALL = ["request_id", "q", "dt", "hour"]

_DAY = struct_of(date=STRING, hour=ArrayType(struct_of(**dict(ENTRY_FIELDS.values()))))

DOCUMENT = struct_of(
    location=struct_of(**dict(LOCATION_FIELDS.values())),
    forecast=struct_of(forecastday=ArrayType(_DAY)),
)

OBSERVATIONS = struct_of(
    **{name: dtype for name, (_, dtype) in LOCATION_FIELDS.items()},
    forecast_date=STRING,
    **{name: dtype for name, (_, dtype) in ENTRY_FIELDS.items()},
    processing_time=TIMESTAMP,
    source_date=STRING,
    city_id=STRING,
    hour=INT,
)

LANDING_OBJECTS = struct_of(
    put_id=BIGINT, object_key=STRING, last_modified=TIMESTAMP, body=STRING
)

PROCESSED_FILES = struct_of(
    object_key=STRING, size_bytes=BIGINT, last_modified=TIMESTAMP
)

COLLECTOR_CONFIGS = struct_of(
    config_id=BIGINT,
    api_key=STRING,
    base_url=STRING,
    raw_bucket=STRING,
    cities=STRING,
    max_backfill_events=STRING,
)

INGEST_REQUESTS = struct_of(
    request_id=BIGINT, config_id=BIGINT, invoked_at=TIMESTAMP, payload=STRING
)

API_RESPONSES = struct_of(
    response_id=BIGINT,
    request_id=BIGINT,
    q=STRING,
    dt=STRING,
    hour=INT,
    received_at=TIMESTAMP,
    http_status=INT,
    elapsed_ms=INT,
    body=STRING,
)

TABLES = {
    "observations": OBSERVATIONS,
    "landing_objects": LANDING_OBJECTS,
    "processed_files": PROCESSED_FILES,
    "collector_configs": COLLECTOR_CONFIGS,
    "ingest_requests": INGEST_REQUESTS,
    "api_responses": API_RESPONSES,
}
