"""Map raw puts to slots and parse their JSON bodies into the columns of the processed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, when
from pyspark.sql.types import ArrayType, BooleanType, StructType

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.json_values import (
    END_MARKER,
    STRICT_JSON_OPTIONS,
    is_json_object,
    sql_strict_cast,
    sql_may_be_coerced,
    sql_parse_variant,
)
from skyledger.functions.keys import is_slot_key, parse_slot_key
from skyledger.operators.ranking import latest_per_group
from skyledger.schemas import (
    DOCUMENT,
    ENTRY_FIELDS,
    LOCATION_FIELDS,
    SLOT,
    STRING,
    struct_of,
)

# Sort key that orders puts from earliest to latest.
PUT_ORDER = ("last_modified", "put_id")


def slot_puts(puts: DataFrame) -> DataFrame:
    """Filter to puts with a valid slot key and add the slot columns parsed from it."""
    return puts.filter(is_slot_key()).withColumns(parse_slot_key())


def current_objects(puts: DataFrame) -> DataFrame:
    """Return the latest put for each object key, including keys that do not map to a slot."""
    return latest_per_group(puts, ["object_key"], *PUT_ORDER)


def current_documents(puts: DataFrame) -> DataFrame:
    """Return the latest put for each slot, across all object keys that map to it."""
    return latest_per_group(slot_puts(puts), SLOT, *PUT_ORDER)


def with_document(df: DataFrame, schema: StructType = DOCUMENT) -> DataFrame:
    """Add ``document`` by parsing ``body`` with ``schema``; null if it is not a JSON object.

    Missing or mistyped fields become null without affecting other fields. Nearly all bodies match
    the schema and need a single ``from_json`` pass, wrapped in an envelope to detect trailing text.
    Bodies flagged as corrupt, or where a number may have been coerced to a string, are reparsed as
    variants and validated field by field.
    """
    wrapped = concat(lit('{"content":['), "body", lit(f'],"{END_MARKER}":true}}'))
    envelope_schema = struct_of(
        content=ArrayType(schema), fault=STRING, **{END_MARKER: BooleanType()}
    )
    parsed = from_json(
        wrapped,
        envelope_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    content_sql = "get(_typed.content, 0)"
    is_valid = expr(
        f"_typed.fault IS NULL AND _typed.{END_MARKER} AND size(_typed.content) = 1"
        f" AND ({sql_may_be_coerced(content_sql, schema)}) IS NOT TRUE"
    )
    cast_sql = sql_strict_cast("root", schema)
    fallback_sql = (
        f"transform(array({sql_parse_variant('body', schema)}), root -> {cast_sql})[0]"
    )
    document = when(is_valid, expr(content_sql)).when(
        is_json_object("body"), expr(fallback_sql)
    )
    return df.withColumn("_typed", parsed).select(
        *df.columns, evaluate_once(document).alias("document")
    )


def _sql_select_fields(struct_sql: str, fields: dict) -> list[str]:
    return [f"{struct_sql}.{field} AS {name}" for name, (field, _) in fields.items()]


def document_columns(day_sql: str, entry_sql: str) -> list[str]:
    """Build SQL for the document columns from expressions for a forecast day and one of its entries."""
    location_cols = _sql_select_fields("document.location", LOCATION_FIELDS)
    return [
        *location_cols,
        f"{day_sql}.date AS forecast_date",
        *_sql_select_fields(entry_sql, ENTRY_FIELDS),
    ]


def flatten(df: DataFrame) -> DataFrame:
    """Parse ``body``, adding a ``readable`` flag and the columns of its first day's first entry."""
    day_sql = "get(document.forecast.forecastday, 0)"
    return with_document(df).selectExpr(
        "* EXCEPT (document)",
        "document IS NOT NULL AS readable",
        *document_columns(day_sql, f"get({day_sql}.hour, 0)"),
    )
