"""Strict JSON parsing: no trailing content and no coercion between strings, numbers and booleans.

The ``sql_*`` functions take and return SQL strings. They nest once per schema field, so building
the expression as a string sends it to Spark in one call instead of hundreds.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, from_json, lit, regexp_replace
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WHITESPACE = r"[ \t\r\n]*"

# Sentinel appended to detect where the JSON value ends. It is random so the input cannot forge it.
END_MARKER = f"end_{secrets.token_hex(8)}"

_NON_STRING_PATTERN = r"^(?:[\[{]|(?:true|false|-?[\d.]+(?:[eE][-+]?\d+)?)$)"

_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING_CONTENT = f"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=[ \t\r\n,\]}])"
# From the end of the previous match: keys and punctuation ($1), then a string (quote $2) or number.
_NEXT_SCALAR = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"{JSON_WHITESPACE}:)*+)'
    rf'(?:("){_STRING_CONTENT}"|{_NUMBER})'
)


def _is_single_json_value(json_col: str, data_type: str, marker: str) -> Column:
    """Check that ``json_col`` holds one JSON value of ``data_type``, the same type as ``marker``.

    Spark's parsers ignore anything after the first value. To detect trailing content, the input is
    parsed as the first element of an array and accepted only if the appended marker comes second.
    """
    parsed = from_json(
        concat(lit("["), json_col, lit(f",{marker}]")),
        f"array<{data_type}>",
        STRICT_JSON_OPTIONS,
    )
    expected_tail = from_json(lit(f"[{marker}]"), f"array<{data_type}>")
    return F.slice(parsed, 2, 2).eqNullSafe(expected_tail)


def _starts_with_object(json_col: str) -> Column:
    return col(json_col).rlike(rf"\A{JSON_WHITESPACE}\{{")


def is_json_object(json_col: str) -> Column:
    """Check whether the column holds exactly one JSON object; false for null.

    The parser validates and skips fields outside the struct schema without materializing them.
    """
    data_type = f"struct<{END_MARKER}: boolean>"
    marker = f'{{"{END_MARKER}":true}}'
    return _starts_with_object(json_col) & _is_single_json_value(
        json_col, data_type, marker
    )


def is_json(json_col: str) -> Column:
    """Check whether the column holds exactly one JSON value; false for null."""
    is_non_object = ~_starts_with_object(json_col) & _is_single_json_value(
        json_col, "string", f'"{END_MARKER}"'
    )
    return is_json_object(json_col) | is_non_object


def json_skeleton(json_col: str) -> Column:
    """Replace every JSON string value with ``"0"`` and every number with ``0``.

    Only well-formed values are replaced, so the result is valid JSON if and only if the input is.
    """
    return regexp_replace(json_col, _NEXT_SCALAR, r"$1$2\0$2")


def sql_variant_field(variant: str, name: str) -> str:
    """Extract a variant object's field. Null only if absent: a JSON null is still a variant."""
    return f"try_variant_get({variant}, '$.{name}')"


def _with_variant_leaves(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_with_variant_leaves(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{f.name}: {_with_variant_leaves(f.dataType)}' for f in data_type)}>"
    return "variant"


def _sql_rebuild_variant(parsed: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        items = f"transform({parsed}, item -> {_sql_rebuild_variant('item', data_type.elementType)})"
        return f"to_variant_object({items})"
    if isinstance(data_type, StructType):
        pairs = (
            f"'{f.name}', {_sql_rebuild_variant(f'{parsed}.{f.name}', f.dataType)}"
            for f in data_type
        )
        return f"to_variant_object(map_filter(map({', '.join(pairs)}), (k, v) -> v IS NOT NULL))"
    return parsed


def sql_parse_variant(json_expr: str, schema: StructType) -> str:
    """Parse JSON as a variant, keeping the last value of any duplicate key listed in ``schema``.

    The variant parser rejects input with a duplicate key at any depth. Only in that case are the
    schema's fields parsed individually and reassembled.
    """
    parsed = f"from_json({json_expr}, '{_with_variant_leaves(schema)}')"
    reassembled = f"transform(array({parsed}), whole -> {_sql_rebuild_variant('whole', schema)})[0]"
    return f"coalesce(try_parse_json({json_expr}), {reassembled})"


def _sql_matches_type(variant: str, data_type: DataType) -> str:
    """Build a predicate excluding JSON types that a cast to ``data_type`` would silently coerce."""
    if isinstance(data_type, DoubleType):
        return f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN')"
    expected_type = "STRING" if isinstance(data_type, StringType) else "BIGINT"
    return f"schema_of_variant({variant}) = '{expected_type}'"


def sql_strict_cast(variant: str, data_type: DataType) -> str:
    """Cast a variant to ``data_type``, with null for missing values and JSON type mismatches."""
    if isinstance(data_type, ArrayType):
        items = f"try_cast({variant} AS array<variant>)"
        return f"transform({items}, item -> {sql_strict_cast('item', data_type.elementType)})"
    if not isinstance(data_type, StructType):
        return f"try_cast(if({_sql_matches_type(variant, data_type)}, {variant}, NULL) AS {data_type.simpleString()})"
    if any(isinstance(field.dataType, (ArrayType, StructType)) for field in data_type):
        field_exprs = (
            f"{sql_strict_cast(sql_variant_field(variant, f.name), f.dataType)} {f.name}"
            for f in data_type
        )
        return f"struct({', '.join(field_exprs)})"
    names_by_type: dict[DataType, list[str]] = {}
    for field in data_type:
        names_by_type.setdefault(field.dataType, []).append(f"'{field.name}'")
    type_predicate = " OR ".join(
        f"k IN ({', '.join(names)}) AND {_sql_matches_type('v', field_type)}"
        for field_type, names in names_by_type.items()
    )
    valid_fields = f"map_filter(try_cast({variant} AS map<string, variant>), (k, v) -> {type_predicate})"
    return f"try_cast(to_variant_object({valid_fields}) AS {data_type.simpleString()})"


def sql_may_be_coerced(parsed: str, data_type: DataType) -> str:
    """Check if ``from_json`` may have coerced a number, boolean, array or object to a string."""
    if isinstance(data_type, ArrayType):
        return f"exists({parsed}, item -> {sql_may_be_coerced('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        candidate_fields = (
            f
            for f in data_type
            if isinstance(f.dataType, (ArrayType, StructType, StringType))
        )
        predicates = (
            sql_may_be_coerced(f"{parsed}.{f.name}", f.dataType)
            for f in candidate_fields
        )
        return " OR ".join(predicates) or "false"
    return f"{parsed} RLIKE r'{_NON_STRING_PATTERN}'"
