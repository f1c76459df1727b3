"""Schema drift profiling: the fields and types in raw documents, regardless of the fixed schema."""

import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, udf, when

from skyledger.functions.json_values import is_json_object, json_skeleton

_JSON_TYPES = {str: "string", int: "number", bool: "boolean", type(None): "null"}
_LEAVES_SCHEMA = "array<struct<path: string, json_type: string, per_document: bigint>>"


def _count_leaves(shape: str) -> list[tuple[str, str, int]]:
    """Count the scalar values in a JSON skeleton by path and JSON type."""
    leaf_counts = Counter()
    stack = list(json.loads(shape).items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        else:
            leaf_counts[path, _JSON_TYPES[type(value)]] += 1
    return [(*leaf, count) for leaf, count in leaf_counts.items()]


def profile_fields(puts: DataFrame) -> DataFrame:
    """Report counts and first/last seen times for each leaf path and JSON type across all puts.

    There are few distinct document shapes, so the scan tasks pre-aggregate by shape. No built-in
    function traverses arbitrarily nested JSON, so a Python UDF does it once per distinct shape.
    """
    shapes = puts.groupBy(json_skeleton("body").alias("shape")).agg(
        F.count("*").alias("documents"),
        F.min("last_modified").alias("first_seen"),
        F.max("last_modified").alias("last_seen"),
    )
    # As a filter, this predicate would be pushed below the aggregation and parse every document.
    valid_shape = when(is_json_object("shape"), col("shape")).otherwise("{}")
    count_leaves_udf = udf(_count_leaves, _LEAVES_SCHEMA, useArrow=True)
    return (
        shapes.select("*", inline(count_leaves_udf(valid_shape)))
        .groupBy("path", "json_type")
        .agg(
            F.sum(col("per_document") * col("documents")).alias("occurrences"),
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
