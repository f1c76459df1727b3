"""Rain systems: areas of rain that are contiguous in space and time."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, expr, struct

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.times import HOUR
from skyledger.operators.components import with_component
from skyledger.sources.scratch import materialize

_CELL_KEYS = ["hour_number", "north", "east"]
# Adjacency is symmetric, so only half of a cell's 26 neighbour offsets are needed.
_FORWARD_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _cell_id(hour_offset: int = 0, lat_offset: int = 0, lon_offset: int = 0) -> Column:
    """Return the id of a row's grid cell, shifted by the given offsets. Longitude wraps around."""
    parts = f"hour_number + {hour_offset}, north + {lat_offset}, pmod(east + {lon_offset}, 360)"
    return expr(f"concat_ws('/', {parts})")


def track_rain_systems(observations: DataFrame, min_mm: float = 1.0) -> DataFrame:
    """Return one row per connected component of rain cells, each one degree square by one hour."""
    rain_cells = materialize(
        observations.filter(
            has_valid_coordinates() & (col("precipitation_mm") >= min_mm)
        )
        .filter("timestamp_epoch IS NOT NULL")
        .groupBy(
            expr(f"floor(timestamp_epoch / {HOUR}) AS hour_number"),
            expr("int(floor(latitude)) AS north"),
            expr("int(if(longitude = 180, -180, floor(longitude))) AS east"),
            "city_id",
        )
        .agg(F.max("precipitation_mm").alias("peak_mm"))
        .withColumn("cell", _cell_id()),
        "wet-cells",
    )
    cells = rain_cells.select("cell", *_CELL_KEYS).distinct()
    neighbor_id = explode(array(*(_cell_id(*offset) for offset in _FORWARD_OFFSETS)))
    edges = cells.select(col("cell").alias("src"), neighbor_id.alias("dst")).join(
        cells.selectExpr("cell AS dst"), "dst", "left_semi"
    )
    return (
        with_component(rain_cells, "cell", edges)
        .groupBy("component")
        .agg(
            F.min(struct(*_CELL_KEYS)).alias("start"),
            F.max("hour_number").alias("end_hour"),
            count_distinct("cell").alias("cells"),
            count_distinct("city_id").alias("cities"),
            F.max("peak_mm").alias("peak_mm"),
        )
        .selectExpr(
            "start.hour_number AS start_hour",
            "start.north AS start_lat",
            "start.east AS start_lon",
            "end_hour",
            "cells",
            "cities",
            "peak_mm",
        )
    )
