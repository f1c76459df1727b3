"""Exact k-nearest-neighbour search on the globe, without a cross join.

Coordinates are mapped to the unit sphere and indexed in a hierarchical grid of cubic cells. The
smallest cell around a point that contains enough places bounds its search radius, and an equi-join
then visits only the cells within that radius. None of that cell's subcells around the point has
enough places, so few points share it as their bound: the number of searches in which a place is a
candidate depends on ``k`` and the number of grid levels, not on local density.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from skyledger.functions.geo import EARTH_RADIUS_M, great_circle_m, unit_vector
from skyledger.operators.joins import prepare_for_skew_join
from skyledger.operators.ranking import top_n_per_group
from skyledger.sources.scratch import materialize

_AXES = ("x", "y", "z")
_GRID_CELL_KEYS = ["level", *(f"cube_{axis}" for axis in _AXES)]
# A cell at level n has an edge length of 2 ** -n Earth radii; the finest is about three metres.
_FINEST_LEVEL = 21
_DIAMETER = 2.0
# Distances are rounded to whole metres, so pad the search radius to include ties.
_TIE_MARGIN = 1.5 / EARTH_RADIUS_M


def _grid_cell_index(coordinate: Column) -> Column:
    return floor(coordinate * F.pow(lit(2.0), "level"))


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))


def _group_by_position(places: DataFrame, num_nearest: int) -> DataFrame:
    """Group places by position, keeping the lowest ``num_nearest`` IDs as possible neighbours."""
    return (
        top_n_per_group(places, ["site"], ["id"], num_nearest, "rank")
        .groupBy("site")
        .agg(collect_list("id").alias("ids"))
        .withColumns(unit_vector("site.latitude", "site.longitude"))
    )


def _search_radii(grid_index: DataFrame, num_nearest: int) -> DataFrame:
    """Compute a Euclidean radius per site that is guaranteed to contain ``num_nearest`` places."""
    cell_stats = grid_index.groupBy(*_GRID_CELL_KEYS).agg(
        F.sum(size("ids")).alias("places"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    max_distance = _euclidean_norm(
        [expr(f"greatest({a} - low_{a}, high_{a} - {a})") for a in _AXES]
    )
    upper_bound = when(col("places") >= num_nearest, max_distance).otherwise(_DIAMETER)
    return (
        grid_index.join(prepare_for_skew_join(cell_stats), _GRID_CELL_KEYS)
        .groupBy("site", *_AXES)
        .agg((F.min(upper_bound) + _TIE_MARGIN).alias("reach"))
    )


def _search_cells(radii: DataFrame) -> DataFrame:
    """List the cells to search for each site, at the grid level that matches its search radius."""
    level = greatest(lit(0), least(floor(-log2("reach")), lit(_FINEST_LEVEL)))
    cells = radii.withColumn("level", level.cast("int"))
    for axis in _AXES:
        cell_range = sequence(
            _grid_cell_index(col(axis) - col("reach")),
            _grid_cell_index(col(axis) + col("reach")),
        )
        cells = cells.withColumn(f"cube_{axis}", explode(cell_range))
    return cells.select(
        *_GRID_CELL_KEYS,
        "reach",
        col("site").alias("origin"),
        struct(*_AXES).alias("centre"),
    )


def nearest_neighbors(places: DataFrame, key: str, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each place, excluding the place itself.

    Expects one ``latitude`` and ``longitude`` per key. Returns the key, a 1-based ``position``,
    ``neighbor_id`` and ``distance_m`` in whole metres. Ties are broken by the lowest ID.
    """
    num_nearest = k + 1
    site = struct("latitude", "longitude").alias("site")
    places = materialize(places.select(col(key).alias("id"), site), "places")
    grid_index = (
        _group_by_position(places, num_nearest)
        .withColumn("level", explode(sequence(lit(0), lit(_FINEST_LEVEL))))
        .withColumns({f"cube_{axis}": _grid_cell_index(col(axis)) for axis in _AXES})
    )
    distance = F.round(great_circle_m(col("origin"), col("site"))).cast("bigint")
    candidates = (
        _search_cells(_search_radii(grid_index, num_nearest))
        .join(grid_index, _GRID_CELL_KEYS)
        .filter(
            _euclidean_norm([col(a) - col(f"centre.{a}") for a in _AXES])
            <= col("reach")
        )
        .select(
            "origin", distance.alias("distance_m"), explode("ids").alias("neighbor_id")
        )
    )
    nearest_by_site = (
        top_n_per_group(
            candidates, ["origin"], ["distance_m", "neighbor_id"], num_nearest, "rank"
        )
        .groupBy(col("origin").alias("site"))
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbor_id"))).alias(
                "closest"
            )
        )
    )
    neighbors = F.slice(
        F.filter("closest", lambda x: x["neighbor_id"] != col("id")), 1, k
    )
    return (
        places.join(nearest_by_site, "site")
        .select("id", posexplode(neighbors).alias("offset", "near"))
        .selectExpr(
            f"id AS {key}",
            "offset + 1 AS position",
            "near.neighbor_id",
            "near.distance_m",
        )
    )
