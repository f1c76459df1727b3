"""City directory: version history, alias groups and nearest neighbours."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, row_number, struct

from skyledger.functions.geo import has_valid_coordinates
from skyledger.operators.components import with_component
from skyledger.operators.joins import prepare_for_skew_join
from skyledger.operators.neighbors import nearest_neighbors
from skyledger.operators.ranking import latest_per_group
from skyledger.operators.runs import runs
from skyledger.operators.series import block_of, readings_by_block
from skyledger.schemas import LOCATION_FIELDS
from skyledger.sources.scratch import materialize

ATTRIBUTES = list(LOCATION_FIELDS)

# Two ids are aliases if they ever matched on both columns of either pair.
ALIAS_MATCH_KEYS = (["latitude", "longitude"], ["city_name", "country"])


def build_city_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city id's attributes, with version numbers and validity ranges.

    Versions are numbered within time blocks and then offset, so that an id whose attributes
    change with every reading does not cause task skew.
    """
    series = readings_by_block(observations, "city_name", optional=ATTRIBUTES[1:])
    versions = materialize(
        runs(series, struct(*ATTRIBUTES)).withColumn("block", block_of("start_epoch")),
        "versions",
    )
    city_window = Window.partitionBy("city_id").orderBy("block")
    offsets = (
        versions.groupBy("city_id", "block")
        .agg(count("*").alias("versions"), F.min("start_epoch").alias("opens"))
        .select(
            "city_id",
            "block",
            (F.sum("versions").over(city_window) - col("versions")).alias(
                "earlier_versions"
            ),
            lead("opens").over(city_window).alias("next_block_opens"),
        )
    )
    block_window = Window.partitionBy("city_id", "block").orderBy("start_epoch")
    return versions.join(offsets, ["city_id", "block"]).select(
        "city_id",
        (col("earlier_versions") + row_number().over(block_window))
        .cast("int")
        .alias("version"),
        "state.*",
        col("start_epoch").alias("valid_from"),
        coalesce(lead("start_epoch").over(block_window), "next_block_opens").alias(
            "valid_to"
        ),
        "readings",
    )


def _build_alias_edges(locations: DataFrame, match_keys: list[str]) -> DataFrame:
    """Link each id to the smallest id with the same keys; a star graph connects them without all pairs."""
    candidates = locations.select("city_id", *match_keys).dropna()
    min_ids = prepare_for_skew_join(
        candidates.groupBy(match_keys).agg(F.min("city_id").alias("dst"))
    )
    return candidates.join(min_ids, match_keys).selectExpr("city_id AS src", "dst")


def find_alias_groups(observations: DataFrame) -> DataFrame:
    """Group city ids into connected components linked by shared coordinates or by name and country."""
    columns = [name for keys in ALIAS_MATCH_KEYS for name in keys]
    city_rows = observations.filter("city_id IS NOT NULL").select("city_id", *columns)
    locations = materialize(city_rows.distinct(), "sightings")
    edges = reduce(
        DataFrame.union,
        (_build_alias_edges(locations, keys) for keys in ALIAS_MATCH_KEYS),
    )
    ids = locations.select("city_id").distinct()
    members = materialize(with_component(ids, "city_id", edges), "members")
    groups = members.groupBy("component").agg(
        F.min("city_id").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(prepare_for_skew_join(groups), "component").drop("component")


def get_latest_positions(observations: DataFrame) -> DataFrame:
    """Return the latest valid coordinates for each city id."""
    valid_rows = observations.filter(
        col("city_id").isNotNull() & has_valid_coordinates()
    )
    coordinates = ["latitude", "longitude"]
    latest = latest_per_group(
        valid_rows, ["city_id"], "timestamp_epoch", "processing_time", *coordinates
    )
    return latest.select("city_id", *coordinates)


def find_nearest_cities(observations: DataFrame, k: int = 5) -> DataFrame:
    """Find each city's ``k`` nearest neighbours, with no distance limit."""
    return nearest_neighbors(get_latest_positions(observations), "city_id", k)
