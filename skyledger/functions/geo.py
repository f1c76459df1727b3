"""Geospatial column expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check whether a row's latitude and longitude are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z``, avoiding special cases at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def great_circle_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two ``latitude``/``longitude`` structs."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(
        least(
            sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon,
            lit(1.0),
        )
    )
    return 2 * EARTH_RADIUS_M * asin(half_chord)
