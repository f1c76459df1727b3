"""Physical limits and range checks for weather measures."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Inclusive (min, max) bounds for each measure.
LIMITS = {
    "temperature_c": (-90.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure_mb": (850.0, 1100.0),
    "wind_speed_kph": (0.0, math.inf),
    "precipitation_mm": (0.0, math.inf),
    "cloud_cover": (0.0, 100.0),
    "visibility_km": (0.0, math.inf),
    "uv_index": (0.0, math.inf),
}

# Allowed mismatch between the provider's Celsius and Fahrenheit values, in degrees Fahrenheit.
UNIT_TOLERANCE = 0.25


def is_plausible(measure: str) -> Column:
    """Check whether a measure is within its limits; null if the measure is null."""
    return col(measure).between(*LIMITS[measure])


def null_if_out_of_range(measure: str) -> Column:
    """Return the measure as a double, or null if it is out of range."""
    return when(is_plausible(measure), col(measure).cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def fahrenheit(celsius: str = "temperature_c") -> Column:
    """Convert a Celsius column to degrees Fahrenheit."""
    return 1.8 * col(celsius) + 32


def temperature_unit_diff() -> Column:
    """Return ``temperature_f`` minus the Fahrenheit equivalent of ``temperature_c``."""
    return col("temperature_f") - fahrenheit()
