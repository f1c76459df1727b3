"""Place queries over the observations in a data folder. Any output is written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.places import directory, rain
from skyledger.sources.datasets import load
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import write_table


def city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned directory that tracks each city id's name, location and time zone changes."""
    versions = directory.build_city_versions(load(spark, data_dir, "observations"))
    return write_table(
        versions, create_scratch_folder(spark, "directory"), "city_versions"
    )


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city ids that refer to the same place, following renames and moves transitively."""
    return directory.find_alias_groups(load(spark, data_dir, "observations"))


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five nearest neighbours, for use as fallbacks when its data is missing."""
    return directory.find_nearest_cities(load(spark, data_dir, "observations"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track connected areas of rain across space and time."""
    return rain.track_rain_systems(load(spark, data_dir, "observations"))
