"""Register table partitions and restrict reads to the declared partition domain."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, length

from skyledger.functions.times import calendar_date, instant, now_micros, utc_date
from skyledger.operators.joins import lookup_join
from skyledger.schemas import SLOT
from skyledger.sources.catalog import ExternalTable
from skyledger.sources.tables import PARTITION_BY_DATE

FIRST_DATE = "2024-01-01"


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    layout: Sequence[str] = PARTITION_BY_DATE,
) -> ExternalTable:
    """Register the external table, then discover and verify new partitions. Idempotent."""
    table = ExternalTable(spark, name, location, layout)
    table.declare()
    table.verify(table.discover())
    return table


def summarize_dates(observations: DataFrame) -> DataFrame:
    """Compute per-date metrics for reconciling a registered table with its source."""
    return observations.groupBy("source_date").agg(
        count("*").alias("row_count"),
        count_distinct("city_id").alias("cities"),
        F.min("city_id").alias("first_city_id"),
        F.max("hour").alias("max_hour"),
    )


def filter_to_domain(
    observations: DataFrame,
    cities: DataFrame | Collection[str],
    first_date: str = FIRST_DATE,
) -> DataFrame:
    """Filter to the given cities, hours 0-23 and zero-padded dates from ``first_date`` to today.

    Cities have no natural range, so at least one is required. Pass either a collection of IDs,
    which is pushed down to the scan like the other predicates, or a DataFrame of any size with a
    ``city_id`` column.
    """
    date = col("source_date")
    today = utc_date(instant(now_micros())).cast("string")
    is_iso_date = (length(date) == len("yyyy-MM-dd")) & calendar_date(date).isNotNull()
    in_range = date.between(first_date, today) & col("hour").between(0, 23)
    filtered_df = observations.filter(in_range & is_iso_date)
    if isinstance(cities, DataFrame):
        city_ids = cities.select("city_id").dropna()
        if not city_ids.isEmpty():
            return lookup_join(filtered_df, city_ids.distinct(), ["city_id"])
    elif cities:
        return filtered_df.filter(col("city_id").isin(*cities))
    raise ValueError("a read through the partition domain must name at least one city")


def run_sql(
    statement: str, observations: DataFrame, cities: DataFrame | Collection[str]
) -> DataFrame:
    """Run a SQL statement against a ``processed`` temp view restricted by ``filter_to_domain``."""
    filter_to_domain(observations, cities).createOrReplaceTempView("processed")
    return observations.sparkSession.sql(statement)


def summarize_slots(observations: DataFrame) -> DataFrame:
    """Return the row count and mean temperature for each slot."""
    return observations.groupBy(SLOT).agg(
        count("*").alias("row_count"), avg("temperature_c").alias("avg_temp")
    )
