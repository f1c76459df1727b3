"""Per-city time series, partitioned into time blocks so that no task holds a full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence

from skyledger.functions.times import DAY
from skyledger.operators.ranking import latest_per_group
from skyledger.operators.sizing import reduce_skewed_groups, tasks_for

READING_KEYS = ["city_id", "timestamp_epoch"]
BLOCK_KEYS = ["city_id", "block"]
BLOCK_SECONDS = 64 * DAY


def readings(
    observations: DataFrame, *columns: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with nulls in the keys or ``columns``, then deduplicate by city and timestamp.

    Keeps the most recently processed row, breaking ties by the highest values.
    """
    value_cols = [*columns, *optional]
    deduplicated = latest_per_group(
        _drop_null_readings(observations, columns),
        READING_KEYS,
        "processing_time",
        *value_cols,
    )
    return deduplicated.select(*READING_KEYS, *value_cols)


def readings_by_block(
    observations: DataFrame, *columns: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Return ``readings`` with a ``block`` column, partitioned as in ``latest_by_block``."""
    value_cols = [*columns, *optional]
    valid_df = _drop_null_readings(observations, columns).select(
        *READING_KEYS, "processing_time", *value_cols
    )
    deduplicated = latest_by_block(
        valid_df, "timestamp_epoch", "processing_time", *value_cols
    )
    return deduplicated.drop("processing_time")


def latest_by_block(df: DataFrame, time_col: str, *order_by: str) -> DataFrame:
    """Add a ``block`` column and keep the latest row per city and ``time_col`` in each block.

    A single shuffle co-locates each block's rows, with the partition count based on the row count.
    Subsequent windows and aggregations over ``BLOCK_KEYS`` need no additional shuffle.
    """

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return latest_per_group(input_df, [*BLOCK_KEYS, time_col], *order_by)

    reduced_df, row_count = reduce_skewed_groups(
        df.withColumn("block", block_of()), BLOCK_KEYS, deduplicate
    )
    return deduplicate(
        reduced_df.repartition(tasks_for(df.sparkSession, row_count), *BLOCK_KEYS)
    )


def _drop_null_readings(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    return observations.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*READING_KEYS, *columns])
    )


def block_of(epoch: Column | str = "timestamp_epoch") -> Column:
    """Return the index of the time block that contains ``epoch``."""
    return floor((col(epoch) if isinstance(epoch, str) else epoch) / BLOCK_SECONDS)


def block_window() -> WindowSpec:
    """Return a window partitioned by city and block, ordered by timestamp."""
    return Window.partitionBy("city_id", "block").orderBy("timestamp_epoch")


def with_lookback_columns(
    series: DataFrame, seconds: int, **columns: Column
) -> DataFrame:
    """Add ``columns`` computed over ``block_window()`` with a lookback of at most ``seconds``.

    Readings near the end of a block are replicated into the next, so that lookbacks are correct
    across block boundaries.
    """
    blocks = sequence(block_of(), block_of(col("timestamp_epoch") + float(seconds)))
    return (
        series.withColumn("block", explode(blocks))
        .withColumns(columns)
        .filter(col("block") == block_of())
        .drop("block")
    )


def value_before(column: str, seconds: int) -> Column:
    """Return the value exactly ``seconds`` earlier, or null. Use in ``with_lookback_columns``."""
    return F.max(column).over(block_window().rangeBetween(-seconds, -seconds))
