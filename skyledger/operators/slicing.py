"""Split a table into consecutive time slices for incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros


def time_slice_bounds(df: DataFrame, time_col: str, num_slices: int) -> list[int]:
    """Return sorted, inclusive upper bounds for ``num_slices`` time slices, in epoch microseconds.

    The last bound is the maximum timestamp. Bounds are quantiles of the distinct timestamps, so
    fewer are returned only if there are too few distinct values, not because of skew.
    """
    if num_slices < 1:
        raise ValueError("a table cannot be cut into fewer than one part")
    quantiles = [(i - 1e-9) / num_slices for i in range(1, num_slices)] + [1.0]
    timestamps = df.select(unix_micros(time_col).alias("micros")).distinct()
    return sorted(
        set(timestamps.agg(percentile_approx("micros", quantiles)).first()[0] or [])
    )
