"""Top-N selection per group.

Spark pushes a ``row_number`` limit down to every map task before the shuffle, so each task sends
at most ``n`` rows per group to the reducer, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, ranked from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_group(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per group in descending ``order_by`` order, with nulls last."""
    return top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def earliest_per_group(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per group in ascending ``order_by`` order."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
