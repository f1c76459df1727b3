"""Optimizer barrier that prevents Catalyst from inlining expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` as a top-level column that downstream filters and aggregates cannot inline.

    Catalyst inlines a column's expression into each filter on it, which would re-parse documents,
    and into aggregates, which would sort entire documents. Generators are never inlined.
    """
    return explode(array(expr))
