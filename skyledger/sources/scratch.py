"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skyledger.session import configured
from skyledger.sources import filesystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_roots: dict[str, str] = {}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _get_scratch_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_roots:
        _scratch_roots[app_id] = filesystem.create_temp_folder(
            spark, get_shared_root(spark), "skyledger"
        )
    return _scratch_roots[app_id]


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that exists for the lifetime of the application."""
    return filesystem.create_unique_folder(spark, _get_scratch_root(spark), label)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    # These shuffle files are never reused; Spark would otherwise keep them until garbage collection.
    with configured(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage.

    Unlike a checkpoint, the written table has a known size and supports column pruning.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate ``metrics`` during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(rows.observe(observation, *metric_columns), label),
        observation.get,
    )


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running jobs do not accumulate files."""
    spark = rows.sparkSession
    with filesystem.work_folder(spark, _get_scratch_root(spark), label) as folder:
        yield _write_and_reload(rows, folder)
