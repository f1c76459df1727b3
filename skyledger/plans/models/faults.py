"""Detect faulty readings with multivariate anomaly scores.

Normal weather is modelled as one multivariate Gaussian for each of four regimes: wet or dry, day or
night. Temperature and pressure are expressed as deviations from the city's baseline at that time,
so one model covers all climates. The score is the Mahalanobis distance over non-null measures.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    sqrt,
    when,
)

from skyledger.functions.limits import (
    LIMITS,
    UNIT_TOLERANCE,
    is_plausible,
    null_if_out_of_range,
    temperature_unit_diff,
)
from skyledger.functions.times import DAY, HOUR
from skyledger.operators.series import READING_KEYS, readings
from skyledger.schemas import MEASURES
from skyledger.sources.tables import write_table

FAULT_SCORE_THRESHOLD = 8.0

_REGIMES = 4
# A city's baseline is its mean at the same hour of day within a period of this length.
_LEVEL_SECONDS = 32 * DAY
# The provider's resolution for each feature, which sets a lower bound on its variance.
_RESOLUTION = dict.fromkeys(MEASURES, 0.5) | {
    "temperature_f": 0.05,
    "wind_speed_kph": 0.1,
    "precipitation_mm": 0.05,
    "uv_index": 0.1,
}
_PAIRS = list(combinations_with_replacement(range(len(MEASURES)), 2))


def _signed_sqrt(measure: str) -> Column:
    """Reduce skew with a signed square root, scaling negative values so they become outliers."""
    return when(col(measure) < 0, -10).otherwise(1) * sqrt(F.abs(measure))


def _deviation_from_baseline(measure: str) -> Column:
    epoch = col("timestamp_epoch")
    period = floor(epoch / _LEVEL_SECONDS)
    hour_of_day = floor(epoch / HOUR) % 24
    baseline = avg(null_if_out_of_range(measure)).over(
        Window.partitionBy("city_id", period, hour_of_day)
    )
    # Fall back to the midpoint of the valid range when the window has no in-range values.
    return col(measure) - coalesce(baseline, lit(sum(LIMITS[measure]) / 2))


def build_fault_features(observations: DataFrame) -> DataFrame:
    """Compute each reading's model features, ``regime`` and ``credible`` validity flag."""
    features = {
        "temperature_c": _deviation_from_baseline("temperature_c"),
        "temperature_f": temperature_unit_diff(),
        "pressure_mb": _deviation_from_baseline("pressure_mb"),
        **{
            m: _signed_sqrt(m)
            for m in ("wind_speed_kph", "precipitation_mm", "uv_index")
        },
    }
    checks = [
        *map(is_plausible, LIMITS),
        F.abs(temperature_unit_diff()) <= UNIT_TOLERANCE,
    ]
    return readings(observations, optional=MEASURES).select(
        *READING_KEYS,
        expr("if(precipitation_mm > 0, 2, 0) + if(uv_index > 0, 1, 0)").alias("regime"),
        least(*checks).alias("credible"),
        *(features.get(m, col(m)).cast("double").alias(m) for m in MEASURES),
    )


def train_fault_model(features: DataFrame, folder: str) -> DataFrame:
    """Write the per-regime moments of complete, credible readings to the ``fault_model`` table."""
    products = (expr(f"sum({MEASURES[i]} * {MEASURES[j]})") for i, j in _PAIRS)
    model = (
        features.filter("credible")
        .dropna()
        .groupBy("regime")
        .agg(
            count("*").alias("readings"),
            array(*map(F.sum, MEASURES)).alias("sums"),
            array(*products).alias("products"),
        )
    )
    return write_table(model, folder, "fault_model")


def _fit_gaussian(moments: Row) -> tuple[np.ndarray, np.ndarray]:
    products = np.zeros((len(MEASURES), len(MEASURES)))
    rows, columns = zip(*_PAIRS)
    products[rows, columns] = products[columns, rows] = moments.products
    mean = np.array(moments.sums) / moments.readings
    variance_floor = np.diag([_RESOLUTION[measure] ** 2 for measure in MEASURES])
    return mean, products / moments.readings - np.outer(mean, mean) + variance_floor


def _score_batches(
    gaussians: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.column_stack(
            [batch[m].to_numpy(zero_copy_only=False) for m in MEASURES]
        )
        present = ~np.isnan(values)
        regime = batch["regime"].to_numpy()
        # Readings with the same regime and null pattern share one precision matrix.
        group_keys = present @ (1 << np.arange(len(MEASURES))) * len(gaussians) + regime
        score = np.zeros(len(values))
        suspect_idx = np.zeros(len(values), int)
        all_null = ~present.any(axis=1)
        for row_idx in (
            np.flatnonzero(group_keys == key)
            for key in np.unique(group_keys[~all_null])
        ):
            col_idx = np.flatnonzero(present[row_idx[0]])
            mean, covariance = gaussians[regime[row_idx[0]]]
            precision = np.linalg.inv(covariance[np.ix_(col_idx, col_idx)])
            deviations = values[np.ix_(row_idx, col_idx)] - mean[col_idx]
            weighted = deviations @ precision
            score[row_idx] = np.sqrt(np.maximum((weighted * deviations).sum(axis=1), 0))
            # Pick the measure with the largest standardized residual, conditional on the others.
            suspect_idx[row_idx] = col_idx[
                np.argmax(weighted**2 / np.diag(precision), axis=1)
            ]
        suspect_names = pa.array(MEASURES).take(pa.array(suspect_idx, mask=all_null))
        yield (
            batch.select([*READING_KEYS, "credible"])
            .append_column("fault_score", pa.array(score, mask=all_null))
            .append_column("suspect_measure", suspect_names)
        )


def score_faults(
    features: DataFrame, model: DataFrame, threshold: float = FAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each reading's ``fault_score``, most anomalous measure and ``likely_fault`` flag.

    Readings with no measures get a null score and are flagged. Readings that are not ``credible``
    are flagged regardless of score. Regimes unseen in training fall back to the most common regime.
    """
    moments = sorted(model.collect(), key=lambda row: row.readings)
    if not moments:
        raise ValueError("the fault model was trained on no complete, credible reading")
    by_regime = {row.regime: row for row in moments}
    gaussians = [
        _fit_gaussian(by_regime.get(regime, moments[-1])) for regime in range(_REGIMES)
    ]
    scores = features.mapInArrow(
        partial(_score_batches, gaussians),
        "city_id string, timestamp_epoch bigint, credible boolean, "
        "fault_score double, suspect_measure string",
    )
    is_faulty = col("credible").eqNullSafe(False) | (col("fault_score") > threshold)
    return scores.withColumn("likely_fault", coalesce(is_faulty, lit(True))).drop(
        "credible"
    )
