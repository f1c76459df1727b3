"""Build a complete hourly series per city by imputing missing or out-of-range measures.

An estimate is the sum of three components, fitted per city, measure and time block:

* the city's normal (mean value) for that hour of day;
* the regional anomaly, predicted from the nearest cities' anomalies in the same hour, which
  keeps the estimate useful during a long outage;
* the residual, interpolated from the readings before and after the gap with autoregressive
  decay, which improves accuracy for short gaps.

Spark finds the neighbours, packs each block's readings into one row and joins it to the cities
that need it. Each model uses one block of one city and its neighbours, so its size is fixed. A block
is shuffled once for each city that uses it as a neighbour, so it is losslessly compressed first.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType

from skyledger.functions.limits import (
    LIMITS,
    UNIT_TOLERANCE,
    clamp,
    fahrenheit,
    null_if_out_of_range,
)
from skyledger.functions.times import DAY, HOUR, calendar_date
from skyledger.operators.joins import salted_join
from skyledger.operators.series import (
    BLOCK_KEYS,
    BLOCK_SECONDS,
    READING_KEYS,
    block_of,
    latest_by_block,
)
from skyledger.operators.sizing import tasks_for
from skyledger.plans.places.directory import find_nearest_cities
from skyledger.schemas import BIGINT, DOUBLE, STRING, struct_of
from skyledger.sources.scratch import materialize, materialize_with_metrics

IMPUTED_COLUMNS = list(LIMITS)

_BLOCK_HOURS = BLOCK_SECONDS // HOUR
# Distance-based prior: a neighbour this far away is assumed to explain half the variance.
_HALF_WEIGHT_DISTANCE_M = 200_000.0
# Weight of that prior, as an equivalent number of overlapping hours.
_PRIOR_HOURS = 12
_MAX_CORRELATION = 0.999
# ``estimated`` is a bitmask: bit i is set if ``IMPUTED_COLUMNS[i]`` was imputed.
_IMPUTED_SCHEMA = struct_of(
    city_id=STRING,
    timestamp_epoch=BIGINT,
    estimated=BIGINT,
    misdated=BooleanType(),
    **dict.fromkeys(["observed_f", *IMPUTED_COLUMNS], DOUBLE),
)


def impute_series(observations: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Return an hourly series from each city's first to last reading, with all measures as doubles.

    In-range values are unchanged; ``imputed`` lists the estimated columns. A measure that a city
    never reports is estimated from its neighbours, and stays null only if they lack it too.
    ``temperature_f`` is kept if consistent with ``temperature_c``, and otherwise derived from it.

    A reading whose timestamp is not within a day of its ``source_date`` is flagged as ``misdated``.
    It is excluded from the city's time range, so an outlier timestamp does not extend the series.
    """
    packed, metrics = materialize_with_metrics(
        _pack_blocks(observations), "blocks", readings=F.sum(size("readings"))
    )
    num_partitions = tasks_for(packed.sparkSession, metrics["readings"] or 0)
    neighbor_blocks = _get_neighbor_blocks(
        packed, find_nearest_cities(observations, num_neighbors)
    )
    sources = packed.drop("readings").unionByName(
        neighbor_blocks, allowMissingColumns=True
    )
    filled = (
        _get_blocks_to_impute(packed)
        .repartition(num_partitions, *BLOCK_KEYS)
        .groupBy(BLOCK_KEYS)
        .cogroup(sources.repartition(num_partitions, *BLOCK_KEYS).groupBy(BLOCK_KEYS))
        .applyInArrow(_impute_block, _IMPUTED_SCHEMA)
    )
    names = [
        when(getbit("estimated", lit(i)) == 1, name)
        for i, name in enumerate(IMPUTED_COLUMNS)
    ]
    units_match = F.abs(col("observed_f") - fahrenheit()) <= UNIT_TOLERANCE
    return filled.withColumns(
        {m: clamp(col(m), *LIMITS[m]) for m in IMPUTED_COLUMNS}
    ).select(
        *READING_KEYS,
        *IMPUTED_COLUMNS,
        when(units_match, col("observed_f"))
        .otherwise(fahrenheit())
        .alias("temperature_f"),
        array_compact(array(*names, when(~units_match, "temperature_f"))).alias(
            "imputed"
        ),
        "misdated",
    )


def _pack_blocks(observations: DataFrame) -> DataFrame:
    """Collect the last processed row of each hour into one ``readings`` array per city and block.

    ``measures`` and ``details`` hold the same readings as compressed hourly grids.
    """
    day_offset = floor(col("timestamp_epoch") / DAY) - unix_date(
        calendar_date("source_date")
    )
    derived = {
        "hour_number": _hour_number(),
        "on_date": day_offset.between(-1, 1).eqNullSafe(True),
    }
    measures = {m: null_if_out_of_range(m) for m in IMPUTED_COLUMNS}
    cleaned = observations.dropna(subset=READING_KEYS).withColumns(derived | measures)
    value_columns = ["timestamp_epoch", *IMPUTED_COLUMNS, "temperature_f"]
    return (
        latest_by_block(
            cleaned, "hour_number", "on_date", "processing_time", *value_columns
        )
        .groupBy(BLOCK_KEYS)
        .agg(collect_list(struct(*value_columns, "on_date")).alias("readings"))
        .withColumn(
            "grids",
            arrow_udf(_build_grids, "measures binary, details binary")("readings"),
        )
        .select(*BLOCK_KEYS, "readings", "grids.*")
    )


def _build_grids(blocks: pa.Array) -> pa.Array:
    """Build each block's compressed measures and details (second of hour, Fahrenheit, ``on_date``) grids."""
    measures, details = [], []
    for block in blocks:
        seconds, grid = _unpack(block.values, _BLOCK_HOURS)
        detail_fields = [
            np.asarray(block.values.field(name))
            for name in ("temperature_f", "on_date")
        ]
        detail_grid = np.full((_BLOCK_HOURS, 3), np.nan)
        detail_grid[seconds // HOUR % _BLOCK_HOURS] = np.column_stack(
            [seconds % HOUR, *detail_fields]
        )
        measures.append(_compress_grid(grid))
        details.append(_compress_grid(detail_grid))
    columns = [pa.array(column, pa.binary()) for column in (measures, details)]
    return pa.StructArray.from_arrays(columns, ["measures", "details"])


def _compress_grid(grid: np.ndarray) -> bytes:
    """Compress a block's grid using dictionary encoding, delta-encoded indices and zlib."""
    dictionary, indices = np.unique(grid.T.ravel().view(np.int64), return_inverse=True)
    deltas = np.diff(indices, prepend=0).astype("<u2")
    byte_planes = deltas.view(np.uint8).reshape(-1, 2).T
    return zlib.compress(
        bytes([grid.shape[1]]) + byte_planes.tobytes() + dictionary.tobytes(), level=1
    )


def _decompress_grid(compressed: bytes) -> np.ndarray:
    """Restore the exact grid encoded by ``_compress_grid``."""
    payload = zlib.decompress(compressed)
    num_cells = payload[0] * _BLOCK_HOURS
    deltas = (
        np.frombuffer(payload, np.uint8, 2 * num_cells, 1)
        .reshape(2, -1)
        .T.ravel()
        .view("<u2")
    )
    dictionary = np.frombuffer(payload[1 + 2 * num_cells :], np.float64)
    return dictionary[deltas.cumsum(dtype=np.uint16)].reshape(-1, _BLOCK_HOURS).T.copy()


def _hour_number() -> Column:
    return floor(col("timestamp_epoch") / HOUR)


def _get_neighbor_blocks(packed: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the blocks of each city's neighbours, with a ``closeness`` weight from 0 to 1."""
    closeness = 1 / (1 + F.pow(col("distance_m") / _HALF_WEIGHT_DISTANCE_M, 2))
    weights = neighbors.select("neighbor_id", "city_id", closeness.alias("closeness"))
    neighbor_blocks = packed.selectExpr("city_id AS neighbor_id", "block", "measures")
    return salted_join(
        neighbor_blocks, materialize(weights, "neighbors"), "neighbor_id"
    ).drop("neighbor_id")


def _get_blocks_to_impute(packed: DataFrame) -> DataFrame:
    """Return every block a city spans or has a reading in, with its time range and ``usual_day`` normals."""
    valid_epoch = when(col("on_date"), col("timestamp_epoch"))
    block_range = coalesce(sequence(block_of("first"), block_of("last")), array())
    return (
        packed.select("city_id", "block", inline("readings"))
        .groupBy("city_id", (pmod(_hour_number(), lit(24)) * HOUR).alias("time_of_day"))
        .agg(
            F.min(valid_epoch).alias("first"),
            F.max(valid_epoch).alias("last"),
            collect_set("block").alias("blocks"),
            *(avg(m).alias(m) for m in IMPUTED_COLUMNS),
        )
        .groupBy("city_id")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            collect_list(struct("time_of_day", *IMPUTED_COLUMNS)).alias("usual_day"),
            flatten(collect_list("blocks")).alias("block"),
        )
        .withColumn("block", explode(array_union(block_range, "block")))
        .toDF("city_id", "first", "last", "usual_day", "block")
    )


def _impute_block(target: pa.Table, sources: pa.Table) -> pa.Table:
    """Impute one block of one city. Arrays have a row per hour and a column per measure."""
    if not len(target):
        return to_arrow_schema(_IMPUTED_SCHEMA).empty_table()
    (city,) = target.drop_columns("usual_day").to_pylist()
    observed, details = (
        np.full((_BLOCK_HOURS, width), np.nan) for width in (len(IMPUTED_COLUMNS), 3)
    )
    neighbors = []
    for source in sources.to_pylist():
        if source["closeness"]:
            neighbors.append(
                (source["closeness"], _decompress_grid(source["measures"]))
            )
        elif source["details"]:
            observed = _decompress_grid(source["measures"])
            details = _decompress_grid(source["details"])
    estimate = _estimate(
        observed, _unpack(target["usual_day"][0].values, 24)[1], neighbors
    )
    is_imputed = np.isnan(observed) & ~np.isnan(estimate)
    filled = np.where(is_imputed, estimate, observed)

    hour_numbers = city["block"] * _BLOCK_HOURS + np.arange(_BLOCK_HOURS)
    first_epoch, last_epoch = (
        (HOUR, 0) if city["first"] is None else (city["first"], city["last"])
    )
    in_range = (hour_numbers >= first_epoch // HOUR) & (
        hour_numbers <= last_epoch // HOUR
    )
    second_of_hour, observed_f, on_date = details.T
    has_reading = ~np.isnan(second_of_hour)
    epochs = hour_numbers * HOUR + np.where(
        has_reading, second_of_hour, last_epoch % HOUR
    ).astype(np.int64)
    columns = {
        "city_id": pa.repeat(city["city_id"], _BLOCK_HOURS),
        "timestamp_epoch": epochs,
        "estimated": is_imputed @ (1 << np.arange(len(IMPUTED_COLUMNS))),
        "misdated": on_date == 0,
        "observed_f": pa.array(observed_f, from_pandas=True),
        **{
            name: pa.array(filled[:, i], from_pandas=True)
            for i, name in enumerate(IMPUTED_COLUMNS)
        },
    }
    return pa.table(columns).filter(in_range | has_reading)


def _estimate(
    observed: np.ndarray,
    baseline: np.ndarray,
    neighbors: list[tuple[float, np.ndarray]],
) -> np.ndarray:
    """Estimate every hour and measure of a block as normal + regional anomaly + residual."""
    baseline = np.where(np.isnan(baseline), _mean(baseline, np.nan), baseline)
    baseline = np.where(
        np.isnan(baseline), _neighbor_hourly_normals(neighbors), baseline
    )
    anomalies = [
        (weight, grid - _hourly_normals(grid, 0.0, usual_weight=0))
        for weight, grid in neighbors
    ]
    estimate = _hourly_normals(observed, baseline, usual_weight=1)
    estimate += _estimate_regional_anomaly(observed - estimate, anomalies)
    return estimate + _interpolate_residuals(observed - estimate)


def _neighbor_hourly_normals(neighbors: list[tuple[float, np.ndarray]]) -> np.ndarray:
    """Average the neighbours' hour-of-day normals, weighted by closeness; NaN where none has data."""
    weighted_sum, total_weight = np.zeros((2, 24, len(IMPUTED_COLUMNS)))
    for closeness, values in neighbors:
        normals = _mean(values.reshape(-1, 24, len(IMPUTED_COLUMNS)), np.nan)
        normals = np.where(np.isnan(normals), _mean(normals, np.nan), normals)
        weighted_sum += closeness * np.nan_to_num(normals)
        total_weight += closeness * ~np.isnan(normals)
    return _safe_divide(weighted_sum, total_weight, np.nan)


def _unpack(readings: pa.StructArray, num_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack readings into their times in seconds and an hourly grid of measures, NaN where missing."""
    seconds, *measures = (
        np.asarray(readings.field(field)) for field in [0, *IMPUTED_COLUMNS]
    )
    grid = np.full((num_hours, len(measures)), np.nan)
    grid[seconds // HOUR % num_hours] = np.column_stack(measures)
    return seconds, grid


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float = 0.0
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, default),
        where=denominator > 1e-12,
    )


def _mean(values: np.ndarray, default: float = 0.0) -> np.ndarray:
    return _safe_divide(
        np.nansum(values, axis=0), np.sum(~np.isnan(values), axis=0), default
    )


def _hourly_normals(
    values: np.ndarray, baseline: np.ndarray | float, usual_weight: int
) -> np.ndarray:
    """Compute the block's mean per hour of day, counting ``baseline`` as ``usual_weight`` extra days."""
    days = values.reshape(-1, 24, len(IMPUTED_COLUMNS))
    total = np.nansum(days, axis=0) + usual_weight * baseline
    return np.tile(
        _safe_divide(total, np.sum(~np.isnan(days), axis=0) + usual_weight),
        (len(days), 1),
    )


def _estimate_regional_anomaly(
    anomaly: np.ndarray, neighbors: list[tuple[float, np.ndarray]]
) -> np.ndarray:
    """Predict a city's anomalies by regressing on each neighbour's, giving better fits more weight."""
    weighted_sum = np.zeros_like(anomaly)
    total_weight = np.zeros_like(anomaly)
    for closeness, neighbor_anomaly in neighbors:
        is_missing = np.isnan(anomaly + neighbor_anomaly)
        x = np.where(is_missing, np.nan, neighbor_anomaly)
        y = np.where(is_missing, np.nan, anomaly)
        mean_x, mean_y = _mean(x), _mean(y)
        covariance = _mean(x * y) - mean_x * mean_y
        slope = _safe_divide(covariance, _mean(x * x) - mean_x**2)
        r_squared = slope * _safe_divide(covariance, _mean(y * y) - mean_y**2)

        shrinkage = _PRIOR_HOURS / (_PRIOR_HOURS + np.sum(~is_missing, axis=0))
        slope += shrinkage * (closeness - slope)
        r_squared += shrinkage * (closeness - r_squared)
        weight = ~np.isnan(neighbor_anomaly) * (
            r_squared / (1 - _MAX_CORRELATION * r_squared)
        )
        weighted_sum += weight * np.nan_to_num(
            mean_y + slope * (neighbor_anomaly - mean_x)
        )
        total_weight += weight
    return _safe_divide(weighted_sum, total_weight)


def _interpolate_residuals(residuals: np.ndarray) -> np.ndarray:
    """Interpolate residuals across each gap from the readings on either side, using an AR(1) model."""
    is_observed = ~np.isnan(residuals)
    rho = _safe_divide(
        _mean(residuals[1:] * residuals[:-1]), _mean(residuals**2)
    ).clip(0, _MAX_CORRELATION)
    hour = np.arange(len(residuals))[:, None]
    prev_hour = np.maximum.accumulate(np.where(is_observed, hour, -1))
    next_hour = np.minimum.accumulate(
        np.where(is_observed, hour, len(residuals))[::-1]
    )[::-1]

    padded = np.vstack([residuals, np.zeros(len(IMPUTED_COLUMNS))])
    before, after = (
        np.take_along_axis(padded, indices, axis=0)
        for indices in (prev_hour, next_hour)
    )
    a = (prev_hour >= 0) * rho ** (hour - prev_hour)
    b = (next_hour < len(residuals)) * rho ** (next_hour - hour)
    return _safe_divide(
        a * (1 - b * b) * before + b * (1 - a * a) * after, 1 - (a * b) ** 2
    )
