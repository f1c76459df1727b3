"""One least-squares model per city or country, all fitted in a single aggregation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, expr, sin

from skyledger.functions.limits import is_plausible
from skyledger.operators.regression import least_squares


def fit_daily_temperature_curves(
    observations: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Fit a 24-hour sinusoid for each city with at least ``min_hours`` distinct hours of day."""
    valid_df = observations.filter("city_id IS NOT NULL AND hour BETWEEN 0 AND 23")
    angle = col("hour") * (2 * math.pi / 24)
    harmonics = {"cos_coef": cos(angle), "sin_coef": sin(angle)}
    hours_seen = expr("bit_count(bit_or(shiftleft(1, hour))) AS hours_seen")
    curves = least_squares(
        valid_df.filter(is_plausible("temperature_c")),
        ["city_id"],
        "temperature_c",
        harmonics,
        hours_seen,
    )
    return curves.filter(col("hours_seen") >= min_hours).selectExpr(
        "city_id",
        "readings",
        "intercept AS base_temp",
        *harmonics,
        "hypot(cos_coef, sin_coef) AS amplitude",
        "rmse",
    )


def fit_visibility_models(
    observations: DataFrame, min_readings: int = 100
) -> DataFrame:
    """Fit a per-country linear regression of visibility on rain, humidity and cloud cover."""
    valid_df = observations
    for measure in ("visibility_km", "precipitation_mm", "humidity", "cloud_cover"):
        valid_df = valid_df.filter(is_plausible(measure))
    predictors = {
        "precipitation_coef": col("precipitation_mm"),
        "humidity_coef": col("humidity"),
        "cloud_coef": col("cloud_cover"),
    }
    return (
        least_squares(valid_df, ["country"], "visibility_km", predictors)
        .filter(col("readings") >= min_readings)
        .select("country", "readings", "intercept", *predictors, "rmse")
    )
