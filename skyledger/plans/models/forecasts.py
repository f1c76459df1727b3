"""Temperature and rain forecasts, each using a single Spark ML model for all cities.

Features use only readings at least one forecast horizon before the target. Models are trained on
the examples before a cutoff and saved; scoring needs only the saved model.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from skyledger.functions.limits import clamp, is_plausible, null_if_out_of_range
from skyledger.functions.times import HOUR
from skyledger.operators.series import (
    READING_KEYS,
    with_lookback_columns,
    readings,
    value_before,
)

# Lag pairs, in hours before the target, for the temperature difference features. The first three
# compare today with earlier days; the rest smooth noise in the required 6- and 24-hour lags.
_LAG_PAIRS = (
    (6, 30),
    (6, 54),
    (6, 78),
    (6, 24),
    (7, 6),
    (23, 24),
    (25, 24),
    (48, 24),
    (72, 24),
)
# Clamp differences to this many degrees so that outliers cannot dominate the fit.
_MAX_LAG_DIFF = 15.0
_SKY = ("humidity", "cloud_cover", "pressure_mb")
_RIDGE = 1e-3


def _build_features(values: list[Column]) -> Column:
    """Build the feature array, imputing nulls with 0 because the features are zero-centred."""
    return array(*(coalesce(v.cast("double"), lit(0.0)) for v in values)).alias(
        "features"
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _build_training_set(examples: DataFrame, cutoff_epoch: int) -> DataFrame:
    train_df = examples.filter(col("timestamp_epoch") < cutoff_epoch)
    if train_df.isEmpty():
        raise ValueError(
            f"there are no examples before epoch {cutoff_epoch} to train on"
        )
    return _vectorize_features(train_df)


def temperature_examples(observations: DataFrame) -> DataFrame:
    """Build labelled examples from in-range temperatures that have exact 6- and 24-hour lags."""
    lags = sorted({lag for pair in _LAG_PAIRS for lag in pair})
    history = with_lookback_columns(
        readings(observations.filter(is_plausible("temperature_c")), "temperature_c"),
        max(lags) * HOUR,
        **{f"ago_{lag}": value_before("temperature_c", lag * HOUR) for lag in lags},
    )

    def clamp_diff(left: str, right: str) -> Column:
        return clamp(F.expr(f"{left} - {right}"), -_MAX_LAG_DIFF, _MAX_LAG_DIFF)

    return history.filter("ago_6 IS NOT NULL AND ago_24 IS NOT NULL").select(
        *READING_KEYS,
        col("temperature_c").alias("actual_c"),
        col("ago_24").alias("yesterday_c"),
        clamp_diff("temperature_c", "ago_24").alias("label"),
        _build_features(
            [clamp_diff(f"ago_{lag_a}", f"ago_{lag_b}") for lag_a, lag_b in _LAG_PAIRS]
        ),
    )


def train_temperature(examples: DataFrame, cutoff_epoch: int, model_path: str) -> None:
    """Train and save a linear regression that predicts the 24-hour temperature change."""
    regression = LinearRegression(solver="normal", regParam=_RIDGE)
    regression.fit(_build_training_set(examples, cutoff_epoch)).save(model_path)


def predict_temperature(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's actual temperature and the saved model's six-hour-ahead forecast."""
    scored = LinearRegressionModel.load(model_path).transform(
        _vectorize_features(examples)
    )
    return scored.selectExpr(
        *READING_KEYS, "actual_c", "yesterday_c + prediction AS predicted_c"
    )


def rain_examples(observations: DataFrame) -> DataFrame:
    """Build labelled examples from in-range precipitation readings with an exact 1-hour lag."""
    valid_df = observations.filter(is_plausible("precipitation_mm"))
    series = readings(valid_df, "precipitation_mm", optional=_SKY)
    lag_cols = {
        f"{measure}_{hours}": value_before(measure, hours * HOUR)
        for measure in ("precipitation_mm", *_SKY)
        for hours in (1, 2)
    }
    history = with_lookback_columns(
        series.withColumns({m: null_if_out_of_range(m) for m in _SKY}),
        2 * HOUR,
        **lag_cols,
    )
    feature_exprs = [
        "precipitation_mm_1 > 0",
        "precipitation_mm_2 > 0",
        "log1p(precipitation_mm_1)",
        "log1p(precipitation_mm_1) - log1p(precipitation_mm_2)",
        "humidity_1 - 70",
        "humidity_1 - humidity_2",
        "cloud_cover_1 - 60",
        "cloud_cover_1 - cloud_cover_2",
        "pressure_mb_1 - 1013",
        "pressure_mb_1 - pressure_mb_2",
    ]
    return history.filter("precipitation_mm_1 IS NOT NULL").select(
        *READING_KEYS,
        F.expr("double(precipitation_mm > 0) AS label"),
        _build_features([F.expr(expr) for expr in feature_exprs]),
    )


def train_rain(examples: DataFrame, cutoff_epoch: int, model_path: str) -> None:
    """Train and save a logistic regression that predicts rain from the previous two hours."""
    regression = LogisticRegression(regParam=_RIDGE, tol=1e-4)
    regression.fit(_build_training_set(examples, cutoff_epoch)).save(model_path)


def predict_rain(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's rain label and the saved model's one-hour-ahead rain probability."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _vectorize_features(examples)
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return scored.select(*READING_KEYS, F.expr("label = 1 AS rained"), probability)
