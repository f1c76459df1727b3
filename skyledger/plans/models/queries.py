"""Model queries over the observations in a data folder. Models are saved to a scratch folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.plans.models import climate, faults, fits, forecasts, imputation
from skyledger.sources.datasets import load
from skyledger.sources.scratch import materialize, create_scratch_folder

# Train/test cutoff: forecasts are trained on data before this timestamp and tested on the rest.
HOLD_OUT_FROM = int(datetime(2024, 5, 1, tzinfo=UTC).timestamp())


def diurnal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth daily temperature curve for each city."""
    return fits.fit_daily_temperature_curves(load(spark, data_dir, "observations"))


def visibility_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress visibility on precipitation, humidity and cloud cover for each country."""
    return fits.fit_visibility_models(load(spark, data_dir, "observations"))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a six-hour temperature forecast model, then score the held-out dates."""
    observations = load(spark, data_dir, "observations")
    examples = materialize(forecasts.temperature_examples(observations), "examples")
    model_path = f"{create_scratch_folder(spark, 'models')}/temperature"
    forecasts.train_temperature(examples, HOLD_OUT_FROM, model_path)
    held_out = examples.filter(col("timestamp_epoch") >= HOLD_OUT_FROM)
    return forecasts.predict_temperature(held_out, model_path)


def rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-hour rain model, then score the held-out dates."""
    observations = load(spark, data_dir, "observations")
    examples = materialize(forecasts.rain_examples(observations), "examples")
    model_path = f"{create_scratch_folder(spark, 'models')}/rain"
    forecasts.train_rain(examples, HOLD_OUT_FROM, model_path)
    held_out = examples.filter(col("timestamp_epoch") >= HOLD_OUT_FROM)
    return forecasts.predict_rain(held_out, model_path)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate types."""
    return climate.cluster_climates(load(spark, data_dir, "observations"))


def learned_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps in each city's hourly series from its history and its neighbours."""
    return imputation.impute_series(load(spark, data_dir, "observations"))


def learned_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an anomaly detection model and score every reading for provider faults."""
    features = materialize(
        faults.build_fault_features(load(spark, data_dir, "observations")), "features"
    )
    model = faults.train_fault_model(features, create_scratch_folder(spark, "models"))
    return faults.score_faults(features, model)
