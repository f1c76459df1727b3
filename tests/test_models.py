"""Check regression fits against NumPy and evaluate trained models on held-out readings."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least, lit, pmod, when

from skyledger.functions.limits import LIMITS, is_plausible
from skyledger.functions.times import DAY, HOUR
from skyledger.operators.series import READING_KEYS, readings
from skyledger.plans.models import climate, faults, forecasts, imputation, queries, sql
from skyledger.schemas import MEASURES
from skyledger.sources.datasets import load
from tests.builders import observation, table
from tests.compare import assert_tables_equal, to_records, run_sql, values


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def numpy_fit(samples: list[list[float]]) -> tuple[list[float], float]:
    target, *features = np.array(samples).T
    design = np.column_stack([np.ones(len(target)), *features])
    weights = np.linalg.lstsq(design, target)[0]
    return list(weights), math.sqrt(np.mean((design @ weights - target) ** 2))


def test_diurnal_cycle_fit_matches_numpy(spark, data_dir):
    fits = to_records(queries.diurnal_cycle_fit(spark, data_dir))
    cities = to_records(run_sql(sql.DIURNAL_SAMPLES, data_dir))
    assert cities
    for fit, (city, samples) in zip(fits, cities, strict=True):
        weights, rmse = numpy_fit(samples)
        expected = (city, len(samples), *weights, math.hypot(*weights[1:]), rmse)
        assert fit == pytest.approx(expected, abs=1e-8)


def test_visibility_regression_matches_numpy(spark, data_dir):
    fits = to_records(queries.visibility_regression(spark, data_dir))
    countries = to_records(run_sql(sql.VISIBILITY_SAMPLES, data_dir))
    assert countries
    for fit, (country, samples) in zip(fits, countries, strict=True):
        weights, rmse = numpy_fit(samples)
        assert fit == pytest.approx((country, len(samples), *weights, rmse), abs=1e-8)


def join_targets(
    predictions_df: DataFrame, statement: str, data_dir: str
) -> pd.DataFrame:
    predictions_pdf = to_pandas(predictions_df)
    targets_pdf = run_sql(statement, data_dir).to_pandas()
    joined_pdf = predictions_pdf.merge(
        targets_pdf, on=READING_KEYS, validate="1:1", suffixes=("", "_target")
    )
    assert len(joined_pdf) == len(predictions_pdf) == len(targets_pdf) > 0
    assert joined_pdf.notna().all(axis=None)
    return joined_pdf


def test_temperature_forecast_beats_persistence_baselines(spark, sample_dir):
    predictions_df = queries.temperature_forecast(spark, sample_dir)
    pdf = join_targets(predictions_df, sql.TEMPERATURE_TARGETS, sample_dir)
    estimates = pdf[["predicted_c", "six_hours_ago", "a_day_ago"]]
    assert pdf.actual_c.equals(pdf.temperature_c)
    assert estimates.sub(pdf.actual_c, axis=0).abs().mean().idxmin() == "predicted_c"


def test_rain_forecast_beats_base_rate(spark, sample_dir):
    pdf = join_targets(
        queries.rain_next_hour(spark, sample_dir), sql.RAIN_TARGETS, sample_dir
    )
    brier_scores = (
        pdf[["probability", "usual_share"]].sub(pdf.rained.astype(int), axis=0) ** 2
    ).mean()
    assert pdf.rained.equals(pdf.rained_target)
    assert pdf.probability.between(0, 1).all()
    assert brier_scores.probability <= 0.6 * brier_scores.usual_share


@pytest.mark.parametrize(
    ("examples", "horizon"),
    [(forecasts.temperature_examples, 6), (forecasts.rain_examples, 1)],
)
def test_features_do_not_leak_data_within_forecast_horizon(spark, examples, horizon):
    def get_latest_features(changed_from: int) -> list[float]:
        rows = [
            observation(
                hours=h, **dict.fromkeys(MEASURES, h % 7 + 5 * (h >= changed_from))
            )
            for h in range(101)
        ]
        return values(
            examples(table(spark, "observations", rows)), *READING_KEYS, "features"
        )[-1]

    baseline = get_latest_features(changed_from=101)
    assert get_latest_features(changed_from=101 - horizon) == baseline
    assert get_latest_features(changed_from=100 - horizon) != baseline


def test_training_excludes_data_at_or_after_cutoff(spark, folder):
    def make_examples(holdout_amplitude: int) -> DataFrame:
        amplitudes = ((h, 3 if h < 0 else holdout_amplitude) for h in range(-200, 100))
        rows = [
            observation(hours=h, temperature_c=amplitude * math.sin(h / 5))
            for h, amplitude in amplitudes
        ]
        return forecasts.temperature_examples(table(spark, "observations", rows))

    for amplitude in (3, 30):
        forecasts.train_temperature(
            make_examples(amplitude), queries.HOLD_OUT_FROM, f"{folder}/{amplitude}"
        )
    assert_tables_equal(
        *(
            forecasts.predict_temperature(make_examples(3), f"{folder}/{n}")
            for n in (3, 30)
        )
    )
    with pytest.raises(ValueError, match="no examples"):
        forecasts.train_temperature(make_examples(3), 0, f"{folder}/none")
    assert not Path(folder, "none").exists()


def test_climate_clusters_converge_with_low_inertia(spark, data_dir):
    clustered_df = queries.climate_clusters(spark, data_dir)
    assert_tables_equal(
        clustered_df.drop("cluster"), run_sql(sql.CLIMATE_PROFILES, data_dir)
    )
    pdf = to_pandas(clustered_df)
    features = pdf[list(climate.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(pdf.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.99
    assert (
        distances[pdf.index, pdf.cluster].sum() <= 0.6 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_rare_climates_get_separate_clusters_in_imbalanced_data(spark, kinds):
    fixed_measures = {"humidity": 50, "precipitation_mm": 0.1, "wind_speed_kph": 3.0}
    temperatures = [*range(kinds), *[0] * 200]
    rows = [
        observation(f"c{n}", temperature_c=t, **fixed_measures)
        for n, t in enumerate(temperatures)
    ]
    clustered_df = climate.cluster_climates(table(spark, "observations", rows))
    assert len(set(values(clustered_df, "cluster"))) == kinds


def test_imputation_beats_hourly_mean_in_simulated_outage(spark, sample_dir):
    observations_df = load(spark, sample_dir, "observations")
    outage_start = queries.HOLD_OUT_FROM + pmod(F.hash("city_id"), lit(7)) * DAY
    in_outage = col("timestamp_epoch").between(outage_start, outage_start + 2 * DAY)
    imputed_pdf = to_pandas(imputation.impute_series(observations_df.where(~in_outage)))

    valid_df = readings(
        observations_df.where(is_plausible("temperature_c")), "temperature_c"
    )
    truth_pdf = to_pandas(valid_df.withColumn("hidden", in_outage))
    group_keys = [truth_pdf.city_id, truth_pdf.timestamp_epoch % DAY]
    truth_pdf["usual"] = (
        truth_pdf.temperature_c.mask(truth_pdf.hidden)
        .groupby(group_keys)
        .transform("mean")
    )
    joined_pdf = (
        truth_pdf[truth_pdf.hidden]
        .dropna()
        .merge(imputed_pdf, on=READING_KEYS, suffixes=("", "_filled"))
    )
    mae = (
        joined_pdf[["temperature_c_filled", "usual"]]
        .sub(joined_pdf.temperature_c, axis=0)
        .abs()
        .mean()
    )
    assert len(joined_pdf) > 1_000
    assert mae.temperature_c_filled < 0.7 * mae.usual
    for measure, limits in LIMITS.items():
        assert imputed_pdf[measure].dropna().between(*limits).all()


def test_imputation_preserves_readings_and_each_city_time_range(spark):
    location = {"latitude": 1.0, "longitude": 1.0}
    short_series = [(0, 10.0), (1, -99.9), (4, 14.0), (4, 14.0)]
    rows = [
        observation("short", hours, temperature_c=value, **location)
        for hours, value in short_series
    ]
    rows += [observation("long", hours, **location) for hours in (-4_000, 2)]
    rows += [
        observation("nowhere"),
        observation(None),
        observation("long", timestamp_epoch=None),
    ]
    imputed_pdf = to_pandas(
        imputation.impute_series(table(spark, "observations", rows))
    )

    by_city = imputed_pdf.sort_values(READING_KEYS).groupby("city_id")
    assert by_city.size().to_dict() == {"long": 4_003, "nowhere": 1, "short": 5}
    assert set(by_city.timestamp_epoch.diff().dropna()) == {HOUR}
    assert imputed_pdf.temperature_c.notna().all() and imputed_pdf.humidity.isna().all()
    series = by_city.get_group("short")
    assert list(series.imputed.map(list)) == [[], *[["temperature_c"]] * 3, []]
    assert list(series.temperature_c.iloc[[0, -1]]) == [10.0, 14.0]


def test_imputation_keeps_outlier_timestamps_without_extending_series(spark):
    outlier_epochs = {
        "zero": 0,
        "before": -7_200,
        "far": 5 * 10**9,
        "extreme": 2**63 - 1,
        "alby": 3_600,
    }
    rows = [
        observation(city, timestamp_epoch=epoch)
        for city, epoch in outlier_epochs.items()
    ]
    rows += [observation(hours=hours) for hours in (0, 2)]
    rows += [observation("old", -24 * 365 * 60 + hours) for hours in (0, 2)]
    imputed_df = imputation.impute_series(table(spark, "observations", rows))
    assert values(imputed_df.where("misdated"), *READING_KEYS) == sorted(
        outlier_epochs.items()
    )
    assert (
        values(imputed_df.where("NOT misdated"), "city_id")
        == ["alby"] * 3 + ["old"] * 3
    )
    assert set(values(imputed_df, "temperature_c")) == {20.0}


def test_unreported_measure_is_imputed_from_neighbors(spark):
    location = {"latitude": 1.0, "longitude": 1.0}
    rows = [observation("damp", hours, humidity=80, **location) for hours in (0, 1)]
    rows += [
        observation("mute", h, temperature_f=f, **location)
        for h, f in enumerate((68.1, 99.0))
    ]
    imputed_df = imputation.impute_series(table(spark, "observations", rows)).where(
        "city_id = 'mute'"
    )
    assert values(imputed_df, "imputed", "humidity", "temperature_f") == [
        (["humidity"], 80.0, 68.1),
        (["humidity", "temperature_f"], 80.0, 68.0),
    ]


def test_out_of_range_readings_are_flagged_as_likely_faults(spark, sample_dir):
    readings_df = readings(load(spark, sample_dir, "observations"), optional=MEASURES)
    out_of_range_df = readings_df.where(~least(*map(is_plausible, LIMITS)))
    scores_df = queries.learned_fault_scores(spark, sample_dir)
    flags = values(scores_df.join(out_of_range_df, READING_KEYS), "likely_fault")
    assert len(flags) > 20 and all(flags)


def test_injected_faults_are_flagged_with_correct_measure(spark, sample_dir, folder):
    # Each injected fault keeps its measure within the physical limits.
    fault_exprs = {
        "pressure_mb": col("pressure_mb") - 100,
        "temperature_f": col("temperature_f") + 5,
        "visibility_km": col("visibility_km") + 40,
    }
    faulty_measure = get(lit(list(fault_exprs)), pmod(F.hash(*READING_KEYS), lit(600)))
    observations_df = load(spark, sample_dir, "observations").withColumns(
        {
            name: when(faulty_measure == name, expr).otherwise(col(name))
            for name, expr in fault_exprs.items()
        }
    )
    features_df = faults.build_fault_features(observations_df)
    scores_df = faults.score_faults(
        features_df, faults.train_fault_model(features_df, folder)
    )
    pdf = to_pandas(scores_df.withColumn("planted", faulty_measure))
    faulty_pdf = pdf[pdf.planted.notna()]
    unmodified_pdf = pdf[pdf.planted.isna()]
    assert (
        faulty_pdf.likely_fault & (faulty_pdf.suspect_measure == faulty_pdf.planted)
    ).mean() > 0.9
    assert unmodified_pdf.likely_fault.mean() < 0.02


def test_every_reading_has_a_non_null_fault_flag(spark, awkward_dir):
    scores_df = queries.learned_fault_scores(spark, awkward_dir)
    expected_keys_df = (
        load(spark, awkward_dir, "observations")
        .select(READING_KEYS)
        .dropna()
        .distinct()
    )
    assert_tables_equal(
        scores_df.where("likely_fault IS NOT NULL").select(READING_KEYS),
        expected_keys_df,
    )


def test_neighbor_blocks_are_compressed_losslessly(spark):
    rng = np.random.default_rng(5)
    grid = np.full((imputation._BLOCK_HOURS, len(LIMITS)), np.nan)
    grid[:, 0] = rng.normal(15, 3, len(grid)).round(1)
    grid[:3, 0] = math.pi, -0.0, 5e-324
    rows = [
        observation(timestamp_epoch=n * HOUR, temperature_c=c)
        for n, c in enumerate(grid.T[0])
    ]
    packed_df = imputation._pack_blocks(table(spark, "observations", rows))
    neighbors_df = spark.sql(
        "SELECT 'near' AS city_id, 'alby' AS neighbor_id, 1L AS distance_m"
    )
    neighbor_blocks = imputation._get_neighbor_blocks(packed_df, neighbors_df).toArrow()
    assert neighbor_blocks.nbytes < 4 * len(rows)
    assert (
        imputation._decompress_grid(neighbor_blocks["measures"][0].as_py()).tobytes()
        == grid.tobytes()
    )
