"""The models are accurate on data they have not seen, and cannot peek at it."""

import pytest
from pyspark.sql import functions as F

from airlattice.functions.clock import epoch_hour, time_literal
from airlattice.models import clustering, forecast, hour_effects, imputation
from airlattice.queries import estimates, learning
from airlattice.sources.dataset import load
from tests import guarantees
from tests.support import assert_same_rows, at, collect_sorted_rows, shared_dataset


@pytest.fixture
def score(spark):
    def run(query):
        data_dir = shared_dataset("sf0.01")
        return getattr(guarantees, query.__name__)(
            query(spark, data_dir).toArrow(), data_dir
        )

    return run


@pytest.fixture
def readings(spark):
    return load(spark, shared_dataset("sf0.001"), "readings")


def mirrored(readings, condition):
    return readings.withColumn("aqi", F.expr(f"if({condition}, 100 - aqi, aqi)"))


def make_hourly_readings(spark, locations, value):
    """Five days of hourly readings; ``value`` may use the location ``n`` and the hour ``h``."""
    hours = spark.range(locations * 120).selectExpr("id div 120 AS n", "id % 120 AS h")
    return hours.selectExpr(
        "double(n) AS latitude",
        "0d AS longitude",
        "timestamp_seconds(h * 3600) AS datetime",
        f"bigint({value}) AS aqi",
        "'uAQI' AS aqi_code",
    )


def test_forecast_beats_no_change(score):
    assert score(learning.forecast_six_hours_ahead) <= 0.9


def test_warning_ranks_and_calibrates(score):
    area, relative_error = score(learning.poor_air_warning)
    assert area >= 0.8
    assert relative_error < 1


def test_clusters_explain_most_of_the_variance(score):
    assert score(learning.cluster_daily_profiles) <= 0.3


def test_imputation_beats_the_location_mean(score):
    assert score(learning.impute_missing_aqi) <= 0.5


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_location_percentiles,
        estimates.approx_area_percentiles,
        estimates.approx_daily_coverage,
    ],
)
def test_sketches_hold_their_bounds_once_they_compress(score, query):
    score(query)


@pytest.mark.parametrize(
    ("backtest", "prediction", "lead"),
    [
        (forecast.backtest_forecast, "predicted_aqi", 6),
        (forecast.backtest_warning, "probability", 0),
    ],
)
def test_later_values_do_not_change_a_prediction(readings, backtest, prediction, lead):
    now = time_literal(at("2024-02-24 18:00"))
    before, after = (
        backtest(data, learning.TRAINING_CUTOFF)
        .where(f"hour_start <= {now} + INTERVAL {lead} HOURS")
        .select("latitude", "longitude", "hour_start", prediction)
        for data in (
            readings,
            mirrored(readings, f"datetime >= {now} + INTERVAL 1 HOUR"),
        )
    )
    assert not before.isEmpty()
    assert_same_rows(after, before)


def test_held_out_values_do_not_change_an_estimate(readings):
    draw = (
        f"{epoch_hour('datetime')} + floor(latitude * 1000) + floor(longitude * 1000)"
    )
    before, after = (
        imputation.impute_hours(data).drop("actual_aqi")
        for data in (readings, mirrored(readings, f"({draw}) % 10 = 0"))
    )
    assert_same_rows(after, before)


def test_an_unmeasured_location_follows_its_area(spark):
    readings = make_hourly_readings(spark, 3, "if(n = 0, NULL, 40 + h % 50)")
    close_together = readings.withColumn("latitude", F.expr("latitude / 1000"))
    unmeasured = imputation.impute_hours(close_together).where("latitude = 0")
    values = [
        aqi
        for _, aqi in collect_sorted_rows(
            unmeasured.select("hour_start", "estimated_aqi")
        )
    ]
    assert values == [40 + hour % 50 for hour in range(120)]


@pytest.mark.parametrize("cutoff", ["1960-01-01", "1970-01-04"])
def test_models_cope_with_no_or_constant_history(spark, cutoff):
    flat = make_hourly_readings(spark, 2, "70")
    predicted = forecast.backtest_forecast(flat, at(cutoff)).select("predicted_aqi")
    assert collect_sorted_rows(predicted.distinct()) == [(70,)]
    warned = forecast.backtest_warning(flat, at(cutoff)).select("probability")
    assert collect_sorted_rows(warned.distinct()) == [(0,)]


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_equal_shapes_share_a_cluster_whatever_their_level(spark, shapes):
    readings = make_hourly_readings(
        spark, 40, f"20 + n + if(h % 24 = least(n, {shapes - 1}), 7, 0)"
    )
    found = collect_sorted_rows(
        clustering.cluster_profiles(readings).select("latitude", "cluster_id")
    )
    assert found == [(n, min(n, shapes - 1)) for n in range(40)]


def test_adjustment_changes_nothing_under_equal_coverage(spark):
    scores = hour_effects.coverage_adjusted_scores(
        make_hourly_readings(spark, 3, "(n * 31 + h * h) % 100"), 3
    )
    for row in scores.collect():
        assert row.adjusted_mean == pytest.approx(row.raw_mean)
