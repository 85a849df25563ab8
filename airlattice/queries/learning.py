"""Queries that fit models to the readings and the raw archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airlattice.models import (
    calibration,
    clustering,
    forecast,
    hour_effects,
    imputation,
)
from airlattice.sources.dataset import load

TRAINING_CUTOFF = datetime(2024, 2, 22, tzinfo=UTC)


def calibrate_local_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression from each local index to the main index, using the archive."""
    return calibration.fit_local_indexes(load(spark, data_dir, "raw_archive"))


def calibrated_fallback_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored local-index readings to the scale of the main index."""
    coefficients = calibrate_local_indexes(spark, data_dir)
    return calibration.calibrate_fallbacks(
        load(spark, data_dir, "readings"), coefficients
    )


def coverage_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's mean AQI, adjusted for the hours in which it was measured."""
    return hour_effects.coverage_adjusted_scores(load(spark, data_dir, "readings"))


def forecast_six_hours_ahead(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a six-hour forecast on the hours before a cutoff and backtest it on the rest."""
    return forecast.backtest_forecast(load(spark, data_dir, "readings"), cutoff)


def poor_air_warning(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Model the probability that acceptable air turns poor within six hours, and backtest it."""
    return forecast.backtest_warning(load(spark, data_dir, "readings"), cutoff)


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by the shape of their daily AQI profile."""
    return clustering.cluster_profiles(load(spark, data_dir, "readings"))


def impute_missing_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute AQI for stored hours without a usable value, and evaluate on held-out hours."""
    return imputation.impute_hours(load(spark, data_dir, "readings"))
