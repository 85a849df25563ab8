"""Air quality time series queries for each location."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.jobs.summaries import DAILY_SUMMARIES, write_daily_summaries
from airlattice.operators import series, trend
from airlattice.queries.rehearsal import create_empty_workspace
from airlattice.sources.dataset import load


def daily_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of daily AQI summary statistics for each location."""
    table = create_empty_workspace(spark, data_dir).table("daily", DAILY_SUMMARIES)
    write_daily_summaries(load(spark, data_dir, "readings"), table)
    return table.read()


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and minimum AQI for each location and hour."""
    return series.rolling_mean(load(spark, data_dir, "readings"))


def poor_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's poor-air episodes, with their duration, severity and recovery time."""
    return series.poor_air_episodes(load(spark, data_dir, "readings"))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by mean AQI for each location."""
    return series.hour_of_day_profile(load(spark, data_dir, "readings"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to six hours by linear interpolation."""
    return series.fill_short_gaps(load(spark, data_dir, "readings"))


def worst_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hours per month in which the most locations had poor air quality."""
    return series.worst_hours_by_month(load(spark, data_dir, "readings"))


def location_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's AQI trend with the Theil-Sen slope, which is robust to outliers."""
    return trend.location_trends(load(spark, data_dir, "readings"))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly readings that are outliers for their location and month."""
    return series.detect_anomalies(load(spark, data_dir, "readings"))
