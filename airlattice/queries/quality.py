"""Completeness and data quality queries for readings."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.operators import coverage, quality, series
from airlattice.sources.dataset import load


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check completeness per location and period.

    Periods that pass on row count but have too few measured hours are flagged.
    """
    return coverage.period_completeness(load(spark, data_dir, "readings"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's hourly measurements."""
    return coverage.coverage_gaps(load(spark, data_dir, "readings"))


def readings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, fallback, out-of-range, duplicate and conflicting readings per month."""
    return quality.readings_profile(load(spark, data_dir, "readings"))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each location's readings across the service's categories."""
    return quality.category_shares(load(spark, data_dir, "readings"))


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least twelve consecutive hours in which a location's AQI is constant."""
    return series.find_constant_runs(load(spark, data_dir, "readings"))


def staged_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between event time and arrival time, per job type and month."""
    records = load(spark, data_dir, "staged_records")
    return quality.lateness_profile(records, load(spark, data_dir, "job_runs"))
