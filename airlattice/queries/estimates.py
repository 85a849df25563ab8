"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.jobs.summaries import AREA_SKETCHES, write_area_sketches
from airlattice.operators import sketches
from airlattice.queries.rehearsal import create_empty_workspace
from airlattice.sources.dataset import load


def approx_location_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the map's percentiles for every location and timeframe."""
    return sketches.location_percentiles(load(spark, data_dir, "readings"))


def approx_area_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per area and use them to estimate trailing seven-day percentiles."""
    table = create_empty_workspace(spark, data_dir).table(
        "area_sketches", AREA_SKETCHES
    )
    write_area_sketches(load(spark, data_dir, "readings"), table)
    return sketches.trailing_area_percentiles(table.read())


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and key counts per day, per month and overall."""
    return sketches.distinct_coverage(load(spark, data_dir, "readings"))


def approx_popular_pin_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas that map users pin most often."""
    return sketches.popular_pin_cells(load(spark, data_dir, "map_pins"))
