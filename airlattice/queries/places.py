"""Spatial queries on map pins, neighbours, clean air zones and pollution events."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.operators import neighbours, pins, redundancy, regions
from airlattice.operators.stats import all_time_stats, build_map_stats
from airlattice.schemas import LOCATION
from airlattice.sources.dataset import load


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every typed ``latitude, longitude`` text and extract its coordinates."""
    validated = pins.validate_coordinates(load(spark, data_dir, "map_pins"))
    return validated.select("pin_id", "is_valid", "problem", *LOCATION)


def pin_nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pin's nearest measured location, and whether the user's map shows it."""
    stats = build_map_stats(load(spark, data_dir, "readings"))
    return pins.find_nearest_location(load(spark, data_dir, "map_pins"), stats)


def pin_best_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three locations by air quality within three kilometres of each pin."""
    stats = all_time_stats(load(spark, data_dir, "readings"))
    return pins.find_best_nearby(load(spark, data_dir, "map_pins"), stats)


def pin_aqi_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AQI at each pin at the time it was placed."""
    readings = load(spark, data_dir, "readings")
    return pins.aqi_at_pin_time(load(spark, data_dir, "map_pins"), readings)


def neighbour_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly median AQI with its neighbours' to flag spatial outliers."""
    return neighbours.neighbour_contrast(load(spark, data_dir, "readings"))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly AQI correlation between neighbours to help identify redundant points."""
    return neighbours.neighbour_correlation(load(spark, data_dir, "readings"))


def redundant_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select listed points that can be dropped because they closely match a retained neighbour."""
    locations = load(spark, data_dir, "locations")
    return redundancy.redundant_points(locations, load(spark, data_dir, "readings"))


def fill_unmeasured_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially interpolate missing monthly AQI from points with sufficient coverage."""
    locations = load(spark, data_dir, "locations")
    return neighbours.fill_unmeasured_points(
        locations, load(spark, data_dir, "readings")
    )


def clean_air_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the all-time top quartile of locations into contiguous zones."""
    return regions.clean_air_zones(all_time_stats(load(spark, data_dir, "readings")))


def poor_air_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pollution events spanning neighbouring locations and consecutive days."""
    return regions.poor_air_events(load(spark, data_dir, "readings"))
