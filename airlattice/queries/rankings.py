"""Location ranking queries: slider cutoffs, monthly movement and sensitivity to data changes."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.operators import ranking
from airlattice.operators.merge import find_new_readings
from airlattice.operators.records import clean_records
from airlattice.operators.stats import all_time_stats, build_map_stats
from airlattice.schemas import LOCATION
from airlattice.sources.dataset import load


def rank_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations in every timeframe, with the lowest slider setting that shows each."""
    columns = ["timeframe", *LOCATION, "sort_key"]
    stats = build_map_stats(load(spark, data_dir, "readings")).select(
        *columns, "point_count"
    )
    return ranking.slider_positions(stats).select(
        *columns, "is_confident", "location_rank", "location_count", "min_percent"
    )


def top_percent_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the cutoff and summary statistics per map slider setting and timeframe."""
    return ranking.slider_cutoffs(build_map_stats(load(spark, data_dir, "readings")))


def monthly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each location's rank and median AQI."""
    return ranking.monthly_rank_movement(load(spark, data_dir, "readings"))


def consistently_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently locations rank in the monthly top quartile."""
    return ranking.top_rank_consistency(load(spark, data_dir, "readings"))


def ranking_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how fallback indexes, duplicates and out-of-range values affect the ranking."""
    return ranking.ranking_sensitivity(load(spark, data_dir, "readings"))


def top_quarter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which locations enter or leave the top quartile if the staged records are loaded."""
    readings = load(spark, data_dir, "readings")
    inserts = find_new_readings(
        clean_records(load(spark, data_dir, "staged_records")), readings
    )
    return ranking.top_percent_changes(readings, inserts)


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the all-time map into tiles at zoom levels 8 to 12, each with its top location."""
    return ranking.tile_pyramid(all_time_stats(load(spark, data_dir, "readings")))
