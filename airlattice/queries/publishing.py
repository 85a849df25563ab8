"""Queries that compute the map statistics and publish them in each output format."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs, sql_string_literal
from airlattice.functions.clock import timeframe_label, utc_month
from airlattice.functions.scoring import DEFAULT_TOP_PERCENT
from airlattice.jobs import publish
from airlattice.jobs.load import load_records
from airlattice.jobs.workspace import Workspace
from airlattice.operators import map_views, stats
from airlattice.operators.merge import find_new_readings
from airlattice.operators.records import clean_records
from airlattice.plans.requests import distinct_points
from airlattice.queries.rehearsal import (
    PUBLISHED_AT,
    create_empty_workspace,
    create_seeded_workspace,
)
from airlattice.runtime import stash
from airlattice.schemas import ALL_TIME, LOCATION
from airlattice.sources import shards
from airlattice.sources.dataset import load
from airlattice.sources.snapshot import publish_snapshot, read_snapshot


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded statistics and sort key for every location and timeframe."""
    geohashed = stats.geohash_locations(
        stats.build_map_stats(load(spark, data_dir, "readings"))
    )
    return geohashed.select(
        "timeframe", *LOCATION, "geohash", *map_views.PUBLISHED_MEASURES
    )


def timeframe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the map's timeframes in menu order, with their coverage and region-wide AQI."""
    return stats.timeframe_summary(load(spark, data_dir, "readings"))


def geohash_cell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI by timeframe and geohash cell at four precision levels."""
    return stats.geohash_rollup(load(spark, data_dir, "readings"))


def refresh_snapshot(
    spark: SparkSession, data_dir: str, generated_at: datetime = PUBLISHED_AT
) -> DataFrame:
    """Publish the map's JSON snapshot and read it back as flattened rows."""
    workspace = create_empty_workspace(spark, data_dir)
    publish.refresh_snapshot(workspace, generated_at, load(spark, data_dir, "readings"))
    return read_snapshot(spark, workspace.snapshot_path).flatten()


def map_top_locations(
    spark: SparkSession, data_dir: str, percent: int = DEFAULT_TOP_PERCENT
) -> DataFrame:
    """Return the top ``percent`` of published locations per timeframe, with marker colours."""
    locations = publish.read_published_locations(
        _create_published_lines_workspace(spark, data_dir)
    )
    return map_views.map_markers(locations, percent)


def publish_changed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the map as geohash shards after each staged run, and flag those each run wrote."""
    workspace = create_seeded_workspace(spark, data_dir, "shards")
    records = load(spark, data_dir, "staged_records")
    shards_dir = workspace.shards_folder
    publish.update_snapshot(workspace, PUBLISHED_AT)
    indexes = spark.createDataFrame(
        [], f"{shards.INDEX_ENTRY}, run_id bigint, is_written boolean"
    )
    for run_id in _collect_run_ids(records):
        load_records(records.where(f"run_id = {run_id}L"), workspace.readings())
        version = publish.update_snapshot(workspace, PUBLISHED_AT).edition
        entries = shards.read_index(spark, shards_dir).shards
        is_written = f"startswith(files[0], '{version}/')"
        indexes = indexes.union(entries.selectExpr("*", f"{run_id}L", is_written))
    shards.join_shards(spark, shards_dir, workspace.snapshot_path)
    agg_exprs = (
        "count(*) AS location_count",
        "sum(size(stats) - 1) AS location_months",
        f"sum(stats['{ALL_TIME}'].point_count) AS point_count",
        f"avg(stats['{ALL_TIME}'].p50_aqi) AS mean_p50",
    )
    return (
        shards.read_shards(stash(indexes), shards_dir)
        .groupBy("run_id", "geohash", "is_written", "digest")
        .agg(*exprs(*agg_exprs))
        .selectExpr("* EXCEPT (is_written, digest)", "is_written", "digest")
    )


def shard_retention(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """List the shard versions after publishing three times, and flag the expired ones.

    The map is published before loading, after the first staged run, and after the remaining runs.
    """
    workspace = create_seeded_workspace(spark, data_dir, "shards")
    records = load(spark, data_dir, "staged_records")
    shards_dir = workspace.shards_folder
    publish.update_snapshot(workspace, PUBLISHED_AT)
    first_run_id = min(_collect_run_ids(records), default=0)
    for run_filter in (f"run_id = {first_run_id}L", f"run_id > {first_run_id}L"):
        load_records(records.where(run_filter), workspace.readings())
        publish.update_snapshot(workspace, PUBLISHED_AT)
    agg_exprs = (
        "count(*) AS location_count",
        f"sum(stats['{ALL_TIME}'].point_count) AS point_count",
    )
    return (
        shards.read_shards(
            stash(shards.list_shard_versions(spark, shards_dir, keep)), shards_dir
        )
        .groupBy("geohash", "since", "until", "is_expired")
        .agg(*exprs(*agg_exprs))
    )


def stale_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a single-line JSON snapshot and list the entries the staged records make stale."""
    path = create_empty_workspace(spark, data_dir).snapshot_path
    readings = load(spark, data_dir, "readings")
    publish_snapshot(
        stash(stats.build_map_stats(readings)), path, PUBLISHED_AT, one_line=True
    )
    new_readings = find_new_readings(
        clean_records(load(spark, data_dir, "staged_records")), readings
    )
    current_stats = stats.build_map_stats(readings.unionByName(new_readings))
    return map_views.find_stale_entries(
        read_snapshot(spark, path).locations, current_stats
    )


def publish_marker_layers(
    spark: SparkSession,
    data_dir: str,
    timeframe: str | None = None,
    link_template: str = map_views.GEO_LINK_TEMPLATE,
) -> DataFrame:
    """Write a render-ready marker layer per published timeframe; return its ranks and popups."""
    workspace = _create_published_lines_workspace(spark, data_dir)
    markers = publish.publish_marker_layers(workspace, timeframe, link_template)
    return markers.drop("color", "map_link")


def publish_location_lines(
    spark: SparkSession, data_dir: str, timeframe: str = "2024-03 (March)"
) -> DataFrame:
    """Publish one JSON line per location, and extract each line's statistics for a timeframe."""
    stats_expr = f"stats[{sql_string_literal(timeframe)}]"
    return publish.read_published_locations(
        _create_published_lines_workspace(spark, data_dir)
    ).selectExpr(
        *LOCATION,
        "size(stats) AS timeframe_count",
        "array_join(sort_array(map_keys(stats)), '|') AS timeframes",
        f"stats['{ALL_TIME}'].sort_key AS all_time_sort_key",
        f"{stats_expr}.p50_aqi AS selected_p50_aqi",
        f"{stats_expr}.point_count AS selected_point_count",
        f"{stats_expr}.sort_key AS selected_sort_key",
    )


def location_popup_report(
    spark: SparkSession,
    data_dir: str,
    link_template: str = map_views.GEO_LINK_TEMPLATE,
    timeframe: str = ALL_TIME,
) -> DataFrame:
    """Format one timeframe's popup statistics for every listed point, measured or not."""
    points = distinct_points(load(spark, data_dir, "locations"))
    readings = load(spark, data_dir, "readings")
    if timeframe != ALL_TIME:
        readings = readings.where(
            f"{timeframe_label(utc_month('datetime'))} = {sql_string_literal(timeframe)}"
        )
    point_stats = points.join(stats.all_time_stats(readings), list(LOCATION), "left")
    return map_views.format_location_report(point_stats, link_template)


def _collect_run_ids(records: DataFrame) -> list[int]:
    return records.selectExpr("sort_array(collect_set(run_id))").first()[0]


def _create_published_lines_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = create_empty_workspace(spark, data_dir, "lines")
    publish.refresh_snapshot(workspace, PUBLISHED_AT, load(spark, data_dir, "readings"))
    return workspace
