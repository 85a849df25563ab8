"""Republish the map from the stored readings."""

import logging
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from airlattice.functions import sql_string_literal
from airlattice.jobs.summaries import StatsTable
from airlattice.jobs.workspace import Workspace
from airlattice.operators.map_views import GEO_LINK_TEMPLATE, marker_layers
from airlattice.operators.stats import build_map_stats
from airlattice.runtime import stash, stash_observed, tidy_scratch
from airlattice.sources.shards import (
    ShardReport,
    find_corrupt_shards,
    publish_shards,
    read_index,
    read_shards,
    get_shards_as_of,
)
from airlattice.sources.snapshot import (
    TOTALS,
    publish_lines,
    publish_snapshot,
    read_lines,
    read_snapshot,
)
from airlattice.sources.table import Layout

log = logging.getLogger(__name__)

# Up to this readings table size, a full recomputation is faster than an incremental update.
RECOUNTED_BYTES = 16 << 20

MARKER_LAYERS = Layout(
    "timeframe string, latitude double, longitude double, location_rank bigint, color string, "
    "location_text string, p50_text string, p10_text string, p01_text string, avg_text string, "
    "share_text string, count_text string, sort_key_text string, map_link string",
    "layer",
    "concat(regexp_replace(timeframe, '[^A-Za-z0-9-]', ''), '-', hex(crc32(timeframe)))",
    sort_by=("location_rank",),
)


@tidy_scratch()
def refresh_snapshot(
    workspace: Workspace, generated_at: datetime, readings: DataFrame | None = None
) -> ShardReport | None:
    """Recompute and publish the map from all ``readings``, which default to the workspace's."""
    readings = workspace.readings().read() if readings is None else readings
    stats, totals = stash_observed(build_map_stats(readings, saturate=True), *TOTALS)
    return _publish(workspace, stats, generated_at, totals)


def update_snapshot(workspace: Workspace, generated_at: datetime) -> ShardReport | None:
    """Publish the same map as ``refresh_snapshot``, incrementally unless the table is small."""
    readings = workspace.readings()
    cumulative_sizes = accumulate(map(readings.size, readings.partitions()))
    if all(size <= RECOUNTED_BYTES for size in cumulative_sizes):
        return refresh_snapshot(workspace, generated_at, readings.read())
    stats = StatsTable(workspace.spark, workspace.path("statistics"))
    stats.catch_up(readings)
    return _publish(workspace, stats.read(), generated_at)


def read_published_locations(workspace: Workspace) -> DataFrame:
    """Read the currently published map: one row per location with its statistics by timeframe."""
    if workspace.map_form == "shards":
        entries = read_index(workspace.spark, workspace.shards_folder).shards
        return read_shards(entries.select("files"), workspace.shards_folder)
    if workspace.map_form == "lines":
        return read_lines(workspace.spark, workspace.lines_folder)
    return read_snapshot(workspace.spark, workspace.snapshot_path).locations


def read_locations_at_publication(workspace: Workspace, publication: int) -> DataFrame:
    """Read the locations of an earlier publication. Raise if any shard is missing or corrupt."""
    spark = workspace.spark
    folder = workspace.shards_folder
    entries = stash(get_shards_as_of(spark, folder, publication))
    if corrupt_shard := find_corrupt_shards(spark, folder, entries).first():
        raise FileNotFoundError(
            f"publication {publication} has lost its shard {corrupt_shard.geohash}"
        )
    return read_shards(entries.select("files"), folder)


def publish_marker_layers(
    workspace: Workspace,
    timeframe: str | None = None,
    link_template: str = GEO_LINK_TEMPLATE,
) -> DataFrame:
    """Write a render-ready layer for one or every published timeframe, and return the markers.

    Each layer overwrites only the previous layer for the same timeframe.
    """
    layers = workspace.table("marker_layers", MARKER_LAYERS)
    markers = marker_layers(
        read_published_locations(workspace), timeframe, link_template
    )
    overwrite_scope = markers
    if timeframe is not None:
        overwrite_scope = workspace.spark.sql(
            f"SELECT {sql_string_literal(timeframe)} AS timeframe"
        )
    return layers.replace_partitions(markers, layers.partitions_of(overwrite_scope))


def _publish(
    workspace: Workspace,
    stats: DataFrame,
    generated_at: datetime,
    totals: Row | None = None,
) -> ShardReport | None:
    report = None
    if workspace.map_form == "shards":
        report = publish_shards(stats, workspace.shards_folder, generated_at, totals)
    elif workspace.map_form == "lines":
        publish_lines(stats, workspace.lines_folder, totals)
    else:
        publish_snapshot(stats, workspace.snapshot_path, generated_at, totals=totals)
    log.info(
        "published the map in %s as %s", workspace.root, report or workspace.map_form
    )
    return report
