"""Queries that run each streaming job on a dataset until all available input is processed."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airlattice.queries.rehearsal import (
    create_seeded_workspace,
    split_successful_responses,
)
from airlattice.runtime import new_scratch_path
from airlattice.sources.dataset import load, load_stream
from airlattice.streaming.alerts import PoorAirAlerts
from airlattice.streaming.readings import (
    ArchiveIngest,
    FirstArrivals,
    JobArchiveIngest,
    LatestReadings,
)
from airlattice.streaming.summaries import MonthlyStats, PeriodProgress, ServiceHealth


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into the readings table and return the inserted rows."""
    workspace = create_seeded_workspace(spark, data_dir)
    initial_table = workspace.readings()
    job = ArchiveIngest(spark, workspace.path("archive_stream"), initial_table.root)
    job.drain(load_stream(spark, data_dir, "raw_archive"))
    job.finish()
    return workspace.readings().gained_since(initial_table)


def stream_follow_job_archive(
    spark: SparkSession,
    data_dir: str,
    later_writes_from: Sequence[datetime] = (
        datetime(2024, 4, 2, tzinfo=UTC),
        datetime(2024, 4, 3, tzinfo=UTC),
    ),
) -> DataFrame:
    """Stream the job archive across multiple writes and restarts, and return the inserted rows."""
    workspace = create_seeded_workspace(spark, data_dir)
    initial_table = workspace.readings()
    archive = workspace.archive()
    for responses in split_successful_responses(spark, data_dir, later_writes_from):
        archive.save(responses)
        job = JobArchiveIngest(workspace, workspace.path("archive_stream"))
        job.drain(archive.saves())
    job.finish()
    return workspace.readings().gained_since(initial_table)


def stream_staged_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed records, keeping the earliest received record for each key."""
    job = FirstArrivals(spark, new_scratch_path(spark, "first-arrivals"))
    job.drain(load_stream(spark, data_dir, "staged_records"))
    return job.table.read()


def stream_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each location's monthly map statistics as records arrive."""
    job = MonthlyStats(spark, new_scratch_path(spark, "monthly-stats"))
    job.drain(load_stream(spark, data_dir, "staged_records"))
    return job.table.read()


def stream_period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track record counts and completion time per location and period."""
    job = PeriodProgress(spark, new_scratch_path(spark, "period-progress"))
    job.drain(load_stream(spark, data_dir, "staged_records"))
    return job.table.read()


def stream_poor_air_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per poor-air episode, extending or merging alerts as late records arrive."""
    job = PoorAirAlerts(spark, new_scratch_path(spark, "poor-air-alerts"))
    job.drain(load_stream(spark, data_dir, "staged_records"))
    return job.table.read()


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current-conditions table with the latest measurement for each location."""
    locations = load(spark, data_dir, "locations")
    job = LatestReadings(spark, new_scratch_path(spark, "latest-readings"), locations)
    job.drain(load_stream(spark, data_dir, "staged_records"))
    return job.table.read()


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor history service throughput, failures and latency in ten-minute sliding windows."""
    job = ServiceHealth(spark, new_scratch_path(spark, "service-health"))
    job.drain(load_stream(spark, data_dir, "service_replies"))
    return job.table.read()
