"""Queries that maintain the point list and plan its fetch requests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airlattice.jobs import point_list
from airlattice.operators import coverage
from airlattice.plans import refetch, requests
from airlattice.plans.periods import Period, collect_periods, split_month_periods
from airlattice.queries.rehearsal import BACKFILL_MONTH, create_empty_workspace
from airlattice.schemas import LOCATION
from airlattice.sources import point_lists
from airlattice.sources.dataset import load


def scan_locations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded point lists by header name, with each record's rotation group."""
    report = create_empty_workspace(spark, data_dir).table(
        "skipped_uploads", point_lists.SKIPPED_UPLOADS
    )
    return point_lists.scan_uploads(load(spark, data_dir, "location_files"), report)


def scan_point_list_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the point list as one quoted CSV and read it back by byte range, with row indexes."""
    path = create_empty_workspace(spark, data_dir).path("points.csv")
    point_lists.write_point_file(load(spark, data_dir, "locations"), path)
    points = point_lists.read_point_list(spark, path, whole_bytes=0)
    return points.selectExpr(
        "*", f"int(loc_idx % {requests.ROTATION_GROUPS}) AS rotation_group"
    )


def location_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the uploaded and current point lists, marking points as added, removed or kept."""
    uploaded = point_lists.upload_records(load(spark, data_dir, "location_files"))
    return coverage.diff_location_lists(load(spark, data_dir, "locations"), uploaded)


def publish_point_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new point list version from the uploads, limiting rotation group changes."""
    workspace = create_empty_workspace(spark, data_dir)
    locations = load(spark, data_dir, "locations")
    path = workspace.path("point_list")
    point_list.publish_point_list(
        workspace, load(spark, data_dir, "location_files"), locations, path
    )
    published = point_lists.read_point_list(spark, path)
    return point_list.with_previous_group(published, locations).selectExpr(
        *LOCATION,
        "old_group",
        "loc_idx AS row_pos",
        f"int(loc_idx % {requests.ROTATION_GROUPS}) AS rotation_group",
    )


def location_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Classify each point as fresh, stale, never measured or no longer listed."""
    return coverage.location_freshness(
        *_load_locations_and_readings(spark, data_dir), as_of
    )


def weekly_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each weekly run's request period and the points in that week's rotation group."""
    runs = load(spark, data_dir, "job_runs")
    return requests.weekly_requests(runs, load(spark, data_dir, "locations"))


def rotation_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rotation group's requests, and how many are redundant or out of range."""
    return requests.rotation_balance(load(spark, data_dir, "locations"))


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending backfill requests with their batch assignments."""
    plan = requests.backfill_requests(*_load_backfill_inputs(spark, data_dir))
    return plan.select(
        "period_start", "period_end", "loc_idx", *LOCATION, "batch_id", "batch_pos"
    )


def backfill_workload_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests, batches and pause time per period for the requested backfills."""
    return requests.backfill_workload(*_load_backfill_inputs(spark, data_dir))


def gap_refetch_plan(
    spark: SparkSession, data_dir: str, month: str = BACKFILL_MONTH
) -> DataFrame:
    """Plan the fewest requests needed to refetch each point's missing hours in a month."""
    return refetch.plan_gap_requests(
        *_load_locations_and_readings(spark, data_dir), month
    )


def _load_locations_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "locations"), load(spark, data_dir, "readings")


def _load_backfill_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[Period]]:
    locations, readings = _load_locations_and_readings(spark, data_dir)
    backfill_runs = load(spark, data_dir, "job_runs").where("job_name = 'backfill'")
    periods = collect_periods(split_month_periods(backfill_runs))
    return requests.backfill_points(locations), readings, periods
