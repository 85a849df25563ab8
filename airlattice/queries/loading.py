"""Queries that load staged records and maintain the readings table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs
from airlattice.functions.clock import utc_month
from airlattice.jobs import load as jobs
from airlattice.jobs import withdraw
from airlattice.jobs.summaries import STATS_KEY, StatsTable
from airlattice.operators.stats import SATURATED_KEYS, warn_of_saturated_keys
from airlattice.queries.rehearsal import (
    PUBLISHED_AT,
    create_empty_workspace,
    create_seeded_workspace,
)
from airlattice.schemas import LOCATION, READING_KEY
from airlattice.sources.buckets import split_oversized_months
from airlattice.sources.dataset import load
from airlattice.sources.readings import readings_layout


def load_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged records as one batch and return the whole readings table."""
    table = create_seeded_workspace(spark, data_dir).readings()
    jobs.load_records(load(spark, data_dir, "staged_records"), table)
    return table.read()


def load_runs_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged runs, giving earlier runs precedence, and return load metrics per run."""
    table = create_seeded_workspace(spark, data_dir).readings()
    run_metrics = jobs.load_runs(load(spark, data_dir, "staged_records"), table)
    job_names = load(spark, data_dir, "job_runs").select("run_id", "job_name")
    return job_names.join(run_metrics, "run_id", "right")


def withdraw_run(spark: SparkSession, data_dir: str, run_id: int = 19) -> DataFrame:
    """Load all staged runs, roll one back, and return the new state of each key it inserted."""
    workspace = create_seeded_workspace(spark, data_dir)
    jobs.load_runs(
        load(spark, data_dir, "staged_records"), workspace.readings(), journalled=True
    )
    previous_version = workspace.readings().manifest.version
    withdrawn_keys = withdraw.withdraw_run(workspace, run_id, PUBLISHED_AT).keys
    return withdrawn_keys.select(*READING_KEY, "withdrawn_aqi", "new_run_id").join(
        workspace.readings().read(since=previous_version), list(READING_KEY), "left"
    )


def validate_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged records into accepted and quarantined; return those with validation errors."""
    workspace = create_empty_workspace(spark, data_dir)
    errors = workspace.table("record_problems", jobs.RECORD_PROBLEMS)
    jobs.validate_records(
        load(spark, data_dir, "staged_records"), workspace.readings(), errors
    )
    return errors.read()


def readings_period_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 29, tzinfo=UTC),
    end: datetime = datetime(2024, 2, 4, 23, 59, 59, tzinfo=UTC),
) -> DataFrame:
    """Write the readings to a table and scan it from ``start`` to ``end``, inclusive."""
    return create_seeded_workspace(spark, data_dir).readings().read_period(start, end)


def split_grown_buckets(
    spark: SparkSession, data_dir: str, growth: int = 4
) -> DataFrame:
    """Split the largest months' buckets for expected growth, then return monthly totals."""
    table = create_seeded_workspace(spark, data_dir).readings()
    max_partition_bytes = max(map(table.size, table.partitions()), default=0)
    split_oversized_months(table, bucket_bytes=max_partition_bytes // growth + 1)
    grouped = table.read().groupBy(
        *exprs(f"{utc_month('datetime')} AS month"), *LOCATION
    )
    agg_exprs = (
        "count(*) AS location_count",
        "sum(rows) AS row_count",
        "sum(total) AS aqi_sum",
    )
    return (
        grouped.agg(*exprs("count(*) AS rows", "sum(aqi) AS total"))
        .groupBy("month")
        .agg(*exprs(*agg_exprs))
    )


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the readings with rounded coordinates, deduplicated by key."""
    workspace = create_empty_workspace(spark, data_dir)
    target = workspace.table("compacted", readings_layout("source_rows bigint"))
    return jobs.compact_readings(load(spark, data_dir, "readings"), target)


def upsert_repaired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records, repairing stored null AQI values, and return the changed keys."""
    table = create_seeded_workspace(spark, data_dir).readings()
    return jobs.repair_readings(load(spark, data_dir, "staged_records"), table)


def incremental_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged records, update the statistics table, and return the rows that changed."""
    workspace = create_seeded_workspace(spark, data_dir)
    readings = workspace.readings()
    stats = StatsTable(workspace.spark, workspace.path("statistics"))
    stats.catch_up(readings)
    old_stats = stats.read().selectExpr(
        *STATS_KEY, "point_count AS old_count", "sort_key AS old_key"
    )
    jobs.load_records(load(spark, data_dir, "staged_records"), readings)
    stats.catch_up(readings)
    warn_of_saturated_keys(stats.read().selectExpr(SATURATED_KEYS).first()[0])
    joined = stats.read().join(old_stats, list(STATS_KEY), "left")
    return joined.where("NOT point_count <=> old_count").selectExpr(
        *STATS_KEY,
        "p50_aqi",
        "avg_aqi",
        "point_count",
        "sort_key",
        "coalesce(old_count, 0) AS old_point_count",
        "old_key AS old_sort_key",
    )
