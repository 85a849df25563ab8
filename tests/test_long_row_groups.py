"""No task sorts or counts an entire oversized Parquet row group. All test data is synthetic."""

import json
from datetime import timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from airlattice import runtime
from airlattice.jobs import load
from airlattice.operators import stats
from airlattice.plans.periods import month_periods, weekly_period
from airlattice.queries import archive_sql, ingest_sql, loading_sql, publishing_sql
from airlattice.queries.catalog import all_queries
from airlattice.queries.rehearsal import BACKFILL_MONTH, PUBLISHED_AT, WEEKLY_AS_OF
from airlattice.sources import archive_files, history
from airlattice.sources.dataset import TABLE_SCHEMAS, get_dataset_session
from airlattice.sources.table import ParquetTable
from tests.support import to_arrow_table, assert_same_rows, at, run_sql

MOST_READINGS, MOST_BODIES = 320, 32
POINTS = [(10 + n / 8, 20.5) for n in range(40)]
JOBS = {
    "replay_archive": archive_sql.REPLAY_ARCHIVE,
    "backfill_resume_after_stop": ingest_sql.BACKFILL_RESUME_AFTER_STOP,
    "ingest_run_counts": ingest_sql.INGEST_RUN_COUNTS,
    "quarantine_bad_responses": ingest_sql.QUARANTINE_BAD_RESPONSES,
    "backfill_month": ingest_sql.BACKFILL_MONTH,
    "weekly_ingest": ingest_sql.WEEKLY_INGEST,
    "weekly_rotation_cycle": ingest_sql.WEEKLY_ROTATION_CYCLE,
    "failed_request_backlog": ingest_sql.FAILED_REQUEST_BACKLOG,
}


def make_hourly_timestamps(start):
    return [start + timedelta(hours=hour) for hour in range(10)]


def body(start):
    indexes = [{"code": "uAQI", "aqi": 70, "category": "Fresh"}]
    hours = [
        {"dateTime": f"{hour:%FT%TZ}", "indexes": indexes}
        for hour in make_hourly_timestamps(start)
    ]
    return json.dumps({"hoursInfo": hours})


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write each table as a single row group to exceed these tests' per-task row limits."""
    data_dir = tmp_path_factory.mktemp("long groups")
    start = at("2024-02-01")
    archive_start = start + timedelta(hours=5)
    periods = [*month_periods(BACKFILL_MONTH), *weekly_period(WEEKLY_AS_OF).pages()]
    requests = [
        (*point, period.start, period.end) for point in POINTS for period in periods
    ]
    tables = {
        "locations": [(n, *point, None) for n, point in enumerate(POINTS)],
        "readings": [
            (*p, hour, 50, "uAQI", "Hazy")
            for p in POINTS
            for hour in make_hourly_timestamps(start)
        ],
        "service_replies": [
            (n, *request, 200 if n % 7 else 500, body(request[2]), 1, PUBLISHED_AT)
            for n, request in enumerate(requests)
        ],
        "raw_archive": [
            (
                f"raw_responses/2024-02-01T00-00-00Z/{lat}_{lon}.json",
                body(archive_start),
                PUBLISHED_AT,
            )
            for lat, lon in POINTS
        ],
        "staged_records": [
            (1, *point, "2024-03-01T00:00:00Z", "60", "uAQI", "Fresh", PUBLISHED_AT)
            for point in POINTS
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(load, "READINGS_PER_TASK", MOST_READINGS)
    monkeypatch.setattr(history, "BODIES_PER_TASK", MOST_BODIES)
    monkeypatch.setattr(archive_files, "BODIES_PER_TASK", MOST_BODIES)
    monkeypatch.setattr(stats, "READINGS_PER_TASK", MOST_READINGS)


@pytest.fixture
def written(monkeypatch):
    """Capture the inputs to sorted table writes and assert none reads an oversized row group."""
    written_dfs = []
    original_write = ParquetTable._write

    def checked_write(table, df, target):
        assert_short_row_groups(df)
        written_dfs.append(df)
        return original_write(table, df, target)

    monkeypatch.setattr(ParquetTable, "_write", checked_write)
    return written_dfs


def assert_short_row_groups(df):
    """Assert that input row groups are within the per-task row limit.

    Workspace files are skipped because their size is bounded by the tasks that wrote them.
    """
    for uri in df.inputFiles():
        if "/workspace-" not in uri:
            footer = pq.read_metadata(unquote(urlparse(uri).path))
            max_rows = (
                MOST_BODIES
                if "body" in footer.schema.to_arrow_schema().names
                else MOST_READINGS
            )
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                assert row_group.num_rows <= max_rows, uri


def test_limit_rows_per_task_splits_only_oversized_row_groups(
    spark, long_dir, settings
):
    settings({"spark.sql.files.minPartitionNum": "1"})
    readings_df = spark.read.parquet(f"{long_dir}/readings.parquet")
    split_df = runtime.limit_rows_per_task(readings_df, MOST_READINGS)
    partition_sizes = (
        split_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in partition_sizes) <= MOST_READINGS
    assert_same_rows(split_df, readings_df)
    assert runtime.limit_rows_per_task(readings_df, readings_df.count()) is readings_df
    assert runtime.limit_rows_per_task(
        readings_df.where("aqi < 0"), MOST_READINGS
    ).isEmpty()


@pytest.mark.parametrize("name", JOBS)
def test_job_does_not_sort_oversized_row_groups(spark, long_dir, written, name):
    result = all_queries()[name](spark, long_dir).toArrow()
    assert written and result.num_rows
    assert_same_rows(result, run_sql(JOBS[name], long_dir))


def test_stats_upsert_uses_session_tuned_for_dataset(spark, long_dir, written):
    result_df = all_queries()["incremental_stats_upsert"](spark, long_dir)
    assert {df.sparkSession for df in (*written, result_df)} == {
        get_dataset_session(spark, long_dir)
    }
    assert_same_rows(result_df, run_sql(loading_sql.INCREMENTAL_STATS_UPSERT, long_dir))


def test_export_does_not_sort_oversized_row_groups(
    spark, long_dir, written, monkeypatch
):
    def checked_stash_observed(df, *aggregates):
        assert_short_row_groups(df)
        return runtime.stash_observed(df, *aggregates)

    monkeypatch.setattr(archive_files, "stash_observed", checked_stash_observed)
    result_df = all_queries()["replay_archive_files"](spark, long_dir)
    assert_same_rows(result_df, run_sql(archive_sql.REPLAY_ARCHIVE_FILES, long_dir))


def test_geohash_rollup_does_not_aggregate_oversized_row_groups(spark, long_dir):
    result_df = all_queries()["geohash_cell_rollup"](spark, long_dir)
    assert_short_row_groups(result_df)
    assert_same_rows(result_df, run_sql(publishing_sql.GEOHASH_CELL_ROLLUP, long_dir))
