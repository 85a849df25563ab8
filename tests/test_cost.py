"""Tests that incremental cost scales with change size and skewed keys are spread across tasks."""

import json
import re
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from airlattice import runtime
from airlattice.jobs import ingest, load, publish
from airlattice.operators import joins, neighbours
from airlattice.operators.field_profile import field_profile
from airlattice.operators.spatial import join_within_radius
from airlattice.queries.catalog import all_queries
from airlattice.queries.rehearsal import setup_ingest
from airlattice.schemas import LOCATIONS, RAW_ARCHIVE, READINGS, STAGED_RECORDS
from airlattice.sources import dataset, json_lists
from airlattice.sources.history import WEEKLY_RETRIES, RecordedService
from airlattice.sources.table import BUCKETS_SETTING, ParquetTable
from airlattice.streaming.alerts import PoorAirAlerts
from airlattice.streaming.readings import FirstArrivals
from airlattice.streaming.summaries import MonthlyStats, PeriodProgress
from tests.support import at, frame, collect_sorted_rows, shared_dataset

NOW = at("2024-03-31")


@pytest.fixture(autouse=True)
def statistics_are_stored(monkeypatch):
    """Force publishing from persisted counts, the default for all but small tables."""
    monkeypatch.setattr(publish, "RECOUNTED_BYTES", 0)


@pytest.fixture
def folders_read(monkeypatch):
    """Return a list that records the path of every table folder read."""
    read_paths = []
    original_read = ParquetTable.read_folders

    def read_folders_spy(table, folders):
        read_paths.extend(f"{table.root}/{folder}" for folder in folders)
        return original_read(table, folders)

    monkeypatch.setattr(ParquetTable, "read_folders", read_folders_spy)
    return read_paths


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def extract_bucket_partitions(paths):
    return {re.search(r"bucket=\d+", path)[0] for path in paths}


def make_staged_records(spark, latitudes, aqi, received_at=NOW):
    event_time = "2024-03-01T00:00:00Z"
    rows = [
        (1, float(lat), 0.0, event_time, aqi, "uAQI", None, received_at)
        for lat in latitudes
    ]
    return frame(spark, rows, STAGED_RECORDS)


@contextmanager
def at_most_jobs(spark, most):
    job_group = runtime.new_scratch_path(spark, "jobs")
    spark.sparkContext.setJobGroup(job_group, "counted")
    yield
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) <= most


@pytest.mark.parametrize(
    "job_class", [PoorAirAlerts, MonthlyStats, PeriodProgress, FirstArrivals]
)
def test_one_streamed_record_touches_one_bucket(
    spark, tmp_path, folders_read, job_class
):
    job = job_class(spark, str(tmp_path))
    job.apply(job.prepare(make_staged_records(spark, range(40), "10")), 0)
    files_before = set(job.table.read().inputFiles())
    folders_read.clear()
    job.apply(
        job.prepare(make_staged_records(spark, [7], "20", NOW - timedelta(days=1))), 1
    )
    assert (
        len(extract_bucket_partitions(folders_read))
        == 1
        < len(extract_bucket_partitions(files_before))
    )
    assert (
        len(
            extract_bucket_partitions(files_before ^ set(job.table.read().inputFiles()))
        )
        == 1
    )
    assert job.table.read().count() == 40


def test_one_repair_touches_one_bucket_of_readings_and_statistics(
    spark, workspace, folders_read
):
    staged_df = make_staged_records(spark, range(40), "10").union(
        make_staged_records(spark, [50], None)
    )
    load.load_records(staged_df, workspace.readings())
    publish.update_snapshot(workspace, NOW)
    files_before = set(Path(workspace.root).rglob("*.parquet"))
    folders_read.clear()
    assert (
        load.repair_readings(
            make_staged_records(spark, [50], "20"), workspace.readings()
        ).count()
        == 1
    )
    assert len(extract_bucket_partitions(folders_read)) == 1
    publish.update_snapshot(workspace, NOW)
    assert (
        len(
            extract_bucket_partitions(
                map(str, set(Path(workspace.root).rglob("*.parquet")) - files_before)
            )
        )
        == 1
    )
    assert publish.read_published_locations(workspace).count() == 41


def test_existing_table_ignores_bucket_count_config_change(spark, workspace, settings):
    for num_buckets in ("3", "5"):
        settings({BUCKETS_SETTING: num_buckets})
        load.load_records(
            make_staged_records(spark, range(10 * int(num_buckets)), "10"),
            workspace.readings(),
        )
    readings_df = workspace.readings().read()
    assert (
        readings_df.count(),
        len(extract_bucket_partitions(readings_df.inputFiles())),
    ) == (50, 3)


def test_second_weekly_run_prunes_other_month_partitions(spark, folders_read):
    workspace, point_list, service = setup_ingest(spark, shared_dataset("sf0.001"))
    with at_most_jobs(spark, 26):
        ingest.weekly_ingest(workspace, point_list, service, NOW - timedelta(weeks=1))
    folders_read.clear()
    assert ingest.weekly_ingest(workspace, point_list, service, NOW).merge.inserted_rows
    partition_paths = [
        path for path in folders_read if re.search("/readings/|/counts/", path)
    ]
    assert {re.search("=([^/]+)", path)[1] for path in partition_paths} == {
        "2024-03-01",
        "all",
    }

    incremental_snapshot = json.loads(Path(workspace.snapshot_path).read_text())
    publish.refresh_snapshot(workspace, NOW)
    assert json.loads(Path(workspace.snapshot_path).read_text()) == incremental_snapshot


def test_backfill_stays_within_spark_job_limit(spark):
    ingest_args = setup_ingest(spark, shared_dataset("sf0.001"))
    with at_most_jobs(spark, 40):
        ingest.backfill_month(*ingest_args, "2024-02", NOW)


def test_replies_use_predicate_pushdown_and_semi_join_before_window(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    service = RecordedService(
        dataset.load(spark, shared_dataset("sf0.001"), "service_replies")
    )
    plan = get_executed_plan(service.fetch(service.requests().limit(1), WEEKLY_RETRIES))
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(period_start.*LessThanOrEqual\(", plan
    )
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")


def test_radius_join_distributes_dense_cell_across_partitions(spark):
    points_df = spark.range(0, 3000, 1, 1).selectExpr(
        "10 + id / 1e7 AS latitude", "20d AS longitude"
    )
    pairs_df = join_within_radius(points_df, points_df, 1500).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in pairs_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 9_000_000
    assert max(partition_sizes) < 3_000_000


def test_salted_join_splits_every_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    large_df = spark.range(1200 * 40).selectExpr("id % 1200 AS key", "id")
    joined_df = joins.salted_join(large_df, spark.range(1200).toDF("key"), ["key"])
    partition_counts_df = (
        joined_df.selectExpr("key", "spark_partition_id()")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert (joined_df.count(), partition_counts_df.where("count > 1").count()) == (
        48_000,
        1200,
    )


def test_gap_fill_materializes_only_points_near_each_frontier(spark, monkeypatch):
    row_counts = []

    def stash_spy(df, *partition_by):
        materialized_df = runtime.stash(df, *partition_by)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(neighbours, "stash", stash_spy)
    locations = [(n, n / 100 if n < 4 else 50 + n / 100, 0.0, None) for n in range(200)]
    readings = [
        (0.0, 0.0, NOW - timedelta(hours=n), 60, "uAQI", None) for n in range(100)
    ]
    filled_df = neighbours.fill_unmeasured_points(
        frame(spark, locations, LOCATIONS), frame(spark, readings, READINGS)
    )
    counts_by_round = collect_sorted_rows(filled_df.groupBy("fill_round").count())
    assert counts_by_round == [(0, 1), (1, 1), (2, 1), (3, 1), (None, 196)]
    assert row_counts[:2] == [200, 199] and max(row_counts[2:]) <= 3


def test_typical_bodies_are_profiled_without_python_udfs(spark):
    body = '{"hoursInfo": [{"indexes": [{"aqi": 5, "color": {"red": 1}}]}]}'
    profile_df = field_profile(frame(spark, [("a", body, NOW)], RAW_ARCHIVE))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(profile_df))
    assert profile_df.count() == 8


def test_top_locations_query_avoids_single_file_write(spark, monkeypatch):
    monkeypatch.delattr(json_lists, "write_one_file")
    assert all_queries()["map_top_locations"](spark, shared_dataset("sf0.001")).count()


def test_publishing_layer_overwrites_only_its_timeframe(spark, workspace):
    def publish_layers(aqi, timeframe):
        readings_df = frame(spark, [(1.23456, 2.0, NOW, aqi, None, None)], READINGS)
        publish.refresh_snapshot(workspace, NOW, readings_df)
        return publish.publish_marker_layers(
            workspace, timeframe, "at {latitude}"
        ).count()

    assert [
        publish_layers(*args) for args in [(0, None), (100, "All Time"), (5, "?")]
    ] == [2, 1, 0]
    layers_df = workspace.table("marker_layers", publish.MARKER_LAYERS).read()
    assert collect_sorted_rows(layers_df.select("timeframe", "color", "map_link")) == [
        ("2024-03 (March)", "rgb(255,0,0)", "at 1.23456"),
        ("All Time", "rgb(0,255,0)", "at 1.23456"),
    ]


def test_job_cleans_up_only_its_own_scratch_tables(spark, workspace):
    existing_df = runtime.stash(spark.range(3))
    shared_dir = Path(runtime.get_shared_folder(spark))
    tables_before = set(shared_dir.glob("step-*"))
    inserted_df = load.load_records(
        make_staged_records(spark, range(2), "10"), workspace.readings()
    ).inserted
    assert set(shared_dir.glob("step-*")) == tables_before
    assert (existing_df.count(), inserted_df.count()) == (3, 2)


def test_checkpointed_steps_retain_only_current_input_table(spark):
    shared_dir = Path(runtime.get_shared_folder(spark))
    table_counts = []
    tables_before = set(shared_dir.glob("step-*"))

    def step(df):
        table_counts.append(len(set(shared_dir.glob("step-*")) - tables_before))
        return runtime.stash(df).selectExpr("id + 1 AS id")

    assert collect_sorted_rows(
        runtime.apply_checkpointed_steps(spark.range(1), [step] * 3)
    ) == [(3,)]
    assert table_counts == [0, 1, 1]


def test_queries_preserve_caller_session_config(spark):
    session = spark.newSession()
    conf_before = session.conf.getAll
    for name in ("readings_period_scan", "stream_service_health"):
        all_queries()[name](session, shared_dataset("sf0.001")).count()
    assert session.conf.getAll == conf_before
