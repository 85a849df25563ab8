"""Tests for stored tables: atomic writes, partition pruning and merge semantics."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from airlattice.jobs import load
from airlattice.jobs.summaries import DAILY_SUMMARIES, StatsTable, write_daily_summaries
from airlattice.operators.stats import build_map_stats
from airlattice.schemas import READINGS, STAGED_RECORDS
from airlattice.sources import dataset
from airlattice.sources.readings import ReadingsTable
from airlattice.sources.table import ConcurrentWriteError
from tests.support import assert_same_rows, at, frame, collect_sorted_rows


def make_reading(timestamp, aqi, latitude=1.0):
    return (latitude, 2.0, timestamp and at(timestamp), aqi, "uAQI", None)


@pytest.fixture
def readings(spark):
    return lambda *rows: frame(spark, list(rows), READINGS)


def test_missing_table_reads_as_empty(workspace, readings):
    assert_same_rows(workspace.readings().read(), readings())
    assert not Path(workspace.root).exists()


def test_rejected_write_preserves_data_and_leaves_no_orphan_files(workspace, readings):
    table = workspace.readings()
    table.append(readings(make_reading("2024-01-01", 1)))
    files_before = set(Path(table.root).rglob("*.parquet"))
    with pytest.raises(SparkRuntimeException, match="needs a datetime"):
        table.overwrite(
            readings(make_reading("2024-01-02", 2), make_reading(None, 3)).repartition(
                1
            )
        )
    assert collect_sorted_rows(workspace.readings().read()) == [
        make_reading("2024-01-01", 1)
    ]
    assert set(Path(table.root).rglob("*.parquet")) == files_before


def test_second_concurrent_writer_is_rejected(workspace, readings):
    first_writer = workspace.readings()
    second_writer = workspace.readings()
    first_writer.append(readings(make_reading("2024-01-01", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(readings(make_reading("2024-01-01", 2)))
    assert collect_sorted_rows(workspace.readings().read()) == [
        make_reading("2024-01-01", 1)
    ]
    assert len(first_writer.unused_folders()) == 1


def test_read_period_has_inclusive_bounds_and_prunes_partitions(workspace, readings):
    timestamps = [
        "2024-01-15",
        "2024-02-01",
        "2024-02-07 23:59:59",
        "2024-02-07 23:59:59.5",
    ]
    table = workspace.readings()
    table.append(readings(*(make_reading(ts, 1) for ts in timestamps)))
    period_df = table.read_period(at(timestamps[1]), at(timestamps[2]))
    assert collect_sorted_rows(period_df) == [
        make_reading(ts, 1) for ts in timestamps[1:3]
    ]
    assert all("month=2024-02" in path for path in period_df.inputFiles())


def test_merge_is_insert_only_and_idempotent(workspace, readings):
    table = workspace.readings()
    existing_rows = [make_reading("2024-01-01", None)] * 2
    table.append(readings(*existing_rows))
    new_rows = [
        make_reading("2024-01-01 00:00:00.000001", None),
        make_reading("2024-01-03 16:00", 60),
    ]
    skipped_rows = [
        make_reading("2024-01-01", 50),
        make_reading("2024-01-03 16:00", 40),
        make_reading(None, 9),
    ]

    report = load.merge_new_readings(readings(*new_rows, *skipped_rows), table)
    assert (report.parsed_rows, report.cleaned_rows, report.inserted_rows) == (5, 4, 2)
    assert (
        load.merge_new_readings(readings(*new_rows, *skipped_rows), table).inserted_rows
        == 0
    )
    assert collect_sorted_rows(workspace.readings().read()) == existing_rows + new_rows
    assert table.unused_folders() == []


def test_batch_that_is_empty_after_cleaning_writes_nothing(workspace, readings):
    for batch_df in (readings(), readings(make_reading(None, 1))):
        assert (
            load.merge_new_readings(batch_df, workspace.readings()).inserted.count()
            == 0
        )
    assert not Path(workspace.root).exists()


def test_repair_rewrites_only_partitions_with_repaired_rows(spark, workspace, readings):
    table = workspace.readings()
    unchanged_rows = [make_reading("2024-01-01", 5)] * 2 + [
        make_reading("2024-02-02", 7)
    ] * 2
    table.append(readings(*unchanged_rows, *[make_reading("2024-02-01", None)] * 2))
    january_files = set(table.read({"2024-01-01"}).inputFiles())
    days = ("2024-01-01", "2024-01-02", "2024-02-01")
    staged_rows = [
        (1, 1.0, 2.0, f"{day}T00:00:00Z", "9", "uAQI", None, at(day)) for day in days
    ]
    staged_df = frame(spark, staged_rows, STAGED_RECORDS)

    changed_rows = [make_reading("2024-01-02", 9), make_reading("2024-02-01", 9)]
    changes = collect_sorted_rows(load.repair_readings(staged_df, table))
    assert changes == [(*changed_rows[0], "insert", 0), (*changed_rows[1], "repair", 2)]
    assert load.repair_readings(staged_df, table).count() == 0
    assert collect_sorted_rows(table.read()) == sorted(unchanged_rows + changed_rows)
    assert january_files < set(table.read().inputFiles())


def test_in_place_compaction_is_idempotent_and_safe_for_open_readers(
    workspace, readings
):
    table = workspace.readings()
    before_df = table.append(
        readings(
            make_reading("2024-01-01", 1), make_reading("2024-01-01", 2, 1.0000004)
        )
    )
    for _ in range(2):
        load.compact_readings(table.read(), table)
        assert collect_sorted_rows(table.read()) == [make_reading("2024-01-01", 2)]
    assert before_df.count() == 2


def test_consolidation_preserves_rows_and_skips_large_folders(workspace, readings):
    table = workspace.readings()
    large_batch_df = table.append(
        readings(*(make_reading("2024-01-01", n, n / 7) for n in range(500)))
    )
    for _ in range(3):
        table.append(readings(make_reading("2024-01-01", 1)))
    before_df = table.read()
    table.consolidate(most_folders=2)
    assert len(table.manifest.folders) == table.buckets + 1
    assert set(large_batch_df.inputFiles()) < set(table.read().inputFiles())
    assert_same_rows(table.read(), before_df)


def test_load_is_idempotent_for_calendar_boundary_timestamps(spark, workspace):
    timestamps = [
        "0001-01-01T00:00:00+05:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
    ]
    staged_rows = [
        (1, 1.0, 2.0, ts, "9", None, None, at("2024-01-01")) for ts in timestamps
    ]
    staged_df = frame(spark, staged_rows, STAGED_RECORDS)
    table = workspace.readings()
    assert [load.load_records(staged_df, table).inserted_rows for _ in range(2)] == [
        3,
        0,
    ]


def test_multi_run_load_matches_sequential_loads_after_restart(
    spark, workspace, awkward_dir
):
    staged_df = dataset.load(spark, awkward_dir, "staged_records")
    sequential_table = workspace.readings()
    restarted_table = ReadingsTable(spark, workspace.path("restarted"))
    for run_id in (1, 2, 3, 19, 99):
        load.load_records(staged_df.where(f"run_id = {run_id}"), sequential_table)
    load.load_runs(staged_df.where("run_id = 1"), restarted_table)
    load.load_runs(staged_df, restarted_table)
    assert_same_rows(restarted_table.read(), sequential_table.read())


def test_incremental_stats_match_full_recomputation(spark, workspace, awkward_dir):
    staged_df = dataset.load(spark, awkward_dir, "staged_records")
    table = workspace.readings()
    operations = [
        lambda: table.append(dataset.load(spark, awkward_dir, "readings")),
        lambda: load.load_records(staged_df.where("run_id = 1"), table),
        lambda: load.load_records(staged_df.where("run_id = 1"), table),
        lambda: load.repair_readings(staged_df.where("run_id = 2"), table),
        lambda: load.load_records(staged_df, table),
    ]
    for operation in operations:
        operation()
        stats_table = StatsTable(spark, workspace.path("statistics"))
        stats_table.catch_up(table)
        assert_same_rows(stats_table.read(), build_map_stats(table.read()))


def test_daily_summary_rerun_overwrites_only_input_days(workspace, readings):
    table = workspace.table("daily", DAILY_SUMMARIES)
    write_daily_summaries(
        readings(make_reading("2024-01-01", 1), make_reading("2024-01-02", 2, 9.0)),
        table,
    )
    write_daily_summaries(readings(make_reading("2024-01-02", 3)), table)
    assert collect_sorted_rows(table.read().selectExpr("day(utc_day)", "max_aqi")) == [
        (1, 1),
        (2, 3),
    ]
