"""Tests that withdrawing a run rolls the table back as if that run had never been loaded."""

import json
from pathlib import Path

import pytest

from airlattice.cli import main
from airlattice.jobs import load
from airlattice.jobs.withdraw import withdraw_run
from airlattice.operators import joins
from airlattice.schemas import READINGS, STAGED_RECORDS
from airlattice.sources import dataset
from airlattice.sources.readings import ReadingsTable
from airlattice.sources.storage import Storage
from airlattice.sources.table import ParquetTable
from tests.support import assert_same_rows, at, frame, collect_sorted_rows

NOW = at("2024-03-01")


@pytest.fixture
def staged(spark):
    def make_records(*values):
        timestamp = "2024-03-01T00:00:00Z"
        rows = [
            (run_id, float(lat), 0.0, timestamp, aqi, None, None, NOW)
            for run_id, lat, aqi in values
        ]
        return frame(spark, rows, STAGED_RECORDS)

    return make_records


def read_aqi_values(workspace):
    return collect_sorted_rows(workspace.readings().read().select("latitude", "aqi"))


def test_withdrawn_rows_are_replaced_from_later_runs_or_deleted(
    spark, workspace, staged, as_if_huge
):
    workspace.readings().append(
        frame(spark, [(0.0, 0.0, NOW, 20, None, None)] * 2, READINGS)
    )
    first_df = staged((1, 1, "10"), *((2, lat, "20") for lat in range(5)), (3, 2, "30"))
    later_df = staged((0, 2, "40"), (0, 3, None))
    for staged_df in (first_df, later_df, first_df):
        load.load_runs(staged_df, workspace.readings(), journalled=True)

    def withdraw(run_id):
        report = withdraw_run(workspace, run_id, NOW)
        return report.rows_removed, report.rows_replaced

    # Run 3 inserted nothing, but once withdrawn it must not supply replacement rows for run 2.
    assert [withdraw(run_id) for run_id in (3, 2, 2, 77)] == [
        (0, 0),
        (1, 2),
        (0, 0),
        (0, 0),
    ]
    load.load_runs(first_df, workspace.readings(), journalled=True)
    assert read_aqi_values(workspace) == [(0, 20), (0, 20), (1, 10), (2, 40), (3, None)]
    published_locations = json.loads(Path(workspace.snapshot_path).read_text())[
        "locations"
    ]
    assert [entry["latitude"] for entry in published_locations] == [0, 1, 2]


def test_withdraw_preserves_repaired_rows(workspace, staged):
    load.load_runs(
        staged((1, 1, None), (1, 2, None)), workspace.readings(), journalled=True
    )
    load.repair_readings(staged((2, 1, "50")), workspace.readings())
    assert withdraw_run(workspace, 1, NOW).rows_removed == 1
    assert read_aqi_values(workspace) == [(1, 50)]


def test_withdraw_does_not_auto_broadcast_readings_based_on_file_size(
    workspace, staged, monkeypatch, capsys
):
    load.load_runs(
        staged((1, 1, "10"), (2, 1, "20")), workspace.readings(), journalled=True
    )
    original_replace = ParquetTable.replace_partitions

    def explain_then_replace(table, df, *args):
        df.explain()
        return original_replace(table, df, *args)

    monkeypatch.setattr(ParquetTable, "replace_partitions", explain_then_replace)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    withdraw_run(workspace, 1, NOW)
    plans = capsys.readouterr().out
    assert "LeftSemi" in plans and "Broadcast" not in plans
    assert read_aqi_values(workspace) == [(1, 20)]


def test_withdraw_completes_on_retry_after_crash_at_any_commit(
    spark, workspace, awkward_dir, monkeypatch
):
    records_path = f"{awkward_dir}/staged_records.parquet"
    original_commit = Storage.create_if_absent
    main(["load", workspace.root, "--by-run", "--records", records_path])
    table_without_run = ReadingsTable(spark, workspace.path("without"))
    load.load_runs(
        dataset.load(spark, awkward_dir, "staged_records").where("run_id <> 1"),
        table_without_run,
    )

    for table_name, expected in (
        ("withdrawals", workspace.readings()),
        ("readings", table_without_run),
    ):

        def commit_then_crash(storage, path, text, table_name=table_name):
            created = original_commit(storage, path, text)
            if f"/{table_name}/manifests" in path:
                raise OSError("planned crash")
            return created

        with monkeypatch.context() as patches, pytest.raises(
            OSError, match="planned crash"
        ):
            patches.setattr(Storage, "create_if_absent", commit_then_crash)
            withdraw_run(workspace, 1, NOW)
        assert_same_rows(workspace.readings().read(), expected.read())

    main(["withdraw", workspace.root, "--run-id", "1"])
    assert_same_rows(workspace.readings().read(), table_without_run.read())
    main(["stale", workspace.root, "--output", workspace.path("stale")])
    assert spark.read.parquet(workspace.path("stale")).count() == 0
