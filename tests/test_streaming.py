"""Tests that streaming matches batch results regardless of micro-batch boundaries or crashes."""

import json
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airlattice.queries import streams_sql
from airlattice.schemas import RAW_ARCHIVE
from airlattice.sources.dataset import load, load_stream
from airlattice.sources.storage import Storage
from airlattice.streaming.alerts import PoorAirAlerts
from airlattice.streaming.readings import ArchiveIngest, FirstArrivals, LatestReadings
from airlattice.streaming.summaries import MonthlyStats, PeriodProgress, ServiceHealth
from tests.support import assert_same_rows, at, frame, run_sql

DELIVERIES = 4


@pytest.fixture
def deliver_with_crashes(spark, tmp_path, monkeypatch):
    """Return a function that feeds rows to a job in batches, restarting the job for each one.

    From the second batch on, a crash is injected right after the job's first, second or third
    commit, and the job is then retried.
    """
    original_commit = Storage.create_if_absent

    def crash_after(num_commits):
        commit_counter = count(1)

        def commit_then_crash(storage, path, text):
            created = original_commit(storage, path, text)
            if next(commit_counter) == num_commits:
                raise OSError("planned crash")
            return created

        monkeypatch.setattr(Storage, "create_if_absent", commit_then_crash)

    def run_batches(job_factory, table_name, arrow_table):
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        batch_size = -(-arrow_table.num_rows // DELIVERIES)
        crash_count = 0
        for batch_id in range(DELIVERIES):
            pq.write_table(
                arrow_table.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
            crash_after(batch_id)
            try:
                job_factory().drain(load_stream(spark, str(tmp_path), table_name))
            except StreamingQueryException as error:
                assert "planned crash" in str(error)
                crash_count += 1
                job_factory().drain(load_stream(spark, str(tmp_path), table_name))
        assert crash_count
        job_factory().drain(load_stream(spark, str(tmp_path), table_name))
        return job_factory()

    return run_batches


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (FirstArrivals, "staged_records", streams_sql.STREAM_STAGED_MERGE),
        (MonthlyStats, "staged_records", streams_sql.STREAM_LOCATION_STATS),
        (PeriodProgress, "staged_records", streams_sql.STREAM_PERIOD_COMPLETENESS),
        (PoorAirAlerts, "staged_records", streams_sql.STREAM_POOR_AIR_ALERTS),
        (LatestReadings, "staged_records", streams_sql.STREAM_LATEST_READING),
        (ServiceHealth, "service_replies", streams_sql.STREAM_SERVICE_HEALTH),
    ],
    ids=["first_arrivals", "stats", "progress", "alerts", "latest", "health"],
)
def test_out_of_order_input_matches_batch(
    spark, tmp_path, awkward_dir, deliver_with_crashes, job, table, expected
):
    extra_args = (
        [load(spark, awkward_dir, "locations")] if job is LatestReadings else []
    )
    arrow_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
    finished_job = deliver_with_crashes(
        lambda: job(spark, f"{tmp_path}/job", *extra_args), table, arrow_table
    )
    assert_same_rows(finished_job.table.read(), run_sql(expected, awkward_dir))


def test_archive_ingest_handles_timestamp_ties_across_batches(
    spark, workspace, awkward_dir, deliver_with_crashes
):
    table = workspace.readings()
    table.append(load(spark, awkward_dir, "readings"))
    archive_objects = pq.read_table(f"{awkward_dir}/raw_archive.parquet").sort_by(
        "updated_at"
    )
    job = deliver_with_crashes(
        lambda: ArchiveIngest(spark, workspace.path("job"), table.root),
        "raw_archive",
        archive_objects,
    )
    job.finish()
    inserted_df = workspace.readings().read().exceptAll(table.read())
    assert_same_rows(
        inserted_df, run_sql(streams_sql.STREAM_ARCHIVE_INGEST, awkward_dir)
    )
    quarantined_df = job.quarantine.read().select("object_name")
    assert quarantined_df.count() == quarantined_df.distinct().count() > 0


def test_same_timestamp_records_are_buffered_once_until_any_newer_object_arrives(
    spark, workspace
):
    # Synthetic API response.
    hours = [
        {"dateTime": f"2024-01-01T0{n}:00:00Z", "indexes": [{"aqi": n}]}
        for n in range(10)
    ]
    body = json.dumps({"hoursInfo": hours})
    root = workspace.path("job")
    batch_ids = count()

    def ingest_object(object_name, day):
        job = ArchiveIngest(spark, root, workspace.readings().root)
        job.apply(
            frame(spark, [(object_name, body, at(day))], RAW_ARCHIVE), next(batch_ids)
        )
        buffer_files = Path(root, "waiting").rglob("*.parquet")
        rows_written = sum(pq.read_metadata(file).num_rows for file in buffer_files)
        return rows_written, job.waiting_rows(), workspace.readings().read().count()

    for n in (1, 2, 3):
        assert ingest_object(f"raw_responses/{n}_0.json", "2024-02-02") == (
            10 * n,
            10 * n,
            0,
        )
    assert ingest_object("raw_responses/4_0.json", "2024-02-01") == (30, 30, 10)
    assert ingest_object("elsewhere/5_0.json", "2024-02-03") == (30, 0, 40)
