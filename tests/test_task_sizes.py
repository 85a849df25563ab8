"""Tests that task count, not task size, grows with the input. Uses random synthetic data."""

import random

import pyarrow.parquet as pq
import pytest

from airlattice import runtime
from airlattice.queries.catalog import all_queries
from airlattice.schemas import READINGS, SERVICE_REPLIES
from airlattice.sources import archive_files
from airlattice.sources.table import ParquetTable
from tests.support import to_arrow_table, at

NOW = at("2024-03-01")
JOBS = [
    "retry_backlog",
    "replay_archive",
    "backfill_resume_after_stop",
    "incremental_stats_upsert",
    "ingest_run_counts",
    "quarantine_bad_responses",
    "backfill_month",
    "weekly_ingest",
    "weekly_rotation_cycle",
    "replay_archive_files",
    "failed_request_backlog",
]


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write readings and service replies of about 20 MB each and return their directory."""
    data_dir = tmp_path_factory.mktemp("bulky")
    rng = random.Random(0)
    readings = [
        (
            rng.uniform(-90, 90),
            rng.uniform(0, 180),
            NOW,
            50,
            "uAQI",
            rng.randbytes(40).hex(),
        )
        for _ in range(200_000)
    ]
    replies = [
        (n, n / 100, 0.0, NOW, NOW, 200, rng.randbytes(50_000).hex(), 1, NOW)
        for n in range(200)
    ]
    tables = {
        "readings": (readings, READINGS),
        "service_replies": (replies, SERVICE_REPLIES),
    }
    for name, (rows, schema) in tables.items():
        path = data_dir / f"{name}.parquet"
        pq.write_table(
            to_arrow_table(rows, schema), path, len(rows) // 20, compression="none"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def untuned(spark):
    """Return a session that partitions by size only, as Spark does once all cores are in use."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def test_sized_session_inherits_caller_conf_without_modifying_it(spark):
    caller_session = spark.newSession()
    inherited_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.airlattice.locationBuckets": "7",
    }
    for key, value in (
        inherited_conf | {"spark.sql.files.maxPartitionBytes": "1m"}
    ).items():
        caller_session.conf.set(key, value)
    conf_before = caller_session.conf.getAll
    sized_session = runtime.get_session_for_size(caller_session, 2 << 30)
    assert (
        inherited_conf.items() <= sized_session.conf.getAll.items()
        and caller_session.conf.getAll == conf_before
    )
    assert sized_session.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    assert sized_session.conf.get("spark.sql.shuffle.partitions") == "1024"
    assert runtime.get_session_for_size(caller_session, 2 << 30) is sized_session
    assert runtime.get_session_for_size(caller_session, 1 << 20) is caller_session


@pytest.mark.parametrize("name", JOBS)
def test_job_writes_large_input_in_multiple_tasks(
    untuned, bulky_dir, monkeypatch, name
):
    def check_partitions_then_abort(table, df, target):
        assert df.rdd.getNumPartitions() >= 3
        raise OSError("planned stop")

    monkeypatch.setattr(ParquetTable, "_write", check_partitions_then_abort)
    with pytest.raises(OSError, match="planned stop"):
        all_queries()[name](untuned, bulky_dir)


def test_response_bodies_use_small_arrow_batches(untuned, bulky_dir, monkeypatch):
    original_write = archive_files._write

    def write_with_size_check(batches, address):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_write([batch], address)

    monkeypatch.setattr(archive_files, "_write", write_with_size_check)
    files_df = all_queries()["mirror_archive_files"](untuned, bulky_dir)
    assert files_df.where("state = 'current'").count() == 200


def test_large_geohash_rollup_uses_multiple_partitions(untuned, bulky_dir):
    assert (
        all_queries()["geohash_cell_rollup"](untuned, bulky_dir).rdd.getNumPartitions()
        > 1
    )
