"""Tests for splitting location buckets as a month partition grows."""

from pathlib import Path

import pytest

from airlattice.jobs import load
from airlattice.jobs.summaries import StatsTable
from airlattice.operators.stats import build_map_stats
from airlattice.schemas import STAGED_RECORDS
from airlattice.sources.buckets import BUCKET_BYTES_SETTING, split_oversized_months
from airlattice.sources.readings import ReadingsTable
from airlattice.sources.table import ConcurrentWriteError
from tests.support import assert_same_rows, at, frame

JANUARY_START = "2024-01-01"


@pytest.fixture
def readings(spark):
    """Return a factory for 200 hourly readings per location, with a null AQI in the first hour."""

    def make_readings(start_id, end_id, start_date=JANUARY_START):
        return spark.range(start_id * 200, end_id * 200, 1, 1).selectExpr(
            "double(id div 200) / 100 AS latitude",
            "0d AS longitude",
            f"timestampadd(HOUR, id % 200, TIMESTAMP '{start_date} 00:00:00Z') AS datetime",
            "if(id % 200 = 0, NULL, pmod(hash(id), 101)) AS aqi",
            "'uAQI' AS aqi_code",
            "md5(string(id)) AS category",
        )

    return make_readings


def repair(table, day=JANUARY_START):
    record = (1, 0.01, 0.0, f"{day}T00:00:00Z", "7", None, None, at(day))
    return load.repair_readings(frame(table.spark, [record], STAGED_RECORDS), table)


def get_parquet_file_sizes(root):
    return {file: file.stat().st_size for file in Path(root).rglob("*.parquet")}


def test_bytes_rewritten_by_repair_do_not_scale_with_table_size(
    spark, tmp_path, readings, settings
):
    settings({BUCKET_BYTES_SETTING: "300000"})
    rewritten_bytes, bucket_counts = [], []
    for num_locations in (120, 1200):
        table = ReadingsTable(spark, f"{tmp_path}/{num_locations}")
        for start_id in (0, num_locations // 2):
            load.merge_new_readings(
                readings(start_id, start_id + num_locations // 2), table
            )
        sizes_before = get_parquet_file_sizes(table.root)
        assert repair(table).count() == 1
        rewritten_bytes.append(
            sum(get_parquet_file_sizes(table.root).values())
            - sum(sizes_before.values())
        )
        bucket_counts.append(
            ReadingsTable(spark, table.root).bucket_count(JANUARY_START)
        )
        assert table.read().count() == num_locations * 200
    assert bucket_counts[1] >= 8 * bucket_counts[0]
    assert rewritten_bytes[1] < 1.5 * rewritten_bytes[0]


def test_only_oversized_months_split_and_merge_still_matches_keys(workspace, readings):
    previous_version = workspace.readings()
    readings_df = readings(0, 100).union(readings(0, 8, "2024-02-01"))
    previous_version.append(readings_df)
    table = workspace.readings()
    assert split_oversized_months(table, bucket_bytes=50_000) == {JANUARY_START: 16}
    assert split_oversized_months(table, bucket_bytes=100_000) == {}
    assert (
        load.merge_new_readings(
            readings_df.union(readings(100, 101)), table
        ).inserted_rows
        == 200
    )
    assert_same_rows(
        table.gained_since(previous_version), readings(100, 101).to(table.read().schema)
    )


def test_single_skewed_location_does_not_trigger_split(workspace, readings):
    table = workspace.readings()
    table.append(
        readings(0, 20).union(readings(0, 200).selectExpr("0d", "* EXCEPT (latitude)"))
    )
    assert split_oversized_months(table, bucket_bytes=100_000) == {}


def test_rebucket_write_conflict_leaves_bucket_count_unchanged(workspace, readings):
    table = workspace.readings()
    table.append(readings(0, 20))
    workspace.readings().append(readings(20, 21))
    with pytest.raises(ConcurrentWriteError):
        table.rebucket(JANUARY_START, 8)
    assert (
        table.bucket_count(JANUARY_START)
        == workspace.readings().bucket_count(JANUARY_START)
        == 4
    )


def test_incremental_stats_match_full_recompute_across_splits(
    spark, workspace, readings
):
    table = workspace.readings()
    stats_root = workspace.path("statistics")
    changes = [
        lambda: table.append(readings(0, 40).union(readings(0, 40, "2024-02-01"))),
        lambda: (table.append(readings(40, 44)), table.rebucket(JANUARY_START, 8)),
        lambda: load.merge_new_readings(readings(35, 50, "2024-01-30"), table),
        lambda: (table.rebucket(JANUARY_START, 16), repair(table)),
        lambda: repair(table, "2024-02-01"),
        lambda: table.append(readings(3, 4, "2024-03-01")),
    ]
    for apply_change in changes:
        apply_change()
        sizes_before, stats = get_parquet_file_sizes(stats_root), StatsTable(
            spark, stats_root
        )
        stats.catch_up(table)
        assert_same_rows(stats.read(), build_map_stats(table.read()))
    # Changing one location rewrites only one all-time bucket, even if its month has fewer buckets.
    assert (
        len(
            {
                file.parent
                for file in get_parquet_file_sizes(stats_root).keys()
                - sizes_before.keys()
            }
        )
        == 4
    )
