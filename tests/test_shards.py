"""Tests for publishing the map as area shards: incremental writes and crash consistency."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest

from airlattice.cli import main
from airlattice.jobs import publish
from airlattice.jobs.load import merge_new_readings
from airlattice.jobs.workspace import Workspace
from airlattice.runtime import new_scratch_path
from airlattice.schemas import READINGS
from airlattice.sources import shards
from airlattice.sources.storage import Storage
from tests.support import at, frame, collect_sorted_rows

NOW = at("2024-04-08")
# The first two points share a shard. The last has a geohash that could be parsed as the number 0.
POINTS = [(10.0, 20.0), (10.001, 20.001), (11.0, 20.0), (-90.0, -180.0)]
SCATTERED_POINTS = [(n / 10, 20.0) for n in range(300)]


@pytest.fixture
def sharded(spark, tmp_path):
    return Workspace(spark, str(tmp_path), "shards")


@pytest.fixture
def readings(spark):
    def make_readings(points, day="2024-01-01", aqi=50):
        return frame(
            spark, [(*point, at(day), aqi, None, None) for point in points], READINGS
        )

    return make_readings


def read_shard_index(workspace):
    return json.loads(Path(workspace.shards_folder, "index.json").read_text())


def get_shard_mtimes(workspace):
    files = Path(workspace.shards_folder).glob("edition-*/*/*.json")
    return {file: file.stat().st_mtime_ns for file in files}


@contextmanager
def no_task_per_shard(spark):
    job_group = new_scratch_path(spark, "jobs")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(job_group, "counted")
    yield
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < len(SCATTERED_POINTS)


def test_single_location_load_writes_one_shard(sharded, readings):
    def load_and_publish(readings_df):
        merge_new_readings(readings_df, sharded.readings())
        report = publish.update_snapshot(sharded, NOW)
        return report.shards, report.written

    assert load_and_publish(readings(POINTS)) == (3, 3)
    mtimes_before = get_shard_mtimes(sharded)
    entries_before = read_shard_index(sharded)["shards"]
    assert load_and_publish(readings(POINTS[:1], "2024-02-01")) == (3, 1)
    (new_file,) = get_shard_mtimes(sharded).keys() - mtimes_before.keys()
    assert mtimes_before.items() < get_shard_mtimes(sharded).items()
    assert [
        len(json.loads(line)["stats"]) for line in new_file.read_text().splitlines()
    ] == [3, 2]

    index = read_shard_index(sharded)
    assert index["timeframes"] == [
        "2024-01 (January)",
        "2024-02 (February)",
        "All Time",
    ]
    (changed_entry,) = [
        entry for entry in index["shards"] if entry not in entries_before
    ]
    assert changed_entry["digest"] not in {entry["digest"] for entry in entries_before}
    assert [Path(sharded.shards_folder, name) for name in changed_entry["files"]] == [
        new_file
    ]

    main(["join", sharded.root])
    joined_snapshot = Path(sharded.snapshot_path).read_text()
    main(["refresh", sharded.root, "--as-of", "2024-04-08"])
    assert Path(sharded.snapshot_path).read_text() == joined_snapshot


def test_refresh_skips_unchanged_shards_and_drops_empty_areas_from_index(
    sharded, readings
):
    publish.refresh_snapshot(sharded, NOW, readings(POINTS))
    mtimes_before = get_shard_mtimes(sharded)
    report = publish.refresh_snapshot(sharded, at("2024-05-01"), readings(POINTS[2:]))
    assert (report.shards, report.written, get_shard_mtimes(sharded)) == (
        2,
        0,
        mtimes_before,
    )
    assert read_shard_index(sharded)["generated_at_utc"] == "2024-05-01T00:00:00+00:00"
    assert collect_sorted_rows(
        publish.read_published_locations(sharded).drop("stats")
    ) == sorted(POINTS[2:])


def test_shards_match_digests_after_failed_publish(
    spark, sharded, readings, monkeypatch
):
    publish.refresh_snapshot(sharded, NOW, readings(POINTS))
    index = read_shard_index(sharded)
    with monkeypatch.context() as patches, pytest.raises(
        AttributeError, match="move_over"
    ):
        patches.delattr(Storage, "move_over")
        publish.refresh_snapshot(sharded, NOW, readings(POINTS, aqi=60))
    assert read_shard_index(sharded) == index and len(get_shard_mtimes(sharded)) == 6
    assert shards.find_corrupt_shards(spark, sharded.shards_folder).count() == 0

    # Delete a shard file to simulate data loss.
    Path(sharded.shards_folder, index["shards"][0]["files"][0]).unlink()
    with pytest.raises(SystemExit, match="00000 does not match"):
        main(["join", sharded.root])


def collect_versions(workspace, keep):
    versions_df = shards.list_shard_versions(
        workspace.spark, workspace.shards_folder, keep
    )
    return collect_sorted_rows(versions_df.select("since", "until", "is_expired"))


def test_time_travel_works_until_expired_files_are_deleted(
    spark, sharded, readings, tmp_path
):
    def read_publication(publication):
        locations_df = publish.read_locations_at_publication(sharded, publication)
        return collect_sorted_rows(
            locations_df.selectExpr("latitude", "stats['All Time'].p50_aqi AS p50")
        )

    # One area never changes. The other is updated and then removed from the map.
    unchanged_df = readings(POINTS[:1])
    changing_points = POINTS[2:3]
    for changing_df in (
        readings(changing_points),
        readings(changing_points, aqi=60),
        readings([]),
    ):
        publish.refresh_snapshot(sharded, NOW, unchanged_df.union(changing_df))
    assert collect_versions(sharded, keep=2) == [
        (1, 2, True),
        (1, None, False),
        (2, 3, False),
    ]
    assert read_publication(1) == [(10.0, 50), (11.0, 50)]

    main(
        ["expired", sharded.root, "--keep", "2", "--output", str(tmp_path / "expired")]
    )
    ((expired_file, *_),) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "expired"))
    )
    Path(sharded.shards_folder, expired_file).unlink()
    assert read_publication(2) == [(10.0, 50), (11.0, 60)]
    with pytest.raises(SystemExit, match="publication 1 has lost"):
        main(["top", sharded.root, "--publication", "1"])
    with pytest.raises(ValueError, match="1 to 3"):
        read_publication(4)


def test_failed_publish_does_not_supersede_shards(sharded, readings, monkeypatch):
    publish.refresh_snapshot(sharded, NOW, readings(POINTS[:1]))
    with monkeypatch.context() as patches, pytest.raises(
        AttributeError, match="move_over"
    ):
        patches.delattr(Storage, "move_over")
        publish.refresh_snapshot(sharded, NOW, readings(POINTS[:1], aqi=60))
    assert collect_versions(sharded, keep=1) == [(1, None, False)]
    publish.refresh_snapshot(sharded, NOW, readings(POINTS[:1]))
    assert read_shard_index(sharded)["publication"] == 2
    assert collect_versions(sharded, keep=1) == [(1, None, False)]


@pytest.mark.parametrize("named_files", [shards.NAMED_FILES, 0], ids=["named", "whole"])
def test_reader_does_not_depend_on_superseded_files(
    sharded, readings, monkeypatch, named_files
):
    monkeypatch.setattr(shards, "NAMED_FILES", named_files)
    publish.refresh_snapshot(sharded, NOW, readings(POINTS))
    superseded_file = Path(
        sharded.shards_folder, read_shard_index(sharded)["shards"][0]["files"][0]
    )
    publish.refresh_snapshot(sharded, NOW, readings(POINTS[:3]))
    locations_df = publish.read_published_locations(sharded)
    if named_files:
        superseded_file.write_text("damaged on purpose")
    else:
        superseded_file.unlink()
    assert collect_sorted_rows(locations_df.drop("stats")) == POINTS[:3]


def test_read_avoids_one_task_per_shard(spark, sharded, readings):
    publish.refresh_snapshot(sharded, NOW, readings(SCATTERED_POINTS))
    with no_task_per_shard(spark):
        assert (
            collect_sorted_rows(publish.read_published_locations(sharded).drop("stats"))
            == SCATTERED_POINTS
        )


def test_publish_avoids_one_task_per_shard(spark, sharded, readings):
    with no_task_per_shard(spark):
        assert publish.refresh_snapshot(
            sharded, NOW, readings(SCATTERED_POINTS)
        ).written == len(SCATTERED_POINTS)
    indexed_files = [
        name for entry in read_shard_index(sharded)["shards"] for name in entry["files"]
    ]
    assert sorted(get_shard_mtimes(sharded)) == sorted(
        Path(sharded.shards_folder, n) for n in indexed_files
    )
    assert shards.find_corrupt_shards(spark, sharded.shards_folder).count() == 0
