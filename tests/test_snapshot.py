"""Tests for publishing and reading map snapshots."""

import json
from pathlib import Path

import pytest

from airlattice.operators.map_views import (
    format_location_report,
    map_markers,
    nest_stats_by_location,
    find_stale_entries,
)
from airlattice.operators.stats import build_map_stats
from airlattice.schemas import READINGS
from airlattice.sources.dataset import load
from airlattice.sources.snapshot import (
    publish_lines,
    publish_snapshot,
    read_lines,
    read_snapshot,
)
from tests.support import assert_same_rows, at, frame, collect_sorted_rows

NOW = at("2024-04-08")
MEASURES = {
    "p50_aqi": 2,
    "p10_aqi": 1,
    "p01_aqi": 1,
    "avg_aqi": 27.67,
    "share_ge80": 0.3333,
    "point_count": 3,
    "sort_key": 201012803 - 10**11,
}
ENTRY = {
    "latitude": 1.5,
    "longitude": -2.0,
    "stats": {"2025-07 (July)": MEASURES, "All Time": MEASURES},
}


@pytest.fixture
def one_location(spark):
    rows = [(1.5, -2.0, at("2025-07-01"), aqi, None, None) for aqi in (1, 2, 80, None)]
    return build_map_stats(frame(spark, rows, READINGS))


@pytest.fixture
def many_locations(spark, awkward_dir):
    return build_map_stats(load(spark, awkward_dir, "readings"))


def test_publish_overwrites_previous_snapshot(tmp_path, one_location, many_locations):
    path = tmp_path / "map_data.json"
    for stats_df in (many_locations, one_location):
        publish_snapshot(stats_df, str(path), NOW)
    assert json.loads(path.read_text()) == {
        "version": "1.1.0-ranked",
        "generated_at_utc": "2024-04-08T00:00:00+00:00",
        "timeframes": ["2025-07 (July)", "All Time"],
        "locations": [ENTRY],
    }
    assert [file for file in tmp_path.iterdir() if file.suffix != ".crc"] == [path]


def test_empty_snapshot_is_valid_json(tmp_path, one_location):
    path = tmp_path / "map_data.json"
    publish_snapshot(one_location.limit(0), str(path), NOW)
    document = json.loads(path.read_text())
    assert (document["timeframes"], document["locations"]) == ([], [])


def test_publish_rejects_directory_path(tmp_path, one_location):
    with pytest.raises(IsADirectoryError):
        publish_snapshot(one_location, str(tmp_path), NOW)


def test_split_read_of_multipart_snapshot_matches_whole_file_read(
    spark, tmp_path, many_locations, as_if_huge, settings
):
    path = tmp_path / "map_data.json"
    reformatted_path = tmp_path / "reformatted.json"
    publish_snapshot(many_locations, str(path), NOW)
    document = json.loads(path.read_text())
    points = [
        (entry["latitude"], entry["longitude"]) for entry in document["locations"]
    ]
    assert points == sorted(points)

    reformatted_path.write_text(json.dumps(document))
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    split_snapshot = read_snapshot(spark, str(path))
    assert split_snapshot.entries.rdd.getNumPartitions() > 3
    assert_same_rows(
        split_snapshot.flatten(), read_snapshot(spark, str(reformatted_path)).flatten()
    )


def test_markers_tolerate_missing_measures(spark, tmp_path):
    stats = [{"sort_key": -1, "p50_aqi": 0}, {}, {"sort_key": 5, "p50_aqi": 100}, None]
    locations = [
        {"latitude": n, "longitude": 0, "stats": {"T": s}} for n, s in enumerate(stats)
    ]
    path = tmp_path / "map_data.json"
    path.write_text(
        json.dumps({"locations": [*locations, {"latitude": 9, "longitude": 0}]})
    )
    locations_df = read_snapshot(spark, str(path)).locations

    def collect_markers(percent, timeframe="T"):
        markers_df = map_markers(locations_df, percent, timeframe)
        return collect_sorted_rows(
            markers_df.select("location_rank", "latitude", "color")
        )

    assert collect_markers(100) == [
        (1, 2, "rgb(0,255,0)"),
        (2, 1, "#999999"),
        (3, 0, "rgb(255,0,0)"),
    ]
    assert collect_markers(34) == collect_markers(100)[:2]
    assert collect_markers(100, "other") == []
    with pytest.raises(ValueError, match="1 to 100"):
        collect_markers(0)


def test_publish_lines_replaces_previous_version(
    spark, tmp_path, one_location, many_locations
):
    for stats_df in (many_locations, one_location):
        publish_lines(stats_df, str(tmp_path))
    current_df = read_lines(spark, str(tmp_path))
    files = [Path(uri.removeprefix("file:")) for uri in current_df.inputFiles()]
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [ENTRY]


def test_single_line_snapshot_is_read_in_parallel(
    spark, tmp_path, many_locations, settings
):
    paths = [tmp_path / "lines.json", tmp_path / "one_line.json"]
    for single_line, path in enumerate(paths):
        publish_snapshot(many_locations, str(path), NOW, single_line)
    assert "\n" not in paths[1].read_text()
    assert json.loads(paths[0].read_text()) == json.loads(paths[1].read_text())
    expected_df = read_snapshot(spark, str(paths[0])).flatten()
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    split_snapshot = read_snapshot(spark, str(paths[1]))
    assert len(split_snapshot.entries.inputFiles()) > 3
    assert_same_rows(split_snapshot.flatten(), expected_df)


def test_stale_entries_are_missing_outdated_or_obsolete(spark):
    def make_stats(*values):
        rows = [(latitude, 0.0, NOW, aqi, None, None) for latitude, aqi in values]
        return build_map_stats(frame(spark, rows, READINGS)).where(
            "timeframe = 'All Time'"
        )

    published_df = nest_stats_by_location(make_stats((1.0, 5), (2.0, 5), (3.0, 5)))
    stale_df = find_stale_entries(
        published_df, make_stats((1.0, 5), (2.0, 6), (4.0, 5))
    ).select("latitude", "flaw")
    assert collect_sorted_rows(stale_df) == [
        (2, "outdated"),
        (3, "obsolete"),
        (4, "missing"),
    ]


def test_report_includes_timeframe_when_requested(one_location):
    report_df = format_location_report(one_location, with_timeframe=True).select(
        "timeframe_text"
    )
    assert collect_sorted_rows(report_df) == [
        ("Timeframe: 2025-07 (July)",),
        ("Timeframe: All Time",),
    ]
