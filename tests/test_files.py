"""Tests for reading point lists and archives from disk. Malformed files are synthetic."""

import json

import pytest

from airlattice.operators.field_profile import count_fields
from airlattice.operators.responses import archive_records
from airlattice.sources.archive_files import scan_raw_archive
from airlattice.sources.point_lists import read_point_list, scan_upload_folder
from tests.support import collect_sorted_rows


def write(folder, name, content):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


def test_point_list_is_read_by_header_name_in_file_order(spark, tmp_path):
    csv_text = (
        '﻿name,longitude,latitude\r\n"a,\r\n""b""",2,1\r\n\r\nc,junk, 3 \r\nd,6,5'
    )
    points_df = read_point_list(spark, write(tmp_path, "points.csv", csv_text))
    assert collect_sorted_rows(points_df) == [(0, 1, 2), (1, 3, None), (2, 5, 6)]
    assert collect_sorted_rows(points_df.where("longitude = 6")) == [(2, 5, 6)]


def test_missing_or_invalid_point_list_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_point_list(spark, str(tmp_path / "missing.csv"))
    with pytest.raises(ValueError, match="latitude and longitude"):
        read_point_list(spark, write(tmp_path, "misnamed.csv", "lat,lon\n1,2"))
    for name in ("a", "b"):
        write(tmp_path, f"parts/{name}.csv", "latitude,longitude\n1,2")
    with pytest.raises(ValueError, match="loc_idx"):
        read_point_list(spark, str(tmp_path / "parts"))


def test_upload_folder_reports_files_without_coordinates(spark, tmp_path, caplog):
    write(tmp_path, "a.csv", 'size,latitude,longitude\n5" pipe,1,2\n"",3,4\n')
    write(tmp_path, "more/b.csv", "longitude,latitude\n6,5")
    write(tmp_path, "c.csv", "lat,lon\n7,8")
    write(tmp_path, "notes.txt", "latitude,longitude\n9,9")
    records_df = scan_upload_folder(spark, str(tmp_path))
    assert collect_sorted_rows(records_df.drop("file_name")) == [
        (0, 1, 2, 0),
        (0, 5, 6, 0),
        (1, 3, 4, 1),
    ]
    assert "c.csv" in caplog.text
    with pytest.raises(FileNotFoundError):
        scan_upload_folder(spark, str(tmp_path / "missing"))


def test_archive_scan_filters_by_name_prefix(spark, tmp_path):
    names = [
        "raw/2024-01/1_2.json",
        "raw/2024-02/again/1_2 (copy).json",
        "rawer/1_2.json",
    ]
    for name in [*names, "raw/2024-01/1_2.txt"]:
        write(tmp_path, name, "{}")
    write(tmp_path, "other/1_2.json", b"\xff")

    def scan_prefix(prefix):
        return collect_sorted_rows(
            scan_raw_archive(spark, str(tmp_path), prefix).drop("updated_at")
        )

    for prefix in (
        "raw",
        "raw/",
        "raw/2024-02",
        "raw/2024-01/1_2.json",
        "none",
        "none/",
    ):
        assert scan_prefix(prefix) == [
            (name, "{}") for name in names if name.startswith(prefix)
        ]
    assert scan_prefix("other/") == [("other/1_2.json", None)]


def test_archive_records_selects_preferred_index_per_hour(spark, tmp_path):
    indexes = [
        [
            {"code": "local", "aqi": 31},
            {"code": "uAQI", "aqi": 80, "category": "Fresh"},
        ],
        [{"code": "local", "aqi": 140}, {"code": "uaqi", "aqi": 20}],
        [{"code": "local", "aqi": 9}, {"code": "uAQI"}, {"code": "uAQI", "aqi": 1}],
        [{"code": "uAQI", "aqi": "n/a"}],
        [{"aqi": 72.0}],
        [],
        None,
    ]
    hours = [
        {"dateTime": f"2025-07-01T0{n}:00:00Z", "indexes": i}
        for n, i in enumerate(indexes)
    ]
    body = json.dumps({"hoursInfo": [*hours, {"dateTime": "", "indexes": indexes[0]}]})
    write(tmp_path, "raw_responses/a/1.5_-2.json", body)
    write(tmp_path, "raw_responses/a/3_4.json", body[:-1])
    write(tmp_path, "raw_responses/a/5_6.json", body.replace("80", "NaN"))
    write(tmp_path, "raw_responses/a/1_2_3.json", body)
    records_df = archive_records(scan_raw_archive(spark, str(tmp_path)))
    assert [
        row[1:]
        for row in collect_sorted_rows(records_df.select("datetime", "aqi", "aqi_code"))
    ] == [
        (80, "uAQI"),
        (140, "local"),
        (None, "uAQI"),
        (None, "uAQI"),
        (72, None),
    ]


def test_fields_are_counted_at_any_depth_in_valid_json_only():
    assert count_fields('[{"a": [1, "1", [null]]}, true]') == {
        ("$", "array"): 1,
        ("$[]", "object"): 1,
        ("$[]", "boolean"): 1,
        ("$[].a", "array"): 1,
        ("$[].a[]", "number"): 1,
        ("$[].a[]", "string"): 1,
        ("$[].a[]", "array"): 1,
        ("$[].a[][]", "null"): 1,
    }
    assert len(count_fields("[" * 300 + "]" * 300)) == 300
    assert not any(
        count_fields(body) for body in (None, "", "{} x", "[NaN]", "{'a': 1}")
    )
