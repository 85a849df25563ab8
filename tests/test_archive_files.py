"""Tests for archives with one file per response. All names and responses are synthetic."""

import json
import os
from itertools import count
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException

from airlattice.cli import main
from airlattice.jobs.inventory import (
    summarize_by_folder,
    inventory_files,
    build_recovery_requests,
    refetch_lost,
)
from airlattice.jobs.load import append_readings
from airlattice.jobs.mirror import mirror_archive
from airlattice.jobs.replay import replay_files
from airlattice.runtime import stash
from airlattice.schemas import RAW_ARCHIVE, READINGS, SERVICE_REPLIES
from airlattice.sources.archive_files import (
    list_archive_files,
    read_listed_files,
    write_archive_files,
)
from airlattice.sources.history import RecordedService
from airlattice.sources.listing import (
    FILES_PER_TASK,
    _list_mounted_entries,
    _list_remote_entries,
)
from airlattice.sources.storage import Storage
from airlattice.sources.task_files import to_pyarrow_uri
from airlattice.streaming import readings as streams
from airlattice.streaming.readings import ArchiveFileIngest
from tests.support import at, frame, collect_sorted_rows

NOW = at("2024-04-01")


def response(*aqi_values):
    hours = [
        {"dateTime": f"2024-01-01T0{hour}:00:00Z", "indexes": [{"aqi": aqi}]}
        for hour, aqi in enumerate(aqi_values)
    ]
    return json.dumps({"hoursInfo": hours})


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the archive 100%"


@pytest.fixture
def put(folder):
    def write_file(name, content):
        path = folder / "raw_responses" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return path

    return write_file


def test_listing_includes_files_skipped_by_spark_file_sources(spark, folder, put):
    names = [
        "a/empty.json",
        "a/.5_5.json",
        "_b/_1_2.json",
        "c/d/e/[1]_{2}*:é.json",
        "top.json",
    ]
    for name in names:
        put(name, "")
    put("folder.json/notes.txt", "")
    listing_df = list_archive_files(spark, str(folder))
    expected = [(f"raw_responses/{name}", 0) for name in sorted(names)]
    assert collect_sorted_rows(listing_df.drop("modified_ns")) == expected


def count_writer_tasks(listing_df):
    """Count the tasks that wrote rows to a materialized listing."""
    return listing_df.selectExpr("input_file_name()").distinct().count()


def test_listing_distributes_skewed_subtree_across_tasks(spark, folder, put):
    put("idle/notes.txt", "")
    for period in range(6):
        put(f"busy/year/{period}/1_2.json", "{}")
    listing_df = list_archive_files(spark, str(folder))
    assert listing_df.count() == 6
    assert count_writer_tasks(listing_df) == min(
        6, spark.sparkContext.defaultParallelism
    )
    assert (
        list_archive_files(spark, str(folder), "raw_responses/busy/year/3").count() == 1
    )
    assert list_archive_files(spark, str(folder), "").count() == 6
    assert list_archive_files(spark, str(folder / "absent")).count() == 0


def test_listing_reads_large_folder_metadata_in_parallel(spark, folder, put):
    files = [put(f"a/{n}_0.json", "x" * (n % 3)) for n in range(FILES_PER_TASK + 500)]
    listing_df = list_archive_files(spark, str(folder))
    assert count_writer_tasks(listing_df) == 1 + spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(listing_df) == sorted(
        (str(file.relative_to(folder)), file.stat().st_size, file.stat().st_mtime_ns)
        for file in files
    )


def test_non_utf8_filename_is_listed_with_null_body(spark, folder, put):
    put(os.fsdecode(b"\xff.json"), "{}")
    objects_df = read_listed_files(list_archive_files(spark, str(folder)), str(folder))
    actual = collect_sorted_rows(objects_df.select("object_name", "size_bytes", "body"))
    assert actual == [("raw_responses/\\xff.json", 2, None)]


def test_remote_listing_matches_mounted_listing(put):
    put("a/1_2.json", "{}")
    path = str(put(".empty.json", "").parent)
    file, subfolder = sorted(_list_remote_entries(fs.LocalFileSystem(), path))
    assert [file, ("a", None, None, subfolder[-1])] == sorted(
        _list_mounted_entries(path)
    )
    assert not list(_list_remote_entries(fs.LocalFileSystem(), f"{path}/.empty.json"))


def test_file_deleted_after_listing_has_null_body(spark, folder, put):
    files = [put("1_2.json", "{}"), put("3_4.json", "{}")]
    listing_df = stash(list_archive_files(spark, str(folder)))
    files[1].unlink()
    objects_df = read_listed_files(listing_df, str(folder)).select(
        "object_name", "body"
    )
    assert [body for _, body in collect_sorted_rows(objects_df)] == ["{}", None]


def test_replay_reports_every_file_and_is_idempotent(spark, workspace, folder, put):
    existing_rows = [(1.0, 2.0, at("2024-01-01"), None, None, None)]
    append_readings(frame(spark, existing_rows, READINGS), workspace.readings())
    files = {
        "a/1_2.json": (response(9, 5, 7, None), "read", 4, 2, 7),
        "b/1.0_2.00.json": (response(9, 6, 7, None), "read", 4, 1, 6),
        "b/3_4.json": ("", "bad_body", 0, 0, 0),
        "b/5_6.json": (b'{"a": "\xff"}', "bad_body", 0, 0, 0),
        "b/7_8.json": ("{}", "read", 0, 0, 0),
        "b/x.json": ("", "bad_name", 0, 0, 0),
    }
    for name, (content, *_) in files.items():
        put(name, content)
    report = replay_files(workspace, str(folder), NOW)
    assert (report.objects_found, report.objects_skipped, report.republished) == (
        6,
        3,
        True,
    )
    assert (report.merge.parsed_rows, report.merge.inserted_rows) == (8, 3)
    assert collect_sorted_rows(report.files) == [
        (f"raw_responses/{name}", len(content), *rest)
        for name, (content, *rest) in files.items()
    ]
    quarantined_df = workspace.quarantined_objects().read().select("verdict", "body")
    assert collect_sorted_rows(quarantined_df) == [
        ("bad_body", ""),
        ("bad_body", None),
        ("bad_name", ""),
    ]
    assert replay_files(workspace, str(folder), NOW).merge.inserted_rows == 0


def test_export_writes_only_under_target_folder_and_reports_rejected_names(
    spark, tmp_path, folder
):
    def export(*rows, **options):
        return write_archive_files(
            frame(spark, list(rows), RAW_ARCHIVE), str(folder), **options
        )

    invalid_paths = [
        "",
        "..",
        "../out",
        f"{tmp_path}/out",
        "a/",
        "a//b",
        "a/./b",
        "a\0",
        None,
    ]
    rejected = dict.fromkeys(invalid_paths, "not_a_path")
    rejected |= {
        "é" * 128: "too_long",
        "a/" * 600 + "b": "too_long",
        "a": "clashes_with_folder",
    }
    rows = [
        ("a/é 1.json", "new", NOW),
        ("a/é 1.json", "old", at("2024-01-01")),
        (".b", None, NOW),
    ]
    report = export(*rows, *((name, "{}", NOW) for name in rejected))
    assert (report.files_written, dict(collect_sorted_rows(report.refused))) == (
        2,
        rejected,
    )
    written = {file: file.read_text() for file in tmp_path.rglob("*") if file.is_file()}
    assert written == {folder / "a/é 1.json": "new", folder / ".b": ""}

    with pytest.raises(FileExistsError):
        export((".b", "again", NOW))
    report = export(
        *((name, "again", NOW) for name in (".b/c", "a", "a/é 1.json")), overwrite=True
    )
    assert (report.names_refused, (folder / "a/é 1.json").read_text()) == (2, "again")


def test_hadoop_uris_are_converted_or_rejected():
    assert to_pyarrow_uri("s3a://bucket/a%20b") == "s3://bucket/a%20b"
    with pytest.raises(ValueError, match="cannot open"):
        to_pyarrow_uri("ftp://host/folder")


def test_stream_ingests_new_and_overwritten_files_across_restarts(
    workspace, folder, put
):
    def run_stream():
        main(["stream", workspace.root, "--job", "archive", "--files", str(folder)])
        job = ArchiveFileIngest(
            workspace, workspace.path("streams/archive_files"), str(folder)
        )
        aqi_values = sorted(
            aqi
            for aqi, in collect_sorted_rows(workspace.readings().read().select("aqi"))
        )
        return aqi_values, job.files_read.read().count(), job.quarantine.read().count()

    put("a/1_2.json", response(10))
    put("a/3_4.json", "")
    put("a/5_6.json", response(30))
    assert run_stream() == ([10, 30], 3, 1)
    # An overwrite must be detected even if the size is unchanged and the mtime is older.
    os.utime(put("a/1_2.json", response(11).replace("01T", "02T")), (0, 0))
    put("a/3_4.json", response(20))
    put("b/5_6.json", response(99, 31))
    assert run_stream() == ([10, 11, 20, 30, 31], 6, 1)
    files_before = set(Path(workspace.root).rglob("*.parquet"))
    assert run_stream() == ([10, 11, 20, 30, 31], 6, 1)
    assert set(Path(workspace.root).rglob("*.parquet")) == files_before


def test_stream_ingests_exactly_once_after_crash(workspace, folder, put, monkeypatch):
    original_commit = Storage.create_if_absent
    commit_counter = count(1)

    def commit_then_crash(storage, path, text):
        created = original_commit(storage, path, text)
        if next(commit_counter) == 2:
            raise OSError("planned crash")
        return created

    def run_stream():
        job = ArchiveFileIngest(workspace, workspace.path("job"), str(folder))
        job.drain(job.sweeps())
        return job

    monkeypatch.setattr(Storage, "create_if_absent", commit_then_crash)
    put("1_2.json", response(10))
    put("bad.json", "")
    with pytest.raises(StreamingQueryException, match="planned crash"):
        run_stream()
    put("3_4.json", response(20))
    job = run_stream()
    assert collect_sorted_rows(workspace.readings().read().select("aqi")) == [
        (10,),
        (20,),
    ]
    assert (job.files_read.read().count(), job.quarantine.read().count()) == (3, 1)


def test_stream_retries_file_that_failed_to_open(workspace, folder, put, monkeypatch):
    file = put("1_2.json", response(10))

    def read_with_file_missing(listing_df, root):
        moved_file = file.rename(file.with_suffix(".away"))
        objects_df = stash(read_listed_files(listing_df, root))
        moved_file.rename(file)
        return objects_df

    def run_stream():
        job = ArchiveFileIngest(workspace, workspace.path("job"), str(folder))
        job.drain(job.sweeps())
        aqi_rows = collect_sorted_rows(workspace.readings().read().select("aqi"))
        return (
            aqi_rows,
            job.files_read.manifest.version,
            job.quarantine.manifest.version,
        )

    with monkeypatch.context() as patch:
        patch.setattr(streams, "read_listed_files", read_with_file_missing)
        assert [run_stream(), run_stream()] == [([], 0, 1)] * 2
    assert run_stream() == ([(10,)], 1, 1)


def test_inventory_classifies_every_file(spark, folder, put):
    files = {
        "a/.draft-1": ("{", "not_json"),
        "a/1.0_2.json": (response(5), "usable"),
        "a/1_2.json": (response(5, None, 7), "usable"),
        "a/3_4.json": ("", "empty"),
        "a/5_6.json": (b"\xff", "not_utf8"),
        "a/7_8.json": ("<html>", "malformed"),
        "a/9_9.json": (response(5).replace("01-01", "02-30"), "no_records"),
        "a/x.json": (response(5), "bad_name"),
    }
    total_bytes = sum(
        put(name, content).stat().st_size for name, (content, _) in files.items()
    )
    inventory_df = inventory_files(spark, str(folder))
    expected_states = [
        (f"raw_responses/{name}", state) for name, (_, state) in files.items()
    ]
    assert (
        collect_sorted_rows(inventory_df.select("object_name", "state"))
        == expected_states
    )
    totals_df = summarize_by_folder(inventory_df).drop("first_hour", "last_hour")
    assert collect_sorted_rows(totals_df) == [
        ("raw_responses/a", 8, total_bytes, 2, 1, 1, 2, 0, 1, 1, 5, 1, 4)
    ]


def test_lost_responses_are_refetched_once_and_restored_by_mirroring(
    spark, workspace, tmp_path, folder, put
):
    week = "2024-01-29T00-00-00Z"
    put(f"{week}/1.5_2.5.json", "")
    put(f"{week}/3_4.json", "{")
    put(f"{week}/second_try/3.0_4.json", "{}")
    put("2024-02-30T00-00-00Z/5_6.json", "")
    period = at("2024-01-29"), at("2024-01-31T23:59:59")
    replies_df = frame(
        spark, [(1, 1.5, 2.5, *period, 200, response(40), 9, NOW)], SERVICE_REPLIES
    )
    replies_df.write.parquet(replies_path := str(tmp_path / "replies"))

    main(
        ["recover", workspace.root, "--files", str(folder), "--recorded", replies_path]
    )
    assert collect_sorted_rows(
        workspace.readings().read().select("latitude", "aqi")
    ) == [(1.5, 40)]
    assert (
        refetch_lost(workspace, str(folder), RecordedService(replies_df), NOW).requests
        == 0
    )
    mirror_archive(workspace.archive().objects(), str(folder))
    assert build_recovery_requests(inventory_files(spark, str(folder))).isEmpty()
