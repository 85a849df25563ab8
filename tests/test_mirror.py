"""Tests for syncing an archive to a directory tree. All object names and bodies are synthetic."""

from airlattice.cli import main
from airlattice.jobs.mirror import compare_with_files, mirror_archive
from airlattice.queries.rehearsal import split_successful_responses
from airlattice.schemas import RAW_ARCHIVE
from airlattice.sources.archive_files import write_archive_files
from tests.support import at, frame, collect_sorted_rows, shared_dataset

NOW = at("2024-04-01")


def objects(spark, *named_bodies):
    rows = [(f"raw_responses/{name}.json", body, NOW) for name, body in named_bodies]
    return frame(spark, rows, RAW_ARCHIVE)


def test_mirror_writes_only_missing_or_outdated_files_and_deletes_none(spark, tmp_path):
    source_bodies = {
        "absent": "é",
        "cut": "{}",
        "garbled": "{}",
        "null": None,
        "same": "é",
        "swapped": "[]",
    }
    # Three of the files are intentionally corrupted.
    existing_files = {
        "cut": b"",
        "garbled": b"\xff}",
        "null": b"",
        "same": "é".encode(),
        "swapped": b"{}",
    }
    target_dir = tmp_path / "raw_responses"
    target_dir.mkdir()
    for name, content in (existing_files | {"unknown": b"1"}).items():
        (target_dir / f"{name}.json").write_bytes(content)
    mtimes_before = {
        (file.stem, file.stat().st_mtime_ns) for file in target_dir.iterdir()
    }

    report = mirror_archive(objects(spark, *source_bodies.items()), str(tmp_path))
    assert [row[1:] for row in collect_sorted_rows(report.files)] == [
        ("missing", None, 2),
        ("outdated", 0, 2),
        ("outdated", 2, 2),
        ("current", 0, 0),
        ("current", 2, 2),
        ("outdated", 2, 2),
        ("stray", 1, None),
    ]
    assert report.export.files_written == 4
    mtimes_after = {
        (file.stem, file.stat().st_mtime_ns) for file in target_dir.iterdir()
    }
    assert {name for name, _ in mtimes_before & mtimes_after} == {
        "null",
        "same",
        "unknown",
    }
    file_contents = {file.stem: file.read_text() for file in target_dir.iterdir()}
    assert file_contents == source_bodies | {"null": "", "unknown": "1"}

    rerun_report = mirror_archive(
        objects(spark, *source_bodies.items(), ("../out", "{}")), str(tmp_path)
    )
    assert rerun_report.found == {"current": 6, "outdated": 0, "missing": 1, "stray": 1}
    assert (rerun_report.export.files_written, rerun_report.export.names_refused) == (
        0,
        1,
    )


def test_exported_duplicates_with_equal_timestamps_compare_as_current(spark, tmp_path):
    duplicates_df = objects(spark, *(("a", body) for body in "12345"))
    root = str(tmp_path / "files")
    write_archive_files(duplicates_df, root)
    assert collect_sorted_rows(compare_with_files(duplicates_df, root)) == [
        ("raw_responses/a.json", "current", 1, 1)
    ]


def test_check_mode_reports_differences_without_syncing(spark, workspace, tmp_path):
    workspace.archive().save(
        *split_successful_responses(spark, shared_dataset("sf0.001"), [])
    )
    command = ["mirror", workspace.root, "--to", str(tmp_path / "files")]
    main(command)
    deleted_file = min((tmp_path / "files").rglob("*.json"))
    deleted_file.unlink()
    main([*command, "--check", "--output", str(tmp_path / "report")])
    ((name, state, *_),) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report"))
    )
    assert (tmp_path / "files" / name, state, deleted_file.exists()) == (
        deleted_file,
        "missing",
        False,
    )
