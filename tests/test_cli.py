"""End-to-end tests that run jobs through the CLI."""

import json
from pathlib import Path

import pytest

from airlattice.cli import SERVICE_URL_VARIABLE, main
from airlattice.jobs import ingest
from airlattice.jobs.workspace import Workspace
from airlattice.operators.responses import archive_records
from airlattice.queries.catalog import all_queries
from airlattice.schemas import READING_KEY
from airlattice.sources.dataset import load
from airlattice.sources.history import BACKFILL_RETRIES, RecordedService
from tests.awkward import POINTS
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def point_list(tmp_path):
    path = tmp_path / "points.csv"
    # Listing each point four times puts it in every rotation group.
    path.write_text(
        "latitude,longitude\n" + "".join(f"{lat},{lon}\n" * 4 for lat, lon in POINTS)
    )
    return str(path)


@pytest.fixture
def fetching(point_list, awkward_dir):
    return [
        "--points",
        point_list,
        "--recorded",
        f"{awkward_dir}/service_replies.parquet",
    ]


def test_interrupted_backfill_matches_full_run_after_resume_or_replay(
    spark, tmp_path, workspace, awkward_dir, point_list, fetching, capsys
):
    backfill_args = ["--month", "2024-02", "--as-of", "2024-04-01", *fetching]
    main(["backfill", workspace.root, *backfill_args])
    main(["backfill", workspace.root, *backfill_args])
    assert "inserted_rows=0" in capsys.readouterr().out.splitlines()[-1]

    service = RecordedService(load(spark, awkward_dir, "service_replies"))
    recovery_commands = {
        "loc_idx < 20": ["backfill", "--resume", *backfill_args],
        "true": ["replay", "--as-of", "2024-04-01"],
    }
    for archived_filter, (command, *options) in recovery_commands.items():
        interrupted = Workspace(spark, str(tmp_path / command))
        requests_df = ingest.plan_backfill(
            interrupted, point_list, "2024-02"
        ).requests.where(archived_filter)
        interrupted.archive().fetch(service, requests_df, BACKFILL_RETRIES)
        assert interrupted.readings().is_empty
        main([command, interrupted.root, *options])
        assert_same_rows(interrupted.readings().read(), workspace.readings().read())
        assert (
            Path(interrupted.snapshot_path).read_text()
            == Path(workspace.snapshot_path).read_text()
        )


def test_weekly_run_republishes_even_without_inserts(workspace, fetching, capsys):
    for as_of in ("2024-03-30", "2024-03-31"):
        main(["weekly", workspace.root, "--as-of", as_of, *fetching])
    first_output, second_output = capsys.readouterr().out.splitlines()
    assert "inserted_rows=0" in second_output and "inserted_rows=0" not in first_output
    snapshot = json.loads(Path(workspace.snapshot_path).read_text())
    assert snapshot["generated_at_utc"] == "2024-03-31T00:00:00+00:00"


def test_replay_republishes_only_if_a_record_was_parsed(workspace, tmp_path):
    folder = tmp_path / "files" / "raw_responses"
    folder.mkdir(parents=True)
    replay_args = ["replay", workspace.root, "--files", str(folder.parent)]
    main([*replay_args, "--prefix", "nothing/"])
    assert not Path(workspace.root).exists()

    # Synthetic truncated response.
    (folder / "1_2.json").write_text('{"hoursInfo": [')
    main(replay_args)
    assert not Path(workspace.snapshot_path).exists()
    assert workspace.quarantined_objects().read().first().verdict == "bad_body"

    entry = {"dateTime": "2024-01-01T00:00:00Z", "indexes": [{"aqi": 5}]}
    (folder / "1_2.json").write_text(json.dumps({"hoursInfo": [entry]}))
    main(replay_args)
    assert len(json.loads(Path(workspace.snapshot_path).read_text())["locations"]) == 1


def test_maintenance_commands(spark, workspace, awkward_dir, tmp_path):
    adopt_args = [
        "adopt",
        workspace.root,
        "--readings",
        f"{awkward_dir}/readings.parquet",
    ]
    main(adopt_args)
    with pytest.raises(SystemExit, match="already holds"):
        main(adopt_args)
    main(["load", workspace.root, "--records", f"{awkward_dir}/staged_records.parquet"])
    main(["compact", workspace.root])
    main(["refresh", workspace.root, "--lines"])
    main(
        [
            "top",
            workspace.root,
            "--lines",
            "--percent",
            "100",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    measured_df = (
        workspace.readings().read().dropna(subset="aqi").select("latitude", "longitude")
    )
    top_df = spark.read.parquet(f"{tmp_path}/top").select("latitude", "longitude")
    assert_same_rows(top_df, measured_df.distinct())


def test_refetch_stream_and_uploads(spark, workspace, awkward_dir, tmp_path, fetching):
    main(["refetch", workspace.root, "--month", "2024-02", *fetching])
    assert workspace.readings().is_empty
    objects_df = workspace.archive().objects()
    main(["stream", workspace.root, "--job", "archive", "--end"])
    expected_keys_df = archive_records(objects_df).select(*READING_KEY).distinct()
    assert_same_rows(workspace.readings().read().select(*READING_KEY), expected_keys_df)

    main(["uploads", str(tmp_path), *fetching[:2], "--output", f"{tmp_path}/changes"])
    change_kinds_df = (
        spark.read.parquet(f"{tmp_path}/changes").select("change_kind").distinct()
    )
    assert collect_sorted_rows(change_kinds_df) == [("kept",)]


def test_invalid_arguments_exit_before_writing(workspace, fetching, monkeypatch):
    monkeypatch.delenv(SERVICE_URL_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match="YYYY-MM"):
        main(["backfill", workspace.root, "--month", "2024-13", *fetching])
    with pytest.raises(SystemExit, match="absent does not exist"):
        main(
            [
                "backfill",
                workspace.root,
                "--month",
                "2024-02",
                *fetching,
                "--points",
                "absent",
            ]
        )
    with pytest.raises(SystemExit, match="map_data.json does not exist"):
        main(["top", workspace.root])
    with pytest.raises(SystemExit, match=SERVICE_URL_VARIABLE):
        main(["weekly", workspace.root, *fetching[:2]])
    assert not Path(workspace.root).exists()


def test_queries_are_listed_and_run(spark, awkward_dir, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["query", "timeframe_summary", awkward_dir])
    assert "All Time" in capsys.readouterr().out
