"""Edge-case input yields a complete result, an error or a report, never silent data loss.

All responses and documents, including the corrupted ones, are synthetic.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from airlattice.cli import main
from airlattice.functions.scoring import KEY_LIMIT
from airlattice.jobs import ingest, load, publish
from airlattice.models.clustering import cluster_profiles
from airlattice.operators.field_profile import count_fields, field_profile
from airlattice.operators.map_views import map_markers
from airlattice.operators.ranking import rank_locations
from airlattice.operators.responses import archive_records, parse_responses
from airlattice.operators.stats import build_map_stats
from airlattice.schemas import RAW_ARCHIVE, READINGS, SERVICE_REPLIES, STAGED_RECORDS
from airlattice.sources.history import RecordedService
from airlattice.sources.snapshot import read_snapshot
from airlattice.sources.storage import Storage
from airlattice.streaming.summaries import MonthlyStats
from tests.support import to_arrow_table, at, frame, collect_sorted_rows

NOW = at("2024-03-31")
SNAPSHOT_HEADER = (
    '{"version":"v","generated_at_utc":"t","timeframes":["T"],"locations":[\n'
)
ENTRIES = [
    json.dumps({"latitude": n, "longitude": 0, "stats": {"T": {}}}) for n in range(3)
]
DOCUMENT = json.loads(SNAPSHOT_HEADER + ",".join(ENTRIES) + "]}")


def response(aqi="72", extra="0"):
    entry = f'{{"dateTime": "2024-03-26T00:00:00Z", "indexes": [{{"aqi": {aqi}}}]}}'
    return f'{{"extra": {extra}, "hoursInfo": [{entry}]}}'


def objects(spark, bodies):
    rows = [(f"raw_responses/{n}_0.json", body, NOW) for n, body in enumerate(bodies)]
    return frame(spark, rows, RAW_ARCHIVE)


@pytest.mark.parametrize(
    "text",
    [
        json.dumps(DOCUMENT),
        json.dumps(DOCUMENT, indent=2),
        SNAPSHOT_HEADER + ",\n".join(ENTRIES) + "\n]}\n",
        SNAPSHOT_HEADER + " " + "\n,".join(ENTRIES) + "\n]}\n",
        SNAPSHOT_HEADER + " " + ",".join(ENTRIES) + "\n]}\n",
        SNAPSHOT_HEADER.replace(":", ":" + " " * 30_000, 3)
        + " "
        + "\n,".join(ENTRIES)
        + "\n]}\n",
    ],
    ids=["compact", "indented", "trailing_commas", "own", "shared_line", "long_header"],
)
def test_snapshot_parsing_is_independent_of_json_formatting(spark, tmp_path, text):
    (tmp_path / "map.json").write_text(text)
    flattened_df = read_snapshot(spark, f"{tmp_path}/map.json").flatten()
    actual = collect_sorted_rows(
        flattened_df.select("version", "location_pos", "latitude", "timeframe_pos")
    )
    assert actual == [("v", n, n, 0) for n in range(3)]


def test_malformed_snapshot_raises(spark, tmp_path):
    (tmp_path / "map.json").write_text(
        f"{SNAPSHOT_HEADER} {ENTRIES[0]}\nstray\n,{ENTRIES[1]}\n]}}\n"
    )
    with pytest.raises(ValueError, match="malformed"):
        read_snapshot(spark, f"{tmp_path}/map.json").locations.collect()


def test_rejects_json_injection_via_trailing_content(spark):
    suffixes = [
        '],"x":[1',
        " x",
        ",{}",
        "]",
        "]}",
        '],"_items":[{},{}',
        ',{"_seal":1}]}',
    ]
    parsed_df = parse_responses(
        objects(spark, [response() + suffix for suffix in suffixes])
    )
    assert parsed_df.where("hours IS NOT NULL").count() == 0


def test_ignored_fields_allow_deep_nesting_but_must_be_valid_json(spark):
    valid = [
        "[" * 1200 + "]" * 1200,
        '{"a]":[1,' * 10_000 + '"\\"}"' + "]}" * 10_000,
        "9" * 2000,
    ]
    invalid = [
        "[" * 1200 + inner + "]" * 1200
        for inner in ("1,", "{1}", "1[]", "[}", "[", '"')
    ]
    records_df = archive_records(
        objects(spark, [response(extra=value) for value in valid + invalid])
    )
    assert collect_sorted_rows(records_df.select("latitude", "aqi")) == [
        (0, 72),
        (1, 72),
        (2, 72),
    ]


def test_numbers_are_parsed_without_precision_loss(spark):
    values = [
        "72.00000000000000000001",
        "9007199254740993.0",
        "7.2e1",
        "72.0",
        "1.5.3",
        "072.0",
    ]
    bodies = [response(value) for value in values]
    records_df = archive_records(
        objects(spark, [*bodies, bodies[1].replace("aqi", r"a\u0071i")])
    )
    actual = collect_sorted_rows(records_df.select("latitude", "aqi"))
    assert actual == [
        (0, None),
        (1, 9007199254740993),
        (2, 72),
        (3, 72),
        (6, 9007199254740993),
    ]


def test_only_json_whitespace_is_allowed_around_values(spark):
    paddings = [" \t\r\n", "\f", "\v"]
    bodies = [
        response(padding + value) for padding in paddings for value in ("72", "72.0")
    ]
    bodies += [
        response("72.0").replace('"aqi"', f'"aqi"{padding}') for padding in paddings
    ]
    records_df = archive_records(objects(spark, bodies))
    assert collect_sorted_rows(records_df.select("latitude", "aqi")) == [
        (0, 72),
        (1, 72),
        (6, 72),
    ]


def test_field_profile_handles_arbitrary_nesting_depth(spark):
    assert len(count_fields("[" * 20_000 + "]" * 20_000)) == 20_000
    bodies = ["[" * depth + "]" * depth for depth in (2, 7, 8, 1500)] + [
        "[],[]",
        "[]]",
        "[[]",
    ]
    actual = collect_sorted_rows(
        field_profile(objects(spark, bodies)).select("field_path", "object_count")
    )
    expected_counts = [4] * 2 + [3] * 5 + [2] + [1] * 1492
    assert actual == [
        ("$" + "[]" * level, count) for level, count in enumerate(expected_counts)
    ]


def test_sum_overflow_aborts_load(spark, workspace):
    staged_rows = [
        (1, 1.0, n, "2024-03-01T00:00:00Z", str(2**63 - 1), None, None, NOW)
        for n in (1, 2)
    ]
    with pytest.raises(SparkRuntimeException, match="run 1 overflow"):
        load.load_runs(frame(spark, staged_rows, STAGED_RECORDS), workspace.readings())
    assert workspace.readings().is_empty


def test_snapshot_clamps_and_logs_sort_key_overflow(spark, workspace, caplog):
    values = [2**62, 50, -(2**62)]
    rows = [(float(n), 0.0, NOW, aqi, None, None) for n, aqi in enumerate(values)] * 100
    publish.refresh_snapshot(workspace, NOW, frame(spark, rows, READINGS))
    markers_df = map_markers(
        publish.read_published_locations(workspace), 100, "All Time"
    )
    sort_keys = collect_sorted_rows(markers_df.select("location_rank", "sort_key"))
    assert sort_keys == [(1, KEY_LIMIT), (2, 5050505099), (3, -KEY_LIMIT)]
    assert "4 sort keys overflow" in caplog.text


def test_stats_and_ranking_raise_or_log_sort_key_overflow(spark, tmp_path, caplog):
    stats_df = build_map_stats(
        frame(spark, [(1.0, 0.0, NOW, 2**62, None, None)], READINGS)
    )
    for build_result in (lambda: stats_df, lambda: rank_locations(stats_df)):
        with pytest.raises(SparkRuntimeException, match="sort key overflows"):
            build_result().collect()
    job = MonthlyStats(spark, str(tmp_path))
    staged_rows = [(1, 1.0, 0.0, "2024-03-01T00:00:00Z", str(2**62), None, None, NOW)]
    job.apply(job.prepare(frame(spark, staged_rows, STAGED_RECORDS)), 0)
    assert "1 sort keys overflow" in caplog.text


def test_poor_cluster_fit_is_logged(spark, caplog):
    noise = np.random.default_rng(0).integers(0, 101, (30, 120)).tolist()
    rows = [
        (float(location_index), 0.0, NOW + timedelta(hours=hour), aqi, "uAQI", None)
        for location_index, values in enumerate(noise)
        for hour, aqi in enumerate(values)
    ]
    assert cluster_profiles(frame(spark, rows, READINGS), most_starts=1).count() == 30
    assert "of the variance, over 0.3" in caplog.text


def test_ingest_quarantines_and_counts_failed_requests(spark, workspace, tmp_path):
    csv_rows = "".join(f"{latitude},0\n" * 4 for latitude in range(5))
    (tmp_path / "points.csv").write_text(f"latitude,longitude\n{csv_rows}")
    period = (at("2024-03-25 23:59:59"), at("2024-03-31 23:59:59"))
    responses = [(200, response()), (200, "{}"), (200, " {cut"), (403, "no")]

    def run_ingest():
        rows = [
            (n, float(n), 0.0, *period, *resp, 1, NOW)
            for n, resp in enumerate(responses)
        ]
        service = RecordedService(frame(spark, rows, SERVICE_REPLIES))
        report = ingest.weekly_ingest(workspace, f"{tmp_path}/points.csv", service, NOW)
        backlog_df = workspace.archive().backlog(
            workspace.quarantined_responses().read()
        )
        return report, collect_sorted_rows(
            backlog_df.select("latitude", "outcome", "error")
        )

    expected_failures = [
        (2, "bad_body", " {cut"),
        (3, "failed", "no"),
        (4, "unanswered", "no reply"),
    ]
    report, backlog = run_ingest()
    assert (report.requests, report.succeeded, report.merge.inserted_rows) == (5, 3, 1)
    assert report.quarantined == {"unanswered": 1, "failed": 1, "bad_body": 1}
    quarantined_df = (
        workspace.quarantined_responses().read().select("latitude", "reason", "text")
    )
    assert collect_sorted_rows(quarantined_df) == backlog == expected_failures
    # A rerun adds no rows, and a failure does not turn the earlier malformed response into a success.
    responses[2], expected_failures[0] = (500, "down"), (2, "failed", "down")
    assert run_ingest()[1] == expected_failures
    assert (
        collect_sorted_rows(
            workspace.quarantined_responses().read().select(*quarantined_df.columns)
        )
        == expected_failures
    )
    responses[2] = (200, response())
    assert run_ingest()[1] == expected_failures[1:]


def test_retry_fetches_only_backlog_until_empty(workspace, tmp_path, capsys):
    csv_rows = "".join(f"{latitude},0\n" * 4 for latitude in range(3))
    (tmp_path / "points.csv").write_text(f"latitude,longitude\n{csv_rows}")
    period = (at("2024-03-25 23:59:59"), at("2024-03-31 23:59:59"))

    def run_cli(file_name, responses, command, *options):
        rows = [
            (n, float(n), 0.0, *period, *resp, 1, NOW)
            for n, resp in enumerate(responses)
        ]
        pq.write_table(to_arrow_table(rows, SERVICE_REPLIES), tmp_path / file_name)
        common_args = ["--recorded", str(tmp_path / file_name), "--as-of", "2024-03-31"]
        main([command, workspace.root, *common_args, *options])
        return capsys.readouterr().out

    initial_responses = [(200, response(10)), (200, " {cut"), (403, "no")]
    run_cli(
        "troubled", initial_responses, "weekly", "--points", f"{tmp_path}/points.csv"
    )
    assert "requests=2, succeeded=2" in run_cli(
        "mended", [(200, response(90))] * 3, "retry"
    )
    assert "requests=0" in run_cli("unneeded", [(200, response(50))] * 3, "retry")
    stored_df = workspace.readings().read().select("latitude", "aqi")
    assert collect_sorted_rows(stored_df) == [(0, 10), (1, 90), (2, 90)]
    assert publish.read_published_locations(workspace).count() == 3


def test_retry_resumes_from_unconsumed_responses_and_reports_backlog(spark, workspace):
    period = (at("2024-03-25"), at("2024-03-31"))
    throttled = [(429, "busy")]
    response_sequences = [
        [(200, "{}"), (200, response(1))],
        [*throttled * 14, (200, response(2))],
        [*throttled * 15, (200, response(3))],
        [(200, None), (200, response(4))],
        [(500, "down"), (200, "[]"), (200, response(5))],
        [(403, "no")],
    ]
    rows = [
        (float(n), 0.0, *period, *resp, 1, NOW)
        for n, seq in enumerate(response_sequences)
        for resp in seq
    ]
    rows_with_ids = [(reply_id, *row) for reply_id, row in enumerate(rows)]
    service = RecordedService(frame(spark, rows_with_ids, SERVICE_REPLIES))
    initial_report = ingest.ingest_requests(workspace, service.requests(), service, NOW)
    retry_report = ingest.retry_backlog(
        workspace, service.after(initial_report.responses), NOW
    )
    assert (retry_report.requests, retry_report.recovered, retry_report.still_open) == (
        5,
        2,
        3,
    )
    assert collect_sorted_rows(
        retry_report.merge.inserted.select("latitude", "aqi")
    ) == [(1, 2), (3, 4)]
    remaining_backlog = collect_sorted_rows(
        workspace.backlog().select("latitude", "outcome")
    )
    assert remaining_backlog == [(2, "exhausted"), (4, "bad_body"), (5, "unanswered")]


def test_archive_stream_keeps_records_pending_until_end_flag(
    workspace, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    command = [
        "stream",
        workspace.root,
        "--job",
        "archive",
        "--inbox",
        f"{tmp_path}/inbox",
    ]
    for aqi in (10, 90):
        batch = to_arrow_table(
            [(f"raw_responses/{aqi}/1_2.json", response(aqi), NOW)], RAW_ARCHIVE
        )
        pq.write_table(batch, tmp_path / "inbox" / f"{aqi}.parquet")
        main(command)
    assert workspace.readings().is_empty
    assert "2 records wait" in capsys.readouterr().out
    for _ in range(2):
        main([*command, "--end"])
        assert collect_sorted_rows(workspace.readings().read().select("aqi")) == [(90,)]


def test_create_if_absent_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    def try_create(writer_id):
        return Storage(spark, str(tmp_path)).create_if_absent(
            f"{tmp_path}/name", str(writer_id)
        )

    with ThreadPoolExecutor(8) as pool:
        created = list(pool.map(try_create, range(8)))
    assert sum(created) == 1
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("name", str(created.index(True)))
    ]
