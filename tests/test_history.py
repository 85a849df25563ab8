"""Tests for the history service clients. All responses, URLs and API keys are synthetic."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from dataclasses import replace

import pytest

from airlattice.jobs.ingest import fetch_month
from airlattice.plans.periods import Period
from airlattice.plans.requests import assign_request_batches, build_requests
from airlattice.schemas import SERVICE_REPLIES
from airlattice.sources.history import BACKFILL_RETRIES, RecordedService, RetryPolicy
from airlattice.sources.live_history import HttpTransport, LiveService
from tests.support import assert_same_rows, at, frame, collect_sorted_rows

WEEK = Period(at("2024-02-01"), at("2024-02-07 23:59:59"))
STATUS_SEQUENCES = [
    [200],
    [429, 503, 200],
    [504, 504, 504, 200],
    [500, 200],
    [429, None, 200],
]
EXPECTED_OUTCOMES = [
    (0, 1, 200, "ok"),
    (1, 3, 200, "ok"),
    (2, 3, 504, "exhausted"),
    (3, 1, 500, "failed"),
    (4, 2, None, "failed"),
]


def requests(spark, num_points):
    points_df = spark.range(num_points).selectExpr(
        "id AS loc_idx", "double(id) latitude", "0.5d longitude"
    )
    return build_requests(points_df, [WEEK])


def collect_outcomes(responses_df):
    return collect_sorted_rows(
        responses_df.select("latitude", "attempts", "http_status", "outcome")
    )


def test_recorded_service_retries_and_archives_failures(spark, workspace):
    replies = [
        (
            10 * point + attempt,
            float(point),
            0.5,
            WEEK.start,
            WEEK.end,
            status,
            "text",
            1,
            WEEK.end,
        )
        for point, statuses in enumerate(STATUS_SEQUENCES)
        for attempt, status in enumerate(statuses)
    ]
    service = RecordedService(frame(spark, replies, SERVICE_REPLIES))
    archive = workspace.archive()
    for _ in range(2):
        responses_df = archive.fetch(
            service, requests(spark, 6), RetryPolicy(attempts=3)
        )
        assert collect_outcomes(responses_df) == [
            *EXPECTED_OUTCOMES,
            (5, 0, None, "unanswered"),
        ]
        assert collect_sorted_rows(archive.objects().select("object_name", "body")) == [
            (f"raw_responses/2024-02-01T00-00-00Z/{n}.0_0.5.json", "text")
            for n in (0, 1)
        ]
    pre_compaction_df = archive.read()
    archive.compact()
    assert_same_rows(archive.read(), pre_compaction_df)
    assert {row.error for row in archive.failures().collect()} == {"text", "no reply"}
    assert archive.objects("raw_responses/2024-02-01T00-00-00Z/1").count() == 1
    assert archive.read("raw_responses/2024-03").inputFiles() == []


def test_live_service_retries_match_recorded_service(spark):
    status_queues = [list(statuses) for statuses in STATUS_SEQUENCES]

    def fake_transport(payload):
        status = status_queues[int(json.loads(payload)["location"]["latitude"])].pop(0)
        if status is None:
            raise ConnectionResetError("https://service.invalid/?key=secret")
        return status, payload

    service = LiveService(fake_transport, workers=2, sleep=lambda seconds: None)
    responses_df = service.fetch(
        requests(spark, 5), RetryPolicy(attempts=3)
    ).checkpoint()
    assert collect_outcomes(responses_df) == EXPECTED_OUTCOMES
    assert responses_df.where("latitude = 4").first().error == "ConnectionResetError"
    assert json.loads(responses_df.where("latitude = 1").first().body) == {
        "location": {"latitude": 1.0, "longitude": 0.5},
        "period": {
            "startTime": "2024-02-01T00:00:00Z",
            "endTime": "2024-02-07T23:59:59Z",
        },
        "pageSize": 168,
    }


def test_live_service_rate_limits_batches_across_workers(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    delays = []
    service = LiveService(
        lambda payload: (200, str(sum(delays))),
        workers=3,
        sleep=lambda s: delays.append(s),
    )
    batched_df = assign_request_batches(requests(spark, 35), size=10)
    responses = service.fetch(batched_df, RetryPolicy(attempts=1)).collect()
    assert Counter(row.body for row in responses) == {
        "0": 10,
        "21": 10,
        "42": 10,
        "63": 5,
    }
    assert all(int(row.body) == row.latitude // 10 * 21 for row in responses)


def test_interrupted_live_fetch_preserves_committed_batches(spark, workspace):
    def interrupt(seconds):
        raise InterruptedError

    batched_df = assign_request_batches(requests(spark, 25), size=10)
    service = LiveService(
        lambda payload: (200, "{}"), 2, batches_per_instalment=1, sleep=interrupt
    )
    with pytest.raises(InterruptedError):
        workspace.archive().fetch(service, batched_df, BACKFILL_RETRIES)
    assert workspace.archive().read().count() == 10

    healthy_service = replace(
        service, batches_per_instalment=2, sleep=lambda seconds: None
    )
    assert (
        workspace.archive().fetch(healthy_service, batched_df, BACKFILL_RETRIES).count()
        == 25
    )
    assert workspace.archive().read().count() == 25


def test_retry_policy_uses_capped_exponential_backoff_with_jitter():
    delays = [
        [BACKFILL_RETRIES.wait_after(attempt) for _ in range(20)]
        for attempt in (1, 3, 9)
    ]
    assert all(5 <= delay <= 10 for delay in delays[0]) and len(set(delays[0])) > 1
    assert all(20 <= delay <= 40 for delay in delays[1])
    assert set(delays[2]) == {120}
    with pytest.raises(ValueError):
        RetryPolicy(attempts=0)


def test_live_fetch_month_returns_one_response_per_point_and_period(spark, workspace):
    points_df = spark.range(6).selectExpr(
        "id AS loc_idx", "id % 3d AS latitude", "0.5d AS longitude"
    )
    service = LiveService(
        lambda payload: (200, payload), workers=2, sleep=lambda seconds: None
    )
    responses_df = fetch_month(workspace, points_df, service, "2023-02")
    assert collect_sorted_rows(
        responses_df.select("latitude", "period_start", "outcome")
    ) == [
        (latitude, at(f"2023-02-{day:02}"), "ok")
        for latitude in range(3)
        for day in (1, 8, 15, 22)
    ]


def test_long_periods_are_paginated():
    assert list(WEEK.pages()) == [WEEK]
    assert list(Period(WEEK.start, at("2024-02-09")).pages()) == [
        WEEK,
        Period(at("2024-02-08"), at("2024-02-09")),
    ]


def test_http_transport_posts_json_and_returns_error_statuses(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.method, request.data, request.get_header("Content-type"))
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://service.invalid/?key=secret")
    assert transport("{}") == (429, "slow down")
    assert sent_requests == [("POST", b"{}", "application/json")]
    assert "secret" not in repr(transport)
