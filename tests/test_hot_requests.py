"""Responses to a hot request key do not skew a single task. All test data is synthetic."""

import io
import json
import re
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest

from airlattice.operators import joins
from airlattice.plans.periods import month_periods, weekly_period
from airlattice.queries import ingest_sql
from airlattice.queries.catalog import all_queries
from airlattice.queries.rehearsal import BACKFILL_MONTH, PUBLISHED_AT, WEEKLY_AS_OF
from airlattice.schemas import SERVICE_REPLIES
from airlattice.sources.dataset import TABLE_SCHEMAS
from airlattice.sources.history import RecordedService, RetryPolicy
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
)

HOT_REQUEST_RESPONSE_COUNT = 500
POINTS = [(10 + n / 8, 20.5) for n in range(8)]
JOBS = {
    "backfill_resume_after_stop": ingest_sql.BACKFILL_RESUME_AFTER_STOP,
    "ingest_run_counts": ingest_sql.INGEST_RUN_COUNTS,
    "quarantine_bad_responses": ingest_sql.QUARANTINE_BAD_RESPONSES,
    "backfill_month": ingest_sql.BACKFILL_MONTH,
    "weekly_ingest": ingest_sql.WEEKLY_INGEST,
    "weekly_rotation_cycle": ingest_sql.WEEKLY_ROTATION_CYCLE,
}


def body(start, aqi):
    indexes = [{"code": "uAQI", "aqi": aqi, "category": "Fresh"}]
    return json.dumps(
        {"hoursInfo": [{"dateTime": f"{start:%FT%TZ}", "indexes": indexes}]}
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write two hot keys: one succeeds on the last backfill attempt, the other just after it."""
    data_dir = tmp_path_factory.mktemp("hot")
    periods = [*month_periods(BACKFILL_MONTH), *weekly_period(WEEKLY_AS_OF).pages()]
    statuses = dict.fromkeys(POINTS[:-1], [200]) | {
        POINTS[0]: [429] * 9 + [200] * HOT_REQUEST_RESPONSE_COUNT,
        POINTS[1]: [503] * 10 + [200] * HOT_REQUEST_RESPONSE_COUNT,
    }
    responses = [
        (p, period, code)
        for p in statuses
        for period in periods
        for code in statuses[p]
    ]
    tables = {
        "locations": [(n, *point, None) for n, point in enumerate(POINTS)],
        "readings": [
            (*point, periods[0].start, 50, "uAQI", "Hazy") for point in POINTS
        ],
        "service_replies": [
            (
                n,
                *point,
                period.start,
                period.end,
                status,
                body(period.start, n),
                1,
                PUBLISHED_AT,
            )
            for n, (point, period, status) in enumerate(responses)
        ][::-1],
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def too_many_requests_to_broadcast(monkeypatch, settings):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_max_shuffle_row_count(df):
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan.getvalue()))
    )


@pytest.mark.parametrize("name", JOBS)
def test_responses_beyond_retry_limit_are_not_shuffled(
    spark, hot_dir, monkeypatch, name
):
    shuffle_row_counts = []
    original_fetch = RecordedService.fetch

    def fetch_spy(service, requests, retries):
        responses_df = original_fetch(service, requests, retries)
        shuffle_row_counts.append(get_max_shuffle_row_count(responses_df))
        return responses_df

    monkeypatch.setattr(RecordedService, "fetch", fetch_spy)
    result = all_queries()[name](spark, hot_dir).toArrow()
    assert_same_rows(result, run_sql(JOBS[name], hot_dir))
    assert result.num_rows and max(shuffle_row_counts) < HOT_REQUEST_RESPONSE_COUNT


def test_join_strategies_agree_on_duplicate_and_null_key_requests(spark, monkeypatch):
    period = (PUBLISHED_AT, PUBLISHED_AT)
    recorded = [
        (1, 1.0, 429),
        (1, 1.0, 429),
        (2, 1.0, 200),
        (3, None, 200),
        (4, 2.0, 200),
    ]
    rows = [
        (n, lat, 0.0, *period, status, "{}", 1, PUBLISHED_AT)
        for n, lat, status in recorded
    ]
    service = RecordedService(frame(spark, rows, SERVICE_REPLIES))
    requests_df = service.replies.where("reply_id < 4")
    for broadcast_threshold in (0, len(rows)):
        monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_threshold)
        responses_df = service.fetch(requests_df, RetryPolicy(attempts=2))
        outcomes = collect_sorted_rows(
            responses_df.select("latitude", "attempts", "outcome")
        )
        assert outcomes == [(1.0, 2, "exhausted"), (None, 0, "unanswered")]
