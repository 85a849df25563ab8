"""Queries that fetch from the history service and run ingestion jobs."""

from dataclasses import astuple
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions.clock import as_utc, time_literal
from airlattice.jobs import ingest
from airlattice.jobs.mirror import mirror_archive
from airlattice.operators.responses import parse_path_coordinates
from airlattice.plans.periods import PAGE_HOURS
from airlattice.plans.requests import ROTATION_GROUPS
from airlattice.queries.rehearsal import (
    BACKFILL_MONTH,
    PUBLISHED_AT,
    WEEKLY_AS_OF,
    create_empty_workspace,
    setup_ingest,
    create_seeded_workspace,
    split_successful_responses,
)
from airlattice.schemas import LOCATION, REQUEST_KEY
from airlattice.sources.dataset import load
from airlattice.sources.history import (
    BACKFILL_RETRIES,
    WEEKLY_RETRIES,
    RecordedService,
    RetryPolicy,
)

_SECOND_WRITE_FROM = datetime(2024, 4, 2, 12, tzinfo=UTC)


def weekly_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEKLY_AS_OF
) -> DataFrame:
    """Run one weekly ingest and return the inserted readings."""
    return ingest.weekly_ingest(*setup_ingest(spark, data_dir), as_of).merge.inserted


def backfill_month(
    spark: SparkSession, data_dir: str, month: str = BACKFILL_MONTH
) -> DataFrame:
    """Backfill one month and return the inserted readings."""
    return ingest.backfill_month(
        *setup_ingest(spark, data_dir), month, PUBLISHED_AT
    ).merge.inserted


def ingest_run_counts(
    spark: SparkSession, data_dir: str, month: str = BACKFILL_MONTH
) -> DataFrame:
    """Backfill one month and return the request and row counts for each step."""
    run = ingest.backfill_month(*setup_ingest(spark, data_dir), month, PUBLISHED_AT)
    row_counts = (
        run.merge.parsed_rows,
        run.merge.cleaned_rows,
        run.merge.inserted_rows,
    )
    return spark.createDataFrame(
        [(run.skipped, run.requests, run.succeeded, *row_counts)],
        "skipped bigint, requests bigint, succeeded bigint, "
        "parsed_rows bigint, cleaned_rows bigint, inserted_rows bigint",
    )


def quarantine_bad_responses(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = WEEKLY_AS_OF,
    month: str = BACKFILL_MONTH,
) -> DataFrame:
    """Run a weekly ingest and a backfill, and list requests that yielded no data, with reasons."""
    weekly = setup_ingest(spark, data_dir)
    backfill = setup_ingest(spark, data_dir)
    ingest.weekly_ingest(*weekly, as_of)
    ingest.backfill_month(*backfill, month, PUBLISHED_AT)
    quarantined = (
        workspace.quarantined_responses().read() for workspace, *_ in (weekly, backfill)
    )
    return DataFrame.union(*quarantined).select(
        "job_name", "period_start", *LOCATION, "reason", "reply_id", "http_status"
    )


def backfill_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    month: str = BACKFILL_MONTH,
    periods_archived: int = 2,
) -> DataFrame:
    """Stop a backfill after archiving some periods, resume it, and return per-period counts."""
    workspace, point_list, service = setup_ingest(spark, data_dir)
    plan = ingest.plan_backfill(workspace, point_list, month)
    cutoff = plan.periods[periods_archived - 1].end
    initial_requests = plan.requests.where(f"period_end <= {time_literal(cutoff)}")
    workspace.archive().fetch(service, initial_requests, BACKFILL_RETRIES)

    planned_counts = ingest.count_requests_by_period(plan.requests)
    results = ingest.resume_backfill(
        workspace, point_list, service, month, PUBLISHED_AT
    )
    return spark.createDataFrame(
        [
            (start, planned_counts[start], *counts)
            for start, *counts in map(astuple, results)
        ],
        "period_start timestamp, planned_requests bigint, replayed_rows bigint, "
        "rerun_requests bigint, rerun_rows bigint",
    )


def weekly_rotation_cycle(
    spark: SparkSession, data_dir: str, last_as_of: datetime = WEEKLY_AS_OF
) -> DataFrame:
    """Run four consecutive weekly ingests on one archive and table, and return per-run counts."""
    workspace, point_list, service = setup_ingest(spark, data_dir)
    rows = []
    for weeks_back in reversed(range(ROTATION_GROUPS)):
        as_of = as_utc(last_as_of) - timedelta(weeks=weeks_back)
        run = ingest.weekly_ingest(workspace, point_list, service, as_of)
        group = as_of.isocalendar().week % ROTATION_GROUPS
        archived_total = workspace.archive().read().select(*LOCATION).distinct().count()
        counts = (run.requests, run.succeeded, run.merge.inserted_rows, archived_total)
        rows.append((as_of.date(), group, *counts))
    return spark.createDataFrame(
        rows,
        "as_of date, rotation_group int, requests bigint, succeeded bigint, "
        "inserted_rows bigint, archived_total bigint",
    )


def fetch_history(
    spark: SparkSession, data_dir: str, retries: RetryPolicy = WEEKLY_RETRIES
) -> DataFrame:
    """Reissue every recorded request with retries and return each final outcome."""
    service = RecordedService(load(spark, data_dir, "service_replies"))
    return service.fetch(service.requests(), retries).selectExpr(
        *REQUEST_KEY,
        "attempts",
        "reply_id",
        "http_status",
        "outcome",
        "bigint(octet_length(body)) AS body_bytes",
    )


def failed_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue recorded requests, retry failures with the backfill policy, and return the backlog."""
    service = RecordedService(load(spark, data_dir, "service_replies"))
    archive = create_empty_workspace(spark, data_dir).archive()
    archive.fetch(service, service.requests(), WEEKLY_RETRIES)
    retry_requests = archive.backlog().selectExpr(
        *REQUEST_KEY, f"{PAGE_HOURS} AS page_size"
    )
    archive.fetch(service, retry_requests, BACKFILL_RETRIES)
    return archive.backlog()


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded requests, retry the backlog, and return the rows the retry inserted."""
    workspace = create_seeded_workspace(spark, data_dir)
    service = RecordedService(load(spark, data_dir, "service_replies"))
    initial_run = ingest.ingest_requests(
        workspace, service.requests(), service, WEEKLY_AS_OF
    )
    retry_run = ingest.retry_backlog(
        workspace, service.after(initial_run.responses), PUBLISHED_AT
    )
    return retry_run.merge.inserted


def archive_raw_responses(
    spark: SparkSession, data_dir: str, second_write_from: datetime = _SECOND_WRITE_FROM
) -> DataFrame:
    """Archive successful responses in two writes, and return the current ones with body hashes."""
    archive = create_empty_workspace(spark, data_dir).archive()
    for responses in split_successful_responses(spark, data_dir, [second_write_from]):
        archive.save(responses)
    return archive.read().selectExpr(
        "period_start",
        *LOCATION,
        "folder",
        "reply_id",
        "sha2(body, 256) AS body_sha256",
    )


def mirror_archive_files(
    spark: SparkSession, data_dir: str, second_write_from: datetime = _SECOND_WRITE_FROM
) -> DataFrame:
    """Sync the archive to files after each of two writes, and return the second sync's report."""
    workspace = create_empty_workspace(spark, data_dir)
    archive = workspace.archive()
    mirror_dir = workspace.path("archive_files")
    for responses in split_successful_responses(spark, data_dir, [second_write_from]):
        archive.save(responses)
        report = mirror_archive(archive.objects(), mirror_dir)
    return parse_path_coordinates(report.files).selectExpr(
        "substring_index(object_name, '/', 2) AS folder",
        *LOCATION,
        "state",
        "found_bytes",
        "due_bytes",
    )
