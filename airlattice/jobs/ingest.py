"""Jobs that call the history service: weekly ingest, monthly backfill and retries.

Each job archives the responses first and parses them from the archive. Later stages can therefore
be retried without calling the service again, and an interrupted run keeps its archived responses.
Requests that are unanswered, fail or return a malformed body are counted and quarantined.
"""

import logging
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row

from airlattice.functions import exprs, sql_string_literal
from airlattice.functions.clock import PERIOD_DAYS, from_micros, time_literal, to_micros
from airlattice.jobs.load import MergeReport, merge_batch, stage_batch
from airlattice.jobs.publish import update_snapshot
from airlattice.jobs.workspace import Workspace
from airlattice.operators.records import coerce_reading_types
from airlattice.operators.responses import (
    ARCHIVE_PREFIX,
    flatten_with_receipts,
    parse_responses,
)
from airlattice.plans.periods import PAGE_HOURS, Period, month_periods, weekly_period
from airlattice.plans.requests import (
    backfill_points,
    backfill_requests,
    build_requests,
    distinct_points,
    select_rotation_group,
)
from airlattice.runtime import stash_observed, tidy_scratch
from airlattice.schemas import LOCATION, REQUEST_KEY
from airlattice.sources.history import (
    BACKFILL_RETRIES,
    WEEKLY_RETRIES,
    HistoryService,
    RetryPolicy,
)
from airlattice.sources.point_lists import read_point_list

log = logging.getLogger(__name__)

QUARANTINE_REASONS = ("unanswered", "failed", "bad_body")

_QUARANTINE_REASON_EXPR = """CASE WHEN outcome = 'unanswered' THEN outcome WHEN outcome <> 'ok' THEN 'failed'
    WHEN hours IS NULL THEN 'bad_body' END"""


@dataclass(frozen=True)
class IngestReport:
    """Summary of a fetch-and-merge run. ``skipped`` counts requests that were already complete.

    ``quarantined`` has a count for each of the ``QUARANTINE_REASONS``. A response with a malformed
    body still counts as ``succeeded``.
    """

    skipped: int
    requests: int
    succeeded: int
    quarantined: dict[str, int]
    merge: MergeReport
    responses: DataFrame = field(repr=False)


@dataclass(frozen=True)
class RetryReport(IngestReport):
    """Retry summary. Each request is ``recovered`` (removed from the backlog) or ``still_open``."""

    recovered: int
    still_open: int


@dataclass(frozen=True)
class BackfillPlan:
    """A month's periods, the point count and the batched requests for missing data."""

    periods: list[Period]
    point_count: int
    requests: DataFrame


@dataclass(frozen=True)
class PeriodRecovery:
    """Row and request counts for one period of a resumed backfill."""

    period_start: datetime
    replayed_rows: int
    rerun_requests: int
    rerun_rows: int


@tidy_scratch()
def weekly_ingest(
    workspace: Workspace,
    point_list: str,
    service: HistoryService,
    as_of: datetime,
    month_offset: int = 0,
    days: int = PERIOD_DAYS,
) -> IngestReport:
    """Fetch the month's last ``days`` days for this week's rotation group, merge and republish."""
    spark = workspace.spark
    points = distinct_points(
        select_rotation_group(read_point_list(spark, point_list), as_of)
    )
    pages = list(weekly_period(as_of, month_offset, days).pages())
    responses = workspace.archive().fetch(
        service, build_requests(points, pages), WEEKLY_RETRIES
    )
    return _merge_and_publish(workspace, responses, "weekly", as_of)


def plan_backfill(workspace: Workspace, point_list: str, month: str) -> BackfillPlan:
    """Plan backfill requests by comparing the point list with the stored readings for ``month``."""
    periods = month_periods(month)
    locations = read_point_list(workspace.spark, point_list)
    points, metrics = stash_observed(backfill_points(locations), "count(*) AS points")
    existing_readings = workspace.readings().read_period(
        periods[0].start, periods[-1].end
    )
    requests = backfill_requests(
        points, existing_readings, periods, point_count=metrics.points
    )
    return BackfillPlan(periods, metrics.points, requests)


@tidy_scratch()
def backfill_month(
    workspace: Workspace,
    point_list: str,
    service: HistoryService,
    month: str,
    as_of: datetime,
) -> IngestReport:
    """Fetch the missing readings for ``month`` (``YYYY-MM``), merge in one batch and republish."""
    plan = plan_backfill(workspace, point_list, month)
    responses = workspace.archive().fetch(service, plan.requests, BACKFILL_RETRIES)
    candidate_count = plan.point_count * len(plan.periods)
    return _merge_and_publish(workspace, responses, "backfill", as_of, candidate_count)


@tidy_scratch()
def resume_backfill(
    workspace: Workspace,
    point_list: str,
    service: HistoryService,
    month: str,
    as_of: datetime,
) -> list[PeriodRecovery]:
    """Resume a backfill that was interrupted before its merge, without refetching archived data.

    Archived responses are replayed before completeness is rechecked.
    """
    starts = [period.start for period in month_periods(month)]
    archived = workspace.archive().read(prefix=f"{ARCHIVE_PREFIX}{starts[0]:%Y-%m}")
    period_filter = f"period_start IN ({', '.join(map(time_literal, starts))})"
    replayed_counts = _load_by_period(workspace, archived.where(period_filter), as_of)
    requests = plan_backfill(workspace, point_list, month).requests
    responses = workspace.archive().fetch(service, requests, BACKFILL_RETRIES)
    rerun_counts = _load_by_period(workspace, responses, as_of)
    update_snapshot(workspace, as_of)
    request_counts = count_requests_by_period(responses)
    return [
        PeriodRecovery(
            start, replayed_counts[start], request_counts[start], rerun_counts[start]
        )
        for start in starts
    ]


@tidy_scratch()
def ingest_requests(
    workspace: Workspace,
    requests: DataFrame,
    service: HistoryService,
    as_of: datetime,
    retries: RetryPolicy = WEEKLY_RETRIES,
    job_name: str = "manual",
) -> IngestReport:
    """Fetch an arbitrary DataFrame of requests, merge the resulting readings and republish."""
    responses = workspace.archive().fetch(service, requests, retries)
    return _merge_and_publish(workspace, responses, job_name, as_of)


def retry_backlog(
    workspace: Workspace, service: HistoryService, as_of: datetime
) -> RetryReport:
    """Refetch the workspace's backlog with the backfill retry policy, merge and republish.

    Failed weekly requests would otherwise leave gaps, since the next run fetches different points.
    """
    requests = workspace.backlog().selectExpr(
        *REQUEST_KEY, f"{PAGE_HOURS} AS page_size"
    )
    report = ingest_requests(
        workspace, requests, service, as_of, BACKFILL_RETRIES, "retry"
    )
    still_open = sum(report.quarantined.values())
    return RetryReport(
        **vars(report), recovered=report.requests - still_open, still_open=still_open
    )


@tidy_scratch()
def fetch_month(
    workspace: Workspace, locations: DataFrame, service: HistoryService, month: str
) -> DataFrame:
    """Fetch and archive ``month`` for every point, regardless of completeness, without merging.

    This collects the service's revised values. Returns the responses, including failures.
    """
    requests = build_requests(backfill_points(locations), month_periods(month))
    return workspace.archive().fetch(service, requests, BACKFILL_RETRIES)


def count_requests_by_period(requests: DataFrame) -> Counter[datetime]:
    """Count requests, or their responses, by period start."""
    counts = requests.groupBy(*exprs("unix_micros(period_start)")).count().collect()
    return Counter({from_micros(start): count for start, count in counts})


def _merge_and_publish(
    workspace: Workspace,
    responses: DataFrame,
    job_name: str,
    as_of: datetime,
    candidate_count: int = 0,
) -> IngestReport:
    merge_report, metrics = _load_responses(
        workspace, responses, job_name, as_of, origin=None
    )
    update_snapshot(workspace, as_of)
    skipped = max(candidate_count - metrics.requests, 0)
    quarantined = {reason: metrics[reason] for reason in QUARANTINE_REASONS}
    report = IngestReport(
        skipped,
        metrics.requests,
        metrics.succeeded,
        quarantined,
        merge_report,
        responses,
    )
    log.info("ingest finished: %s", report)
    return report


def _load_responses(
    workspace: Workspace,
    responses: DataFrame,
    job_name: str,
    as_of: datetime,
    origin: str | None,
) -> tuple[MergeReport, Row]:
    """Parse responses once, quarantine the unusable ones, merge the rest and collect counts."""
    classified = parse_responses(responses).selectExpr(
        "* EXCEPT (body, error)",
        f"{_QUARANTINE_REASON_EXPR} AS reason",
        "if(reason IS NULL, NULL, coalesce(body, error)) AS text",
    )
    readings = workspace.readings()
    batch = stage_batch(
        coerce_reading_types(
            flatten_with_receipts(classified, "period_start", *LOCATION)
        ),
        readings,
        "count(receipt) AS requests",
        "count_if(receipt.outcome = 'ok') AS succeeded",
        *(
            f"count_if(receipt.reason = '{reason}') AS {reason}"
            for reason in QUARANTINE_REASONS
        ),
    )
    if any(batch.seen[reason] for reason in QUARANTINE_REASONS):
        _quarantine_responses(
            workspace, batch.receipts().where("reason IS NOT NULL"), job_name, as_of
        )
    return merge_batch(batch, readings, origin), batch.seen


def _quarantine_responses(
    workspace: Workspace, failures: DataFrame, job_name: str, as_of: datetime
) -> None:
    """Upsert one quarantine row per run and request. A rerun replaces its matching rows."""
    table = workspace.quarantined_responses()
    run_partitions = {f"{job_name}_{to_micros(as_of)}"}
    key_columns = ["job_name", "as_of", *REQUEST_KEY]
    existing_rows = table.read(run_partitions)
    rows = failures.selectExpr(
        "*",
        f"{sql_string_literal(job_name)} AS job_name",
        f"{time_literal(as_of)} AS as_of",
        "if(reason = 'bad_body', array(nth_save), array()) AS malformed_saves",
    ).select(*existing_rows.columns)
    if run_partitions <= table.partitions():
        latest_agg = (
            "max(struct(nth_save, reason, reply_id, http_status, text)) AS last"
        )
        malformed_saves_agg = (
            "array_distinct(flatten(collect_list(malformed_saves))) AS malformed_saves"
        )
        rows = (
            rows.union(existing_rows)
            .groupBy(*key_columns)
            .agg(*exprs(latest_agg, malformed_saves_agg))
            .select("*", "last.*")
        )
    table.replace_partitions(rows, run_partitions)


def _load_by_period(
    workspace: Workspace, responses: DataFrame, as_of: datetime
) -> Counter[datetime]:
    merge_report, _ = _load_responses(
        workspace, responses, "backfill", as_of, "unix_micros(period_start)"
    )
    return Counter(
        {
            from_micros(start): row_count
            for start, row_count in merge_report.inserted_by_origin.items()
        }
    )
