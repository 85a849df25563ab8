"""The jobs' interface to the history service: maps a DataFrame of requests to their responses."""

import random
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    broadcast_or_salted_join,
)
from airlattice.plans.periods import PAGE_HOURS
from airlattice.runtime import (
    BODIES_PER_TASK,
    limit_rows_per_task,
    stash,
    stash_observed,
)
from airlattice.schemas import REQUEST_KEY

# HTTP statuses: the only one treated as success, and the retryable ones.
OK_STATUS = 200
THROTTLED_STATUS = 429
UNAVAILABLE_STATUSES = (503, 504)
RETRY_STATUSES = (THROTTLED_STATUS, *UNAVAILABLE_STATUSES)

RESPONSES = (
    "latitude double, longitude double, period_start timestamp, period_end timestamp, "
    "attempts int, reply_id bigint, http_status int, replied_at timestamp, "
    "outcome string, body string, error string"
)

_IN_ORDER = f"OVER (PARTITION BY {', '.join(REQUEST_KEY)} ORDER BY reply_id NULLS LAST)"


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per request, and the backoff between them."""

    attempts: int
    first_wait_s: float = 1
    longest_wait_s: float = 30

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("a request needs at least one attempt")

    def wait_after(self, attempt: int) -> float:
        """Return a capped exponential backoff in seconds, with jitter to desynchronize workers."""
        base_delay = self.first_wait_s * 2 ** (attempt - 1)
        return min(random.uniform(base_delay, 2 * base_delay), self.longest_wait_s)


# Backfills run close to the quota, so they get more attempts and a longer backoff.
WEEKLY_RETRIES = RetryPolicy(attempts=5, first_wait_s=1, longest_wait_s=30)
BACKFILL_RETRIES = RetryPolicy(attempts=10, first_wait_s=5, longest_wait_s=120)


class HistoryService(ABC):
    """Base class for services that fetch responses for a DataFrame of requests."""

    @abstractmethod
    def fetch(self, requests: DataFrame, retry_policy: RetryPolicy) -> DataFrame:
        """Return one ``RESPONSES`` row per request. Failures are returned as rows, never raised."""

    def instalments(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Split requests into batches to archive separately. Defaults to a single batch."""
        yield requests


def to_responses(last_attempts: DataFrame) -> DataFrame:
    """Classify each request's last attempt as ok, exhausted, failed or unanswered."""
    is_ok = f"http_status <=> {OK_STATUS}"
    return last_attempts.selectExpr(
        *REQUEST_KEY,
        "attempts",
        "reply_id",
        "http_status",
        "replied_at",
        f"""CASE WHEN {is_ok} THEN 'ok'
                 WHEN http_status IN {RETRY_STATUSES} THEN 'exhausted'
                 WHEN attempts = 0 THEN 'unanswered'
                 ELSE 'failed' END AS outcome""",
        f"if({is_ok}, body, NULL) AS body",
        f"if({is_ok}, NULL, coalesce(body, concat('HTTP ', http_status), 'no reply')) AS error",
    )


@dataclass(frozen=True)
class RecordedService(HistoryService):
    """Replays a table of recorded replies, to simulate a run without using any quota.

    A request's attempts get the replies with its exact location and period in ``reply_id`` order.
    """

    replies: DataFrame

    def requests(self) -> DataFrame:
        """Return the distinct requests that have a recorded reply."""
        request_keys = self.replies.select(*REQUEST_KEY).distinct()
        return request_keys.selectExpr("*", f"{PAGE_HOURS} AS page_size")

    def after(self, responses: DataFrame) -> "RecordedService":
        """Return a service for a later run, without the replies consumed by ``responses``."""
        last_consumed = responses.groupBy(*REQUEST_KEY).agg(
            *exprs("max(reply_id) AS last_used")
        )
        joined = broadcast_or_salted_join(
            self.replies, stash(last_consumed), REQUEST_KEY, "left"
        )
        return RecordedService(
            joined.where("nvl(reply_id > last_used, true)").drop("last_used")
        )

    def fetch(self, requests: DataFrame, retry_policy: RetryPolicy) -> DataFrame:
        """See ``HistoryService``. Only the replies to these requests are sorted and shuffled."""
        request_keys, metrics = stash_observed(
            requests.select(*REQUEST_KEY),
            "count(*) AS requests",
            "coalesce(unix_micros(min(period_start)), 0) AS first",
            "coalesce(unix_micros(max(period_start)), 0) AS last",
        )
        min_start, max_start = (
            f"timestamp_micros({bound})" for bound in (metrics.first, metrics.last)
        )
        replies_in_range = self.replies.where(
            f"period_start >= {min_start} AND period_start <= {max_start}"
        )
        replies = limit_rows_per_task(replies_in_range, BODIES_PER_TASK)
        if not fits_broadcast(metrics.requests):
            # Limit first, or the join's shuffle would send every reply for a hot key to one task.
            replies = _limit_to_max_attempts(replies, retry_policy).drop("nth")
        matched_replies = replies.join(
            broadcast_if_small(request_keys, metrics.requests),
            list(REQUEST_KEY),
            "left_semi",
        )
        is_terminal = f"(http_status IN {RETRY_STATUSES}) IS NOT TRUE"
        # Add a placeholder row per request. It sorts last and is kept only if there are no replies.
        last_attempts = (
            _limit_to_max_attempts(
                matched_replies.unionByName(request_keys, allowMissingColumns=True),
                retry_policy,
            )
            .where("reply_id IS NOT NULL OR nth = 1")
            .selectExpr(
                "*",
                "nvl2(reply_id, nth, 0) AS attempts",
                f"count_if({is_terminal}) {_IN_ORDER} AS finals_so_far",
                f"lead(reply_id) {_IN_ORDER} IS NULL AS is_last_chance",
            )
            .where(
                f"if({is_terminal}, finals_so_far = 1, finals_so_far = 0 AND is_last_chance)"
            )
        )
        return to_responses(last_attempts)


def _limit_to_max_attempts(replies: DataFrame, retry_policy: RetryPolicy) -> DataFrame:
    """Number each request's replies as ``nth`` and keep those within the attempt limit.

    Spark also applies the limit before the shuffle, which reduces skew from hot keys.
    """
    numbered = replies.selectExpr("*", f"row_number() {_IN_ORDER} AS nth")
    return numbered.where(f"nth <= {retry_policy.attempts}")
