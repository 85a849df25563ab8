"""Distributed, rate-limited client for the live history service."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.functions.clock import iso_text
from airlattice.plans.requests import BATCH_PAUSE_S, assign_request_batches
from airlattice.runtime import materialize
from airlattice.schemas import REQUEST_KEY
from airlattice.sources.history import (
    RETRY_STATUSES,
    HistoryService,
    RetryPolicy,
    to_responses,
)

# Sends one JSON payload and returns the HTTP status and body; raises OSError on no response.
Transport = Callable[[str], tuple[int, str | None]]

_PAYLOAD = f"""to_json(struct(
    struct(latitude, longitude) AS location,
    struct({iso_text("period_start")} AS startTime, {iso_text("period_end")} AS endTime) AS period,
    page_size AS pageSize
))"""
_REQUEST_TYPE = "struct<latitude double, longitude double, period_start timestamp, period_end timestamp>"
_REPLY_TYPE = (
    "struct<attempts int, http_status int, body string, replied_micros bigint>"
)
_REPLY_ARROW_TYPE = pa.struct(
    {
        "attempts": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "replied_micros": pa.int64(),
    }
)


@dataclass(frozen=True)
class HttpTransport:
    """HTTP POST transport. The repr omits the URL and headers, which may contain an API key."""

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 60

    def __call__(self, payload: str) -> tuple[int, str]:
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(
            self.url, payload.encode(), headers, method="POST"
        )
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveService(HistoryService):
    """History service client that runs ``workers`` tasks with ``threads`` connections each.

    Each batch is distributed evenly across the workers, and each worker pauses between batches.
    At most one batch therefore starts per pause interval, with no coordination between executors.

    The result is lazy, and every action on it calls the service again. Write it once, as
    ``ResponseArchive.fetch`` does, and read from the stored output.
    """

    transport: Transport
    workers: int = 10
    threads: int = 5
    pause_s: float = BATCH_PAUSE_S
    batches_per_instalment: int = 50
    sleep: Callable[[float], None] = time.sleep

    def instalments(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield each period's batches in chunks, so an abort or lost executor costs little quota."""
        batched_df = materialize(_ensure_batch_ids(requests))
        period_expr = "unix_seconds(period_start)"
        chunk_expr = f"batch_id div {self.batches_per_instalment}"
        max_chunk_ids = (
            batched_df.groupBy(F.expr(period_expr))
            .agg(F.expr(f"max({chunk_expr})"))
            .collect()
        )
        chunks = (
            (start, chunk_id)
            for start, max_id in sorted(max_chunk_ids)
            for chunk_id in range(max_id + 1)
        )
        for i, (start, chunk_id) in enumerate(chunks):
            if i:
                self.sleep(self.pause_s)
            yield batched_df.where(
                f"{period_expr} = {start} AND {chunk_expr} = {chunk_id}"
            )

    def fetch(self, requests: DataFrame, retries: RetryPolicy) -> DataFrame:
        """See ``HistoryService``. Requests without a ``batch_id`` use the default batching."""
        partitioned_df = (
            _ensure_batch_ids(requests)
            .repartitionById(self.workers, F.expr(f"batch_pos % {self.workers}"))
            .sortWithinPartitions("period_start", "batch_id", "batch_pos")
            .selectExpr(
                f"struct({', '.join(REQUEST_KEY)}) AS request",
                "concat(unix_seconds(period_start), '/', batch_id) AS batch",
                f"{_PAYLOAD} AS payload",
            )
        )
        responses_df = partitioned_df.mapInArrow(
            partial(self._work, retries),
            f"request {_REQUEST_TYPE}, reply {_REPLY_TYPE}",
        )
        return to_responses(
            responses_df.selectExpr(
                "request.*",
                "reply.*",
                "bigint(reply.attempts) AS reply_id",
                "timestamp_micros(reply.replied_micros) AS replied_at",
            )
        )

    def _work(
        self, retries: RetryPolicy, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        current_batch_key = None
        with ThreadPoolExecutor(self.threads) as pool:
            for record_batch in record_batches:
                offset = 0
                for batch_key, group in groupby(record_batch["batch"].to_pylist()):
                    if current_batch_key not in (None, batch_key):
                        self.sleep(self.pause_s)
                    current_batch_key = batch_key
                    requests = record_batch.slice(offset, len(list(group)))
                    offset += len(requests)
                    responses = pool.map(
                        partial(self._call, retries), requests["payload"].to_pylist()
                    )
                    response_array = pa.array(list(responses), _REPLY_ARROW_TYPE)
                    yield pa.record_batch(
                        {"request": requests["request"], "reply": response_array}
                    )

    def _call(
        self, retries: RetryPolicy, payload: str
    ) -> tuple[int, int | None, str | None, int]:
        for attempt in range(1, retries.attempts + 1):
            try:
                status, body = self.transport(payload)
            except (OSError, HTTPException) as error:
                # Record only the exception type, since the message could leak the URL and API key.
                status, body = None, type(error).__name__
            if status not in RETRY_STATUSES or attempt == retries.attempts:
                break
            self.sleep(retries.wait_after(attempt))
        return attempt, status, body, time.time_ns() // 1000


def _ensure_batch_ids(requests: DataFrame) -> DataFrame:
    return (
        requests if "batch_id" in requests.columns else assign_request_batches(requests)
    )
