"""Streaming jobs that maintain summary tables: statistics, load progress and service health."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlattice.functions import exprs
from airlattice.functions.clock import period_start, utc_date, utc_month
from airlattice.jobs.summaries import STATS, STATS_KEY
from airlattice.operators.coverage import COMPLETE_ROWS
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.merge import clustered
from airlattice.operators.records import clean_records
from airlattice.operators.stats import (
    SATURATED_KEYS,
    label_months,
    scored_stats,
    value_counts,
    warn_of_saturated_keys,
)
from airlattice.schemas import LOCATION
from airlattice.sources.history import (
    OK_STATUS,
    RETRY_STATUSES,
    THROTTLED_STATUS,
    UNAVAILABLE_STATUSES,
)
from airlattice.sources.table import Layout
from airlattice.streaming.base import StreamJob, batch_progress, is_batch_committed


class KeyedSummary(StreamJob):
    """Base class for summaries that deduplicate readings regardless of how late they arrive.

    Each micro-batch appends one fact row per reading key, then recomputes the summaries of the
    affected groups. Each group belongs to a single month and bucket, so unaffected partitions are
    neither read nor rewritten.
    """

    facts_layout: Layout
    summary_layout: Layout
    group: tuple[str, ...]
    summary_key: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = self._table("summary", self.summary_layout)
        self._facts = self._table("facts", self.facts_layout)

    @abstractmethod
    def combine(self, facts_df: DataFrame) -> DataFrame:
        """Aggregate facts to one row per reading key."""

    @abstractmethod
    def summarise(self, facts_df: DataFrame) -> DataFrame:
        """Compute summary rows from the output of ``combine``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        facts_table = self._facts
        if not is_batch_committed(facts_table, batch_id):
            facts_table.append(
                clustered(self.combine(batch_df)), batch_progress(batch_id)
            )
            facts_table.consolidate()
        last_version = self.table.manifest.progress.get("facts", 0)
        affected_df = facts_table.read(facts_table.partitions(since=last_version))
        if last_version:
            groups_df = (
                facts_table.read(since=last_version).select(*self.group).distinct()
            )
            affected_df = affected_df.join(
                broadcast_if_small(groups_df), list(self.group), "left_semi"
            )
        updates_df = clustered(self.summarise(self.combine(affected_df)))
        self.review(
            self.table.upsert(
                updates_df, self.summary_key, {"facts": facts_table.manifest.version}
            )
        )

    def review(self, written_df: DataFrame) -> None:
        """Report data quality issues in the summary rows just written. No-op by default."""


class MonthlyStats(KeyedSummary):
    """Maintain the map's monthly statistics, using the maximum AQI for each reading key."""

    facts_layout = Layout(
        "latitude double, longitude double, month date, datetime timestamp, aqi bigint",
        partition_value="month",
        sort_by=LOCATION,
        by_location=True,
    )
    summary_layout = STATS
    group = (*LOCATION, "month")
    summary_key = STATS_KEY

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = clean_records(stream_df).where("aqi IS NOT NULL")
        return readings_df.selectExpr("*", f"{utc_month('datetime')} AS month")

    def combine(self, facts_df: DataFrame) -> DataFrame:
        return facts_df.groupBy(*self.group, "datetime").agg(*exprs("max(aqi) AS aqi"))

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        return label_months(
            scored_stats(value_counts(facts_df, self.group), ["month"], saturate=True)
        )

    def review(self, written_df: DataFrame) -> None:
        warn_of_saturated_keys(written_df.selectExpr(SATURATED_KEYS).first()[0])


class PeriodProgress(KeyedSummary):
    """Track the distinct timestamp count and completion time for each location and period."""

    facts_layout = Layout(
        "latitude double, longitude double, period_start timestamp, datetime timestamp, "
        "received_rows bigint, received_at timestamp",
        "month",
        utc_month("period_start"),
        sort_by=LOCATION,
        by_location=True,
    )
    summary_layout = Layout(
        "latitude double, longitude double, period_start timestamp, received_rows bigint, "
        "distinct_times bigint, is_complete boolean, completed_at timestamp",
        "month",
        utc_month("period_start"),
        by_location=True,
    )
    group = summary_key = (*LOCATION, "period_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_records(stream_df).selectExpr(
            *LOCATION,
            f"{period_start(utc_date('datetime'))} AS period_start",
            "datetime",
            "1L AS received_rows",
            "received_at",
        )

    def combine(self, facts_df: DataFrame) -> DataFrame:
        return facts_df.groupBy(*self.group, "datetime").agg(
            *exprs(
                "sum(received_rows) AS received_rows", "min(received_at) AS received_at"
            )
        )

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        totals_df = facts_df.groupBy(*self.group).agg(
            *exprs(
                "sum(received_rows) AS received_rows",
                "count(*) AS distinct_times",
                f"count(*) >= {COMPLETE_ROWS} AS is_complete",
            )
        )
        # Rank separately so Spark can limit each group to its earliest rows before the shuffle.
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.group)} ORDER BY received_at)"
        completion_df = (
            facts_df.selectExpr(
                *self.group, "received_at AS completed_at", f"{rank_expr} AS nth"
            )
            .where(f"nth = {COMPLETE_ROWS}")
            .drop("nth")
        )
        return totals_df.join(completion_df, list(self.group), "left")


class ServiceHealth(StreamJob):
    """Track history service throughput, throttling, failures and latency over sliding windows."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, window_s: int = 600, slide_s: int = 300
    ):
        super().__init__(spark, root)
        self.window_s = window_s
        self.slide_s = slide_s
        schema = (
            "window_start timestamp, reply_count bigint, ok_count bigint, throttled_count bigint, "
            "unavailable_count bigint, failed_count bigint, replies_per_second double, "
            "avg_latency_ms double, max_latency_ms bigint"
        )
        self.table = self._table(
            "windows", Layout(schema, "month", utc_month("window_start"))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(
            "replied_at", f"{self.window_s} seconds", f"{self.slide_s} seconds"
        )
        is_failure = f"(http_status IN {(OK_STATUS, *RETRY_STATUSES)}) IS NOT TRUE"
        health_df = stream_df.groupBy(window).agg(
            *exprs(
                "count(*) AS reply_count",
                f"count_if(http_status = {OK_STATUS}) AS ok_count",
                f"count_if(http_status = {THROTTLED_STATUS}) AS throttled_count",
                f"count_if(http_status IN {UNAVAILABLE_STATUSES}) AS unavailable_count",
                f"count_if({is_failure}) AS failed_count",
                f"count(*) / {self.window_s} AS replies_per_second",
                "avg(latency_ms) AS avg_latency_ms",
                "max(latency_ms) AS max_latency_ms",
            )
        )
        return health_df.selectExpr("window.start AS window_start", "* EXCEPT (window)")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, ["window_start"])
