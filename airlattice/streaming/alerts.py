"""One alert per episode of poor air quality, updated when late records extend or merge episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs
from airlattice.functions.clock import utc_month
from airlattice.operators.merge import clustered, flag_stored_matches
from airlattice.operators.records import clean_records
from airlattice.operators.series import IS_USABLE
from airlattice.operators.sites import SITE_WINDOW, SITE_KEY, partition_by_site
from airlattice.runtime import cached
from airlattice.schemas import LOCATION, POOR_AQI_THRESHOLD, READING_KEY
from airlattice.sources.table import Layout, split_partition
from airlattice.streaming.base import StreamJob, batch_progress, is_batch_committed

SESSION_GAP = timedelta(hours=3)

_SESSION_GAP_MICROS = SESSION_GAP // timedelta(microseconds=1)
_ALERTS = Layout(
    "latitude double, longitude double, first_poor_at timestamp, last_poor_at timestamp, "
    "poor_times bigint, worst_aqi bigint",
    "month",
    utc_month("last_poor_at"),
    by_location=True,
)
_POOR_TIMES = Layout(
    "latitude double, longitude double, datetime timestamp",
    "month",
    utc_month("datetime"),
    by_location=True,
)


class PoorAirAlerts(StreamJob):
    """Sessionize flattened records into alerts that end after ``SESSION_GAP`` without poor air.

    Spark's session windows need a watermark to emit results, and then drop late rows. This job
    instead merges each batch's poor readings with the stored alerts in the same buckets that end
    late enough to be affected.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = self._table("alerts", _ALERTS)
        self._counted = self._table("poor_times", _POOR_TIMES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        poor_air_df = clean_records(stream).where(
            f"{IS_USABLE} AND aqi < {POOR_AQI_THRESHOLD}"
        )
        return poor_air_df.select(*READING_KEY, "aqi")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*READING_KEY).agg(*exprs("min(aqi) AS aqi"))
        ) as poor_air_df:
            counted_df = self._counted.read(self._counted.partitions_of(poor_air_df))
            with cached(
                flag_stored_matches(poor_air_df, counted_df, {"is_counted": "true"})
            ) as flagged_df:
                # Commit alerts first: a retry would not count readings already marked as counted.
                if not is_batch_committed(self.table, batch_id):
                    self._revise_alerts(flagged_df, batch_id)
                self._counted.append(clustered(flagged_df.where("NOT is_counted")))
        self._counted.consolidate()

    def _revise_alerts(self, flagged_df: DataFrame, batch_id: int) -> None:
        min_end_expr = f"timestamp_micros(unix_micros(datetime) - {_SESSION_GAP_MICROS}) AS last_poor_at"
        lookback_partitions = self.table.partitions_of(
            flagged_df.selectExpr(*LOCATION, min_end_expr)
        )
        if not lookback_partitions:
            return
        partitions_desc = map(
            split_partition, sorted(lookback_partitions, reverse=True)
        )
        min_month_by_bucket = {bucket: month for month, bucket in partitions_desc}
        affected = {
            month + bucket
            for month, bucket in map(split_partition, self.table.partitions())
            if bucket in min_month_by_bucket and month >= min_month_by_bucket[bucket]
        }
        new_episodes_df = flagged_df.selectExpr(
            *LOCATION,
            "datetime AS first_poor_at",
            "datetime AS last_poor_at",
            "if(is_counted, 0L, 1L) AS poor_times",
            "aqi AS worst_aqi",
        )
        alerts_df = merge_episodes(
            new_episodes_df.unionByName(self.table.read(affected))
        )
        self.table.replace_partitions(
            clustered(alerts_df), affected, batch_progress(batch_id)
        )


def merge_episodes(episodes_df: DataFrame) -> DataFrame:
    """Merge each location's episodes that are less than ``SESSION_GAP`` apart."""
    agg_exprs = exprs(
        "min(first_poor_at) AS first_poor_at",
        "max(last_poor_at) AS last_poor_at",
        "sum(poor_times) AS poor_times",
        "min(worst_aqi) AS worst_aqi",
    )
    # Episodes that start in the same SESSION_GAP-wide slot always merge. Pre-aggregating them
    # bounds a location's window to one row per slot, however many distinct timestamps it reports.
    start = "unix_micros(first_poor_at)"
    by_slot = episodes_df.groupBy(
        *LOCATION, *exprs(f"{start} - pmod({start}, {_SESSION_GAP_MICROS}) AS slot")
    )
    window_prefix = f"{SITE_WINDOW} ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING"
    gap_expr = f"{start} - unix_micros(max(last_poor_at) OVER ({window_prefix} AND 1 PRECEDING))"
    return (
        partition_by_site(by_slot.agg(*agg_exprs))
        .selectExpr("*", f"{gap_expr} >= {_SESSION_GAP_MICROS} AS starts_anew")
        .selectExpr(
            "*",
            f"count_if(starts_anew) OVER ({window_prefix} AND CURRENT ROW) AS alert",
        )
        .groupBy(*SITE_KEY, "alert")
        .agg(*agg_exprs)
        .drop("site", "alert")
    )
