"""Summary tables of the readings, maintained incrementally."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs
from airlattice.operators.merge import clustered
from airlattice.operators.series import daily_summary
from airlattice.operators.sites import SITE_KEY, partition_by_site
from airlattice.operators.sketches import AREA_SUMMARY_SCHEMA, area_summaries
from airlattice.operators.stats import label_months, monthly_value_counts, scored_stats
from airlattice.schemas import LOCATION
from airlattice.sources.readings import ReadingsTable
from airlattice.sources.table import Layout, ParquetTable, split_partition

STATS_KEY = ("timeframe", *LOCATION)
STATS = Layout(
    "timeframe string, latitude double, longitude double, p50_aqi bigint, p10_aqi bigint, "
    "p01_aqi bigint, avg_aqi double, share_ge80 double, point_count bigint, sort_key bigint",
    "span",
    "split_part(timeframe, ' ', 1)",
    by_location=True,
)
DAILY_SUMMARIES = Layout(
    "latitude double, longitude double, utc_day date, hour_count int, min_aqi bigint, "
    "max_aqi bigint, avg_aqi double, p50_aqi bigint, hours_ge80 int, worst_hour int",
    "month",
    "trunc(utc_day, 'month')",
    sort_by=("utc_day",),
)
AREA_SKETCHES = Layout(
    AREA_SUMMARY_SCHEMA, "month", "trunc(utc_day, 'month')", sort_by=("utc_day",)
)

# These two tables use the same partition names as the readings, plus an all-time partition.
_ALL_TIME = "all"
_SPAN_PARTITION_EXPR = f"coalesce(string(month), '{_ALL_TIME}')"
_VALUE_COUNTS = Layout(
    "latitude double, longitude double, month date, aqi bigint, weight bigint, counted_at bigint",
    "span",
    _SPAN_PARTITION_EXPR,
    sort_by=LOCATION,
)
_MEASURES = Layout(f"{STATS.schema}, month date", "span", _SPAN_PARTITION_EXPR)


def write_daily_summaries(readings: DataFrame, table: ParquetTable) -> None:
    """Write per-location summaries of whole days of readings, replacing days already written."""
    _upsert_days(table, daily_summary(readings))


def write_area_sketches(readings: DataFrame, table: ParquetTable) -> None:
    """Write per-area sketches of whole days of readings, replacing days already written."""
    _upsert_days(table, area_summaries(readings))


class StatsTable:
    """Incrementally maintained map statistics that match a full recomputation from the readings.

    Percentiles are not additive, but value counts are, so monthly and all-time counts are stored
    alongside the statistics. An update reads only the new readings and those counts for the
    affected buckets, so its cost does not grow with the length of the history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._counts = ParquetTable(spark, f"{root}/counts", _VALUE_COUNTS)
        self._stats = ParquetTable(spark, f"{root}/measures", _MEASURES)

    def read(self) -> DataFrame:
        """Return a snapshot of the current statistics, unaffected by later updates."""
        return self._stats.read().drop("month")

    def catch_up(self, readings: ReadingsTable) -> None:
        """Apply any changes made to ``readings`` since the last call.

        Partitions that were rewritten, for example by a repair or compaction, are fully recounted.
        """
        for table, update_fn in (
            (self._counts, self._recount),
            (self._stats, self._rescore),
        ):
            since = table.manifest.progress.get("readings", 0)
            current_version = readings.manifest.version
            changed_partitions = readings.partitions(since) | readings.rewritten_since(
                since
            )
            if changed_partitions:
                changed_partitions |= _sync_buckets(
                    table, readings, since, changed_partitions
                )
                rows = update_fn(readings, since, changed_partitions)
                table.replace_partitions(
                    rows, changed_partitions, {"readings": current_version}
                )

    def _recount(
        self, readings: ReadingsTable, since: int, changed_partitions: set[str]
    ) -> DataFrame:
        rewritten = readings.rewritten_since(since)
        new_readings = readings.read(changed_partitions - rewritten, since).unionByName(
            readings.read(rewritten)
        )
        retractions = self._counts.read(rewritten).selectExpr(
            *LOCATION, "month", "aqi", "-weight AS weight"
        )
        deltas = monthly_value_counts(new_readings).unionByName(retractions)
        rows = partition_by_site(
            self._counts.read(changed_partitions).unionByName(
                deltas, allowMissingColumns=True
            )
        )
        spans_expr = (
            "explode(nvl2(counted_at, array(month), array(month, NULL))) AS month"
        )
        return (
            rows.selectExpr("* EXCEPT (month)", spans_expr)
            .fillna({"counted_at": readings.manifest.version})
            .groupBy(*SITE_KEY, "month", "aqi")
            .agg(*exprs("sum(weight) AS weight", "max(counted_at) AS counted_at"))
            .where("weight > 0")
        )

    def _rescore(
        self, readings: ReadingsTable, since: int, changed_partitions: set[str]
    ) -> DataFrame:
        counts = self._counts.read(changed_partitions)
        unchanged = self._stats.read(partitions=())
        if since and not readings.rewritten_since(since):
            join_keys = [*LOCATION, "span"]
            counts = counts.selectExpr("*", f"{_SPAN_PARTITION_EXPR} AS span")
            updated_keys = (
                counts.where(f"counted_at > {since}").select(*join_keys).distinct()
            )
            counts = counts.join(updated_keys, join_keys, "left_semi")
            stored = self._stats.read(changed_partitions).selectExpr(
                "*", f"{_SPAN_PARTITION_EXPR} AS span"
            )
            unchanged = clustered(
                stored.join(updated_keys, join_keys, "left_anti").drop("span")
            )
        return label_months(scored_stats(counts, ["month"], saturate=True)).unionByName(
            unchanged
        )


def _sync_buckets(
    table: ParquetTable,
    readings: ReadingsTable,
    since: int,
    changed_partitions: set[str],
) -> set[str]:
    """Align the bucketing of ``table`` with the readings; return the all-time partitions to update.

    The all-time span uses the highest bucket count of any month.
    """
    previous_bucket_count = table.bucket_count(_ALL_TIME)
    max_bucket_count = max(readings.splits.values(), default=readings.buckets)
    table.buckets = readings.buckets
    table.splits = readings.splits and readings.splits | {_ALL_TIME: max_bucket_count}
    if previous_bucket_count != max_bucket_count:
        return {_ALL_TIME}
    months, buckets = zip(*map(split_partition, changed_partitions), strict=True)
    if all(readings.bucket_count(month) == max_bucket_count for month in months):
        return {_ALL_TIME + bucket for bucket in buckets}
    changed_dfs = (
        readings.read(changed_partitions, since),
        table.read(readings.rewritten_since(since)),
    )
    locations = DataFrame.union(*(df.select(*LOCATION) for df in changed_dfs))
    return set(table.partitions_of(locations.selectExpr("*", "date(NULL) AS month")))


def _upsert_days(table: ParquetTable, daily_rows: DataFrame) -> None:
    # Rebalance by month; otherwise every task would write a small file to every month partition.
    by_month = daily_rows.selectExpr("*", f"{table.layout.partition_value} AS month")
    table.upsert(by_month.hint("rebalance", "month"), ["utc_day"])
