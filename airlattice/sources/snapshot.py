"""Read and publish map data as a single JSON document or as JSON Lines, one per location.

Executors serialize and parse both formats in parallel, so no process holds the full dataset. The
publishers make an extra pass over the statistics to compute ``TOTALS`` unless ``totals`` is given.
"""

import posixpath
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airlattice.functions.clock import as_utc
from airlattice.operators.map_views import (
    TIMEFRAME_OPTIONS,
    nest_stats_by_location,
    round_published_stats,
)
from airlattice.operators.stats import SATURATED_KEYS, warn_of_saturated_keys
from airlattice.schemas import LOCATION
from airlattice.sources.json_lists import read_list_document, write_list_document
from airlattice.sources.storage import Storage

# The format version that the map page expects.
SNAPSHOT_VERSION = "1.1.0-ranked"

HEADER = "version string, generated_at_utc string, timeframes array<string>"
LOCATION_ENTRY = (
    "latitude double, longitude double, stats map<string, struct<"
    "p50_aqi bigint, p10_aqi bigint, p01_aqi bigint, avg_aqi double, share_ge80 double, "
    "point_count bigint, sort_key bigint>>"
)
TOTALS = (
    f"{TIMEFRAME_OPTIONS} AS timeframes",
    "count(*) AS rows",
    f"{SATURATED_KEYS} AS keys",
)
ENTRY_JSON = (
    "to_json(struct(latitude, longitude, stats), map('ignoreNullFields', 'false'))"
)

_CURRENT_POINTER_FILE = "CURRENT"


@dataclass(frozen=True)
class Snapshot:
    """A published snapshot. ``entries`` has one row per location with a zero-based ``position``."""

    version: str
    generated_at_utc: str
    timeframes: list[str]
    entries: DataFrame

    @property
    def locations(self) -> DataFrame:
        """One row per location, with a map from timeframe to statistics."""
        return self.entries.drop("position")

    def flatten(self) -> DataFrame:
        """Return one row per location and timeframe, including the list index of each."""
        exploded_df = self.entries.select(
            "*",
            F.lit(self.version).alias("version"),
            F.lit(self.generated_at_utc).alias("generated_at_utc"),
            F.lit(self.timeframes).cast("array<string>").alias("timeframes"),
            F.explode("stats").alias("timeframe", "measures"),
        )
        return exploded_df.selectExpr(
            "version",
            "generated_at_utc",
            "position AS location_pos",
            *LOCATION,
            "int(array_position(timeframes, timeframe)) - 1 AS timeframe_pos",
            "timeframe",
            "measures.*",
        )


def publish_snapshot(
    stats_df: DataFrame,
    path: str,
    generated_at: datetime,
    one_line: bool = False,
    totals: Row | None = None,
) -> None:
    """Replace the snapshot at ``path``. Readers see the previous one until the write completes."""
    rounded_df, metrics = prepare_published_stats(stats_df, totals)
    header = build_map_header(generated_at, metrics.timeframes)
    entries_df = nest_stats_by_location(rounded_df)
    write_list_document(
        header, "locations", entries_df, metrics.rows, LOCATION, path, one_line
    )


def read_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Read a snapshot in parallel, regardless of its JSON formatting. Raise if it is invalid."""
    header, entries_df = read_list_document(
        spark, path, HEADER, "locations", LOCATION_ENTRY
    )
    return Snapshot(
        header.version, header.generated_at_utc, header.timeframes, entries_df
    )


def publish_lines(stats_df: DataFrame, folder: str, totals: Row | None = None) -> None:
    """Publish one JSON line per location, for datasets too large for a single document.

    Each edition is written to a new subfolder. The ``CURRENT`` pointer file names the active
    edition and is updated last, so readers never see a mix of two editions.
    """
    storage = Storage(stats_df.sparkSession, folder)
    lines_df = nest_stats_by_location(
        prepare_published_stats(stats_df, totals)[0]
    ).selectExpr(ENTRY_JSON)
    with storage.new_folder(folder, "edition-", keep=True) as edition_path:
        lines_df.write.text(edition_path)
        storage.create(f"{edition_path}/_name", posixpath.basename(edition_path))
    storage.move_over(f"{edition_path}/_name", f"{folder}/{_CURRENT_POINTER_FILE}")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active edition, with the same schema as ``Snapshot.locations``."""
    edition = (
        Storage(spark, folder).read_bytes(f"{folder}/{_CURRENT_POINTER_FILE}").decode()
    )
    return spark.read.json(
        f"{folder}/{edition}", schema=LOCATION_ENTRY, mode="FAILFAST"
    )


def prepare_published_stats(
    stats_df: DataFrame, totals: Row | None = None
) -> tuple[DataFrame, Row]:
    """Return the statistics rounded for publishing, and their ``TOTALS`` row."""
    metrics = totals or stats_df.selectExpr(*TOTALS).first()
    warn_of_saturated_keys(metrics["keys"])
    return round_published_stats(stats_df), metrics


def build_map_header(generated_at: datetime, timeframes: list[str]) -> dict:
    """Build the header for published map data, matching the ``HEADER`` schema."""
    return {
        "version": SNAPSHOT_VERSION,
        "generated_at_utc": as_utc(generated_at).isoformat(),
        "timeframes": timeframes,
    }
