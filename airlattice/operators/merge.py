"""Deduplication, insert and upsert logic for the readings table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.clock import epoch_hour
from airlattice.operators.joins import broadcast_or_shuffle, salted_join
from airlattice.operators.records import round_coordinates
from airlattice.operators.sites import SITE_HASH
from airlattice.runtime import stash_observed
from airlattice.schemas import LOCATION, READING_KEY, READING_VALUES

_VALUE_COLUMNS = ", ".join(READING_VALUES)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str] = READING_KEY, extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Keep each key's greatest ``(aqi, aqi_code, category)``, nulls lowest, and count its rows.

    Partial aggregation runs before the shuffle, so heavily duplicated keys do not cause skew.
    ``extra_aggs`` are additional aggregate expressions to compute per key.
    """
    aggs = exprs(
        f"max(struct({_VALUE_COLUMNS})) AS best", "count(*) AS source_rows", *extra_aggs
    )
    deduplicated = df.groupBy(*keys).agg(*aggs)
    return deduplicated.selectExpr(
        *keys, "best.*", f"* EXCEPT (best, {', '.join(keys)})"
    )


def precedence_key(arrival_col: str) -> str:
    """Build a struct expression whose max is the earliest arrival, then the greatest values."""
    return f"struct(-unix_micros({arrival_col}) AS earliness, {_VALUE_COLUMNS})"


def first_arrivals(df: DataFrame, arrival_col: str) -> DataFrame:
    """Deduplicate by reading key, keeping the earliest arrival according to ``precedence_key``."""
    earliest = df.groupBy(*READING_KEY).agg(
        *exprs(f"max({precedence_key(arrival_col)}) AS best")
    )
    return earliest.selectExpr(
        *READING_KEY,
        *(f"best.{name}" for name in READING_VALUES),
        f"timestamp_micros(-best.earliness) AS {arrival_col}",
    )


def flag_stored_matches(
    df: DataFrame,
    stored: DataFrame,
    flags: Mapping[str, str],
    extra_keys: Sequence[str] = (),
    salted: bool = False,
    counted: bool = False,
) -> DataFrame:
    """Add a column per flag, true if a stored reading with the same key meets its condition.

    Stored keys are aggregated into bitmasks of 64 consecutive hours before the shuffle, which
    removes duplicates and shuffles up to 64 times fewer rows. Matching is exact: timestamps that
    are not hour-aligned get separate masks. ``extra_keys`` are additional non-null join keys.

    Set ``salted`` if ``df`` can contain duplicate keys. If ``df`` is by far the larger side, set
    ``counted`` to choose the join strategy from the mask count: a small set of masks is broadcast
    to avoid shuffling ``df``, and a large set is never broadcast.
    """
    hour_bit = f"int(pmod({epoch_hour('datetime')}, 64))"
    bit_cols = [
        f"{hour_bit} AS _bit",
        f"unix_micros(datetime) - {hour_bit} * 3600000000L AS _base",
    ]
    join_keys = [*LOCATION, "_base", *extra_keys]
    aggs = (
        f"bit_or(if({cond}, shiftleft(1L, _bit), 0)) AS {name}"
        for name, cond in flags.items()
    )
    masks = stored.selectExpr("*", *bit_cols).groupBy(*join_keys).agg(*exprs(*aggs))
    if counted:
        masks, metrics = stash_observed(masks, "count(*) AS masks")
        masks = broadcast_or_shuffle(masks, metrics.masks)
    join_fn = salted_join if salted else DataFrame.join
    return join_fn(df.selectExpr("*", *bit_cols), masks, join_keys, "left").selectExpr(
        *df.columns, *(f"bit_get({name}, _bit) <=> 1 AS {name}" for name in flags)
    )


def filter_new_keys(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidates whose key is not in ``stored``."""
    flagged = flag_stored_matches(candidates, stored, {"is_stored": "true"})
    return flagged.where("NOT is_stored").drop("is_stored")


def find_new_readings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows that an insert-only merge of cleaned ``incoming`` would add to ``stored``."""
    return filter_new_keys(deduplicate_by_key(incoming), stored).drop("source_rows")


def find_upserts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidates that are new or supply an AQI for a key stored only with null AQIs."""
    flagged = flag_stored_matches(
        candidates, stored, {"is_stored": "true", "has_value": "aqi IS NOT NULL"}
    )
    null_counts = stored.where("aqi IS NULL").groupBy(*READING_KEY).count()
    return (
        flagged.where("NOT is_stored OR (NOT has_value AND aqi IS NOT NULL)")
        .join(null_counts, list(READING_KEY), "left")
        .selectExpr(
            *READING_KEY,
            *READING_VALUES,
            "if(is_stored, 'repair', 'insert') AS change_kind",
            "coalesce(count, 0) AS replaced_rows",
        )
    )


def compacted(readings: DataFrame) -> DataFrame:
    """Round coordinates and deduplicate by key, with each key's row count in ``source_rows``."""
    return deduplicate_by_key(round_coordinates(readings))


def clustered(df: DataFrame) -> DataFrame:
    """Cluster rows by location before writing, to speed up later scans.

    Unlike a plain repartition, rebalancing coalesces small partitions and splits skewed ones.
    """
    return (
        df.selectExpr("*", f"{SITE_HASH} AS _site")
        .hint("rebalance", "_site")
        .drop("_site")
    )
