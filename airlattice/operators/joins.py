"""Join helpers that handle key skew and avoid oversized broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.runtime import materialize

ROWS_PER_SALT = 250_000
BROADCAST_ROWS = 500_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether ``broadcast_if_small`` would broadcast a DataFrame with this many rows."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is small. Assumes a few fixed-width columns.

    Adaptive query execution (AQE) would also broadcast it, but only after shuffling the other
    side of the join. A larger DataFrame is returned unchanged, for a shuffle join.
    """
    row_count = df.count() if row_count is None else row_count
    return F.broadcast(df) if fits_broadcast(row_count) else df


def broadcast_or_shuffle(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast if the row count is small, else a sort-merge join whatever the file size."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df.hint("merge")


def broadcast_or_salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Broadcast the narrow DataFrame ``few`` if it is small, otherwise use ``salted_join``."""
    if few.count() <= BROADCAST_ROWS:
        return many.join(F.broadcast(few), list(keys), how)
    return salted_join(many, few, keys, how, loads)


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``many`` to spread them across tasks.

    AQE cannot split a skewed key when ``few`` was just aggregated by it, and it detects skew by
    input bytes rather than output rows. ``loads`` gives each key's ``load``: its output row
    count. If omitted, the rows of ``many`` are first counted per key, so ``many`` should be
    cheap to read twice. Falls back to a plain join when there are no hot keys.
    """
    keys = list(keys)
    if loads is None:
        loads = many.groupBy(*keys).agg(F.expr("count(*) AS load"))
    hot_keys = materialize(
        loads.where(f"load > {ROWS_PER_SALT}").selectExpr(
            *keys, f"CAST(ceil(load / {ROWS_PER_SALT}) AS BIGINT) AS _salts"
        )
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return many.join(few, keys, how)

    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    # Use a row hash instead of a random number so that salts are stable across task retries.
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    salted = (
        many.join(hot_keys, keys, "left")
        .withColumn(
            "_salt", F.when(F.isnull("_salts"), 0).otherwise(F.pmod(row_hash, "_salts"))
        )
        .drop("_salts")
    )
    replicated = (
        few.join(hot_keys, keys, "left")
        .withColumn("_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))"))
        .drop("_salts")
    )
    # An explicit partition count prevents AQE from coalescing the salted partitions.
    num_partitions = int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        df.repartition(num_partitions, *keys, "_salt") for df in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
