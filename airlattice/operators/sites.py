"""Partition by location once for a whole chain of windows and aggregations.

Spark renormalises floating-point keys for each window and aggregation, and then no longer
recognises the existing partitioning, so every step keyed by coordinates shuffles again.
Partitioning by an integer hash of the location avoids this. Every key still includes the
coordinates, so a hash collision only puts two locations in the same partition.
"""

from pyspark.sql import DataFrame

from airlattice.schemas import LOCATION

SITE_HASH = "xxhash64(latitude, longitude)"
SITE_KEY = ("site", *LOCATION)
SITE_WINDOW = f"PARTITION BY {', '.join(SITE_KEY)}"


def partition_by_site(df: DataFrame) -> DataFrame:
    """Add ``site`` and repartition by it, so keys that include ``SITE_KEY`` need no new shuffle."""
    return df.selectExpr("*", f"{SITE_HASH} AS site").repartition("site")
