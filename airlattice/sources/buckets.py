"""Split a month's location buckets as the month grows.

A repair rewrites the bucket that holds its row, so bucket size must not grow with the table. Once
a month's buckets exceed ``BUCKET_BYTES_SETTING``, an ordinary rewrite doubles the bucket count as
many times as needed. Each old bucket maps to its own set of new buckets, so no shuffle is needed.
As with resizing a hash table, all splits of a month together write its data about twice.
"""

import logging
import math

from airlattice.sources.table import ParquetTable, split_partition

log = logging.getLogger(__name__)

BUCKET_BYTES_SETTING = "spark.airlattice.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20

# Estimate bucket size from the smallest of a few samples. A bucket skewed by a single location
# would stay large no matter how often it was split.
_SAMPLED_BUCKETS = 3
# Leave headroom after a split so that the next small load does not trigger another.
_MAX_FILL_RATIO = 0.75


def split_oversized_months(
    table: ParquetTable, since: int = 0, bucket_bytes: int | None = None
) -> dict[str, int]:
    """Rebucket oversized months modified after version ``since``; return their new bucket counts.

    Rows are unchanged. Each month is one commit, so an interrupted job never leaves one half split.
    """
    if bucket_bytes is None:
        bucket_bytes = int(
            table.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
    new_bucket_counts = {}
    for month in sorted(
        {split_partition(partition)[0] for partition in table.partitions(since)}
    ):
        num_buckets = table.bucket_count(month)
        min_size = math.inf
        for bucket in range(min(num_buckets, _SAMPLED_BUCKETS)):
            if min_size > bucket_bytes:
                min_size = min(min_size, table.size(f"{month}/{bucket}"))
        if min_size > bucket_bytes:
            new_bucket_counts[month] = num_buckets << math.ceil(
                math.log2(min_size / bucket_bytes / _MAX_FILL_RATIO)
            )
            table.rebucket(month, new_bucket_counts[month])
            log.info(
                "split %s of %s into %d buckets",
                month,
                table.root,
                new_bucket_counts[month],
            )
    return new_bucket_counts
