"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlattice.functions import exprs
from airlattice.runtime import cached, materialize

# Groups known to have at most this many rows are each numbered in a single task.
NUMBERED_PER_TASK = 250_000


def number_rows(
    frame: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    position: str = "position",
    size: str = "group_size",
    most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``position`` and the group's row count as ``size``.

    A ``row_number`` window would sort a whole group, such as every location of a timeframe, in
    one task. Instead, this range-partitions the rows, numbers each partition locally and adds
    offsets from the cumulative partition sizes. Group columns must not be null, and ``order``
    should have no ties, so that numbering is deterministic across task retries.

    ``most`` is an optional upper bound on group size that lets small groups skip the extra passes.
    """
    if most is not None and most <= NUMBERED_PER_TASK:
        window = Window.partitionBy(*groups)
        row_number = F.row_number().over(window.orderBy(*order)).cast("long")
        return frame.select(
            "*", row_number.alias(position), F.count("*").over(window).alias(size)
        )
    sort_keys = [*groups, *order]
    # Cache the input: range partitioning reads it twice, once to sample the partition bounds.
    with cached(frame):
        partitioned = materialize(
            frame.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr("*", "spark_partition_id() AS _range")
            .selectExpr("*", "monotonically_increasing_id() AS _nth")
        )
    partition_clause = f"PARTITION BY {', '.join(groups)}" if groups else ""
    offsets = (
        partitioned.groupBy(*groups, "_range")
        .agg(*exprs("count(*) AS _rows", "max(_nth) AS _last"))
        .selectExpr(
            *groups,
            "_range",
            f"sum(_rows) OVER ({partition_clause} ORDER BY _range) - _last AS _offset",
            f"sum(_rows) OVER ({partition_clause}) AS {size}",
        )
    )
    with_offsets = partitioned.join(offsets, [*groups, "_range"])
    return with_offsets.selectExpr(
        *frame.columns, f"_nth + _offset AS {position}", size
    )
