"""Write sorted rows to a single file without passing any data through the driver.

Tasks first write part files. File systems that support block concatenation merge them without
moving data. On a mounted file system, each task copies its part to its own offset. Where only
sequential writes are possible, as on object stores, one task streams all parts via a small buffer.
"""

import os
import posixpath
import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airlattice.sources.storage import Storage
from airlattice.sources.task_files import open_uri, resolve_task_uri

ROWS_PER_PART = 250_000

_BUFFER_BYTES = 1 << 20
# Tasks must not write to a file created by Hadoop, as that would invalidate its checksums.
_LINKED, _JOINED = "linked", "joined"


def write_one_file(
    rows: DataFrame,
    row_count: int,
    order: Sequence[str],
    text: str,
    path: str,
    line_sep: str = "\n",
) -> None:
    """Overwrite ``path`` with each row's ``text`` followed by ``line_sep``, sorted by ``order``.

    ``text`` is a SQL expression that may reference ``is_first``, and ``row_count`` may be an
    estimate. Readers see the previous file until the new one is complete.
    """
    spark = rows.sparkSession
    num_partitions = row_count // ROWS_PER_PART + 1
    storage = Storage(spark, path)
    sorted_df = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    flagged_df = sorted_df.selectExpr(
        "*", "monotonically_increasing_id() = 0 AS is_first"
    )
    with storage.new_folder(
        posixpath.dirname(path) or ".", ".publish-", keep=False
    ) as staging:
        flagged_df.selectExpr(text).write.text(
            staging, compression="none", lineSep=line_sep
        )
        names = sorted(
            storage.names(staging), key=lambda name: (int(name.split("-")[1]), name)
        )
        merged_name = (
            _concat_parts(spark, staging, names) if len(names) > 1 else names[0]
        )
        storage.move_over(f"{staging}/{merged_name}", path)


def _concat_parts(spark: SparkSession, staging: str, names: list[str]) -> str:
    """Concatenate the part files and return the name of the merged file."""
    storage = Storage(spark, staging)
    sizes = {
        name: size for name in names if (size := storage.size(f"{staging}/{name}"))
    }
    if storage.link_blocks(
        [f"{staging}/{name}" for name in sizes], f"{staging}/{_LINKED}"
    ):
        return _LINKED
    address = resolve_task_uri(spark, staging)
    is_mounted = address.startswith("file:")
    parts_by_task = [[name] for name in sizes] if is_mounted else [list(sizes)]
    offsets = [0, *accumulate(sizes.values())]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_idx in batch["id"].to_pylist():
                copy_parts(
                    address,
                    parts_by_task[task_idx],
                    offsets[task_idx] if is_mounted else None,
                )
            yield batch

    copy_tasks_df = spark.range(
        0, len(parts_by_task), 1, len(parts_by_task)
    ).mapInArrow(copy_partition, "id bigint")
    copy_tasks_df.write.format("noop").mode("append").save()
    return _JOINED


def copy_parts(address: str, names: Sequence[str], offset: int | None) -> None:
    """Copy part files into the merged file at ``offset``, or overwrite it if None. Idempotent."""
    filesystem, folder = open_uri(address)
    target = f"{folder}/{_JOINED}"
    if offset is None:
        output = filesystem.open_output_stream(target)
    else:
        output = os.fdopen(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
        output.seek(offset)
    with output:
        for name in names:
            with filesystem.open_input_stream(f"{folder}/{name}") as part:
                shutil.copyfileobj(part, output, _BUFFER_BYTES)
