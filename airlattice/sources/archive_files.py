"""Write, list, read and poll archives that store one file per response.

Spark's file sources skip empty files and names that start with a dot or an underscore, and its
file stream ignores overwritten files. This module therefore builds the *listing* as a separate
DataFrame on the executors, and every listed file produces exactly one object.
"""

import logging
import posixpath
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from airlattice.functions import exprs, sql_string_literal
from airlattice.operators.responses import ARCHIVE_PREFIX
from airlattice.runtime import BODIES_PER_TASK, limit_rows_per_task, stash_observed
from airlattice.sources.listing import list_files_recursive
from airlattice.sources.storage import Storage
from airlattice.sources.task_files import open_uri, resolve_task_uri

log = logging.getLogger(__name__)

BODY_DIGEST = "sha2(nvl(body, ''), 256)"
BYTES_PER_TASK = 32 << 20
# Transient read errors, which can clear without the file's size or modification time changing.
PASSING_FLAWS = ("gone", "denied")

# Opening a file costs about as much as reading this many bytes.
_OPENING_BYTES = 16 << 10
_BODIES_PER_BATCH = 128
# Maximum name and path lengths that common file systems and object stores accept.
_SEGMENT_BYTES, _PATH_BYTES = 255, 1024
_NOT_BELOW_ROOT = sql_string_literal(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00")
_FOLDERS_OF_NAME = """transform(sequence(0, size(split(object_name, '/')) - 1),
    depth -> substring_index(object_name, '/', depth))"""


@dataclass(frozen=True)
class ExportReport:
    """The number of files written, and the names rejected as invalid paths with their reasons."""

    files_written: int
    names_refused: int
    refused: DataFrame = field(repr=False)


class ArchivePollingSource(DataSource):
    """A streaming source that emits the folder to list on every trigger."""

    @classmethod
    def name(cls) -> str:
        return "archive_sweeps"

    def schema(self) -> str:
        return "object_name string"

    def streamReader(self, schema: str) -> DataSourceStreamReader:
        return _PollingStreamReader(self.options["folder"])


@dataclass
class _PollingStreamReader(DataSourceStreamReader):
    folder: str

    def initialOffset(self) -> dict:
        return {"swept_at": 0}

    def latestOffset(self) -> dict:
        return {"swept_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self.folder)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        yield (partition.value,)


def write_archive_files(
    objects: DataFrame, root: str, overwrite: bool = False
) -> ExportReport:
    """Write each ``body`` as UTF-8 to ``object_name`` under ``root``; null gives an empty file.

    The root must not exist unless ``overwrite`` is set, which allows replacing files in it. Each
    file is written atomically, and the latest object wins among duplicate names. Names that would
    escape the root, are too long, or conflict with a folder are rejected.
    """
    spark = objects.sparkSession
    address = resolve_task_uri(spark, root)
    if not overwrite and Storage(spark, root).exists(root):
        raise FileExistsError(f"{root} exists already")
    objects = limit_rows_per_task(
        objects.select("object_name", "updated_at", "body"), BODIES_PER_TASK
    )
    rejection_reason = f"""CASE
        WHEN coalesce(object_name, '') RLIKE {_NOT_BELOW_ROOT} THEN 'not_a_path'
        WHEN octet_length(object_name) > {_PATH_BYTES} OR exists(
            split(object_name, '/'), segment -> octet_length(segment) > {_SEGMENT_BYTES}
        ) THEN 'too_long'
    END"""
    folders = objects.where(f"{rejection_reason} IS NULL").selectExpr(
        f"explode({_FOLDERS_OF_NAME}) AS object_name", "'clashes_with_folder' AS clash"
    )
    files = (
        objects.groupBy("object_name")
        .agg(*exprs(f"max(struct(updated_at, {BODY_DIGEST}, body)).body AS body"))
        .join(folders.distinct(), "object_name", "left")
        .selectExpr(
            "object_name",
            "binary(nvl(body, '')) AS body",
            f"nvl({rejection_reason}, clash) AS why",
        )
    )
    results, metrics = stash_observed(
        files.mapInArrow(
            lambda batches: _write(batches, address),
            "object_name string, reason string",
        ),
        "count_if(reason IS NULL) AS written",
        "count(reason) AS refused",
    )
    rejected = results.where("reason IS NOT NULL")
    if metrics.refused:
        log.warning(
            "%d names cannot be paths, such as %r", metrics.refused, rejected.first()[0]
        )
    return ExportReport(metrics.written, metrics.refused, rejected)


def list_archive_files(
    spark: SparkSession, root: str, prefix: str = ARCHIVE_PREFIX, suffix: str = ".json"
) -> DataFrame:
    """List files whose path under ``root`` has ``prefix`` and ``suffix``, in ``LISTING_SCHEMA``."""
    start_folder = spark.sql(
        f"SELECT {sql_string_literal(posixpath.dirname(prefix))} AS object_name"
    )
    return list_files_recursive(
        start_folder, resolve_task_uri(spark, root), prefix, suffix
    )


def poll_archive_files(spark: SparkSession, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Stream the folder of ``prefix`` once per micro-batch, for ``list_files_recursive``."""
    spark.dataSource.register(ArchivePollingSource)
    return spark.readStream.load(
        format=ArchivePollingSource.name(), folder=posixpath.dirname(prefix)
    )


def read_listed_files(listing: DataFrame, root: str) -> DataFrame:
    """Convert each listing row to an object by adding ``updated_at`` and the file's ``body``.

    The body is null if ``flaw`` is set: ``not_utf8``, ``denied`` (no permission) or ``gone``
    (deleted since listing). Any other error fails the task so that Spark retries it. Files are
    distributed evenly across tasks regardless of folder. Extra listing columns pass through.
    """
    spark = listing.sparkSession
    address = resolve_task_uri(spark, root)
    listed_files, metrics = stash_observed(
        listing, f"nvl(sum(size_bytes + {_OPENING_BYTES}), 0) AS work"
    )
    num_partitions = max(
        metrics.work // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    output_schema = (
        StructType(list(listed_files.schema))
        .add("content", "binary")
        .add("flaw", "string")
    )
    files = listed_files.repartition(num_partitions, "object_name").mapInArrow(
        lambda batches: _read(batches, address), output_schema
    )
    return files.selectExpr(
        "* EXCEPT (content, flaw)",
        "if(NOT is_valid_utf8(string(content)), 'not_utf8', flaw) AS flaw",
        "try_validate_utf8(string(content)) AS body",
        "timestamp_micros(modified_ns div 1000) AS updated_at",
    )


def scan_raw_archive(
    spark: SparkSession, root: str, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Read the ``.json`` files whose path under ``root`` starts with ``prefix`` as objects."""
    objects = read_listed_files(list_archive_files(spark, root, prefix), root)
    return objects.select("object_name", "body", "updated_at")


def _read(batches: Iterator[pa.RecordBatch], address: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_uri(address)

    def read_file(file: dict) -> tuple[bytes | None, str | None]:
        # A second write within the store's timestamp resolution leaves the mtime unchanged. Waiting
        # out that interval ensures every write is either read now or detected by a later listing.
        resolution_s = 0.02 if file["modified_ns"] % 10**9 else 1.0
        time.sleep(
            max(
                0,
                min(
                    resolution_s, file["modified_ns"] / 1e9 + resolution_s - time.time()
                ),
            )
        )
        try:
            with filesystem.open_input_stream(
                posixpath.join(root, file["object_name"])
            ) as stream:
                return stream.read(), None
        except FileNotFoundError:
            return None, "gone"
        except PermissionError:
            return None, "denied"

    for batch in batches:
        for offset in range(0, len(batch), _BODIES_PER_BATCH):
            chunk = batch[offset : offset + _BODIES_PER_BATCH]
            contents, errors = zip(*map(read_file, chunk.to_pylist()), strict=True)
            with_content = chunk.append_column("content", pa.array(contents, "binary"))
            yield with_content.append_column("flaw", pa.array(errors, "string"))


def _write(batches: Iterator[pa.RecordBatch], address: str) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_uri(address)

    def write_file(name: str, body: bytes) -> str | None:
        segments = name.split("/")
        paths = [
            posixpath.join(root, *segments[:depth])
            for depth in range(len(segments) + 1)
        ]
        *folders, file = filesystem.get_file_info(paths)
        if file.type == fs.FileType.Directory or any(
            folder.is_file for folder in folders
        ):
            return "clashes_with_folder"
        filesystem.create_dir(paths[-2])
        temp_path = f"{paths[-2]}/.draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(body)
        filesystem.move(temp_path, paths[-1])
        return None

    for batch in batches:
        rows = (
            [value.as_py() for value in row] for row in zip(*batch.columns, strict=True)
        )
        reasons = pa.array(
            [reason or write_file(name, body) for name, body, reason in rows], "string"
        )
        yield pa.record_batch({"object_name": batch["object_name"], "reason": reasons})
