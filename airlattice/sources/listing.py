"""Distributed recursive file listing.

Spark's file sources skip empty files and names starting with a dot or an underscore, and collect
the listing on the driver. This module traverses the tree breadth-first instead: the folders at each
level are distributed across tasks, and the subfolders they find form the next level. The work stays
balanced even if one subtree holds most of the files.

On a mounted file system, the main cost is the stat call for each file. A task listing a large
folder therefore emits only the names of most files, and their stat calls are spread over all tasks.
"""

import os
import posixpath
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from airlattice.runtime import stash, stash_observed
from airlattice.sources.task_files import open_uri

LISTING_SCHEMA = "object_name string, size_bytes bigint, modified_ns bigint"
FILES_PER_TASK = 20_000
FOLDERS_PER_TASK = 16

_ENTRY_SCHEMA = pa.schema(
    {
        "object_name": "string",
        "size_bytes": "int64",
        "modified_ns": "int64",
        "is_folder": "bool",
    }
)
_ENTRIES_PER_BATCH = 10_000

_Entry = tuple[str, int | None, int | None, bool]


def list_files_recursive(
    folders_df: DataFrame, address: str, prefix: str, suffix: str = ".json"
) -> DataFrame:
    """Recursively list the files under the given folders that match ``prefix`` and ``suffix``.

    The result is materialized and follows ``LISTING_SCHEMA``. All names, including the input
    ``object_name``, are relative to ``address``. Missing folders are treated as empty, and files
    deleted before their metadata is read are skipped.
    """
    parallelism = folders_df.sparkSession.sparkContext.defaultParallelism
    list_level = partial(_list_folders, address=address, prefix=prefix, suffix=suffix)
    listings = []
    while True:
        entries_df, metrics = stash_observed(
            folders_df.mapInArrow(list_level, f"{LISTING_SCHEMA}, is_folder boolean"),
            "count_if(is_folder) AS folders",
            "count_if(NOT is_folder AND size_bytes IS NULL) AS unmeasured",
        )
        files_df = entries_df.where("NOT is_folder").drop("is_folder")
        listings.append(files_df.where("size_bytes IS NOT NULL"))
        if metrics.unmeasured:
            num_partitions = max(metrics.unmeasured // FILES_PER_TASK, parallelism)
            pending_df = files_df.where("size_bytes IS NULL").repartition(
                num_partitions, "object_name"
            )
            listings.append(
                stash(
                    pending_df.mapInArrow(
                        partial(_stat_files, address=address), LISTING_SCHEMA
                    )
                )
            )
        if not metrics.folders:
            return reduce(DataFrame.union, listings)
        num_partitions = max(
            metrics.folders // FOLDERS_PER_TASK, min(metrics.folders, parallelism)
        )
        folders_df = (
            entries_df.where("is_folder")
            .select("object_name")
            .repartition(num_partitions)
        )


def _list_folders(
    batches: Iterator[pa.RecordBatch], address: str, prefix: str, suffix: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_uri(address)
    is_mounted = isinstance(filesystem, fs.LocalFileSystem)
    list_entries = (
        _list_mounted_entries
        if is_mounted
        else partial(_list_remote_entries, filesystem)
    )

    def iter_matching_entries() -> Iterator[_Entry]:
        for folder in (
            name for batch in batches for name in batch["object_name"].to_pylist()
        ):
            for base_name, size, modified_ns, is_folder in list_entries(
                posixpath.join(root, folder)
            ):
                name = posixpath.join(folder, base_name)
                if name.startswith(prefix) and (is_folder or name.endswith(suffix)):
                    yield name, size, modified_ns, is_folder

    for chunk in batched(iter_matching_entries(), _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_ENTRY_SCHEMA)


def _list_mounted_entries(path: str) -> Iterator[_Entry]:
    """Stream a folder's entries. Non-UTF-8 names are escaped, so their stat cannot be deferred."""
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        os.fsencode(path)
    ) as entries:
        for i, entry in enumerate(entries):
            name = entry.name.decode(errors="backslashreplace")
            if entry.is_dir():
                yield name, None, None, True
            elif (
                entry.is_file() and i >= FILES_PER_TASK and name.encode() == entry.name
            ):
                yield name, None, None, False
            elif entry.is_file():
                with suppress(FileNotFoundError):
                    file_stat = entry.stat()
                    yield name, file_stat.st_size, file_stat.st_mtime_ns, False


def _list_remote_entries(system: fs.FileSystem, path: str) -> Iterator[_Entry]:
    """List an HDFS or object store folder. One call returns names, sizes and modification times."""
    path = path.rstrip("/")
    if system.get_file_info(path).type == fs.FileType.Directory:
        for info in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            if info.type in (fs.FileType.File, fs.FileType.Directory):
                yield info.base_name, info.size, info.mtime_ns, not info.is_file


def _stat_files(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_uri(address)
    row_type = pa.struct(list(_ENTRY_SCHEMA)[:-1])
    for batch in batches:
        names = batch["object_name"].to_pylist()
        infos = filesystem.get_file_info([posixpath.join(root, name) for name in names])
        named_infos = zip(names, infos, strict=True)
        files = [
            (name, info.size, info.mtime_ns)
            for name, info in named_infos
            if info.is_file
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(files, row_type))
