"""Sync an archive to a directory tree with one file per response, and report the differences."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.responses import ARCHIVE_PREFIX, filter_by_prefix
from airlattice.runtime import stash, stash_observed
from airlattice.sources.archive_files import (
    BODY_DIGEST,
    ExportReport,
    list_archive_files,
    read_listed_files,
    write_archive_files,
)

log = logging.getLogger(__name__)

FILE_STATES = ("current", "outdated", "missing", "stray")


@dataclass(frozen=True)
class MirrorReport:
    """The number of ``files`` ``found`` in each of the ``FILE_STATES``, and the export result."""

    found: dict[str, int]
    export: ExportReport
    files: DataFrame = field(repr=False)


def compare_with_files(
    objects: DataFrame, root: str, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Return ``state``, ``found_bytes`` and ``due_bytes`` for each ``.json`` name under ``prefix``.

    A file is ``current`` if it exactly matches what an export would write, and ``outdated`` if it
    differs or is unreadable. An object without a file is ``missing``; a file without an object is
    ``stray``. Only files of the expected size are opened, and only digests are shuffled.
    """
    expected = (
        _select_objects_to_mirror(objects, prefix)
        .selectExpr(
            "*", f"{BODY_DIGEST} AS digest", "octet_length(nvl(body, '')) AS bytes"
        )
        .groupBy("object_name")
        .agg(*exprs("max(struct(updated_at, digest, bytes)) AS due"))
    )
    listing = list_archive_files(objects.sparkSession, root, prefix)
    joined = stash(expected.join(listing, "object_name", "full"))
    size_matches = "coalesce(size_bytes = due.bytes, false)"
    checked_by_digest = read_listed_files(joined.where(size_matches), root).selectExpr(
        *joined.columns,
        "if(sha2(body, 256) = due.digest, 'current', 'outdated') AS state",
    )
    checked_by_metadata = joined.where(f"NOT {size_matches}").selectExpr(
        *joined.columns,
        "if(due IS NULL, 'stray', nvl2(size_bytes, 'outdated', 'missing')) AS state",
    )
    return checked_by_digest.union(checked_by_metadata).selectExpr(
        "object_name",
        "state",
        "size_bytes AS found_bytes",
        "bigint(due.bytes) AS due_bytes",
    )


def mirror_archive(
    objects: DataFrame, root: str, prefix: str = ARCHIVE_PREFIX
) -> MirrorReport:
    """Write only the files that ``compare_with_files`` reports as missing or outdated.

    Current files keep their modification times, so a stream reading the directory does not reload
    them. ``stray`` files are reported but not modified. Rerunning completes an interrupted export.
    """
    files, state_counts = stash_observed(
        compare_with_files(objects, root, prefix),
        *(f"count_if(state = '{state}') AS {state}" for state in FILE_STATES),
    )
    # Join on hashes because they have a fixed width. A collision only rewrites a current file.
    name_hash = "xxhash64(object_name) AS name_hash"
    stale = files.where("state IN ('outdated', 'missing')").selectExpr(name_hash)
    stale = broadcast_if_small(stale, state_counts.outdated + state_counts.missing)
    hashed = _select_objects_to_mirror(objects, prefix).selectExpr("*", name_hash)
    export = write_archive_files(
        hashed.join(stale, "name_hash", "left_semi"), root, overwrite=True
    )
    report = MirrorReport(state_counts.asDict(), export, files)
    log.info("mirrored the archive in %s: %s", root, report)
    return report


def _select_objects_to_mirror(objects: DataFrame, prefix: str) -> DataFrame:
    json_objects = filter_by_prefix(objects, prefix).where(
        "endswith(object_name, '.json')"
    )
    return json_objects.select("object_name", "body", "updated_at")
