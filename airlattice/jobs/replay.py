"""Replay and audit the raw archive without calling the history service."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.jobs.load import StagedBatch, MergeReport, merge_batch, stage_batch
from airlattice.jobs.publish import update_snapshot
from airlattice.jobs.workspace import Workspace
from airlattice.operators.archive_checks import audit_objects
from airlattice.operators.records import coerce_reading_types, drop_null_keys
from airlattice.operators.responses import (
    ARCHIVE_PREFIX,
    flatten_with_receipts,
    inspect_objects,
    filter_rejected_objects,
    filter_by_prefix,
)
from airlattice.runtime import materialize, tidy_scratch
from airlattice.schemas import LOCATION, READING_KEY, READING_VALUES
from airlattice.sources.archive_files import list_archive_files, read_listed_files
from airlattice.sources.readings import ReadingsTable
from airlattice.sources.table import Layout

log = logging.getLogger(__name__)

REPLAYED_FILES = Layout(
    "object_name string, size_bytes bigint, verdict string, record_count bigint, "
    "inserted_rows bigint, inserted_aqi_sum bigint"
)


@dataclass(frozen=True)
class ReplayReport:
    """Result of a replay. Skipped objects are in the workspace's quarantine table."""

    objects_found: int
    objects_skipped: int
    merge: MergeReport
    republished: bool


@dataclass(frozen=True)
class FileReplayReport(ReplayReport):
    """Result of a file replay, with one ``REPLAYED_FILES`` row per file."""

    files: DataFrame = field(repr=False)


@tidy_scratch()
def replay_archive(
    workspace: Workspace,
    objects: DataFrame,
    as_of: datetime,
    prefix: str = ARCHIVE_PREFIX,
) -> ReplayReport:
    """Merge records from the ``.json`` objects under ``prefix``, and republish if any are valid."""
    return _replay(workspace, objects, as_of, prefix)[0]


@tidy_scratch()
def replay_files(
    workspace: Workspace, root: str, as_of: datetime, prefix: str = ARCHIVE_PREFIX
) -> FileReplayReport:
    """Replay a folder with one file per response like ``replay_archive``, reporting on each file.

    Each file is marked ``read``, or quarantined as ``bad_name`` or ``bad_body``; empty and
    unreadable files count as ``bad_body``. An inserted row is attributed to the first file, by
    name, that contains it. Nothing is written if there are no files.
    """
    files = read_listed_files(list_archive_files(workspace.spark, root, prefix), root)
    report, batch = _replay(workspace, files, as_of, prefix)
    table = workspace.table("replayed_files", REPLAYED_FILES)
    file_report = table.read(partitions=())
    if report.objects_found:
        file_report = table.overwrite(_build_file_report(batch, report.merge.inserted))
    return FileReplayReport(**vars(report), files=file_report)


def audit_archive(
    workspace: Workspace, objects: DataFrame, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Assign each object a ``verdict``, and quarantine those with an invalid name or body."""
    audited = materialize(audit_objects(objects, prefix))
    workspace.quarantined_objects().overwrite(filter_rejected_objects(audited))
    return audited.drop("body", "updated_at")


def stage_objects(objects: DataFrame, table: ReadingsTable, prefix: str) -> StagedBatch:
    """Parse and stage objects in one pass, counting those ``found`` and ``skipped``."""
    inspected = inspect_objects(objects, prefix)
    rows = flatten_with_receipts(
        inspected, "object_name", *LOCATION, usable="verdict IS NULL"
    )
    count_exprs = ("count(receipt) AS found", "count(receipt.verdict) AS skipped")
    return stage_batch(coerce_reading_types(rows), table, *count_exprs)


def _replay(
    workspace: Workspace, objects: DataFrame, as_of: datetime, prefix: str
) -> tuple[ReplayReport, StagedBatch]:
    json_objects = filter_by_prefix(objects, prefix).where(
        "endswith(object_name, '.json')"
    )
    readings = workspace.readings()
    batch = stage_objects(json_objects, readings, prefix)
    if (metrics := batch.seen).found:
        workspace.quarantined_objects().overwrite(
            filter_rejected_objects(batch.receipts())
        )
    merge_report = merge_batch(batch, readings)
    if merge_report.cleaned_rows:
        update_snapshot(workspace, as_of)
    report = ReplayReport(
        metrics.found,
        metrics.skipped,
        merge_report,
        republished=merge_report.cleaned_rows > 0,
    )
    log.info("replay of %r finished: %s", prefix, report)
    return report, batch


def _build_file_report(batch: StagedBatch, inserted: DataFrame) -> DataFrame:
    # Join on a struct so that the comparison is null-safe.
    row_struct = f"struct({', '.join((*READING_KEY, *READING_VALUES))}) AS row"
    records = drop_null_keys(batch.rows)
    first_file_per_row = records.groupBy(*exprs(row_struct)).agg(
        *exprs("min(object_name) AS object_name")
    )
    insert_stats = (
        first_file_per_row.join(inserted.selectExpr(row_struct), "row", "left_semi")
        .groupBy("object_name")
        .agg(*exprs("count(*) AS inserted_rows", "sum(row.aqi) AS inserted_aqi_sum"))
    )
    record_counts = records.groupBy("object_name").agg(
        *exprs("count(*) AS record_count")
    )
    files = (
        batch.receipts().select("object_name", "size_bytes", "verdict").fillna("read")
    )
    return (
        files.join(record_counts, "object_name", "left")
        .join(insert_stats, "object_name", "left")
        .fillna(0)
    )
