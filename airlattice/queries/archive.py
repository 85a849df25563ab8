"""Queries that replay, audit and analyze the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from airlattice.jobs import inventory, replay
from airlattice.operators import archive_checks, responses
from airlattice.operators.field_profile import field_profile
from airlattice.operators.responses import ARCHIVE_PREFIX
from airlattice.queries.rehearsal import (
    PUBLISHED_AT,
    create_empty_workspace,
    create_seeded_workspace,
)
from airlattice.schemas import READING_KEY, READING_VALUES
from airlattice.sources.archive_files import write_archive_files
from airlattice.sources.dataset import load


def replay_archive(
    spark: SparkSession, data_dir: str, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Replay the archive objects under ``prefix`` and return the inserted readings."""
    workspace = create_seeded_workspace(spark, data_dir)
    objects = load(spark, data_dir, "raw_archive")
    return replay.replay_archive(
        workspace, objects, PUBLISHED_AT, prefix
    ).merge.inserted


def replay_archive_files(
    spark: SparkSession, data_dir: str, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Export one file per archived response, replay the files, and return per-file results."""
    workspace = create_seeded_workspace(spark, data_dir)
    export_dir = workspace.path("archive_files")
    write_archive_files(load(spark, data_dir, "raw_archive"), export_dir)
    return replay.replay_files(workspace, export_dir, PUBLISHED_AT, prefix).files


def archive_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive and count the valid, corrupt and unrecognized files in each folder."""
    return inventory.summarize_by_folder(_export_and_inventory(spark, data_dir))


def lost_response_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive and plan a refetch of the requests whose files are all corrupt."""
    return inventory.build_recovery_requests(_export_and_inventory(spark, data_dir))


def audit_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each object can be replayed, any rejection reason, and its record count."""
    workspace = create_empty_workspace(spark, data_dir)
    return replay.audit_archive(workspace, load(spark, data_dir, "raw_archive"))


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that a replay would load, with its source object name."""
    records = responses.archive_records(load(spark, data_dir, "raw_archive"))
    return records.select("object_name", *READING_KEY, *READING_VALUES)


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly values revised by the service, which an insert-only merge ignores."""
    return archive_checks.find_revisions(load(spark, data_dir, "raw_archive"))


def archive_all_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive to one row per hour and index, including local indexes."""
    return responses.explode_all_indexes(load(spark, data_dir, "raw_archive"))


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile response fields, their types and first-seen times to detect schema drift."""
    return field_profile(load(spark, data_dir, "raw_archive"))


def reconcile_archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each object's records that match, differ from or are missing from stored readings."""
    objects = load(spark, data_dir, "raw_archive")
    return archive_checks.reconcile(objects, load(spark, data_dir, "readings"))


def _export_and_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    export_dir = create_empty_workspace(spark, data_dir).path("archive_files")
    write_archive_files(load(spark, data_dir, "raw_archive"), export_dir)
    return inventory.inventory_files(spark, export_dir)
