"""Scratch workspaces that let queries run jobs without modifying the source dataset."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions.clock import time_literal
from airlattice.jobs.load import import_readings
from airlattice.jobs.workspace import MapFormat, Workspace
from airlattice.runtime import new_scratch_path
from airlattice.sources.dataset import load, get_dataset_session
from airlattice.sources.history import OK_STATUS, RecordedService, to_responses
from airlattice.sources.point_lists import write_point_list

# Default query arguments, fixed so that results do not depend on the current time.
BACKFILL_MONTH = "2024-02"
WEEKLY_AS_OF = datetime(2024, 3, 31, tzinfo=UTC)
PUBLISHED_AT = datetime(2024, 4, 8, tzinfo=UTC)


def create_empty_workspace(
    spark: SparkSession, data_dir: str, map_format: MapFormat = "document"
) -> Workspace:
    """Create a workspace in the shared scratch folder, with tasks sized for the dataset."""
    return Workspace(
        get_dataset_session(spark, data_dir),
        new_scratch_path(spark, "workspace"),
        map_format,
    )


def create_seeded_workspace(
    spark: SparkSession, data_dir: str, map_format: MapFormat = "document"
) -> Workspace:
    """Create a workspace and seed its readings table from the dataset."""
    workspace = create_empty_workspace(spark, data_dir, map_format)
    import_readings(load(spark, data_dir, "readings"), workspace.readings())
    return workspace


def setup_ingest(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, str, RecordedService]:
    """Return a seeded workspace, point list CSV path and recorded service for an ingest job."""
    workspace = create_seeded_workspace(spark, data_dir)
    point_list_path = workspace.path("point_list")
    write_point_list(load(spark, data_dir, "locations"), point_list_path)
    return (
        workspace,
        point_list_path,
        RecordedService(load(spark, data_dir, "service_replies")),
    )


def split_successful_responses(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split the recorded successful responses into batches by reply time.

    The first batch precedes the first cutoff. Each cutoff is the inclusive start of a new batch.
    """
    replies = load(spark, data_dir, "service_replies").where(
        f"http_status = {OK_STATUS}"
    )
    responses = to_responses(replies.selectExpr("*", "1 AS attempts"))
    predicates = [
        "true",
        *(f"replied_at >= {time_literal(cutoff)}" for cutoff in cutoffs),
        "false",
    ]
    return [
        responses.where(f"{start} AND NOT {end}") for start, end in pairwise(predicates)
    ]
