"""Build the next version of the point list from the uploaded files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airlattice.functions.geo import is_valid_coordinate
from airlattice.jobs.workspace import Workspace
from airlattice.operators.ordering import number_rows
from airlattice.operators.records import round_coordinates
from airlattice.plans.requests import ROTATION_GROUPS, backfill_points
from airlattice.runtime import stash_observed, tidy_scratch
from airlattice.schemas import LOCATION
from airlattice.sources.point_lists import (
    SKIPPED_UPLOADS,
    scan_uploads,
    write_point_list,
)
from airlattice.sources.table import Layout

log = logging.getLogger(__name__)

REJECTED_POINTS = Layout(
    "file_name string, row_pos bigint, latitude double, longitude double"
)


@dataclass(frozen=True)
class EditionReport:
    """Counts for a new list: points, points that changed group, and rejected files and records."""

    points: int
    moved_points: int
    rejected_files: int
    rejected_records: int


@tidy_scratch()
def publish_point_list(
    workspace: Workspace, uploads: DataFrame, listed: DataFrame, path: str
) -> EditionReport:
    """Round and deduplicate the valid uploaded points, and write them as a new list at ``path``.

    As many points as possible keep the rotation group that they have in ``listed``. Rejected
    files and records go to the workspace's ``skipped_uploads`` and ``rejected_points``.
    """
    skipped_table = workspace.table("skipped_uploads", SKIPPED_UPLOADS)
    is_invalid = f"({is_valid_coordinate()}) IS NOT TRUE"
    records, metrics = stash_observed(
        scan_uploads(uploads, skipped_table), f"count_if({is_invalid}) AS bad"
    )
    workspace.table("rejected_points", REJECTED_POINTS).overwrite(
        records.where(is_invalid)
    )
    points = (
        round_coordinates(records.where(is_valid_coordinate()))
        .select(*LOCATION)
        .distinct()
    )
    indexed, point_count, moved_count = _assign_location_indexes(
        with_previous_group(points, listed)
    )
    write_point_list(indexed.orderBy("loc_idx"), path)
    report = EditionReport(
        point_count, moved_count, skipped_table.read().count(), metrics.bad
    )
    log.info("published the point list %s: %s", path, report)
    return report


def with_previous_group(points: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``old_group``, the group of the first ``listed`` row that rounds to the point, if any."""
    previous_groups = backfill_points(listed).selectExpr(
        *LOCATION, f"int(pmod(loc_idx, {ROTATION_GROUPS})) AS old_group"
    )
    return points.join(previous_groups, list(LOCATION), "left")


def _assign_location_indexes(points: DataFrame) -> tuple[DataFrame, int, int]:
    """Assign ``loc_idx``. Return the indexed points, their count and the number that changed group.

    The list length determines each group's capacity. A group retains as many of its points as fit,
    which minimizes reassignment; overflow points and new points fill the remaining slots.
    """
    groups = range(ROTATION_GROUPS)
    with_preferred_group = points.selectExpr("*", "coalesce(old_group, -1) AS wish")
    ranked, counts = stash_observed(
        number_rows(with_preferred_group, ["wish"], LOCATION, "in_queue").drop(
            "group_size"
        ),
        "count(*) AS total",
        *(f"count_if(wish = {group}) AS wish_{group}" for group in groups),
    )
    capacities = [len(range(group, counts.total, ROTATION_GROUPS)) for group in groups]
    retained_counts = [
        min(capacities[group], counts[f"wish_{group}"]) for group in groups
    ]
    is_retained = f"in_queue <= coalesce(get(array({', '.join(map(str, retained_counts))}), wish), 0)"

    cases, offset = [], 0
    for group in groups:
        index_expr = f"(position + {retained_counts[group] - offset - 1}) * {ROTATION_GROUPS} + {group}"
        offset += capacities[group] - retained_counts[group]
        cases.append(f"WHEN position <= {offset} THEN {index_expr}")
    retained = ranked.where(is_retained).selectExpr(
        *LOCATION, f"(in_queue - 1) * {ROTATION_GROUPS} + wish AS loc_idx"
    )
    newly_assigned = number_rows(
        ranked.where(f"NOT {is_retained}"), [], LOCATION
    ).selectExpr(*LOCATION, f"CASE {' '.join(cases)} END AS loc_idx")
    moved_count = sum(counts[f"wish_{group}"] for group in groups) - sum(
        retained_counts
    )
    return retained.union(newly_assigned), counts.total, moved_count
