"""Inventory a directory tree of response files and refetch the damaged responses.

A replay only reports that a body was invalid. The inventory gives the reason, also lists files that
a replay ignores, such as temporary files from interrupted writes, and needs no readings table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs, evaluate_once, sql_string_literal
from airlattice.functions.clock import PERIOD_DAYS, day_end, utc_date
from airlattice.functions.text import parse_timestamp
from airlattice.jobs.ingest import IngestReport, ingest_requests
from airlattice.jobs.workspace import Workspace
from airlattice.operators.records import HAS_LOCATION
from airlattice.operators.responses import (
    ARCHIVE_PREFIX,
    parse_path_coordinates,
    parse_responses,
)
from airlattice.plans.periods import PAGE_HOURS
from airlattice.runtime import stash, tidy_scratch
from airlattice.schemas import LOCATION
from airlattice.sources.archive_files import (
    PASSING_FLAWS,
    list_archive_files,
    read_listed_files,
)
from airlattice.sources.history import BACKFILL_RETRIES, HistoryService

# States in which a file's content is known to be unusable.
DAMAGED_STATES = ("empty", "not_utf8", "malformed")

_FOLDER_EXPR = rf"regexp_extract(object_name, {sql_string_literal(r'(?s)\A(.*)/')})"
_PERIOD_FOLDER_PATTERN = sql_string_literal(
    r"(?:\A|/)(\d{4}-\d\d-\d\dT\d\d)-(\d\d)-(\d\dZ)(?:/|\z)"
)
_TIMESTAMPS_EXPR = f"""array_compact(transform(
    filter(hours, entry -> size(entry.indexes) > 0), entry -> {parse_timestamp("entry.dateTime")}))"""


def inventory_files(
    spark: SparkSession, root: str, prefix: str = ARCHIVE_PREFIX
) -> DataFrame:
    """Return one materialized row per file under ``prefix``, of any name, with its ``state``.

    Files marked ``not_json`` or ``bad_name`` are not opened. The rest are ``gone`` (deleted since
    the listing), ``denied``, ``not_utf8``, ``empty``, ``malformed``, ``no_records`` or ``usable``.
    Only usable files have ``records``, a ``first_hour`` and a ``last_hour``.
    """
    listing = parse_path_coordinates(list_archive_files(spark, root, prefix, suffix=""))
    file_cols = ("object_name", f"{_FOLDER_EXPR} AS folder", "size_bytes", *LOCATION)
    skipped_files = listing.where(f"NOT ({HAS_LOCATION})").selectExpr(
        *file_cols,
        "if(endswith(object_name, '.json'), 'bad_name', 'not_json') AS state",
    )
    parsed_files = (
        parse_responses(read_listed_files(listing.where(HAS_LOCATION), root))
        .selectExpr("*", f"{evaluate_once(_TIMESTAMPS_EXPR)} AS times")
        .selectExpr(
            *file_cols,
            """CASE WHEN flaw IS NOT NULL THEN flaw WHEN body = '' THEN 'empty'
                WHEN hours IS NULL THEN 'malformed' WHEN size(times) = 0 THEN 'no_records'
                ELSE 'usable' END AS state""",
            "bigint(array_size(times)) AS records",
            "array_min(times) AS first_hour",
            "array_max(times) AS last_hour",
        )
    )
    return stash(
        parsed_files.unionByName(skipped_files, allowMissingColumns=True).fillna(
            {"records": 0}
        )
    )


def summarize_by_folder(inventory: DataFrame) -> DataFrame:
    """Aggregate an inventory by ``folder``. Each file counts in exactly one ``..._files`` column.

    ``respellings`` counts files that duplicate a location in their folder with different coordinate
    formatting, such as a trailing zero, and therefore did not overwrite its earlier response.
    """
    return inventory.groupBy("folder").agg(
        *exprs(
            "count(*) AS files",
            "sum(size_bytes) AS size_bytes",
            "count_if(state = 'usable') AS usable_files",
            "count_if(state = 'no_records') AS recordless_files",
            "count_if(state = 'empty') AS empty_files",
            "count_if(state IN ('malformed', 'not_utf8')) AS malformed_files",
            f"count_if(state IN {PASSING_FLAWS}) AS unreadable_files",
            "count_if(state = 'bad_name') AS misnamed_files",
            "count_if(state = 'not_json') AS foreign_files",
            "count(DISTINCT latitude, longitude) AS locations",
            f"count_if({HAS_LOCATION}) - count(DISTINCT latitude, longitude) AS respellings",
            "sum(records) AS records",
            "min(first_hour) AS first_hour",
            "max(last_hour) AS last_hour",
        )
    )


def build_recovery_requests(inventory: DataFrame) -> DataFrame:
    """Build a request for each location and period whose files are all in ``DAMAGED_STATES``.

    The period starts at the timestamp in an ancestor folder's name and lasts a week or until the
    end of the month. One undamaged file makes a request unnecessary, even in a subfolder or with
    different coordinate formatting. Temporarily unreadable files do not count as damaged.
    """
    time_parts = ", ".join(
        f"regexp_extract(folder, {_PERIOD_FOLDER_PATTERN}, {i})" for i in (1, 2, 3)
    )
    start_date = utc_date("period_start")
    end_date = (
        f"least(date_add({start_date}, {PERIOD_DAYS - 1}), last_day({start_date}))"
    )
    return (
        inventory.where(HAS_LOCATION)
        .selectExpr("*", f"concat_ws(':', {time_parts}) AS start")
        .groupBy(*LOCATION, *exprs(f"{parse_timestamp('start')} AS period_start"))
        .agg(
            *exprs(
                "count(*) AS files",
                f"count_if(state IN {DAMAGED_STATES}) AS damaged_files",
            )
        )
        .where("period_start IS NOT NULL AND damaged_files = files")
        .selectExpr(
            *LOCATION,
            "period_start",
            f"{day_end(end_date)} AS period_end",
            f"{PAGE_HOURS} AS page_size",
            "damaged_files",
        )
    )


@tidy_scratch()
def refetch_lost(
    workspace: Workspace,
    root: str,
    service: HistoryService,
    as_of: datetime,
    prefix: str = ARCHIVE_PREFIX,
) -> IngestReport:
    """Refetch the damaged responses under ``root`` into the workspace, merge them and republish.

    The directory is not modified; ``mirror_archive`` can write the new responses to it afterwards.
    Responses already archived in the workspace are skipped, so a rerun uses no quota for them. If
    the archived copy is also malformed, it is in the workspace's backlog for ``retry_backlog``.
    """
    join_keys = ["period_start", *LOCATION]
    recovery_requests = build_recovery_requests(
        inventory_files(workspace.spark, root, prefix)
    )
    requests = recovery_requests.join(
        workspace.archive().read().select(*join_keys), join_keys, "left_anti"
    )
    return ingest_requests(
        workspace, requests, service, as_of, BACKFILL_RETRIES, "recover"
    )
