"""The command line: one subcommand for each job, and one that runs any ready-made query."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airlattice import schemas
from airlattice.functions.clock import PERIOD_DAYS
from airlattice.functions.scoring import DEFAULT_TOP_PERCENT
from airlattice.jobs import (
    ingest,
    inventory,
    load,
    mirror,
    point_list,
    publish,
    replay,
    withdraw,
)
from airlattice.jobs.workspace import Workspace
from airlattice.operators.coverage import diff_location_lists
from airlattice.operators.map_views import (
    GEO_LINK_TEMPLATE,
    map_markers,
    find_stale_entries,
)
from airlattice.operators.responses import ARCHIVE_PREFIX
from airlattice.operators.stats import build_map_stats
from airlattice.queries.catalog import all_queries
from airlattice.runtime import session_builder, apply_session_defaults
from airlattice.sources.archive_files import write_archive_files
from airlattice.sources.buckets import split_oversized_months
from airlattice.sources.history import HistoryService, RecordedService
from airlattice.sources.live_history import HttpTransport, LiveService
from airlattice.sources.point_lists import (
    read_point_list,
    read_upload_folder,
    scan_upload_folder,
)
from airlattice.sources.shards import (
    KEPT_PUBLICATIONS,
    find_corrupt_shards,
    join_shards,
    list_shard_versions,
)
from airlattice.sources.snapshot import read_snapshot
from airlattice.sources.table import ConcurrentWriteError
from airlattice.streaming.alerts import PoorAirAlerts
from airlattice.streaming.readings import (
    ArchiveFileIngest,
    ArchiveIngest,
    FirstArrivals,
    JobArchiveIngest,
    LatestReadings,
)
from airlattice.streaming.summaries import MonthlyStats, PeriodProgress, ServiceHealth

# The address usually holds a key, so it is taken from the environment and not from an argument.
SERVICE_URL_VARIABLE = "AIRLATTICE_SERVICE_URL"

# Each streaming job, and the schema of its input.
STREAMING_JOBS = {
    "archive": (ArchiveIngest, schemas.RAW_ARCHIVE),
    "merge": (FirstArrivals, schemas.STAGED_RECORDS),
    "stats": (MonthlyStats, schemas.STAGED_RECORDS),
    "progress": (PeriodProgress, schemas.STAGED_RECORDS),
    "alerts": (PoorAirAlerts, schemas.STAGED_RECORDS),
    "latest": (LatestReadings, schemas.STAGED_RECORDS),
    "health": (ServiceHealth, schemas.SERVICE_REPLIES),
}

Args = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that ``argv`` names."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airlattice").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        FileExistsError,
        FileNotFoundError,
        ValueError,
        ConcurrentWriteError,
    ) as error:
        raise SystemExit(f"airlattice: {error}") from error


def _weekly(args: Args) -> None:
    """Fetch this week's quarter of the points, merge and republish."""
    run = (args.as_of, args.month_offset, args.days)
    print(
        ingest.weekly_ingest(_workspace(args), args.points, _create_service(args), *run)
    )


def _backfill(args: Args) -> None:
    """Fetch what a month still lacks, merge and republish."""
    job = ingest.resume_backfill if args.resume else ingest.backfill_month
    print(
        job(
            _workspace(args), args.points, _create_service(args), args.month, args.as_of
        )
    )


def _replay(args: Args) -> None:
    """Reload readings from archived responses and republish."""
    workspace = _workspace(args)
    if args.files:
        print(replay.replay_files(workspace, args.files, args.as_of, args.prefix))
    else:
        objects = workspace.archive().objects(args.prefix)
        print(replay.replay_archive(workspace, objects, args.as_of, args.prefix))


def _export(args: Args) -> None:
    """Write the archive into a new folder, as one JSON file per response."""
    print(write_archive_files(_workspace(args).archive().objects(args.prefix), args.to))


def _mirror(args: Args) -> None:
    """Bring a folder with one JSON file per response up to date with the archive."""
    objects = _workspace(args).archive().objects(args.prefix)
    if args.check:
        files = mirror.compare_with_files(objects, args.to, args.prefix)
        _write_or_show(files.where("state <> 'current'"), args)
    else:
        print(mirror.mirror_archive(objects, args.to, args.prefix))


def _inventory(args: Args) -> None:
    """Take stock of a folder with one JSON file per response."""
    files = inventory.inventory_files(_get_spark(), args.files, args.prefix)
    _write_or_show(
        (
            files.where("state <> 'usable'")
            if args.flawed
            else inventory.summarize_by_folder(files)
        ),
        args,
    )


def _recover(args: Args) -> None:
    """Fetch the responses again whose files are all damaged, merge and republish."""
    workspace = _workspace(args)
    service = _create_service(args)
    print(
        inventory.refetch_lost(workspace, args.files, service, args.as_of, args.prefix)
    )


def _refresh(args: Args) -> None:
    """Recompute the statistics and republish."""
    publish.refresh_snapshot(_workspace(args), args.as_of)


def _adopt(args: Args) -> None:
    """Start an empty workspace from a Parquet export of readings."""
    table = _workspace(args).readings()
    if not table.is_empty:
        raise SystemExit(f"{table.root} already holds readings")
    load.import_readings(_read_parquet(args.readings, schemas.READINGS), table)


def _load(args: Args) -> None:
    """Clean flattened records and merge them."""
    records = _read_parquet(args.records, schemas.STAGED_RECORDS)
    table = _workspace(args).readings()
    if args.repair:
        load.repair_readings(records, table).groupBy("change_kind").count().show()
    elif args.by_run:
        load.load_runs(records, table, journalled=True).show()
    else:
        print(load.load_records(records, table))


def _withdraw(args: Args) -> None:
    """Take back one run that was loaded with --by-run, and republish."""
    print(withdraw.withdraw_run(_workspace(args), args.run_id, args.as_of))


def _split(args: Args) -> None:
    """Split the location buckets of every month that has outgrown them."""
    print(
        split_oversized_months(
            _workspace(args).readings(), bucket_bytes=args.bucket_bytes
        )
    )


def _compact(args: Args) -> None:
    """Rewrite the readings with rounded coordinates and one row per key."""
    workspace = _workspace(args)
    table = workspace.readings()
    load.compact_readings(table.read(), table)
    if args.archive:
        workspace.archive().compact()


def _refetch(args: Args) -> None:
    """Fetch and archive a month for every point again, without merging."""
    workspace = _workspace(args)
    locations = read_point_list(workspace.spark, args.points)
    responses = ingest.fetch_month(
        workspace, locations, _create_service(args), args.month
    )
    responses.groupBy("outcome").count().show()


def _stream(args: Args) -> None:
    """Run a streaming job on the Parquet files that land in a folder, or on the archive."""
    workspace = _workspace(args)
    spark = workspace.spark
    root = workspace.path(f"streams/{args.job}")
    job_class, schema = STREAMING_JOBS[args.job]
    if not args.inbox and job_class is not ArchiveIngest:
        raise SystemExit(f"the job '{args.job}' needs --inbox")
    if args.files:
        job = ArchiveFileIngest(
            workspace, workspace.path("streams/archive_files"), args.files
        )
    elif not args.inbox:
        job = JobArchiveIngest(workspace, workspace.path("streams/own_archive"))
    elif job_class is ArchiveIngest:
        job = ArchiveIngest(spark, root, workspace.readings().root)
    elif job_class is LatestReadings:
        if not args.points:
            raise SystemExit("the job 'latest' needs --points")
        job = LatestReadings(spark, root, read_point_list(spark, args.points))
    else:
        job = job_class(spark, root)
    if args.inbox:
        arrivals = spark.readStream.schema(schema).parquet(args.inbox)
    else:
        arrivals = job.sweeps() if args.files else workspace.archive().saves()
    if args.every:
        job.start(arrivals, processingTime=args.every).awaitTermination()
    else:
        job.drain(arrivals)
    if args.end:
        job.finish()
    print(f"caught up; {job.waiting_rows()} records wait for later input or --end")


def _backlog(args: Args) -> None:
    """List the requests that have only ever failed or brought a malformed body."""
    _write_or_show(_workspace(args).backlog(), args)


def _retry(args: Args) -> None:
    """Fetch the backlog again, merge and republish."""
    print(ingest.retry_backlog(_workspace(args), _create_service(args), args.as_of))


def _edition(args: Args) -> None:
    """Build the next edition of the point list from a folder of uploaded CSV files."""
    uploads = read_upload_folder(_get_spark(), args.folder)
    listed = read_point_list(_get_spark(), args.points)
    print(point_list.publish_point_list(_workspace(args), uploads, listed, args.to))


def _layers(args: Args) -> None:
    """Write ready-to-draw marker layers from the published map."""
    publish.publish_marker_layers(_workspace(args), args.timeframe, args.link)


def _uploads(args: Args) -> None:
    """Compare a folder of uploaded CSV files with the point list in use."""
    listed = read_point_list(_get_spark(), args.points)
    _write_or_show(
        diff_location_lists(listed, scan_upload_folder(_get_spark(), args.folder)), args
    )


def _top(args: Args) -> None:
    """Show the best locations of the published map."""
    if args.publication is None:
        locations = publish.read_published_locations(_workspace(args))
    else:
        locations = publish.read_locations_at_publication(
            _workspace(args), args.publication
        )
    _write_or_show(
        map_markers(locations, args.percent, args.timeframe).orderBy("location_rank"),
        args,
    )


def _join(args: Args) -> None:
    """Check the published shards against their digests, and join them into the single document."""
    workspace = _workspace(args)
    if damaged := find_corrupt_shards(workspace.spark, workspace.shards_folder).first():
        raise SystemExit(f"the shard {damaged.geohash} does not match its digest")
    join_shards(workspace.spark, workspace.shards_folder, workspace.snapshot_path)


def _expired(args: Args) -> None:
    """List the shard files that none of the latest publications names. Nothing is removed."""
    workspace = _workspace(args)
    versions = list_shard_versions(workspace.spark, workspace.shards_folder, args.keep)
    _write_or_show(
        versions.where("is_expired").selectExpr(
            "explode(files) AS file", "since", "until"
        ),
        args,
    )


def _stale(args: Args) -> None:
    """List the entries in which a published map differs from the readings."""
    workspace = _workspace(args)
    if args.document:
        shown = read_snapshot(workspace.spark, args.document).locations
    else:
        shown = publish.read_published_locations(workspace)
    _write_or_show(
        find_stale_entries(shown, build_map_stats(workspace.readings().read())), args
    )


def _query(args: Args) -> None:
    """Run a ready-made query on a dataset."""
    _write_or_show(all_queries()[args.name](_get_spark(), args.data_dir), args)


def _queries(args: Args) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _get_spark() -> SparkSession:
    return apply_session_defaults(
        SparkSession.getActiveSession() or session_builder().getOrCreate()
    )


def _workspace(args: Args) -> Workspace:
    return Workspace(_get_spark(), args.workspace, args.map_form or "document")


def _read_parquet(path: str, schema: str) -> DataFrame:
    return _get_spark().read.schema(schema).parquet(path)


def _create_service(args: Args) -> HistoryService:
    if args.recorded:
        return RecordedService(_read_parquet(args.recorded, schemas.SERVICE_REPLIES))
    if SERVICE_URL_VARIABLE not in os.environ:
        raise SystemExit(f"set {SERVICE_URL_VARIABLE}, or pass --recorded")
    return LiveService(HttpTransport(os.environ[SERVICE_URL_VARIABLE]), args.workers)


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("workspace", help="folder of the tables and the published map")
    stored.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    forms = stored.add_mutually_exclusive_group()
    form = partial(forms.add_argument, action="store_const", dest="map_form")
    form("--lines", const="lines", help="publish one JSON line per location")
    form(
        "--shards",
        const="shards",
        help="publish one shard per area, and only those that changed",
    )

    calling = argparse.ArgumentParser(add_help=False)
    calling.add_argument(
        "--recorded", help="Parquet replies to use instead of the service"
    )
    calling.add_argument("--workers", type=int, default=LiveService.workers)

    fetching = argparse.ArgumentParser(add_help=False, parents=[calling])
    fetching.add_argument(
        "--points", required=True, help="CSV file or folder of the point list"
    )

    emitting = argparse.ArgumentParser(add_help=False)
    emitting.add_argument(
        "--output", help="new Parquet folder for all rows; else show the first"
    )

    parser = argparse.ArgumentParser(prog="airlattice")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    options = command(_weekly, stored, fetching)
    options.add_argument("--month-offset", type=int, default=0, help="months back")
    options.add_argument(
        "--days", type=int, default=PERIOD_DAYS, help="closing days to fetch"
    )

    options = command(_backfill, stored, fetching)
    options.add_argument("--month", required=True, metavar="YYYY-MM")
    options.add_argument(
        "--resume", action="store_true", help="replay the month's archive first"
    )

    options = command(_replay, stored)
    options.add_argument(
        "--prefix", default=ARCHIVE_PREFIX, help="start of the object names"
    )
    options.add_argument(
        "--files", help="root of an archive with one JSON file per response"
    )

    options = command(_export, stored)
    options.add_argument(
        "--prefix", default=ARCHIVE_PREFIX, help="start of the object names"
    )
    options.add_argument("--to", required=True, help="new folder for the files")

    options = command(_mirror, stored, emitting)
    options.add_argument(
        "--prefix", default=ARCHIVE_PREFIX, help="start of the object names"
    )
    options.add_argument("--to", required=True, help="folder of the files")
    options.add_argument(
        "--check", action="store_true", help="only list the files that differ"
    )

    options = command(_inventory, emitting)
    options.add_argument("files", help="folder of the files")
    options.add_argument(
        "--prefix", default=ARCHIVE_PREFIX, help="start of the object names"
    )
    options.add_argument(
        "--flawed", action="store_true", help="list each file that gives nothing"
    )

    options = command(_recover, stored, calling)
    options.add_argument("--files", required=True, help="folder of the files")
    options.add_argument(
        "--prefix", default=ARCHIVE_PREFIX, help="start of the object names"
    )

    command(_refresh, stored)
    command(_join, stored)
    command(_expired, stored, emitting).add_argument(
        "--keep", type=int, default=KEPT_PUBLICATIONS
    )
    command(_stale, stored, emitting).add_argument(
        "--document", help="else the workspace's map"
    )
    command(_adopt, stored).add_argument(
        "--readings", required=True, help="Parquet to copy"
    )

    options = command(_load, stored)
    options.add_argument(
        "--records", required=True, help="Parquet of flattened records"
    )
    manner = options.add_mutually_exclusive_group()
    manner.add_argument(
        "--repair", action="store_true", help="let values replace stored nulls"
    )
    manner.add_argument(
        "--by-run", action="store_true", help="in order; each can be withdrawn"
    )

    command(_withdraw, stored).add_argument("--run-id", type=int, required=True)
    command(_split, stored).add_argument(
        "--bucket-bytes", type=int, help="else the setting's"
    )
    command(_compact, stored).add_argument(
        "--archive", action="store_true", help="the archive too"
    )
    command(_refetch, stored, fetching).add_argument(
        "--month", required=True, metavar="YYYY-MM"
    )

    options = command(_stream, stored)
    options.add_argument("--job", required=True, choices=STREAMING_JOBS)
    source = options.add_mutually_exclusive_group()
    source.add_argument(
        "--inbox", help="folder in which the input lands; 'archive' needs none"
    )
    source.add_argument(
        "--files", help="for 'archive': a folder with one JSON file per response"
    )
    pace = options.add_mutually_exclusive_group()
    pace.add_argument(
        "--every", help="keep running, like '5 minutes'; else catch up and stop"
    )
    pace.add_argument(
        "--end", action="store_true", help="input has ended: merge what waits"
    )
    options.add_argument("--points", help="the point list, for the job 'latest'")

    command(_backlog, stored, emitting)
    command(_retry, stored, calling)

    options = command(_edition, stored)
    options.add_argument("folder", help="folder of CSV files")
    options.add_argument(
        "--points", required=True, help="CSV file or folder of the list in use"
    )
    options.add_argument("--to", required=True, help="new folder for the next list")

    options = command(_layers, stored)
    options.add_argument("--timeframe", help="one label; else all")
    options.add_argument(
        "--link", default=GEO_LINK_TEMPLATE, help="template of the popup's map link"
    )

    options = command(_uploads, emitting)
    options.add_argument("folder", help="folder of CSV files")
    options.add_argument(
        "--points", required=True, help="CSV file or folder of the point list"
    )

    options = command(_top, stored, emitting)
    options.add_argument("--timeframe", default=schemas.ALL_TIME)
    options.add_argument("--percent", type=int, default=DEFAULT_TOP_PERCENT)
    options.add_argument("--publication", type=int, help="an earlier one of the shards")

    options = command(_query, emitting)
    options.add_argument("name", choices=all_queries(), metavar="name")
    options.add_argument("data_dir", help="folder of the input tables")

    command(_queries)
    return parser
