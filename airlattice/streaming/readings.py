"""Streaming jobs that maintain readings tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs, sql_string_literal
from airlattice.jobs.load import merge_batch, merge_new_readings
from airlattice.jobs.replay import stage_objects
from airlattice.jobs.workspace import Workspace
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.merge import (
    clustered,
    first_arrivals,
    flag_stored_matches,
    precedence_key,
)
from airlattice.operators.records import (
    TIME_SPAN,
    clean_records,
    union_record_batches,
    filter_to_time_spans,
)
from airlattice.operators.responses import (
    ARCHIVE_PREFIX,
    flatten_responses,
    inspect_objects,
    keep_preferred_indexes,
    filter_rejected_objects,
)
from airlattice.plans.requests import distinct_points
from airlattice.runtime import stash_observed
from airlattice.schemas import LOCATION, READING_KEY, READING_VALUES, READINGS
from airlattice.sources.archive import QUARANTINED_OBJECTS
from airlattice.sources.archive_files import (
    PASSING_FLAWS,
    read_listed_files,
    poll_archive_files,
)
from airlattice.sources.buckets import split_oversized_months
from airlattice.sources.listing import LISTING_SCHEMA, list_files_recursive
from airlattice.sources.readings import ReadingsTable, readings_layout
from airlattice.sources.table import Layout
from airlattice.sources.task_files import resolve_task_uri
from airlattice.streaming.base import StreamJob, batch_progress, is_batch_committed

log = logging.getLogger(__name__)

# Sentinel timestamp earlier than any object's updated_at, in epoch microseconds.
_DAWN = -(2**62)
_FILES_READ = Layout(f"{LISTING_SCHEMA}, verdict string")


class ArchiveIngest(StreamJob):
    """Merge archived objects into a readings table as they arrive, in ``updated_at`` order.

    For each key, the earliest object takes precedence, with ties broken by the greatest value.
    Inserts are final, so records with the latest ``updated_at`` are buffered until a later object
    or ``finish`` rules out further ties. The result is therefore independent of batch boundaries
    and restarts: the buffer is persisted, and stopping the query does not flush it.

    Each buffered record is written once and read once. The ``updated_at`` high-water mark is
    committed with the buffer, which is append-only until a batch advances that mark.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        readings_root: str,
        prefix: str = ARCHIVE_PREFIX,
    ):
        super().__init__(spark, root)
        self.prefix = prefix
        self.readings_root = readings_root
        self.quarantine = self._table("quarantine", QUARANTINED_OBJECTS)
        self._waiting = self._table(
            "waiting", Layout(f"{READINGS}, updated_at timestamp")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._waiting, batch_id):
            return
        # Objects under other prefixes only contribute timestamps, so their bodies are not parsed.
        body_expr = f"if(startswith(object_name, {sql_string_literal(self.prefix)}), body, NULL) AS body"
        objects_df = batch.selectExpr("object_name", body_expr, "updated_at")
        inspected_df, metrics = stash_observed(
            keep_preferred_indexes(inspect_objects(objects_df, self.prefix)),
            "count_if(verdict <> 'outside_prefix') AS skipped",
            f"nvl(unix_micros(min(updated_at)), {-_DAWN}L) AS oldest",
            f"nvl(unix_micros(max(updated_at)), {_DAWN}L) AS newest",
        )
        if metrics.skipped and not is_batch_committed(self.quarantine, batch_id):
            self.quarantine.append(
                filter_rejected_objects(inspected_df), batch_progress(batch_id)
            )
        progress = self._waiting.manifest.progress
        previous_high_water_mark = progress.get("newest", _DAWN)
        high_water_mark = max(previous_high_water_mark, metrics.newest)
        should_flush = high_water_mark > previous_high_water_mark
        incoming_df = clean_records(
            flatten_responses(inspected_df.where("verdict IS NULL"))
        )
        buffered_df = self._waiting.read(None if should_flush else ())
        records = union_record_batches(
            buffered_df, incoming_df.select(*buffered_df.columns)
        )
        if should_flush or metrics.oldest < high_water_mark:
            self._merge(records.where(f"unix_micros(updated_at) < {high_water_mark}"))
        pending_df = records.where(f"unix_micros(updated_at) >= {high_water_mark}")
        pending_count = pending_df.count() + (
            0 if should_flush else self.waiting_rows()
        )
        write = self._waiting.overwrite if should_flush else self._waiting.append
        write(
            pending_df,
            batch_progress(batch_id)
            | {"newest": high_water_mark, "rows": pending_count},
        )
        log.info("skipped %d objects; %d records wait", metrics.skipped, pending_count)

    def waiting_rows(self) -> int:
        return self._waiting.manifest.progress.get("rows", 0)

    def finish(self) -> None:
        """Flush buffered records to the readings table. Call this after the stream has ended."""
        if not self._waiting.is_empty:
            self._merge(self._waiting.read())
            self._waiting.overwrite(self._waiting.read(partitions=()), {"rows": 0})

    def _merge(self, records: DataFrame) -> None:
        table = ReadingsTable(self.spark, self.readings_root)
        merge_new_readings(first_arrivals(records, "updated_at"), table)
        table.consolidate()


class JobArchiveIngest(ArchiveIngest):
    """``ArchiveIngest`` for the archive written by the fetch jobs, with ``saves()`` as its source.

    A response that replaces an earlier one is treated as new input, with its own response timestamp.
    """

    def __init__(self, workspace: Workspace, root: str):
        super().__init__(workspace.spark, root, workspace.readings().root)
        self._archive = workspace.archive()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(self._archive.objects_of(batch), batch_id)


class ArchiveFileIngest(StreamJob):
    """Ingest new and overwritten files from an archive with one file per response.

    The source stream is ``sweeps()``. A file is processed unless ``files_read`` lists it with the
    same size and modification time, so clock skew and write order do not matter. Each poll's files
    are merged immediately, keeping the greatest value among duplicates. Files are marked as read
    last, so an interrupted poll is simply retried. An unreadable file is quarantined once but not
    marked as read, so every poll retries it until access is granted or the file is restored.
    """

    def __init__(
        self, workspace: Workspace, root: str, folder: str, prefix: str = ARCHIVE_PREFIX
    ):
        super().__init__(workspace.spark, root)
        self._workspace = workspace
        self._folder = folder
        self._prefix = prefix
        self.files_read = self._table("files_read", _FILES_READ)
        self.quarantine = self._table("quarantine", QUARANTINED_OBJECTS)

    def sweeps(self) -> DataFrame:
        """Return a polling stream that causes the folder to be listed on every trigger."""
        return poll_archive_files(self.spark, self._prefix)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        listing_df = list_files_recursive(
            batch, resolve_task_uri(self.spark, self._folder), self._prefix
        )
        changed_df = listing_df.join(
            self.files_read.read(), listing_df.columns, "left_anti"
        )
        readings = self._workspace.readings()
        staged = stage_objects(
            read_listed_files(changed_df, self._folder), readings, self._prefix
        )
        files_df, metrics = staged.receipts(), staged.seen
        processed_df = files_df.where(
            f"(verdict = 'bad_body' AND flaw IN {PASSING_FLAWS}) IS NOT TRUE"
        )
        if metrics.skipped:
            quarantined_df = self.quarantine.read()
            join_keys = ["object_name", "updated_at"]
            new_rejects_df = filter_rejected_objects(
                files_df.join(quarantined_df, join_keys, "left_anti")
            )
            if not new_rejects_df.isEmpty():
                self.quarantine.append(new_rejects_df)
        if metrics.found and not processed_df.isEmpty():
            merge_batch(staged, readings)
            self.files_read.append(processed_df)
            for table in (readings, self.files_read):
                table.consolidate()
        log.info(
            "found %d new or changed files and skipped %d",
            metrics.found,
            metrics.skipped,
        )


class FirstArrivals(StreamJob):
    """Deduplicate flattened records into a table, keeping the earliest received record per key.

    Batches in arrival order only append. A bucket is rewritten only if a batch contains a record
    that was received before the stored record with the same key.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = self._table("readings", readings_layout("received_at timestamp"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_records(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        precedence = precedence_key("received_at")
        candidates_df, metrics = stash_observed(
            first_arrivals(batch, "received_at"),
            "count(*) AS rows",
            "coalesce(unix_micros(min(received_at)), 0) AS earliest",
            *TIME_SPAN,
        )
        affected = (
            () if self.table.is_empty else self.table.partitions_of(candidates_df)
        )
        stored_df = filter_to_time_spans(self.table.read(affected), [metrics])
        locations_df = broadcast_if_small(
            candidates_df.select(*LOCATION).distinct(), metrics.rows
        )
        stored_df = stored_df.join(locations_df, list(LOCATION), "left_semi")
        # Rows received before every row in this batch are never replaced, so only their keys matter.
        replaceable_df = stored_df.where(
            f"received_at >= timestamp_micros({metrics.earliest})"
        )
        upserts_df = (
            flag_stored_matches(candidates_df, stored_df, {"is_stored": "true"})
            .join(
                replaceable_df.selectExpr(*READING_KEY, f"{precedence} AS rival"),
                [*READING_KEY],
                "left",
            )
            .where(f"NOT is_stored OR {precedence} > rival")
        )
        self.table.upsert(clustered(upserts_df), READING_KEY, may_replace="is_stored")
        split_oversized_months(self.table, since=self.table.manifest.version - 1)
        self.table.consolidate()


class LatestReadings(StreamJob):
    """Maintain the latest reading per location. Backfills of older data do not overwrite it."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame):
        super().__init__(spark, root)
        schema = f"{READINGS}, received_at timestamp, loc_idx bigint"
        self.table = self._table("latest", Layout(schema, "band", "floor(latitude)"))
        self._points = distinct_points(locations)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_expr = (
            f"max(struct(datetime, {precedence_key('received_at')} AS row)) AS newest"
        )
        measured_df = clean_records(stream).where("aqi IS NOT NULL")
        return (
            measured_df.groupBy(*LOCATION)
            .agg(*exprs(latest_expr))
            .selectExpr(
                *LOCATION,
                "newest.datetime",
                *(f"newest.row.{name}" for name in READING_VALUES),
                "timestamp_micros(-newest.row.earliness) AS received_at",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch.join(self._points, list(LOCATION), "left"), LOCATION)
