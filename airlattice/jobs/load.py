"""Load records into the readings table: validation, merging, repair and compaction."""

import logging
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from airlattice.functions import exprs
from airlattice.operators.merge import (
    filter_new_keys,
    clustered,
    compacted,
    find_upserts,
    find_new_readings,
    deduplicate_by_key,
)
from airlattice.operators.records import (
    HAS_KEY,
    TIME_SPAN,
    clean_records,
    coerce_reading_types,
    drop_null_keys,
    record_problems,
    filter_to_time_spans,
)
from airlattice.runtime import (
    READINGS_PER_TASK,
    cached,
    limit_rows_per_task,
    materialize,
    observe_metrics,
    stash_observed,
    tidy_scratch,
)
from airlattice.schemas import READING_KEY, READING_VALUES, STAGED_RECORDS
from airlattice.sources.buckets import split_oversized_months
from airlattice.sources.journal import RunJournal
from airlattice.sources.readings import ReadingsTable
from airlattice.sources.table import Layout, ParquetTable

log = logging.getLogger(__name__)

# Dropped records go to the "quarantine" partition; records loaded with a null value go to "nulled".
RECORD_PROBLEMS = Layout(
    f"{STAGED_RECORDS}, reason string, is_dropped boolean",
    "fate",
    "if(is_dropped, 'quarantine', 'nulled')",
)


@dataclass(frozen=True)
class MergeReport:
    """Result of one merge. ``inserted`` holds the new rows, read back from the table."""

    parsed_rows: int
    cleaned_rows: int
    inserted_rows: int
    inserted: DataFrame = field(repr=False)
    inserted_by_origin: Counter = field(default_factory=Counter, repr=False)


class StagedBatch(NamedTuple):
    """Staged ``rows``, their metrics (``seen``), and the ``stored`` rows they may conflict with."""

    rows: DataFrame
    seen: Row
    stored: DataFrame

    def receipts(self) -> DataFrame:
        """Return the source response metadata for rows produced by ``flatten_with_receipts``."""
        return self.rows.where("receipt IS NOT NULL").select("receipt.*")


def append_readings(rows: DataFrame, table: ReadingsTable) -> DataFrame:
    """Append rows, then split the buckets of any month that has become oversized."""
    previous_version = table.manifest.version
    written = table.append(rows)
    split_oversized_months(table, since=previous_version)
    return written


@tidy_scratch()
def import_readings(rows: DataFrame, table: ReadingsTable) -> DataFrame:
    """Run ``append_readings`` on rows read from files whose row groups may be arbitrarily large."""
    return append_readings(limit_rows_per_task(rows, READINGS_PER_TASK), table)


def stage_batch(rows: DataFrame, table: ReadingsTable, *aggregates: str) -> StagedBatch:
    """Stage typed rows in one pass, observing their partitions, time span and any ``aggregates``."""
    is_record = "receipt IS NULL" if "receipt" in rows.columns else "true"
    staged, metrics = stash_observed(
        rows.selectExpr(
            "*", f"if({HAS_KEY}, {table.partition_of_row}, NULL) AS _partition"
        ),
        f"count_if({is_record}) AS parsed",
        "count(_partition) AS cleaned",
        "collect_set(_partition) AS partitions",
        *TIME_SPAN,
        *aggregates,
        task_rows=READINGS_PER_TASK,
    )
    stored = filter_to_time_spans(table.read(set(metrics.partitions)), [metrics])
    return StagedBatch(staged.drop("_partition"), metrics, stored)


def merge_batch(
    batch: StagedBatch, table: ReadingsTable, origin: str | None = None
) -> MergeReport:
    """Insert one row per staged key that is not yet in the table. Existing rows are never updated.

    Only the batch's partitions and time span are read. Rows with a null key are dropped. If
    ``origin`` is given, inserts are also counted by each key's minimum value of that column.
    """
    rows = drop_null_keys(batch.rows)
    metrics = batch.seen
    if not metrics.cleaned:
        return MergeReport(metrics.parsed, 0, 0, table.read(partitions=()))
    new_rows, observation = observe_metrics(
        clustered(find_new_readings(rows, batch.stored)), "count(*) AS rows"
    )
    inserted = append_readings(new_rows, table)
    counts_by_origin = Counter()
    if origin:
        origins = rows.groupBy(*READING_KEY).agg(*exprs(f"min({origin}) AS origin"))
        inserted_origins = origins.join(inserted, list(READING_KEY), "left_semi")
        counts_by_origin.update(
            dict(inserted_origins.groupBy("origin").count().collect())
        )
    report = MergeReport(
        metrics.parsed,
        metrics.cleaned,
        observation.get["rows"],
        inserted,
        counts_by_origin,
    )
    log.info("merged into %s: %s", table.root, report)
    return report


@tidy_scratch()
def merge_new_readings(
    batch: DataFrame, table: ReadingsTable, origin: str | None = None
) -> MergeReport:
    """Stage typed rows and merge them."""
    return merge_batch(stage_batch(batch, table), table, origin)


def load_records(
    records: DataFrame, table: ReadingsTable, origin: str | None = None
) -> MergeReport:
    """Cast and clean flattened records, then merge them."""
    return merge_new_readings(coerce_reading_types(records), table, origin)


def load_runs(
    records: DataFrame, table: ReadingsTable, journalled: bool = False
) -> DataFrame:
    """Load several runs as if sequentially in ``run_id`` order, and return per-run statistics.

    Each key is inserted by the earliest run that contains it, so a single merge gives the same
    table as one merge per run, at a cost independent of the number of runs. If the sum of a run's
    inserted values would overflow a 64-bit integer, the load fails and inserts nothing.

    A ``journalled`` run can be withdrawn later. Withdrawn runs are skipped.
    """
    rows_before = table.read().count()
    journal = RunJournal(table)
    typed = coerce_reading_types(journal.without_withdrawn(records))
    staged, _, stored = stage_batch(
        deduplicate_by_key(typed, ["run_id", *READING_KEY]), table
    )
    earliest_expr = f"min(struct(run_id, {', '.join(READING_VALUES)})) AS earliest"
    earliest_per_key = (
        drop_null_keys(staged).groupBy(*READING_KEY).agg(*exprs(earliest_expr))
    )
    input_stats = staged.groupBy("run_id").agg(
        *exprs(
            "sum(source_rows) AS parsed_rows",
            f"sum(if({HAS_KEY}, source_rows, 0)) AS cleaned_rows",
            f"count_if({HAS_KEY}) AS distinct_keys",
        )
    )
    sum_expr = """coalesce(try_cast(sum(CAST(coalesce(aqi, 0) AS decimal(28, 0))) AS bigint),
        raise_error(concat('the values of run ', run_id, ' overflow their sum')))"""
    with cached(
        filter_new_keys(earliest_per_key.select(*READING_KEY, "earliest.*"), stored)
    ) as new_rows:
        insert_stats = new_rows.groupBy("run_id").agg(
            *exprs("count(*) AS added", f"{sum_expr} AS total")
        )
        run_stats = materialize(input_stats.join(insert_stats, "run_id", "left"))
        if journalled:
            journal.note(drop_null_keys(staged), stored)
        append_readings(clustered(new_rows), table)
    # The unpartitioned window only processes one row per run.
    return run_stats.selectExpr(
        "* EXCEPT (added, total)",
        "coalesce(added, 0) AS inserted_rows",
        "coalesce(total, 0) AS inserted_aqi_sum",
        f"{rows_before} + sum(coalesce(added, 0)) OVER (ORDER BY run_id) AS table_rows",
    )


def repair_readings(records: DataFrame, table: ReadingsTable) -> DataFrame:
    """Upsert refetched records: insert new keys and update keys whose stored values are all null.

    Only buckets with a repair are rewritten. Returns the changed keys with their stored values.
    """
    candidates, _, stored = stage_batch(
        deduplicate_by_key(clean_records(records)), table
    )
    changes = materialize(clustered(find_upserts(candidates, stored)))
    written = table.upsert(changes, READING_KEY, may_replace="change_kind = 'repair'")
    return written.join(changes.drop(*READING_VALUES), list(READING_KEY))


def compact_readings(readings: DataFrame, target: ParquetTable) -> DataFrame:
    """Overwrite ``target`` with the readings, rounding coordinates and deduplicating by key.

    The readings may come from ``target`` itself: its old files remain active until the commit.
    Each new file holds a contiguous range of locations within one month and bucket.
    """
    range_cols = exprs(target.partition_of_row, *READING_KEY)
    return target.overwrite(compacted(readings).repartitionByRange(*range_cols))


def validate_records(
    records: DataFrame, valid_table: ReadingsTable, problems_table: ParquetTable
) -> None:
    """Write the typed records that would load, and the problem records with their reasons."""
    valid_table.overwrite(clean_records(records))
    problems_table.overwrite(record_problems(records))
