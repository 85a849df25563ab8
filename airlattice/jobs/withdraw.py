"""Roll back a bad load, which the insert-only merge would otherwise keep permanently."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from airlattice.jobs.publish import update_snapshot
from airlattice.jobs.workspace import Workspace
from airlattice.operators.merge import clustered, flag_stored_matches
from airlattice.runtime import observe_metrics, stash, tidy_scratch
from airlattice.schemas import READING_KEY, READING_VALUES, READINGS
from airlattice.sources.journal import RunJournal
from airlattice.sources.table import Layout

log = logging.getLogger(__name__)

# The keys supplied by each withdrawn run, with the values from the run that replaced it.
WITHDRAWALS = Layout(
    f"{READINGS}, run_id bigint, withdrawn_aqi bigint, new_run_id bigint",
    "run",
    "run_id",
)


@dataclass(frozen=True)
class RollbackReport:
    """Row counts for this call. ``keys`` holds the run's ``WITHDRAWALS``, even from earlier calls."""

    rows_removed: int
    rows_replaced: int
    keys: DataFrame = field(repr=False)


@tidy_scratch()
def withdraw_run(workspace: Workspace, run_id: int, as_of: datetime) -> RollbackReport:
    """Roll back a journalled run as if it had never been loaded, and republish.

    Each of its rows is replaced by the row from the next journalled run with that key, or deleted
    if there is none. Rows since changed by a repair or compaction no longer belong to the run and
    are kept. Only the affected buckets are rewritten, in one atomic commit, so an interrupted job
    is safe to rerun. Later loads skip the run's records.
    """
    readings = workspace.readings()
    history = workspace.table("withdrawals", WITHDRAWALS)
    journal = RunJournal(readings)
    counts = {"removed": 0, "replaced": 0}
    if journal.knows(run_id):
        run_keys = stash(journal.keys_held_by(run_id))
        affected_partitions = readings.partitions_of(run_keys)
        stored = readings.read(affected_partitions)
        changes, observation = observe_metrics(
            _find_rows_to_roll_back(run_keys, stored),
            "count_if(new_run_id IS NULL) AS removed",
            "count(new_run_id) AS replaced",
        )
        changes = history.replace_partitions(changes, {str(run_id)})
        counts = observation.get
        unchanged = (
            _flag_matching_keys(stored, changes).where("NOT is_among").drop("is_among")
        )
        replacements = changes.where("new_run_id IS NOT NULL").select(*stored.columns)
        rows = unchanged.union(clustered(replacements))
        readings.replace_partitions(
            rows, affected_partitions, journal.withdrawal_mark(run_id)
        )
    update_snapshot(workspace, as_of)
    report = RollbackReport(
        counts["removed"], counts["replaced"], history.read({str(run_id)})
    )
    log.info("withdrew run %d: %s", run_id, report)
    return report


def _flag_matching_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Add an ``is_among`` flag indicating whether each stored row's key appears in ``keys``."""
    return flag_stored_matches(stored, keys, {"is_among": "true"}, counted=True)


def _find_rows_to_roll_back(run_keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``WITHDRAWALS`` rows for the keys whose stored values still match the run's values."""

    def values_struct(prefix: str) -> str:
        return f"struct({', '.join(f'{prefix}{name} AS {name}' for name in READING_VALUES)}) AS row"

    matched = _flag_matching_keys(stored, run_keys).where("is_among")
    # Force a sort-merge join: millions of readings compress so well that Spark would broadcast them.
    stored_values = matched.selectExpr(*READING_KEY, values_struct("")).hint("merge")
    return (
        run_keys.selectExpr("*", values_struct("held."))
        .join(stored_values, [*READING_KEY, "row"], "left_semi")
        .selectExpr(
            *READING_KEY,
            *(f"heir.{name}" for name in READING_VALUES),
            "held.run_id",
            "held.aqi AS withdrawn_aqi",
            "heir.run_id AS new_run_id",
        )
    )
