"""Journal each run's candidate records for the readings table, so a bad run can be rolled back.

The readings table has no lineage column, and the merge discards records whose key already exists.
The journal preserves both: for every key that a journalled run inserted, it stores the best record
from that run and from each later one. Keys stored before journalling add no entries.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.functions import exprs
from airlattice.operators.merge import clustered, flag_stored_matches
from airlattice.schemas import READING_KEY, READING_VALUES
from airlattice.sources.readings import ReadingsTable, readings_layout
from airlattice.sources.table import ParquetTable, Progress

_LAYOUT = readings_layout("run_id bigint", "nth_load bigint")
_WITHDRAWN_PREFIX = "withdrawn run "


class RunJournal:
    """The journal stored alongside a readings table.

    A run's withdrawal is recorded in the readings table's own commit, so the two stay consistent.
    """

    def __init__(self, readings: ReadingsTable):
        self._readings = readings
        self._offers = ParquetTable(readings.spark, f"{readings.root}_journal", _LAYOUT)

    @staticmethod
    def withdrawal_mark(run_id: int) -> Progress:
        """Return the progress marker to commit with the rows that roll back a run."""
        return {f"{_WITHDRAWN_PREFIX}{run_id}": run_id}

    def without_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``run_id`` has been withdrawn."""
        markers = self._readings.manifest.progress.items()
        withdrawn_ids = [
            run_id for name, run_id in markers if name.startswith(_WITHDRAWN_PREFIX)
        ]
        return df.where(~F.col("run_id").isin(withdrawn_ids)) if withdrawn_ids else df

    def note(self, candidates: DataFrame, stored: DataFrame) -> None:
        """Journal the candidates, one per run and key, that apply now or could after a withdrawal.

        Call this before merging them into ``stored``. It is idempotent.
        """
        journalled = self._read(
            () if self._offers.is_empty else self._offers.partitions_of(candidates)
        )
        flagged = flag_stored_matches(candidates, stored, {"is_stored": "true"})
        flagged = flag_stored_matches(flagged, journalled, {"is_noted": "true"})
        new_entries = flagged.where("is_noted OR NOT is_stored").join(
            journalled, [*READING_KEY, "run_id"], "left_anti"
        )
        version = F.lit(self._offers.manifest.version)
        self._offers.append(clustered(new_entries.withColumn("nth_load", version)))

    def keys_held_by(self, run_id: int) -> DataFrame:
        """Return the keys a run supplies, with its record (``held``) and fallback (``heir``)."""
        partitions = self._offers.partitions_of(
            self._read().where(F.col("run_id") == run_id)
        )
        candidate = f"struct(nth_load, run_id, {', '.join(READING_VALUES)})"
        agg_exprs = (
            f"min({candidate}) AS held",
            f"min(if(run_id = {run_id}L, NULL, {candidate})) AS heir",
        )
        top_candidates = (
            self._read(partitions).groupBy(*READING_KEY).agg(*exprs(*agg_exprs))
        )
        return top_candidates.where(F.col("held.run_id") == run_id)

    def knows(self, run_id: int) -> bool:
        """Return whether a run has journal entries and has not been withdrawn."""
        return not self._read().where(F.col("run_id") == run_id).isEmpty()

    def _read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.without_withdrawn(self._offers.read(partitions))
