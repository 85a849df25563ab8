"""Shared root folder, checkpointing and query startup for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airlattice.runtime import tidy_scratch
from airlattice.sources.table import Layout, ParquetTable


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``root``.

    Spark can replay the last micro-batch after a restart, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as ``processingTime="5 minutes"``."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(tidy_scratch()(self.apply))
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the checkpoint, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Flush any rows buffered while awaiting more input. Most jobs buffer nothing."""

    def waiting_rows(self) -> int:
        """Return the number of buffered rows that ``finish`` would flush."""
        return 0

    def _table(self, name: str, layout: Layout) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}", layout)


def batch_progress(batch_id: int) -> dict[str, int]:
    """Return the progress marker to commit with a batch, which ``is_batch_committed`` checks."""
    return {"batch": batch_id}


def is_batch_committed(table: ParquetTable, batch_id: int) -> bool:
    """Return whether the batch was already committed to the table, such as before a restart."""
    return table.manifest.progress.get("batch", -1) >= batch_id
