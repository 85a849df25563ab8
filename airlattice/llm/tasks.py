"""Spark helpers for fitting models on a bounded sample and applying them to all texts."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlattice.llm.batches import text_slices

# Oversample by this factor to allow for sampling variance and duplicates.
_OVERSAMPLE_FACTOR = 3


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to small batches of whole texts. No other column leaves the JVM."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([func(chunk) for chunk in text_slices(texts)])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(text)


def bounded_sample(df: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows and ``max_chars`` characters.

    ``df`` must have each text's hash in ``draw`` and its length in ``chars``. Rows are deduplicated
    by hash, and texts longer than a tenth of ``max_chars`` are skipped.
    """
    fraction = _OVERSAMPLE_FACTOR * max_rows / max(df.count(), 1)
    return (
        df.where(
            (F.col("draw") / 2.0**64 + 0.5 <= fraction)
            & (F.col("chars") <= max_chars / 10)
        )
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("chars_so_far", F.sum("chars").over(Window.orderBy("draw")))
        .where(F.col("chars_so_far") <= max_chars)
        .drop("chars_so_far")
    )


def apply_to_sample(
    sample_df: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` in one task to a bounded sample sorted by ``draw``, even if it is empty."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield func(pa.Table.from_batches(list(batches)).sort_by("draw")[:-1])

    # Spark would start no task for an empty sample. The null padding row sorts last and is dropped.
    padding_df = sample_df.sparkSession.sql("SELECT CAST(NULL AS bigint) AS draw")
    padded_df = sample_df.unionByName(padding_df, allowMissingColumns=True)
    return padded_df.repartition(1).mapInArrow(process_partition, schema)
