"""Parquet table of hourly readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions.clock import as_utc, utc_month
from airlattice.operators.merge import filter_new_keys
from airlattice.operators.records import filter_period
from airlattice.schemas import READING_KEY, READING_VALUES, READINGS
from airlattice.sources.table import Layout, ParquetTable, split_partition


def readings_layout(*extra_columns: str) -> Layout:
    """Return the readings layout, partitioned by month and bucket.

    Rows are clustered by location so that partial aggregation combines them before a shuffle.
    """
    schema = ", ".join((READINGS, *extra_columns))
    return Layout(schema, "month", utc_month("datetime"), READING_KEY, by_location=True)


class ReadingsTable(ParquetTable):
    """The six-column readings table. A null coordinate or timestamp fails the entire write."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, readings_layout())

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive. Other months are pruned before listing."""
        first_month, last_month = (
            as_utc(ts).date().replace(day=1).isoformat() for ts in (start, end)
        )
        months = {split_partition(partition)[0] for partition in self.partitions()}
        return filter_period(
            self.read({m for m in months if first_month <= m <= last_month}), start, end
        )

    def gained_since(self, snapshot: "ReadingsTable") -> DataFrame:
        """Return the rows whose keys are absent from an earlier snapshot of this table."""
        version = snapshot.manifest.version
        written_df = self.read(since=version)
        rewritten_partitions = self.rewritten_since(version)
        months = {split_partition(partition)[0] for partition in rewritten_partitions}
        return (
            filter_new_keys(written_df, snapshot.read(months))
            if rewritten_partitions
            else written_df
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        non_null_keys = [
            f"coalesce({name}, raise_error('a reading needs a {name}')) AS {name}"
            for name in READING_KEY
        ]
        return super()._conform(df).selectExpr(*non_null_keys, *READING_VALUES)
