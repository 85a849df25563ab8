"""The root folder for one deployment's tables and published map data."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from airlattice.sources.archive import (
    QUARANTINED_OBJECTS,
    QUARANTINED_RESPONSES,
    ResponseArchive,
)
from airlattice.sources.readings import ReadingsTable
from airlattice.sources.table import Layout, ParquetTable

MapFormat = Literal["document", "lines", "shards"]


@dataclass(frozen=True)
class Workspace:
    """Paths and tables under ``root``, and the map's output format.

    ``map_form`` is a single ``document``, JSON ``lines`` with one location each, or area ``shards``.
    """

    spark: SparkSession
    root: str
    map_form: MapFormat = "document"

    @property
    def snapshot_path(self) -> str:
        return self.path("map_data.json")

    @property
    def lines_folder(self) -> str:
        return self.path("map_lines")

    @property
    def shards_folder(self) -> str:
        return self.path("map_shards")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, layout: Layout) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), layout)

    def readings(self) -> ReadingsTable:
        return ReadingsTable(self.spark, self.path("readings"))

    def archive(self) -> ResponseArchive:
        return ResponseArchive(self.spark, self.path("archive"))

    def quarantined_objects(self) -> ParquetTable:
        """Return the table of archive objects rejected by the latest replay or audit."""
        return self.table("quarantined_objects", QUARANTINED_OBJECTS)

    def quarantined_responses(self) -> ParquetTable:
        """Return the table of weekly, backfill and retry requests that gave no data, with reasons."""
        return self.table("quarantined_responses", QUARANTINED_RESPONSES)

    def backlog(self) -> DataFrame:
        """Return the requests for which every attempt failed or returned a malformed body."""
        return self.archive().backlog(self.quarantined_responses().read())
