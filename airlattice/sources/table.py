"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails midway, and a job cannot read the path it
overwrites. Each write therefore goes to a new folder, and a small manifest lists the active ones::

    <root>/data/00000002-<id>/month=2024-02-01/bucket=5/part-....parquet
    <root>/manifests/00000002.json

Tables that grow with the number of locations are also bucketed by location hash, so an update reads
and rewrites only the affected buckets. Their partitions have names like ``2024-02-01/5``, and
``2024-02-01`` selects every bucket of that month. ``BUCKETS_SETTING`` sets the bucket count for
new tables; each month uses that count until ``rebucket`` increases it.

Replaced folders stay on disk for in-flight readers; ``unused_folders`` lists them for retention
cleanup.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlattice.functions import exprs
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.sites import SITE_HASH
from airlattice.runtime import cached
from airlattice.sources.storage import Storage

Progress = Mapping[str, int]

BUCKETS_SETTING = "spark.airlattice.locationBuckets"
DEFAULT_BUCKETS = 4


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table since it was opened. The write was not committed; rerun."""


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order within files."""

    schema: str
    partition_name: str = "part"
    partition_value: str = "'all'"
    sort_by: tuple[str, ...] = ()
    by_location: bool = False


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    ``rewritten`` maps each partition to the last version that removed one of its folders.
    ``progress`` tracks how far each upstream source has been applied. ``splits`` overrides the
    bucket count for months that have more than ``buckets``.
    """

    version: int = 0
    folders: list[str] = field(default_factory=list)
    rewritten: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    buckets: int = 0
    splits: dict[str, int] = field(default_factory=dict)


class ParquetTable:
    """A snapshot of a table as of when it was opened, plus writes made through this instance.

    A missing table reads as empty. Every write returns the rows it wrote, read back from disk.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self._schema = StructType.fromDDL(layout.schema)
        self._storage = Storage(spark, self.root)
        self.manifest = self._latest_manifest()
        self.buckets, self.splits = self.manifest.buckets, self.manifest.splits
        if layout.by_location and not self.manifest.version:
            self.buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    @property
    def is_empty(self) -> bool:
        return not self.manifest.folders

    @property
    def partition_of_row(self) -> str:
        """The SQL expression for a row's partition name."""
        string_exprs = (
            f"string({expr})" for expr in self._partition_columns().values()
        )
        return f"concat_ws('/', {', '.join(string_exprs)})"

    def partitions(self, since: int = 0) -> set[str]:
        """Return the non-empty partitions, optionally only those written after a version."""
        return {
            _partition(folder)
            for folder in self.manifest.folders
            if _parse_version(folder) > since
        }

    def bucket_count(self, partition_value: str) -> int:
        """Return the number of buckets for a partition value, such as a month."""
        return self.splits.get(partition_value, self.buckets)

    def size(self, partition: str) -> int:
        """Return the size of a partition in bytes."""
        folders = self._folders({partition})
        return sum(
            self._storage.size(f"{self.root}/data/{folder}") for folder in folders
        )

    def rewritten_since(self, version: int) -> set[str]:
        """Return the partitions with changes other than appends after ``version``."""
        return {
            name
            for name, rewritten_at in self.manifest.rewritten.items()
            if rewritten_at > version
        }

    def read(
        self, partitions: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or data written after a version."""
        folders = (
            self.manifest.folders if partitions is None else self._folders(partitions)
        )
        return self.read_folders(
            [folder for folder in folders if _parse_version(folder) > since]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read data folders from any version of the table."""
        if not folders:
            # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], self._schema).limit(0)
        paths = [f"{self.root}/data/{folder}" for folder in folders]
        return self.spark.read.schema(self.layout.schema).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per target partition."""
        columns = {f"_{name}": expr for name, expr in self._partition_columns().items()}
        grouped = df.groupBy(
            *exprs(*(f"{expr} AS {name}" for name, expr in columns.items()))
        )
        concat_args = ", ".join(f"string({name})" for name in columns)
        return dict(
            grouped.count()
            .selectExpr(f"concat_ws('/', {concat_args})", "count")
            .collect()
        )

    def commits(self) -> DataFrame:
        """Return a stream with a ``version`` and ``folder`` row for each folder a commit adds."""
        manifest_reader = self.spark.readStream.schema(
            "version bigint, folders array<string>"
        )
        return (
            manifest_reader.json(f"{self.root}/manifests/*.json")
            .selectExpr("version", "explode(folders) AS folder")
            .where("bigint(split_part(folder, '-', 1)) = version")
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        return self._commit(df, (), progress)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._commit(df, self.manifest.folders, progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        progress: Progress | None = None,
    ) -> DataFrame:
        """Drop ``partitions`` and append ``df`` in a single commit."""
        return self._commit(df, self._folders(partitions), progress)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        progress: Progress | None = None,
        may_replace: str = "true",
    ) -> DataFrame:
        """Upsert ``df``, replacing stored rows that match on a non-null key and inserting the rest.

        The key must determine the partition. A partition is rewritten only if it receives a row
        matching ``may_replace``, so a caller that knows which keys are new can have them appended.
        """
        if self.is_empty:
            return self.append(df, progress)
        with cached(df):
            affected = self.partitions_of(df.where(may_replace))
            keys_df = df.where(may_replace).select(*key_cols).distinct()
            keys_df = broadcast_if_small(keys_df, sum(affected.values()))
            retained_df = (
                self.read(affected).join(keys_df, list(key_cols), "left_anti")
                if affected
                else None
            )
            return self._commit(df, self._folders(affected), progress, retained_df)

    def consolidate(self, most_folders: int = 64) -> None:
        """Compact the smaller folders of each partition with more than ``most_folders`` folders.

        No rows change, and the largest folders of a partition are not rewritten.
        """
        folders_by_partition = defaultdict(list)
        to_compact = []
        for folder in self.manifest.folders:
            folders_by_partition[_partition(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > most_folders:
                folders.sort(
                    key=lambda folder: -self._storage.size(f"{self.root}/data/{folder}")
                )
                to_compact += folders[most_folders // 2 :]
        if to_compact:
            self._commit(self.read_folders(to_compact), to_compact, progress=None)

    def rebucket(self, partition_value: str, num_buckets: int) -> None:
        """Rewrite one month into ``num_buckets`` buckets."""
        self.splits = self.splits | {partition_value: num_buckets}
        try:
            self.replace_partitions(self.read({partition_value}), {partition_value})
        finally:
            self.splits = self.manifest.splits

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by previous versions and aborted writes."""
        data_path = f"{self.root}/data"
        active_folders = set(self.manifest.folders)
        return [
            f"{data_path}/{folder}"
            for write_folder in self._storage.names(data_path)
            if _parse_version(write_folder) <= self.manifest.version
            for folder in self._folders_of(write_folder)
            if folder not in active_folders
        ]

    def _folders(self, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.manifest.folders
            if _is_partition_selected(_partition(folder), partitions)
        ]

    def _partition_columns(self) -> dict[str, str]:
        partition_expr = self.layout.partition_value
        count_expr = str(self.buckets)
        if self.splits:
            cases = " ".join(
                f"WHEN '{value}' THEN {count}" for value, count in self.splits.items()
            )
            count_expr = f"CASE string({partition_expr}) {cases} ELSE {count_expr} END"
        # Spark shuffles by the same hash, so after a shuffle by site each task writes few buckets.
        bucket_column = (
            {"bucket": f"pmod(hash({SITE_HASH}), {count_expr})"} if self.buckets else {}
        )
        return {self.layout.partition_name: partition_expr} | bucket_column

    def _folders_of(self, write_folder: str) -> list[str]:
        paths = [write_folder]
        for _ in self._partition_columns():
            listings = (
                (path, self._storage.names(f"{self.root}/data/{path}"))
                for path in paths
            )
            paths = [f"{path}/{name}" for path, names in listings for name in names]
        return paths

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._schema.names).to(self._schema)

    def _commit(
        self,
        df: DataFrame,
        dropped_folders: Collection[str],
        progress: Progress | None,
        retained_df: DataFrame | None = None,
    ) -> DataFrame:
        previous = self.manifest
        version = self.manifest.version + 1
        with ExitStack() as cleanup:

            def write_data(output_df: DataFrame) -> list[str]:
                target = self._storage.new_folder(
                    f"{self.root}/data", f"{version:08d}-", keep=True
                )
                return self._write(output_df, cleanup.enter_context(target))

            retained_folders = [] if retained_df is None else write_data(retained_df)
            added_folders = write_data(df)
        manifest = Manifest(
            version=version,
            folders=sorted(
                {*previous.folders, *retained_folders, *added_folders}
                - set(dropped_folders)
            ),
            rewritten=previous.rewritten
            | dict.fromkeys(map(_partition, dropped_folders), version),
            progress={**previous.progress, **(progress or {})},
            buckets=self.buckets,
            splits=self.splits,
        )
        path = f"{self.root}/manifests/{version:08d}.json"
        if not self._storage.create_if_absent(path, json.dumps(asdict(manifest))):
            raise ConcurrentWriteError(
                f"{self.root} has moved past version {previous.version}"
            )
        self.manifest = manifest
        return self.read_folders(added_folders)

    def _write(self, df: DataFrame, target: str) -> list[str]:
        columns = self._partition_columns()
        sorted_df = (
            self._conform(df)
            .selectExpr("*", *(f"{expr} AS {name}" for name, expr in columns.items()))
            .sortWithinPartitions(*columns, *self.layout.sort_by)
        )
        sorted_df.write.partitionBy(*columns).parquet(target)
        return self._folders_of(posixpath.basename(target))

    def _latest_manifest(self) -> Manifest:
        names = self._storage.names(f"{self.root}/manifests")
        if not names:
            return Manifest()
        content = self._storage.read_bytes(f"{self.root}/manifests/{names[-1]}")
        return Manifest(**json.loads(content))


def split_partition(partition: str) -> tuple[str, str]:
    """Split a partition name into its value, such as a month, and its bucket suffix, if any."""
    value, separator, bucket = partition.partition("/")
    return value, separator + bucket


def _is_partition_selected(partition: str, selected: Collection[str]) -> bool:
    return partition in selected or split_partition(partition)[0] in selected


def _partition(folder: str) -> str:
    return "/".join(segment.partition("=")[2] for segment in folder.split("/")[1:])


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
