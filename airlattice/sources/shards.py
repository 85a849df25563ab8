"""Incremental map publishing with one shard per geohash, so only changed shards are written::

    <folder>/index.json
    <folder>/edition-<id>/geohash=dr5ru/part-....json

A shard holds one JSON line per location. The index holds the same header as the single-document
map, plus each shard's ``digest`` and ``files``. Shard files are immutable, so clients may cache
them indefinitely. New files go to a new edition folder and the index is replaced last, so even if
a job is interrupted, the index only references shards that match their digests.

Publications are numbered from 1. An entry's ``since`` is the publication that introduced it, so a
returning client fetches only newer shards. Entries removed from the index move to the ``retired``
table, which grows with the number of changes rather than the size of the map. Any earlier index
can be reconstructed from the current index and that table.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from airlattice.functions import exprs, evaluate_once
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.map_views import (
    PUBLISHED_MEASURES,
    nest_stats_by_location,
    unnest_stats,
)
from airlattice.operators.stats import geohash_locations
from airlattice.runtime import stash, stash_observed, tidy_scratch
from airlattice.schemas import LOCATION
from airlattice.sources.json_lists import read_list_document, write_list_document
from airlattice.sources.snapshot import (
    ENTRY_JSON,
    HEADER,
    LOCATION_ENTRY,
    build_map_header,
    prepare_published_stats,
)
from airlattice.sources.storage import Storage
from airlattice.sources.table import Layout, ParquetTable
from airlattice.sources.task_files import open_uri, resolve_task_uri

# A five-character geohash covers about five by five kilometres.
AREA_LENGTH = 5
INDEX_ENTRY = "geohash string, digest string, files array<string>, since bigint"
KEPT_PUBLICATIONS = 3
# Above this many paths, Spark would launch one task per path just to list it.
NAMED_FILES = 32
FILES_PER_TASK = 1_000

_INDEX = "index.json"
_RETIRED = Layout(f"{INDEX_ENTRY}, until bigint", "publication", "until")
_FILE = "substring_index(_metadata.file_path, '/', -3) AS file"
_ROWS_PER_BATCH = 2_000


@dataclass(frozen=True)
class ShardReport:
    """A publication's total and written shard counts, and the ``edition`` folder it wrote to."""

    shards: int
    written: int
    edition: str


@dataclass(frozen=True)
class ShardIndex:
    """A publication's ``HEADER``, one ``INDEX_ENTRY`` per shard, and its number (0 if missing)."""

    header: dict
    shards: DataFrame
    publication: int


@tidy_scratch()
def publish_shards(
    stats: DataFrame, folder: str, generated_at: datetime, totals: Row | None = None
) -> ShardReport:
    """Write the shards whose digest differs from the index, then replace the index.

    Digests are computed in one scan of the stored statistics. Only changed shards are shuffled,
    serialized and written. Geohashes without statistics are removed from the index.
    """
    spark = stats.sparkSession
    storage = Storage(stats.sparkSession, folder)
    rounded_df, totals = prepare_published_stats(stats, totals)
    previous_df = spark.createDataFrame([], INDEX_ENTRY).limit(0)
    publication = 1
    if storage.exists(f"{folder}/{_INDEX}"):
        index = read_index(spark, folder)
        previous_df = index.shards
        publication = index.publication + 1
    digests_df = compute_shard_digests(rounded_df).selectExpr("*", "true AS is_due")
    shards_df, metrics = stash_observed(
        digests_df.join(previous_df, ["geohash", "digest"], "full"),
        "count(is_due) AS shards",
        "count_if(files IS NULL) AS changed",
        "count_if(is_due IS NULL) AS retired",
    )
    # This also overwrites any rows left by an interrupted publication with the same number.
    retired_table = _open_retired_table(spark, folder)
    target_partitions = {str(publication)}
    if metrics.retired or target_partitions <= retired_table.partitions():
        retired_df = shards_df.where("is_due IS NULL").selectExpr(
            "*", f"{publication} AS until"
        )
        retired_table.replace_partitions(retired_df, target_partitions)
    entries = shards_df.where("is_due AND files IS NOT NULL").drop("is_due")
    with storage.new_folder(folder, "edition-", keep=True) as edition_path:
        if metrics.changed:
            changed_df = shards_df.where("files IS NULL").select("geohash", "digest")
            changed_df = broadcast_if_small(
                changed_df.selectExpr("*", f"{publication}L AS since"), metrics.changed
            )
            changed_stats_df = geohash_locations(rounded_df, AREA_LENGTH).join(
                changed_df, "geohash", "left_semi"
            )
            entries = entries.unionByName(
                _write_shards(changed_stats_df, edition_path).join(
                    changed_df, "geohash"
                )
            )
    header = build_map_header(generated_at, totals.timeframes) | {
        "publication": publication
    }
    write_list_document(
        header, "shards", entries, metrics.shards, ["geohash"], f"{folder}/{_INDEX}"
    )
    return ShardReport(
        metrics.shards, metrics.changed, posixpath.basename(edition_path)
    )


def compute_shard_digests(stats: DataFrame) -> DataFrame:
    """Compute a ``digest`` of the published statistics for each geohash.

    The digest is the SHA-256 of the row count and sums of per-row hashes. Sums are independent of
    row order and are partially aggregated before the shuffle, so the rows of a dense geohash are
    never gathered in a single task.
    """
    row_json = (
        f"to_json(struct(timeframe, {', '.join((*LOCATION, *PUBLISHED_MEASURES))}))"
    )
    hash_sums = (
        f"sum(CAST(conv(substr(hash, {pos}, 16), 16, 10) AS decimal(20, 0)))"
        for pos in (1, 17)
    )
    return (
        geohash_locations(stats, AREA_LENGTH)
        .selectExpr("geohash", f"sha2({row_json}, 256) AS hash")
        .groupBy("geohash")
        .agg(
            *exprs(
                f"sha2(concat_ws(':', count(*), {', '.join(hash_sums)}), 256) AS digest"
            )
        )
    )


def read_index(spark: SparkSession, folder: str) -> ShardIndex:
    """Read a snapshot of the current index. Later publications affect neither it nor its files."""
    path = f"{folder}/{_INDEX}"
    header_schema = f"{HEADER}, publication bigint"
    header, shards_df = read_list_document(
        spark, path, header_schema, "shards", INDEX_ENTRY
    )
    fields = {
        name: header[name] for name in ("version", "generated_at_utc", "timeframes")
    }
    return ShardIndex(
        fields, shards_df.drop("position").fillna({"since": 0}), header.publication or 0
    )


def list_shard_versions(
    spark: SparkSession, folder: str, keep: int = KEPT_PUBLICATIONS
) -> DataFrame:
    """Return every published ``INDEX_ENTRY``, with the publication that retired it as ``until``.

    ``until`` is null for current entries. A version ``is_expired`` if none of the last ``keep``
    publications references it. No later publication will, so its files are safe to delete even
    while jobs are running.
    """
    if keep < 1:
        raise ValueError("the publication in force must be kept")
    index = read_index(spark, folder)
    is_expired = (
        f"coalesce(until <= {index.publication - keep + 1}, false) AS is_expired"
    )
    return _get_committed_versions(index, folder).selectExpr("*", is_expired)


def get_shards_as_of(spark: SparkSession, folder: str, publication: int) -> DataFrame:
    """Return the index entries as of a publication. Use ``read_shards`` to load its map."""
    index = read_index(spark, folder)
    if not 1 <= publication <= index.publication:
        raise ValueError(f"{folder} has the publications 1 to {index.publication}")
    as_of_filter = (
        f"since <= {publication} AND (until IS NULL OR until > {publication})"
    )
    return _get_committed_versions(index, folder).where(as_of_filter).drop("until")


def read_shards(entries: DataFrame, folder: str) -> DataFrame:
    """Read the locations in each index entry's ``files``, joined with the entry's other columns.

    Edition folders also contain retired shards that may be deleted at any time, so they are never
    listed and only the referenced files are opened. Up to ``NAMED_FILES`` files use Spark's native
    scan; beyond that, the file names are distributed across tasks. Missing files yield no rows.
    """
    spark = entries.sparkSession
    files_df = entries.selectExpr("*", "explode(files) AS file")
    names_df = files_df.select("file").distinct()
    if (file_count := names_df.count()) <= NAMED_FILES:
        paths = (f"{folder}/{row.file}" for row in names_df.collect())
        existing_paths = list(filter(Storage(spark, folder).exists, paths))
        locations_df = spark.read.json(
            existing_paths, LOCATION_ENTRY, mode="FAILFAST"
        ).selectExpr("*", _FILE)
    else:
        num_partitions = max(
            file_count // FILES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        read_partition = partial(_read_lines, address=resolve_task_uri(spark, folder))
        entry_expr = evaluate_once(
            f"from_json(string(line), '{LOCATION_ENTRY}', map('mode', 'FAILFAST'))"
        )
        lines_df = names_df.repartition(num_partitions, "file").mapInArrow(
            read_partition, "file string, line binary"
        )
        locations_df = lines_df.selectExpr("file", f"{entry_expr} AS entry").select(
            "entry.*", "file"
        )
    # Spark estimates the locations' size from the file names, and would otherwise broadcast them.
    return locations_df.join(files_df.hint("shuffle_hash"), "file").drop(
        "file", "files"
    )


def find_corrupt_shards(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Return the entries with missing files or a digest mismatch. Defaults to the current index."""
    entries = read_index(spark, folder).shards if entries is None else entries
    actual_digests_df = compute_shard_digests(
        unnest_stats(read_shards(entries, folder))
    )
    return entries.join(actual_digests_df, ["geohash", "digest"], "left_anti")


@tidy_scratch()
def join_shards(spark: SparkSession, folder: str, path: str) -> None:
    """Combine the current publication's shards into a single document, overwriting ``path``."""
    index = read_index(spark, folder)
    locations_df = read_shards(index.shards, folder).select(*LOCATION, "stats")
    entries, metrics = stash_observed(locations_df, "nvl(sum(size(stats)), 0) AS rows")
    write_list_document(
        index.header, "locations", entries, metrics.rows, LOCATION, path
    )


def _open_retired_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(spark, f"{folder}/retired", _RETIRED)


def _get_committed_versions(index: ShardIndex, folder: str) -> DataFrame:
    """Return the current and retired entries of committed publications.

    Writing the index commits a publication, so retirements newer than the index are ignored.
    """
    retired_df = _open_retired_table(index.shards.sparkSession, folder).read()
    committed_df = retired_df.where(f"until <= {index.publication}")
    return committed_df.unionByName(index.shards, allowMissingColumns=True)


def _read_lines(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_uri(address)

    def iter_lines() -> Iterator[tuple[str, bytes]]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with suppress(FileNotFoundError), filesystem.open_input_stream(
                f"{root}/{name}"
            ) as stream:
                yield from (
                    (name, line) for line in io.BufferedReader(stream) if line.strip()
                )

    for chunk in batched(iter_lines(), _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), names=["file", "line"])


def _write_shards(stats: DataFrame, edition_path: str) -> DataFrame:
    """Write each geohash's locations and return its ``files``. A dense geohash may have several.

    Tasks move their own files into place and return the names. With Spark's writer, the driver
    would have to move each geohash folder sequentially and then list it.
    """
    write_partition = partial(
        _write_lines, address=resolve_task_uri(stats.sparkSession, edition_path)
    )
    files_df = (
        geohash_locations(nest_stats_by_location(stats), AREA_LENGTH)
        .hint("rebalance", "geohash")
        .sortWithinPartitions("geohash", *LOCATION)
        .selectExpr("geohash", "spark_partition_id()", f"binary({ENTRY_JSON})")
        .mapInArrow(write_partition, "geohash string, file string")
    )
    return (
        stash(files_df)
        .groupBy("geohash")
        .agg(*exprs("sort_array(collect_list(file)) AS files"))
    )


def _write_lines(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    filesystem, edition_path = open_uri(address)

    def write_files() -> Iterator[tuple[str, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (geohash, partition_id), lines in groupby(rows, itemgetter(0, 1)):
            folder = f"geohash={geohash}"
            name = f"part-{partition_id:05d}.json"
            filesystem.create_dir(f"{edition_path}/{folder}")
            temp_path = f"{edition_path}/{folder}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, buffer_size=io.DEFAULT_BUFFER_SIZE
            ) as stream:
                stream.writelines(line + b"\n" for *_, line in lines)
            filesystem.move(temp_path, f"{edition_path}/{folder}/{name}")
            yield geohash, f"{posixpath.basename(edition_path)}/{folder}/{name}"

    for chunk in batched(write_files(), _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), names=["geohash", "file"])
