"""CSV readers and writers for the active point list and the uploads for its next version."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions.text import parse_decimal, parse_integer
from airlattice.plans.requests import ROTATION_GROUPS
from airlattice.schemas import LOCATION
from airlattice.sources.csv_records import (
    MAX_WHOLE_FILE_BYTES,
    CsvFiles,
    split_files,
    split_texts,
)
from airlattice.sources.single_file import write_one_file
from airlattice.sources.storage import Storage
from airlattice.sources.table import Layout, ParquetTable

log = logging.getLogger(__name__)

SKIPPED_UPLOADS = Layout("file_name string, header string")

_COORDINATES = [f"{parse_decimal(name)} AS {name}" for name in LOCATION]


def read_point_list(
    spark: SparkSession, path: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the active point list as ``loc_idx``, ``latitude`` and ``longitude``, by header name.

    A point's position determines its rotation group. For a single file, it defaults to the row
    position; a multi-file list must have a ``loc_idx`` column. Above the ``whole_bytes`` threshold,
    files are split across tasks.
    """
    files = split_files(spark, path, "loc_idx", *LOCATION, whole_bytes=whole_bytes)
    file_count, has_coordinates, has_loc_idx = (
        files.headers.where("header IS NOT NULL")
        .selectExpr(
            "count(*)",
            f"every({files.has(*LOCATION)})",
            f"every({files.has('loc_idx')})",
        )
        .first()
    )
    if not has_coordinates:
        raise ValueError(f"{path} needs the columns latitude and longitude")
    if has_loc_idx:
        position_expr = f"coalesce({parse_integer('loc_idx')}, raise_error('loc_idx must be a number'))"
    elif file_count == 1:
        position_expr = "row_pos"
    else:
        raise ValueError(f"{path} holds several files, so it needs a loc_idx column")
    return files.fields().selectExpr(f"{position_expr} AS loc_idx", *_COORDINATES)


def write_point_list(locations_df: DataFrame, path: str) -> None:
    """Write a point list to a new folder of CSV files readable by ``read_point_list``."""
    locations_df.select("loc_idx", *LOCATION).write.csv(path, header=True)


def write_point_file(locations_df: DataFrame, path: str) -> None:
    """Write a point list with its place names to a single CSV file, sorted by ``loc_idx``."""
    quoted_name = """concat('"', replace(place_name, '"', '""'), '"')"""
    fields = ", ".join(
        f"nvl(string({column}), '')" for column in (quoted_name, *LOCATION)
    )
    line_expr = f"if(is_first, 'place_name,latitude,longitude\\n', '') || concat_ws(',', {fields})"
    # An empty footer row ensures the header is written even when there are no points.
    footer_df = locations_df.sparkSession.sql("SELECT true AS is_end")
    output_df = locations_df.selectExpr("*", "false AS is_end").unionByName(
        footer_df, allowMissingColumns=True
    )
    text_expr = f"if(is_end, rtrim(',', {line_expr}), {line_expr})"
    write_one_file(
        output_df, locations_df.count(), ["is_end", "loc_idx"], text_expr, path
    )


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``.csv`` file in a folder as ``file_name`` and ``csv_text``."""
    Storage(spark, folder).require(folder)
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files_df.selectExpr("_metadata.file_path AS file_name", "value AS csv_text")


def scan_upload_folder(
    spark: SparkSession, folder: str, report_table: ParquetTable | None = None
) -> DataFrame:
    """Like ``scan_uploads``, for a folder of CSV files of any size. Raise if it does not exist."""
    return _scan_csv_files(
        split_files(spark, folder, *LOCATION, pattern="*.csv"), report_table
    )


def scan_uploads(
    files_df: DataFrame, report_table: ParquetTable | None = None
) -> DataFrame:
    """Like ``upload_records``, but warn about skipped files and list them in ``report_table``."""
    return _scan_csv_files(split_texts(files_df, *LOCATION), report_table)


def upload_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data record in each uploaded file, with its position and rotation group.

    Files whose header lacks ``latitude`` or ``longitude`` are skipped.
    """
    return _points(split_texts(files_df, *LOCATION))


def _scan_csv_files(files: CsvFiles, report_table: ParquetTable | None) -> DataFrame:
    skipped_df = files.headers.where(f"NOT ({files.has(*LOCATION)})")
    if report_table:
        skipped_df = report_table.overwrite(skipped_df)
    skipped_count, example_file = skipped_df.selectExpr(
        "count(*)", "min(file_name)"
    ).first()
    if skipped_count:
        log.warning(
            "skipped %d files that lack a coordinate column, such as %s",
            skipped_count,
            example_file,
        )
    return _points(files)


def _points(files: CsvFiles) -> DataFrame:
    return files.fields(files.has(*LOCATION)).selectExpr(
        "file_name",
        "row_pos",
        *_COORDINATES,
        f"int(row_pos % {ROTATION_GROUPS}) AS rotation_group",
    )
