"""Read a dataset: a folder with one Parquet file or folder per input table."""

from pyspark.sql import DataFrame, SparkSession

from airlattice import schemas
from airlattice.runtime import get_session_for_size
from airlattice.sources.storage import Storage

TABLE_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "location_files": schemas.LOCATION_FILES,
    "readings": schemas.READINGS,
    "raw_archive": schemas.RAW_ARCHIVE,
    "service_replies": schemas.SERVICE_REPLIES,
    "staged_records": schemas.STAGED_RECORDS,
    "map_pins": schemas.MAP_PINS,
    "job_runs": schemas.JOB_RUNS,
}


def get_dataset_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session sized for the dataset's largest table; see ``get_session_for_size``."""
    storage = Storage(spark, f"{data_dir}/")
    paths = filter(
        storage.exists, (f"{data_dir}/{table}.parquet" for table in TABLE_SCHEMAS)
    )
    return get_session_for_size(spark, max(map(storage.size, paths), default=0))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema, in the ``get_dataset_session`` session."""
    reader = get_dataset_session(spark, data_dir).read.schema(TABLE_SCHEMAS[table])
    return reader.parquet(f"{data_dir}/{table}.parquet")


def load_stream(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream one input table, rate-limited by ``options`` such as ``maxBytesPerTrigger``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(**options)
    # A file stream rejects the path of a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
