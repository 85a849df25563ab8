"""File system access from tasks, for operations that Spark's readers and writers do not support.

Spark skips empty and hidden files on read and chooses the file names on write. Python tasks
use PyArrow instead, which takes its credentials from the executors' environment.
"""

from pyarrow import fs
from pyspark.sql import SparkSession

from airlattice.sources.storage import Storage

# Maps Hadoop URI schemes to PyArrow schemes, for each file system that PyArrow supports.
SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
}


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a URI that tasks can open. Call this before writing anything."""
    return to_pyarrow_uri(Storage(spark, path).uri(path))


def to_pyarrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Raise ``ValueError`` for an unsupported scheme."""
    scheme, _, rest = uri.partition(":")
    if scheme not in SCHEMES:
        raise ValueError(f"tasks cannot open {uri}; use one of {', '.join(SCHEMES)}")
    return f"{SCHEMES[scheme]}:{rest}"


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a URI and the path within it."""
    return fs.FileSystem.from_uri(to_pyarrow_uri(uri))
