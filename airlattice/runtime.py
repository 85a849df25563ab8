"""Spark session defaults, shared scratch storage, and checkpointing and caching helpers."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import lru_cache
from itertools import accumulate
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, Row, SparkSession

from airlattice.functions import exprs
from airlattice.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark sizes tasks by compressed bytes. A reading takes about 2 bytes in Parquet, 10 in a shuffle
# and 120 in a sort, so with Spark's defaults a single task would hold gigabytes.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 4 << 20,
    "spark.sql.files.openCostInBytes": 128 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
    # A Python worker holds several batches of response bodies at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}
# Tables up to this size are safe to process in a single task.
SMALL_TABLE_BYTES = 4 << 20
STORED_BYTES_PER_SHUFFLE_TASK = 2 << 20
# Per-task row limits that cap sort memory at about half a gigabyte.
READINGS_PER_TASK = 4_000_000
BODIES_PER_TASK = 20_000

# Maximum files per scan task, since each file counts as at least ``openCostInBytes``. The limit is
# the same under ``TASK_BYTES`` and Spark's defaults.
_FILES_PER_TASK = 32
_COMPRESSION = "spark.sql.sources.fileCompressionFactor"
_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    **{name: str(size) for name, size in TASK_BYTES.items()},
    # Readings and response bodies compress about 20x in Parquet. Without these settings Spark
    # would broadcast tables that are only small on disk, and give one task millions of rows.
    _COMPRESSION: "20",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "131072",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached plans by bytes, as it does for other plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark's default timestamp encoding has no statistics, preventing data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A table has a folder per month and bucket. Listing a few hundred is not worth a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Settings that only take effect when a session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest run generates more classes than Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific JARs, so all sessions can share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several calls to the JVM for every column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20}

# ``stash`` checkpoints are deleted when the innermost ``tidy_scratch`` block or the process exits.
_UNTIL_EXIT = ExitStack()
_cleanup_stack = ContextVar("removals", default=_UNTIL_EXIT)


def session_builder() -> SparkSession.Builder:
    """Return a session builder for a process dedicated to this library."""
    return SparkSession.builder.appName("airlattice").config(map=STARTUP_DEFAULTS)


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_DEFAULTS`` without overriding user-defined settings.

    Nothing else in the library modifies the caller's settings. The defaults do not affect results.
    """
    for name, value in SESSION_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_session_for_size(spark: SparkSession, table_bytes: int) -> SparkSession:
    """Return a session tuned so that task count, not task size, grows with on-disk table size.

    For small tables, return ``spark`` itself. Otherwise, return a separate session in the same
    application that inherits the settings of ``spark``, tightened where ``TASK_BYTES`` and the
    table size require it. ``spark`` is not modified.
    """
    if table_bytes <= SMALL_TABLE_BYTES:
        return spark
    settings = spark.conf.getAll
    for name, max_bytes in TASK_BYTES.items():
        settings[name] = str(
            min(_parse_byte_size(settings.get(name, str(max_bytes))), max_bytes)
        )
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_TASKS)),
        table_bytes // STORED_BYTES_PER_SHUFFLE_TASK,
    )
    compression_factor = max(
        spark.conf.get(_COMPRESSION), SESSION_DEFAULTS[_COMPRESSION], key=float
    )
    settings |= {_SHUFFLE_TASKS: str(num_partitions), _COMPRESSION: compression_factor}
    return _create_session_with_settings(spark, frozenset(settings.items()))


# Reuse sessions, because each one compiles its own code and starts its own Python workers.
@lru_cache(maxsize=8)
def _create_session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.difference(session.conf.getAll.items()):
        session.conf.set(name, value)
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a local session falls
    back to a temporary folder, which is deleted at process exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="airlattice-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage. The result survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stash(
    frame: DataFrame,
    *partition_by: str,
    is_bulky: bool = False,
    task_rows: int | None = None,
) -> DataFrame:
    """Checkpoint ``frame`` to Parquet. Prefer this to ``materialize`` for iterative self-joins.

    A native checkpoint inherits its plan's size estimate, which each join multiplies. After about
    fifteen iterations the estimate has millions of digits and planning stalls, whereas a Parquet
    table reports its actual size. The files are deleted when the enclosing ``tidy_scratch`` block
    exits, or otherwise at process exit.

    Set ``is_bulky`` for large rows: it uses small row groups to limit reader and writer buffers.
    ``task_rows`` caps the rows each task reads, regardless of compression, by limiting the number
    of records per file.
    """
    options = _SMALL_ROW_GROUPS if is_bulky else {}
    if task_rows is not None:
        options = options | {"maxRecordsPerFile": max(task_rows // _FILES_PER_TASK, 1)}
    return _checkpoint_to_parquet(
        frame, _cleanup_stack.get(), list(partition_by), options
    )


def limit_rows_per_task(frame: DataFrame, task_rows: int) -> DataFrame:
    """Limit externally written data to ``task_rows`` rows per task before a sort or count.

    Spark cannot split a Parquet row group, and a typical 128 MB one holds sixty million readings.
    Count the rows per partition and, if any exceeds the limit, rewrite all rows to smaller files
    with ``stash``. Small tables skip the count.
    """
    paths = map(unquote, frame.inputFiles())
    file_sizes = (Storage(frame.sparkSession, path).size(path) for path in paths)
    if all(size <= SMALL_TABLE_BYTES for size in accumulate(file_sizes)):
        return frame
    task_row_counts = (
        frame.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    max_row_count = task_row_counts.selectExpr("nvl(max(count), 0)").first()[0]
    return frame if max_row_count <= task_rows else stash(frame, task_rows=task_rows)


def apply_checkpointed_steps(
    frame: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, checkpointing each result to Parquet.

    Once a result is written, the previous step's checkpoint and any intermediate checkpoints
    created by the current step are deleted.
    """
    outer_stack = _cleanup_stack.get()
    previous_stack = ExitStack()
    for step in steps:
        current_stack = outer_stack.enter_context(ExitStack())
        with previous_stack, tidy_scratch():
            frame = _checkpoint_to_parquet(step(frame), current_stack, [], {})
        previous_stack = current_stack
    return frame


def _checkpoint_to_parquet(
    frame: DataFrame, exit_stack: ExitStack, partition_by: list, options: dict
) -> DataFrame:
    spark = frame.sparkSession
    parent = get_shared_folder(spark).rstrip("/")
    folder = exit_stack.enter_context(
        Storage(spark, parent).new_folder(parent, "step-", keep=False)
    )
    frame.write.options(**options).parquet(folder, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """Delete the Parquet checkpoints created in a block or decorated function when it exits.

    Results used afterwards must not depend on those checkpoints.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


@atexit.register
def _cleanup_checkpoints() -> None:
    # If the JVM has already shut down, leave cleanup to the scratch folder's retention policy.
    with suppress(Py4JError, ConnectionError):
        _UNTIL_EXIT.close()


def observe_metrics(
    frame: DataFrame, *aggregates: str
) -> tuple[DataFrame, Observation]:
    """Collect named aggregates during the next write of ``frame`` to avoid an extra Spark job."""
    observation = Observation()
    return frame.observe(observation, *exprs(*aggregates)), observation


def stash_observed(
    frame: DataFrame, *aggregates: str, task_rows: int | None = None
) -> tuple[DataFrame, Row]:
    """Checkpoint ``frame`` with ``stash`` and return it along with the named aggregates."""
    observed_frame, observation = observe_metrics(frame, *aggregates)
    return stash(observed_frame, task_rows=task_rows), Row(**observation.get)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lost cache blocks are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
