"""The raw archive: stores every successful response unchanged so that it can be replayed.

New responses are stored as Parquet, because billions of 16 KB files would take longer to list
than to read. ``archive_files`` handles archives that hold one file per response. Both
produce *objects*: rows of ``object_name``, ``body`` and ``updated_at``.
"""

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs
from airlattice.functions.clock import iso_text
from airlattice.operators.responses import ARCHIVE_PREFIX, filter_by_prefix
from airlattice.schemas import LOCATION, RAW_ARCHIVE, REQUEST_KEY
from airlattice.sources.history import RESPONSES, HistoryService, RetryPolicy
from airlattice.sources.table import Layout, ParquetTable

QUARANTINED_OBJECTS = Layout(f"{RAW_ARCHIVE}, verdict string")
# One row per run and request. ``text`` is the raw malformed body or error, and ``malformed_saves``
# identifies which archived responses of the run and its reruns were malformed.
QUARANTINED_RESPONSES = Layout(
    "job_name string, as_of timestamp, latitude double, longitude double, period_start timestamp, "
    "period_end timestamp, reason string, reply_id bigint, http_status int, text string, "
    "nth_save bigint, malformed_saves array<bigint>",
    "run",
    "concat(job_name, '_', unix_micros(as_of))",
)

_PERIOD_NAME = iso_text("period_start", separator="-")
_FOLDER = f"concat('{ARCHIVE_PREFIX}', {_PERIOD_NAME})"
_FAILURES_PARTITION = "failures"
_LAYOUT = Layout(
    f"{RESPONSES}, nth_save bigint",
    "period",
    f"if(outcome = 'ok', {_PERIOD_NAME}, '{_FAILURES_PARTITION}')",
)


class ResponseArchive:
    """Responses partitioned by period start; the latest per period start and location is current.

    Saves are append-only, so a run's cost is proportional to what it fetched and it never rewrites
    other rotation groups' responses. Failed requests and their errors go to a separate partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = ParquetTable(spark, root, _LAYOUT)

    def save(self, responses: DataFrame) -> DataFrame:
        """Append fetched responses and return them as read back, including failures."""
        version = self._table.manifest.version
        return self._table.append(responses.selectExpr("*", f"{version} AS nth_save"))

    def fetch(
        self, service: HistoryService, requests: DataFrame, retry_policy: RetryPolicy
    ) -> DataFrame:
        """Call the service, save each batch as it completes, and return all responses."""
        start_version = self._table.manifest.version
        for batch in service.instalments(requests):
            self.save(service.fetch(batch, retry_policy))
        return self._table.read(since=start_version)

    def compact(self) -> None:
        """Rewrite the archive, dropping superseded responses."""
        periods = self._periods(prefix="")
        self._table.replace_partitions(
            _get_latest_responses(self._table.read(periods)), periods
        )

    def failures(self) -> DataFrame:
        """Return the full history of failed requests."""
        return self._table.read({_FAILURES_PARTITION})

    def backlog(self, quarantined: DataFrame | None = None) -> DataFrame:
        """Return the requests that have never succeeded, each with its latest outcome.

        A response recorded as malformed in ``QUARANTINED_RESPONSES`` does not count as a success.
        """
        attempt_key = [*REQUEST_KEY, "nth_save"]
        succeeded = self._table.read(self._periods(prefix="")).select(*attempt_key)
        failed = self.failures().select(*attempt_key, "outcome", "http_status", "error")
        if quarantined is not None:
            malformed = quarantined.where("reason = 'bad_body'")
            malformed_saves_expr = (
                "explode(nvl(malformed_saves, array(nth_save))) AS nth_save"
            )
            invalid_attempts = quarantined.selectExpr(
                *REQUEST_KEY, malformed_saves_expr
            )
            succeeded = succeeded.join(invalid_attempts, attempt_key, "left_anti")
            failed = failed.union(
                malformed.select(*attempt_key, "reason", "http_status", "text")
            )
        return (
            failed.groupBy(*REQUEST_KEY)
            .agg(*exprs("max(struct(nth_save, outcome, http_status, error)) AS last"))
            .join(
                succeeded.select(*REQUEST_KEY).distinct(),
                list(REQUEST_KEY),
                "left_anti",
            )
            .select(*REQUEST_KEY, "last.outcome", "last.http_status", "last.error")
        )

    def read(self, prefix: str = "") -> DataFrame:
        """Return the latest responses for the periods whose object names can match ``prefix``."""
        latest = _get_latest_responses(self._table.read(self._periods(prefix)))
        return latest.selectExpr("*", f"{_FOLDER} AS folder")

    def objects(self, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
        """Return the latest responses as objects named ``<folder>/<latitude>_<longitude>.json``."""
        return filter_by_prefix(_to_archive_objects(self.read(prefix)), prefix)

    def saves(self) -> DataFrame:
        """Return a stream of commits. Pass a micro-batch to ``objects_of`` to read its objects."""
        return self._table.commits()

    def objects_of(self, commits: DataFrame) -> DataFrame:
        """Return the objects saved by ``commits``, including those superseded since."""
        commit_summary = commits.selectExpr(
            "min(version)", "collect_list(folder)"
        ).first()
        # Rows rewritten by compaction keep their original, earlier ``nth_save``.
        is_new = f"outcome = 'ok' AND nth_save >= {(commit_summary[0] or 0) - 1}"
        return _to_archive_objects(
            _get_latest_responses(
                self._table.read_folders(commit_summary[1]).where(is_new), "nth_save"
            )
        )

    def _periods(self, prefix: str) -> set[str]:
        folders = {
            p: f"{ARCHIVE_PREFIX}{p}/"
            for p in self._table.partitions() - {_FAILURES_PARTITION}
        }
        return {
            p
            for p, f in folders.items()
            if f.startswith(prefix) or prefix.startswith(f)
        }


def _get_latest_responses(responses: DataFrame, *extra_key_cols: str) -> DataFrame:
    key_cols = ["period_start", *LOCATION, *extra_key_cols]
    value_cols = ", ".join(responses.drop(*key_cols, "replied_at", "reply_id").columns)
    latest_agg = exprs(f"max(struct(replied_at, reply_id, {value_cols})) AS newest")
    return responses.groupBy(*key_cols).agg(*latest_agg).select(*key_cols, "newest.*")


def _to_archive_objects(responses: DataFrame) -> DataFrame:
    return responses.selectExpr(
        f"concat({_FOLDER}, '/', latitude, '_', longitude, '.json') AS object_name",
        "body",
        "replied_at AS updated_at",
    )
