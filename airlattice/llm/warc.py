"""Write web pages as WARC archives, and read archives of any size in parallel byte ranges."""

import base64
import gzip
import hashlib
import io
import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlattice.llm.expressions import null_to_empty
from airlattice.llm.warc_records import (
    BLANK_LINE,
    WarcReader,
    CorruptArchiveError,
    WarcRecord,
    encode_record,
)
from airlattice.operators.joins import broadcast_or_salted_join, salted_join
from airlattice.runtime import stash
from airlattice.sources.storage import Storage
from airlattice.sources.task_files import open_uri, resolve_task_uri

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to string, "
    "url string, date string, payload_digest string, http_head string, payload binary"
)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_RECORD_ARROW_SCHEMA = pa.schema(
    (
        name,
        {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[type_name],
    )
    for name, type_name in map(str.split, RECORD_SCHEMA.split(", "))
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 21
_PAGES_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = EPOCH,
    min_revisit_bytes: int = 1000,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    a response record and the others get revisit records. Each task writes one ``part-*.warc.gz``
    through Spark's own writer, so task retries leave no duplicate files.

    Null html becomes an empty payload, a null url is omitted, and control characters in a url are
    percent-encoded. A page without an id is always a response. Duplicate rows each get a record,
    long pages are not truncated, other columns are ignored, and empty input gives an empty
    archive.
    """
    payload = null_to_empty("html").cast("binary")
    # Detect duplicate payloads with SHA-256, since SHA-1 collisions can be crafted.
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    keyed = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    duplicates = stash(
        keyed.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("load"))
        .where("load > 1")
    )
    annotated = broadcast_or_salted_join(
        keyed, duplicates.drop("load"), ["content"], "left", duplicates
    ).select(
        F.col("page_id").cast("string"),
        "url",
        "payload",
        F.when(F.col("original") != F.col("page_id"), F.col("original").cast("string")),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = annotated.toDF("page_id", "url", "payload", "original").mapInArrow(
        partial(_encode_pages, date, level), "member binary"
    )
    # The text writer copies bytes verbatim and appends the line separator to each row, which
    # restores the trailing zero byte stripped from each gzip member.
    members.select(F.col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    storage = Storage(pages.sparkSession, output_dir)
    source_paths = [f"{output_dir}/{name}" for name in storage.names(output_dir)]
    target_paths = [path.removesuffix(".txt") + ".warc.gz" for path in source_paths]
    with ThreadPoolExecutor() as pool:
        list(pool.map(storage.move_over, source_paths, target_paths))


def read_warc(spark: SparkSession, path: str, range_bytes: int = 32 << 20) -> DataFrame:
    """Read all archives in a directory or glob as ``RECORD_SCHEMA`` rows.

    Each task scans its byte range for the gzip magic, accepts a candidate once it decodes to WARC
    records, and reads every record that starts in the range, so the result is independent of
    ``range_bytes``. ``payload`` is what follows the ``http_head``, if any; a revisit has no payload
    and references its response in ``refers_to``. Missing fields are null and empty files give no
    rows. A corrupt archive fails the job with its file name and byte offset rather than dropping
    records. Tasks open files through PyArrow, so file systems it does not support are rejected.
    """
    resolve_task_uri(spark, path)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, greatest(length - 1, 0), {range_bytes})) AS start"
    ).withColumn("stop", F.col("start") + range_bytes)
    num_splits, total_bytes = splits.selectExpr(
        "count(*)", "sum(least(stop, length) - start)"
    ).first()
    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(
            num_splits,
            max(cores, math.ceil((total_bytes or 0) / max(range_bytes, 1 << 20))),
        ),
    )
    return splits.repartition(num_tasks).mapInArrow(_read_ranges, RECORD_SCHEMA)


def parse_page_id(record_id: Column) -> Column:
    """Extract the numeric page id from a ``write_warc`` record id, or null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, or with nulls if missing.

    ``records`` is scanned several times, so it should be materialised first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    originals = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"), *columns
    )
    resolved = salted_join(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved)


def _encode_pages(
    date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A gzip member ends with the high byte of its uncompressed size, which is nonzero from 16 MiB.
    # Appending an empty member in that case ensures the stripped byte is always zero.
    padding = gzip.compress(b"", mtime=0)
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            columns = (
                column.to_pylist()
                for column in batch[start : start + _PAGES_PER_BATCH].columns
            )
            members = (
                _encode_page(page, date, level) for page in zip(*columns, strict=True)
            )
            stripped = [
                (member + padding if member[-1] else member)[:-1] for member in members
            ]
            yield pa.record_batch({"member": pa.array(stripped, pa.binary())})


def _encode_page(page: tuple, date: str, level: int) -> bytes:
    page_id, url, payload, original_id = page
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = original_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>" if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEAD.format(len(payload)).encode() + BLANK_LINE
    return encode_record(fields, header if is_revisit else header + payload, level)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        uri = split["file_path"]
        filesystem, path = open_uri(uri)
        with io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES) as file:
            records = WarcReader(file, split["length"]).records(
                split["start"], split["stop"]
            )
            try:
                yield from _to_record_batches(
                    _to_row(uri, record) for record in records
                )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{uri}: {error}") from error


def _to_row(uri: str, record: WarcRecord) -> tuple:
    header, payload = None, record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        raw_header, _, payload = payload.partition(BLANK_LINE)
        header = raw_header.decode("latin-1")
    names = ("type", "record-id", "refers-to", "target-uri", "date", "payload-digest")
    fields = (record.fields.get(f"warc-{name}") for name in names)
    return uri, record.offset, *fields, header, payload


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[-1]) + 500
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.record_batch(
                list(zip(*buffer, strict=True)), schema=_RECORD_ARROW_SCHEMA
            )
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(
            list(zip(*buffer, strict=True)), schema=_RECORD_ARROW_SCHEMA
        )
