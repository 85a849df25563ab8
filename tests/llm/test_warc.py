"""Tests for reading and writing WARC archives. All pages and corrupt inputs are synthetic."""

import gzip
import hashlib
import io
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from airlattice.llm import warc
from airlattice.llm.queries import archived_pages
from airlattice.llm.warc_records import (
    GZIP_MAGIC,
    WarcReader,
    CorruptArchiveError,
    encode_record,
)
from airlattice.runtime import stash
from tests.llm.support import with_clashing_columns
from tests.support import to_arrow_table, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def member(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_blocks_by_range(data, split_size):
    reader = WarcReader(io.BytesIO(data), len(data))
    splits = (
        reader.records(start, start + split_size)
        for start in range(0, len(data), split_size)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("size", [1, 2, 97, 1000, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(size):
    rng = Random(0)
    nested_archive = b"".join(member(rng.randbytes(300)) for _ in range(3))
    blocks = [
        b"",
        b"a\r\n\r\nWARC/1.1\r\n",
        GZIP_MAGIC * 50,
        nested_archive,
        gzip.compress(b"x"),
        b"last",
    ]
    assert (
        read_blocks_by_range(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


def test_nested_archive_is_read_as_payload():
    rng = Random(0)
    nested_archive = b"".join(member(rng.randbytes(5000)) for _ in range(60))
    blocks = [b"first", nested_archive, b"last"]
    assert (
        read_blocks_by_range(
            b"".join(member(block, level=0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("size", [50, 10**6])
def test_corrupt_archive_raises_error(size):
    valid = b"".join(member(b"%d" % n * 40) for n in range(5))
    bit_flipped = valid[:200] + bytes([valid[200] ^ 0xFF]) + valid[201:]
    for data in (
        valid[:-3],
        valid + b"junk" + valid,
        bit_flipped,
        valid + gzip.compress(b"no record"),
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(data, size)


def test_pages_round_trip_and_revisits_refer_to_largest_id(spark, tmp_path, as_if_huge):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(n, f"http://a.example/{n}", large_html) for n in range(-1, 30)]
    rows += [
        (40, "a\r\nb: c", small_html),
        (41, None, small_html),
        (41, None, small_html),
        (42, "", None),
    ]
    rows += [(None, "u", large_html)]
    output_dir = f"{tmp_path}/with space"
    warc.write_warc(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), output_dir
    )
    records = warc.resolve_revisits(
        stash(warc.read_warc(spark, output_dir, 300)), "payload"
    )
    id_cols = [
        warc.parse_page_id(F.col(name)).alias(name)
        for name in ("record_id", "refers_to")
    ]
    assert collect_sorted_rows(
        records.select(*id_cols, "record_type", "url", F.col("payload").cast("string"))
    ) == [
        *(
            (n, 29, "revisit", f"http://a.example/{n}", large_html)
            for n in range(-1, 29)
        ),
        (29, None, "response", "http://a.example/29", large_html),
        (40, None, "response", "a%0D%0Ab: c", small_html),
        *[(41, None, "response", None, small_html)] * 2,
        (42, None, "response", "", ""),
        (None, None, "response", "u", large_html),
    ]
    files = (tmp_path / "with space").glob("part-*")
    assert sum(
        gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files
    ) == len(rows)


def test_page_over_16_mib_is_not_truncated(spark, tmp_path):
    pages = spark.range(0, 2, 1, 1).selectExpr(
        "id AS page_id",
        "'u' AS url",
        "repeat('ab', int(9000000 - id * 8999999)) AS html",
    )
    warc.write_warc(pages, f"{tmp_path}/out")
    sizes = warc.read_warc(spark, f"{tmp_path}/out", 30_000).selectExpr(
        "length(payload)"
    )
    assert collect_sorted_rows(sizes) == [(2,), (18_000_000,)]


def test_empty_table_produces_empty_archive(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/out")
    assert warc.read_warc(spark, f"{tmp_path}/out").count() == 0


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"abc")[:-2])
    with pytest.raises(
        PythonException, match="cut.warc.gz: the member at byte 0 is cut off"
    ):
        warc.read_warc(spark, str(tmp_path)).count()


def test_response_and_revisit_records_match_brute_force(spark, tmp_path):
    rng = Random(0)
    payloads = [None, "", "a" * 999, "a" * 1000, "é" * 500, "b" * 5000]
    pages = [
        (page_id, "url", rng.choice(payloads))
        for page_id in rng.sample(range(-50, 500), 80)
    ]
    pq.write_table(
        to_arrow_table(pages, PAGES_SCHEMA.replace("long", "bigint")),
        tmp_path / "pages.parquet",
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(n for n, _, other_html in pages if other_html == html)
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_rows(archived_pages(spark, str(tmp_path))) == sorted(expected)
