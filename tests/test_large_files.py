"""Tests for parallel reads and writes of single files. The malformed files are synthetic."""

import csv
import io
import json
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from airlattice.sources import json_lists, single_file
from airlattice.sources.csv_records import split_files
from airlattice.sources.json_lists import read_list_document, write_list_document
from airlattice.sources.point_lists import read_point_list
from tests.support import collect_sorted_rows, setting

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
EDGE_CASE_TOKENS = [
    '"',
    "\\",
    '\\"',
    "{",
    "}",
    "[",
    "]",
    ",",
    "\n",
    "\r\n",
    "é",
    "a",
    " ",
]


def make_edge_case_text(rng):
    return "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.choice([0, 3, 8, 8, 400])))


@pytest.fixture
def read_items(spark, tmp_path):
    def read(text, range_bytes=300):
        path = tmp_path / f"{abs(hash(text))}.json"
        path.write_text(text)
        batch_size_override = setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
        )
        with setting(
            spark, MAX_PARTITION_BYTES_KEY, str(range_bytes)
        ), batch_size_override:
            result = read_list_document(
                spark, str(path), "title string", "items", "n int, s string"
            )
        return result[0].title, collect_sorted_rows(result[1])

    return read


@pytest.mark.parametrize("indent", [None, 1])
def test_byte_ranges_can_start_inside_strings_and_nested_values(read_items, indent):
    rng = Random(indent)
    items = [
        {"n": n, "s": make_edge_case_text(rng), "more": [{"a": [{}]}][: n % 2]}
        for n in range(50)
    ]
    ignored = [{"n": "no number"}, [1], 2]
    document = {
        "first": ignored,
        "items": items,
        "last": {"items": ignored},
        "title": '"items":[{',
    }
    actual = read_items(
        json.dumps(document, indent=indent, ensure_ascii=False), range_bytes=500
    )
    assert actual == (
        document["title"],
        [(n, n, item["s"]) for n, item in enumerate(items)],
    )


def make_multiline_json(*lines, opening='{"title":"t","items":['):
    return "\n".join([opening, *lines, "]}", ""])


@pytest.mark.parametrize("count", [0, 1, 60])
def test_one_item_per_line_layout_skips_byte_range_scan(read_items, monkeypatch, count):
    monkeypatch.delattr(json_lists, "_read_ranges")
    rng = Random(count)
    texts = [make_edge_case_text(rng) * (1 + n % 4) for n in range(count)]
    lines = (
        " ,"[n > 0] + json.dumps({"n": n, "s": text}) for n, text in enumerate(texts)
    )
    assert read_items(make_multiline_json(*lines)) == (
        "t",
        [(n, n, text) for n, text in enumerate(texts)],
    )


def test_reads_items_not_aligned_with_line_boundaries(read_items):
    shared_line = make_multiline_json(' {"n":0},{"n":1}', ',{"n":2}')
    multiline_item = make_multiline_json(' {"n":0}', ',{"n":', " 1}", "", ',{"n":2}')
    extra_array = make_multiline_json(
        ' {"n":0}', ',{"n":1}', ',{"n":2}],"other":[{"n":8}', ',{"n":9}'
    )
    for text in (shared_line, multiline_item, extra_array):
        assert read_items(text) == ("t", [(n, n, None) for n in range(3)])


def test_missing_null_or_empty_array_returns_no_rows(read_items):
    for text in ("{}", '{"items": null}', '\N{BYTE ORDER MARK} {"items": [ ]}\n'):
        assert read_items(text) == (None, [])


@pytest.mark.parametrize(
    "text",
    [
        "",
        '{"items":[{},{}]',
        '{"items":[{},{"s":"}]}',
        '{"items":[{},{}{},{}]}',
        '{"items":[{},{},]}',
        '{"items":[{},null,{}]}',
        '{"items":[{},{"n":1,},{}]}',
        '{"items":[{},[],{}]}',
        '{"items":[],"other":[{"a"}]}',
        '{"items":[],"other":{"a":{},{},{}}}',
        '{"items":[]}{',
        make_multiline_json(" {}", " {}"),
        make_multiline_json(" {}", ",{} junk"),
        make_multiline_json(" {}", "]}", ",{}"),
        make_multiline_json(" {}", opening='{"outer":{"a":1,"items":['),
    ],
)
def test_malformed_json_raises(read_items, text):
    with pytest.raises((ValueError, SparkRuntimeException), match="is malformed"):
        read_items(text, range_bytes=1 << 20)


@pytest.mark.parametrize("one_line", [False, True])
def test_tasks_concatenate_part_files_in_order(spark, tmp_path, monkeypatch, one_line):
    monkeypatch.setattr(single_file, "ROWS_PER_PART", 40)
    items_df = spark.range(499, -1, -1)
    path = tmp_path / "list.json"
    write_list_document(
        {"title": "${é}'"}, "items", items_df, 500, ["id"], str(path), one_line
    )
    expected = {"title": "${é}'", "items": [{"id": n} for n in range(500)]}
    assert json.loads(path.read_text()) == expected
    assert path.read_text().count("\n") == (0 if one_line else 502)
    assert spark.read.text(str(path)).count() == (1 if one_line else 502)


def test_part_files_are_streamed_when_offset_writes_are_unsupported(tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name * 3_000_000)
    for _ in range(2):
        single_file.copy_parts(tmp_path.as_uri(), ["a", "b"], offset=None)
    assert (tmp_path / "joined").read_text() == "a" * 3_000_000 + "b" * 3_000_000


def test_parallel_read_of_quoted_csv_preserves_row_positions(spark, tmp_path):
    rng, buffer = Random(1), io.StringIO()
    rows = [
        (make_edge_case_text(rng), n, "9,9\n" * 600 * (n == 50), -n) for n in range(120)
    ]
    csv.writer(buffer).writerows([("name\n", "latitude", "notes", "longitude"), *rows])
    (tmp_path / "points.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    with setting(spark, MAX_PARTITION_BYTES_KEY, "1000"):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        points_df = read_point_list(spark, str(tmp_path), whole_bytes=0)
    assert collect_sorted_rows(points_df) == [(n, n, -n) for n in range(120)]


def test_byte_range_and_whole_file_reads_agree_on_unescaped_quotes(spark, tmp_path):
    rng = Random(2)
    for file_index in range(6):
        tokens = rng.choices(
            ['"', '"', '""', ",", "\n", "\n", "\r\n", "a", "5"], k=2000
        )
        (tmp_path / f"{file_index}.csv").write_bytes("".join([*tokens, 'a"']).encode())
    with setting(spark, MAX_PARTITION_BYTES_KEY, "700"):
        by_range = split_files(spark, str(tmp_path), "a", whole_bytes=0)
    by_file = split_files(spark, str(tmp_path), "a")
    assert collect_sorted_rows(by_range.headers.drop("places")) == collect_sorted_rows(
        by_file.headers.drop("places")
    )
    records = collect_sorted_rows(by_range.records.drop("places"))
    assert records == collect_sorted_rows(by_file.records.drop("places"))
    buffers = (io.StringIO(file.read_text()) for file in tmp_path.iterdir())
    assert len(records) == sum(
        len(list(filter(None, csv.reader(buffer)))) - 1 for buffer in buffers
    )
