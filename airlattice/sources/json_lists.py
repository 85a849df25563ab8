"""Distributed reader and writer for JSON documents with a small header and one large array.

A document may be a single line, so it is read in byte ranges. A task cannot know whether its range
starts inside a string, or at what nesting depth. A first pass therefore summarizes each range for
both string states, and a prefix scan over the summaries gives each range its initial parser state.
In the second pass, each task extracts its own items. The remaining text is the *frame*: the
document with its items replaced by short markers, which is parsed to get the header.

A document with one item per line (the writer's default) needs neither pass. JSON strings cannot
contain raw newlines, so Spark's text source splits it correctly without starting a Python worker.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airlattice.functions import exprs, evaluate_once, sql_string_literal
from airlattice.functions.json_text import (
    parse_balanced_object,
    parse_shallow_object,
    parse_strict_object,
)
from airlattice.runtime import stash
from airlattice.sources.single_file import write_one_file
from airlattice.sources.storage import Storage

# Items are nested two levels deep: inside the root object and its array.
_ITEM_DEPTH = 2
# A document is treated as line-delimited only if its first two lines fit in this many bytes.
_HEAD_BYTES = 1 << 16
_LAST_LINE = b"\n]}\n"
_ESCAPE = re.compile(rb"(?s)\\.")
_STEPS = np.zeros(256, np.int8)
_STEPS[list(b"[{")], _STEPS[list(b"]}")] = 1, -1
_CUTS = "range int, piece bigint, nth bigint, kind string, text binary"
_CUT = pa.struct(
    {
        "range": "int32",
        "piece": "int64",
        "nth": "int64",
        "kind": "string",
        "text": "binary",
    }
)


def write_list_document(
    header: Mapping,
    name: str,
    items: DataFrame,
    item_count: int,
    order: Sequence[str],
    path: str,
    one_line: bool = False,
) -> None:
    """Overwrite ``path`` with the header fields and an array ``name`` of items sorted by ``order``.

    Unless ``one_line`` is set, each item is written on its own line to suit line-oriented tools.
    """
    prefix = json.dumps({**header, name: []}, separators=(",", ":")).removesuffix("]}")
    prefix, indent = (prefix, "") if one_line else (f"{prefix}\n", " ")
    serialized_df = items.selectExpr(
        "false AS is_end",
        *order,
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS item",
    )
    footer_df = items.sparkSession.sql("SELECT true AS is_end")
    text_expr = f"""concat(if(is_first, {sql_string_literal(prefix)}, ''),
        if(is_end, ']}}', concat(if(is_first, '{indent}', ','), item)))"""
    # The writer requires a line separator, so single-line output uses each row's closing brace.
    text_expr, line_sep = (
        (f"left({text_expr}, length({text_expr}) - 1)", "}")
        if one_line
        else (text_expr, "\n")
    )
    output_df = serialized_df.unionByName(footer_df, allowMissingColumns=True)
    write_one_file(output_df, item_count, ["is_end", *order], text_expr, path, line_sep)


def read_list_document(
    spark: SparkSession, path: str, header_fields: str, name: str, item_fields: str
) -> tuple[Row, DataFrame]:
    """Return the header and the objects in the array ``name`` with their zero-based ``position``.

    Formatting and field order do not matter, and unknown fields are ignored. A malformed frame
    raises immediately; a malformed item raises when the returned DataFrame is evaluated.
    """
    head, tail = Storage(spark, path).ends(path, _HEAD_BYTES, len(_LAST_LINE))
    if tail.endswith(b"{"):
        raise ValueError(f"{path} is malformed")
    head_pattern = rb"\{(?:.*,)?%b:\[\n(?: .*|\]\})\n" % re.escape(
        json.dumps(name).encode()
    )
    is_line_delimited = tail == _LAST_LINE and re.match(head_pattern, head)
    read_args = (spark, path, header_fields, name, item_fields)
    return (is_line_delimited and _read_lines(*read_args)) or _read_ranges(*read_args)


def _read_lines(
    spark: SparkSession, path: str, header_fields: str, name: str, item_fields: str
) -> tuple[Row, DataFrame] | None:
    """Read a line-delimited document, or return None if an inner line is not exactly one item."""
    header_expr = parse_shallow_object(
        "concat(value, ']}')", f"{header_fields}, {name} array<int>"
    )
    item_expr = parse_shallow_object("text", item_fields)
    lines_df = stash(
        spark.read.text(path, lineSep="\n")
        .selectExpr("*", "_metadata.file_block_start AS start")
        .selectExpr("*", f"{evaluate_once('substr(value, 2)')} AS text")
        .selectExpr(
            "start",
            "monotonically_increasing_id() AS nth",
            "left(value, 1) AS mark",
            f"if(startswith(value, '{{'), {header_expr}, NULL) AS header",
            f"if(left(value, 1) IN (' ', ','), {item_expr}, NULL) AS item",
        )
    )
    agg_exprs = exprs(
        "min(nth) AS first",
        "count(*) AS lines",
        "count(item) AS items",
        "count_if(mark = ' ') AS commaless",
        "first(header, true) AS header",
    )
    ranges = sorted(lines_df.groupBy("start").agg(*agg_exprs).collect())
    totals = {
        key: sum(row[key] for row in ranges) for key in ("lines", "items", "commaless")
    }
    if (
        not ranges[0].header
        or totals["lines"] != totals["items"] + 2
        or totals["commaless"] > 1
    ):
        return None

    # Ranges start at multiples of the split size, but a range inside a long line yields no rows.
    split_size = math.gcd(*(row.start for row in ranges)) or 1
    offsets = [0] * (ranges[-1].start // split_size + 1)
    position = -1
    for row in ranges:
        offsets[row.start // split_size] = position - row.first
        position += row.lines
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[start div {split_size}]"
    items_df = lines_df.where("item IS NOT NULL").selectExpr(
        f"nth + {offset_expr} AS position", "item.*"
    )
    return ranges[0].header, items_df.drop("_seal")


def _read_ranges(
    spark: SparkSession, path: str, header_fields: str, name: str, item_fields: str
) -> tuple[Row, DataFrame]:
    # Spark assigns each record to the range it starts in and strips the "{" delimiter.
    records_df = spark.read.text(path, lineSep="{").selectExpr(
        "_metadata.file_block_start AS start", "binary(value) AS piece"
    )
    summaries_df = records_df.mapInArrow(
        _summarize_ranges, "start bigint, flips boolean, outside bigint, inside bigint"
    )
    initial_states, in_string, depth = {}, False, 0
    for range_idx, (start, toggles_string, outside_delta, inside_delta) in enumerate(
        sorted(summaries_df.collect())
    ):
        initial_states[start] = (range_idx, in_string, depth)
        in_string, depth = in_string != toggles_string, depth + (
            inside_delta if in_string else outside_delta
        )

    def parse_items(df: DataFrame) -> DataFrame:
        item_expr = (
            f"if(kind = 'item', {parse_balanced_object('text', item_fields)}, NULL)"
        )
        return df.selectExpr("*", f"{evaluate_once(item_expr)} AS item").selectExpr(
            "* EXCEPT (text)", "if(item IS NULL, text, NULL) AS text"
        )

    segments_df = records_df.mapInArrow(
        lambda batches: _split_ranges(batches, initial_states), _CUTS
    )
    segments_df = stash(
        parse_items(segments_df.withColumn("text", F.col("text").cast("string")))
    )
    concat_expr = "array_join(sort_array(collect_list(struct(range, piece, text))).text, '') AS text"
    frame_schema = f"{header_fields}, {name} array<struct<range int, nth bigint>>"
    frame, item_counts = (
        segments_df.where("kind IN ('frame', 'end')")
        .selectExpr(
            concat_expr,
            "collect_list(if(kind = 'end', struct(range, nth), NULL)) AS ends",
        )
        .selectExpr(parse_strict_object("text", frame_schema), "sort_array(ends).nth")
        .first()
    )
    markers = (frame and frame[name]) or []
    if not frame or None in markers or in_string or depth:
        raise ValueError(f"{path} is malformed")

    offsets = [0, *accumulate(item_counts)]
    marker_positions = [offsets[marker.range] + marker.nth for marker in markers] or [
        0,
        -1,
    ]
    position = F.lit(offsets)[F.col("range")] + F.col("nth") - marker_positions[0]
    indexed_df = segments_df.withColumn("position", position)
    reassembled_df = (
        indexed_df.where("kind = 'part'").groupBy("position").agg(*exprs(concat_expr))
    )
    items_df = indexed_df.where("kind = 'item'").unionByName(
        parse_items(reassembled_df.withColumn("kind", F.lit("item"))),
        allowMissingColumns=True,
    )
    is_valid_json = (
        parse_balanced_object("""concat('{"other":', text, '}')""", "unused int")
        + " IS NOT NULL"
    )
    in_target_array = (
        f"position BETWEEN 0 AND {marker_positions[-1] - marker_positions[0]}"
    )
    valid_df = items_df.where(
        f"""if(item IS NOT NULL OR (NOT {in_target_array} AND {is_valid_json}), {in_target_array},
            raise_error({sql_string_literal(f"{path} is malformed")}))"""
    )
    return frame, valid_df.select("position", "item.*").drop("_corrupt")


def _iter_byte_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Yield each range's start offset and byte blocks. Blocks start at braces, never mid-escape."""

    def iter_blocks() -> Iterator[tuple[int, bytes]]:
        seen_file_start = False
        for batch in batches:
            starts = batch["start"].to_numpy()
            for start in batch["start"].unique().to_pylist():
                records = batch["piece"].filter(starts == start).to_pylist()
                yield start, b"{" * bool(start or seen_file_start) + b"{".join(records)
                seen_file_start |= not start

    for start, range_blocks in groupby(iter_blocks(), lambda pair: pair[0]):
        yield start, (block for _, block in range_blocks)


def _find_brackets(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return each bracket's offset, depth delta and whether an odd number of quotes precedes it.

    The fourth value is whether the whole block has an odd number of unescaped quotes.
    """
    raw = np.frombuffer(_ESCAPE.sub(b"  ", block), np.uint8)
    quotes = np.flatnonzero(raw == ord('"'))
    offsets = np.flatnonzero(_STEPS[raw])
    return (
        offsets,
        _STEPS[raw[offsets]],
        quotes.searchsorted(offsets) % 2 == 1,
        len(quotes) % 2 == 1,
    )


def _summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whether each range toggles the string state, and its depth delta per initial state."""
    for start, blocks in _iter_byte_ranges(batches):
        toggles_string = False
        outside_delta = 0
        inside_delta = 0
        for _, deltas, quote_parity, end_parity in map(_find_brackets, blocks):
            outside_delta += int(deltas[quote_parity == toggles_string].sum())
            inside_delta += int(deltas[quote_parity != toggles_string].sum())
            toggles_string ^= end_parity
        summary = {
            "start": start,
            "flips": toggles_string,
            "outside": outside_delta,
            "inside": inside_delta,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _split_ranges(
    batches: Iterator[pa.RecordBatch],
    initial_states: Mapping[int, tuple[int, bool, int]],
) -> Iterator[pa.RecordBatch]:
    """Split each range into complete items, partial items and frame segments, plus an end row.

    ``nth`` counts the items started in the range, so an item continued from an earlier range has 0.
    """
    for start, blocks in _iter_byte_ranges(batches):
        (range_idx, in_string, depth), item_count = initial_states[start], 0
        for block_idx, block in enumerate(blocks):
            offsets, deltas, quote_parity, end_parity = _find_brackets(block)
            offsets = offsets[quote_parity == in_string]
            deltas = deltas[quote_parity == in_string]
            depths = depth + np.cumsum(np.append(0, deltas))
            transitions = np.flatnonzero(np.diff(depths > _ITEM_DEPTH))
            boundaries = (offsets[transitions] + (deltas[transitions] < 0)).tolist()
            starts_in_item, ends_in_item = (
                bool(level > _ITEM_DEPTH) for level in depths[[0, -1]]
            )
            boundaries = (
                [0] * (1 + starts_in_item)
                + boundaries
                + [len(block)] * (1 + ends_in_item)
            )
            segments = [block[low:high] for low, high in pairwise(boundaries)]
            gaps, items = segments[::2], segments[1::2]

            rows, frame = [], [gaps[0]]
            for i, item in enumerate(items):
                is_new = i >= starts_in_item
                is_last = i == len(items) - 1
                item_count += is_new
                is_complete = is_new and not (is_last and ends_in_item)
                rows.append(
                    (
                        range_idx,
                        block_idx,
                        item_count,
                        "item" if is_complete else "part",
                        item,
                    )
                )
                # In a run of comma-separated items, only the first and last get a frame marker.
                is_inner = all(gap.strip(b" \t\n\r") == b"," for gap in gaps[i : i + 2])
                if not is_inner:
                    frame += [
                        b'{"range":%d,"nth":%d}' % (range_idx, item_count) * is_new,
                        gaps[i + 1],
                    ]
            rows.append((range_idx, block_idx, item_count, "frame", b"".join(frame)))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _CUT))
            in_string = in_string != end_parity
            depth = int(depths[-1])
        yield pa.RecordBatch.from_struct_array(
            pa.array([(range_idx, 0, item_count, "end", b"")], _CUT)
        )
