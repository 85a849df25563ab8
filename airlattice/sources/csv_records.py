"""Split CSV files into numbered records, using each file's own header.

Spark's reader applies one header to all files, and reads each file in a single task when quoted
fields may contain line breaks. This module reads large files in byte ranges instead. Whether a
given line ends inside quotes depends only on whether it began inside them, so each range is
evaluated for both cases. A prefix scan over the ranges then gives each one's actual starting state
and record offset.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airlattice.functions import exprs, evaluate_once, sql_string_literal
from airlattice.operators.joins import broadcast_if_small
from airlattice.runtime import stash, stash_observed
from airlattice.sources.storage import Storage

# Inputs up to this total size are parsed as whole files: the same records in fewer steps.
MAX_WHOLE_FILE_BYTES = 8 << 20

# Quoting can only open at the start of a field. Possessive quantifiers keep matching linear and
# avoid stack overflows, however long a field is.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?)?[^,\n]*+'
_RECORD = sql_string_literal(rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+")
_ENDS_IN_QUOTES = sql_string_literal(
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)
_FIELD_AFTER_COMMA = sql_string_literal(rf",({_FIELD})")
_QUOTES = sql_string_literal(r'\A"([^"]*)"')
_BYTE_ORDER_MARK = sql_string_literal(r"\A\x{FEFF}")
_RANGE_KEY = ["file_name", "range_start"]


@dataclass(frozen=True)
class CsvFiles:
    """The headers and data records of a set of CSV files.

    ``headers`` holds each ``file_name`` with its first record, or null, as ``header``. ``records``
    holds every later ``record`` with its zero-based ``row_pos``; empty lines are skipped. Both have
    ``places``: the zero-based position of each requested column in that file, or -1 if missing.
    """

    wanted: tuple[str, ...]
    headers: DataFrame
    records: DataFrame

    def has(self, *columns: str) -> str:
        """Return a SQL predicate that checks a row's file has all of these requested columns."""
        return " AND ".join(
            f"places[{self.wanted.index(column)}] >= 0" for column in columns
        )

    def fields(self, condition: str = "true") -> DataFrame:
        """Extract the requested fields from each record as strings, with null for missing ones."""
        parsed = self.records.where(condition).selectExpr(
            "*", f"{_fields('record')} AS fields"
        )
        field_exprs = (
            _unquote(f"get(fields, places[{i}])") for i in range(len(self.wanted))
        )
        key_cols = ("file_name", "row_pos")
        return parsed.selectExpr(*key_cols, *field_exprs).toDF(*key_cols, *self.wanted)


def split_texts(files: DataFrame, *columns: str) -> CsvFiles:
    """Split each row's ``csv_text``, the full contents of ``file_name``, into records."""
    normalized_text = (
        f"replace(regexp_replace(csv_text, {_BYTE_ORDER_MARK}, ''), '\\r\\n', '\\n')"
    )
    parsed = files.selectExpr(
        "file_name",
        f"{evaluate_once(f'regexp_extract_all({normalized_text}, {_RECORD}, 0)')} AS records",
    ).selectExpr("*", "get(records, 0) AS header", _column_positions_expr(columns))
    records = (
        parsed.selectExpr(
            "file_name", "places", "posexplode(records) AS (line, record)"
        )
        .where("line > 0")
        .selectExpr("file_name", "places", "bigint(line - 1) AS row_pos", "record")
    )
    # Rebalance so that fields are parsed in parallel even if one file holds most of the records.
    return CsvFiles(columns, parsed.drop("records"), records.hint("rebalance"))


def split_files(
    spark: SparkSession,
    path: str,
    *columns: str,
    pattern: str = "*",
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> CsvFiles:
    """Split a file, or those under a folder matching ``pattern``. Raise if the path is missing."""
    storage = Storage(spark, path)
    storage.require(path)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    file_name_expr = "_metadata.file_path AS file_name"
    if storage.size(path) <= whole_bytes:
        files = reader.text(path, wholetext=True).selectExpr(
            file_name_expr, "value || '\\n' AS csv_text"
        )
        return split_texts(files, *columns)
    records = _assemble_records(
        reader.text(path, lineSep="\n").selectExpr(
            file_name_expr,
            "_metadata.file_block_start AS range_start",
            "monotonically_increasing_id() AS nth",
            "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line",
        )
    )
    header_rows = records.where("row_pos < 0").selectExpr(
        "file_name", "record AS header"
    )
    headers, metrics = stash_observed(
        header_rows.selectExpr("*", _column_positions_expr(columns)),
        "count(*) AS files",
    )
    column_positions = broadcast_if_small(headers.drop("header"), metrics.files)
    return CsvFiles(
        columns,
        headers,
        records.where("row_pos >= 0").join(column_positions, "file_name"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into rows of ``record`` and ``row_pos``, which is -1 for a file's header."""
    has_quote = """contains(line, '"')"""
    transitions = lines.selectExpr(
        "*",
        f"{has_quote} AND line RLIKE {_ENDS_IN_QUOTES} AS from_outside",
        f"""NOT {has_quote} OR '"' || line RLIKE {_ENDS_IN_QUOTES} AS from_inside""",
    )
    range_window = f"PARTITION BY {', '.join(_RANGE_KEY)} ORDER BY nth"
    running_window = f"OVER ({range_window} ROWS UNBOUNDED PRECEDING)"
    # In each pair, index 0 assumes the range starts outside quotes and index 1 assumes inside.
    line_states = stash(
        _propagate_quote_state(transitions, range_window).selectExpr(
            "*",
            f"""array(count_if(NOT from_outside AND line <> '') {running_window},
                count_if(NOT from_inside AND line <> '') {running_window}) AS ended""",
            f"lead(nth) OVER ({range_window}) IS NULL AS ends_range",
        )
    )
    # This window processes only one row per range.
    file_window = "PARTITION BY file_name ORDER BY range_start"
    range_starts, metrics = stash_observed(
        _propagate_quote_state(
            line_states.where("ends_range").drop("was_open"), file_window
        )
        .selectExpr(
            *_RANGE_KEY,
            "int(was_open[0]) AS entry",
            "ended[int(was_open[0])] AS records",
        )
        .selectExpr(
            *_RANGE_KEY,
            "entry",
            f"sum(records) OVER ({file_window}) - records AS earlier",
        ),
        "count(*) AS ranges",
    )
    numbered_lines = (
        line_states.join(broadcast_if_small(range_starts, metrics.ranges), _RANGE_KEY)
        .selectExpr("*", "if(entry = 0, from_outside, from_inside) AS is_open")
        .where("is_open OR line <> ''")
        .selectExpr("*", "earlier + ended[entry] - if(is_open, 1, 2) AS row_pos")
    )
    is_multiline = "is_open OR was_open[entry]"
    record_expr = "array_join(sort_array(collect_list(struct(range_start, nth, line))).line, '\\n')"
    multiline_records = (
        numbered_lines.where(is_multiline)
        .groupBy("file_name", "row_pos")
        .agg(*exprs(record_expr))
    )
    single_line_records = numbered_lines.where(f"NOT ({is_multiline})").selectExpr(
        "file_name", "row_pos", "line AS record"
    )
    return single_line_records.union(multiline_records)


def _propagate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Compose quote-state transitions cumulatively and add ``was_open``, each row's prior states.

    ``from_outside`` and ``from_inside`` say whether quotes are open after a transition from each
    starting state. A transition preserves the state, flips it or resets it to a constant, so the
    state follows from the last reset and the parity of the flips.
    """
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    reset_state = "if(from_outside = from_inside, from_outside <> is_flipped, NULL)"
    flip_count = f"count_if(from_outside AND NOT from_inside) {running_window}"
    prev_outside = "lag(from_outside, 1, false)"
    prev_inside = "lag(from_inside, 1, true)"
    return (
        transitions.selectExpr("*", f"{flip_count} % 2 = 1 AS is_flipped")
        .selectExpr("*", f"last({reset_state}, true) {running_window} AS settled")
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, is_flipped, settled)",
            "nvl(settled, false) <> is_flipped AS from_outside",
            "nvl(settled, true) <> is_flipped AS from_inside",
        )
        .selectExpr(
            "*",
            f"array({prev_outside} OVER ({window}), {prev_inside} OVER ({window})) AS was_open",
        )
    )


def _column_positions_expr(columns: tuple[str, ...]) -> str:
    header_names = f"transform({_fields('header')}, field -> {_unquote('field')})"
    positions = (
        f"int(nvl(array_position({header_names}, {sql_string_literal(column)}), 0)) - 1"
        for column in columns
    )
    return f"array({', '.join(positions)}) AS places"


def _fields(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), {_FIELD_AFTER_COMMA})"


def _unquote(field: str) -> str:
    return f"regexp_replace({field}, {_QUOTES}, '$1')"
