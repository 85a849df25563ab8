"""Spark SQL expressions for working with words and text spans.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and non-ASCII characters. Java uses a lookup table for
# individually listed characters, which is three times as fast as testing ranges.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]++"
)

_UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, lowercasing A-Z only. Null input returns an empty array."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, as defined by ``words``."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine(left, right)``.

    The stride doubles on each pass. Appending to an array element by element would be quadratic.
    """

    def apply_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        strides = F.transform(passes, lambda step: F.pow(F.lit(2), step).cast("int"))
        return F.when(
            F.size(array) > 1, F.aggregate(strides, array, apply_pass)
        ).otherwise(array)

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with an extra ``text`` field."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            prefix_scan(lengths, lambda left, right: left + right),
            lambda match, end: span(end - F.length(match), end).withField(
                "text", match
            ),
        )

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)).otherwise(
            F.array()
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            ordered, lambda s, i: (i == 0) | (s.start > F.get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(F.get(ordered, i + 1).start > end, F.lit(True)),
        )
        return F.zip_with(first_spans, ends, lambda first, end: span(first.start, end))

    return bind(
        F.sort_array(F.transform(spans, lambda s: span(s.start, s.end))),
        lambda ordered: bind(
            prefix_scan(ordered.end, F.greatest),
            lambda max_ends: merge(ordered, max_ends),
        ),
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""

    # UTF-32 is fixed-width, so the cost of a substring depends on its length, not its offset.
    def extract_span(utf32: Column, s: Column) -> Column:
        span_bytes = F.substring(utf32, s.start * 4 + 1, (s.end - s.start) * 4)
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans and replace each merged span with ``replacement``. Null text stays null."""

    def find_gaps(merged: Column) -> Column:
        starts = F.array_prepend(merged.end, 0)
        return F.zip_with(starts, F.array_append(merged.start, F.length(text)), span)

    gap_texts = extract_spans(text, bind(merge_spans(spans), find_gaps))
    return F.when(F.size(spans) > 0, F.array_join(gap_texts, replacement)).otherwise(
        text
    )
