"""Detect and mask PII using four exact-match rules and a semi-Markov CRF for what they miss.

The model can be trained on any DataFrame of labeled examples. ``pii_examples`` generates
synthetic examples for an unlabeled corpus.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.llm import span_crf
from airlattice.llm.expressions import null_to_empty, replace_spans, unique_column_name
from airlattice.llm.tasks import bounded_sample, map_texts, apply_to_sample

RULE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds don't affect what matches. They avoid rescanning a long run from every position.
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every rule match contains at least one of these characters.
_RULE_PREFILTER = re.compile("[0-9@]")

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


class PiiModel(NamedTuple):
    """Entity kinds (rule-based kinds first) and their CRF weights."""

    kinds: tuple[str, ...]
    weights: span_crf.CrfWeights


def fit_pii(
    examples: DataFrame, max_examples: int = 10_000, max_chars: int = 2_000_000
) -> PiiModel:
    """Fit a model on a sample of ``examples`` limited by ``max_examples`` and ``max_chars``.

    Each example has a ``text`` and its ``spans`` ``(kind, start, end)``. Null spans are ignored
    and texts are deduplicated. With no examples, the model detects nothing beyond the rules.
    """
    labeled = examples.select(null_to_empty("text").alias("text"), "spans")
    labeled = labeled.withColumns(
        {"draw": F.xxhash64("text"), "chars": F.length("text")}
    )
    model_row = apply_to_sample(
        bounded_sample(labeled, max_examples, max_chars),
        _fit_model,
        "kinds array<string>, features binary, transitions binary, openings binary",
    ).collect()[0]
    *flat_weights, openings = (
        np.frombuffer(buffer, np.float32) for buffer in model_row[1:]
    )
    matrices = (weights.reshape(-1, len(model_row.kinds)) for weights in flat_weights)
    return PiiModel(tuple(model_row.kinds), span_crf.CrfWeights(*matrices, openings))


def find_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add a ``pii`` column of ``(kind, start, end, by_rule)`` spans, sorted by kind and start.

    All rule matches are kept. The model decodes every line and adds any entity from its best
    segmentation that rule matches don't fully cover. Examples include names, spelled-out
    addresses, national phone formats, and two adjacent card numbers, which the rule treats as
    one long number.

    Ties between segmentations go to the one whose last entity starts and ends latest. Null and
    empty texts have no spans. Long texts are not truncated, duplicate rows are preserved, and
    empty input gives empty output. Other columns pass through; an existing ``pii`` is overwritten.
    """
    return docs.withColumn(
        "pii", map_texts(text, lambda texts: _detect_spans(texts, model), _SPANS_TYPE)
    )


def mask_pii(
    docs: DataFrame, model: PiiModel, text: str = "text", marker: str = "[PII]"
) -> DataFrame:
    """Replace the spans detected by ``find_pii`` with ``marker``.

    Texts without PII (including nulls) and all other columns are unchanged. Empty input gives
    empty output.
    """
    spans_col = unique_column_name(docs, "_spans")
    with_spans = docs.withColumn(
        spans_col,
        map_texts(text, lambda texts: _detect_spans(texts, model), _SPANS_TYPE),
    )
    return with_spans.withColumn(
        text, replace_spans(F.col(text), F.col(spans_col), marker)
    ).drop(spans_col)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _rule_matches(line: str) -> Iterator[span_crf.Entity]:
    """Yield each rule's leftmost non-overlapping matches that pass validation."""
    email, ip, card, phone = range(len(RULE_KINDS))
    pos = 0 if "@" in line else len(line)
    while match := _EMAIL.match(line, pos) or _NEXT_EMAIL.search(line, pos):
        yield email, *match.span()
        pos = match.end()
    for match in _IP.finditer(line):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield ip, *match.span()
    for match in _CARD.finditer(line):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield card, *match.span()
    for match in _PHONE.finditer(line):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield phone, *match.span()


def _rule_spans(text: str) -> Iterator[span_crf.Entity]:
    """Yield ``_rule_matches`` with offsets into the full text. Matches never span lines."""
    line_end = 0
    while candidate := _RULE_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, candidate.start()) + 1
        line_end = text.find("\n", candidate.end())
        line_end = len(text) if line_end < 0 else line_end
        for kind, start, end in _rule_matches(text[line_start:line_end]):
            yield kind, line_start + start, line_start + end


def _detect_spans(texts: pa.Array, model: PiiModel) -> pa.Array:
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    spans_by_row = [[(*span, True) for span in _rule_spans(text)] for text in decoded]
    rule_masks = [bytearray(len(text)) for text in decoded]
    for spans, mask in zip(spans_by_row, rule_masks, strict=True):
        for _, start, end, _ in spans:
            mask[start:end] = b"\1" * (end - start)
    for row, (kind, start, end) in span_crf.decode(decoded, model.weights):
        if not all(rule_masks[row][start:end]):
            spans_by_row[row].append((kind, start, end, False))
    named_spans = [
        [(model.kinds[kind], *rest) for kind, *rest in sorted(spans)]
        for spans in spans_by_row
    ]
    return pa.array(named_spans, pa.list_(_SPAN_ARROW_TYPE))


def _fit_model(sample: pa.Table) -> pa.RecordBatch:
    spans_by_row = [
        [span for span in spans or [] if span and None not in span.values()]
        for spans in sample["spans"].to_pylist()
    ]
    extra_kinds = {span["kind"] for spans in spans_by_row for span in spans} - set(
        RULE_KINDS
    )
    kinds = [*RULE_KINDS, *sorted(extra_kinds)]
    lines, entities = [], []
    for text, spans in zip(sample["text"].to_pylist(), spans_by_row, strict=True):
        for offset, line in (
            (match.start(), match[0]) for match in re.finditer(".+", text)
        ):
            lines.append(line)
            entities.append(
                {
                    (
                        kinds.index(span["kind"]),
                        span["start"] - offset,
                        span["end"] - offset,
                    )
                    for span in spans
                    if offset <= span["start"] and span["end"] <= offset + len(line)
                }
            )
    weights = span_crf.train(
        lines, [sorted(line_spans) for line_spans in entities], len(kinds)
    )
    serialized = {
        name: [values.tobytes()] for name, values in weights._asdict().items()
    }
    return pa.record_batch({"kinds": [kinds], **serialized})
