"""Find and mask credentials using known patterns and sliding-window entropy.

The scan is one SQL expression per row, with no shuffle and no Python UDF.
"""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlattice.llm.expressions import (
    bind,
    find_match_spans,
    null_to_empty,
    replace_spans,
)

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"
RULE_KINDS = ("assign", "access", "hex")


class CharacterClass(NamedTuple):
    """An entropy rule: flag runs of ``alphabet`` where a ``window`` has ``min_bits`` per char."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Each threshold is below the entropy of about 99% of random windows of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.2),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 26, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.85
    ),
)

# Strings that look random but are harmless: words, names and paths made of words, plain numbers,
# UUIDs, integrity checksums, alphabets and placeholders. The last two extend to the next separator.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]++(?![A-Za-z])|[/_+-][A-Za-z]?\b|[/_+-])++$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(?:1|256|384|512)-.*",
    r"(?i)(?<![^/_-])[^/_-]*?(?:abcdefgh|01234567)[^/_-]*",
    r"(?i)(?<![^/_-])[^/_-]*?(?:example|placeholder|changeme|xxxxx)[^/_-]*",
)


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: each text's ``(kind, start, end)`` spans, ordered by start and then kind.

    Three regex rules give the kinds ``assign`` (a whole assignment to a name such as ``password``),
    ``access`` (an access key) and ``hex``. Each character class then adds every maximal run of
    its alphabet that contains a high-entropy window not overlapping any ``allow_list`` match in
    that run. The allow list never suppresses a regex rule. Spans of different kinds may overlap.

    Null and empty texts have no spans. Long texts are scanned in full, duplicate rows each get
    their own result, and empty input gives empty output. Other columns pass through, except one
    named ``secrets``, which is replaced.
    """
    return docs.withColumn("secrets", _spans(text, classes, allow_list))


def mask_secrets(
    docs: DataFrame,
    text: str = "text",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace the spans found by ``find_secrets`` with ``marker``.

    Null texts, texts without secrets and other columns are unchanged. Empty input gives empty
    output.
    """
    spans = _spans(text, classes, allow_list)
    masked = bind(
        spans, lambda bound_spans: replace_spans(F.col(text), bound_spans, marker)
    )
    return docs.withColumn(text, masked)


def peak_entropy(
    candidate: Column, alphabet: str, window: int, early_stop_bits: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    With counts ``c`` of the characters in the window, the entropy is ``log2(window) - mass /
    window``, where ``mass`` is the sum of ``c * log2(c)``. Each step changes two counts, and so
    two terms of the sum. Returns null for a candidate shorter than the window. The search stops at
    the first window whose entropy exceeds ``early_stop_bits``.
    """

    def mass_term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        in_count = state.counts[step.enters]
        out_count = F.get(state.counts, step.leaves)
        delta = (
            mass_term(in_count + 1)
            - mass_term(in_count)
            + mass_term(out_count - 1)
            - mass_term(out_count)
        )
        mass = state.mass + F.when(step.enters == step.leaves, 0.0).otherwise(delta)
        counts = F.transform(
            state.counts,
            lambda count, i: (
                count + (i == step.enters).cast("int") - (i == step.leaves).cast("int")
            ),
        )
        next_state = make_state(
            counts, mass, F.when(step.is_full, F.least(state.least, mass))
        )
        return F.when(get_max_entropy(state) > early_stop_bits, state).otherwise(
            next_state
        )

    def get_max_entropy(state: Column) -> Column:
        return F.log2(F.lit(window)) - state.least / window

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, i - window), F.lit(-1)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    initial_state = make_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
    )
    return F.aggregate(
        bind(symbols, build_steps), initial_state, slide_window, get_max_entropy
    )


def _spans(
    text: str, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    content = null_to_empty(text)
    assignments = F.filter(
        find_match_spans(content, ASSIGNMENT),
        lambda match: (
            F.length(F.regexp_extract(match.text, ASSIGNMENT, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        ),
    )
    spans_by_kind = [
        assignments,
        find_match_spans(content, ACCESS_KEY),
        find_match_spans(content, LONG_HEX),
    ]
    spans_by_kind += [
        _find_high_entropy_spans(content, char_class, allow_list)
        for char_class in classes
    ]
    kinds = F.lit([*RULE_KINDS, *(char_class.kind for char_class in classes)])

    def add_rank(rank: int, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span.start.alias("start"),
                F.lit(rank).alias("rank"),
                span.end.alias("end"),
            ),
        )

    sorted_spans = F.sort_array(
        F.concat(*(add_rank(*pair) for pair in enumerate(spans_by_kind)))
    )
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def has_high_entropy(fragment: Column) -> Column:
        is_long_enough = F.length(fragment) >= char_class.window
        return is_long_enough & (
            peak_entropy(fragment, *char_class[1:]) >= char_class.min_bits
        )

    def is_secret(match: Column) -> Column:
        return F.exists(
            (
                F.split(match.text, allow_pattern)
                if allow_pattern
                else F.array(match.text)
            ),
            has_high_entropy,
        )

    pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return F.filter(find_match_spans(text, pattern), is_secret)
