"""Format rows of chat turns as training text with a loss mask, using a declarative template.

A finite-state machine over the roles validates the turn order. Conversations are processed in parts
with a bounded number of turns. Each part computes its end state for every possible start state, so
only these small transition tables need to be combined to validate the whole conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlattice.llm.expressions import null_to_empty, prefix_scan, span
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.ordering import number_rows
from airlattice.runtime import stash

TURNS_PER_PART = 256

_PART = ["chat", "place"]


class TurnFormat(NamedTuple):
    """A role's markers, and whether its text and closing marker are included in the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


class TurnOrder(NamedTuple):
    """Allowed transitions, as state -> role -> next state. The first state is the initial one."""

    moves: Mapping[str, Mapping[str, str]]
    complete: tuple[str, ...]


ALTERNATING = TurnOrder(
    moves={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    complete=("answered",),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are formatted and which turn ``order`` is valid.

    A role not in ``roles`` uses the ``other`` format, with its name and ``name_end`` before the
    text. Every marker begins with one of the ``control`` strings. These are escaped in turn text by
    inserting a backslash after their first character, and after any such character that is already
    followed by one. This lets the output be parsed unambiguously.
    """

    control: tuple[str, ...]
    roles: Mapping[str, TurnFormat]
    other: TurnFormat
    name_end: str
    order: TurnOrder = ALTERNATING

    def __post_init__(self):
        formats = [*self.roles.values(), self.other]
        markers = [self.name_end, *(marker for fmt in formats for marker in fmt[:2])]
        if any(len(token) < 2 or "\\" in token for token in self.control):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if not all(marker.startswith(self.control) for marker in markers):
            raise ValueError("every marker must begin with a control string")
        if any(a.opening.startswith(b.opening) for a, b in permutations(formats, 2)):
            raise ValueError("no opening may begin with another")
        for token, marker in product(self.control, markers):
            suffixes = (token[i:] for i in range(1, len(token)))
            if any(
                marker.startswith(suffix) or suffix.startswith(marker)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"the end of a text and {marker!r} could together spell {token!r}"
                )

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"{re.escape(token[0])}(?=\\|{re.escape(token[1:])})"
            for token in self.control
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        first_chars = "".join(re.escape(token[0]) for token in self.control)
        return F.regexp_replace(text, rf"([{first_chars}])\\", "$1")


BRACKETS = ChatTemplate(
    control=(
        *("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"),
        *("[REPLY]", "[ROLE]", "[TEXT]", "[/ROLE]"),
    ),
    roles={
        "system": TurnFormat("<<SYS>>", "<</SYS>>\n"),
        "user": TurnFormat("[INST]", "[/INST]\n"),
        "assistant": TurnFormat("[REPLY]", "</s>\n", learn_text=True),
    },
    other=TurnFormat("[ROLE]", "[/ROLE]\n"),
    name_end="[TEXT]",
)

HEADERS = ChatTemplate(
    control=("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>"),
    roles={
        "system": TurnFormat("<|im_start|>system\n", "<|im_end|>\n"),
        "user": TurnFormat("<|im_start|>user\n", "<|im_end|>\n"),
        "assistant": TurnFormat("<|im_start|>assistant\n", "<|im_end|>\n", True, True),
    },
    other=TurnFormat("<|im_start|>name=", "<|im_end|>\n"),
    name_end="<|im_sep|>",
)


def format_chats(turns: DataFrame, template: ChatTemplate = BRACKETS) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``part``.

    Parts are numbered from 0, and all but the last hold ``TURNS_PER_PART`` rows regardless of turn
    numbers. Each has its ``segments`` ``(text, loss)``, their concatenated ``text``, and the
    ``loss_spans`` within it. ``n_parts``, ``is_valid`` (turn order) and ``is_complete`` describe
    the whole conversation. Invalid conversations are still formatted, for the caller to filter.

    A null text or role is treated as empty, and null turns sort last. Rows with the same turn are
    all kept, ordered by role and text. Rows with a null id form one conversation. Long texts are
    never split or truncated. Other columns are ignored, and empty input produces no rows.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    message = F.struct(
        turn_number,
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    rows = _split_long_chats(
        turns.select(F.struct("conv_id"), message).toDF("chat", "said")
    )
    # Spark would drop a constant piece from the grouping keys but not from the join keys, causing
    # a second shuffle. Wrapping it in a struct prevents that.
    rows = rows.withColumn("place", F.struct("chat", "piece"))

    def collect_parts(turn_col: Column) -> DataFrame:
        return rows.groupBy(*_PART).agg(
            F.sort_array(F.collect_list(turn_col)).alias("turns")
        )

    validation = _validate_turn_order(
        collect_parts(F.col("said").dropFields("text")), template.order
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: _turn_segments(turn, template))
    )
    return (
        collect_parts(F.col("said"))
        .join(validation, _PART)
        .withColumn("segments", segments)
        .select(
            "chat.conv_id",
            "part",
            "segments",
            F.array_join("segments.text", "").alias("text"),
            _loss_spans(F.col("segments")).alias("loss_spans"),
            "n_parts",
            "is_valid",
            "is_complete",
        )
    )


def parse_turns(text: Column, template: ChatTemplate = BRACKETS) -> Column:
    """Parse formatted text back into the original ``(role, text)`` of each turn."""
    formats = [*template.roles.values(), template.other]
    turn_pattern = "|".join(
        f"{re.escape(fmt.opening)}.*?{re.escape(fmt.closing)}" for fmt in formats
    )

    def strip_markers(formatted: Column, fmt: TurnFormat) -> Column:
        length = F.length(formatted) - len(fmt.opening) - len(fmt.closing)
        return F.substring(formatted, len(fmt.opening) + 1, length)

    def build_turn(role: Column, escaped: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(escaped).alias("text"))

    def parse_turn(formatted: Column) -> Column:
        role_and_text = F.split(
            strip_markers(formatted, template.other), re.escape(template.name_end), 2
        )
        result = build_turn(template.unescape(role_and_text[0]), role_and_text[1])
        for role, fmt in template.roles.items():
            role_turn = build_turn(F.lit(role), strip_markers(formatted, fmt))
            result = F.when(formatted.startswith(fmt.opening), role_turn).otherwise(
                result
            )
        return result

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def _split_long_chats(rows: DataFrame) -> DataFrame:
    """Add ``piece``, the index of each row's part. Only long conversations need to be sorted."""
    sizes = rows.groupBy("chat").count()
    long_chats = stash(sizes.where(F.col("count") > TURNS_PER_PART).select("chat"))
    unsplit_rows = rows.selectExpr("*", "0L AS piece")
    if not (count := long_chats.count()):
        return unsplit_rows
    long_chats = broadcast_if_small(long_chats, count)
    # Duplicate rows would skew the sort onto one task, so count them, repartition, and expand them
    # again with a copy number.
    copy_expr = (
        f"explode(sequence(first, least(first + {TURNS_PER_PART - 1}, count))) AS copy"
    )
    numbered_copies = (
        rows.join(long_chats, "chat", "left_semi")
        .groupBy(*rows.columns)
        .count()
        .selectExpr("*", f"explode(sequence(1L, count, {TURNS_PER_PART}L)) AS first")
        .repartition(*rows.columns, "first")
        .selectExpr(*rows.columns, copy_expr)
    )
    split_rows = number_rows(numbered_copies, ["chat"], ["said", "copy"]).selectExpr(
        *rows.columns, f"(position - 1) div {TURNS_PER_PART} AS piece"
    )
    return unsplit_rows.join(long_chats, "chat", "left_anti").unionByName(split_rows)


def _validate_turn_order(parts: DataFrame, order: TurnOrder) -> DataFrame:
    """Run the state machine per conversation and return each part's index and validation flags."""
    states = list(order.moves)
    reject_state = len(states)
    roles = sorted({role for allowed in order.moves.values() for role in allowed})

    def get_transitions(role: Column) -> Column:
        transitions = F.lit([reject_state] * (reject_state + 1))
        for name in roles:
            targets = [order.moves[state].get(name) for state in states]
            target_ids = [
                reject_state if target is None else states.index(target)
                for target in targets
            ]
            transitions = F.when(
                role == name, F.lit([*target_ids, reject_state])
            ).otherwise(transitions)
        return transitions

    part_transitions = F.aggregate(
        F.transform("turns.role", get_transitions),
        F.lit(list(range(reject_state + 1))),
        lambda acc, transitions: F.transform(acc, lambda state: transitions[state]),
    )
    final_state = F.aggregate(
        "parts.moves", F.lit(0), lambda state, transitions: transitions[state]
    )
    return (
        parts.select(
            "chat", F.struct("place", part_transitions.alias("moves")).alias("summary")
        )
        .groupBy("chat")
        .agg(F.sort_array(F.collect_list("summary")).alias("parts"))
        .withColumns({"state": final_state, "n_parts": F.size("parts")})
        .select(
            "chat",
            F.posexplode("parts.place").alias("part", "place"),
            "n_parts",
            (F.col("state") != reject_state).alias("is_valid"),
            F.col("state")
            .isin(*map(states.index, order.complete))
            .alias("is_complete"),
        )
    )


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def build_segments(fmt: TurnFormat, opening: Column) -> Column:
        segments = [
            (opening, False),
            (template.escape(turn.text), fmt.learn_text),
            (F.lit(fmt.closing), fmt.learn_closing),
        ]
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in segments
            )
        )

    fallback = template.other
    role_name = template.escape(turn.role)
    result = build_segments(
        fallback, F.concat(F.lit(fallback.opening), role_name, F.lit(template.name_end))
    )
    for role, fmt in template.roles.items():
        result = F.when(
            turn.role == role, build_segments(fmt, F.lit(fmt.opening))
        ).otherwise(result)
    return result


def _loss_spans(segments: Column) -> Column:
    ends = prefix_scan(
        F.transform(segments.text, lambda text: F.length(text)), lambda a, b: a + b
    )
    spans = F.zip_with(
        segments,
        ends,
        lambda seg, end: F.when(seg.loss, span(end - F.length(seg.text), end)),
    )
    return F.array_compact(spans)
