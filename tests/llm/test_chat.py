"""Tests for chat formatting. All conversations are synthetic."""

import re
from dataclasses import replace
from itertools import batched
from random import Random

import pytest
from pyspark.sql import functions as F

from airlattice.llm import chat
from airlattice.llm.queries import chat_round_trip
from tests.llm.brute_force import sha256
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


@pytest.fixture
def turns(spark):
    return lambda rows: spark.createDataFrame(rows, TURNS_SCHEMA)


def test_segments_have_expected_loss_flags(turns):
    turns_df = turns([(1, 1, "assistant", "😀</s>"), (1, 0, "user", "[INST] a<b")])
    formatted = chat.format_chats(turns_df).first()
    assert formatted.text == "[INST][\\INST] a<b[/INST]\n[REPLY]😀<\\/s></s>\n"
    assert [segment.loss for segment in formatted.segments] == [False] * 4 + [
        True,
        False,
    ]
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "😀<\\/s>"
    ]
    with_headers = chat.format_chats(turns_df, chat.HEADERS).first()
    loss_texts = [
        with_headers.text[start:end] for start, end in with_headers.loss_spans
    ]
    assert loss_texts == ["😀</s>", "<|im_end|>\n"]


@pytest.mark.parametrize(
    "template", [chat.BRACKETS, chat.HEADERS], ids=["brackets", "headers"]
)
def test_arbitrary_texts_and_roles_round_trip(turns, template):
    rng = Random(0)
    fragments = [*template.control, *"<[\\/|>]\n$😀", "user\n", "</", "s>"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    messages = [
        (
            rng.choice([*template.roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(900)
    ]
    formatted_df = chat.format_chats(
        turns([(1, n, *message) for n, message in enumerate(messages)]), template
    )
    parts = formatted_df.select(
        "part", "segments", chat.parse_turns(F.col("text"), template)
    ).collect()
    assert [tuple(turn) for part in sorted(parts) for turn in part[2]] == messages
    escaped_texts = [segment.text for part in parts for segment in part.segments[1::3]]
    assert not any(
        token in text for text in escaped_texts for token in template.control
    )


def test_validates_role_order_across_parts(turns, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 2)
    expected_flags = {
        "suaua": (True, True),
        "uata": (True, True),
        "suau": (True, False),
        "uaaa": (False, False),
        "suua": (False, False),
        "uasua": (False, False),
        "a": (False, False),
        "u?": (False, False),
    }
    rows = [
        (n, turn, ROLES[c], "")
        for n, roles in enumerate(expected_flags)
        for turn, c in enumerate(roles)
    ]
    result_df = (
        chat.format_chats(turns(rows))
        .select("conv_id", "is_valid", "is_complete")
        .distinct()
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(
        expected_flags.values()
    )


def test_part_size_limit_holds_with_duplicate_and_null_turn_numbers(turns, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 4)
    skewed_turns = [
        (0, "system", "s"),
        *[(1, "user", "again")] * 13,
        (2, "assistant", "a"),
    ]
    skewed_turns += [
        (40, "user", "u"),
        *((None, "assistant", f"{n:02d}") for n in range(11)),
    ]
    rows = [(None, *turn) for turn in skewed_turns] + [
        (7, 0, "user", "u"),
        (7, 1, "assistant", "a"),
    ]
    Random(0).shuffle(rows)
    result_df = chat.format_chats(turns(rows)).withColumn(
        "turns", chat.parse_turns(F.col("text"))
    )
    *parts, regular_chat = result_df.orderBy("conv_id", "part").collect()

    assert [len(part.turns) for part in parts] == [4] * 6 + [3]
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        turn[1:] for turn in skewed_turns
    ]
    assert [(p.part, p.n_parts, p.is_valid) for p in parts] == [
        (n, 7, False) for n in range(7)
    ]
    assert (
        regular_chat.conv_id,
        regular_chat.part,
        regular_chat.n_parts,
        regular_chat.is_complete,
    ) == (7, 0, 1, True)


def test_parts_match_reference_formatter_for_any_turn_numbering(turns):
    def format_turn(role, text):
        escaped = "".join(
            char
            + "\\"
            * (char in "<[" and text.startswith((*control_tokens, f"{char}\\"), pos))
            for pos, char in enumerate(text)
        )
        return f"[INST]{escaped}[/INST]\n" if role == "u" else f"[REPLY]{escaped}</s>\n"

    rng = Random(0)
    control_tokens = chat.BRACKETS.control
    rows = []
    expected = []
    numberings = [
        (255, 256),
        (0, 1000, 2000, 3000),
        range(-99, 157),
        range(0, 2100, 7),
        (5, 6, 7),
    ]
    for conv_id, turn_numbers in enumerate(numberings):
        roles = ("ua" * 150 if conv_id < 4 else "uua")[: len(turn_numbers)]
        messages = [
            (role, "".join(rng.choices([*control_tokens, *"<[\\a"], k=4)))
            for role in roles
        ]
        rows += [
            (conv_id, n, ROLES[role], text)
            for n, (role, text) in zip(turn_numbers, messages, strict=True)
        ]
        for part, batch in enumerate(batched(messages, 256)):
            text = "".join(format_turn(*turn) for turn in batch)
            expected.append((conv_id, part, text, bool(re.fullmatch("(ua)+", roles))))
    result_df = chat.format_chats(turns(rows)).select(
        "conv_id", "part", "text", "is_complete"
    )
    assert collect_sorted_rows(result_df) == expected


def test_texts_are_shuffled_once(turns, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chat.format_chats(turns([(1, 0, "user", "u")])).explain()
    # One exchange shuffles the text; the other three shuffle roles, summaries and validation results.
    assert capsys.readouterr().out.count("Exchange") == 4


def test_handles_edge_case_inputs(turns):
    long_text = "é</s>" * 200_000
    rows = [(None, None, None, None), (None, -3, "user", long_text)]
    rows += [(None, 9000, "assistant", "b")] * 2
    [actual] = chat_round_trip(with_clashing_columns(turns(rows))).collect()
    expected_hash = sha256(f"user\n{long_text}\nassistant\nb\nassistant\nb\n\n\n")
    assert actual[:5] == (None, 4, expected_hash, 2, sha256("bb"))
    assert chat_round_trip(turns([])).count() == 0


def test_rejects_unsafe_templates():
    with pytest.raises(ValueError, match="begin with a control"):
        replace(chat.BRACKETS, name_end=": ")
    with pytest.raises(ValueError, match="together spell"):
        replace(chat.BRACKETS, control=(*chat.BRACKETS.control, "x</s>"))
