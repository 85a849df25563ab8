"""Tests comparing repeated passage detection with a brute-force n-gram index."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from airlattice.llm import repeats
from airlattice.llm.repeats import RepeatConfig, find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.support import (
    collect_column,
    preserves_clashing_columns,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string"


def assert_equals_brute_force(spark, rows, config):
    docs = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], f"{DOCUMENTS_SCHEMA}, n int"
    )
    actual = {row.n: row.repeats for row in find_repeats(docs, config).collect()}
    assert len(actual) == len(rows)
    for n, expected in enumerate(
        brute_force.find_repeated_positions(rows, config.window_words)
    ):
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", rows[n][1] or ""))
        starts = [pos for pos in sorted(expected) if pos - 1 not in expected]
        ends = [pos + 1 for pos in sorted(expected) if pos + 1 not in expected]
        spans = [
            (
                words[a].start(),
                words[b - 1].end(),
                b - a,
                min(map(expected.get, range(a, b))),
            )
            for a, b in zip(starts, ends, strict=True)
        ]
        assert tuple(actual[n]) == (len(words), spans), rows[n]


@pytest.mark.parametrize(
    ("vocabulary", "width"),
    [("ab", 13), ("abc", 6), (["a", "a\0", "A", "é", "a\xa0b", "😀"], 4)],
)
def test_overlapping_repeats_from_small_vocabulary_match_brute_force(
    spark, vocabulary, width
):
    rng = Random(width)

    def make_text():
        words = rng.choices(vocabulary, k=rng.randrange(70))
        return "".join(
            rng.choice([" ", " ", "\n", "\t \v", "\f\r"]) + word for word in words
        )

    rows = [(rng.choice([None, *range(-20, 60)]), make_text()) for _ in range(120)]
    assert_equals_brute_force(
        spark, rows, RepeatConfig(width, shard_bytes=1500, automaton_bytes=200)
    )


def test_merges_repeated_spans_from_near_duplicates(spark, prose, monkeypatch):
    monkeypatch.setattr(repeats, "SHARDS_PER_COPY", 3)
    rng = Random(5)
    original = prose(1300).split()
    footer = prose(13)

    def make_near_duplicate():
        words = original[rng.randrange(200) :]
        for pos in rng.sample(range(len(words)), rng.choice([0, 3, 60])):
            words[pos] = rng.choice(["x", "y", "x y", ""])
        return " ".join(words)

    texts = [make_near_duplicate() for _ in range(30)] + [
        f"{prose(20)} {footer}" for _ in range(200)
    ]
    texts += [
        f"{prose(20)} {footer.partition(' ')[2]}",
        "la " * 500,
        "la " * 13,
        "la " * 12,
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(
        spark, list(enumerate(texts)), RepeatConfig(shard_bytes=20_000)
    )


def test_passages_do_not_cross_document_boundaries(spark, prose):
    words = prose(26).split()
    halves = [" ".join(words[:12]), " ".join(words[12:24])] * 40
    assert_equals_brute_force(
        spark, list(enumerate([*halves, *[" ".join(words)] * 40])), RepeatConfig()
    )


def test_remove_repeats_preserves_surrounding_text(texts, prose):
    passage = prose(13)
    docs = texts(
        passage, f"Né\tvoilà\n{passage.replace(' ', '  ', 3)}\n\nend ", passage, None
    )
    assert collect_column(remove_repeats(docs), "text") == [
        passage,
        "Né\tvoilà\n\n\nend ",
        "",
        None,
    ]


def test_handles_edge_case_inputs(spark, prose):
    long_text, passage = prose(300_000), prose(15)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, f"new {long_text}"),
        (None, long_text),
    ]
    rows += [(6, f"{passage} {passage}")] * 2
    assert_equals_brute_force(spark, rows, RepeatConfig())
    docs = with_clashing_columns(spark.createDataFrame(rows[:3], DOCUMENTS_SCHEMA))
    docs = docs.withColumn("seen", F.current_timestamp()).withColumn(
        "Repeats", F.lit("own")
    )
    assert (
        preserves_clashing_columns(remove_repeats(docs))
        and remove_repeats(docs).columns == docs.columns
    )
    assert find_repeats(docs).columns == [*docs.columns[:-1], "repeats"]
    assert remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="two words"):
        find_repeats(docs, RepeatConfig(window_words=1))


def test_texts_are_shuffled_once(texts, prose):
    result_df = find_repeats(texts(*[prose(20)] * 2))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"ReusedExchange \[.*row#", final_plan)) == 3
