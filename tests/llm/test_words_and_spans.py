"""Tests for the word tokenization and span handling shared by all operators."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlattice.llm import expressions
from airlattice.llm.batches import Words, parent_indices, rebatch_by_key
from tests.llm import brute_force
from tests.llm.support import collect_column


@settings(deadline=None)
@given(st.lists(st.text("aAbé😀Ü_ \n\0", max_size=40) | st.text(), max_size=6))
def test_arrow_tokenization_matches_brute_force(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )
    text_indices = parent_indices(words.counts)
    starts, ends = (
        words.code_points(text_indices, offsets)
        for offsets in (words.starts, words.ends)
    )
    substrings = [
        texts[i][start:end]
        for i, start, end in zip(text_indices, starts, ends, strict=True)
    ]
    assert [brute_force.words(substring) for substring in substrings] == [
        [word] for word in expected
    ]


def test_sql_tokenization_matches_brute_force(texts):
    cases = [None, "", "ÀB_cD-9 Kİ 😀x\0y", "".join(map(chr, range(200)))]
    result_df = texts(*cases).withColumn("found", expressions.words("text"))
    assert collect_column(result_df, "found") == [
        brute_force.words(text) for text in cases
    ]


def test_overlapping_spans_are_replaced_once(spark):
    rng = Random(0)
    text = "\N{BYTE ORDER MARK}a😀cdéfghijklmnop"
    span_counts = [0, 1, 2, 3, 9] * 8
    cases = [
        [sorted(rng.sample(range(18), 2)) for _ in range(count)]
        for count in span_counts
    ]
    df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id long, spans array<struct<start: int, end: int>>"
    )
    result_df = df.withColumn(
        "left", expressions.replace_spans(F.lit(text), F.col("spans"), "#")
    )
    for spans, actual in zip(cases, collect_column(result_df, "left"), strict=True):
        masked = {i for start, end in spans for i in range(start, end)}
        expected_chars = (
            "#" * (i - 1 not in masked) if i in masked else c
            for i, c in enumerate(text)
        )
        assert actual == "".join(expected_chars)


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 20)))
def test_rebatch_by_key_preserves_rows_and_keeps_each_key_in_one_batch(
    keys, split_points
):
    chunks = np.split(np.array(sorted(keys), np.int64), sorted(split_points))
    batches = [pa.record_batch({"key": chunk}) for chunk in chunks]
    groups = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == sorted(keys)
    assert all(groups) and sum(len(set(group)) for group in groups) == len(set(keys))
