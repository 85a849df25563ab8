"""Tests comparing benchmark decontamination with a brute-force n-gram lookup."""

from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from airlattice.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_contaminated_passages,
    count_contaminated_words,
)
from airlattice.llm.suffix_automaton import SuffixAutomaton
from airlattice.operators import joins
from airlattice.runtime import get_shared_folder, stash
from tests.llm import brute_force
from tests.llm.support import (
    collect_column,
    preserves_clashing_columns,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=9), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_suffix_automaton_tracks_longest_match(items, tokens):
    item_ngrams = {
        ngram
        for item in items
        for size in range(10)
        for ngram in brute_force.ngrams(item, size)
    }
    automaton = SuffixAutomaton.of(items, [min(len(item), 3) for item in items])
    assert [length for _, length in automaton.longest_matches(tokens)] == [
        max(
            (
                end - start
                for start in range(end)
                if tuple(tokens[start:end]) in item_ngrams
            ),
            default=0,
        )
        for end in range(1, len(tokens) + 1)
    ]
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    "limits",
    [
        DecontaminationConfig(5),
        DecontaminationConfig(7, item_coverage=0.5),
        DecontaminationConfig(5, shard_words=30),
    ],
    ids=str,
)
def test_contaminated_spans_and_item_ids_match_brute_force(spark, texts, limits):
    rng = Random(0)

    def make_text(count):
        return "".join(
            rng.choices(["a ", "A, ", "b\n", "é😀-", "longerthan8bytes "], k=count)
        )

    items = [
        (n * 7, make_text(size)) for n, size in enumerate([3, 4, 5, 6, 9, 12, 20, 20])
    ]
    items += [
        (None, items[1][1]),
        (99, items[1][1]),
        items[1],
        (100, None),
        (101, "?!"),
    ]
    cases = [
        make_text(rng.randrange(25)) + "z " + make_text(rng.randrange(25))
        for _ in range(150)
    ]
    result_df = find_contaminated_passages(
        texts(*cases), spark.createDataFrame(items, ITEMS_SCHEMA), limits
    )
    windows = brute_force.build_match_windows(items, *limits[:2])
    for case, passages in zip(
        cases, collect_column(result_df, "passages"), strict=True
    ):
        expected_positions, expected_ids = brute_force.passages(case, windows)
        tokens = brute_force.words(case)
        assert (passages.n_words, passages["items"]) == (len(tokens), expected_ids)
        assert [pos for span in passages.word_spans for pos in range(*span)] == sorted(
            expected_positions
        )
        matched_text = " ".join(case[start:end] for start, end in passages.spans)
        assert brute_force.words(matched_text) == [
            tokens[pos] for pos in sorted(expected_positions)
        ]


def test_removes_passages_and_drops_heavily_contaminated_documents(spark, texts, prose):
    item, other_item = (prose(30).split() for _ in range(2))
    prefix = prose(20)
    suffix = prose(20)
    long_text = prose(200_000)
    nine_words = " ".join(item[3:12])
    ten_words = ",\n".join(item[3:13])
    split_match = (
        f"{prefix} {' '.join(other_item[:5])} {{}} {' '.join(other_item[5:10])}"
    )
    cases = [
        None,
        "",
        f"{prefix} {nine_words}",
        *[f"{long_text} {ten_words}. {suffix}"] * 2,
        split_match.format(ten_words),
        ten_words,
    ]
    items_df = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(other_item))], ITEMS_SCHEMA
    )
    clean_df = decontaminate(with_clashing_columns(texts(*cases)), items_df)
    assert collect_column(clean_df, "text") == [
        *cases[:3],
        *[f"{long_text} […]. {suffix}"] * 2,
        split_match.format("[…]"),
    ]
    assert preserves_clashing_columns(clean_df)
    assert not any(
        passages.spans
        for passages in collect_column(
            find_contaminated_passages(clean_df, items_df), "passages"
        )
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0], ids=["broadcast", "shuffled"])
def test_long_item_spans_five_shards_without_copying_corpus(
    spark, texts, prose, monkeypatch, broadcast_rows
):
    def get_scratch_bytes():
        return sum(
            file.stat().st_size for file in shared_dir.glob("step-*/**/*.parquet")
        )

    def track_broadcast(context, value):
        broadcasts.append(original_broadcast(context, value))
        assert sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts) == 1
        return broadcasts[-1]

    shared_dir = Path(get_shared_folder(spark))
    broadcasts = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", track_broadcast)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    item = prose(3500)
    cases = [
        f"{prose(3000)} {' '.join(item.split()[start : start + 10])}"
        for start in range(130)
    ] + [item]
    baseline_bytes = get_scratch_bytes()
    docs = stash(with_clashing_columns(texts(*cases, None)))
    corpus_bytes = get_scratch_bytes() - baseline_bytes
    result_df = find_contaminated_passages(
        docs,
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA),
        DecontaminationConfig(shard_words=900),
    )
    contaminated_counts = collect_column(
        result_df.withColumn("hit", count_contaminated_words(result_df.passages)), "hit"
    )
    assert contaminated_counts == [10] * 130 + [3500, 0] and len(broadcasts) == 5
    assert get_scratch_bytes() - baseline_bytes - corpus_bytes < corpus_bytes / 4
    assert preserves_clashing_columns(result_df, but=["passages"])


def test_handles_empty_inputs(spark, texts):
    assert (
        decontaminate(texts(), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)).count()
        == 0
    )
    assert collect_column(
        decontaminate(texts("a"), spark.createDataFrame([], ITEMS_SCHEMA)), "text"
    ) == ["a"]
