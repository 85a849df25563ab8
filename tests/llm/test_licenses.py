"""Tests for license detection."""

from random import Random

import pytest

from airlattice.llm.license_templates import NOTICES
from airlattice.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import collect_column, with_clashing_columns
from tests.support import collect_sorted_rows

TEMPLATES_SCHEMA = "label string, text string, min_similarity double"
MIT_WORDS = brute_force.words(NOTICES["mit"])


def test_finds_all_occurrences_of_exact_phrases(spark, texts, as_if_huge):
    rng = Random(0)
    phrases = ["c", "a a", "a b a", "a b c a", "b a b a b a"]
    cases = [" ".join(rng.choices("aAbbc", k=rng.randrange(40))) for _ in range(100)]
    templates = [(phrase, phrase, None) for phrase in phrases] + [("none", None, 1.0)]
    result_df = scan_licenses(
        texts(*cases), spark.createDataFrame(templates * 2, TEMPLATES_SCHEMA)
    )
    for text, spans in zip(cases, collect_column(result_df, "licenses"), strict=True):
        words = brute_force.words(text)
        assert [tuple(span) for span in spans] == sorted(
            (start, start + len(ngram), phrase, 1.0)
            for phrase in phrases
            for start, ngram in enumerate(
                brute_force.ngrams(words, len(phrase.split()))
            )
            if " ".join(ngram) == phrase
        )


def test_edited_notices_are_merged_across_diagonals_and_verified(texts, prose):
    edited = (
        MIT_WORDS[:10]
        + ["quite", "truly"]
        + MIT_WORDS[10:30]
        + MIT_WORDS[33:50]
        + ["other"]
        + MIT_WORDS[51:]
    )
    shuffled = [
        word
        for start in reversed(range(0, len(MIT_WORDS), 6))
        for word in MIT_WORDS[start : start + 6]
    ]
    cases = [edited, MIT_WORDS + MIT_WORDS, MIT_WORDS[: len(MIT_WORDS) // 2], shuffled]
    actual = collect_column(
        scan_licenses(texts(*(f"{prose(7)} {' '.join(c)}" for c in cases))), "licenses"
    )
    n_words = len(MIT_WORDS)
    assert actual == [
        [(7, 7 + len(edited), "mit", pytest.approx(1 - 6 / n_words))],
        [(7, 7 + n_words, "mit", 1.0), (7 + n_words, 7 + 2 * n_words, "mit", 1.0)],
        [],
        [],
    ]


def test_verification_includes_words_outside_seed_matches(texts, prose):
    edit_positions = [range(20, 44, 4), range(20, 52, 4), (3, 7, 11, 55, 59, 63)]
    cases = [
        ["x" if pos in positions else word for pos, word in enumerate(MIT_WORDS)]
        for positions in edit_positions
    ]
    result_df = scan_licenses(
        texts(*(f"{prose(30)} {' '.join(c)} {prose(30)}" for c in cases))
    )
    assert collect_column(result_df, "licenses") == [
        [(30, 97, "mit", pytest.approx(1 - len(positions) / 67))]
        for positions in edit_positions
    ]


def test_matched_span_minimizes_edit_distance_under_random_edits(spark, texts, prose):
    rng, cases = Random(0), []
    for _ in range(40):
        edited = list(MIT_WORDS)
        for _ in range(rng.randrange(24)):
            edited[rng.randrange(len(MIT_WORDS))] = prose(rng.randrange(3))
        cases.append(
            " ".join([prose(rng.randrange(4)), *edited, prose(rng.randrange(4))])
        )
    templates_df = spark.createDataFrame(
        [("mit", NOTICES["mit"], 0.7)], TEMPLATES_SCHEMA
    )
    actual = collect_column(scan_licenses(texts(*cases), templates_df), "licenses")
    for words, spans in zip(map(brute_force.words, cases), actual, strict=True):
        candidates = [words[a : len(words) - b] for a in range(7) for b in range(7)]
        min_distance = min(
            brute_force.edit_distance(candidate, MIT_WORDS) for candidate in candidates
        )
        assert len(spans) == 1 or min_distance > 0.3 * len(MIT_WORDS)
        for start, end, _, similarity in spans:
            assert (
                brute_force.edit_distance(words[start:end], MIT_WORDS) == min_distance
            )
            assert similarity == pytest.approx(
                1 - min_distance / max(end - start, len(MIT_WORDS))
            )


def test_handles_very_long_and_repetitive_templates(spark, texts):
    long_template_words = [f"w{n}" for n in range(21_000)]
    repetitive_text = "a b c d e " * 4
    rows = [
        ("long", " ".join(long_template_words), 0.999),
        ("chorus", repetitive_text, 0.7),
    ]
    docs = texts(
        " ".join(["x", *long_template_words[1:]]),
        f"x {repetitive_text} y",
        f"{repetitive_text} a b c d e",
    )
    assert collect_column(
        scan_licenses(docs, spark.createDataFrame(rows, TEMPLATES_SCHEMA)), "licenses"
    ) == [
        [(0, 21_000, "long", pytest.approx(1 - 1 / 21_000))],
        [(1, 21, "chorus", 1.0)],
        [(0, 20, "chorus", 1.0)],
    ]


def test_handles_edge_case_inputs(spark, texts, prose):
    long_text = prose(200_000) + " CC-BY" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, "cc by")] * 2,
        (4, "by cc"),
        (None, "cc by"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    result_df = scan_licenses(docs).selectExpr("doc_id", "n_words", "size(licenses)")
    assert collect_sorted_rows(result_df) == [
        *[(1, 0, 0), (2, 0, 0), (3, 206_000, 3000)],
        *[(4, 2, 0), (4, 2, 1), (4, 2, 1), (None, 2, 1)],
    ]
    assert scan_licenses(texts()).count() == 0
    empty_templates_df = spark.createDataFrame([], TEMPLATES_SCHEMA)
    assert collect_column(
        scan_licenses(texts("cc by"), empty_templates_df), "licenses"
    ) == [[]]
