"""Tests comparing the source divergence audit with a dense-vector reference using Python integers."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airlattice.llm.divergence import (
    AuditConfig,
    audit_sources,
    galloping_search,
    shares,
)
from tests.llm import brute_force
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "text string, lang string, source string"
SORTED_IDS = st.sets(st.integers(0, 400), max_size=300).map(
    lambda ids: np.array(sorted(ids), int)
)


def assert_equals_brute_force(docs, rows, config):
    audit = audit_sources(docs, config)
    expected = brute_force.source_divergence(rows, *config[:3])
    assert (
        collect_sorted_rows(audit.pairs),
        collect_sorted_rows(audit.terms),
    ) == expected


@given(SORTED_IDS, SORTED_IDS)
def test_galloping_search_matches_binary_search(needles, haystack):
    assert (
        galloping_search(needles, haystack).tolist()
        == np.searchsorted(haystack, needles).tolist()
    )


def test_shares_avoid_int64_overflow():
    counts = [0, 10**10, 3 * 10**13]
    total = 7 * 10**13
    expected = [1 + 10**9 * (count + 2) // total for count in counts]
    assert shares(np.array(counts), 2, total).tolist() == expected


def test_two_source_divergence_matches_hand_computed_values(spark):
    docs = spark.createDataFrame(
        [("A a, a1a", "en", "x"), ("b b b b", "en", "y")], DOCUMENTS_SCHEMA
    )
    audit = audit_sources(docs, AuditConfig(min_documents=1))
    # With probabilities 3/4 and 1/4, each of the two terms adds 1/4 to the pairwise divergence.
    # Comparing 3/4 with the pooled probability of 1/2 gives a term score of 1/20.
    assert collect_sorted_rows(audit.pairs) == [
        ("en", *names, 499_999_998, 1) for names in ("xy", "yx")
    ]
    assert collect_sorted_rows(audit.terms) == [
        ("en", *names, 49_999_999, 1) for names in ("xa", "yb")
    ]


@pytest.mark.parametrize(
    "rules",
    [AuditConfig(), AuditConfig(3, 0, 4, block_terms=7, panel_sources=3)],
    ids=["one", "cut"],
)
def test_results_are_independent_of_block_and_panel_sizes(
    spark, prose, rules, as_if_huge
):
    rng = Random(3)
    words = [*prose(60).split(), "Éa", "ÉA", "z😀", "zＡ", "it's", "x2y"]
    rows = []
    for _ in range(300):
        source = rng.choice([0] * 4 + list(range(8)))
        source_vocabulary = words[source * 6 :][: 5 + 4 * source] + words[-6:]
        text = " ".join(rng.choices(source_vocabulary, k=rng.randrange(25)))
        rows.append((text, rng.choice(["en", "en", "fr"]), f"s{source}"))
    assert_equals_brute_force(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), rows, rules
    )


def test_term_filter_uses_document_frequency_across_all_slices(spark, settings):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "1"})
    rows = [
        ("ten ten" + " nine" * 3 * (n > 0) + " x" * n, "en", f"s{n % 3}")
        for n in range(10)
    ]
    rows += [("x", "en", "s0"), ("nine", "fr", "s0")]
    assert_equals_brute_force(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), rows, AuditConfig()
    )


def test_handles_edge_case_inputs(spark, prose):
    rows = [("tie knot", None, None)] * 10 + [("tie knot end", "", "")] * 10
    rows += [
        (None, "", "silent"),
        ("", "", "still"),
        (f"end {prose(1_500_000)}", None, "long"),
    ]
    rows += [("rare", "no terms", "a"), ("12 ...", "no terms", "b")] + [
        ("all", "alone", "a")
    ] * 10
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert_equals_brute_force(docs, rows, AuditConfig())
    assert_equals_brute_force(docs.limit(0), [], AuditConfig())
    with pytest.raises(ValueError, match="positive"):
        audit_sources(docs, AuditConfig(block_terms=0))
