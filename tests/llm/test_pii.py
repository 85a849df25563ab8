"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import re
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest

from airlattice.llm import span_crf
from airlattice.llm.pii import find_pii, fit_pii, mask_pii
from airlattice.llm.pii_examples import ExampleGenerator, generate_synthetic_examples
from airlattice.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.support import (
    collect_column,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import shared_dataset

ANNOTATED_EXAMPLES = [
    "Hello, my name is «Imke Tarvo» and I would like a refund.",
    "You can reach her as «ann at mailbox dot org» on weekdays.",
    "Kind regards, «Oskar Velund»",
    "The report was written by «Mara Quill» last spring.",
    "Yesterday «Tobin Harrow» missed the train.",
    "We asked «Mrs. Adeyra» and «Prof Lund» to chair the panel.",
    "Send the parcel to «48 Mill Pond Road», back door.",
    "Her flat is at «7 rue Marceau» near the station.",
    "Office: «020 7946 0321», mobile «+44 7700 900123».",
    "If nobody answers, try «415-555-0199» after six.",
    "Pay into «DE44 5001 0517 5407 3249 31» by Friday.",
    "The charge on «3782 822463 10005» was declined.",
    "His number, «078-05-1120», was on the form.",
    "Logins came from «203.0.113.57» all night.",
    "Questions go to «j.doe(at)example.net» or «help@example.org».",
    "The General Public License covers this program.",
    "We met at noon in New York and left at ten.",
    "Order 20240315 shipped on 3 March 2024 for $1,299.00.",
    "See pages 101-118 of release 4.2.1 for details.",
]


@pytest.fixture(scope="module")
def corpus(spark):
    return read_table(spark, shared_dataset("sf0.001"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_pii(generate_synthetic_examples(corpus))


def all_segmentations(n_tokens, max_span_length, n_labels, start=0):
    if start == n_tokens:
        yield []
        return
    yield from all_segmentations(n_tokens, max_span_length, n_labels, start + 1)
    for end in range(start + 1, min(start + max_span_length, n_tokens) + 1):
        for rest in all_segmentations(n_tokens, max_span_length, n_labels, end):
            yield from ([(start, end, label), *rest] for label in range(n_labels))


@pytest.mark.parametrize("seed", range(8))
def test_crf_marginals_and_best_segmentation_match_brute_force(seed):
    rng, (n_tokens, max_span_length, n_labels) = np.random.default_rng(seed), (6, 3, 2)
    scores = rng.normal(size=(n_tokens, max_span_length, n_labels))
    transitions = rng.normal(size=(2, 2))
    scores[np.add.outer(range(n_tokens), range(max_span_length)) >= n_tokens] = -1e4
    segmentations = list(all_segmentations(n_tokens, max_span_length, n_labels))
    total_scores = np.array(
        [
            sum(
                scores[start, end - start - 1, label]
                for start, end, label in segmentation
            )
            + sum(
                transitions[a[2], b[2]]
                for a, b in pairwise(segmentation)
                if a[1] == b[0]
            )
            for segmentation in segmentations
        ]
    )
    span_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for segmentation, probability in zip(
        segmentations, np.exp(total_scores) / np.exp(total_scores).sum(), strict=True
    ):
        for start, end, label in segmentation:
            span_marginals[start, end - start - 1, label] += probability
        for a, b in pairwise(segmentation):
            transition_counts[a[2], b[2]] += probability * (a[1] == b[0])

    actual = span_crf.compute_marginals(scores[None], transitions)
    np.testing.assert_allclose(actual[0][0], span_marginals, atol=1e-9)
    np.testing.assert_allclose(actual[1], transition_counts, atol=1e-9)
    segments = [
        (start, start + n + 1, label, score)
        for (start, n, label), score in np.ndenumerate(scores)
    ]
    assert (
        span_crf.find_best_segmentation(segments, transitions.tolist())
        == segmentations[total_scores.argmax()]
    )


def test_rule_based_spans_match_reference_patterns(texts, model):
    rng = Random(0)
    fragments = [
        *"a.@-+_( \n😀",
        "1",
        "255",
        "256",
        "0007",
        ".1",
        "@b.c",
        "4111 1111",
        "+49 30 1",
    ]
    cases = ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    cases += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "4111-1111-1111-1111",
        "+1234567 x",
    ]
    actual = collect_column(find_pii(texts(*cases), model), "pii")
    expected = [brute_force.personal_data(text) for text in cases]
    assert [
        [span[:3] for span in spans if span.by_rule] for spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_model_masks_pii_missed_by_rules_without_false_positives(texts, model):
    cases = {
        "😀 write to ann [at] mailbox [dot] org today": "😀 write to [PII] today",
        "please call (212) 555-0142, or not": "please call [PII], or not",
        "both 4111111111111111 5500005555555559 expired": "both [PII] [PII] expired",
        "ask Dr. Imke Tarvo about it": "ask [PII] about it",
        "they moved to 12 Linden Street last year": "they moved to [PII] last year",
        "filed under 219-09-9999 there": "filed under [PII] there",
    }
    hard_negatives = [
        "On 2024-03-15 version 2.10.3 cost $4.99.",
        "About 1,200 of the 35000 came at 10:45.",
    ]
    masked = collect_column(mask_pii(texts(*cases, *hard_negatives), model), "text")
    assert masked == [*cases.values(), *hard_negatives]


def test_predicts_exact_spans_and_labels_on_held_out_examples(texts, model, prose):
    generator = ExampleGenerator([prose(2000)], seed=99)
    lines, annotations = zip(*(generator.example() for _ in range(500)), strict=True)
    expected = {
        (line, *span) for line, spans in enumerate(annotations) for span in spans
    }
    decoded = span_crf.decode(lines, model.weights)
    predicted = {
        (line, model.kinds[label], start, end) for line, (label, start, end) in decoded
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_recall_and_precision_on_hand_annotated_examples(model):
    lines = [re.sub("[«»]", "", line) for line in ANNOTATED_EXAMPLES]
    expected = {
        (n, match.start() - 2 * match_idx, match.end() - 2 * match_idx - 2)
        for n, line in enumerate(ANNOTATED_EXAMPLES)
        for match_idx, match in enumerate(re.finditer("«.*?»", line))
    }
    predicted = {
        (line, *span) for line, (_, *span) in span_crf.decode(lines, model.weights)
    }
    print(
        f"{len(predicted & expected)} of {len(expected)} found, and {len(predicted - expected)} others"
    )
    assert len(predicted & expected) >= 0.7 * len(expected)
    assert len(predicted & expected) >= 0.8 * len(predicted)


def test_learns_names_without_titles_or_digits_from_labeled_examples(
    spark, texts, prose
):
    def make_example(verb):
        prefix = f"{prose(5)} {verb} "
        name = prose(2).title()
        spans = [("person", len(prefix), len(prefix + name))] * (verb == "thanked")
        return f"{prefix}{name} {prose(4)}", spans

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_pii(
        spark.createDataFrame(
            list(map(make_example, ["thanked", "toured"] * 150)), schema
        )
    )
    docs = texts("first line\nwe toured Linden Park and thanked Imke Tarvo for it")
    assert collect_column(mask_pii(docs, model), "text")[0].endswith(
        "Linden Park and thanked [PII] for it"
    )


def test_segmentation_tie_breaking_is_independent_of_input_order():
    tied_segments = [(0, 2, 0, 1.0), (1, 2, 0, 1.0), (1, 3, 0, 1.0)]
    for segments in permutations(tied_segments):
        assert span_crf.find_best_segmentation(list(segments), [[0.0]]) == [(1, 3, 0)]


def test_handles_edge_case_inputs(texts, model):
    long_text = "x" * 500_000 + " " + "7" * 100_000 + " 1" * 5000 + "\nmail a@b.org"
    docs = with_clashing_columns(texts(None, "", long_text, long_text))
    result_df = find_pii(docs, model)
    detected_spans = [
        spans[0][:3] for spans in collect_column(result_df, "pii") if spans
    ]
    assert detected_spans == [("email", len(long_text) - 7, len(long_text))] * 2
    assert preserves_clashing_columns(
        result_df, but=["pii"]
    ) and preserves_clashing_columns(mask_pii(docs, model))
    assert collect_column(mask_pii(texts(None, ""), model), "text") == [None, ""]
    assert find_pii(texts(), model).count() == 0


def test_empty_training_set_falls_back_to_rules(texts, corpus):
    untrained_model = fit_pii(
        generate_synthetic_examples(corpus.limit(0), count=1).limit(0)
    )
    masked_df = mask_pii(texts("a@b.org, 212-555-0142"), untrained_model)
    assert collect_column(masked_df, "text") == ["[PII], 212-555-0142"]
