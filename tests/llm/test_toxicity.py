"""Tests for toxicity model training and scoring. All insults are made-up words."""

import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airlattice.llm import toxicity
from airlattice.llm.batches import HashIndex, Words
from airlattice.llm.tasks import bounded_sample
from tests.llm import brute_force
from tests.llm.support import (
    collect_column,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zorkwit", "zorkface", "zorkling", "Snurgle"]


@pytest.fixture
def examples(spark, texts, prose):
    """Return six-sentence documents and labels. Every fourth has one insult and a toxic label."""
    rng, doc_texts = Random(0), []
    for doc_id in range(400):
        sentences = [prose(8) for _ in range(6)]
        sentences[rng.randrange(6)] += f" {rng.choice(INSULTS)}" * (doc_id % 4 == 0)
        doc_texts.append(". ".join(sentences))
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (400, 0),
    ]
    return texts(*doc_texts, None), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_learns_sentence_toxicity_from_document_labels(texts, examples, prose):
    model = toxicity.fit_toxicity(*examples, max_texts_per_class=80)
    toxic_sentences = [f"{prose(3)} SNURGLE {prose(2)}", f"{prose(4)} zorkhead"]
    text = f"😀 {prose(5)}. {toxic_sentences[0]}! {prose(9)}\n{toxic_sentences[1]}? {prose(4)}"
    cases = [text, *toxic_sentences, prose(300_000), None, ""]
    scored_df = toxicity.score_toxicity(with_clashing_columns(texts(*cases)), model)
    combined, first, second, long_clean, *blank = collect_column(scored_df, "toxicity")

    assert [text[start:end] for start, end, _ in combined.sentences] == toxic_sentences
    leak = blank[0].score
    assert (1 - combined.score) * (1 - leak) == pytest.approx(
        (1 - first.score) * (1 - second.score)
    )
    assert blank == [(leak, [])] * 2 and 0 < leak <= long_clean.score < 0.1
    assert preserves_clashing_columns(scored_df, but=["toxicity"])
    assert (
        collect_column(toxicity.drop_toxic(texts(*cases), model), "text") == cases[3:]
    )


def test_scores_match_noisy_or_over_sentences(texts):
    weights = {"zorkwit": 3.0, "snurgle": 0.7, "überlongishinsult": 0.1}
    rng = Random(0)
    hashes = Words.of(pa.array(list(weights))).hashes()
    weights_by_hash = np.array(list(weights.values()))[np.argsort(hashes)]
    model = toxicity.ToxicityModel(
        HashIndex.of(np.sort(hashes)), weights_by_hash, bias=-2.0, leak=0.01
    )
    fragments = [
        *weights,
        "ZORKWIT",
        "fine",
        " ",
        " ",
        " ",
        ", ",
        ".",
        ". ",
        "! ",
        "\n",
    ]
    cases = ["".join(rng.choices(fragments, k=25)) for _ in range(200)]

    def compute_clean_prob(sentence):
        weight_sum = sum(weights.get(word, 0) for word in brute_force.words(sentence))
        return (1 + math.exp(-2)) / (1 + math.exp(weight_sum - 2))

    doc_sentences = (re.split(r"[.!?] |\n", case) for case in cases)
    expected = [
        1 - math.exp(-0.01) * math.prod(map(compute_clean_prob, sentences))
        for sentences in doc_sentences
    ]
    predictions = collect_column(
        toxicity.score_toxicity(texts(*cases), model), "toxicity"
    )
    assert [prediction.score for prediction in predictions] == pytest.approx(expected)


def test_fitted_parameters_are_locally_optimal():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.1, (400, 3, 4))
    is_toxic = rng.random(400) > 0.9 * 0.4 ** counts[:, :, :3].sum((1, 2))
    sentence_ids, feature_ids = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), 4
    )
    bags = toxicity._TrainingBags(
        sentence_ids, feature_ids, np.repeat(np.arange(400), 3), is_toxic
    )

    def compute_loss(params):
        *weights, bias, leak = params
        sentence_clean_prob = (1 + np.exp(bias)) / (1 + np.exp(bias + counts @ weights))
        doc_clean_prob = np.exp(-leak) * sentence_clean_prob.prod(1)
        penalty = (
            toxicity.L1_PENALTY * np.sum(weights)
            - toxicity.PRIOR_COUNT * np.log(weights).sum()
        )
        return (
            penalty
            - np.log(np.where(is_toxic, 1 - doc_clean_prob, doc_clean_prob)).sum()
        )

    fitted = np.hstack(toxicity._maximise_likelihood(bags, np.ones(400), 4))
    for perturbed in fitted * (1 + np.vstack([np.eye(6), -np.eye(6)]) / 50):
        if toxicity.BIAS_RANGE[0] <= perturbed[-2] <= toxicity.BIAS_RANGE[1]:
            assert compute_loss(perturbed) >= compute_loss(fitted) - 1e-6


@pytest.mark.parametrize("kept", ["false", "toxic = 0"])
def test_drops_nothing_when_trained_without_toxic_examples(examples, texts, kept):
    docs, labels = examples
    model = toxicity.fit_toxicity(with_clashing_columns(docs), labels.where(kept))
    assert toxicity.drop_toxic(docs, model).count() == 401
    assert toxicity.drop_toxic(texts(), model).count() == 0


def test_bounded_sample_respects_both_limits_regardless_of_partitioning(spark):
    df = spark.range(5000).selectExpr("xxhash64(id % 4000) AS draw", "10 AS chars")
    assert bounded_sample(df, 100, 10**6).select("draw").distinct().count() == 100
    sample = collect_sorted_rows(bounded_sample(df, 100, 255))
    assert len(sample) == 25
    assert collect_sorted_rows(bounded_sample(df.repartition(3), 100, 255)) == sample
