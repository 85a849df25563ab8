"""Sentence-level toxicity model trained on document-level labels (multiple-instance learning).

A sentence's summed feature weights give a hazard ``h``, and it is toxic with probability
``1 - exp(-h)``. A document is toxic if any sentence is, with a small leak term for unknown causes.
Under this noisy-OR model hazards are additive, and a sentence with no weighted feature adds zero.
Weak signals in clean sentences do accumulate: in one experiment, concatenated clean texts scored
0.19 at 77,000 words, 0.66 at 388,000 and 0.99 at 1.2 million. Use sentence scores for such texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.llm import minhash
from airlattice.llm.batches import (
    HashIndex,
    Words,
    mix64,
    parent_indices,
    span_lists,
    text_slices,
)
from airlattice.llm.expressions import null_to_empty
from airlattice.llm.tasks import bounded_sample, map_texts, apply_to_sample
from airlattice.runtime import stash

# Word prefixes of these byte lengths are features alongside the full word, to cover inflections.
STEM_BYTES = (4, 5, 6, 7)
# Minimum log-likelihood ratio against the base rate for a feature to be selected.
MIN_SIGNIFICANCE = 6.0
# A gamma prior keeps weights small, but leaves some weight on a predictive feature that only
# co-occurs with others in the sample.
L1_PENALTY = 0.3
PRIOR_COUNT = 0.05
BIAS_RANGE = (-4.0, 0.0)
LEAK_RANGE = (0.005, 5.0)
FIT_STEPS = 300
THRESHOLD = 0.5

_TOXICITY_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)


class ToxicityModel(NamedTuple):
    features: HashIndex
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_texts_per_class: int = 5000,
    max_chars_per_class: int = 10_000_000,
) -> ToxicityModel:
    """Fit a model on a sample of the labelled texts, capped per class by text and character count.

    Rows with a null key or label are ignored. Duplicate texts count once and take the majority
    label, with ties treated as toxic. Without toxic examples the model scores every text near 0.
    """
    content = null_to_empty(text)
    texts = docs.select(F.col(key).alias("id"), content.alias("text"))
    texts = texts.withColumns({"draw": F.xxhash64("text"), "chars": F.length("text")})
    votes = labels.select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("vote")
    ).dropna()
    # Sample on hashes and lengths only, so the label join does not shuffle the text.
    labelled = stash(
        texts.join(votes, "id")
        .groupBy("draw", "chars")
        .agg((F.avg("vote") >= 0.5).alias("toxic"))
    )
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    clean, toxic = (
        bounded_sample(
            labelled.where(condition), max_texts_per_class, max_chars_per_class
        )
        for condition in ("NOT toxic", "toxic")
    )
    sampled_labels = F.broadcast(clean.union(toxic).select("draw", "toxic"))
    sample = (
        texts.select("draw", "text")
        .join(sampled_labels, "draw")
        .dropDuplicates(["draw"])
    )
    fitted = apply_to_sample(
        sample,
        lambda table: _fit_sample(table, class_sizes),
        "features array<bigint>, weights array<double>, bias double, leak double",
    ).collect()[0]
    features = HashIndex.of(np.array(fitted.features, np.int64).view(np.uint64))
    return ToxicityModel(features, np.array(fitted.weights), fitted.bias, fitted.leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``toxicity``: a ``score`` from 0 to 1, and the flagged ``sentences`` as scored spans.

    Sentences that reach ``THRESHOLD`` are flagged, or the top-scoring ones if only the document
    does. The score depends solely on the full, untruncated text, so duplicate rows score the same.
    Null and empty texts are scored by the leak term alone. Empty input gives empty output. Other
    columns pass through, but an existing ``toxicity`` column is replaced.
    """
    return docs.withColumn(
        "toxicity",
        map_texts(text, lambda batch: _score_texts(batch, model), _TOXICITY_SCHEMA),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``THRESHOLD``.

    All columns pass through unchanged, and empty input gives empty output.
    """
    return docs.where(
        map_texts(
            text, lambda batch: _score_texts(batch, model), _TOXICITY_SCHEMA
        ).score
        < THRESHOLD
    )


def _hash_features(words: Words) -> Iterator[np.ndarray]:
    """Yield one array of per-word hashes for each feature type."""
    yield words.hashes()
    prefixes = words.packed(words.starts, words.ends - words.starts)
    for size in STEM_BYTES:
        yield mix64(prefixes << np.uint64(64 - 8 * size) | np.uint64(size))


def _split_sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each sentence's first word, and the sentence index of each word.

    A sentence ends at a line break, or at ".", "!" or "?" followed by a space.
    """
    raw = words.raw
    terminators = np.flatnonzero(
        (raw == ord(".")) | (raw == ord("!")) | (raw == ord("?"))
    )
    ends = np.concatenate(
        [
            np.flatnonzero(raw == ord("\n")),
            terminators[raw[terminators + 1] == ord(" ")],
        ]
    )
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[np.searchsorted(words.starts, ends)] = True
    return np.flatnonzero(is_start[:-1]), np.cumsum(is_start[:-1]) - 1


def _compute_hazards(evidence: np.ndarray, bias: float) -> np.ndarray:
    return np.logaddexp(0, bias + evidence) - np.logaddexp(0, bias)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    words = Words.of(texts)
    first_words, sentence_ids = _split_sentences(words)
    evidence = np.zeros(len(first_words))
    for hashes in _hash_features(words):
        positions, feature_ids = model.features.find(hashes)
        np.add.at(evidence, sentence_ids[positions], model.weights[feature_ids])
    candidates = np.flatnonzero(evidence)
    hazards = _compute_hazards(evidence[candidates], model.bias)
    text_ids = parent_indices(words.counts)[first_words[candidates]]
    scores = -np.expm1(-model.leak - np.bincount(text_ids, hazards, len(texts)))

    probs = -np.expm1(-hazards)
    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, text_ids, probs)
    is_flagged = (scores[text_ids] >= THRESHOLD) & (
        probs >= np.minimum(max_probs[text_ids], THRESHOLD)
    )
    flagged = candidates[is_flagged]
    text_ids = text_ids[is_flagged]
    last_words = np.append(first_words[1:], len(words.starts)) - 1
    sentences = span_lists(
        np.bincount(text_ids, minlength=len(texts)),
        start=words.code_points(text_ids, words.starts[first_words[flagged]]),
        end=words.code_points(text_ids, words.ends[last_words[flagged]]),
        score=probs[is_flagged],
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), sentences], ["score", "sentences"]
    )


def _fit_sample(sample: pa.Table, class_sizes: dict[bool, int]) -> pa.RecordBatch:
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    keep_mask = _deduplicate_within_class(texts, is_toxic)
    features = HashIndex.of(
        _select_features(texts.filter(keep_mask), is_toxic[keep_mask])
    )
    matched_sentences, matched_features, text_ids = (
        [np.zeros(0, np.int64)] for _ in range(3)
    )
    text_offset = sentence_offset = 0
    for batch in text_slices(texts):
        words = Words.of(batch)
        first_words, sentence_ids = _split_sentences(words)
        for hashes in _hash_features(words):
            positions, feature_ids = features.find(hashes)
            matched_sentences.append(sentence_ids[positions] + sentence_offset)
            matched_features.append(feature_ids)
        text_ids.append(parent_indices(words.counts)[first_words] + text_offset)
        text_offset = text_offset + len(batch)
        sentence_offset = sentence_offset + len(first_words)

    # Reweight the sample to match the class distribution of all labelled texts.
    sample_counts = np.bincount(is_toxic, minlength=2)
    sample_weights = (
        np.array([class_sizes.get(label, 0) for label in (0, 1)])
        / sample_counts.clip(1)
    )[is_toxic.astype(int)]
    sample_weights *= len(is_toxic) / max(sample_weights.sum(), 1)
    candidates, candidate_indices = np.unique(
        np.concatenate(matched_sentences), return_inverse=True
    )
    bags = _TrainingBags(
        candidate_indices,
        np.concatenate(matched_features),
        np.concatenate(text_ids)[candidates],
        is_toxic,
    )
    weights, bias, leak = _maximise_likelihood(
        bags, sample_weights, len(features.hashes)
    )
    is_active = weights > 0
    return pa.record_batch(
        {
            "features": [features.hashes[is_active].view(np.int64)],
            "weights": [weights[is_active]],
            "bias": [bias],
            "leak": [leak],
        }
    )


def _deduplicate_within_class(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Mask out near-duplicates within each class, which would make all their words look predictive."""
    signatures = [
        minhash.compute_signatures(*minhash.hash_shingles(batch, 3), 12)
        for batch in text_slices(texts)
    ]
    bands = (
        np.vstack([np.zeros((0, 12), np.uint8), *signatures]).view(np.uint32)
        + is_toxic[:, None]
    )
    is_first = np.ones(len(texts), bool)
    for keys in bands.T:
        is_first &= np.isin(
            np.arange(len(texts)), np.unique(keys, return_index=True)[1]
        )
    return is_first


def _select_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the hashes of features that are significantly overrepresented in toxic texts."""
    occurrences, text_offset = defaultdict(list), 0
    for batch in text_slices(texts):
        words = Words.of(batch)
        text_ids = parent_indices(words.counts) + text_offset
        for feature_type, hashes in enumerate(_hash_features(words)):
            first_indices = np.unique(
                hashes + text_ids.view(np.uint64), return_index=True
            )[1]
            occurrences[feature_type].append(
                (hashes[first_indices], is_toxic[text_ids[first_indices]])
            )
        text_offset += len(batch)

    selected = [np.zeros(0, np.uint64)]
    for chunks in occurrences.values():
        hashes, in_toxic = map(np.concatenate, zip(*chunks, strict=True))
        candidates, toxic_counts = np.unique(hashes[in_toxic], return_counts=True)
        hashes.sort()
        doc_counts = np.searchsorted(hashes, candidates, "right") - np.searchsorted(
            hashes, candidates
        )
        toxic_rate = (toxic_counts + 0.1) / (doc_counts + 0.2)
        base_rate = (toxic_counts.sum() + 1) / (len(hashes) + 2)
        clean_counts = doc_counts - toxic_counts
        llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        selected.append(
            candidates[(toxic_rate > base_rate) & (llr >= MIN_SIGNIFICANCE)]
        )
    return np.unique(np.concatenate(selected))


class _TrainingBags(NamedTuple):
    """(``sentence``, ``feature``) occurrence pairs, each sentence's ``text`` index, and labels."""

    sentence: np.ndarray
    feature: np.ndarray
    text: np.ndarray
    toxic: np.ndarray


def _maximise_likelihood(
    bags: _TrainingBags, sample_weights: np.ndarray, feature_count: int
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights, the bias and the leak with resilient backpropagation (Rprop).

    Each parameter's step size grows while its gradient keeps its sign, and halves when it flips.
    """
    params = np.concatenate([np.ones(feature_count), [-3.0, -4.0]])
    lower, upper = np.array(
        [*[(0, np.inf)] * feature_count, BIAS_RANGE, np.log(LEAK_RANGE)]
    ).T
    step_size = np.full_like(params, 0.1)
    direction = np.zeros_like(params)
    for _ in range(FIT_STEPS):
        weights = params[:-2]
        bias = params[-2]
        leak = np.exp(params[-1])
        evidence = np.bincount(bags.sentence, weights[bags.feature], len(bags.text))
        hazard = leak + np.bincount(
            bags.text, _compute_hazards(evidence, bias), len(bags.toxic)
        )
        text_grad = sample_weights * np.where(
            bags.toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0
        )
        sentence_grad = text_grad[bags.text] / (1 + np.exp(-bias - evidence))
        weight_grad = np.bincount(
            bags.feature, sentence_grad[bags.sentence], feature_count
        )
        bias_grad = sentence_grad.sum() - text_grad[bags.text].sum() / (
            1 + np.exp(-bias)
        )
        prior_grad = L1_PENALTY - PRIOR_COUNT / (weights + 1e-9)
        grad_sign = np.sign(
            np.concatenate([weight_grad + prior_grad, [bias_grad, text_grad.sum()]])
        )
        sign_flipped = grad_sign * direction < 0
        same_sign = grad_sign * direction > 0
        step_size = (
            step_size * np.select([sign_flipped, same_sign], [0.5, 1.2], 1)
        ).clip(max=0.2)
        direction = np.where(sign_flipped, 0, grad_sign)
        params = (params - direction * step_size).clip(lower, upper)
    return params[:-2], float(params[-2]), float(np.exp(params[-1]))
