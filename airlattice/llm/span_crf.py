"""A semi-Markov conditional random field (CRF) that finds typed entity spans in lines of text.

It follows Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction"
(2004). A non-entity token scores 0. An entity's score is the sum of its span feature weights, plus
a transition weight if it directly follows another entity. An entity lies within one line and has at
most ``MAX_TOKENS`` tokens.

Scoring every span of every text would be too slow, so the model is a cascade (Weiss and Taskar,
"Structured Prediction Cascades", 2010). Its first stage, trained on the same examples, predicts the
odds that an entity starts at each token. Unlikely starts are pruned before full spans are scored.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from airlattice.llm.batches import mix64, sizes_to_offsets, slice_by_cost, ranges

MAX_TOKENS = 16
FEATURE_BITS = 18
# Minimum log-odds (about 1 in 150) for a token to be considered as an entity start.
MIN_SPAN_START_SCORE = -5.0
# Train the span model on at least this fraction of candidate starts, so it sees many negatives.
TRAINED_OPENINGS = 0.4

_SPACE, _LOWER, _UPPER, _DIGIT, _MARK = range(5)
# Code points from this value up, such as dashes and ideographs, are single-character tokens.
_SINGLE_FROM = 0x2000
_CHARACTER_CLASSES = np.array(
    [
        _DIGIT * (char in "0123456789")
        or _UPPER * char.isupper()
        or _LOWER * char.isalpha()
        or _MARK * (char == "\n" or not char.isspace())
        for char in map(chr, range(_SINGLE_FROM))
    ]
    + [_MARK],
    np.uint8,
)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVALID_SCORE = -1e4
_START_BATCH_SIZE = 2048

Entity = tuple[int, int, int]


class CrfWeights(NamedTuple):
    """Weights per hashed span feature and kind, per pair of kinds, and per span-start feature."""

    features: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray


class TokenSequence:
    """Lines tokenised into one sequence of alphanumeric runs and single other characters.

    Line breaks are tokens too, and two of them pad each end. ``starts``, ``ends`` and
    ``line_starts`` are code point offsets into that padded text. ``openings`` holds the indices of
    the candidate start tokens.
    """

    def __init__(self, lines: Sequence[str]):
        text = "\n".join(["\n", *lines, "\n"])
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        classes = _CHARACTER_CLASSES[np.minimum(codes, _SINGLE_FROM)]
        in_word = (classes != _SPACE) & (classes != _MARK)
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        self.line_starts = sizes_to_offsets([len(line) + 1 for line in lines]) + 2
        self.starts = np.flatnonzero((classes != _SPACE) & ~continues_word[:-1])
        self.ends = np.flatnonzero((classes != _SPACE) & ~continues_word[1:]) + 1

        def sum_per_token(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, self.starts, dtype=np.int64)

        lower, upper, digits = (
            sum_per_token(classes == char_class)
            for char_class in (_LOWER, _UPPER, _DIGIT)
        )
        is_word = in_word[self.starts]
        symbol = np.where(is_word, 0, codes[self.starts])
        self.spaced = np.append(False, self.starts[1:] > self.ends[:-1])
        self.outline = _hash_columns(symbol, digits > 0, lower + upper > 0)
        char_features = (lower > 0, upper.clip(0, 3), digits.clip(0, 24))
        self.shape = _hash_columns(symbol, classes[self.starts], *char_features)
        normalised = np.where(classes == _DIGIT, 1, codes | 0x20) * (classes != _SPACE)
        char_offsets = ranges(0, np.diff(self.starts, append=len(codes)))
        self.word = np.add.reduceat(
            _hash_columns(normalised, char_offsets) * (normalised > 0), self.starts
        )

        self.openings = np.flatnonzero(
            is_word | (symbol == ord("+")) | (symbol == ord("("))
        )
        self._closes = is_word
        self._breaks = np.flatnonzero(symbol == ord("\n"))

        # Prefix sums reduce any count over a span to one subtraction.
        digit_values = np.append(codes, [0, 0]).astype(np.int64) - ord("0")
        leading_value = sum(
            digit_values[self.starts + i] * 10 ** (2 - i) for i in range(3)
        )
        token_counts = {char: symbol == ord(char) for char in "@.-:()"} | {
            "digits": digits,
            "words": lower + upper > 0,
            "capitals": classes[self.starts] == _UPPER,
            "marks": ~is_word,
            "gaps": self.spaced,
            "over_255": (digits > 3) | ((digits == 3) & (leading_value > 255)),
        }
        self._before = {
            name: sizes_to_offsets(values) for name, values in token_counts.items()
        }
        digit_values = digit_values[: len(codes)][classes == _DIGIT]
        doubled = digit_values * 2 - 9 * (digit_values > 4)
        parity = np.arange(len(digit_values)) % 2
        self._luhn = np.stack(
            [
                sizes_to_offsets(np.where(parity == i, doubled, digit_values))
                for i in (0, 1)
            ]
        )

    def opening_features(self) -> np.ndarray:
        """Return hashed features for each candidate start, using two context tokens per side."""
        word, shape, spaced = (
            {offset: values[self.openings + offset] for offset in range(-2, 3)}
            for values in (self.word, self.shape, self.spaced)
        )
        templates = [
            (np.zeros(len(self.openings), np.uint64),),
            *((word[offset], shape[0]) for offset in (-1, 0, 1, 2)),
            (shape[0],),
            (word[-2], word[-1]),
            (shape[-1], spaced[0], shape[0]),
            (shape[0], spaced[1], shape[1]),
            (spaced[1], shape[1], spaced[2], shape[2]),
        ]
        return _feature_indices(templates)

    def opening_scores(self, weights: CrfWeights) -> np.ndarray:
        """Return the log-odds that an entity starts at each candidate in ``openings``."""
        return sum(weights.openings.take(row) for row in self.opening_features())

    def segments(self, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start and exclusive stop indices for spans starting at ``first``."""
        max_stop = np.minimum(
            first + MAX_TOKENS, self._breaks[np.searchsorted(self._breaks, first)]
        )
        for offset in range(0, max(len(first), 1), _START_BATCH_SIZE):
            batch_slice = slice(offset, offset + _START_BATCH_SIZE)
            counts = max_stop[batch_slice] - first[batch_slice]
            starts = np.repeat(first[batch_slice], counts)
            stops = ranges(first[batch_slice] + 1, counts)
            yield starts[self._closes[stops - 1]], stops[self._closes[stops - 1]]

    def features(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return hashed span features, with one row per feature and one column per span."""
        count = {
            name: prefix_sums[stop] - prefix_sums[first]
            for name, prefix_sums in self._before.items()
        }
        digits = count["digits"]
        words = count["words"]
        gaps = count["gaps"] - self.spaced[first]
        other_symbols = count["marks"] - sum(count[char] for char in "@.-:()")
        first_digit, end_digit = self._before["digits"][[first, stop]]
        checksum = (
            self._luhn[end_digit % 2, end_digit]
            - self._luhn[end_digit % 2, first_digit]
        )
        last = stop - 1
        shape = self.shape
        word = self.word
        spaced = self.spaced
        second = np.minimum(first + 1, last)
        penultimate = np.maximum(last - 1, first)
        shapes, coarse_shapes = (np.zeros(len(first), np.uint64) for _ in range(2))
        for offset in range(MAX_TOKENS):
            active = np.flatnonzero(first + offset < stop)
            token = first[active] + offset
            gap = spaced[token] & (offset > 0)
            shapes[active] = (shapes[active] + gap) * _HASH_BASE + shape[token]
            coarse_shapes[active] = (
                coarse_shapes[active] + gap
            ) * _HASH_BASE + self.outline[token]
        templates = [
            (np.zeros(len(first), np.uint64),),
            (shapes,),
            (coarse_shapes,),
            (stop - first, gaps),
            (digits.clip(0, 30), words.clip(0, 2)),
            (digits.clip(12, 20), checksum % 10 == 0, words > 0),
            ((digits >= 13) & (digits <= 19), checksum % 10 == 0, words > 0),
            (words, words - count["capitals"], digits > 0),
            (count["@"], count["."] > 0, gaps > 0, other_symbols),
            (count["."], count["over_255"] > 0, words > 0, gaps > 0),
            (count["-"], count[":"], count["("], count[")"]),
            (word[first],),
            (word[last],),
            (shape[first], spaced[second], shape[second]),
            (shape[penultimate], spaced[last], shape[last]),
            (self.outline[first - 1], spaced[first]),
            (self.outline[stop], spaced[stop]),
            (
                self.outline[first - 2],
                spaced[first - 1],
                self.outline[first - 1],
                spaced[first],
            ),
            (
                spaced[stop],
                self.outline[stop],
                spaced[stop + 1],
                self.outline[stop + 1],
            ),
            (word[first - 1],),
            (word[first - 2],),
            (word[first - 2], word[first - 1], shapes),
            (word[first - 1], shapes),
            (word[second], word[penultimate]),
            (word[penultimate],),
            (shape[last], spaced[stop], shape[stop]),
        ]
        return _feature_indices(templates)


def decode(lines: Sequence[str], weights: CrfWeights) -> Iterator[tuple[int, Entity]]:
    """Yield the line index and line-relative ``(kind, start, end)`` of each predicted entity."""
    tokens = TokenSequence(lines)
    # Prune entities that cannot outscore non-entity tokens even with the best transitions.
    min_scores = -weights.transitions.max(0).clip(0) - weights.transitions.max(1).clip(
        0
    )
    candidates = []
    is_likely_start = tokens.opening_scores(weights) >= MIN_SPAN_START_SCORE
    for first, stop in tokens.segments(tokens.openings[is_likely_start]):
        scores = _score_features(weights, tokens.features(first, stop))
        span_idx, kind = np.nonzero(scores > min_scores)
        columns = (first[span_idx], stop[span_idx], kind, scores[span_idx, kind])
        candidates += zip(*(column.tolist() for column in columns), strict=True)
    for first, stop, kind in find_best_segmentation(
        candidates, weights.transitions.tolist()
    ):
        line = (
            int(np.searchsorted(tokens.line_starts, tokens.starts[first], "right")) - 1
        )
        line_start = tokens.line_starts[line]
        yield line, (
            kind,
            int(tokens.starts[first] - line_start),
            int(tokens.ends[stop - 1] - line_start),
        )


def find_best_segmentation(
    segments: list[tuple[int, int, int, float]], transitions: list[list[float]]
) -> list[tuple[int, int, int]]:
    """Select the disjoint ``(first, stop, kind, score)`` segments with the highest total score.

    Ties go to the segmentation whose final segment sorts last, regardless of input order.
    """
    segments = sorted(segments)
    ending_at = defaultdict(list)
    stops = sorted({stop for _, stop, _, _ in segments}, reverse=True)
    totals = []
    backpointers = []
    best_nonadjacent = (0.0, -1)
    for segment_idx, (first, stop, kind, score) in enumerate(segments):
        while stops[-1] < first:
            best_nonadjacent = max(
                best_nonadjacent, *((totals[i], i) for i in ending_at[stops.pop()])
            )
        adjacent = [
            (totals[i] + transitions[segments[i][2]][kind], i) for i in ending_at[first]
        ]
        prev_total, prev_idx = max([best_nonadjacent, *adjacent])
        totals.append(prev_total + score)
        backpointers.append(prev_idx)
        ending_at[stop].append(segment_idx)
    path, (_, segment_idx) = [], max(
        [(0.0, -1), *((total, i) for i, total in enumerate(totals))]
    )
    while segment_idx >= 0:
        path.append(segments[segment_idx][:3])
        segment_idx = backpointers[segment_idx]
    return path[::-1]


def train(
    lines: Sequence[str],
    entities: Sequence[Sequence[Entity]],
    num_kinds: int,
    epochs: int = 4,
) -> CrfWeights:
    """Maximise the conditional likelihood of the gold entities with AdaGrad.

    A gold entity that matches no candidate segment is treated as non-entity tokens.
    """
    shapes = ((1 << FEATURE_BITS, num_kinds), (num_kinds, num_kinds), 1 << FEATURE_BITS)
    weights = CrfWeights(*(np.zeros(shape, np.float32) for shape in shapes))
    grad_sq_sums = CrfWeights(*(np.full_like(param, 0.1) for param in weights))
    lengths = np.array([len(line) + 1 for line in lines], np.int64)
    by_length = np.argsort(lengths, kind="stable")
    batches = [
        _TrainingBatch(
            [lines[i] for i in by_length[batch_slice]],
            [entities[i] for i in by_length[batch_slice]],
        )
        for batch_slice in slice_by_cost(lengths[by_length], 3000)
    ]
    rng = np.random.default_rng(0)
    if batches:
        features = np.hstack([batch.tokens.opening_features() for batch in batches])
        start_labels = np.concatenate([batch.opens for batch in batches])
        order = np.concatenate(
            [rng.permutation(len(start_labels)) for _ in range(epochs)]
        )
        for minibatch in np.array_split(order, len(order) // 256 + 1):
            feature_ids = features[:, minibatch]
            residuals = (
                0.5
                + np.tanh(weights.openings[feature_ids].sum(0) / 2) / 2
                - start_labels[minibatch]
            )
            unique_ids, inverse = np.unique(feature_ids, return_inverse=True)
            start_grad = np.bincount(
                inverse.ravel(), np.tile(residuals, len(feature_ids))
            )
            grad_sq_sums.openings[unique_ids] += start_grad**2
            weights.openings[unique_ids] -= (
                0.3 * start_grad / np.sqrt(grad_sq_sums.openings[unique_ids] + 1)
            )
    for batch in batches:
        batch.lay_out(weights)
    for _ in range(epochs):
        for i in rng.permutation(len(batches)):
            feature_ids, feature_grad, transition_grad = batches[i].gradient(weights)
            grad_sq_sums.features[feature_ids] += feature_grad**2
            weights.features[feature_ids] -= (
                0.5 * feature_grad / np.sqrt(grad_sq_sums.features[feature_ids])
            )
            grad_sq_sums.transitions[:] += transition_grad**2
            weights.transitions[:] -= (
                0.5 * transition_grad / np.sqrt(grad_sq_sums.transitions)
            )
    return weights


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on entity scores indexed by ``[line, first token, length - 1, kind]``.

    Returns each entity's marginal probability and each transition's expected count.
    """
    num_lines, seq_len, max_span_len, num_kinds = scores.shape
    # Log scores by position. Forward (alpha): paths that end in an entity of each kind, end in a
    # non-entity token, or are about to start each kind. Backward (beta): paths from there that
    # follow a non-entity token, follow an entity of each kind, or start with one.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, num_lines, seq_len + max_span_len + 1, num_kinds), _INVALID_SCORE
    )
    alpha_outside, beta_outside = np.zeros((2, num_lines, seq_len + 1))
    for t in range(seq_len):
        transition_scores = _logsumexp(alpha_end[:, t, :, None] + transitions, 1)
        alpha_start[:, t] = np.logaddexp(alpha_outside[:, t, None], transition_scores)
        alpha_outside[:, t + 1] = np.logaddexp(
            alpha_outside[:, t], _logsumexp(alpha_end[:, t], 1)
        )
        lags = np.arange(min(max_span_len, t + 1))
        alpha_end[:, t + 1] = _logsumexp(
            alpha_start[:, t - lags] + scores[:, t - lags, lags], 1
        )
    beta_end[:, seq_len] = 0
    for t in reversed(range(seq_len)):
        beta_start[:, t] = _logsumexp(
            scores[:, t] + beta_end[:, t + 1 : t + 1 + max_span_len], 1
        )
        beta_outside[:, t] = np.logaddexp(
            beta_outside[:, t + 1], _logsumexp(beta_start[:, t], 1)
        )
        transition_scores = _logsumexp(transitions + beta_start[:, t, None], 2)
        beta_end[:, t] = np.logaddexp(beta_outside[:, t + 1, None], transition_scores)
    log_z = beta_outside[:, 0, None, None, None]
    stops = np.arange(seq_len)[:, None] + np.arange(1, max_span_len + 1)
    span_probs = np.exp(
        alpha_start[:, :seq_len, None] + scores + beta_end[:, stops] - log_z
    )
    transition_probs = np.exp(
        alpha_end[:, :seq_len, :, None]
        + transitions
        + beta_start[:, :seq_len, None]
        - log_z
    )
    return span_probs, transition_probs.sum((0, 1))


class _TrainingBatch:
    """A batch of lines of similar length, with their segment features and gold labels."""

    def __init__(self, lines: Sequence[str], entities: Sequence[Sequence[Entity]]):
        self.tokens = TokenSequence(lines)
        self.entities = entities
        entities_by_line = zip(self.tokens.line_starts, entities, strict=False)
        starts = [
            line_start + start
            for line_start, line_entities in entities_by_line
            for _, start, _ in line_entities
        ]
        self.opens = np.isin(self.tokens.starts[self.tokens.openings], starts)

    def lay_out(self, weights: CrfWeights) -> None:
        """Build training segments from the gold starts and the top-scoring candidate starts."""
        tokens, entities = self.tokens, self.entities
        scores = tokens.opening_scores(weights)
        threshold = min(
            np.quantile([0, *scores], 1 - TRAINED_OPENINGS), MIN_SPAN_START_SCORE
        )
        segments = tokens.segments(tokens.openings[self.opens | (scores >= threshold)])
        first, stop = map(np.concatenate, zip(*segments, strict=True))
        self.features = tokens.features(first, stop)
        line_token_offsets = np.searchsorted(tokens.starts, tokens.line_starts)
        line = np.searchsorted(line_token_offsets, first, "right") - 1
        self.places = (line, first - line_token_offsets[line], stop - first - 1)
        self.extent = (len(entities), np.diff(line_token_offsets).max(), MAX_TOKENS)

        starts = tokens.starts[first]
        ends = tokens.ends[stop - 1]
        self.marked = [
            (segment, kind)
            for line_start, line_entities in zip(
                tokens.line_starts, entities, strict=False
            )
            for kind, start, end in line_entities
            for segment in np.flatnonzero(
                (starts == line_start + start) & (ends == line_start + end)
            )
        ]
        kind_by_stop = {stop[segment]: kind for segment, kind in self.marked}
        self.touching = [
            (kind_by_stop[first[segment]], kind)
            for segment, kind in self.marked
            if first[segment] in kind_by_stop
        ]

    def gradient(
        self, weights: CrfWeights
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the affected feature ids, their gradients and the transition gradients.

        Each gradient is the expected count minus the gold count.
        """
        scores = np.full((*self.extent, len(weights.transitions)), _INVALID_SCORE)
        scores[self.places] = _score_features(weights, self.features)
        span_probs, transition_grad = compute_marginals(scores, weights.transitions)
        residuals = span_probs[self.places]
        for gold_idx in self.marked:
            residuals[gold_idx] -= 1
        for gold_idx in self.touching:
            transition_grad[gold_idx] -= 1
        error_idx = np.flatnonzero(np.abs(residuals).max(1) > 1e-4)
        feature_ids, inverse = np.unique(
            self.features[:, error_idx], return_inverse=True
        )
        feature_grad = np.zeros((len(feature_ids), residuals.shape[1]))
        for row in inverse:
            np.add.at(feature_grad, row, residuals[error_idx])
        return feature_ids, feature_grad, transition_grad


def _score_features(weights: CrfWeights, features: np.ndarray) -> np.ndarray:
    return sum(weights.features.take(row, axis=0) for row in features)


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis, keepdims=True)
    return np.log(np.exp((values - max_value).clip(-50)).sum(axis)) + max_value.squeeze(
        axis
    )


def _feature_indices(templates: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    hashes = (
        _hash_columns(*columns, np.array(i)) for i, columns in enumerate(templates)
    )
    return np.stack([(row >> (64 - FEATURE_BITS)).astype(np.int32) for row in hashes])


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes = hashes * _HASH_BASE + column.astype(np.uint64)
    return mix64(hashes)
