"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

The pruning test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from airlattice.llm.batches import Words, mix64, sizes_to_offsets, ranges

VALUES_PER_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection with MinHash LSH.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    A pair is a candidate if all ``band_values`` MinHash values match in any of the ``bands``. It
    is pruned once its probability of meeting the threshold falls below ``tolerance``. With the
    defaults, the false negative rate is under one in 100 million at exactly 0.8, and far lower
    above that. A lower threshold needs more or shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_values: int = 5
    tolerance: float = 1e-10

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_values) < 1:
            raise ValueError("shingle_words, bands and band_values must be positive")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (1 - self.threshold**self.band_values) ** self.bands > 1e-3:
            raise ValueError(
                "these bands would miss pairs at the threshold; use more or shorter"
            )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold, under a uniform prior.

        The similarity follows a Beta(n_matches + 1, n_compared - n_matches + 1) distribution,
        whose upper tail is computed as a binomial sum.
        """
        trials, p = n_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(n_matches + 1)
        )

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return each step's signature slice and the cumulative matches required to pass it."""
        steps = []
        for start in range(0, self.values, VALUES_PER_STEP):
            stop = min(start + VALUES_PER_STEP, self.values)
            passing_counts = (
                n for n in range(stop) if self.posterior(n, stop) >= self.tolerance
            )
            steps.append((slice(start, stop), next(passing_counts, stop)))
        return steps


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``width``-word shingle, and the shingle count per text.

    A shorter text is a single shingle. A text without words is hashed on its raw bytes.
    """
    words = Words.of(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    offsets = sizes_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ranges(offsets[:-1], words.counts)] = words.hashes()
    for text_index in np.flatnonzero(words.counts == 0).tolist():
        digest = blake2b(texts[text_index].as_buffer(), digest_size=8).digest()
        padded[offsets[text_index]] = int.from_bytes(digest)
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for i, multiplier in enumerate(odd_multipliers(width)):
        window_hashes += padded[i : i + len(window_hashes)] * multiplier
    counts = np.maximum(words.counts - width + 1, 1)
    return mix64(window_hashes[ranges(offsets[:-1], counts)]), counts


def compute_signatures(
    shingles: np.ndarray, counts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each text's MinHash signature, keeping one byte per permutation.

    Truncating the hashes can only add matches, so it never causes a pair to be pruned.
    """
    hashes32 = (shingles >> 32).astype(np.uint32)
    starts = sizes_to_offsets(counts)[:-1]
    permuted = np.empty_like(hashes32)
    min_hashes = np.empty((len(counts), n_permutations), np.uint32)
    for i, multiplier in enumerate(odd_multipliers(n_permutations).astype(np.uint32)):
        min_hashes[:, i] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
    # Mix before truncating, since a product's low bits depend only on the shingle's low bits.
    return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    steps: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass all ``pruning_steps``. Most fail the first step."""
    matches = np.zeros(len(left), np.int64)
    for hash_slice, min_matches in steps:
        matches += (signatures[left, hash_slice] == signatures[right, hash_slice]).sum(
            axis=1
        )
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, which permute fixed-width integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
