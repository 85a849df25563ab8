"""NumPy helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Lowercases A-Z and maps every word separator byte to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [len(keys) > 0]])
    )


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that cost about ``budget``. A single element may exceed it."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(sizes_to_offsets(costs)[:-1] // budget))
    )


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts sized for the CPU cache. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        texts[part]
        for part in slice_by_cost(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES)
    )


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def span_lists(sizes: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """Build lists of structs from the list sizes and the flat values of each field."""
    return list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), sizes
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the size of each list."""
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), sizes


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = run_offsets(batch[key].to_numpy())[-2]
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.Table.from_batches(pending)


class HashIndex(NamedTuple):
    """A sorted index of 64-bit hashes. A prefilter on the high bits rejects most non-members."""

    hashes: np.ndarray
    marks: np.ndarray
    shift: int

    @classmethod
    def of(cls, sorted_hashes: np.ndarray) -> "HashIndex":
        prefix_bits = len(sorted_hashes).bit_length() + 5
        prefilter = np.zeros(1 << prefix_bits, bool)
        prefilter[sorted_hashes >> (64 - prefix_bits)] = True
        return cls(sorted_hashes, prefilter, 64 - prefix_bits)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the positions of matches in the input and in the index."""
        candidates = np.flatnonzero(self.marks[(hashes >> self.shift).view(np.int64)])
        indices = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[indices] == hashes[candidates]
        return candidates[is_match], indices[is_match]


class Words(NamedTuple):
    """The words in a batch of texts as offsets into ``raw``, split like ``expressions.words``."""

    raw: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    octets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_table: bytes = _CASE_FOLD_TABLE) -> "Words":
        """Concatenate the texts' bytes, each preceded by a newline, and find the word boundaries.

        A custom ``fold_table`` changes the tokenization rule. It must also map newline to 0.
        """
        encoded = texts.cast(pa.large_binary()).to_pylist()
        raw = b"\n".join([b"", *encoded, b"\n" * 8])
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        folded = raw.translate(fold_table)
        in_word = np.frombuffer(folded, np.uint8) != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        counts = np.diff(np.searchsorted(starts, text_starts))
        octets = np.ndarray(len(folded) - 7, "<u8", folded, strides=1)
        return cls(
            np.frombuffer(raw, np.uint8), text_starts, starts, ends, counts, octets
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight lowercased bytes from each start offset into a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.packed(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_blocks)
            offsets = ranges(1, extra_blocks) * 8
            blocks = self.packed(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            block_hashes = mix64(mix64(blocks) + offsets.view(np.uint64))
            hashes[long_words] += np.add.reduceat(
                block_hashes, sizes_to_offsets(extra_blocks)[:-1]
            )
        return hashes

    def code_points(self, text_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``raw`` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.raw & 0xC0) == 0x80)
        starts = self.text_starts[text_idx]
        skipped = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, starts
        )
        return (offsets - starts - skipped).astype(np.int32)
