"""Split text into byte ranges and align two tokenisations of each. Alignments form a monoid.

Offsets are byte positions in the text with one space prepended. A *boundary* is an offset where
both tokenizers end a token, and the tokens between two boundaries form a *group*. A *restart
point* is a space or line feed that follows a non-whitespace character: both kinds of tokenizer
encode the text on either side of it independently.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airlattice.llm.batches import sizes_to_offsets, ranges, run_offsets
from airlattice.llm.vocabularies import Vocabulary

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_PATTERN = re.compile("|".join(map(chr, _UNICODE_SPACES)).encode())
_ENCODE_BATCH_SIZE = 4096


class Run(NamedTuple):
    """Packed consecutive token ids from each tokenizer. ``start`` is the preceding boundary."""

    start: int = 0
    a: bytes = b""
    b: bytes = b""

    def then(self, other: "Run") -> "Run":
        return Run(self.start, self.a + other.a, self.b + other.b)


class Fragment(NamedTuple):
    """A partial alignment of the tokens that end within a byte range.

    ``prefix`` holds the tokens up to the first boundary; their group may start in an earlier range.
    ``closed`` holds complete groups, and ``suffix`` holds the tokens after the last boundary. A
    range with no boundary has only a prefix. ``Fragment()`` is the identity element for ``then``.
    """

    prefix: Run = Run()
    closed: tuple[Run, ...] = ()
    suffix: Run | None = None
    is_lossless: bool = True

    def then(self, other: "Fragment") -> "Fragment":
        """Concatenate this fragment with the next one. The operation is associative."""
        is_lossless = self.is_lossless and other.is_lossless
        if self.suffix is None:
            return Fragment(
                self.prefix.then(other.prefix), other.closed, other.suffix, is_lossless
            )
        joined_run = self.suffix.then(other.prefix)
        if other.suffix is None:
            return Fragment(self.prefix, self.closed, joined_run, is_lossless)
        return Fragment(
            self.prefix,
            (*self.closed, joined_run, *other.closed),
            other.suffix,
            is_lossless,
        )


class Chunk(NamedTuple):
    """The offset range ``(low, high]``, with enough ``context`` to tokenise it.

    ``context`` is a slice of the text starting at byte ``origin``.
    """

    origin: int
    low: int
    high: int
    context: bytes


def split_into_chunks(text: bytes, chunk_bytes: int) -> Iterator[Chunk]:
    """Split text at multiples of ``chunk_bytes``, even inside a word, token or character.

    Each chunk's context extends to the surrounding restart points. A segment with no restart point
    must be tokenised whole, so it is split at most once to avoid tokenising it many times.
    """
    raw = np.frombuffer(text, np.uint8)
    is_separator = (raw == ord(" ")) | (raw == ord("\n"))
    inner_restarts = (
        np.flatnonzero(_non_whitespace_mask(text)[:-1] & is_separator[1:]) + 2
    )
    restarts = np.concatenate([[0], inner_restarts, [len(text) + 1]])
    splits = np.arange(0, len(text) + 1, chunk_bytes)
    splits = splits[
        np.unique(np.searchsorted(restarts, splits, "right"), return_index=True)[1]
    ]
    for low, high in pairwise([*splits.tolist(), len(text) + 1]):
        # Include the character before the restart point to absorb the space the encoder prepends.
        origin = max(int(restarts[np.searchsorted(restarts, low, "right") - 1]) - 2, 0)
        while origin and text[origin] & 0xC0 == 0x80:
            origin -= 1
        yield Chunk(
            origin,
            low,
            high,
            text[origin : restarts[np.searchsorted(restarts, high)] - 1],
        )


def align_chunks(
    chunks: Sequence[Chunk], vocab_a: Vocabulary, vocab_b: Vocabulary
) -> list[Fragment]:
    """Tokenise each chunk's context with both vocabularies, keeping tokens that end in its range.

    Most words repeat, so segments between restart points are deduplicated before tokenising.
    """
    joined = b" ".join([b"", *(chunk.context for chunk in chunks)])
    chunk_starts = sizes_to_offsets([len(chunk.context) + 1 for chunk in chunks])
    is_split = np.zeros(len(joined) + 1, bool)
    is_split[1:-1] = _non_whitespace_mask(joined)[:-1] & (
        np.frombuffer(joined, np.uint8)[1:] == ord(" ")
    )
    is_split[chunk_starts] = True
    splits = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(joined)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ).dictionary_encode()
    encoded = [
        (vocab, *_encode_substrings(segments.dictionary, vocab))
        for vocab in (vocab_a, vocab_b)
    ]

    def align(chunk: Chunk, segment_ids: np.ndarray) -> Fragment:
        encodings = []
        for vocab, all_ids, starts, counts in encoded:
            token_counts = counts.take(segment_ids)
            if not (chunk.context and token_counts.all()):
                return Fragment(is_lossless=False)
            ids = all_ids.take(ranges(starts.take(segment_ids), token_counts))
            encodings.append((ids, vocab.lengths.take(ids).cumsum()))
        return _build_fragment(chunk, encodings)

    chunk_segment_ids = np.split(
        segments.indices.to_numpy(), splits.searchsorted(chunk_starts[1:-1])
    )
    return list(map(align, chunks, chunk_segment_ids))


def _non_whitespace_mask(text: bytes) -> np.ndarray:
    """Return a mask of the bytes after which a space or line feed would be a restart point."""
    mask = np.frombuffer(text, np.uint8) > ord(" ")
    mask[[match.end() - 1 for match in _UNICODE_SPACE_PATTERN.finditer(text)]] = False
    return mask


def _encode_substrings(segments: pa.Array, vocab: Vocabulary) -> tuple[np.ndarray, ...]:
    """Return the flattened token ids, plus each segment's start index and token count.

    A segment that fails the encode/decode round trip gets no tokens.
    """
    _, offsets, content = segments.buffers()
    offsets, content = (
        np.frombuffer(offsets, np.int64, len(segments) + 1),
        content.to_pybytes(),
    )
    sizes = np.diff(offsets)
    num_prefix_tokens = len(vocab.encode("a"))

    def encode(start: int, end: int) -> list[np.ndarray]:
        text = content[offsets[start] : offsets[end]]
        # Add a dummy letter to absorb the space the encoder prepends.
        ids = vocab.encode("a" + text.decode(errors="replace"))[num_prefix_tokens:]
        if vocab.decode(ids) == text:
            return [ids]
        if end - start > 1:
            return [part for i in range(start, end) for part in encode(i, i + 1)]
        sizes[start] = 0
        return [ids[:0]]

    # Segments are encoded in concatenated batches. One with trailing whitespace must end its batch.
    ends_in_whitespace = np.flatnonzero(~_non_whitespace_mask(content)[offsets[1:] - 1])
    batch_offsets = np.union1d(
        run_offsets(offsets[:-1] // _ENCODE_BATCH_SIZE), ends_in_whitespace + 1
    ).tolist()
    ids = np.concatenate(
        [part for bounds in pairwise(batch_offsets) for part in encode(*bounds)]
    )
    starts = sizes_to_offsets(vocab.lengths.take(ids)).searchsorted(
        sizes_to_offsets(sizes)
    )
    return ids.astype(vocab.id_type), starts[:-1], np.diff(starts)


def _build_fragment(
    chunk: Chunk, encodings: list[tuple[np.ndarray, np.ndarray]]
) -> Fragment:
    """Split both (token ids, end offsets) encodings at the chunk's first and last boundaries."""

    def build_run(start: int, low: int, high: int) -> Run:
        bounds = (low - chunk.origin, high - chunk.origin)
        parts = (
            ids[slice(*ends.searchsorted(bounds, "right"))] for ids, ends in encodings
        )
        return Run(start, *(part.tobytes() for part in parts))

    (_, ends_a), (_, ends_b) = encodings
    is_end_a = np.zeros(len(chunk.context) + 2, bool)
    is_end_a[ends_a] = True
    boundaries = ends_b[is_end_a[ends_b]] + chunk.origin
    boundaries = boundaries[
        slice(*boundaries.searchsorted((chunk.low, chunk.high), "right"))
    ]
    if not len(boundaries):
        return Fragment(build_run(0, chunk.low, chunk.high))
    first = int(boundaries[0])
    last = int(boundaries[-1])
    closed = (build_run(first, first, last),) * (first < last)
    return Fragment(
        build_run(0, chunk.low, first), closed, build_run(last, last, chunk.high)
    )
