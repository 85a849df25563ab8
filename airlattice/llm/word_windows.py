"""Sliding word windows and their hashes for one shard of documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlattice.llm.batches import (
    Words,
    mix64,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)

_WHITE_SPACE = b" \t\n\v\f\r"
# Map whitespace to 0. NUL counts as a word byte, so remap it to the now unused space code.
_VERBATIM_BYTE_TABLE = bytes.maketrans(
    _WHITE_SPACE + b"\0", bytes(len(_WHITE_SPACE)) + b" "
)
_IS_WORD_BYTE = np.frombuffer(_VERBATIM_BYTE_TABLE, np.uint8) != 0
# Two odd multipliers give each window two independent hashes.
_HASH_BASES = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)


class Shard:
    """Rows of ``shard``, ``id`` and ``row``, sorted so that the order is the same in every task.

    Words are indexed across all documents, and a window's position is the index of its first word.
    Documents with a null id have no windows.
    """

    def __init__(self, rows: pa.Table, text: str, width: int):
        texts = pc.struct_field(rows["row"], [text]).fill_null("")
        rows = rows.append_column("text", texts)
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.width = width
        self.rows = rows["row"]
        self.ids = rows["id"].fill_null(0).to_numpy()
        self.has_id = rows["id"].is_valid().to_numpy()
        self.words = Words.of(rows["text"].combine_chunks(), _VERBATIM_BYTE_TABLE)
        self.holders = parent_indices(self.words.counts)

    def window_places(self) -> np.ndarray:
        counts = self.words.counts
        return ranges(
            sizes_to_offsets(counts)[:-1],
            (counts - self.width + 1).clip(0) * self.has_id,
        )

    def anchor_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and length of each run of consecutive windows with the same anchor.

        An anchor is the window's minimizer (smallest n-gram hash). It depends only on the
        window's words, so identical windows have identical anchors.
        """
        hashes = self.words.hashes()
        ngram_size = (self.width + 1) // 2
        ngram_hashes = hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= _HASH_BASES[0]
            ngram_hashes[:-offset] += hashes[offset:]
        minimizers = ngram_hashes.copy()
        for offset in range(1, self.width - ngram_size + 1):
            np.minimum(
                minimizers[:-offset], ngram_hashes[offset:], out=minimizers[:-offset]
            )
        positions = self.window_places()
        anchors = minimizers[positions]
        run_bounds = np.union1d(
            run_offsets(anchors), run_offsets(self.holders[positions])
        )
        return mix64(anchors[run_bounds[:-1]]), np.diff(run_bounds)

    def fingerprints(self, positions: np.ndarray) -> np.ndarray:
        """Return two rows of 64-bit hashes for the windows at ``positions``."""
        hashes = self.words.hashes()
        sums = np.zeros((len(_HASH_BASES), len(positions)), np.uint64)
        for offset in range(self.width):
            sums *= _HASH_BASES
            sums += hashes[offset:][positions]
        return mix64(sums)

    def stream(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and enclosed by single spaces, and the spaces' byte offsets."""
        words = self.words
        buffer = words.raw.copy()
        keep_mask = _IS_WORD_BYTE[words.raw]
        buffer[words.ends], keep_mask[words.ends] = ord(" "), True
        return b" " + buffer[keep_mask].tobytes(), sizes_to_offsets(
            words.ends - words.starts + 1
        )
