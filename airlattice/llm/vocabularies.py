"""A common interface to pretrained tokenizers: encode text to ids, and decode ids to bytes."""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in vocabulary
# files. The remaining bytes map, in order, to code points starting at U+0100.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# tiktoken fails on a run of a million whitespace characters.
_FAST_PATH_MAX_CHARS = 500_000


class Vocabulary(ABC):
    """A tokenizer in which every token id maps to a byte sequence."""

    def __init__(self, token_bytes: list[bytes]):
        self._token_bytes = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self._token_bytes).to_numpy()
        self.id_type = np.dtype("<u2" if len(token_bytes) <= 1 << 16 else "<u4")

    def __len__(self) -> int:
        return len(self.lengths)

    @abstractmethod
    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` with a leading space, treating special tokens as ordinary text."""

    def decode(self, ids: np.ndarray) -> bytes:
        """Return the concatenated bytes of the tokens."""
        _, offsets, content = self._token_bytes.take(ids).buffers()
        return content[: np.frombuffer(offsets, np.int64)[len(ids)]].to_pybytes()


class ByteLevelBpe(Vocabulary):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    If it uses the standard pre-tokenizer and its ids are in merge order, ``tiktoken`` produces the
    same ids four times as fast.
    """

    def __init__(self, content: bytes):
        self._content = content
        config = json.loads(content)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        vocab = config["model"]["vocab"]
        token_bytes = [
            token.translate(to_latin).encode("latin-1")
            for token in sorted(vocab, key=vocab.get)
        ]
        super().__init__(token_bytes)
        merge_ids = [
            vocab["".join(pair).replace(" ", "")] for pair in config["model"]["merges"]
        ]
        standard_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        is_plain = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        is_standard = standard_config.items() <= config["pre_tokenizer"].items()
        self._fast = None
        if is_plain and is_standard and merge_ids == sorted(merge_ids):
            single_byte_ids = np.flatnonzero(self.lengths == 1).tolist()
            ranks = {
                token_bytes[token_id]: token_id
                for token_id in [*single_byte_ids, *merge_ids]
            }
            self._fast = tiktoken.Encoding(
                "byte-level",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, text: str) -> np.ndarray:
        if self._fast and len(text) <= _FAST_PATH_MAX_CHARS:
            return self._fast.encode_to_numpy(f" {text}", disallowed_special=())
        return np.array(
            self._general.encode(f" {text}", add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        return tokenizer


class SentencePieceBpe(Vocabulary):
    """A SentencePiece BPE model, which adds the leading space itself."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)

        def token_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace("▁", " ").encode()

        super().__init__(
            [token_to_bytes(token_id) for token_id in range(model.vocab_size())]
        )

    def encode(self, text: str) -> np.ndarray:
        return self._model.encode_as_numpy(text)


class VocabularyFile(NamedTuple):
    """An in-memory tokenizer file, so that executors do not need a local copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "VocabularyFile":
        """Read a ``.json`` or ``.model`` file; ``TOKENIZER_DIR_ENV_VAR`` sets the default directory."""
        if not name.endswith((".json", ".model")):
            raise ValueError(
                f"{name} is neither a byte-level .json nor a SentencePiece .model"
            )
        return cls(
            name,
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes(),
        )


@lru_cache(maxsize=4)
def load(file: VocabularyFile) -> Vocabulary:
    """Load the tokenizer from a file, caching it per process."""
    return (ByteLevelBpe if file.name.endswith(".json") else SentencePieceBpe)(
        file.content
    )
