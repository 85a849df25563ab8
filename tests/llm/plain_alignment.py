"""Reference token alignment using full texts, each tokenizer's own library and per-byte labels."""

import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.brute_force import sha256

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@cache
def tokenizers():
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES
    )
    byte_tokenizer = Tokenizer.from_file(a_path)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=b_path)


def tokens(text):
    """Return a list of ``(start, end, id)`` tokens for each tokenizer.

    Both lists are empty if the SentencePiece tokens do not reconstruct the text.
    """
    if not text:
        return [], []
    byte_tokenizer, sp_model = tokenizers()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_model.id_to_piece(b_ids), strict=True)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return [], []
    return tuple(
        [
            (*span, token_id)
            for span, token_id in zip(
                pairwise([0, *accumulate(map(len, subwords))]), ids
            )
        ]
        for ids, subwords in ((a_encoding.ids, a_encoding.tokens), (b_ids, pieces))
    )


def groups(text):
    """Return ``(start, end, a_ids, b_ids)`` for each span between shared token boundaries."""
    a, b = tokens(text)
    boundaries = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
    aligned_groups = [(*span, [], []) for span in pairwise([0, *boundaries])]
    group_by_offset = [group for group in aligned_groups for _ in range(*group[:2])]
    for side, side_tokens in ((2, a), (3, b)):
        for start, _, token_id in side_tokens:
            group_by_offset[start][side].append(token_id)
    return aligned_groups


def report(rows):
    """Yield the expected alignment report row for each ``(id, text)`` pair."""

    def get_overlapping_pairs(text):
        by_byte = (
            [token for token in side for _ in range(*token[:2])]
            for side in tokens(text)
        )
        return [(a[2], b[2]) for a, b in set(zip(*by_byte, strict=True))]

    doc_pairs = [get_overlapping_pairs(text) for _, text in rows]
    counts = Counter(pair for pairs in doc_pairs for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, text), pairs in zip(rows, doc_pairs, strict=True):
        id_groups = [group[2:] for group in groups(text)]
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in id_groups
        )
        sizes = (
            *(sum(len(group[side]) for group in id_groups) for side in (0, 1)),
            len(id_groups),
        )
        top_pair_count = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        yield doc_id, *sizes, len(pairs), top_pair_count, sum(
            map(counts.get, pairs)
        ), serialised and sha256(serialised)
