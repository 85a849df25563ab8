"""Tests comparing chunked tokenizer alignment with a whole-text reference implementation."""

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlattice.llm import alignment
from airlattice.llm.alignment import align_tokenizers
from airlattice.llm.fragments import Fragment, Run, align_chunks, split_into_chunks
from airlattice.llm.queries import tokenizer_alignment_report
from airlattice.llm.vocabularies import VocabularyFile, load
from tests.llm import plain_alignment
from tests.llm.support import with_clashing_columns
from tests.support import to_arrow_table

EDGE_CASE_STRINGS = [
    *(
        "the",
        "internationalization",
        "'s",
        "'",
        "2024",
        ");",
        "é",
        "漢字",
        "😀",
        "\0",
        "\x1c",
    ),
    *(" ", " ", "    ", "\n", "\r\n", "\t", "\xa0", "\x85", chr(0x2003), chr(0x3000)),
    *("<|endoftext|>", "<s>", "</s>", "<0x41>"),
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_STRINGS), min_size=1, max_size=40).map(
    "".join
)
RUNS = st.builds(Run, st.integers(0, 9), st.binary(max_size=2), st.binary(max_size=2))
FRAGMENTS = st.builds(
    Fragment, RUNS, st.just(()), st.none(), st.booleans()
) | st.builds(
    Fragment, RUNS, st.lists(RUNS, max_size=2).map(tuple), RUNS, st.booleans()
)


@pytest.fixture(scope="module")
def files():
    return [VocabularyFile.read(name) for name in plain_alignment.TOKENIZER_FILES]


@given(FRAGMENTS, FRAGMENTS, FRAGMENTS)
def test_fragments_form_a_monoid(x, y, z):
    assert x.then(y).then(z) == x.then(y.then(z))
    assert x.then(Fragment()) == x
    assert Fragment().then(x) == x._replace(prefix=x.prefix._replace(start=0))


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_merged_chunks_match_whole_text_for_any_chunk_size(files, text, chunk_bytes):
    chunks = list(split_into_chunks(text.encode(), chunk_bytes))
    merged = reduce(Fragment.then, align_chunks(chunks, *map(load, files)))
    assert merged.is_lossless and merged.suffix == Run(len(text.encode()) + 1)
    _, *token_buffers = reduce(Run.then, merged.closed, merged.prefix)
    expected = [
        [token_id for *_, token_id in tokens] for tokens in plain_alignment.tokens(text)
    ]
    assert [
        np.frombuffer(buffer, "<u2").tolist() for buffer in token_buffers
    ] == expected


def test_span_without_restart_points_is_tokenized_at_most_twice():
    text = b"a b " * 100 + b"c" * 10_000 + b" d" * 100
    assert sum(len(chunk.context) for chunk in split_into_chunks(text, 50)) < 2 * len(
        text
    )


def test_fast_encoder_matches_reference_tokenizer(files):
    reference = plain_alignment.tokenizers()[0]
    encoder = load(files[0])
    assert all(
        len(reference.model.tokenize(entry)) == 1
        for entry in reference.get_vocab(False)
    )
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    for text in ("".join(f"{char}'s" for char in characters), " " * 1_100_000 + "a"):
        assert (
            encoder.encode(text).tolist()
            == reference.encode(f" {text}", add_special_tokens=False).ids
        )


@pytest.mark.parametrize("chunk_bytes", [1 << 15, 7], ids=["whole", "split"])
@pytest.mark.parametrize("pairs", [10**6, 0], ids=["broadcast", "shuffled"])
def test_groups_and_scores_match_reference(
    texts, prose, files, monkeypatch, as_if_huge, chunk_bytes, pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs)
    cases = [prose(n) for n in range(25)] + [
        "".join(EDGE_CASE_STRINGS),
        " ".join(EDGE_CASE_STRINGS),
        " ",
        "a",
    ]
    cases += [f"{prose(9)} lossy▁piece {prose(9)}", "▁", *["the same"] * 30]
    aligned = align_tokenizers(texts(*cases), *files, chunk_bytes=chunk_bytes, fan_in=3)
    assert sorted(row[1:] for row in aligned.groups().collect()) == [
        (doc_id, *group)
        for doc_id, text in enumerate(cases)
        for group in plain_alignment.groups(text)
    ]
    expected = plain_alignment.report(list(enumerate(cases)))
    assert sorted(row[1:] for row in aligned.summary().collect()) == [
        row[:-1] for row in expected
    ]


def test_handles_edge_case_inputs(spark, tmp_path, texts, prose, files):
    long_text = prose(90_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [(4, long_text), (5, f"{long_text[:70_000]}▁"), *[(6, "x" * 40_000)] * 2]
    pq.write_table(
        to_arrow_table(rows, "doc_id bigint, text string"),
        tmp_path / "documents.parquet",
    )
    actual = tokenizer_alignment_report(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(plain_alignment.report(rows))

    docs = with_clashing_columns(texts("one"))
    assert align_tokenizers(docs, *files).spelt().first().groups == "530|624"
    assert align_tokenizers(docs.limit(0), *files).summary().count() == 0
    with pytest.raises(ValueError, match="neither"):
        VocabularyFile.read("ranks.tiktoken")
