"""Tests for secret detection and masking. All credentials are synthetic."""

import string
from random import Random

import pytest
from pyspark.sql import functions as F

from airlattice.llm import secrets
from tests.llm import brute_force
from tests.llm.support import (
    collect_column,
    preserves_clashing_columns,
    with_clashing_columns,
)


def test_rules_match_reference_patterns(texts):
    rng = Random(0)
    fragments = [
        *"=:'\" \n😀K",
        "ToKen",
        "api_key",
        "secret=",
        "AKIA",
        "ABCDEF",
        "0a" * 8,
        "x/y",
    ]
    cases = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    cases += [
        "token=secret: abcdefghij",
        "passwd:1234567",
        "AKIA" + "A" * 11,
        "f" * 31,
        "f" * 32,
    ]
    actual = collect_column(secrets.find_secrets(texts(*cases), classes=()), "secrets")
    expected = [brute_force.secrets(text) for text in cases]
    assert actual == expected
    assert {span[0] for spans in expected for span in spans} == set(secrets.RULE_KINDS)


def test_incremental_entropy_matches_brute_force(texts):
    rng = Random(0)
    cases = ["".join(rng.choices("aaabbcdef", k=length)) for length in range(1, 60)]
    result_df = texts(*cases).withColumn(
        "peak", secrets.peak_entropy(F.col("text"), "abcdef", 8)
    )
    assert collect_column(result_df, "peak") == [
        pytest.approx(brute_force.peak_entropy(c, 8)) for c in cases
    ]


@pytest.mark.parametrize(
    "characters", secrets.CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_detects_random_keys_inside_low_entropy_padding(texts, characters):
    rng = Random(0)
    keys = ["".join(rng.choices(characters.alphabet, k=40)) for _ in range(200)]
    cases = [f"é {'A' * 100}{key}{'A' * 100} é" for key in keys]
    actual = collect_column(secrets.find_secrets(texts(*cases)), "secrets")
    assert sum((characters.kind, 2, 242) in spans for spans in actual) >= 195


def test_allow_list_suppresses_entropy_matches_but_not_rule_matches(texts):
    allowed_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "src/main/java/org/quickly/BuzzWidgetFactory2",
        "3f2b8c1e-9a47-4d60-b5e3-7c18f0a2d946",
        string.ascii_letters,
        "sha256-Zk3Qw8Lm1Xv7Bn4Ty6Rp9Hs2Jd5Gc0Ua",
        "Zk3Qw8Lm1Xv7Bn4Ty6Rp9Hs2EXAMPLE",
    ]
    docs = texts(*allowed_texts, "password = changeme1")
    assert collect_column(secrets.mask_secrets(docs), "text") == [
        *allowed_texts,
        "[SECRET]",
    ]
    assert set(collect_column(secrets.mask_secrets(docs, allow_list=()), "text")) == {
        "[SECRET]"
    }


def test_rule_and_entropy_spans_match_brute_force(texts):
    rng = Random(0)

    def generate_fragment():
        alphabet = rng.choice(secrets.CHARACTER_CLASSES).alphabet
        key = "".join(rng.choices(alphabet, k=rng.randrange(15, 45)))
        return rng.choice(
            [key, key, " ", "/", "_", "Example", "sha1-", "token=", "plainWords"]
        )

    cases = ["".join(generate_fragment() for _ in range(8)) for _ in range(300)]
    cases.append("https://host.org/examples/Zk3Qw8Lm1Xv7Bn4Ty6Rp9Hs2Jd5Gc0Ua")
    actual = collect_column(secrets.find_secrets(texts(*cases)), "secrets")
    for text, spans in zip(cases, actual, strict=True):
        runs = brute_force.find_high_entropy_runs(
            text, secrets.CHARACTER_CLASSES, secrets.ALLOW_LIST
        )
        assert sorted(spans) == sorted([*brute_force.secrets(text), *runs])
    assert actual[-1]


def test_handles_edge_case_rows(texts):
    long_text = "😀 token=abcdefgh " * 20_000 + "z" * 300_000
    docs = with_clashing_columns(texts(None, "", long_text, long_text))
    result_df = secrets.find_secrets(docs)
    assert collect_column(result_df, "secrets") == [
        [],
        [],
        *[brute_force.secrets(long_text)] * 2,
    ]
    assert preserves_clashing_columns(
        result_df, but=["secrets"]
    ) and preserves_clashing_columns(secrets.mask_secrets(docs))
    masked = long_text.replace("token=abcdefgh", "[SECRET]")
    assert collect_column(secrets.mask_secrets(docs), "text") == [
        None,
        "",
        masked,
        masked,
    ]
    assert secrets.find_secrets(texts()).count() == 0
