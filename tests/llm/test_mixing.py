"""Tests for temperature-based source mixing."""

import math
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlattice.llm.mixing import MixConfig, mix_sources
from tests.llm.support import preserves_clashing_columns, with_clashing_columns
from tests.support import collect_sorted_rows

TOKEN_COUNTS = np.array([90_000, 9000, 1000])


@pytest.fixture
def skewed(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'a' WHEN id < 9900 THEN 'b' END AS source"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", source_expr, "repeat('w ', 10) AS text"
    )


def compute_sampling_weights(exponent):
    return TOKEN_COUNTS**exponent / (TOKEN_COUNTS**exponent).sum()


def test_mixture_meets_target_entropy_and_token_budgets(skewed):
    mixture = mix_sources(
        skewed, MixConfig(0.8, max_epochs=50, budget_ratio=1, blocks_per_source=500)
    )
    weights = compute_sampling_weights(mixture.exponent)
    assert -(weights * np.log(weights)).sum() / math.log(3) == pytest.approx(
        0.8, abs=1e-6
    )
    assert [row[2] for row in collect_sorted_rows(mixture.sources)] == pytest.approx(
        weights
    )

    sampled_rows = mixture.documents.collect()
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source, n_tokens, weight in zip(
        ["a", "b", None], TOKEN_COUNTS, weights, strict=True
    ):
        source_rows = [row for row in sampled_rows if row.source == source]
        max_block_tokens = 10 * max(
            Counter((row.block, row.epoch) for row in source_rows).values()
        )
        assert abs(10 * len(source_rows) - weight * 100_000) <= max_block_tokens
        epochs = weight * 100_000 / n_tokens
        sample_counts = set(Counter(row.doc_id for row in source_rows).values())
        assert sample_counts <= {math.floor(epochs), math.ceil(epochs)}
        assert all(0 < row.position <= 1 for row in source_rows)
        assert np.mean([row.position < 0.5 for row in source_rows]) == pytest.approx(
            0.5, abs=0.07
        )


def test_sample_matches_sequential_block_allocation(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id",
        "string(int(log10(id + 1))) AS source",
        "repeat('w ', 1 + id % 7) AS text",
    )
    mixture = mix_sources(docs, MixConfig(0.7, max_epochs=9, blocks_per_source=16))
    candidates_df = docs.selectExpr(
        "*",
        "pmod(xxhash64(0, doc_id), 16) AS block",
        "explode(sequence(0L, 9L)) AS epoch",
    ).selectExpr(
        "*", "shiftrightunsigned(xxhash64(0, source, epoch, block), 11) AS lot"
    )
    sorted_rows = sorted(candidates_df.collect(), key=lambda row: (row.epoch, row.lot))
    expected = []
    token_counts = Counter(
        row.source for row in docs.collect() for _ in row.text.split()
    )
    raw_weights = {
        source: count**mixture.exponent for source, count in token_counts.items()
    }
    for source, weight in raw_weights.items():
        remaining_budget = round(
            weight / sum(raw_weights.values()) * math.floor(1.25 * token_counts.total())
        )
        for _, rows in groupby(
            (row for row in sorted_rows if row.source == source), lambda row: row.lot
        ):
            block = list(rows)
            block_tokens = sum(len(row.text.split()) for row in block)
            expected += [(row.doc_id, row.epoch) for row in block] * (
                block_tokens / 2 < remaining_budget
            )
            remaining_budget -= block_tokens
    assert collect_sorted_rows(mixture.documents.select("doc_id", "epoch")) == sorted(
        expected
    )


def test_max_epochs_takes_precedence_over_target_entropy(skewed):
    mixture = mix_sources(skewed, MixConfig(1, max_epochs=3, budget_ratio=1))
    assert compute_sampling_weights(mixture.exponent)[2] * 100 == pytest.approx(
        3, abs=1e-5
    )
    assert (
        mixture.documents.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 3
    )


def test_sample_depends_on_seed_but_not_partitioning(skewed, as_if_huge):
    def collect_sample(docs, seed):
        return collect_sorted_rows(
            mix_sources(docs, MixConfig(seed=seed)).documents.select(
                "doc_id", "position"
            )
        )

    subset_df = skewed.where("doc_id % 20 = 0")
    assert (
        collect_sample(subset_df, 1)
        == collect_sample(subset_df.repartition(5), 1)
        != collect_sample(subset_df, 2)
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        *[(None, "a", "w " * 300_000)] * 2,
        (3, "mute", "?"),
    ]
    schema = "doc_id long, source string, text string"
    docs = with_clashing_columns(spark.createDataFrame(rows, schema))
    mixture = mix_sources(docs, MixConfig(budget_ratio=1))
    sampled_rows = collect_sorted_rows(
        mixture.documents.select("doc_id", "n_tokens", "epoch", "weight_")
    )
    assert sampled_rows == [
        (1, 0, 0, 1.0),
        (2, 0, 0, 1.0),
        *[(None, 300_000, 0, 1.0)] * 2,
    ]
    assert (
        preserves_clashing_columns(mixture.documents)
        and mixture.names["block"] == "block_"
    )
    empty_mixture = mix_sources(docs.limit(0))
    assert (
        mixture.exponent,
        empty_mixture.exponent,
        empty_mixture.documents.count(),
    ) == (1, 1, 0)
    with pytest.raises(ValueError, match="at most max_epochs"):
        MixConfig(budget_ratio=5)
