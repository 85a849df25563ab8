"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airlattice.llm import jaccard, minhash
from airlattice.llm.minhash import SimilarityConfig
from tests.llm import brute_force
from tests.llm.support import preserves_clashing_columns, with_clashing_columns
from tests.support import collect_sorted_rows


@pytest.fixture
def family(prose):
    """Return texts for near-duplicate detection.

    Includes exact duplicates, edits above and below the similarity threshold, a chain of
    overlapping texts, texts that share one passage, and short texts.
    """
    rng = Random(0)
    base = prose(120).split()
    chain = prose(200).split()
    passage = prose(60)
    edited = []
    for n_edits in [0, 1, 1, 2, 3] * 10:
        edit_positions = rng.sample(range(120), n_edits)
        edited.append(
            " ".join(
                prose(1) if pos in edit_positions else w for pos, w in enumerate(base)
            )
        )
    chain_texts = [" ".join(chain[start : start + 100]) for start in range(0, 100, 8)]
    shared_passage_texts = [f"{prose(40)} {passage}" for _ in range(20)]
    return [
        *edited,
        *chain_texts,
        *shared_passage_texts,
        None,
        "",
        "?!",
        "?!",
        "!?",
        "One, two",
        "one TWO",
        "two one",
    ]


def test_clusters_and_pairs_match_brute_force(texts, family):
    expected = brute_force.cluster_by_jaccard(list(enumerate(family)))
    assert collect_sorted_rows(jaccard.jaccard_classes(texts(*family))) == expected

    pairs_df, members_df = jaccard.jaccard_pairs(texts(*family))
    canonical_ids = dict(members_df.collect())
    edges = brute_force.find_jaccard_pairs(family).items()
    canonical_pairs = {
        (*sorted([canonical_ids[a], canonical_ids[b]]), similarity)
        for (a, b), similarity in edges
    }
    assert collect_sorted_rows(pairs_df) == sorted(
        pair for pair in canonical_pairs if pair[0] != pair[1]
    )


def test_tiling_large_buckets_preserves_all_matches(
    texts, family, as_if_huge, monkeypatch, settings
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 6)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    expected = brute_force.cluster_by_jaccard(list(enumerate(family)))
    assert collect_sorted_rows(jaccard.jaccard_classes(texts(*family))) == expected


def test_matches_pairs_at_threshold_but_not_below(texts):
    def make_text(prefix, count):
        return " ".join(f"{prefix}w{n}" for n in range(count))

    at_threshold = [(n, size) for n in range(100) for size in (104, 84)]
    below_threshold = [(100, 104), (100, 83)]
    clusters_df = jaccard.jaccard_classes(
        texts(*(make_text(*args) for args in at_threshold + below_threshold))
    )
    assert [n_matches for _, _, n_matches in collect_sorted_rows(clusters_df)] == [
        1
    ] * 200 + [0, 0]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**25 * (1 - grid) ** 7
    assert SimilarityConfig().posterior(25, 32) == pytest.approx(
        density[80_000:].sum() / density.sum()
    )


def test_first_pruning_step_drops_dissimilar_pairs(prose):
    passage = prose(30)
    config = SimilarityConfig(tolerance=1e-6)
    shared_passage_texts = [f"{prose(100)} {passage}" for _ in range(50)]
    shingles = minhash.hash_shingles(
        pa.array([*shared_passage_texts, shared_passage_texts[0] + " more"]), 5
    )
    signatures = minhash.compute_signatures(*shingles, config.values)
    strict_steps = config.pruning_steps()
    for steps in (strict_steps[:1], strict_steps, SimilarityConfig().pruning_steps()):
        left, right = minhash.prune_pairs(signatures, *np.triu_indices(51, 1), steps)
        assert (left.tolist(), right.tolist()) == ([0], [50])


def test_unrelated_short_texts_share_no_lsh_band():
    shingles = minhash.hash_shingles(
        pa.array([f"w{number}" for number in range(5000)]), 5
    )
    assert len(np.unique(minhash.compute_signatures(*shingles, 5), axis=0)) == 5000


def test_rejects_lsh_config_with_insufficient_recall():
    with pytest.raises(ValueError, match="miss pairs"):
        SimilarityConfig(threshold=0.5)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, prose):
    long_text, other_text = prose(150_000), prose(30)
    rows = [
        (5, long_text),
        (5, long_text),
        (6, long_text + " x"),
        (7, long_text[:200_000]),
        (None, other_text),
        (9, None),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = jaccard.deduplicate_by_jaccard(docs)
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (5,),
        (7,),
        (9,),
        (None,),
    ]
    assert deduplicated_df.columns == docs.columns and preserves_clashing_columns(
        deduplicated_df
    )


def test_empty_input_returns_no_rows(texts):
    assert jaccard.deduplicate_by_jaccard(texts()).count() == 0
