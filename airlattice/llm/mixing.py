"""Mix sources by temperature sampling: smooth their token shares, then sample each to its budget.

Each source is hashed into a fixed number of blocks. The sampling plan uses only per-block token
counts, so documents are never sorted or grouped, regardless of source size.
All steps are DataFrame operations.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlattice.llm.expressions import unique_column_name, word_count
from airlattice.operators.joins import broadcast_or_salted_join
from airlattice.runtime import stash

ADDED_COLUMNS = ("n_tokens", "weight", "block", "epoch", "position")
HALVINGS_PER_PASS = 6
BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for source mixing.

    ``target_entropy`` is a fraction of the entropy of uniform weights. No source is repeated more
    than ``max_epochs`` times, even if the target is then missed. The total token budget is
    ``budget_ratio`` times the corpus token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_ratio: float = 1.25
    blocks_per_source: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget_ratio <= self.max_epochs:
            raise ValueError("budget_ratio must be positive and at most max_epochs")
        if self.blocks_per_source < 1:
            raise ValueError("blocks_per_source must be positive")


@dataclass(frozen=True)
class Mixture:
    """Mixing result: the fitted ``exponent``, weighted ``sources`` and sampled ``documents``.

    ``names`` maps each added column's default name to its actual name in ``documents``.
    """

    exponent: float
    sources: DataFrame
    documents: DataFrame
    names: dict[str, str]


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
) -> Mixture:
    """Weight each source by its token share raised to an exponent, and sample documents to match.

    Each source contributes as many full epochs as its budget allows, plus the blocks that fit from
    a final partial epoch, so it is within half a block of its budget. Blocks are permuted
    independently per epoch. Sampled documents keep their columns and gain ``n_tokens``, the source
    ``weight``, ``epoch``, ``block`` and ``position`` (0 to 1). Reading in ``position`` order
    interleaves sources evenly over the run. ``tokens`` defaults to the word count of ``text``.

    Null is treated as a regular source. Null and empty texts have zero tokens and are sampled with
    their block; a source without tokens has no weight and is excluded. Rows with the same key,
    including null, share a block. Long texts are never split, equally sized sources get equal
    weights, and empty input returns an empty mixture with exponent 1. Existing columns are never
    overwritten: added columns get trailing underscores on a name collision.
    """
    tokens = (
        word_count("text")
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(0))
    )
    # Wrap the source in a struct to make joins null-safe.
    source_key = F.struct(F.col(source).alias("name"))
    block = F.pmod(F.xxhash64(F.lit(config.seed), key), F.lit(config.blocks_per_source))
    blocks = stash(
        docs.select(
            source_key.alias("group"), block.alias("block"), tokens.alias("tokens")
        )
        .groupBy("group", "block")
        .agg(F.sum("tokens").alias("block_tokens"))
    )
    totals = stash(
        blocks.groupBy("group")
        .agg(F.sum("block_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    exponent = bisect_exponent(totals, config)
    budgets = _compute_token_budgets(totals, exponent, config)

    # Join on a fixed-width digest of the source name, so row count determines the plans' size.
    digest_col = unique_column_name(docs, "_group")
    plan_col = unique_column_name(docs, "_plan")
    plans = _compute_epoch_cutoffs(blocks, budgets, config).select(
        _digest(F.col("group")), "plan"
    )
    plans = stash(plans.toDF(digest_col, plan_col))
    docs_with_plan = broadcast_or_salted_join(
        docs.withColumn(digest_col, _digest(source_key)), plans, [digest_col]
    )
    plan = F.col(plan_col)
    column_names = {name: unique_column_name(docs, name) for name in ADDED_COLUMNS}
    epoch = F.col(column_names["epoch"])
    block_position = _shuffle_position(
        config, source_key, epoch, F.col(column_names["block"])
    )
    sampled_docs = (
        docs_with_plan.withColumns(
            dict(zip(column_names.values(), (tokens, plan.weight, block), strict=False))
        )
        .withColumn(
            column_names["epoch"], F.explode(F.sequence(F.lit(0), plan.whole_epochs))
        )
        .where((epoch < plan.whole_epochs) | (block_position <= plan.last_turn))
        .withColumn(
            column_names["position"],
            (epoch + block_position) / (plan.whole_epochs + plan.last_turn),
        )
        .drop(digest_col, plan_col)
    )
    sources = budgets.select(
        F.col("group.name").alias("source"), "tokens", "weight", "budget"
    )
    return Mixture(exponent, sources, sampled_docs, column_names)


def bisect_exponent(totals: DataFrame, config: MixConfig) -> float:
    """Bisect for the exponent at which smoothing reaches the target entropy or the epoch limit.

    As the exponent falls from 1 (proportional weights) to 0 (uniform weights), the entropy and the
    smallest source's epoch count both increase monotonically. One aggregation evaluates all
    possible midpoints of several bisection steps, so the sources, of which there may be millions,
    are never collected to the driver.
    """
    low, high = 0.0, 1.0
    n_intervals = 2**HALVINGS_PER_PASS
    for _ in range(BISECTION_PASSES):
        grid = [
            low + (high - low) * step / n_intervals for step in range(n_intervals + 1)
        ]
        criteria_met = _check_stopping_criteria(totals, grid, config)
        if criteria_met.get(high, True):
            break
        for _ in range(HALVINGS_PER_PASS):
            midpoint = (low + high) / 2
            low, high = (midpoint, high) if criteria_met[midpoint] else (low, midpoint)
    return high


def _check_stopping_criteria(
    totals: DataFrame, exponents: list[float], config: MixConfig
) -> dict[float, bool]:
    """Return whether each exponent reaches the target entropy or exceeds the epoch limit."""
    raw_weight = F.pow("tokens", "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = (
        config.budget_ratio
        * F.sum("tokens")
        * F.max(raw_weight / F.col("tokens"))
        / F.sum(raw_weight)
    )
    meets_target = entropy >= config.target_entropy * F.log(F.count("*")) - 1e-12
    results = (
        totals.withColumn("exponent", F.explode(F.lit(exponents)))
        .groupBy("exponent")
        .agg(meets_target | (epochs > config.max_epochs))
    )
    return dict(results.collect())


def _compute_token_budgets(
    totals: DataFrame, exponent: float, config: MixConfig
) -> DataFrame:
    raw_weight = F.pow("tokens", F.lit(exponent))
    total_weight, total_tokens = totals.agg(F.sum(raw_weight), F.sum("tokens")).first()
    budget = math.floor(config.budget_ratio * (total_tokens or 0))
    weighted = totals.withColumn("weight", raw_weight / (total_weight or 1.0))
    return weighted.withColumn("budget", F.round(F.col("weight") * budget).cast("long"))


def _compute_epoch_cutoffs(
    blocks: DataFrame, budgets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's weight, full epoch count and cutoff position in its partial epoch."""
    cumulative_window = Window.partitionBy("group").orderBy("turn")
    block_midpoint = (
        F.sum("block_tokens").over(cumulative_window) - F.col("block_tokens") / 2
    )
    return (
        blocks.join(budgets, "group")
        .withColumn("whole_epochs", F.expr("budget div tokens"))
        .withColumn(
            "turn",
            _shuffle_position(
                config, F.col("group"), F.col("whole_epochs"), F.col("block")
            ),
        )
        .withColumn("fits", block_midpoint < F.col("budget") % F.col("tokens"))
        .groupBy("group", "weight", "whole_epochs")
        .agg(
            F.max(F.when(F.col("fits"), F.col("turn")).otherwise(0.0)).alias(
                "last_turn"
            )
        )
        .select("group", F.struct("weight", "whole_epochs", "last_turn").alias("plan"))
    )


def _digest(source_key: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(source_key), 256))


def _shuffle_position(
    config: MixConfig, source_key: Column, epoch: Column, block: Column
) -> Column:
    """Return a block's pseudorandom position within its epoch, in the range (0, 1]."""
    block_hash = F.xxhash64(F.lit(config.seed), source_key, epoch, block)
    return (F.shiftrightunsigned(block_hash, 11) + 1) / 2**53
