"""Measure term distribution divergence between the sources of each language.

Each source is represented as sorted arrays of term ids and counts, partitioned into blocks by id.
Each unordered source pair is compared once per block, using a galloping intersection to find the
terms present in both sources, in only one, or in neither. Terms absent from both all contribute
the same value, so the cost scales with the observed terms rather than the vocabulary size. All
calculations use exact integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlattice.functions import exprs
from airlattice.llm.batches import (
    Words,
    flatten_lists,
    sizes_to_offsets,
    parent_indices,
    slice_by_cost,
    run_offsets,
)
from airlattice.llm.expressions import null_to_empty
from airlattice.operators.joins import broadcast_or_salted_join
from airlattice.operators.ordering import number_rows
from airlattice.runtime import stash

# Fixed-point scale: shares (smoothed term probabilities) are stored in billionths.
SCALE = 10**9

_COUNT_BATCH_BYTES = 4 << 20
# A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalpha()
    for byte in range(256)
)
_SEPARATORS = bytes(byte for byte in range(256) if not _CASE_FOLD_TABLE[byte])
_GROUP_KEYS = ["lang", "source"]


class AuditConfig(NamedTuple):
    """Settings for the source divergence audit.

    A language's vocabulary contains the terms found in at least ``min_documents`` of its
    documents. ``smoothing`` is added to every term count, and up to ``top_terms`` terms are
    reported per source.

    ``block_terms`` and ``panel_sources`` control task size and do not affect results: a task holds
    two panels (batches) of ``panel_sources`` sources, with up to ``block_terms`` terms per source.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    block_terms: int = 1 << 16
    panel_sources: int = 8


@dataclass(frozen=True)
class AuditResult:
    """Two DataFrames with columns ``lang``, ``source``, ``item``, ``value`` and ``rank``.

    In ``pairs``, the items are the other sources of the same language. In ``terms``, they are the
    source's most overrepresented terms. Ranks start at 1 and follow descending value, with ties
    broken by the item's byte order.
    """

    pairs: DataFrame
    terms: DataFrame


class _SourceProfile(NamedTuple):
    """A source's sparse term shares in one block. ``floor`` is the share of a zero-count term."""

    source: str
    number: int
    ids: np.ndarray
    shares: np.ndarray
    floor: np.int64


def audit_sources(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> AuditResult:
    """Compare each source with the other sources of its language and with the language overall.

    Given ``V`` vocabulary terms that occur ``N`` times in total in a source, a term's share is
    ``p = 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``. The divergence between two
    sources is their triangular discrimination: the sum of ``floor((p - q) ** 2 / (p + q))`` over
    the vocabulary. It ranges from 0 to about ``2 * SCALE``.

    A null text, language or source is treated as an empty string. A source with no terms is
    included with a uniform distribution, and all divergences are 0 in a language with an empty
    vocabulary. Long texts are not truncated, and duplicate rows count as separate documents. Other
    columns are ignored, and empty input produces no rows.
    """
    if min(config._replace(smoothing=1)) < 1 or config.smoothing < 0:
        raise ValueError(
            "smoothing must not be negative, and all other rules must be positive"
        )
    columns = (
        null_to_empty(F.col(name).cast("string")) for name in (lang, source, text)
    )
    texts = docs.select(*columns).toDF(*_GROUP_KEYS, "text")
    counts = stash(
        texts.mapInArrow(
            _count_terms,
            "lang string, source string, term string, count bigint, documents bigint",
        )
        .groupBy(*_GROUP_KEYS, "term")
        .agg(*exprs("sum(count) AS count", "sum(documents) AS documents"))
    )
    frequent_terms = (
        counts.groupBy("lang", "term")
        .agg(*exprs("sum(count) AS lang_count", "sum(documents) AS documents"))
        .where(F.col("documents") >= config.min_documents)
        .drop("documents")
    )
    vocabulary = stash(
        number_rows(frequent_terms, ["lang"], ["term"], "id").drop("group_size")
    )
    profiles = _build_profiles(
        texts.select(*_GROUP_KEYS).distinct(), counts, vocabulary, config
    )
    return AuditResult(
        _compare_pairs(profiles, config), _overused_terms(profiles, vocabulary, config)
    )


def galloping_search(needles: np.ndarray, haystack: np.ndarray) -> np.ndarray:
    """Return the left insertion index of each needle in ``haystack``. Both must be sorted.

    Odd-indexed needles are located first, recursively. Each remaining search starts at the
    previous needle's position, doubles its stride until it overshoots, then bisects. The cost is
    logarithmic in the distance covered, so searching a long array for a few needles is cheap.
    """
    positions = np.zeros(len(needles), np.int64)
    if len(needles) > 1:
        positions[1::2] = galloping_search(needles[1::2], haystack)
        positions[2::2] = positions[1:-1:2]

    def advance(indices: np.ndarray, stride: int) -> np.ndarray:
        indices = indices[positions[indices] + stride <= len(haystack)]
        indices = indices[haystack[positions[indices] + stride - 1] < needles[indices]]
        positions[indices] += stride
        return indices

    active = [np.arange(0, len(needles), 2)]
    while len(active[-1]):
        active.append(advance(active[-1], 1 << len(active) - 1))
    for doublings in reversed(range(1, len(active) - 1)):
        advance(active[doublings], 1 << doublings - 1)
    return positions


def shares(counts: np.ndarray, smoothing: int, total: int) -> np.ndarray:
    """Return smoothed counts as fixed-point fractions of ``total``.

    Falls back to Python integers when int64 could overflow.
    """
    dtype = np.int64 if total * SCALE < 2**63 else object
    return (1 + (counts.astype(dtype) + smoothing) * SCALE // max(total, 1)).astype(
        np.int64
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document counts per group, a few megabytes of text at a time."""
    for batch in filter(len, batches):
        langs, sources = (
            batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        )
        group_ids = langs.astype(np.int64) << 32 | sources
        order = np.argsort(group_ids, kind="stable")
        for part in slice_by_cost(
            pc.binary_length(batch["text"]).to_numpy()[order], _COUNT_BATCH_BYTES
        ):
            yield _count_slice(batch.take(order[part]), group_ids[order[part]])


def _count_slice(docs: pa.RecordBatch, group_ids: np.ndarray) -> pa.RecordBatch:
    words = Words.of(docs["text"], _CASE_FOLD_TABLE)
    offsets = sizes_to_offsets(words.ends - words.starts).astype(np.int32)
    term_bytes = words.raw.tobytes().translate(_CASE_FOLD_TABLE, _SEPARATORS)
    terms = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, term_bytes))
    )
    terms = terms.dictionary_encode()
    keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32 | parent_indices(words.counts)
    )
    doc_offsets = run_offsets(keys)
    term_ids = keys[doc_offsets[:-1]] >> 32
    doc_ids = keys[doc_offsets[:-1]] & 0xFFFFFFFF
    group_offsets = run_offsets(
        term_ids << 32 | np.searchsorted(group_ids, group_ids)[doc_ids]
    )
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_ids[group_offsets[:-1]])
                for name in _GROUP_KEYS
            },
            "term": terms.dictionary.take(term_ids[group_offsets[:-1]]),
            "count": np.diff(doc_offsets[group_offsets]),
            "documents": np.diff(group_offsets),
        }
    )


def _build_profiles(
    sources: DataFrame, counts: DataFrame, vocabulary: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return one row per source and term id block, with sorted (possibly empty) ``entries``."""
    entries_expr = "sort_array(collect_list(struct(id, count, lang_count))) AS entries"
    blocks = stash(
        counts.join(vocabulary, ["lang", "term"])
        .groupBy(*_GROUP_KEYS, *exprs(f"(id - 1) div {config.block_terms} AS block"))
        .agg(*exprs(entries_expr, "sum(count) AS uses"))
    )
    lang_stats = vocabulary.groupBy("lang").agg(
        *exprs("count(*) AS size", "sum(lang_count) AS total")
    )
    numbered_sources = number_rows(sources, ["lang"], ["source"], "number", "sources")
    source_totals = blocks.groupBy(*_GROUP_KEYS).agg(*exprs("sum(uses) AS uses"))
    return (
        broadcast_or_salted_join(numbered_sources, stash(lang_stats), ["lang"], "left")
        .join(source_totals, _GROUP_KEYS, "left")
        .fillna(0, ["size", "total", "uses"])
        .selectExpr(
            "* EXCEPT (total, uses)",
            f"uses + {config.smoothing} * size AS mass",
            f"total + {config.smoothing} * size AS lang_mass",
            f"explode(sequence(0L, greatest(size - 1, 0) div {config.block_terms})) AS block",
        )
        .transform(stash)
        .join(blocks.drop("uses"), [*_GROUP_KEYS, "block"], "left")
        .withColumn("entries", F.coalesce("entries", F.array()))
    )


def _compare_pairs(profiles: DataFrame, config: AuditConfig) -> DataFrame:
    """Compute and rank the divergence of every source pair within a language.

    Sources are shuffled in panels so that one copy of an array is reused for several pairs.
    """
    arrays = profiles.selectExpr(
        *_GROUP_KEYS,
        "number",
        "mass",
        "block",
        f"least(size - block * {config.block_terms}, {config.block_terms}) AS block_size",
        "entries.id AS ids",
        "entries.count AS counts",
        f"(number - 1) div {config.panel_sources} AS panel",
        f"(sources - 1) div {config.panel_sources} AS last_panel",
    )
    left = arrays.selectExpr(
        "*", "panel AS low", "explode(sequence(panel, last_panel)) AS high"
    )
    right = arrays.selectExpr(
        "*", "explode(sequence(0L, panel)) AS low", "panel AS high"
    )
    cogroup_keys = ("lang", "block", "low", "high")
    return (
        left.groupBy(*cogroup_keys)
        .cogroup(right.toDF(*right.columns).groupBy(*cogroup_keys))
        .applyInArrow(
            lambda low_panel, high_panel: _compare_panels(
                low_panel, high_panel, config.smoothing
            ),
            "lang string, source string, item string, value bigint",
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(*exprs("sum(value) AS value"))
        .transform(_with_rank, "item")
    )


def _compare_panels(
    low_panel: pa.Table, high_panel: pa.Table, smoothing: int
) -> pa.Table:
    """Compare each unordered source pair once and emit a row for each direction."""
    lang = low_panel["lang"][0].as_py()
    block_size = low_panel["block_size"][0].as_py()
    rows = []
    for left, right in product(
        _unpack(low_panel, smoothing), _unpack(high_panel, smoothing)
    ):
        if left.number < right.number:
            pair = (left.source, right.source)
            value = _merge(left, right, block_size)
            rows += [(lang, *pair, value), (lang, *reversed(pair), value)]
    key_fields = dict.fromkeys([*_GROUP_KEYS, "item"], pa.string())
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(key_fields | {"value": pa.int64()}))
    )


def _unpack(panel: pa.Table, smoothing: int) -> Iterator[_SourceProfile]:
    (ids, sizes), counts = (
        flatten_lists(panel["ids"]),
        flatten_lists(panel["counts"])[0],
    )
    offsets = sizes_to_offsets(sizes)
    for i, row in enumerate(panel.select(["source", "number", "mass"]).to_pylist()):
        row_slice = slice(offsets[i], offsets[i + 1])
        term_shares = shares(np.append(counts[row_slice], 0), smoothing, row["mass"])
        yield _SourceProfile(
            row["source"],
            row["number"],
            ids[row_slice],
            term_shares[:-1],
            term_shares[-1],
        )


def _merge(left: _SourceProfile, right: _SourceProfile, block_size: int) -> int:
    """Sum a block's divergence over terms present in both sources, in only one, and in neither."""

    def sum_divergence(p: np.ndarray, q: np.ndarray) -> int:
        return int(np.sum((p - q) ** 2 // (p + q)))

    shorter, longer = sorted((left, right), key=lambda profile: len(profile.ids))
    positions = galloping_search(shorter.ids, longer.ids).clip(max=len(longer.ids) - 1)
    is_matched = longer.ids[positions] == shorter.ids
    matched_positions = positions[is_matched]
    num_absent = (
        block_size - len(shorter.ids) - len(longer.ids) + len(matched_positions)
    )
    return (
        sum_divergence(shorter.shares[is_matched], longer.shares[matched_positions])
        + sum_divergence(shorter.shares[~is_matched], longer.floor)
        + sum_divergence(shorter.floor, np.delete(longer.shares, matched_positions))
        + sum_divergence(shorter.floor, longer.floor) * num_absent
    )


def _overused_terms(
    profiles: DataFrame, vocabulary: DataFrame, config: AuditConfig
) -> DataFrame:
    def build_share_expr(count_col: str, total_col: str) -> str:
        return f"1 + CAST({count_col} + {config.smoothing} AS decimal(20, 0)) * {SCALE} div {total_col}"

    # Ids sort in term order, so break ties by id and join the vocabulary only for the top terms.
    return (
        profiles.selectExpr(*_GROUP_KEYS, "mass", "lang_mass", "inline(entries)")
        .withColumn("p", F.expr(build_share_expr("count", "mass")))
        .withColumn("q", F.expr(build_share_expr("lang_count", "lang_mass")))
        .where("p > q")
        .selectExpr(*_GROUP_KEYS, "id", "(p - q) * (p - q) div (p + q) AS value")
        .transform(_with_rank, "id")
        .where(F.col("rank") <= config.top_terms)
        .join(vocabulary, ["lang", "id"])
        .selectExpr(*_GROUP_KEYS, "term AS item", "value", "rank")
    )


def _with_rank(values: DataFrame, tie_break: str) -> DataFrame:
    window = Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), tie_break)
    return values.withColumn("rank", F.row_number().over(window))
