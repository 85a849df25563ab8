"""Find and remove passages in training texts that match benchmark items.

One suffix automaton is built on the executors for each shard of the items. Texts are then scanned
without a shuffle, one automaton per pass, and only the matches from a pass are materialized.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlattice.llm import expressions
from airlattice.llm.batches import (
    HashIndex,
    Words,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    span_lists,
)
from airlattice.llm.expressions import (
    merge_spans,
    null_to_empty,
    replace_spans,
    unique_column_name,
)
from airlattice.llm.suffix_automaton import SuffixAutomaton
from airlattice.llm.tasks import map_texts
from airlattice.operators import joins
from airlattice.runtime import stash, stash_observed

# The ellipsis counts as a word, so the text around a redaction cannot join to form a new match.
REDACTION_MARKER = "[…]"

_CHUNKS_PER_SHARD = 16
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PASSAGES_SCHEMA = f"n_words bigint, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}, items array<string>"


class DecontaminationConfig(NamedTuple):
    """Match thresholds and shard size for decontamination.

    A match must have at least ``match_words`` words or cover ``item_coverage`` of its item.
    ``shard_words`` sets the size of each automaton, which takes about 100 bytes per word to
    broadcast and ten times that to build, and costs one pass over the texts.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    shard_words: int = 500_000


def find_contaminated_passages(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    text: str = "text",
    output: str = "passages",
) -> DataFrame:
    """Add a struct of each text's matches against ``items``, a table of ``item_id`` and ``text``.

    The struct holds ``n_words``, the matches that satisfy ``config`` as merged ``word_spans`` and
    as code point ``spans``, and the ids of the matching ``items`` as sorted distinct strings.
    Word comparison ignores ASCII case and the separators between words.

    Null and empty texts have no words, in both documents and items. A null item id is reported as
    the empty string, and items with the same text are all reported. Long texts and items are not
    truncated, and duplicate rows each get a result. With no items nothing matches, and empty input
    produces no rows. Other columns pass through, but an existing ``output`` column is replaced.
    """
    if config.match_words < 1 or not 0 < config.item_coverage <= 1:
        raise ValueError(
            "match_words must be positive and item_coverage above 0 and at most 1"
        )
    *broadcast_fns, broadcast_last = _build_shards(items, config)
    shard_hits = []
    for broadcast_shard in broadcast_fns:
        shard = broadcast_shard()
        hit = map_texts(text, partial(_match_shard, shard), _PASSAGES_SCHEMA).alias(
            "hit"
        )
        hits = docs.select(F.col(text).alias("text"), hit).where("size(hit.spans) > 0")
        shard_hits.append(stash(hits.select(_digest("text").alias("digest"), "hit")))
        shard.destroy()
    last_hit = map_texts(
        text, partial(_match_shard, broadcast_last()), _PASSAGES_SCHEMA
    )
    if not shard_hits:
        return docs.withColumn(output, last_hit)

    join_key = unique_column_name(docs, "_digest")
    hits_col = unique_column_name(docs, "_others")
    prior_hits, metrics = stash_observed(
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(F.collect_set("hit").alias("hits")),
        "nvl(sum(size(flatten(hits.spans)) + size(flatten(hits.items))), 0) AS entries",
    )
    keyed = docs.withColumn(join_key, _digest(text))
    prior_hits = prior_hits.toDF(join_key, hits_col)
    if metrics.entries <= joins.BROADCAST_ROWS:
        joined = keyed.join(F.broadcast(prior_hits), join_key, "left")
    else:
        joined = joins.salted_join(keyed, prior_hits, [join_key], "left")
    all_hits = F.array_prepend(F.coalesce(hits_col, F.array()), F.col(output))
    return (
        joined.withColumn(output, last_hit)
        .withColumn(output, _merge_shard_matches(all_hits))
        .drop(join_key, hits_col)
    )


def count_contaminated_words(passages: Column) -> Column:
    """Count the words in the matches reported by ``find_contaminated_passages``."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        passages.word_spans, zero, lambda acc, span: acc + span.end - span.start
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    text: str = "text",
    max_contamination_ratio: float = 0.5,
) -> DataFrame:
    """Redact the matches from ``find_contaminated_passages`` and drop heavily contaminated texts.

    A text is dropped if its fraction of matched words exceeds ``max_contamination_ratio``. Rows
    without a match, including null and empty texts, pass through unchanged, as do all other
    columns. Empty input produces no rows.
    """
    passages_col = unique_column_name(docs, "_passages")
    passages = F.col(passages_col)
    return (
        find_contaminated_passages(docs, items, config, text, passages_col)
        .where(
            count_contaminated_words(passages)
            <= max_contamination_ratio * passages.n_words
        )
        .withColumn(text, replace_spans(F.col(text), passages.spans, REDACTION_MARKER))
        .drop(passages_col)
    )


def _build_shards(
    items: DataFrame, config: DecontaminationConfig
) -> list[Callable[[], Broadcast]]:
    """Build and materialize the automata, and return one function per shard to broadcast it."""
    chunks, metrics = stash_observed(
        _chunk_items(items, config), "nvl(sum(length), 1) AS words"
    )

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        serialized = _serialize_automaton(
            shard["id"].to_pylist(), shard["text"], shard["width"].to_pylist()
        )
        return pa.table({"shard": [key[0]], "packed": [serialized]})

    n_shards = math.ceil(metrics.words / config.shard_words)
    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64("id", "text"), F.lit(n_shards))
    )
    automata = sharded.groupBy("shard").applyInArrow(
        build_shard, "shard bigint, packed binary"
    )
    materialized = stash(automata, "shard")

    def broadcast_shard(shard_id: int) -> Broadcast:
        row = materialized.where(F.col("shard") == shard_id).first()
        serialized = (
            row.packed
            if row
            else _serialize_automaton([], pa.array([], pa.string()), [])
        )
        return items.sparkSession.sparkContext.broadcast(pickle.loads(serialized))

    return [partial(broadcast_shard, shard_id) for shard_id in range(n_shards)]


def _chunk_items(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Split long items into overlapping chunks that preserve every window of ``width`` words."""
    n_words, width = F.size("words"), F.col("width")
    coverage_words = F.ceil(F.round(n_words * config.item_coverage, 9)).cast("int")
    stride = max(config.shard_words // _CHUNKS_PER_SHARD, 4 * config.match_words)
    starts = F.sequence(F.lit(1), n_words - width + 1, F.lit(stride))
    chunks = F.transform(
        starts, lambda start: F.slice("words", start, width + stride - 1)
    )
    return (
        items.select(
            null_to_empty(F.col("item_id").cast("string")), expressions.words("text")
        )
        .toDF("id", "words")
        .where(n_words > 0)
        .withColumn(
            "width",
            F.greatest(F.least(coverage_words, F.lit(config.match_words)), F.lit(1)),
        )
        .select("id", "width", F.explode(chunks).alias("piece"))
        .selectExpr(
            "id", "width", "size(piece) AS length", "array_join(piece, ' ') AS text"
        )
        .distinct()
    )


def _serialize_automaton(ids: list[str], texts: pa.Array, widths: list[int]) -> bytes:
    """Pickle the vocabulary, automaton and ids as plain tuples that load without this package."""
    words = Words.of(texts)
    vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
    items = [
        item.tolist() for item in np.split(tokens, sizes_to_offsets(words.counts))[1:-1]
    ]
    automaton = SuffixAutomaton.of(items, widths)
    return pickle.dumps((tuple(HashIndex.of(vocabulary)), tuple(automaton), ids))


def _match_shard(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    index_fields, automaton_fields, item_ids = shared.value
    vocabulary = HashIndex(*index_fields)
    automaton = SuffixAutomaton(*automaton_fields)
    words = Words.of(texts)
    word_to_text = parent_indices(words.counts)
    known_idx, tokens = vocabulary.find(words.hashes())
    # An out-of-vocabulary word resets the automaton, so each run of known words is matched
    # independently. Runs shorter than the smallest window cannot match.
    runs = run_offsets(known_idx - np.arange(len(known_idx)) + word_to_text[known_idx])
    min_window = automaton.window_lengths.min(initial=len(known_idx) + 1)

    spans, windows_by_text = [], defaultdict(set)
    for run in np.flatnonzero(np.diff(runs) >= min_window).tolist():
        run_start = int(known_idx[runs[run]])
        text_idx = int(word_to_text[run_start])
        for start, end, window in automaton.windows_in(
            tokens[runs[run] : runs[run + 1]].tolist()
        ):
            windows_by_text[text_idx].add(window)
            start += run_start
            while spans and spans[-1][0] == text_idx and spans[-1][2] >= start:
                start = min(start, spans.pop()[1])
            spans.append((text_idx, start, run_start + end))

    items = [[] for _ in range(len(texts))]
    for text_idx, windows in windows_by_text.items():
        items[text_idx] = sorted(
            {
                item_ids[i]
                for window_id in windows
                for i in automaton.items_of(window_id)
            }
        )
    text_indices, starts, ends = np.array(spans, np.int32).reshape(-1, 3).T
    sizes = np.bincount(text_indices, minlength=len(texts))
    word_offsets = sizes_to_offsets(words.counts)[text_indices].astype(np.int32)
    fields = {
        "n_words": pa.array(words.counts),
        "word_spans": span_lists(
            sizes, start=starts - word_offsets, end=ends - word_offsets
        ),
        "spans": span_lists(
            sizes,
            start=words.code_points(text_indices, words.starts[starts]),
            end=words.code_points(text_indices, words.ends[ends - 1]),
        ),
        "items": pa.array(items, pa.list_(pa.string())),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(null_to_empty(text), 256))


def _merge_shard_matches(shard_hits: Column) -> Column:
    return F.struct(
        shard_hits[0].n_words.alias("n_words"),
        merge_spans(F.flatten(shard_hits.word_spans)).alias("word_spans"),
        merge_spans(F.flatten(shard_hits.spans)).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(shard_hits["items"]))).alias("items"),
    )
