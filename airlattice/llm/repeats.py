"""Find and remove passages that a document with a smaller id already holds.

Documents are dealt into shards by a hash. Each shard gets Aho-Corasick automata of the recurring
passages that can occur in it, and all its documents stream through them. One automaton for the
whole corpus would not fit, and sending every document through every shard would be quadratic.

The passages are worked out from fingerprints, in four steps:

1. Each window of words has an *anchor*, the least hash among its shorter runs. Neighbours mostly
   share theirs, so few are exchanged to learn which recur. Only their windows can recur.
2. Those windows are confirmed by their own fingerprints, which also tell who holds them first.
3. Confirmed windows that a shard only ever holds together are joined into passages.
4. Each passage is cut from its first holder's text, so the automata compare real words.

A shard reports a phrase once however often it holds it, and copies lie in all shards alike. So
neither a very common passage nor a very large group of copies overloads a task.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlattice.llm.batches import list_array, slice_by_cost, run_offsets, span_lists
from airlattice.llm.expressions import null_to_empty, replace_spans, unique_column_name
from airlattice.llm.word_windows import Shard

SHARDS_PER_BUCKET = 4
SHARDS_PER_TASK = 16
# Each replica of a passage's text is joined to at most this many requesting shards.
SHARDS_PER_COPY = 4096
WINDOWS_PER_PASSAGE = 1024

_ROW_BYTES = 64
_ANCHORS = "bucket int, shard int, anchor array<int>"
_WINDOWS = (
    "bucket int, shard int, fingerprint array<bigint>, id array<bigint>, place array<int>, "
    "opens array<boolean>, is_shared array<boolean>"
)
_CONFIRMED = "shard int, place array<int>, opens array<boolean>, source array<int>, source_place array<int>"
_PASSAGE = "source int, start int, end int, copy int"
_PASSAGE_KEY = ["source", "start", "end", "copy"]
_REPEATS = (
    "repeats struct<n_words: bigint, "
    "spans: array<struct<start: int, end: int, n_words: int, first_id: bigint>>>"
)


class RepeatConfig(NamedTuple):
    """Settings for repeat detection. A repeat is at least ``window_words`` words long.

    The other two settings do not affect results. A shard holds about ``shard_bytes`` of text. An
    automaton holds about ``automaton_bytes`` of passages and uses roughly 80 times as much memory.
    """

    window_words: int = 13
    shard_bytes: int = 4 << 20
    automaton_bytes: int = 1 << 20


def find_repeats(
    docs: DataFrame,
    config: RepeatConfig = RepeatConfig(),
    key: str = "doc_id",
    text: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Add ``output``: each text's ``n_words`` and the ``spans`` that repeat earlier documents.

    Words are split on ASCII whitespace and compared without normalisation. A word is repeated if
    it is in a window that also appears in a document with a smaller integer ``key``. Spans are the
    maximal runs of repeated words, in order. Each has ``start`` and ``end`` in code points,
    ``n_words``, and ``first_id``, the smallest id of a document containing any of its windows.

    There are no false positives. A window is missed only if it collides with a different one on
    both bucket and 64-bit fingerprint, which affects fewer than one in 10^12 windows.

    Null and empty texts have no words, and long texts are scanned in full. Repeats within one
    document are ignored, and rows with the same id, including duplicate rows, do not match each
    other. Rows with a null id are excluded from matching on both sides. Other columns pass
    through, except one named ``output``, which is replaced. Empty input gives empty output.
    """
    if config.window_words < 2 or min(config) < 1:
        raise ValueError(
            "a window needs at least two words, and the sizes must be positive"
        )
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(F.sum(F.octet_length(null_to_empty(text)) + _ROW_BYTES)).first()[0]
        or 0
    )
    num_shards = max(
        math.ceil(total_bytes / config.shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    buckets = math.ceil(num_shards / SHARDS_PER_BUCKET)
    num_partitions = max(
        num_shards // SHARDS_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # All steps read the same columns, so Spark shuffles the texts once and reuses the exchange.
    sharded_df = docs.select(
        F.pmod(F.xxhash64(key, text), F.lit(num_shards)).cast("int").alias("shard"),
        F.col(key).cast("long").alias("id"),
        F.struct("*").alias("row"),
    ).repartition(num_partitions, "shard")
    load_shard = partial(Shard, text=text, width=config.window_words)

    def cogroup_with_shards(
        other_df: DataFrame, shard_col: str, func: Callable, schema: str | StructType
    ) -> DataFrame:
        cogrouped = sharded_df.groupBy("shard").cogroup(other_df.groupBy(shard_col))
        return cogrouped.applyInArrow(
            lambda rows, other: func(load_shard(rows), other), schema
        )

    duplicate_anchors_df = (
        sharded_df.groupBy("shard")
        .applyInArrow(lambda rows: _emit_anchors(load_shard(rows), buckets), _ANCHORS)
        .groupBy("bucket")
        .applyInArrow(_find_duplicate_anchors, "shard int, anchor array<int>")
    )
    requests_df = (
        cogroup_with_shards(
            duplicate_anchors_df,
            "shard",
            partial(_emit_candidate_windows, buckets=buckets),
            _WINDOWS,
        )
        .groupBy("bucket")
        .applyInArrow(_confirm_duplicate_windows, _CONFIRMED)
        .groupBy("shard")
        .applyInArrow(
            _merge_adjacent_windows, "shard int, source int, start int, end int"
        )
        .withColumn("copy", F.expr(f"int(shard div {SHARDS_PER_COPY})"))
    )
    passages_df = cogroup_with_shards(
        requests_df.select(*_PASSAGE_KEY).distinct(),
        "source",
        _extract_passages,
        f"{_PASSAGE}, first_id bigint, phrase binary",
    )
    result_schema = StructType(
        [sharded_df.schema["row"], *StructType.fromDDL(_REPEATS)]
    )
    find_spans = partial(
        _find_repeat_spans,
        automaton_bytes=config.automaton_bytes,
        schema=to_arrow_schema(result_schema),
    )
    repeats_df = cogroup_with_shards(
        requests_df.join(passages_df.hint("merge"), _PASSAGE_KEY),
        "shard",
        find_spans,
        result_schema,
    )
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in docs.drop(output).columns
    )
    return repeats_df.select(*passthrough_cols, F.col("repeats").alias(output))


def count_repeated_words(repeats: Column) -> Column:
    """Count the words inside the spans that ``find_repeats`` reports."""
    return F.aggregate(
        repeats.spans, F.lit(0).cast("long"), lambda acc, span: acc + span.n_words
    )


def remove_repeats(
    docs: DataFrame,
    config: RepeatConfig = RepeatConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, keeping the surrounding whitespace.

    All rows and other columns are preserved. Null texts and texts without repeats are unchanged.
    """
    temp_col = unique_column_name(docs, "_repeats")
    repeats_df = find_repeats(docs, config, key, text, temp_col)
    return repeats_df.withColumn(
        text, replace_spans(F.col(text), F.col(temp_col).spans, "")
    ).drop(temp_col)


def _emit_anchors(shard: Shard, buckets: int) -> pa.Table:
    """Emit the shard's anchors by bucket: twice if duplicated within the shard, otherwise once."""
    anchors = np.sort(shard.anchor_runs()[0])
    keep_mask = np.ones(len(anchors), bool)
    keep_mask[2:] = anchors[2:] != anchors[:-2]
    anchors = anchors[keep_mask]
    packed = _pack_by_partition(
        "bucket", (anchors >> 32) % buckets, anchor=anchors.astype(np.int32)
    )
    return _with_shard_id(packed, shard.number)


def _find_duplicate_anchors(bucket: pa.Table) -> pa.Table:
    shard, anchor = _unpack_entries(bucket, "anchor")
    order = np.argsort(anchor)
    counts = np.diff(run_offsets(anchor[order]))
    duplicate_idx = order[np.repeat(counts > 1, counts)]
    return _pack_by_partition(
        "shard", shard[duplicate_idx], anchor=anchor[duplicate_idx]
    )


def _emit_candidate_windows(
    shard: Shard, recurring: pa.Table, buckets: int
) -> pa.Table:
    """Emit each distinct window that has a duplicate anchor.

    ``place`` is the window's first position in the shard. ``opens`` marks the start of a passage,
    and is set unless the window and its predecessor always occur together.
    """
    anchors, lengths = shard.anchor_runs()
    is_duplicate = np.isin(
        anchors.astype(np.int32), _unpack_entries(recurring, "anchor")[1]
    )
    positions = shard.window_places()[np.repeat(is_duplicate, lengths)]
    fingerprints, bucket_hashes = shard.fingerprints(positions)
    _, first, window, counts = np.unique(
        fingerprints, return_index=True, return_inverse=True, return_counts=True
    )

    def has_multiple_values(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(window[values != values[first][window]], minlength=len(first))
            > 0
        )

    prev_window = np.where(np.diff(positions, prepend=-2) == 1, np.roll(window, 1), -1)
    is_start = (
        has_multiple_values(prev_window)
        | (prev_window[first] < 0)
        | (counts[prev_window[first]] != counts)
    )
    ids = shard.ids[shard.holders[positions]]
    # Ids and positions compress far better in text order.
    emit_idx = np.sort(first)
    packed = _pack_by_partition(
        "bucket",
        bucket_hashes[emit_idx] % buckets,
        fingerprint=fingerprints[emit_idx].view(np.int64),
        id=ids[emit_idx],
        place=positions[emit_idx].astype(np.int32),
        opens=is_start[window[emit_idx]],
        is_shared=has_multiple_values(ids)[window[emit_idx]],
    )
    return _with_shard_id(packed, shard.number)


def _confirm_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Send each window's first location to the shards where a later document repeats it."""
    shard, fingerprint, ids, position, is_start, is_shared = _unpack_entries(
        bucket, "fingerprint", "id", "place", "opens", "is_shared"
    )
    order = np.lexsort((shard, ids, fingerprint))
    runs = run_offsets(fingerprint[order])
    first = np.empty_like(order)
    first[order] = np.repeat(order[runs[:-1]], np.diff(runs))
    duplicate_idx = np.flatnonzero(is_shared | (ids > ids[first]))
    return _pack_by_partition(
        "shard",
        shard[duplicate_idx],
        place=position[duplicate_idx],
        opens=is_start[duplicate_idx],
        source=shard[first[duplicate_idx]],
        source_place=position[first[duplicate_idx]],
    )


def _merge_adjacent_windows(confirmed: pa.Table) -> pa.Table:
    """Merge windows that are consecutive in both this shard and their source shard."""
    columns = _unpack_entries(confirmed, "place", "opens", "source", "source_place")
    order = np.argsort(columns[1])
    shard, position, is_start, source, source_position = (
        column[order] for column in columns
    )
    is_start |= source_position % WINDOWS_PER_PASSAGE == 0
    is_start[1:] |= (
        (np.diff(position) != 1)
        | (np.diff(source) != 0)
        | (np.diff(source_position) != 1)
    )
    runs = run_offsets(np.cumsum(is_start))
    first, last = runs[:-1], runs[1:] - 1
    return pa.table(
        {
            "shard": shard[first],
            "source": source[first],
            "start": source_position[first],
            "end": source_position[last] + 1,
        }
    )


def _extract_passages(shard: Shard, wanted: pa.Table) -> pa.Table:
    """Add each requested passage's text and the id of the document that contains it."""
    starts = wanted["start"].to_numpy()
    ends = wanted["end"].to_numpy() + shard.width - 1
    stream, separators = shard.stream()
    phrases = [
        stream[first : last + 1]
        for first, last in zip(separators[starts], separators[ends])
    ]
    with_ids = wanted.append_column(
        "first_id", pa.array(shard.ids[shard.holders[starts]])
    )
    return with_ids.append_column("phrase", pa.array(phrases, pa.binary()))


def _find_occurrences(
    stream: bytes, phrases: list[bytes], automaton_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield the last byte offset and the phrase index for every occurrence of every phrase."""
    # Latin-1 maps each byte to exactly one character.
    characters = stream.decode("latin-1")
    for batch_slice in slice_by_cost(
        np.array([len(phrase) for phrase in phrases]), automaton_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_idx, phrase in enumerate(phrases[batch_slice], batch_slice.start):
            automaton.add_word(phrase.decode("latin-1"), phrase_idx)
        automaton.make_automaton()
        yield from automaton.iter(characters)


def _find_repeat_spans(
    shard: Shard, passages: pa.Table, automaton_bytes: int, schema: pa.Schema
) -> pa.Table:
    """Scan the shard for its passages and merge the matches in later documents into spans."""
    stream, separators = shard.stream()
    matches = _find_occurrences(stream, passages["phrase"].to_pylist(), automaton_bytes)
    last_byte, passage_idx = np.fromiter(matches, np.dtype((np.int64, 2))).T
    window_counts = passages["end"].to_numpy() - passages["start"].to_numpy()
    end = np.searchsorted(separators, last_byte)
    start = end - window_counts[passage_idx] - shard.width + 1
    doc_idx = shard.holders[start]
    first_id = passages["first_id"].to_numpy()[passage_idx]
    is_later = shard.has_id[doc_idx] & (first_id < shard.ids[doc_idx])
    valid_idx = np.flatnonzero(is_later & (doc_idx == shard.holders[end - 1]))
    valid_idx = valid_idx[np.argsort(start[valid_idx])]
    doc_idx = doc_idx[valid_idx]
    first_id = first_id[valid_idx]
    start = start[valid_idx]
    max_end = np.maximum.accumulate(end[valid_idx])

    is_new_span = (start > np.roll(max_end, 1)) | (doc_idx != np.roll(doc_idx, 1))
    runs = run_offsets(np.cumsum(is_new_span))
    doc_idx = doc_idx[runs[:-1]]
    start = start[runs[:-1]]
    end = max_end[runs[1:] - 1]
    words = shard.words
    spans = span_lists(
        np.bincount(doc_idx, minlength=len(shard.rows)),
        start=words.code_points(doc_idx, words.starts[start]),
        end=words.code_points(doc_idx, words.ends[end - 1]),
        n_words=(end - start).astype(np.int32),
        first_id=np.minimum.reduceat(first_id, runs[:-1]),
    )
    repeats = pa.StructArray.from_arrays([words.counts, spans], ["n_words", "spans"])
    return pa.table({"row": shard.rows, "repeats": repeats}).cast(schema)


def _pack_by_partition(
    name: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack the columns into one row of lists per partition, to reduce per-row overhead."""
    order = np.argsort(partition_ids, kind="stable")
    runs = run_offsets(partition_ids[order])
    lists = {
        col: list_array(values[order], np.diff(runs)) for col, values in columns.items()
    }
    return pa.table({name: partition_ids[order[runs[:-1]]].astype(np.int32), **lists})


def _with_shard_id(packed: pa.Table, shard: int) -> pa.Table:
    return packed.append_column(
        "shard", pa.array(np.full(len(packed), shard, np.int32))
    )


def _unpack_entries(packed: pa.Table, *names: str) -> list[np.ndarray]:
    """Explode packed rows into each entry's ``shard``, followed by the named list columns."""
    sizes = pc.list_value_length(packed[names[0]]).to_numpy()
    entries = (pc.list_flatten(packed[name]).to_numpy() for name in names)
    return [np.repeat(packed["shard"].to_numpy(), sizes), *entries]
