"""Align the tokens that two tokenizers produce for the same texts.

Long texts are split into byte ranges that are tokenized by separate tasks. Each range yields a
fragment: an open prefix, closed groups and an open suffix. Closed groups are not shuffled. Only the
open ends go through a tree reduction, which merges adjacent fragments to close boundary groups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlattice.functions import exprs
from airlattice.llm.batches import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    slice_by_cost,
    run_offsets,
)
from airlattice.llm.expressions import null_to_empty
from airlattice.llm.fragments import (
    Chunk,
    Fragment,
    Run,
    align_chunks,
    split_into_chunks,
)
from airlattice.llm.vocabularies import Vocabulary, VocabularyFile, load
from airlattice.operators.joins import broadcast_if_small, salted_join
from airlattice.runtime import stash, stash_observed

# Maximum number of id pairs (17 bytes each) to broadcast. Larger tables use a shuffle join.
BROADCAST_PAIRS = 4_000_000

_CHUNKS_PER_TASK = 512
_SLICE_BYTES = 1 << 19
_TOKENISED_BYTES = 4 << 20
# Two ids below this limit and a segment's index within its slice fit into one 64-bit key.
_ID_LIMIT = 1 << 24
_PLACE = "doc bigint, id bigint, part bigint, parts bigint"
_CHUNKS = f"{_PLACE}, origin bigint, low bigint, high bigint, context binary"
_RUN = "struct<start: bigint, a: binary, b: binary>"
_FRAGMENTS = (
    f"{_PLACE}, prefix {_RUN}, closed array<{_RUN}>, suffix {_RUN}, is_lossless boolean"
)
_PLACE_NAMES = ["doc", "id", "part", "parts"]
_ARROW_RUN = pa.struct({"start": pa.int64(), "a": pa.binary(), "b": pa.binary()})
_ARROW_FRAGMENT = pa.struct(
    zip(
        Fragment._fields,
        (_ARROW_RUN, pa.list_(_ARROW_RUN), _ARROW_RUN, pa.bool_()),
        strict=True,
    )
)
_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_SCORES = ("n_best", "count_sum")


class _TokenLinks:
    """The concatenated tokens of a batch of segments, with their links and groups.

    Every token end offset, on either side, is also the end of exactly one link's byte overlap.
    """

    def __init__(self, segments: pa.RecordBatch, first: Vocabulary, second: Vocabulary):
        self.segments = segments
        self.id_count = max(len(first), len(second))
        self.a, self.n_a, self.a_ends = self._unpack(segments["a"], first)
        self.b, self.n_b, b_ends = self._unpack(segments["b"], second)
        self._endings = np.zeros(self.a_ends[-1] + 1, np.uint8)
        self._endings[self.a_ends[1:]] = 1
        self._endings[b_ends[1:]] |= 2
        # Group boundaries as token indices on each side, including the end of the last group.
        self.a_cuts, self.b_cuts = (
            np.append(0, np.flatnonzero(self._endings[ends] == 3))
            for ends in (self.a_ends, b_ends)
        )
        self.n_groups = np.diff(
            np.searchsorted(self.a_cuts, sizes_to_offsets(self.n_a))
        )
        self.n_links = self.n_a + self.n_b - self.n_groups

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed id pairs, segment indices and their link counts, sorted by pair."""
        end_flags = self._endings[self._endings != 0]
        a_idx, b_idx = (
            sizes_to_offsets(is_end)[:-1] for is_end in (end_flags & 1, end_flags >> 1)
        )
        pairs = self.a[a_idx].astype(np.int64) * _ID_LIMIT + self.b[b_idx]
        segment_bits = len(self.segments).bit_length()
        keys = np.sort(pairs << segment_bits | parent_indices(self.n_links))
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        return keys >> segment_bits, keys & (1 << segment_bits) - 1, np.diff(runs)

    def rows(
        self, segments: np.ndarray | None = None, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build a batch of ``doc``, ``id`` and ``columns`` for the given segments (default all)."""
        docs = self.segments.select(["doc", "id"])
        docs = docs if segments is None else docs.take(segments)
        return pa.record_batch({"doc": docs["doc"], "id": docs["id"], **columns})

    @staticmethod
    def _unpack(packed: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
        ids = np.frombuffer(b"".join(packed.to_pylist()), vocabulary.id_type)
        counts = pc.binary_length(packed).to_numpy().astype(np.int64) // ids.itemsize
        return ids, counts, sizes_to_offsets(vocabulary.lengths.take(ids))


@dataclass(frozen=True)
class Alignment:
    """Aligned texts, materialized as ``segments``, with methods that derive reports from them.

    A segment holds complete groups starting at byte ``start``, with each side's packed ids in ``a``
    and ``b``. ``is_whole`` marks a text's only segment. ``doc`` uniquely identifies the input row
    and ``id`` is its key. Every input row has at least one segment, which may be empty.
    """

    segments: DataFrame
    files: Broadcast

    def where(self, condition: Column | str) -> "Alignment":
        """Return an alignment filtered to the segments that match ``condition``."""
        return replace(self, segments=self.segments.where(condition))

    def groups(self) -> DataFrame:
        """Return one row per group: byte offsets ``start`` and ``end``, ``a_ids`` and ``b_ids``."""
        schema = "start bigint, end bigint, a_ids array<int>, b_ids array<int>"
        return self._read(_list_groups, schema)

    def spelt(self) -> DataFrame:
        """Return each segment's ``start`` and its ``groups`` as ``a1,a2|b1;a3|b2,b3`` strings."""
        return self._read(_serialize_groups, "start bigint, groups string")

    def pair_counts(self) -> DataFrame:
        """Return each linked id pair with its ``documents`` count and an ``is_best`` flag.

        A pair is best if no other pair with the same ``a_id`` occurs in more documents. The best
        pairs form a lookup table for translating one vocabulary into the other.
        """
        # Unsplit texts are pre-aggregated with a null doc. A split text counts once per pair.
        return (
            self._read(_count_pairs, "a_id bigint, b_id bigint, documents bigint")
            .groupBy("a_id", "b_id", "doc")
            .agg(*exprs("if(doc IS NULL, sum(documents), 1) AS documents"))
            .groupBy("a_id", "b_id")
            .agg(*exprs("sum(documents) AS documents"))
            .selectExpr(
                "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
            )
        )

    def summary(self) -> DataFrame:
        """Return ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and link scores for each input row.

        ``n_best`` counts the links whose pair is best, and ``count_sum`` sums the document count of
        each link's pair. Both are based on ``pair_counts``.
        """
        pairs, metrics = stash_observed(self.pair_counts(), "count(*) AS pairs")
        if metrics.pairs <= BROADCAST_PAIRS:
            keyed = pairs.selectExpr(
                f"a_id * {_ID_LIMIT} + b_id AS pair", "documents", "is_best"
            )
            columns = [
                column.to_numpy() for column in keyed.toArrow().sort_by("pair").columns
            ]
            lookup = pairs.sparkSession.sparkContext.broadcast(columns)
            partials = self._read(
                partial(_score_links, known=lookup), _bigint_schema(*_SIZES, *_SCORES)
            )
        else:
            links = self._read(_list_links, _bigint_schema("a_id", "b_id", "links"))
            loads = pairs.selectExpr("a_id", "b_id", "documents AS load")
            scores = salted_join(
                links, pairs, ["a_id", "b_id"], loads=loads
            ).selectExpr(
                "doc",
                "id",
                "if(is_best, links, 0) AS n_best",
                "links * documents AS count_sum",
            )
            sizes = self._read(_build_metrics_batch, _bigint_schema(*_SIZES))
            partials = sizes.unionByName(scores, allowMissingColumns=True)
        totals = (f"coalesce(sum({name}), 0) AS {name}" for name in (*_SIZES, *_SCORES))
        return partials.groupBy("doc", "id").agg(*exprs(*totals))

    def _read(
        self, report_fn: Callable[[_TokenLinks], pa.RecordBatch], schema: str
    ) -> DataFrame:
        files = self.files

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segments in _split_batches(batches, "a"):
                yield report_fn(_TokenLinks(segments, *map(load, files.value)))

        return self.segments.mapInArrow(map_batches, f"doc bigint, id bigint, {schema}")


def align_tokenizers(
    docs: DataFrame,
    first: VocabularyFile,
    second: VocabularyFile,
    key: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = 1 << 15,
    fan_in: int = 16,
) -> Alignment:
    """Tokenize each text, prefixed with a space, with both vocabularies and align by byte offset.

    Token boundaries shared by both sides delimit the groups, and two tokens are linked if their
    byte ranges overlap. Special token strings are treated as ordinary text. Results do not depend
    on ``chunk_bytes`` or on ``fan_in``, the number of fragments merged in one reduction step.

    A text has no tokens if it is null or empty, or if either tokenization does not round-trip
    exactly. Long texts are aligned in full across multiple tasks. Each row is a separate document,
    even if it is a duplicate or its integer ``key`` is null. Pairs that tie for an id are all best.
    Other columns are ignored, and empty input produces no rows.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be positive and fan_in at least 2")
    files = docs.sparkSession.sparkContext.broadcast((first, second))
    typed = docs.select(F.col(key).cast("long"), null_to_empty(text).cast("binary"))
    texts = typed.toDF("id", "context")
    is_short = F.length("context") < chunk_bytes
    short_texts = texts.where(is_short).selectExpr(
        "2 * monotonically_increasing_id() AS doc",
        "id",
        "0L AS part",
        "1L AS parts",
        "0L AS origin",
        "0L AS low",
        "length(context) + 1L AS high",
        "context",
    )
    # Materialize the chunks before repartitioning so that a task retry cannot change their doc ids.
    chunks, metrics = stash_observed(
        texts.where(~is_short)
        .selectExpr("2 * monotonically_increasing_id() + 1 AS doc", "id", "context")
        .mapInArrow(lambda batches: _chunk_texts(batches, chunk_bytes), _CHUNKS),
        "count(*) AS chunks",
        "coalesce(max(parts), 1) AS most_parts",
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    repartitioned = chunks.repartition(
        max(metrics.chunks // _CHUNKS_PER_TASK, cores), "doc", "part"
    )
    aligned = short_texts.union(repartitioned).mapInArrow(
        lambda batches: _align_chunks(batches, files), _FRAGMENTS
    )
    fragments = stash(aligned, is_bulky=True)
    unsplit_segments = fragments.where("parts = 1").selectExpr(
        "doc",
        "id",
        "0L AS start",
        *(
            f"concat(prefix.{side}, nvl(get(closed, 0).{side}, X'')) AS {side}"
            for side in "ab"
        ),
        "true AS is_whole",
    )
    if metrics.most_parts == 1:
        return Alignment(unsplit_segments, files)
    split_segments = _merge_fragments(
        fragments.where("parts > 1"), metrics.most_parts, fan_in
    )
    return Alignment(unsplit_segments.union(split_segments), files)


def _merge_fragments(fragments: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Build segments for split texts from each chunk's closed groups and the cross-chunk groups."""
    open_ends = fragments.withColumn("closed", F.slice("closed", 1, 0))
    while max_parts > 1:
        parents = open_ends.withColumn("parent", F.expr(f"part div {fan_in}"))
        open_ends = parents.groupBy("doc", "parent").applyInArrow(
            _compose_fragments, _FRAGMENTS
        )
        max_parts = -(-max_parts // fan_in)
    roots, metrics = stash_observed(open_ends, "count_if(NOT is_lossless) AS lossy")
    empty_segment = "array(named_struct('start', 0L, 'a', X'', 'b', X''))"
    boundary_expr = (
        f"inline(if(is_lossless, array_prepend(closed, prefix), {empty_segment}))"
    )
    lossy_docs = broadcast_if_small(
        roots.where("NOT is_lossless").select("doc"), metrics.lossy
    )
    interior = fragments.join(lossy_docs, "doc", "left_anti").selectExpr(
        "doc", "id", "inline(closed)"
    )
    return interior.union(roots.selectExpr("doc", "id", boundary_expr)).withColumn(
        "is_whole", F.lit(False)
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    names = [*_PLACE_NAMES, *Chunk._fields]
    row_type = pa.struct(dict.fromkeys(names, pa.int64()) | {"context": pa.binary()})
    for texts in _split_batches(batches, "context"):
        for doc, key, text in zip(*texts.to_pydict().values(), strict=True):
            chunks = list(split_into_chunks(text, chunk_bytes))
            rows = (
                (doc, key, part, len(chunks), *chunk)
                for part, chunk in enumerate(chunks)
            )
            for batch_rows in batched(rows, _CHUNKS_PER_TASK):
                yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))


def _align_chunks(
    batches: Iterator[pa.RecordBatch], files: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunks in _split_batches(batches, "context", _TOKENISED_BYTES):
        columns = (chunks[name].to_pylist() for name in Chunk._fields)
        fragments = align_chunks(list(map(Chunk, *columns)), *map(load, files.value))
        yield pa.record_batch(
            _fragment_columns(chunks.select(_PLACE_NAMES).columns, fragments)
        )


def _compose_fragments(children: pa.Table) -> pa.Table:
    def to_fragment(row: dict) -> Fragment:
        closed = tuple(Run(**run) for run in row["closed"])
        suffix = row["suffix"] and Run(**row["suffix"])
        return Fragment(Run(**row["prefix"]), closed, suffix, row["is_lossless"])

    composed = reduce(
        Fragment.then, map(to_fragment, children.sort_by("part").to_pylist())
    )
    parent_key = children.select(["doc", "id", "parent", "parts"])[:1]
    return pa.table(_fragment_columns(parent_key.columns, [composed]))


def _fragment_columns(
    key_columns: list[pa.Array], fragments: list[Fragment]
) -> dict[str, pa.Array]:
    columns = [*key_columns, *pa.array(fragments, _ARROW_FRAGMENT).flatten()]
    return dict(zip([*_PLACE_NAMES, *Fragment._fields], columns, strict=True))


def _list_groups(links: _TokenLinks) -> pa.RecordBatch:
    segment_idx = parent_indices(links.n_groups)
    shift = (
        links.segments["start"].to_numpy()
        - links.a_ends[sizes_to_offsets(links.n_a)[:-1]]
    )
    bounds = links.a_ends[links.a_cuts]
    return links.rows(
        segment_idx,
        start=bounds[:-1] + shift[segment_idx],
        end=bounds[1:] + shift[segment_idx],
        a_ids=list_array(links.a.astype(np.int32), np.diff(links.a_cuts)),
        b_ids=list_array(links.b.astype(np.int32), np.diff(links.b_cuts)),
    )


def _serialize_groups(links: _TokenLinks) -> pa.RecordBatch:
    a = links.a.astype(np.int32) * 3
    b = links.b.astype(np.int32) * 3
    a[links.a_cuts[1:] - 1] += 1
    b[links.b_cuts[1:] - 1] += 2
    run_lengths = np.column_stack(
        [np.diff(links.a_cuts), np.diff(links.b_cuts)]
    ).ravel()
    is_b = np.repeat(np.tile([False, True], len(run_lengths) // 2), run_lengths)
    codes = np.empty(len(is_b), np.int32)
    codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a, b
    _, offsets, content = _delimited_id_strings(links.id_count).take(codes).buffers()
    offsets = np.frombuffer(offsets, np.int32)[sizes_to_offsets(links.n_a + links.n_b)]
    serialized = pa.StringArray.from_buffers(
        len(links.segments), pa.py_buffer(offsets), content
    )
    return links.rows(
        start=links.segments["start"], groups=pc.ascii_rtrim(serialized, ";")
    )


@cache
def _delimited_id_strings(count: int) -> pa.Array:
    """Return every id with each delimiter: ``,`` (next id), ``|`` (side b), ``;`` (next group)."""
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(count) for delimiter in ",|;"]
    )


def _count_pairs(links: _TokenLinks) -> pa.RecordBatch:
    pairs, segment_idx, _ = links.tally()
    is_whole = links.segments["is_whole"].to_numpy(zero_copy_only=False)[segment_idx]
    runs = run_offsets(pairs[is_whole])
    a_id, b_id = np.divmod(
        np.append(pairs[is_whole][runs[:-1]], pairs[~is_whole]), _ID_LIMIT
    )
    split_idx = segment_idx[~is_whole]
    row_idx = pa.concat_arrays(
        [pa.nulls(len(runs) - 1, pa.int64()), pa.array(split_idx)]
    )
    doc_counts = np.append(np.diff(runs), np.ones_like(split_idx))
    return links.rows(row_idx, a_id=a_id, b_id=b_id, documents=doc_counts)


def _list_links(links: _TokenLinks) -> pa.RecordBatch:
    pairs, segment_idx, counts = links.tally()
    a_id, b_id = np.divmod(pairs, _ID_LIMIT)
    return links.rows(segment_idx, a_id=a_id, b_id=b_id, links=counts)


def _build_metrics_batch(links: _TokenLinks, **scores: np.ndarray) -> pa.RecordBatch:
    return links.rows(**{name: getattr(links, name) for name in _SIZES}, **scores)


def _score_links(links: _TokenLinks, known: Broadcast) -> pa.RecordBatch:
    known_pairs, doc_counts, is_best = known.value
    pairs, segment_idx, counts = links.tally()
    pair_idx = np.searchsorted(known_pairs, pairs)
    n_best, count_sum = np.zeros((2, len(links.segments)), np.int64)
    np.add.at(n_best, segment_idx, counts * is_best[pair_idx])
    np.add.at(count_sum, segment_idx, counts * doc_counts[pair_idx])
    return _build_metrics_batch(links, n_best=n_best, count_sum=count_sum)


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to keep intermediate arrays small."""
    for batch in batches:
        for part in slice_by_cost(
            pc.binary_length(batch[column]).to_numpy() + 64, size
        ):
            yield batch[part]


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)
