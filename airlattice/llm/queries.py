"""Predefined reports that run each operator over a full corpus table.

A corpus is a directory of the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Reports
include digests so that two runs can be compared without storing the texts.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlattice.llm import chat, pii, secrets, toxicity, warc
from airlattice.llm.alignment import align_tokenizers
from airlattice.llm.decontamination import (
    find_contaminated_passages,
    count_contaminated_words,
)
from airlattice.llm.divergence import audit_sources
from airlattice.llm.expressions import extract_spans, null_to_empty, replace_spans
from airlattice.llm.jaccard import jaccard_classes
from airlattice.llm.license_templates import FAMILY_PHRASES
from airlattice.llm.licenses import scan_licenses
from airlattice.llm.mixing import mix_sources
from airlattice.llm.pii_examples import generate_synthetic_examples
from airlattice.llm.repeats import find_repeats, count_repeated_words
from airlattice.llm.vector_search import build_index, search_index
from airlattice.llm.vocabularies import VocabularyFile
from airlattice.runtime import new_scratch_path, stash
from airlattice.sources.storage import Storage
from airlattice.sources.task_files import resolve_task_uri

HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
SMALL_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from one small file so it isn't processed by a single task."""
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) == 1 and Storage(spark, files[0]).size(files[0]) <= SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per PII rule, a digest of those matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    with_pii = pii.find_pii(
        repartition_if_small(docs), pii.fit_pii(generate_synthetic_examples(docs))
    )
    rule_spans = F.filter("pii", lambda span: span.by_rule)
    return with_pii.select(
        "doc_id", *_span_summary(F.col("pii"), rule_spans, pii.RULE_KINDS)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents linked to it."""
    return jaccard_classes(_read_documents(spark, data_dir))


def chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``chat_round_trip`` on all conversations."""
    return chat_round_trip(read_table(spark, data_dir, "conversations"))


def chat_round_trip(
    turns: DataFrame, template: chat.ChatTemplate = chat.BRACKETS
) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and the loss-span text."""
    text = F.col("text")
    loss_texts = F.transform(
        extract_spans(text, F.col("loss_spans")), template.unescape
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = (
        chat.format_chats(turns, template)
        .withColumn("turns", chat.parse_turns(text, template))
        .select(
            "conv_id",
            "part",
            "n_parts",
            "is_valid",
            "is_complete",
            F.size("turns").alias("n_turns"),
            F.array_join(lines, "").alias("turns"),
            F.array_join(loss_texts, "").alias("learnt"),
            F.length(text).alias("chars"),
        )
    )
    single_part_digests = parts.where("n_parts = 1").select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256),
        F.length("learnt"),
        F.sha2("learnt", 256),
        "chars",
        "is_valid",
        "is_complete",
    )
    multi_part_digests = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            _digest_chats,
            "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
            "loss_sha256 string, formatted_chars bigint, is_valid boolean, is_complete boolean",
        )
    )
    return multi_part_digests.union(single_part_digests)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and summarize each page's record and payload."""
    warc_dir = new_scratch_path(spark, "warc")
    # Fail before writing anything if the directory could not be read back.
    resolve_task_uri(spark, warc_dir)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return warc.resolve_revisits(
        stash(records), "payload_bytes", "payload_digest"
    ).select(
        warc.parse_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id(F.col("refers_to")).alias("refers_to"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family phrase positions, labels and highest similarity."""
    family_matches = F.filter(
        "licenses", lambda match: match.label.isin(*FAMILY_PHRASES)
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_col).label)), ","
        )

    return (
        scan_licenses(_read_documents(spark, data_dir))
        .withColumn("family", family_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("family").cast("long").alias("n_base"),
            F.array_min("family.start").cast("long").alias("first_word"),
            F.array_max("family.start").cast("long").alias("last_word"),
            format_labels("family").alias("base_labels"),
            format_labels("licenses").alias("labels"),
            F.coalesce(F.array_max("licenses.similarity"), F.lit(0.0)).alias("score"),
        )
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per secret rule, a digest of the matches and all spans."""
    rule_spans = F.filter("secrets", lambda span: span.kind.isin(*secrets.RULE_KINDS))
    summary = _span_summary(F.col("secrets"), rule_spans, secrets.RULE_KINDS)
    return secrets.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id", *summary
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the 20% ``HELD_OUT`` test split."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.where(f"NOT ({HELD_OUT})"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, prediction and toxic sentences as ``start:end``."""
    docs = read_table(spark, data_dir, "documents")
    offsets = F.transform(
        "toxicity.sentences", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return toxicity.score_toxicity(
        repartition_if_small(docs), fit_toxicity_model(docs, data_dir)
    ).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("sentences"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product of each vector with an ID divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        stash(build_index(vectors)), vectors.where("vec_id % 20 = 0"), 20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled into the training mix."""
    sampled = mix_sources(_read_documents(spark, data_dir)).documents
    return sampled.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    benchmark = read_table(spark, data_dir, "benchmark")
    passages = F.col("passages")
    return find_contaminated_passages(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "passages.n_words",
        count_contaminated_words(passages).alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (count_contaminated_words(passages) > 0).alias("contaminated"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents and hash the remaining text."""
    repeats = F.col("repeats")
    deduplicated = replace_spans(null_to_empty("text"), repeats.spans, "")
    normalized = F.trim(F.regexp_replace(deduplicated, r"\s{2,}|[\x09-\x0D]", " "))
    return find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "repeats.n_words",
        count_repeated_words(repeats).alias("n_removed"),
        F.sha2(normalized, 256).alias("kept_sha256"),
    )


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise source divergence and each source's overrepresented terms, by language."""
    audit = audit_sources(_read_documents(spark, data_dir))
    parts = (
        df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in (("pair", audit.pairs), ("term", audit.terms))
    )
    return DataFrame.union(*parts)


def tokenizer_alignment_report(
    spark: SparkSession,
    data_dir: str,
    first_vocab: str = "byte_bpe_50k.json",
    second_vocab: str = "piece_bpe_32k.model",
    vocab_dir: str | None = None,
) -> DataFrame:
    """Report each document's alignment between two tokenizers and a digest of the token groups."""
    vocab_files = (
        VocabularyFile.read(name, vocab_dir) for name in (first_vocab, second_vocab)
    )
    alignment = align_tokenizers(_read_documents(spark, data_dir), *vocab_files)
    single_segment_digests = (
        alignment.where("is_whole").spelt().select("doc", F.sha2("groups", 256))
    )
    multi_segment_digests = (
        alignment.where("NOT is_whole")
        .spelt()
        .repartition("doc")
        .sortWithinPartitions("doc", "start")
        .mapInArrow(_digest_groups, "doc bigint, digest string")
    )
    return (
        alignment.summary()
        .join(multi_segment_digests.union(single_segment_digests), "doc")
        .selectExpr(
            "id AS doc_id",
            "* EXCEPT (doc, id, digest)",
            "if(n_groups = 0, '', digest) AS groups_sha256",
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _span_summary(
    all_spans: Column, rule_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's parts incrementally to avoid holding all of them in memory."""

    def iter_summaries() -> Iterator[dict]:
        slices = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        parts = (part for batch_slice in slices for part in batch_slice.to_pylist())
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            turns_digest = hashlib.sha256()
            loss_digest = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conv_parts:
                turns_digest.update(part["turns"].encode())
                loss_digest.update(part["learnt"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["learnt"])
                formatted_chars += part["chars"]
            yield {
                "conv_id": pa.scalar(conv_id, pa.int64()),
                "n_turns": n_turns,
                "turns_sha256": turns_digest.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_digest.hexdigest(),
                "formatted_chars": formatted_chars,
                "is_valid": part["is_valid"],
                "is_complete": part["is_complete"],
            }

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_summaries(), 4096)
    )


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each document's segments incrementally to avoid holding all of them in memory."""

    def iter_digests() -> Iterator[dict]:
        segments = (
            pair for batch in batches for pair in zip(batch["doc"], batch["groups"])
        )
        for doc, doc_segments in groupby(segments, lambda pair: pair[0].as_py()):
            digest = hashlib.sha256()
            for i, (_, groups) in enumerate(doc_segments):
                digest.update(b";" * (i > 0) + groups.as_py().encode())
            yield {"doc": doc, "digest": digest.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows)) for rows in batched(iter_digests(), 4096)
    )
