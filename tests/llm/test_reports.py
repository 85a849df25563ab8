"""End-to-end tests for the corpus reports and pipeline."""

import os
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airlattice.llm import queries, queries_sql
from airlattice.runtime import stash
from tests.llm import brute_force, plain_alignment
from tests.llm.support import preserves_clashing_columns, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows, shared_dataset

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request):
    """Return the path to the standard corpus or, if present, its copy with nulls and duplicates."""
    if request.param == "odd" and not os.path.isdir(shared_dataset("odd")):
        pytest.skip("there is no dataset with odd rows")
    return shared_dataset(request.param)


def read_row_tuples(corpus, table, *columns):
    rows = pq.read_table(f"{corpus}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.contamination_report, queries_sql.CONTAMINATION_REPORT),
        (queries.license_report, queries_sql.FAMILY_PHRASE_POSITIONS),
        (queries.chat_report, queries_sql.CHAT_DIGESTS),
        (queries.repeated_passage_report, queries_sql.REPEATED_PASSAGE_REPORT),
        (queries.source_divergence_report, queries_sql.SOURCE_DIVERGENCE_REPORT),
    ],
    ids=["pages", "contamination", "licenses", "chats", "repeats", "divergence"],
)
def test_report_matches_reference_sql(spark, corpus, query, sql):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(query(spark, corpus).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (queries.personal_data_report, brute_force.personal_data),
        (queries.secret_report, brute_force.secrets),
    ],
    ids=["personal_data", "secrets"],
)
def test_scan_matches_reference_rules_and_ignores_plain_prose(
    spark, corpus, query, rules
):
    text_by_id = dict(read_row_tuples(corpus, "documents", "doc_id", "text"))
    rows = query(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(text_by_id)
    for doc_id, *counts, digest, spans in rows:
        expected = rules(text_by_id[doc_id])
        assert sum(counts) == len(expected)
        assert digest == brute_force.sha256(brute_force.format_spans(expected))
        assert {brute_force.format_spans([span]) for span in expected} <= set(
            spans.split(",")
        )
        assert not spans or re.search("[0-9]", text_by_id[doc_id])


def test_near_duplicate_classes_match_brute_force(spark, corpus):
    expected = brute_force.cluster_by_jaccard(
        read_row_tuples(corpus, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, corpus)) == expected
    )


def test_tokenizer_alignment_matches_brute_force(spark, corpus):
    expected = plain_alignment.report(
        read_row_tuples(corpus, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(
        queries.tokenizer_alignment_report(spark, corpus)
    ) == sorted(expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    corpus = shared_dataset("sf0.1")
    labels = dict(read_row_tuples(corpus, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_report(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.5) == bool(row.sentences) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.85 * sum(labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)


def test_nearest_embeddings_meet_recall_target(spark, corpus):
    rows = read_row_tuples(corpus, "embeddings", "vec_id", "embedding")
    valid_rows = [
        (n, v)
        for n, v in rows
        if any(v or []) and np.isfinite(np.array(v, float)).all()
    ]
    ids, vectors = zip(*valid_rows, strict=True)
    expected = brute_force.nearest(
        ids, vectors, [vec_id for vec_id in ids if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, corpus).collect()
    assert len(actual) == 20 * len(expected)
    assert sum(row.vec_id in expected[row.query_id] for row in actual) >= 0.95 * len(
        actual
    )


@pytest.mark.parametrize(
    "query", [queries.license_report, queries.secret_report, queries.source_mix]
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, corpus, query, capsys):
    query(spark, corpus).explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_stage_filters_or_redacts_its_target_documents(spark, tmp_path, prose):
    # The insult, the benchmark item and the credential are synthetic test data.
    benchmark_item = prose(30)
    clean = [prose(80) for _ in range(200)]
    toxic = [f"{prose(40)} zorkwit. {prose(40)}" for _ in range(40)]
    duplicates = [clean[0], clean[1] + " more"]
    to_redact = [f"{prose(50)} {benchmark_item}", f"{prose(50)} token = 'abcd1234efgh'"]
    doc_texts = [*clean, *toxic, *duplicates, *to_redact, benchmark_item, None]
    ids = list(range(len(doc_texts)))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": doc_texts,
            "source": ["small" if n % 10 == 0 else "large" for n in ids],
            "n_chars": [text and len(text) for text in doc_texts],
        },
        "labels": {"doc_id": ids[:230], "toxic": [int(n >= 200) for n in ids[:230]]},
        "benchmark": {"item_id": [1], "text": [benchmark_item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    decontaminated = to_redact[0].replace(benchmark_item, "[…]")
    masked = to_redact[1].replace("token = 'abcd1234efgh", "[SECRET]")
    expected_by_stage = [
        [*clean, *duplicates, *to_redact, benchmark_item, None],
        [*clean, *to_redact, benchmark_item, None],
        [*clean, decontaminated, to_redact[1], None],
        [*clean, decontaminated, masked, None],
    ]
    docs = queries.read_table(spark, str(tmp_path), "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs = stash(stage(spark, docs, str(tmp_path)))
        assert docs.columns == list(tables["documents"])
        assert [(row[1], row[3]) for row in collect_sorted_rows(docs)] == [
            (t, t and len(t)) for t in expected
        ]

    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.text for row in mix_df.collect()} <= set(expected_by_stage[-1])
    assert mix_df.where("source = 'small'").count() == 4 * 20


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, prose, name, stage):
    long_text, duplicate = prose(100_000), prose(30)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, duplicate),
        (4, duplicate),
        (5, duplicate),
        (None, prose(30)),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    doc_rows = [
        (key and 10**6 + key, text, None, None, len(text or "")) for key, text in rows
    ]
    docs = with_clashing_columns(spark.createDataFrame(doc_rows, schema))
    result_df = stash(stage(spark, docs, shared_dataset("sf0.001")))
    assert result_df.columns[
        : len(docs.columns)
    ] == docs.columns and preserves_clashing_columns(result_df)
    actual_df = result_df.where("epoch = 0") if name == "mixing" else result_df
    expected = (
        [doc_rows[n] for n in (0, 2, 3, 6)] if name == "near_duplicates" else doc_rows
    )
    assert collect_sorted_rows(actual_df.select(docs.columns[:5])) == expected


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    corpus = shared_dataset("sf0.001")
    for table in TABLES:
        empty_table = pq.read_schema(f"{corpus}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
