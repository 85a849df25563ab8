"""From raw documents to a training mix: drop, de-duplicate, decontaminate, mask and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a corpus directory as described in
``airlattice.llm.queries``. Run the pipeline with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

Every stage processes long texts without truncation, preserves extra columns, and returns empty
output for empty input. PII is not masked; apply ``airlattice.llm.pii.mask_pii`` first to remove it.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlattice.llm.decontamination import decontaminate
from airlattice.llm.jaccard import deduplicate_by_jaccard
from airlattice.llm.mixing import mix_sources
from airlattice.llm.queries import repartition_if_small, read_table, fit_toxicity_model
from airlattice.llm.secrets import mask_secrets
from airlattice.llm.toxicity import drop_toxic
from airlattice.runtime import session_builder, apply_checkpointed_steps


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it flags.

    Null and empty texts score like texts with no toxic words. Duplicate rows get the same result.
    """
    return drop_toxic(repartition_if_small(docs), fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Identical rows are deduplicated, but
    all rows with a null id are kept.
    """
    return deduplicate_by_jaccard(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are more than 50% contaminated.

    Texts at exactly 50% are kept, as are null and empty texts. Duplicate rows get the same result.
    """
    return _recount(decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder.

    All rows are kept, including duplicates and rows with null or empty text.
    """
    return _recount(mask_secrets(docs))


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix: one row per document occurrence, with its position in the run.

    Null is treated as a regular source, null and empty texts have zero tokens, and duplicate rows
    are sampled together. Columns added by ``mix_sources`` get underscores on a name collision.
    """
    return mix_sources(docs).documents


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", mask_credentials),
    ("mixing", mix_to_target),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing to shared storage between stages.

    Each checkpoint is deleted once the next is written, so at most two exist at a time.

    Null and empty texts are neither toxic nor contaminated, and count as duplicates of each other.
    Identical rows are deduplicated, extra columns are preserved, and empty input produces an
    empty mix.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_checkpointed_steps(read_table(spark, sf_dir, "documents"), steps)


def _recount(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.corpus).write.parquet(
        arguments.output
    )
