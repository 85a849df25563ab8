"""Detect exact and modified license texts using seed-and-extend matching on word k-grams.

A k-gram at word ``p`` of a document and word ``q`` of a template is a seed on diagonal ``p - q``.
An exact match has all its seeds on one diagonal; an insertion or deletion shifts later seeds to an
adjacent one. Each candidate is then extended to the template's ends and verified against the
document's words. All steps are DataFrame operations, and only texts with a candidate are re-read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlattice.llm.expressions import bind, words
from airlattice.llm.license_templates import standard_templates
from airlattice.operators.joins import broadcast_if_small, broadcast_or_salted_join
from airlattice.runtime import stash, stash_observed

# Verification encodes each distinct template word as one character, starting at U+10000.
_FIRST_LETTER, _LETTERS = 0x10000, 0x100000


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    gram_words: int = 4,
) -> DataFrame:
    """Return one row per document with its key, ``n_words`` and ``licenses`` sorted by position.

    ``templates`` has the columns ``label``, ``text`` and ``min_similarity``. Each match is
    ``(start, end, label, similarity)``, with zero-based word offsets and an exclusive end.
    Similarity is ``1 - distance / length``, using the word-level edit distance between span and
    template and the longer of their lengths. One matching k-gram is enough to produce a candidate.
    A template whose ``min_similarity`` is 1 or null matches at every exact occurrence, including
    overlapping ones.

    Ties between span boundaries go to those that best preserve the template's length. Among spans
    that overlap by more than half a template, the most similar is kept, with ties going to the
    earliest. Null and empty texts have no words or licenses, and a template without words matches
    nothing. Long texts and templates are not truncated. Rows with a duplicate or null key are each
    scanned on their own text. Other columns are ignored, and empty input returns no rows.
    """
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    templates = _prepare_templates(templates, gram_words)
    document_key = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"))
    texts = docs.select(document_key.alias("document"), F.col(text).alias("text"))
    seeds = stash(_match_kgrams(texts, templates))
    candidates = _merge_diagonals(seeds.where("NOT is_roll_call"))
    spans = _verify_candidates(_add_context_words(candidates, texts), templates)
    matches = spans.groupBy("document").agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "label", "similarity"))
        ).alias("found")
    )
    word_counts = seeds.where("is_roll_call").select("document", "n_words")
    return word_counts.join(matches, "document", "left").select(
        F.col("document.id").alias(key),
        "n_words",
        F.coalesce("found", F.array()).alias("licenses"),
    )


def _prepare_templates(templates: DataFrame, gram_words: int) -> DataFrame:
    """Tokenize templates and add an id, a k-gram size ``k`` and an edit budget ``drift``."""
    length = F.size("wording")
    min_similarity = F.col("min_similarity")
    k = F.when(length >= gram_words, gram_words).otherwise(F.least(length, F.lit(2)))
    return stash(
        templates.select(
            "label",
            words("text").alias("wording"),
            F.coalesce(min_similarity.cast("double"), F.lit(1.0)).alias(
                "min_similarity"
            ),
        )
        .where(length > 0)
        .distinct()
        .select(
            "*",
            F.monotonically_increasing_id().alias("template"),
            k.alias("k"),
            F.ceil(
                length * (1 - min_similarity) / F.greatest(min_similarity, 1 / length)
            )
            .cast("int")
            .alias("drift"),
        )
    )


def _match_kgrams(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each text's k-grams to their positions in the templates.

    Each text also emits a sentinel row (``is_roll_call``) carrying its ``n_words``, to avoid
    tokenizing it again.
    """
    gram_sizes = templates.agg(F.collect_set("k")).first()[0] or [1]

    def hash_kgrams(words_col: str, position_col: str) -> list[Column]:
        return [
            F.xxhash64(
                F.lit(size),
                *(
                    F.get(words_col, F.col(position_col) + offset)
                    for offset in range(size)
                )
            )
            for size in gram_sizes
        ]

    size_index = F.array_position(F.lit(gram_sizes), F.col("k")).cast("int")
    gram_hash = F.element_at(
        F.array(*hash_kgrams("wording", "place")), size_index
    ).alias("gram")
    template_grams = templates.withColumn(
        "place", F.expr("explode(sequence(0, size(wording) - k))")
    )
    length = F.size("wording").alias("length")
    template_grams = template_grams.select(
        "template", "drift", length, "place", gram_hash
    )
    is_sentinel = F.isnull("gram") & (F.coalesce("at", F.lit(0)) == 0)
    # posexplode_outer stops Spark from inferring a filter that would tokenize each text twice.
    text_grams = (
        texts.select("document", words("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .select(
            "document",
            F.size("words").cast("long").alias("n_words"),
            "at",
            F.explode(F.array(*hash_kgrams("words", "at"), F.lit(None))).alias("gram"),
        )
        .withColumn("is_roll_call", is_sentinel)
        .where("gram IS NOT NULL OR is_roll_call")
    )
    seeds = broadcast_or_salted_join(text_grams, template_grams, ["gram"], "left")
    return seeds.where("template IS NOT NULL OR is_roll_call").drop("gram")


def _merge_diagonals(seeds: DataFrame) -> DataFrame:
    """Merge nearby diagonals into candidates, with the ``first`` and ``last`` seed in text order.

    Adjacent diagonals that match the same template position are separate occurrences and are not
    merged. No group is larger than one document.
    """
    group_keys = ["document", "template", "drift", "length"]
    seed = F.struct("at", "place")
    diagonals = seeds.groupBy(
        *group_keys, (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(
        F.collect_set("place").alias("places"),
        F.min(seed).alias("first"),
        F.max(seed).alias("last"),
    )
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_near = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= F.col(
        "drift"
    )
    is_repeat = F.arrays_overlap("places", F.lag("places").over(diagonal_window))
    return (
        diagonals.withColumn("opens", F.when(is_near & ~is_repeat, 0).otherwise(1))
        .withColumn("candidate", F.sum("opens").over(diagonal_window))
        .groupBy(*group_keys, "candidate")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _add_context_words(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``around``, the words each candidate could span, starting at word offset ``origin``."""
    context_bounds = candidates.selectExpr(
        "*",
        "greatest(first.at - first.place - drift, 0) AS origin",
        "last.at - last.place + length + drift - origin AS extent",
    )
    candidate_list = F.collect_list(
        F.struct("template", "first", "last", "origin", "extent")
    )
    candidates_by_doc, metrics = stash_observed(
        context_bounds.groupBy("document").agg(candidate_list.alias("candidates")),
        "count(*) AS texts",
    )
    candidate_hashes = broadcast_if_small(
        candidates_by_doc.select("document.text_hash"), metrics.texts
    )

    def add_context(all_words: Column) -> Column:
        return F.transform(
            "candidates",
            lambda c: c.withField("around", F.slice(all_words, c.origin + 1, c.extent)),
        )

    return (
        texts.select("*", "document.text_hash")
        .join(candidate_hashes, "text_hash", "left_semi")
        .dropDuplicates(["document"])
        .join(candidates_by_doc, "document")
        .select("document", F.inline(bind(words("text"), add_context)))
    )


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Extend candidates to their best boundaries and keep those that meet ``min_similarity``."""
    first = F.col("first")
    last = F.col("last")
    origin = F.col("origin")
    length = F.size("wording")
    text = F.col("spelt.text")
    template = F.col("spelt.model")

    def encode_words(words_col: str, vocabulary: Column) -> Column:
        def encode_word(word: Column) -> Column:
            code_point = F.array_position(vocabulary, word) % _LETTERS + _FIRST_LETTER
            return F.lpad(F.hex(code_point), 8, "0")

        return F.decode(
            F.unhex(F.array_join(F.transform(words_col, encode_word), "")), "UTF-32"
        )

    def find_extension_length(text_tail: Column, template_tail: Column) -> Column:
        """Return the length of the ``text_tail`` prefix with fewest edits to ``template_tail``."""
        target_length = F.length(template_tail)
        max_length = F.length(text_tail)
        max_drift = F.least(target_length, "drift")
        lengths = F.sequence(
            F.least(target_length - max_drift, max_length),
            F.least(target_length + max_drift, max_length),
        )

        def compute_cost(n: Column) -> Column:
            edits = F.levenshtein(F.left(text_tail, n), template_tail)
            return F.struct(
                edits.alias("edits"),
                F.abs(n - target_length).alias("misfit"),
                n.alias("n"),
            )

        return F.array_min(F.transform(lengths, compute_cost)).n

    def encode_pair(vocabulary: Column) -> Column:
        encoded_text, encoded_template = (
            encode_words(name, vocabulary) for name in ("around", "wording")
        )
        return F.array(
            F.struct(encoded_text.alias("text"), encoded_template.alias("model"))
        )

    reversed_prefixes = F.reverse(F.left(text, first.at - origin)), F.reverse(
        F.left(template, first.place)
    )
    suffixes = F.substr(text, last.at - origin + 1), F.substr(template, last.place + 1)
    bounds = F.struct(
        first.at - find_extension_length(*reversed_prefixes),
        last.at + find_extension_length(*suffixes),
    )
    span_length = F.col("end") - F.col("start")
    distance = F.levenshtein(
        F.substr(text, F.col("start") - origin + 1, span_length), template
    )
    # Single-row generators stop Spark from recomputing an expression at every reference.
    return _deduplicate_matches(
        candidates.join(templates, "template")
        .where(F.size(F.array_except("wording", "around")) <= F.col("drift"))
        .withColumn("spelt", F.explode(bind(F.array_distinct("wording"), encode_pair)))
        .select("*", F.inline(F.array(bounds)).alias("start", "end"))
        .withColumn(
            "similarity",
            F.explode(F.array(1 - distance / F.greatest(span_length, length))),
        )
        .where(F.round("similarity", 9) >= F.col("min_similarity"))
        .withColumn("shadow", F.when(F.col("drift") > 0, length / 2).otherwise(0))
    )


def _deduplicate_matches(spans: DataFrame) -> DataFrame:
    """Keep the best match per occurrence, since a repetitive template can match it many times."""
    position_window = Window.partitionBy("document", "template").orderBy("start", "end")
    is_near = F.col("start") - F.lag("start").over(position_window) < F.col("shadow")
    occurrence_window = Window.partitionBy("document", "template", "copy")
    rank_window = occurrence_window.orderBy(F.desc("similarity"), "start", "end")
    return (
        spans.withColumn("opens", F.when(is_near, 0).otherwise(1))
        .withColumn("copy", F.sum("opens").over(position_window))
        .withColumn("nth", F.row_number().over(rank_window))
        .where("nth = 1")
    )
