"""Brute-force reference implementations used to verify the operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def ngrams(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def personal_data(text):
    def get_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        doubled = [n * 2 if i % 2 else n for i, n in enumerate(reversed(digits))]
        return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(part) <= 255 for part in m.split(".")),
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(get_digits(m)) <= 19 and passes_luhn(get_digits(m)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(get_digits(m)) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secrets(text):
    key_pattern = r"(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(text, window):
    def entropy(chars):
        return -sum(n / window * math.log2(n / window) for n in Counter(chars).values())

    return max(map(entropy, ngrams(text, window)), default=None)


def find_jaccard_pairs(texts, width=5, threshold=0.8):
    """Return exact Jaccard similarities at or above ``threshold``, keyed by text index pair."""
    shingle_sets = [
        set(ngrams(words(text), width)) or {tuple(words(text)) or text or ""}
        for text in texts
    ]
    postings = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            postings[shingle].append(i)
    overlaps = Counter(
        pair for indices in postings.values() for pair in combinations(indices, 2)
    )
    scores = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def cluster_by_jaccard(rows):
    """Cluster ``(id, text)`` rows by similarity and return ``(id, class_id, n_links)`` tuples."""
    edges = find_jaccard_pairs([text for _, text in rows])
    cluster_ids = [doc_id for doc_id, _ in rows]
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degree = Counter(i for pair in edges for i in pair)
    return sorted(
        (doc_id, cluster_ids[i], degree[i]) for i, (doc_id, _) in enumerate(rows)
    )


def build_match_windows(items, match_words=10, coverage=1.0):
    windows = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for window in ngrams(
            tokens, max(1, min(match_words, math.ceil(coverage * len(tokens))))
        ):
            windows[window].add("" if item_id is None else str(item_id))
    return windows


def passages(text, windows):
    """Return the matched word positions and the sorted ids of the matching benchmark items."""
    matched_positions, item_ids = set(), set()
    for width in {len(window) for window in windows}:
        for start, ngram in enumerate(ngrams(words(text), width)):
            if ngram in windows:
                matched_positions.update(range(start, start + width))
                item_ids |= windows[ngram]
    return matched_positions, sorted(item_ids)


def nearest(ids, vectors, query_ids, k):
    """Return the top ``k`` neighbour ids by inner product for each query, excluding itself."""
    ids = np.array(ids)
    vectors = np.array(vectors, np.float64)
    neighbours = {}
    for query_id in query_ids:
        order = np.lexsort((ids, -(vectors * vectors[ids == query_id][0]).sum(1)))
        neighbours[query_id] = ids[order[ids[order] != query_id]][:k].tolist()
    return neighbours


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(rows, width=13):
    """Find words covered by an n-gram that also occurs in a document with a lower id.

    Return one dict per ``(id, text)`` row, mapping each such word position to the lowest such id.
    """
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in ngrams(split_on_whitespace(text), width):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        source_ids = {}
        for start, ngram in enumerate(ngrams(split_on_whitespace(text), width)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                for pos in range(start, start + width):
                    source_ids[pos] = min(
                        first_doc_ids[ngram], source_ids.get(pos, doc_id)
                    )
        results.append(source_ids)
    return results


def source_divergence(rows, min_documents=10, smoothing=2, top_terms=10):
    """Return pairwise source divergences and top overused terms for ``(text, lang, source)`` rows."""
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )
        counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def normalise(lang, freqs):
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        total = max(sum(freqs[term] + smoothing for term in vocabulary), 1)
        return {
            term: 1 + 10**9 * (freqs[term] + smoothing) // total for term in vocabulary
        }

    def term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    def rank_by_score(group, scores):
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*group, *item, rank) for rank, item in enumerate(sorted_items, 1)]

    pairs, terms = [], []
    for (lang, source), freqs in counts.items():
        peers = {
            other: other_freqs
            for (other_lang, other), other_freqs in counts.items()
            if other_lang == lang
        }
        p, q = normalise(lang, freqs), normalise(lang, sum(peers.values(), Counter()))
        del peers[source]
        distances = {
            other: sum(term_divergences(p, normalise(lang, n)).values())
            for other, n in peers.items()
        }
        overused = {
            term: n
            for term, n in term_divergences(p, q).items()
            if freqs[term] and p[term] > q[term]
        }
        pairs += rank_by_score((lang, source), distances)
        terms += rank_by_score((lang, source), overused)[:top_terms]
    return sorted(pairs), sorted(terms)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev[j] + (source_word != target_word), prev[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def find_high_entropy_runs(text, char_classes, allow_list):
    """Yield character-class runs with a high-entropy window that overlaps no allow-list match."""
    for kind, alphabet, window, min_bits in char_classes:
        for run in re.finditer(f"[{re.escape(alphabet)}]+", text):
            matches = [
                match
                for pattern in allow_list
                for match in re.finditer(pattern, run[0])
            ]
            allowed_positions = {
                pos for match in matches for pos in range(*match.span())
            }
            if any(
                peak_entropy(chars, window) >= min_bits
                for start, chars in enumerate(ngrams(run[0], window))
                if allowed_positions.isdisjoint(range(start, start + window))
            ):
                yield kind, *run.span()
