"""Reference DuckDB SQL for the exactly specified columns of selected reports in ``queries``."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, if(strlen(payload) >= 1000,
                 nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked"""

CONTAMINATION_REPORT = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([array_to_string(words[place:place + width - 1], ' ')
                                   FOR place IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS origin,
           unnest([array_to_string(words[place:place + width - 1], ' ')
                   FOR place IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(origin, origin + width)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

FAMILY_PHRASE_POSITIONS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS origin,
           unnest([CASE WHEN words[place:place + 1] = ['cc', 'by'] THEN 'cc-by'
                        WHEN words[place:place + 2] = ['general', 'public', 'license'] THEN 'gpl'
                        WHEN words[place:place + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
                   END FOR place IN range(1, len(words) + 1)]) AS family
    FROM texts),
found AS (
    SELECT doc_id, count(*) AS n_base, min(origin) AS first_word, max(origin) AS last_word,
           string_agg(DISTINCT family, ',' ORDER BY family) AS base_labels
    FROM places WHERE family IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)"""

CHAT_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations),
chats AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learnt
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learnt) AS loss_chars,
       sha256(learnt) AS loss_sha256
FROM chats"""

REPEATED_PASSAGE_REPORT = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc, doc_id, unnest(range(1, len(words) - 11)) AS origin,
           unnest([array_to_string(words[place:place + 12], ' ')
                   FOR place IN range(1, len(words) - 11)]) AS run
    FROM texts),
removed AS (
    SELECT DISTINCT doc, unnest(range(origin, origin + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc, place) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc)"""

SOURCE_DIVERGENCE_REPORT = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents),
uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(folded, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (
    SELECT lang, term, count(*) AS lang_count FROM uses
    GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM texts),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 2)::HUGEINT // sum(n + 2) OVER own AS p,
           1 + 1000000000 * (lang_count + 2)::HUGEINT // sum(lang_count + 2) OVER own AS q
    FROM (SELECT * REPLACE (coalesce(n, 0) AS n) FROM sources JOIN kept USING (lang)
          LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
              USING (lang, source, term))
    WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS total
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
scored AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(total, 0) AS total
    FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang))
    LEFT JOIN distances USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares
    WHERE n > 0 AND p > q)
SELECT lang, source, part, item, total::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY total DESC, item)::INT AS rank
FROM scored QUALIFY part = 'pair' OR rank <= 10"""
