"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS number, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT side, number, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM worded WHERE side = 'item' AND len(words) > 0
), placed AS (
    SELECT number, unnest(range(len(words))) AS first_word, unnest(words) AS word FROM worded WHERE side = 'document'
), ahead AS (
    SELECT number, first_word,
        list(word) OVER (PARTITION BY number ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), passages AS (
    SELECT number, width, first_word, array_to_string(words[:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
), hits AS (
    SELECT number, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + width)) AS word
    FROM passages JOIN windows USING (phrase, width)
), found AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (number)
WHERE side = 'document'
"""
