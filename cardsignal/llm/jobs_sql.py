"""DuckDB reference queries that define the expected results of corpus jobs."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS length,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - length + 2)) AS start,
        unnest([array_to_string(words[i:i + length - 1], ' ')
            FOR i IN range(1, len(words) - length + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT length FROM windows) WHERE NOT is_item),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + length)) AS word
    FROM stretches JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""
