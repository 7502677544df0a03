"""DuckDB SQL reference implementations of the counting queries in :mod:`keelwatch.llm.queries`."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item, least(len(words), 13) AS size, array_to_string(words[first:first + 12], ' ') AS content
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS first
          FROM split WHERE item IS NOT NULL AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, size, unnest(contents) AS content, generate_subscripts(contents, 1) AS first
    FROM (SELECT doc_id, size, list_transform(
                     generate_series(1, len(words) - size + 1),
                     lambda first: array_to_string(words[first:first + size - 1], ' ')) AS contents
          FROM split, (SELECT DISTINCT size FROM item_windows) WHERE doc_id IS NOT NULL)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(first, first + size)) AS word
          FROM document_windows JOIN item_windows USING (size, content))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
