-- Every window of every item, looked up at every word of every document.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS n, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(13, len(words)) AS size,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM split WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT n, unnest([{'start': i, 'run': words[i : i + size - 1]}
                      FOR i IN range(1, len(words) - size + 2)], max_depth := 2)
    FROM split, (SELECT DISTINCT size FROM windows) WHERE side = 'document'
), hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT n, item_id, unnest(range(start, start + size)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (n) WHERE side = 'document'
