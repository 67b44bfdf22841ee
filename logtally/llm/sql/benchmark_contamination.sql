WITH texts AS (
  SELECT 'document' AS kind, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
  SELECT kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM texts
), windows AS (
  SELECT id AS item_id, least(len(w), 13) AS size,
    unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(len(w) - 11, 2))]) AS phrase
  FROM words WHERE kind = 'item' AND len(w) > 0
), phrases AS (
  SELECT id AS doc_id, unnest(range(1, len(w) - size + 2)) AS start,
    unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
  FROM words JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w)
  WHERE kind = 'document'
), hits AS (
  SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
  FROM (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS position
    FROM phrases JOIN windows USING (phrase))
  GROUP BY doc_id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'
