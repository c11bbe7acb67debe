WITH split AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
  SELECT id AS item_id, least(len(words), 10) AS n,
    unnest([array_to_string(words[i : i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
  FROM split WHERE is_item AND len(words) > 0
), passages AS (
  SELECT row_no, unnest(generate_series(1, len(words) - n + 1)) AS start,
    unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS phrase
  FROM split, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
), hits AS (
  SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
  FROM (SELECT row_no, item_id, unnest(range(start, start + n)) AS place FROM passages JOIN windows USING (phrase))
  GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE NOT is_item
