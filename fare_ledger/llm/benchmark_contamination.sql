WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), phrases AS MATERIALIZED (
    SELECT row_no, is_item, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT found.row_no, item.item_id, unnest(range(found.start, found.start + found.width)) AS place
          FROM phrases found JOIN phrases item USING (phrase)
          WHERE item.is_item AND NOT found.is_item)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
