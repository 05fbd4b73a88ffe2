WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id,
                 regexp_extract_all(
                     translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x20\x09-\x0D]+') AS words
          FROM documents)
), postings AS MATERIALIZED (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM texts
), links AS MATERIALIZED (
    SELECT one.row_no AS origin, other.row_no AS target
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT target, doc_id FROM reachable JOIN links ON origin = row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN (SELECT row_no, min(doc_id) AS component_id FROM reachable GROUP BY row_no) USING (row_no)
