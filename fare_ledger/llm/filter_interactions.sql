WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 50 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body)
                       THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY body)
                       THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
steps AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order, step::INT AS step,
           filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS s(step)
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
fates AS (
    SELECT *, contains(failed, letter) AS fails,
           coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6)
               AS removed_at
    FROM kinds, steps),
counted AS (
    SELECT part, filter_order, step, letter,
           sum(IF(removed_at > step, n, 0))::BIGINT AS kept,
           sum(IF(removed_at = step, n, 0))::BIGINT AS removed,
           sum(IF(fails AND removed_at < step, n, 0))::BIGINT AS redundant,
           sum(IF(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(IF(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(IF(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS filter
FROM counted
